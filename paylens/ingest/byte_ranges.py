"""Parse the large files in a directory tree by byte range, so that no task reads a whole file.

1. Count the quotes and brackets in each range. Running sums then give each range's starting
   nesting depth and whether it starts inside a string.
2. Using that state, each range reports a few commas and open containers. A window forward-fills
   the containers, and a comma between two entries of a feed becomes a split point.
3. Wrap the *segment* between two split points in its enclosing brackets and parse it as a
   standalone document. A file is valid if and only if all its segments are.
4. Resolve cross-segment state with windows: whether any segment is corrupt, and which occurrence
   of a duplicate key is the last.

The per-file windows process a few small rows per range, never the entries. Files are only split
between entries, so a single entry, or a span with no entries, is read by one task whatever its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paylens.ingest.feeds import FEEDS, get_section_feeds
from paylens.ingest.json_cursor import Cursor
from paylens.ingest.json_marks import (
    ENTRY_LEVELS,
    count_quotes_and_depth,
    find_split_candidates,
)
from paylens.ingest.large_files import (
    BRACKETS,
    ENTRIES_TYPE,
    PayloadIndex,
    index_file,
    iter_chunks,
    parse_chunk,
)
from paylens.operators.totals import union_by_name
from paylens.runtime import pin, prepare_python_workers
from paylens.sources.file_tree import spread

_CHUNK_SCHEMA = (
    "status string, reason string, in_data boolean, begins_data boolean, fact string, "
    f"begins_container boolean, entries {ENTRIES_TYPE}, names array<binary>"
)
_WHITESPACE = " \t\n\r"


def parse_by_ranges(
    files: DataFrame, tree: fs.FileSystem, range_bytes: int, piece_entries: int
) -> DataFrame:
    """Parse the listed ``files`` in ``tree`` into ``(path, status, reason, piece, entries)`` rows.

    ``files`` has the ``list_tree`` columns plus ``section``. Every file produces a chunk 0 with no
    entries. Usable files also produce chunks of up to ``piece_entries`` entries, numbered by byte
    range. The results match whole-file parsing for any ``range_bytes``. A file modified during the
    read is marked corrupt.
    """
    segments = _build_segments(
        files, _cuts(_split_byte_ranges(files, tree, range_bytes), tree)
    )
    chunks = pin(
        _map_rows(segments, partial(_read_segment, tree, piece_entries), _CHUNK_SCHEMA)
    )
    chunk_metadata = chunks.drop("entries", "names")
    effective_chunks = chunks.join(
        _filter_effective_segments(chunk_metadata),
        ["path", "start", "fact"],
        "left_semi",
    )
    numbered_chunks = _deduplicate_members(effective_chunks).selectExpr(
        "path",
        "status",
        "reason",
        f"int(start DIV {range_bytes}) + 1 AS piece",
        "entries",
    )
    return _resolve_file_statuses(chunk_metadata).unionByName(numbered_chunks)


def _split_byte_ranges(files: DataFrame, tree: fs.FileSystem, size: int) -> DataFrame:
    """Split ``files`` into byte ranges, each with its starting ``depth`` and ``in_text`` state."""
    ranges = files.selectExpr(
        "path", "section", "size", f"explode(sequence(0L, size - 1, {size}L)) AS start"
    ).selectExpr("* EXCEPT (size)", f"least(start + {size}, size) AS end")
    count_delimiters = _make_file_reader(
        tree, lambda file, row: [count_quotes_and_depth(file, row.start, row.end)]
    )
    preceding_window = "PARTITION BY path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_sum = f"coalesce(sum({{}}) OVER ({preceding_window}), 0)".format
    return (
        _map_rows(
            ranges, count_delimiters, "quotes long, if_outside long, if_inside long"
        )
        .selectExpr("*", f"{running_sum('quotes')} % 2 = 1 AS in_text")
        .selectExpr(
            "*", f"{running_sum('IF(in_text, if_inside, if_outside)')} AS depth"
        )
        .select(*ranges.columns, "in_text", "depth")
    )


def _cuts(ranges: DataFrame, tree: fs.FileSystem) -> DataFrame:
    """Find split points: comma offsets between entries, with ``opening`` and ``closing`` JSON."""
    find_candidates = _make_file_reader(
        tree,
        lambda file, row: find_split_candidates(
            file, row.start, row.end, row.in_text, row.depth
        ),
    )
    candidates = _map_rows(
        ranges, find_candidates, "place long, level int, mark string, name string"
    )
    running_window = "OVER (PARTITION BY path ORDER BY place)"
    unwrapped_level, wrapped_level = ENTRY_LEVELS
    last_open_container = (
        "last(IF(level = {} AND mark != ',', struct(name, mark), NULL), true)".format
    )
    is_entry_container = " OR ".join(
        f"section = '{feed.section}' AND within.name = '{feed.member}'"
        f" AND within.mark = '{BRACKETS[feed.shape][0]}'"
        for feed in FEEDS.values()
        if feed.shape != "object"
    )
    return (
        candidates.selectExpr(
            "*",
            f"{last_open_container(unwrapped_level)} {running_window} AS upper",
            f"{last_open_container(wrapped_level)} {running_window} AS lower",
            f"min(level) {running_window} = 0 AS has_ended",
            f"level = {wrapped_level} AS is_wrapped",
        )
        .selectExpr("*", "IF(is_wrapped, lower, upper) AS within")
        .where(f"mark = ',' AND NOT has_ended AND ({is_entry_container})")
        .where("NOT is_wrapped OR upper.name = 'data'")
        .selectExpr(
            "path",
            "place",
            """IF(is_wrapped, '{"data":{"', '{"') || within.name || '":' || within.mark opening""",
            "translate(within.mark, '[{', ']}') || IF(is_wrapped, '}}', '}') closing",
        )
    )


def _build_segments(files: DataFrame, split_points: DataFrame) -> DataFrame:
    """Build the segments between adjacent split points. A file with none is a single segment."""
    file_starts = files.selectExpr(
        "path", "-1L AS place", "'' AS opening", "'' AS closing"
    )
    lead_expr = "lead({}) OVER (PARTITION BY path ORDER BY place)".format
    return (
        file_starts.unionByName(split_points)
        .join(files, "path")
        .selectExpr(
            "path",
            "section",
            "size",
            "modified_ns",
            "place + 1 AS start",
            f"coalesce({lead_expr('place')}, size) AS end",
            "opening",
            f"coalesce({lead_expr('closing')}, '') AS closing",
        )
    )


def _resolve_file_statuses(chunk_metadata: DataFrame) -> DataFrame:
    """Build chunk 0 for each file, which holds its overall status.

    Read and encoding errors take precedence, then the first syntax error, then the last payload.
    """
    priority = """IF(status = 'corrupt',
                   array(IF(reason LIKE '%JSON%', 2, 3), -start),
                   array(int(in_data), start))"""
    return (
        chunk_metadata.groupBy("path")
        .agg(expr(f"max_by(struct(status, reason), {priority}) AS verdict"))
        .selectExpr(
            "path",
            "verdict.*",
            "0 AS piece",
            f"cast(array() AS {ENTRIES_TYPE}) AS entries",
        )
    )


def _filter_effective_segments(chunk_metadata: DataFrame) -> DataFrame:
    """Keep the segments in the last container of each non-corrupt file's last payload."""
    last_start_where = "max(IF({}, start, 0)) OVER (PARTITION BY {})".format
    is_effective = f"""every(status != 'corrupt') OVER (PARTITION BY path)
        AND in_data = max(in_data) OVER (PARTITION BY path)
        AND start >= {last_start_where("begins_data", "path")}
        AND start >= {last_start_where("begins_container", "path, in_data, fact")}"""
    return chunk_metadata.selectExpr(
        "path", "start", "fact", f"{is_effective} AS stands"
    ).where("stands")


def _deduplicate_members(chunks: DataFrame) -> DataFrame:
    """Deduplicate object-member entries by key, emitting the last occurrence as its own row."""
    latest_first = "PARTITION BY path, fact, member.names ORDER BY start DESC"
    members = (
        chunks.where("names IS NOT NULL")
        .selectExpr(
            "* EXCEPT (entries, names)", "explode(arrays_zip(names, entries)) AS member"
        )
        .selectExpr("*", f"row_number() OVER ({latest_first}) AS age")
        .where("age = 1")
        .selectExpr("* EXCEPT (member, age)", "array(member.entries) AS entries")
    )
    return union_by_name([chunks.where("names IS NULL").drop("names"), members])


def _read_segment(
    tree: fs.FileSystem, piece_entries: int, segment: Row
) -> Iterator[tuple]:
    """Yield a segment's chunks, flagging whether it starts or continues their payload and container.

    A missing container is treated as an empty one that starts where its payload starts.
    """
    text, index = _index_segment(tree, segment)
    in_data = index.data_at >= 0
    begins_data = index.data_at >= len(segment.opening)
    begins_payload = begins_data or not segment.opening
    metadata = index.status, index.reason, in_data, begins_data
    if not index.ranges:
        yield *metadata, None, None, None, None
    for fact, chunk in iter_chunks(text, index, piece_entries):
        feed, names = FEEDS[fact], None
        if feed.shape == "members":
            members = Cursor(chunk).skipped_children()
            names = [name.encode(errors="surrogatepass") for name, _ in members]
        if begins_payload or feed in index.containers_at:
            begins_container = index.containers_at.get(feed, len(text)) >= len(
                segment.opening
            )
            yield *metadata, fact, begins_container, parse_chunk(chunk, feed), names


def _index_segment(tree: fs.FileSystem, segment: Row) -> tuple[str, PayloadIndex]:
    try:
        with tree.open_input_file(segment.path) as file:
            content = file.read_at(segment.end - segment.start, segment.start)
        file_info = tree.get_file_info(segment.path)
        if (file_info.size, file_info.mtime_ns) != (segment.size, segment.modified_ns):
            return "", PayloadIndex("corrupt", "changed while it was read")
        segment_text = content.decode()
    except FileNotFoundError:
        return "", PayloadIndex("corrupt", "listed but missing")
    except UnicodeDecodeError:
        return "", PayloadIndex("corrupt", "not UTF-8")
    # Splitting drops the comma, so a missing entry next to it would parse as an empty container.
    stripped = segment_text.strip(_WHITESPACE)
    if (
        segment.opening
        and stripped[:1] in "]}"
        or segment.closing
        and stripped[-1:] in "[{"
    ):
        return "", PayloadIndex("corrupt", "not JSON")
    text = f"{segment.opening}{segment_text}{segment.closing}"
    return text, index_file(text, get_section_feeds(segment.section))


def _make_file_reader(
    tree: fs.FileSystem, read_fn: Callable[[pa.NativeFile, Row], Iterable[tuple]]
) -> Callable[[Row], Iterator[tuple]]:
    """Return a function that opens a row's file and applies ``read_fn`` to it.

    A missing file yields no rows here; it is reported when its single segment is read.
    """

    def read_file(row: Row) -> Iterator[tuple]:
        with suppress(FileNotFoundError), tree.open_input_file(row.path) as file:
            yield from read_fn(file, row)

    return read_file


def _map_rows(
    df: DataFrame, map_fn: Callable[[Row], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Distribute ``df`` across tasks and flat-map it with ``map_fn``, keeping the input columns."""
    prepare_python_workers(df.sparkSession)
    schema = StructType([*df.schema, *StructType.fromDDL(ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (Row(**values) for batch in batches for values in batch.to_pylist()):
            for values in map_fn(row):
                yield pa.record_batch(
                    [[value] for value in (*row, *values)], arrow_schema
                )

    return spread(df).mapInArrow(map_batches, schema)
