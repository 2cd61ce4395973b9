"""Turn deliveries into documents: select each file's latest version, add path keys and parse it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, desc, lit, row_number, to_json
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from paylens.ingest.byte_ranges import parse_by_ranges
from paylens.ingest.feeds import FEEDS, get_section_feeds
from paylens.ingest.json_numbers import has_inexact_number, replace_inexact_numbers
from paylens.ingest.large_files import (
    ENTRIES_TYPE,
    index_file,
    iter_chunks,
    parse_chunk,
)
from paylens.operators.ranking import group_window
from paylens.runtime import (
    materialize_with_metrics,
    prepare_python_workers,
    scratch_folder,
)
from paylens.schema import STATE_PERIOD
from paylens.sources.file_tree import list_tree, stat_files, open_tree, read_files
from paylens.sources.warehouse import Source, read_table

# Path layout: <section>/country/india/state/<state>/<year>/<quarter>.json.
SECTIONS = (
    "aggregated/transaction",
    "aggregated/user",
    "aggregated/insurance",
    "map/transaction/hover",
    "map/user/hover",
    "map/insurance/hover",
    "top/transaction",
    "top/user",
)
STATES_FOLDER = "country/india/state"

_LAYOUT = rf"\A({'|'.join(SECTIONS)})/{STATES_FOLDER}/([^/]+)/([0-9]{{1,9}})/([0-9]{{1,9}})\.json\z"
FITS_LAYOUT = f"path RLIKE r'{_LAYOUT}'"

# Files above this size are split into chunks of PIECE_ENTRIES entries and flattened in parallel.
LARGE_FILE_BYTES = 8 << 20
PIECE_ENTRIES = 10_000

_VERDICT = "status string, reason string"
_TEXT = "try_validate_utf8(string(content))"
# Always true but nondeterministic, which blocks predicate pushdown past the step that uses it.
# Pushdown would parse each file several times and give each parser branch its own scan and shuffle.
_IN_PLACE = "spark_partition_id() >= 0"
# The JVM parser rejects keys over 50,000 characters and nesting over 1,000 levels. A rejected file
# that is too short to hit either limit is corrupt.
_MAY_BE_REFUSED = (
    r"(length(content) > 50000 OR length(content) > 2000"
    r" AND string(content) RLIKE r'\A(?:[^\[{]*+[\[{]){1000}+')"
)


def filter_sections(files: DataFrame, sections: Sequence[str] = SECTIONS) -> DataFrame:
    """Keep only the files in ``sections`` whose path matches the expected layout.

    The prefix filters are pushed down to the Parquet scan, which can skip other sections' row groups.
    """
    prefix_filter = " OR ".join(
        f"startswith(path, '{section}/')" for section in sections
    )
    return files.where(f"({prefix_filter}) AND {FITS_LAYOUT}")


def with_path_keys(files: DataFrame) -> DataFrame:
    """Add ``section``, ``state``, ``year`` and ``quarter``, which are only available in the path."""

    def extract_group(group: int) -> str:
        return f"regexp_extract(path, r'{_LAYOUT}', {group})"

    return files.selectExpr(
        "*",
        f"{extract_group(1)} AS section",
        f"{extract_group(2)} AS state",
        f"try_cast({extract_group(3)} AS int) AS year",
        f"try_cast({extract_group(4)} AS int) AS quarter",
    )


def current_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest row per path by ``modified_at``, breaking ties by highest ``delivery_id``.

    Superseded versions and duplicates are dropped map-side, so a frequently redelivered file is
    shuffled once per task and parsed once.
    """
    latest_first = group_window("path").orderBy(
        desc("modified_at"), desc("delivery_id")
    )
    ranked = deliveries.withColumn("age", row_number().over(latest_first))
    return ranked.where("age = 1").drop("age")


def split_by_parser(
    files: DataFrame, inexact_as: str | None = "0"
) -> tuple[DataFrame, DataFrame]:
    """Split files into those parsed in the JVM and those that need the Python fallback parser.

    JVM-parsed files gain ``status``, ``reason`` and the variant ``payload``. A file falls back if it
    is large or exceeds the JVM's nesting depth or key length limit. Both outputs read ``files`` and
    share its upstream shuffle.

    Numbers that would lose precision in a variant are replaced by the ``inexact_as`` template, where
    ``{}`` is the original number. If it is ``None``, files with such numbers also fall back.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    skip_jvm_parse, text = f"length(content) > {LARGE_FILE_BYTES}", _TEXT
    if inexact_as is None:
        skip_jvm_parse += f" OR {has_inexact_number(_TEXT)}"
    else:
        text = replace_inexact_numbers(_TEXT, inexact_as)

    def needs_fallback(document_expr: str) -> str:
        return f"(({skip_jvm_parse} OR {_MAY_BE_REFUSED} AND {document_expr} IS NULL) AND {_TEXT} != '')"

    fallback_flag = (
        f"{_IN_PLACE} AND {needs_fallback(f'try_parse_json({text})')} AS chosen"
    )
    fallback_files = files.selectExpr("*", fallback_flag).where("chosen").drop("chosen")

    document_expr = (
        f"IF({_IN_PLACE} AND NOT ({skip_jvm_parse}), try_parse_json({text}), NULL)"
    )
    # Cast the values to boolean to list an object's keys without copying its contents.
    members_expr = "try_variant_get(document, '{}', 'map<string, boolean>')".format
    jvm_documents = (
        files.selectExpr("*", f"{document_expr} AS document")
        .where(f"document IS NOT NULL OR {needs_fallback('document')} IS NOT TRUE")
        .selectExpr("*", f"{members_expr('$')} AS members")
        .selectExpr(
            "*",
            f"""CASE WHEN members IS NULL THEN 'corrupt'
                     WHEN size({members_expr("$.data")}) > 0 THEN 'ok'
                     WHEN size(members) > 0 AND NOT map_contains_key(members, 'data') THEN 'ok'
                     ELSE 'empty' END AS status""",
        )
        .selectExpr(
            "* EXCEPT (content, document, members)",
            f"""CASE WHEN status = 'ok' THEN NULL
                     WHEN status = 'empty' THEN 'no data in the document'
                     WHEN content IS NULL THEN 'listed but missing'
                     WHEN length(content) = 0 THEN 'zero bytes'
                     WHEN {_TEXT} IS NULL THEN 'not UTF-8'
                     WHEN document IS NULL THEN 'not JSON'
                     ELSE 'not a JSON object' END AS reason""",
            """CASE WHEN status = 'ok'
                    THEN coalesce(try_variant_get(document, '$.data'), document) END AS payload""",
        )
    )
    return jvm_documents, fallback_files


def map_files(
    files: DataFrame, map_fn: Callable[[str, str], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Flat-map ``map_fn`` over each file's text and section, replacing ``content`` with its output.

    Rows are streamed out of the worker as they are produced.
    """
    prepare_python_workers(files.sparkSession)
    passthrough_schema = files.drop("content").schema
    added_schema = StructType.fromDDL(ddl)
    schema = StructType([*passthrough_schema, *added_schema])
    arrow_types = to_arrow_schema(added_schema).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            text = str(file["content"][0].as_buffer(), "utf-8")
            for values in map_fn(text, file["section"][0].as_py()):
                columns = [
                    pa.array([value], arrow_type)
                    for value, arrow_type in zip(values, arrow_types)
                ]
                yield pa.record_batch(
                    [*file.select(passthrough_schema.names), *columns], schema.names
                )

    return files.mapInArrow(map_batches, schema)


def parse(files: DataFrame) -> DataFrame:
    """Parse each file, replacing ``content`` with ``status``, ``reason`` and the payload.

    A file is ``corrupt`` unless it is a UTF-8 JSON object. Its payload is the ``data`` member if
    present, otherwise the whole object. The file is ``empty`` unless that payload is a non-empty
    object. Only ``ok`` files have a payload, and only the others have a reason.

    A JVM-parsed file produces one row with the variant ``payload``. A fallback file (see
    ``split_by_parser``) produces one row per chunk of ``entries``, numbered by ``piece`` and
    distributed across tasks. Every file has a chunk 0. File size and nesting depth never affect
    statuses or values.
    """
    # Quote inexact numbers, since numeric strings are later parsed without precision loss.
    jvm_documents, fallback_files = split_by_parser(files, inexact_as='"{}"')
    entries_type = ArrayType.fromDDL(ENTRIES_TYPE)

    def parse_chunks(texts: pa.Array, facts: pa.Array) -> pa.Array:
        text_fact_pairs = zip(texts.to_pylist(), facts.to_pylist())
        entries = [
            text and parse_chunk(text, FEEDS[fact]) for text, fact in text_fact_pairs
        ]
        return pa.array(entries, to_arrow_type(entries_type))

    ddl = f"{_VERDICT}, piece int, fact string, text string"
    chunks = map_files(
        fallback_files, partial(_split_into_chunks, size=PIECE_ENTRIES), ddl
    )
    # Marked nondeterministic only to stop a downstream filter from parsing the chunks again.
    entries = arrow_udf(parse_chunks, entries_type).asNondeterministic()("text", "fact")
    parsed_chunks = chunks.hint("rebalance", "path", "piece").withColumn(
        "entries", entries
    )
    unsplit_documents = jvm_documents.withColumn("piece", lit(0))
    return unsplit_documents.unionByName(
        parsed_chunks.drop("fact", "text"), allowMissingColumns=True
    )


def with_status(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``status`` and ``reason`` as in ``parse``, without reading entries."""
    jvm_documents, fallback_files = split_by_parser(files)
    fallback_statuses = map_files(
        fallback_files, lambda text, _: [index_file(text)[:2]], _VERDICT
    )
    return jvm_documents.drop("payload").unionByName(fallback_statuses)


@contextmanager
def staged_by_section(documents: DataFrame) -> Iterator[DataFrame]:
    """Stage documents as Parquet, partitioned by section, for the duration of the context.

    Documents are parsed once, and each fact reads only its own section's partition.
    """
    spark = documents.sparkSession
    with scratch_folder(spark, "documents") as staging_dir:
        documents.write.parquet(staging_dir, mode="append", partitionBy="section")
        yield spark.read.schema(documents.schema).parquet(staging_dir)


def current_documents(
    deliveries: DataFrame, sections: Sequence[str] = SECTIONS
) -> DataFrame:
    """Parse the latest version of every file, never substituting an older one if it is invalid."""
    return parse(current_files(deliveries, sections))


def current_files(
    deliveries: DataFrame, sections: Sequence[str] = SECTIONS
) -> DataFrame:
    """Return the latest version of every file matching the layout, with its keys and content."""
    versions = filter_sections(deliveries, sections).select(
        "path", "delivery_id", "modified_at", "content"
    )
    return with_path_keys(current_versions(versions))


def read_documents(
    spark: SparkSession, source: Source, sections: Sequence[str] = SECTIONS
) -> DataFrame:
    """Return the ``current_documents`` of the warehouse's delivery log, ``raw_files``."""
    return current_documents(read_table(spark, source, "raw_files"), sections)


def read_tree_documents(
    spark: SparkSession,
    root: str,
    sections: Sequence[str] = SECTIONS,
    range_bytes: int = LARGE_FILE_BYTES,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Read and parse a directory tree holding one version of each file. Sections may be missing.

    The tree is listed once, eagerly, and files that do not match the layout are never opened. Files
    larger than ``range_bytes`` are read in parallel in ranges of that size, with identical results.

    If an ``inventory`` gives each file's ``path`` relative to ``root``, listing is skipped and only
    those files are read. If none of them exists, an error is raised rather than loading nothing.
    """
    tree = open_tree(spark, root)
    if inventory is None:
        folders = [f"{section}/{STATES_FOLDER}" for section in sections]
        matched_files = filter_sections(list_tree(spark, tree, folders), sections)
    else:
        matched_files = stat_files(filter_sections(inventory, sections), tree)
    is_large = f"size > {range_bytes}"
    listing, metrics = materialize_with_metrics(
        matched_files, large=f"count_if({is_large})", bytes="sum(size)"
    )
    if inventory is not None and not metrics["bytes"]:
        raise FileNotFoundError(f"The inventory names no delivered file within {root}.")
    # Both branches of ``parse`` reuse this shuffle, so each file is opened only once.
    files = read_files(listing.where(f"NOT {is_large}"), tree).hint("rebalance", "path")
    documents = parse(with_path_keys(files))
    if not metrics["large"]:
        return documents
    chunks = parse_by_ranges(
        with_path_keys(listing.where(is_large)), tree, range_bytes, PIECE_ENTRIES
    )
    return documents.unionByName(with_path_keys(chunks), allowMissingColumns=True)


def extract_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of every delivered file with its keys, status and JSON payload."""

    def extract_raw_payload(text: str, section: str) -> list[tuple]:
        index = index_file(text)
        return [(index.status, text[index.start : index.end] or None)]

    jvm_documents, fallback_files = split_by_parser(
        current_files(read_table(spark, source, "raw_files")), None
    )
    serialized = jvm_documents.withColumn("payload", to_json("payload")).drop("reason")
    files = serialized.unionByName(
        map_files(fallback_files, extract_raw_payload, "status string, payload string")
    )
    return files.select(
        "path", "section", *STATE_PERIOD, "delivery_id", "status", "payload"
    )


def _split_into_chunks(text: str, section: str, size: int) -> Iterator[tuple]:
    index = index_file(text, get_section_feeds(section))
    for chunk_number, chunk in enumerate(
        iter_chunks(text, index, size) if index.ranges else [(None, None)]
    ):
        yield index.status, index.reason, chunk_number, *chunk
