"""Top-N and full rankings that avoid shuffling an entire group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    desc_nulls_last,
    expr,
    row_number,
)

from paylens.operators.totals import join_null_safe
from paylens.runtime import pin


def largest_first(by: str, *ties: str) -> list[Column]:
    """Build a sort order of ``by`` descending, then ``ties`` ascending, all with nulls last."""
    return [desc_nulls_last(by), *map(asc_nulls_last, ties)]


def smallest_first(by: str, *ties: str) -> list[Column]:
    """Build a sort order of ``by`` ascending, then ``ties`` ascending, all with nulls last."""
    return [asc_nulls_last(column) for column in (by, *ties)]


def group_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys``.

    Spark sorts on an eight-byte prefix of the leading key before comparing whole rows. Paths, and
    rows of a hot state, share that prefix, so leading with a hash of the keys speeds up the sort.
    """
    return Window.partitionBy(expr(f"xxhash64({', '.join(keys)})"), *keys)


def top_n(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its own top ``n``."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, within: Sequence[str], n: int, by: str, ties: Sequence[str]
) -> DataFrame:
    """Return the ``n`` rows with the largest ``by`` in each group, with their ``position``.

    For ``n`` up to 1,000, Spark applies a window group limit before the shuffle, so a hot group
    emits at most ``n`` rows per input task. For larger ``n``, each group is first salted and
    limited per salt bucket.
    """
    # Sorting on the double first preserves the exact order and makes most comparisons much faster.
    order_by = [desc_nulls_last(expr(f"double({by})")), *largest_first(by, *ties)]
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        num_salts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        salted = df.selectExpr(
            "*", f"pmod(xxhash64({', '.join([by, *ties])}), {num_salts}) AS _part"
        )
        local_position = row_number().over(
            group_window(*within, "_part").orderBy(*order_by)
        )
        df = (
            salted.withColumn("position", local_position)
            .filter(f"position <= {int(n)}")
            .drop("_part")
        )
    position = row_number().over(group_window(*within).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {int(n)}")


def rank_all(
    df: DataFrame, by: str, ties: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Rank all rows in descending order of ``by``, for groups of any size.

    Adds these columns, each computed within the row's group:

    * ``position``: the 1-based row number; ``ties`` breaks ties and must make the order unique;
    * ``rank`` and ``last_tied``: the first and last position with this row's value;
    * ``running_total``: the sum of ``by`` up to and including this position;
    * ``group_rows`` and ``group_total``: the group's row count and its sum of ``by``.

    A window over a whole group would sort it in one task. Instead, range partitioning produces
    sorted runs of similar size, splitting even long sequences of equal values, and each row adds
    offsets from the preceding runs to its local result. Columns the caller does not select are not
    computed. The sorted rows are checkpointed so that their IDs stay stable after executor loss.

    ``within`` is meant for a few large groups, such as period filters: the run summary is broadcast
    and has fewer rows than there are shuffle partitions plus groups.
    """
    order_by = [*map(asc, within), desc_nulls_last("_quick"), *largest_first(by, *ties)]
    indexed = pin(
        df.selectExpr("*", f"double({by}) AS _quick")
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            *df.columns,
            f"{by} AS _value",
            "spark_partition_id() AS _run",
            "monotonically_increasing_id() AS _id",
        )
    )
    run_keys = ", ".join([*within, "_run"])
    run_summary = broadcast(_summarize_runs(indexed, within))
    return join_null_safe(indexed, run_summary, [*within, "_run"]).selectExpr(
        *df.columns,
        "_id + _shift AS position",
        f"""CASE WHEN _before IS NOT NULL AND _before.value <=> _value THEN _before.rank
            ELSE min(_id) OVER (PARTITION BY {run_keys}, _value) + _shift END AS rank""",
        f"""CASE WHEN _after IS NOT NULL AND _after.value <=> _value THEN _after.last_tied
            ELSE max(_id) OVER (PARTITION BY {run_keys}, _value) + _shift END AS last_tied""",
        f"_earlier_total + sum(_value) OVER (PARTITION BY {run_keys} ORDER BY _id) AS running_total",
        "group_rows",
        "group_total",
    )


def ntile(num_buckets: int) -> Column:
    """Compute SQL ``ntile`` over ``rank_all`` output: 1-based even buckets, larger ones first."""
    base_size = f"(group_rows div {num_buckets})"
    remainder = f"(group_rows % {num_buckets})"
    large_bucket = f"(position - 1) div ({base_size} + 1)"
    small_bucket = f"(position - 1 - {remainder}) div nullif({base_size}, 0)"
    return expr(
        f"int(1 + IF({large_bucket} < {remainder}, {large_bucket}, {small_bucket}))"
    )


def _summarize_runs(indexed: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute the offsets, group totals and boundary values for each sorted run.

    ``_shift`` is the offset from a row's ID to its position. ``_before`` describes the previous
    run's last value and ``_after`` the next run's first value, to handle ties that span runs.
    """
    run_stats = indexed.groupBy(*within, "_run").agg(
        expr("count(*) AS size"),
        expr("sum(_value) AS total"),
        expr("min(_id) AS first_id"),
        expr("max(struct(_value, _id)) AS head"),
        expr("min(struct(_value, _id)) AS tail"),
    )
    full_window = _partition_by(*within)
    ordered_window = f"{full_window} ORDER BY _run"
    preceding_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    head_window = _partition_by(*within, "head._value")
    tail_window = _partition_by(*within, "tail._value")
    return (
        run_stats.selectExpr(
            "*",
            f"coalesce(sum(size) OVER ({preceding_window}), 0) + 1 - first_id AS _shift",
            f"coalesce(sum(total) OVER ({preceding_window}), 0) AS _earlier_total",
            f"sum(size) OVER ({full_window}) AS group_rows",
            f"sum(total) OVER ({full_window}) AS group_total",
        )
        .selectExpr(
            "*",
            f"min(tail._id + _shift) OVER ({tail_window}) AS rank",
            f"max(head._id + _shift) OVER ({head_window}) AS last_tied",
        )
        .selectExpr(
            *within,
            "_run",
            "_shift",
            "_earlier_total",
            "group_rows",
            "group_total",
            f"lag(struct(tail._value AS value, rank)) OVER ({ordered_window}) AS _before",
            f"lead(struct(head._value AS value, last_tied)) OVER ({ordered_window}) AS _after",
        )
    )


def _partition_by(*columns: str) -> str:
    return f"PARTITION BY {', '.join(columns)}" if columns else ""
