"""Size-checked broadcasts and helpers for handling data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from paylens.operators.ranking import group_window
from paylens.operators.totals import join_null_safe
from paylens.runtime import pin

# Maximum key rows to broadcast (tens of megabytes). Larger tables use a shuffle join.
BROADCAST_ROWS = 1_000_000
# Groups with more rows than this are treated as hot and distributed across multiple tasks.
HOT_GROUP_ROWS = 20_000


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if its row count is small enough.

    Spark would detect this itself, but only after shuffling the large side of the join.
    """
    return _materialize_and_count(keys)[0]


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str], limit: int = HOT_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into regular groups (at most ``limit`` rows) and hot groups.

    The second result is ``None`` if there are no hot groups. Null keys also form groups.
    """
    counts = rows.groupBy(*keys).count()
    hot_keys, num_hot_groups = _materialize_and_count(
        counts.filter(f"count > {limit}").drop("count")
    )
    if num_hot_groups == 0:
        return rows, None
    regular_df = join_null_safe(rows, hot_keys, keys, "left_anti")
    return regular_df, join_null_safe(rows, hot_keys, keys, "left_semi")


def repartition_with_skew_split(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> list[DataFrame]:
    """Split ``rows`` into one or two DataFrames with disjoint ``keys`` for repeated aggregation.

    Regular groups are shuffled once into ``num_partitions`` partitions, so groupings that include
    the keys need no further shuffle. Hot groups stay distributed and are shuffled as needed.
    """
    regular_df, hot_df = split_hot_groups(rows, keys, HOT_GROUP_ROWS)
    repartitioned = regular_df.repartition(num_partitions, *keys)
    return [repartitioned] if hot_df is None else [repartitioned, hot_df]


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str, limit: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Apply a skew-safe ``left_semi`` or ``left_anti`` join on the columns of ``keys``.

    A small key table is broadcast. Otherwise, regular groups use a shuffle join, while hot groups
    stay in place and are joined to a broadcast of only their matching keys.
    """
    join_cols = keys.columns
    keys, num_keys = _materialize_and_count(keys)
    regular_df, hot_df = (
        (rows, None)
        if num_keys <= BROADCAST_ROWS
        else split_hot_groups(rows, join_cols, limit)
    )
    filtered = regular_df.join(keys, join_cols, how)
    if hot_df is None:
        return filtered
    hot_keys = broadcast_if_small(
        hot_df.select(*join_cols).distinct().join(keys, join_cols, "left_semi")
    )
    return filtered.unionByName(hot_df.join(hot_keys, join_cols, how))


def with_group_total(
    rows: DataFrame,
    keys: Sequence[str],
    measure: str,
    name: str,
    limit: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add the column ``name`` containing the sum of ``measure`` over each row's group.

    Regular groups use a window sum. Hot groups are joined to pre-aggregated totals, so their rows
    stay in their input partitions and are never shuffled.
    """
    group_stats = rows.groupBy(*keys).agg(
        count("*").alias("size"), F.sum(measure).alias(name)
    )
    hot_totals, num_hot_groups = _materialize_and_count(
        group_stats.filter(f"size > {limit}").drop("size")
    )
    window_sum = F.sum(measure).over(group_window(*keys))
    if num_hot_groups == 0:
        return rows.withColumn(name, window_sum)
    regular_df = join_null_safe(rows, hot_totals, keys, "left_anti").withColumn(
        name, window_sum
    )
    return regular_df.unionByName(join_null_safe(rows, hot_totals, keys))


def _materialize_and_count(keys: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized = pin(keys.observe(observation, expr("count(*) AS size")))
    row_count = observation.get["size"]
    return (
        broadcast(materialized) if row_count <= BROADCAST_ROWS else materialized
    ), row_count
