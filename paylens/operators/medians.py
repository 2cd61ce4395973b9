"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from paylens.operators.skew import broadcast_if_small

SKETCH_ACCURACY = 2_000


def find_middle_values(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return each group's middle values, ``lower`` and ``upper``, which are equal for odd counts.

    A quantile sketch first finds narrow bounds that are guaranteed to contain the median. Values
    outside the bounds are only counted, before the shuffle. Only the distinct values inside them,
    about ``6 / accuracy`` of the group, are sorted. The result is exact regardless of which bounds
    the sketch returns.

    ``df`` is read twice, so ``pin`` it if expensive to compute. Keys and values must not be null.
    """
    values = df.selectExpr(*keys, f"{value_col} AS value")
    margin = 3 / accuracy
    quantiles = f"array({0.5 - margin}D, {0.5 + margin}D)"
    sketch_expr = f"percentile_approx(double(value), {quantiles}, {accuracy})"
    # Skip the bounds for small groups, where the margin is less than the gap between two ranks.
    bounds = values.groupBy(*keys).agg(
        expr(f"CASE WHEN count(*) > {accuracy} THEN {sketch_expr} END AS bracket")
    )
    side_expr = """CASE WHEN double(value) < bracket[0] THEN -1
                   WHEN double(value) > bracket[1] THEN 1 ELSE 0 END"""
    value_counts = (
        values.join(broadcast_if_small(bounds), list(keys))
        .withColumn("side", expr(side_expr))
        .groupBy(*keys, "side", expr("CASE WHEN side = 0 THEN value END AS value"))
        .agg(expr("count(*) AS copies"))
    )
    window = Window.partitionBy(*keys)
    cumulative_counts = value_counts.withColumns(
        {
            "reached": F.sum("copies").over(window.orderBy("side", "value")),
            "size": F.sum("copies").over(window),
        }
    )
    return cumulative_counts.groupBy(*keys).agg(
        expr("min(value) FILTER (WHERE 2 * reached >= size) AS lower"),
        expr("min(value) FILTER (WHERE 2 * reached > size) AS upper"),
    )
