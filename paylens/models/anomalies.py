"""Detect district quarters whose year-on-year growth is an outlier relative to other districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lag, log, struct

from paylens.functions.arithmetic import ratio
from paylens.models.cells import read_district_years
from paylens.operators.medians import find_middle_values
from paylens.operators.ranking import group_window
from paylens.runtime import pin
from paylens.schema import DISTRICT, PERIOD
from paylens.sources.warehouse import Source

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def district_anomalies(
    spark: SparkSession, source: Source, threshold: float = 3.5
) -> DataFrame:
    """Return district quarters whose absolute ``score`` exceeds ``threshold``.

    The score is the robust z-score of year-on-year log growth. Comparing with the same quarter a
    year earlier removes seasonality. Standardizing by the period's exact median and median absolute
    deviation (MAD) removes national shocks without letting outliers distort the baseline. Periods
    with zero MAD produce no anomalies.
    """
    previous_row = lag(struct("year", "amounts")).over(
        group_window(*DISTRICT).orderBy("year")
    )
    growth_df = pin(
        read_district_years(spark, source)
        .withColumn("preceding", previous_row)
        .filter("preceding.year + 1 = year")
        .selectExpr("*", "posexplode(amounts) AS (index, txn_amount)")
        .selectExpr(
            *DISTRICT,
            "year",
            "index + 1 AS quarter",
            "txn_amount",
            "preceding.amounts[index] AS last_year_amount",
        )
        .filter("txn_amount > 0 AND last_year_amount > 0")
        .withColumn("growth", log(ratio("txn_amount", "last_year_amount")))
    )
    with_median_df = _with_period_median(growth_df, "growth", "typical")
    with_mad_df = _with_period_median(with_median_df, "abs(growth - typical)", "spread")
    score = expr(f"try_divide(growth - typical, {MAD_TO_SIGMA}D * spread)")
    return with_mad_df.select(
        *DISTRICT, *PERIOD, "txn_amount", "last_year_amount", score.alias("score")
    ).filter(F.abs("score") > threshold)


def _with_period_median(df: DataFrame, value_expr: str, output_col: str) -> DataFrame:
    """Add each period's median of ``value_expr``. The broadcast side has one row per period."""
    medians_df = find_middle_values(df, PERIOD, value_expr).selectExpr(
        *PERIOD, f"(lower + upper) / 2 {output_col}"
    )
    return df.join(broadcast(pin(medians_df)), list(PERIOD))
