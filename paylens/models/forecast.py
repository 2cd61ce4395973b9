"""Year-ahead forecast of each district's quarterly value, backtested on the latest year.

In log space, a forecast is the sum of two components:

* the **national trend**, the cumulative median change across districts between periods. It captures
  common growth, seasonality and shocks, and is extrapolated at its recent annual growth rate;
* the district's **deviation** from that trend: a level, a drift and a seasonal pattern, fitted by
  regularized, iteratively reweighted least squares (IRLS) to downweight outliers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, map_from_entries, posexplode

from paylens.models.cells import read_district_histories
from paylens.operators.medians import find_middle_values
from paylens.runtime import pin
from paylens.schema import DISTRICT
from paylens.sources.warehouse import Source

MIN_TRAINING_QUARTERS = 8

# Ridge penalties that shrink drift and seasonality towards the national trend when data is sparse.
_DRIFT_PENALTY = 20.0
_SEASON_PENALTY = 1.0
# An observation with a log residual of this size gets half weight.
_OUTLIER_SCALE = 0.15
_IRLS_ITERATIONS = 3
# Prevents overflow when an erroneous year puts the forecast horizon centuries away.
_MAX_LOG_FORECAST = 60.0


def district_value_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast the four quarters of the latest year, training only on earlier years.

    Covers districts with at least eight earlier quarters of data. Each ``forecast`` comes with
    ``actual`` and ``last_year_amount``, so it can be scored against a seasonal naive baseline.
    """
    histories_df = pin(read_district_histories(spark, source))
    year = (
        histories_df.selectExpr("max(floor(array_max(history.period) / 4))").first()[0]
        or 0
    )
    return _forecast_year(histories_df, year)


def _forecast_year(histories_df: DataFrame, year: int) -> DataFrame:
    start = 4 * year
    training_df = (
        histories_df.selectExpr(
            "*", f"filter(history, cell -> cell.period < {start}) AS earlier"
        )
        .selectExpr("*", "filter(earlier, cell -> cell.amount > 0) AS usable")
        .selectExpr(
            "*",
            "usable.period AS periods",
            "transform(usable.amount, a -> ln(a)) AS logs",
        )
    )
    periods, trend = _fit_national_trend(training_df)
    targets = start + np.arange(4)
    predict = _make_district_forecaster(
        periods, trend, targets, _extrapolate_trend(periods, trend, targets)
    )
    return (
        training_df.filter(f"size(earlier) >= {MIN_TRAINING_QUARTERS}")
        .select(
            *DISTRICT,
            map_from_entries("history").alias("amounts"),
            posexplode(predict("periods", "logs")).alias("step", "forecast"),
        )
        .selectExpr(
            *DISTRICT,
            f"int({year}) AS year",
            "step + 1 AS quarter",
            f"amounts[{start}L + step] AS actual",
            f"amounts[{start - 4}L + step] AS last_year_amount",
            "forecast",
        )
    )


def _fit_national_trend(training_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed periods and the cumulative median log change at each, starting at 0."""
    log_diffs_df = (
        training_df.selectExpr("periods", "logs", "posexplode(periods) AS (i, later)")
        .filter("i > 0")
        .selectExpr(
            "periods[i - 1] AS earlier", "later", "logs[i] - logs[i - 1] AS step"
        )
    )
    # Collects one row per pair of periods adjacent in some history, so the time range bounds it.
    medians = {
        (row.earlier, row.later): (row.lower + row.upper) / 2
        for row in find_middle_values(
            log_diffs_df, ["earlier", "later"], "step"
        ).collect()
    }
    periods = sorted({period for pair in medians for period in pair}) or [0]
    trend = np.cumsum(
        [0.0, *(medians.get(pair, 0.0) for pair in zip(periods, periods[1:]))]
    )
    return np.array(periods), trend


def _extrapolate_trend(
    periods: np.ndarray, trend: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Extrapolate to ``targets`` from the latest same quarter at median recent annual growth."""
    levels = dict(zip(periods, trend))
    yoy_changes = [
        levels[period] - levels[period - 4]
        for period in periods
        if period - 4 in levels
    ]
    growth = np.median(yoy_changes[-3:]) if yoy_changes else 0.0
    anchors = [
        max(periods[periods % 4 == target % 4], default=periods[-1])
        for target in targets
    ]
    return (
        np.array([levels[anchor] for anchor in anchors])
        + growth * (targets - anchors) / 4
    )


def _make_district_forecaster(
    periods: np.ndarray,
    trend: np.ndarray,
    targets: np.ndarray,
    national_forecast: np.ndarray,
) -> Callable[..., Column]:
    """Build a UDF that maps a district's periods and log values to its forecasts for ``targets``.

    All districts in an Arrow batch are fitted at once. Districts with no usable data get zeros.
    """

    @arrow_udf("array<double>")
    def predict(cell_periods: pa.Array, log_amounts: pa.Array) -> pa.Array:
        cell_counts = cell_periods.value_lengths().to_numpy()
        num_districts = len(cell_counts)
        district = np.repeat(np.arange(num_districts), cell_counts)
        period = cell_periods.flatten().to_numpy()
        time = period - targets[0]
        deviation = log_amounts.flatten().to_numpy() - np.interp(period, periods, trend)

        def weighted_sum(values: np.ndarray) -> np.ndarray:
            return np.bincount(district, weight * values, num_districts)

        weight = np.ones(len(period))
        for _ in range(_IRLS_ITERATIONS):
            total_weight = np.maximum(weighted_sum(1), np.finfo(float).tiny)
            mean_time = weighted_sum(time) / total_weight
            level = weighted_sum(deviation) / total_weight
            centred_time = time - mean_time[district]
            centred_dev = deviation - level[district]
            drift = weighted_sum(centred_time * centred_dev) / (
                weighted_sum(centred_time**2) + _DRIFT_PENALTY
            )
            residual = centred_dev - drift[district] * centred_time
            weight = 1 / (1 + (residual / _OUTLIER_SCALE) ** 2)

        season_idx = district * 4 + period % 4
        season_weight = (
            np.bincount(season_idx, weight, num_districts * 4) + _SEASON_PENALTY
        )
        seasonal = (
            np.bincount(season_idx, weight * residual, num_districts * 4)
            / season_weight
        ).reshape(num_districts, 4)
        district_trend = level[:, None] + drift[:, None] * (
            np.arange(4) - mean_time[:, None]
        )
        forecast = np.exp(
            np.minimum(national_forecast + district_trend + seasonal, _MAX_LOG_FORECAST)
        )
        forecast[cell_counts == 0] = 0
        return pa.ListArray.from_arrays(
            np.arange(num_districts + 1) * 4, forecast.ravel()
        )

    return predict
