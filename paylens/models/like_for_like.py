"""A national growth index that is not distorted by districts joining, leaving or skipping quarters.

The model is ``cell = district size * period level``, fitted to match every district total and
period total over the observed cells. This is the Poisson maximum-likelihood fit. Given the levels,
each size has a closed form, which leaves a concave problem with one unknown per period. Newton's
method converges in a few iterations, whereas alternating between sizes and levels can take
thousands if the periods are only weakly linked.

All work that scales with the number of districts runs in Spark. Each iteration collects two
period-by-period matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, inline, lit

from paylens.models.cells import read_district_histories
from paylens.runtime import pin
from paylens.schema import MONEY_TOTAL
from paylens.sources.warehouse import Source

# Newton's method converges quadratically, so a step this small leaves an error of about 1e-12.
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_PASSES = 200


def like_for_like_index(spark: SparkSession, source: Source) -> DataFrame:
    """Return each quarter's reporting district count, total value and index (starting at 100).

    Only positive cells are included. The index is null for periods that are not connected to the
    earliest one through a chain of shared districts.
    """
    positive_history_sql = "filter(history, cell -> cell.amount > 0) AS history"
    histories_df = pin(
        read_district_histories(spark, source).selectExpr(positive_history_sql)
    )
    period_totals_df = pin(
        histories_df.select(inline("history"))
        .groupBy("period")
        .agg(
            expr("count(*) AS districts"),
            F.sum("amount").cast(MONEY_TOTAL).alias("txn_amount"),
        )
    )
    levels = _fit_levels(histories_df, period_totals_df)
    level_map = create_map(*(lit(item) for pair in levels.items() for item in pair))
    return period_totals_df.select(
        expr("int(floor(period / 4)) AS year"),
        expr("int(pmod(period, 4) + 1) AS quarter"),
        "districts",
        "txn_amount",
        (100 * level_map.cast("map<bigint, double>")[col("period")]).alias(
            "index_value"
        ),
    )


def _fit_levels(
    histories_df: DataFrame, period_totals_df: DataFrame
) -> dict[int, float]:
    """Fit levels relative to the earliest period, for all periods connected to it."""
    totals = sorted(period_totals_df.collect())
    if not totals:
        return {}
    periods = np.array([row.period for row in totals])
    log_levels = np.log([float(row.txn_amount) / row.districts for row in totals])

    for _ in range(_MAX_PASSES):
        residuals, weights = _compute_residuals_and_weights(
            histories_df, periods, log_levels
        )
        connected = _reachable_from_first(weights > 0)
        # Hold the earliest level fixed, since only ratios of levels are identifiable.
        free = connected[1:]
        hessian = (np.diag(weights.sum(axis=1)) - weights)[np.ix_(free, free)]
        step = np.linalg.solve(hessian, residuals[free])
        # Damping by the step's range guarantees improvement and vanishes near convergence.
        step_range = np.ptp(np.append(step, 0))
        log_levels[free] += step * (
            np.log1p(step_range) / step_range if step_range else 1
        )
        if step_range < _CONVERGENCE_TOLERANCE:
            break
    else:
        raise RuntimeError(f"The levels had not settled after {_MAX_PASSES} passes.")
    return dict(
        zip(
            periods[connected].tolist(),
            np.exp(log_levels - log_levels[0])[connected].tolist(),
        )
    )


def _compute_residuals_and_weights(
    histories_df: DataFrame, periods: np.ndarray, log_levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each period's residual (actual minus fitted total) and the pairwise link weights.

    The fit allocates a district's total across its periods in proportion to their levels. Residuals
    are summed from the pairwise flows between periods under that allocation, because subtracting
    two grand totals would lose a small district to floating-point cancellation, even when it is the
    only link between two periods.
    """
    num_periods = len(periods)
    levels = np.exp(log_levels - log_levels.max())

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flows, weights = np.zeros((2, num_periods, num_periods))
        for batch in batches:
            observed_periods = batch.column("periods")
            rows = np.repeat(
                np.arange(len(batch)), observed_periods.value_lengths().to_numpy()
            )
            columns = np.searchsorted(periods, observed_periods.flatten().to_numpy())
            amounts = np.zeros((len(batch), num_periods))
            amounts[rows, columns] = batch.column("amounts").flatten().to_numpy()
            shares = (amounts > 0) * levels
            shares /= shares.sum(axis=1, keepdims=True)
            flows += amounts.T @ shares
            weights += (shares.T * amounts.sum(axis=1)) @ shares
        yield pa.record_batch(
            {
                "entry": np.arange(num_periods * num_periods),
                "ceded": flows.ravel(),
                "ties": weights.ravel(),
            }
        )

    # A district with fewer than two cells fits any levels, so it does not constrain them.
    multi_period_df = histories_df.filter("size(history) > 1")
    partial_sums_df = multi_period_df.selectExpr(
        "history.period AS periods", "CAST(history.amount AS array<double>) AS amounts"
    ).mapInArrow(sum_partition, "entry bigint, ceded double, ties double")
    sums = np.array(
        sorted(partial_sums_df.groupBy("entry").sum("ceded", "ties").collect())
    )
    _, flows, weights = sums.T.reshape(3, num_periods, num_periods)
    np.fill_diagonal(weights, 0)
    return (flows - flows.T).sum(axis=1), weights


def _reachable_from_first(adjacency: np.ndarray) -> np.ndarray:
    """Return the indices reachable from index 0, in ascending order."""
    reached = np.arange(len(adjacency)) == 0
    for _ in adjacency:
        reached |= adjacency[reached].any(axis=0)
    return np.flatnonzero(reached)
