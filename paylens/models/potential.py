"""Estimate expected insurance premium from payments and users to find under-insured districts.

A ridge regression predicts log premium per user from ticket size, payments per user and user count.
It is cross-fitted: districts are assigned to folds by a hash of their name, and each is predicted
by a model trained on the other folds, so its own premium never leaks into its prediction. One
aggregation yields every fold's Gram matrix; only those small matrices are collected to the driver.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from paylens.operators.places import identified
from paylens.operators.totals import scalar_aggregate, union_by_name, sum_by
from paylens.runtime import pin
from paylens.schema import DISTRICT
from paylens.sources.warehouse import Source, read_tables

_NUM_FOLDS = 64
_RIDGE_PENALTY = 0.1

_PREDICTORS = (
    "1D",
    "ln(double(txn_amount) / txn_count)",
    "ln(txn_count / registered_users)",
    "ln(registered_users)",
)
_TERMS = (*_PREDICTORS, "ln(double(premium) / registered_users)")
# Clips the log rate so that predictions stay positive and finite for extreme inputs.
_MAX_LOG_RATE = 50


def insurance_potential(spark: SparkSession, source: Source) -> DataFrame:
    """Return actual premium, expected premium and shortfall for each active district.

    Uses the latest year with insurance data. A positive ``shortfall`` means the district buys less
    insurance than comparable ones.
    """
    payments_df, users_df, insurance_df = read_tables(
        spark, source, "map_transaction", "map_user", "map_insurance"
    )
    facts_df = identified(union_by_name([payments_df, users_df, insurance_df]))
    latest_df = facts_df.filter(
        col("year") == scalar_aggregate(insurance_df, "max(year)")
    )
    activity_cols = ("txn_amount", "txn_count", "registered_users")
    districts_df = pin(
        sum_by(latest_df, DISTRICT, *activity_cols, premium="premium_amount")
        .filter(" AND ".join(f"{measure} > 0" for measure in activity_cols))
        .selectExpr("*", f"int(pmod(xxhash64(state, district), {_NUM_FOLDS})) AS fold")
    )
    gram_matrices = _compute_gram_matrices(districts_df.filter("premium > 0"))
    models = [
        _solve_ridge(np.delete(gram_matrices, fold, axis=0).sum(axis=0))
        for fold in range(_NUM_FOLDS)
    ]
    log_rate_sql = " + ".join(
        f"array({', '.join(f'{coef}D' for coef in fold_coefs)})[fold] * {predictor}"
        for predictor, fold_coefs in zip(_PREDICTORS, np.transpose(models))
    )
    rate_sql = (
        f"exp(greatest(least({log_rate_sql}, {_MAX_LOG_RATE}), -{_MAX_LOG_RATE}))"
    )
    return districts_df.selectExpr(
        *DISTRICT,
        "registered_users",
        "premium",
        f"registered_users * {rate_sql} AS expected_premium",
    ).selectExpr("*", "expected_premium - coalesce(double(premium), 0) AS shortfall")


def _compute_gram_matrices(training_df: DataFrame) -> np.ndarray:
    """Compute each fold's Gram matrix of the terms. Decimal sums keep the result deterministic."""
    index_pairs = list(combinations_with_replacement(range(len(_TERMS)), 2))
    sum_exprs = [
        f"sum(CAST(term[{i}] * term[{j}] AS decimal(18,12)))" for i, j in index_pairs
    ]
    fold_sums_df = (
        training_df.selectExpr("fold", f"array({', '.join(_TERMS)}) AS term")
        .groupBy("fold")
        .agg(expr(f"array({', '.join(sum_exprs)})"))
    )
    gram_matrices = np.zeros((_NUM_FOLDS, len(_TERMS), len(_TERMS)))
    for fold, values in fold_sums_df.collect():
        for (i, j), value in zip(index_pairs, values):
            gram_matrices[fold, i, j] = gram_matrices[fold, j, i] = value
    return gram_matrices


def _solve_ridge(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the ridge coefficients, or zeros (one rupee per user) if there is no training data."""
    if gram_matrix[0, 0] == 0:
        return np.zeros(len(_PREDICTORS))
    penalty = np.diag([0, *[_RIDGE_PENALTY] * (len(_PREDICTORS) - 1)])
    return np.linalg.solve(gram_matrix[:-1, :-1] + penalty, gram_matrix[:-1, -1])
