"""Approximate distinct counts and quantiles computed from compact, mergeable sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, percentile_approx

from paylens.operators.places import identified
from paylens.operators.totals import union_by_name, sum_by
from paylens.runtime import pin
from paylens.schema import DISTRICT, MONEY_TOTAL, PERIOD
from paylens.sources.warehouse import Source, read_table, read_tables

# 2**14 registers give HyperLogLog a standard error of about 0.8%.
_REGISTER_BITS = 14
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Rupee amounts below this limit keep paisa precision when cast to double.
_EXACT_DOUBLE_LIMIT = 10**13


def approx_coverage_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct state, district and pincode counts per year and overall (null year)."""
    districts, pincodes = read_tables(
        spark, source, "map_transaction", "top_transaction_pincode"
    )
    return union_by_name(
        [
            _estimate_distinct_per_year(
                districts, {"state": ["state"], "district": DISTRICT}
            ),
            _estimate_distinct_per_year(pincodes, {"pincode": ["pincode"]}),
        ]
    )


def _estimate_distinct_per_year(
    facts: DataFrame, entity_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build yearly HLL sketches for each entity in one scan and merge them for the overall count."""

    def build_sketch_expr(entity: str, key_columns: Sequence[str]) -> str:
        # Hash the key to support composite keys and empty strings, which the sketch would ignore.
        not_null_condition = " AND ".join(
            f"{column} IS NOT NULL" for column in key_columns
        )
        key_hash_expr = (
            f"IF({not_null_condition}, xxhash64({', '.join(key_columns)}), NULL)"
        )
        return f"hll_sketch_agg({key_hash_expr}, {_REGISTER_BITS}) AS {entity}"

    yearly_sketches = facts.groupBy("year").agg(
        expr("count(*) AS row_count"),
        *(expr(build_sketch_expr(*entity)) for entity in entity_keys.items()),
    )
    merged_sketches = yearly_sketches.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        *(f"hll_union_agg({entity}) AS {entity}" for entity in entity_keys),
    )
    return (
        union_by_name([yearly_sketches, merged_sketches])
        .unpivot(["year", "row_count"], list(entity_keys), "entity", "sketch")
        .selectExpr(
            "entity", "year", "hll_sketch_estimate(sketch) AS estimate", "row_count"
        )
    )


def approx_district_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (10, 50, 80, 90, 99),
) -> DataFrame:
    """Estimate percentiles of district value per quarter. Each result is an actual district total."""
    transactions = identified(read_table(spark, source, "map_transaction"))
    district_totals = sum_by(
        transactions, [*PERIOD, *DISTRICT], amount="txn_amount"
    ).selectExpr(*PERIOD, "amount", "double(amount) AS estimate")
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = pin(
        district_totals.groupBy(*PERIOD)
        .agg(
            expr("count(*) AS districts"),
            percentile_approx("estimate", probabilities, _QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
        .selectExpr(*PERIOD, "districts", "inline(arrays_zip(percentile, estimate))")
    )
    amount_expr = f"CAST(estimate AS {MONEY_TOTAL})"
    if not quantiles.filter(f"abs(estimate) >= {_EXACT_DOUBLE_LIMIT}").isEmpty():
        # The sketch uses doubles, which lose paisa precision on very large values, so join back
        # for the exact amount. The broadcast side has only one row per period and percentile.
        join_keys = [*PERIOD, "estimate"]
        matched_totals = district_totals.join(
            broadcast(quantiles), join_keys, "left_semi"
        )
        quantiles = quantiles.join(
            matched_totals.groupBy(*join_keys).agg(expr("min(amount) AS exact")),
            join_keys,
        )
        amount_expr = "exact"
    return quantiles.selectExpr(
        *PERIOD, "percentile", "districts", f"{amount_expr} AS amount"
    )
