"""Pincode rankings and concentration metrics.

Pincodes are strings, so leading zeros matter. The tables hold only each state's top ten pincodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from paylens.functions.arithmetic import ratio, rounded_percent
from paylens.operators.periods import FILTER_COLUMNS, PeriodFilter, sum_per_filter
from paylens.operators.places import top_n_per_state
from paylens.operators.ranking import largest_first, top_n, top_n_per_group
from paylens.operators.totals import combine_single_rows, union_by_name, sum_by, sums
from paylens.schema import STATE_PERIOD
from paylens.sources.warehouse import Source, read_table, read_tables


def top_pincodes(
    spark: SparkSession,
    source: Source,
    period: PeriodFilter | None = None,
    limit: int = 20,
) -> DataFrame:
    """Return the top pincodes nationwide by transaction value, for one or all period filters."""
    transactions = read_table(spark, source, "top_transaction_pincode")
    totals = sum_per_filter(
        transactions, period, ["pincode"], "txn_amount", "txn_count"
    )
    ranked = top_n_per_group(
        totals, FILTER_COLUMNS, limit, "txn_amount", ties=["pincode"]
    )
    return ranked.select(
        *FILTER_COLUMNS, "position", "pincode", "txn_amount", "txn_count"
    )


def top_pincodes_per_state(
    spark: SparkSession, source: Source, limit: int = 5
) -> DataFrame:
    """Return the top pincodes by all-time transaction value for each state in ``dim_state``."""
    transactions, states = read_tables(
        spark, source, "top_transaction_pincode", "dim_state"
    )
    return top_n_per_state(transactions, states, "pincode", limit)


def top_pincodes_by_users(
    spark: SparkSession, source: Source, limit: int = 20
) -> DataFrame:
    """Return the top pincodes by registered users, summing the snapshot counts of all periods."""
    totals = sum_by(
        read_table(spark, source, "top_user_pincode"), ["pincode"], "registered_users"
    )
    return top_n(totals, limit, largest_first("registered_users", "pincode"))


def pincode_concentration(
    spark: SparkSession, source: Source, limit: int = 50
) -> DataFrame:
    """Compute the top ``limit`` pincodes' share of total pincode transaction value."""
    transactions = read_table(spark, source, "top_transaction_pincode")
    totals = sum_by(transactions, ["pincode"], amt="txn_amount")
    metrics = combine_single_rows(
        totals.agg(expr("count(*) AS pincodes"), *sums(totals, total_amount="amt")),
        sum_by(totals.orderBy(desc("amt")).limit(limit), [], top_fifty_amount="amt"),
    )
    share = rounded_percent("top_fifty_amount", "total_amount")
    return metrics.withColumn("top_fifty_share", share)


def pincode_hotspot_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the overlap between the top pincodes by value and by users, per state and quarter.

    ``overlap`` is the Jaccard similarity of the two lists, for state-periods that have both.
    """
    transactions, users = read_tables(
        spark, source, "top_transaction_pincode", "top_user_pincode"
    )
    tagged_pincodes = union_by_name(
        [
            transactions.selectExpr(*STATE_PERIOD, "pincode", "true AS by_value"),
            users.selectExpr(*STATE_PERIOD, "pincode", "false AS by_value"),
        ]
    )
    union_size_expr = "value_pincodes + user_pincodes - shared_pincodes"
    return (
        tagged_pincodes.filter("state IS NOT NULL AND pincode != ''")
        .groupBy(*STATE_PERIOD, "pincode")
        .agg(expr("any(by_value) AS by_value"), expr("any(NOT by_value) AS by_users"))
        .groupBy(*STATE_PERIOD)
        .agg(
            expr("count_if(by_value) AS value_pincodes"),
            expr("count_if(by_users) AS user_pincodes"),
            expr("count_if(by_value AND by_users) AS shared_pincodes"),
        )
        .filter("value_pincodes > 0 AND user_pincodes > 0")
        .withColumn("overlap", ratio("shared_pincodes", union_size_expr))
    )
