"""Completeness and cross-table consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from paylens.operators.periods import VALID_QUARTER
from paylens.operators.places import identified
from paylens.operators.ranking import top_n_per_group
from paylens.operators.totals import scalar_aggregate, union_by_name, sum_by
from paylens.quality.gate import CORE_FACTS
from paylens.runtime import pin
from paylens.schema import FACTS, MONEY_TOTAL, STATE_PERIOD
from paylens.sources.warehouse import Source, read_table, read_tables


def coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the loaded quarters for which a known state has no rows in a core fact table.

    ``kind`` is ``never`` if the state has no data, ``before_first`` or ``after_last`` if the gap is
    outside its reporting range, and ``hole`` if it is inside. Gaps are the set difference between
    the table's and the state's periods. Both sets are bounded by the number of calendar quarters,
    and only the missing periods are exploded into rows.
    """
    state_periods = union_by_name(
        read_table(spark, source, name)
        .filter(VALID_QUARTER)
        .selectExpr(
            f"'{name}' AS table_name", "state", "year * 4L + quarter - 1 AS period"
        )
        for name in CORE_FACTS
    )
    reported_periods = pin(
        state_periods.distinct()
        .groupBy("table_name", "state")
        .agg(expr("collect_list(period) periods"))
    )
    loaded_periods = (
        reported_periods.selectExpr("table_name", "explode(periods) AS period")
        .groupBy("table_name")
        .agg(expr("collect_set(period) AS loaded"))
    )
    return (
        read_table(spark, source, "dim_state")
        .withColumn(
            "tables",
            scalar_aggregate(
                loaded_periods, "collect_list(struct(table_name, loaded))"
            ),
        )
        .selectExpr("state", "inline(tables)")
        .join(reported_periods, ["table_name", "state"], "left")
        .selectExpr(
            "*", "explode(array_except(loaded, coalesce(periods, array()))) AS gap"
        )
        .selectExpr(
            "table_name",
            "state",
            "int(floor(gap / 4)) AS year",
            "int(pmod(gap, 4) + 1) AS quarter",
            """CASE WHEN periods IS NULL THEN 'never'
                    WHEN gap < array_min(periods) THEN 'before_first'
                    WHEN gap > array_max(periods) THEN 'after_last'
                    ELSE 'hole' END AS kind""",
        )
    )


def unknown_states(spark: SparkSession, source: Source) -> DataFrame:
    """Return fact table state slugs missing from ``dim_state``, to diagnose a failed quality gate.

    Slugs are tokenized ignoring case and punctuation, with ``&`` treated as ``and``. ``candidates``
    counts the known slugs with identical tokens (``match_kind`` is ``same``) or, failing that, the
    ones that form the longest token prefix of the unknown slug (``extra_words``). ``likely_state``
    is null unless there is exactly one candidate, which distinguishes misspellings from states
    that are missing from the dimension.
    """
    states = read_table(spark, source, "dim_state")
    state_references = union_by_name(
        read_table(spark, source, name).selectExpr("state", f"'{name}' AS table_name")
        for name in FACTS
    )
    tokens_expr = r"regexp_extract_all(replace(lower(state), '&', ' and '), r'([\p{L}\p{M}\p{N}]+)')"
    unknown_prefixes = (
        state_references.filter("state IS NOT NULL")
        .groupBy("state")
        .agg(
            expr("count(*) AS fact_rows"), expr("count(DISTINCT table_name) AS tables")
        )
        .join(states, "state", "left_anti")
        .selectExpr("*", f"{tokens_expr} AS own")
        .selectExpr("*", "explode(sequence(least(1, size(own)), size(own))) AS kept")
        .selectExpr("*", "array_join(slice(own, 1, kept), ' ') AS words")
    )
    known_slugs = states.groupBy(expr(f"array_join({tokens_expr}, ' ') AS words")).agg(
        expr("count(*) AS slugs"), expr("min(state) AS slug")
    )
    match_expr = (
        "struct(kept, IF(kept = size(own), 'same', 'extra_words') AS kind, slugs, slug)"
    )
    return (
        unknown_prefixes.join(known_slugs, "words", "left")
        .groupBy("state", "fact_rows", "tables")
        .agg(expr(f"max({match_expr}) FILTER (WHERE slugs > 0) AS fit"))
        .selectExpr(
            "* EXCEPT (fit)",
            "IF(fit.slugs = 1, fit.slug, NULL) AS likely_state",
            "fit.kind AS match_kind",
            "coalesce(fit.slugs, 0) AS candidates",
        )
    )


def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each state's quarterly transaction totals against the sum of its districts."""
    by_state, by_district = read_tables(
        spark, source, "agg_transaction", "map_transaction"
    )
    layers = union_by_name(
        facts.selectExpr(
            *STATE_PERIOD, f"txn_count {layer}_count", f"txn_amount {layer}_amount"
        )
        for layer, facts in (("state", by_state), ("district", by_district))
    )
    measures = ("state_count", "state_amount", "district_count", "district_amount")
    gap_expr = "coalesce(state_amount, 0) - coalesce(district_amount, 0)"
    return sum_by(
        layers.filter("state IS NOT NULL"), STATE_PERIOD, *measures
    ).selectExpr(
        "*",
        f"CAST({gap_expr} AS {MONEY_TOTAL}) AS amount_gap",
        """CASE WHEN district_count IS NULL THEN 'state_only'
                WHEN state_count IS NULL THEN 'district_only'
                WHEN state_count = district_count AND state_amount = district_amount THEN 'match'
                ELSE 'mismatch' END AS status""",
    )


def top_list_check(spark: SparkSession, source: Source, size: int = 10) -> DataFrame:
    """Validate each published top-N district list against the full district data.

    Counts the districts that are ``missing`` from a list, are ``unexpected`` on it, or have a
    mismatched amount (``value_differs``).
    """
    published, all_districts = map(
        identified,
        read_tables(spark, source, "top_transaction_district", "map_transaction"),
    )
    group_keys = [*STATE_PERIOD, "district"]
    district_totals = sum_by(all_districts, group_keys, expected="txn_amount")
    expected = top_n_per_group(
        district_totals, STATE_PERIOD, size, "expected", ties=["district"]
    )
    combined = union_by_name(
        [published.withColumnRenamed("txn_amount", "published"), expected]
    )
    return (
        sum_by(combined, group_keys, "published", "expected")
        .groupBy(*STATE_PERIOD)
        .agg(
            expr("count(published) AS listed"),
            expr("count_if(published IS NULL) AS missing"),
            expr("count_if(expected IS NULL) AS unexpected"),
            expr("count_if(published != expected) AS value_differs"),
        )
        .filter("listed > 0")
        .selectExpr("*", "missing + unexpected + value_differs = 0 AS passed")
    )
