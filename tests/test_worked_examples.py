"""Check analytics against hand-computed results on small inputs with ties, nulls and zero divisors."""

from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest
from paylens.analytics import (
    districts,
    pincodes,
    planning,
    regions,
    states,
    users,
    views,
)
from paylens.analytics.dashboard import dashboard_filter_options
from paylens.models.anomalies import district_anomalies
from paylens.operators.periods import PeriodFilter
from paylens.plans import history
from paylens.plans.incremental import restatement_report
from paylens.quality.reconciliation import layer_reconciliation
from tests import builders
from tests.builders import (
    START,
    make_transaction_payload,
    make_delivery,
    file_path,
    make_state_rows,
    write_warehouse,
)
from tests.comparison import as_tuples, assert_same_rows


@pytest.fixture
def tables(tmp_path):
    return partial(write_warehouse, tmp_path)


def make_payment_rows(*rows):
    """Build fact rows with a count of 1 from ``(state, year, quarter, label, amount)`` tuples."""
    return [(*row[:-1], 1, row[-1]) for row in rows]


def test_anomaly_score_uses_median_absolute_deviation(spark, tables):
    # Q1 log2 growth is 0, 1, 2, 3 and 12: median 2, median absolute deviation (MAD) 1.
    # Most Q2 growth values are equal, so the MAD is zero and no score can be computed.
    growth_factors = {1: (1, 2, 4, 8, 4096), 2: (2, 2, 2, 2, 4096)}
    rows = [
        ("a", 2023, quarter, name, 1)
        for quarter in growth_factors
        for name in [*"VWXYZ", None]
    ]
    rows += [
        ("a", 2024, q, name, factor)
        for q in growth_factors
        for name, factor in zip("VWXYZ", growth_factors[q])
    ]
    rows.append(("a", 2024, 1, None, 9e9))
    anomalies_df = district_anomalies(
        spark, tables(map_transaction=make_payment_rows(*rows))
    )
    assert_same_rows(anomalies_df, [("a", "Z", 2024, 1, 4096, 1, 10 / 1.4826)])


def test_scorecard_benchmarks_against_districts_with_both_metrics(spark, tables):
    source = tables(
        map_transaction=make_payment_rows(
            *(("a", 2024, 1, *values) for values in zip("XXYZ", (30, 30, 20, 0)))
        ),
        map_user=[("a", 2024, 1, "X", 5, 1)] * 2
        + [("a", 2024, 5, "X", 8, 1), ("a", 2024, 1, "Y", 0, 0)],
        map_insurance=make_payment_rows(
            ("a", 2024, 1, "X", 3), ("a", 2024, 1, "Z", 1), (None, 2024, 1, "X", 9)
        ),
    )
    assert_same_rows(
        districts.district_scorecard(spark, source).drop("state", "year"),
        [
            ("X", 60, 2, 3, 3, 10, 6.0, 5.0, 6 / 8),
            ("Y", 20, 1, 0, None, 0, None, None, None),
            ("Z", 0, 1, None, 1, None, None, None, None),
        ],
    )


def test_pareto_breaks_ties_by_name_with_nulls_last(spark, tables):
    district_amounts = [
        ("a", "X", 40),
        ("a", "Y", 20),
        ("a", None, 20),
        (None, "X", 20),
        ("b", "X", 5),
    ]
    rows = [
        (state, 2024, 1, name, amount)
        for state, name, amount in [*district_amounts, ("b", "Y", -5)]
    ]
    ranked_df = districts.district_pareto(
        spark, tables(map_transaction=make_payment_rows(*rows))
    )
    assert_same_rows(
        ranked_df.drop("amt"),
        [
            ("a", "X", 1, 1, 40, 40.0),
            ("a", "Y", 2, 1, 60, 60.0),
            ("a", None, 3, 2, 80, 80.0),
            (None, "X", 4, 3, 100, 100.0),
            ("b", "X", 5, 4, 105, 105.0),
            ("b", "Y", 6, 5, 100, 100.0),
        ],
    )


def test_leader_gap_breaks_ties_by_name_and_interpolates_median(spark, tables):
    rows = [
        ("a", 2024, 1, name, amount) for name, amount in zip("YXWV", (9, 9, "0.01", 0))
    ]
    rows += [("a", 2023, 5, "X", 4), ("a", 2025, 1, None, 7)]
    assert_same_rows(
        districts.district_leader_gap(
            spark, tables(map_transaction=make_payment_rows(*rows))
        ),
        [
            ("a", 2023, 5, 1, "X", 4, 4, 0, False),
            ("a", 2024, 1, 4, "X", 9, Decimal("4.505"), Decimal("4.495"), True),
        ],
    )


def test_fastest_districts_groups_by_name_and_requires_positive_baseline(spark, tables):
    first_year_rows = [("a", "X", 1000), ("b", "X", 1000), ("a", None, 1000)]
    first_year_rows += [("a", "Gone", 5), ("a", "New", 0)]
    last_year_rows = [("a", "X", 2001), ("a", None, 1001), ("a", "New", 9)]
    rows_by_year = {2020: first_year_rows, 2024: last_year_rows}
    rows = [
        (state, year, 1, *values)
        for year in rows_by_year
        for state, *values in rows_by_year[year]
    ]
    fastest_df = districts.fastest_districts(
        spark, tables(map_transaction=make_payment_rows(*rows))
    )
    assert_same_rows(fastest_df, [(1, "X", 0.1), (2, None, 0.1), (3, "Gone", None)])


def test_restatement_report_classifies_each_change_type(spark, tables):
    payload = builders.districts(same=(2, 10), recount=(2, 5), new=(1, 3))
    payload["hoverDataList"].append({"name": None, "metric": [builders.metric(1, 8)]})
    existing_rows = [
        ("a", 2024, 1, name, 5) for name in ("Same", "Same", "Recount", "Gone", None)
    ]
    deliveries = [
        make_delivery(file_path("map/transaction/hover", quarter=q), payload)
        for q in (1, 2)
    ]
    report_df = restatement_report(
        spark,
        tables(map_transaction=make_payment_rows(*existing_rows), raw_files=deliveries),
    )
    assert_same_rows(
        report_df.drop("state", "year", "quarter"),
        [
            ("Same", 2, 10, 2, 10, 0, "same"),
            ("Recount", 1, 5, 2, 5, 0, "changed"),
            ("Gone", 1, 5, None, None, -5, "removed"),
            ("New", None, None, 1, 3, 3, "added"),
            (None, 1, 5, 1, 8, 3, "changed"),
        ],
    )


def test_layer_reconciliation_requires_matching_counts_and_amounts(spark, tables):
    state_totals = [(state, 2024, 1, "c", 10) for state in ("a", "b", "c", None)]
    district_amounts = [("a", None, 10), ("b", "X", 5), ("b", "X", 5), ("d", "X", 4)]
    rows = [(state, 2024, 1, name, amount) for state, name, amount in district_amounts]
    source = tables(
        agg_transaction=make_payment_rows(*state_totals),
        map_transaction=make_payment_rows(*rows),
    )
    reconciliation_df = layer_reconciliation(spark, source)
    assert_same_rows(
        reconciliation_df.drop("year", "quarter"),
        [
            ("a", 1, 10, 1, 10, 0, "match"),
            ("b", 1, 10, 2, 10, 0, "mismatch"),
            ("c", 1, 10, None, None, 10, "state_only"),
            ("d", None, None, 1, 4, -4, "district_only"),
        ],
    )


def test_hotspot_overlap_counts_distinct_non_empty_pincodes(spark, tables):
    transaction_rows = [
        ("a", 2024, 1, pincode, 1) for pincode in ("01", "01", "02", "", None)
    ]
    user_rows = [("a", 2024, 1, pincode, 1) for pincode in ("01", "1", "03", "", None)]
    source = tables(
        top_transaction_pincode=make_payment_rows(
            *transaction_rows, ("a", 2024, 2, "01", 1)
        ),
        top_user_pincode=user_rows,
    )
    overlap_df = pincodes.pincode_hotspot_overlap(spark, source)
    assert as_tuples(overlap_df) == [("a", 2024, 1, 2, 3, 1, 0.25)]


def test_signup_heavy_states_uses_strict_median_thresholds(spark, tables):
    # The medians are 30 users and 2 opens per user, excluding zero-user and unknown states.
    state_metrics = {
        "a": (10, 30),
        "b": (20, 80),
        "c": (30, 30),
        "d": (40, 80),
        "e": (50, 75),
    }
    state_metrics |= {"f": (0, 9), "x": (99, 0)}
    rows = [(state, 2024, 2, *metrics) for state, metrics in state_metrics.items()]
    source = tables(
        dim_state=make_state_rows(*"abcdef"), agg_user=[*rows, ("a", 2023, 4, 900, 0)]
    )
    assert as_tuples(users.signup_heavy_states(spark, source)) == [("e", "E", 50, 1.5)]


def test_category_mix_handles_ties_and_zero_totals(spark, tables):
    category_amounts = [
        ("a", "x", 30),
        ("a", None, 10),
        ("b", "x", 40),
        ("c", "x", 0),
        ("unknown", "x", 99),
    ]
    rows = [
        (state, 2024, 1, category, amount)
        for state, category, amount in category_amounts
    ]
    source = tables(
        dim_state=make_state_rows(*"abc"), agg_transaction=make_payment_rows(*rows)
    )
    assert_same_rows(
        states.state_category_mix(spark, source),
        [
            ("a", "x", 30, 75.0, 87.5, 6 / 7, 1),
            ("a", None, 10, 25.0, 12.5, 2.0, 1),
            ("b", "x", 40, 100.0, 87.5, 8 / 7, 1),
            ("c", "x", 0, None, 87.5, None, 3),
        ],
    )


def test_region_growth_ranks_ties_equally_and_is_null_for_zero_baseline(spark, tables):
    amounts_by_year = {2020: (10, 30, 0), 2022: (20, 60, 20)}
    rows = [
        (s, year, 1, "c", amount)
        for year in amounts_by_year
        for s, amount in zip("abc", amounts_by_year[year])
    ]
    source = tables(
        dim_state=[(s, s, s.upper(), "z") for s in "abc"],
        agg_transaction=make_payment_rows(*rows),
    )
    assert_same_rows(
        regions.region_trend(spark, source).filter("year = 2022 OR region = 'A'"),
        [
            ("A", 2020, 10, 25.0, None, None, None),
            ("A", 2022, 20, 20.0, -5.0, 100.0, 1),
            ("B", 2022, 60, 60.0, -15.0, 100.0, 1),
            ("C", 2022, 20, 20.0, 20.0, None, None),
        ],
    )


def test_brand_share_year_over_year_comparison_is_null_safe(spark, tables):
    brand_counts = [
        (2023, 1, None, 1),
        (2023, 1, "x", 3),
        (2024, 1, None, 5),
        (2024, 1, "y", 5),
    ]
    brand_counts += [(2023, 2, "x", 0), (2024, 2, "x", 7)]
    source = tables(agg_user_device=[("a", *row, 0) for row in brand_counts])
    trend_df = users.brand_share_trend(spark, source)
    expected_shares = [
        (25.0, None),
        (75.0, None),
        (50.0, 25.0),
        (50.0, None),
        (None, None),
        (100.0, None),
    ]
    assert_same_rows(
        trend_df, [(*row, *share) for row, share in zip(brand_counts, expected_shares)]
    )


def test_headroom_benchmarks_against_first_of_tied_top_states(spark, tables):
    state_metrics = {"a": (100, 10), "b": (100, 5), "c": (12, 4), "d": (500, 0)}
    source = tables(
        dim_state=make_state_rows(*state_metrics),
        agg_transaction=make_payment_rows(
            *((state, 2024, 1, "c", state_metrics[state][0]) for state in state_metrics)
        ),
        agg_user=[
            *((s, 2024, 1, state_metrics[s][1], 0) for s in state_metrics),
            ("a", 2024, 5, 1, 0),
        ],
    )
    headroom_df = planning.regional_headroom(spark, source).select(
        "state", "champion", "headroom"
    )
    assert_same_rows(headroom_df, [("a", "a", 0.0), ("b", "a", 0.0), ("c", "a", 28.0)])


def test_mix_drift_uses_exact_one_and_four_quarter_lags(spark, tables):
    category_amounts = [
        (2023, 1, None, 1),
        (2023, 1, "x", 3),
        (2023, 4, "x", 5),
        (2024, 1, None, 1),
    ]
    category_amounts += [(2024, 1, "x", 1), (2024, 2, "x", 0), (2024, 5, "x", 9)]
    source = tables(
        agg_transaction=make_payment_rows(*(("a", *row) for row in category_amounts))
    )
    assert_same_rows(
        planning.category_mix_drift(spark, source).filter("year = 2024").drop("year"),
        [
            (1, None, 50.0, None, 25.0),
            (1, "x", 50.0, -50.0, -25.0),
            (2, "x", None, None, None),
        ],
    )


def test_market_shares_sum_to_100_percent(spark, sample):
    ranking_df = states.state_ranking(spark, sample, PeriodFilter())
    total_share, state_count = ranking_df.selectExpr(
        "sum(market_share_pct)", "count(*)"
    ).first()
    assert total_share == pytest.approx(100, abs=0.005 * state_count)


def test_filter_options_include_only_periods_with_data(spark, tables):
    rows = make_payment_rows(
        ("a", 2024, 5, "c", 1), (None, 2020, 1, None, 0), ("a", 2024, 1, "c", 1)
    )
    assert_same_rows(
        dashboard_filter_options(spark, tables(agg_transaction=rows)),
        [("year", 1, 2020), ("year", 2, 2024), ("quarter", 1, 1), ("quarter", 2, 5)],
    )


def test_growth_bridge_decomposes_into_volume_mix_ticket_and_residual(spark, tables):
    # Volume grows from 20 payments averaging 25 to 30 payments, worth 900 at prior ticket sizes of 10 and 40.
    prior_rows = [
        ("a", 2023, 1, *values)
        for values in (("x", 10, 100), (None, 10, 400), ("y", 0, 7))
    ]
    current_rows = [
        ("a", 2024, 1, "x", 10, 120),
        ("a", 2024, 2, None, 20, 900),
        ("a", 2024, 1, "z", 1, 2),
    ]
    rounding_rows = [
        ("b", 2023, 1, "x", 2, 1),
        ("b", 2024, 1, "x", 1, 1),
        ("b", 2026, 1, "x", 1, 1),
    ]
    zero_count_rows = [
        (state, year, 1, "x", 0, year - 2020)
        for state in ("c", None)
        for year in (2023, 2024)
    ]
    assert_same_rows(
        planning.value_growth_bridge(
            spark,
            tables(
                agg_transaction=prior_rows
                + current_rows
                + rounding_rows
                + zero_count_rows
            ),
        ),
        [
            ("a", 2024, 515, 250.0, 150.0, 120.0, -5),
            ("b", 2024, 0, -1.0, 0.0, 1.0, 0),
            ("c", 2024, 1, 0.0, 0.0, 0.0, 1),
        ],
    )


def test_profile_shares_include_unknown_states_in_denominator(spark, tables):
    source = tables(
        dim_state=[*make_state_rows("a", "b"), ("a2", "A", "North", "Hills")],
        agg_transaction=[
            ("a", 2024, 5, "c", 4, 10),
            ("b", 2024, 1, "c", 0, 10),
            (None, 2024, 5, None, 1, 30),
        ],
        agg_insurance=[("a2", 2024, 1, 2, 3)],
    )
    assert_same_rows(
        views.state_profiles(spark, source).drop("region"),
        [
            ("A", 2, 2.5, 10, 20.0, 25.0, 2, 3),
            ("B", 1, None, 10, 20.0, None, None, None),
        ],
    )


def test_revision_is_valid_until_metrics_change_or_are_removed(spark, tables):
    payloads = {
        0: make_transaction_payload(x=(1, 5), y=(1, 1)),
        0.5: make_transaction_payload(x=(1, 5)),
        7: b"",
    }
    payloads |= {
        8: make_transaction_payload(x=(1, 5)),
        30: make_transaction_payload(x=(2, 5)),
        31: make_transaction_payload(x=(2, 5)),
    }
    deliveries = [
        make_delivery(file_path("aggregated/transaction"), payloads[hour], hour)
        for hour in payloads
    ]

    history_df = history.revision_history(
        spark, tables(raw_files=[*reversed(deliveries), deliveries[0]])
    )

    def to_timestamp(hour):
        return None if hour is None else START + timedelta(hours=hour)

    expected_revisions = [
        ("x", 1, 0, 7),
        ("y", 1, 0, 0.5),
        ("x", 1, 8, 30),
        ("x", 2, 30, None),
    ]
    assert_same_rows(
        history_df.select("category", "txn_count", "valid_from", "valid_to"),
        [
            (category, count, to_timestamp(start), to_timestamp(end))
            for category, count, start, end in expected_revisions
        ],
    )
    counts_as_of = [
        as_tuples(
            history.revisions_as_of(history_df, to_timestamp(h)).select("txn_count")
        )
        for h in (1, 7, 30)
    ]
    assert counts_as_of == [[(1,)], [], [(2,)]]
