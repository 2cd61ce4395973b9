"""Test analytics edge cases on small datasets with hand-computed expected results."""

import pytest
from pyspark.errors import AnalysisException, ParseException

from paylens.analytics import (
    districts,
    districts_sql,
    national,
    planning,
    regions,
    states,
    views,
)
from paylens.analytics.dashboard import Dashboard
from paylens.sources.warehouse import read_table
from tests.builders import make_state_rows, write_warehouse
from tests.comparison import as_tuples, assert_matches_sql, assert_same_rows
from tests.settings import session_settings


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    """Build a warehouse with transaction totals a=5, b=5, c=3 and unknown=7, none in 2021."""
    return write_warehouse(
        tmp_path_factory.mktemp("small"),
        dim_state=make_state_rows("a", "b", "c", "idle"),
        agg_transaction=[
            ("b", 2020, 4, "Merchant payments", 8, 1),
            ("c", 2020, 4, "Recharge & bill payments", 0, 3),
            ("b", 2022, 1, "Merchant payments", 32, 4),
            ("a", 2022, 1, "Recharge & bill payments", 1, 5),
            ("unknown", 2022, 1, "Merchant payments", 1, 7),
        ],
        agg_user=[("a", 2021, 3, 40, 100), ("a", 2021, 4, 20, 50)],
        agg_user_device=[
            ("a", 2021, 4, "Acme", 1, None),
            ("a", 2021, 4, "Bolt", 799, None),
        ],
        agg_insurance=[("a", 2022, 1, 4, 2), ("b", 2022, 1, 1, 6)],
        map_transaction=[
            (state, 2022, 1, name, 2, 5) for state in "ab" for name in "XYZ"
        ]
        + [("c", 2020, 4, "X", 1, 20)],
        top_transaction_pincode=[("a", 2022, 1, "01", 1, 2), ("a", 2020, 4, "1", 1, 3)],
    )


def test_ties_share_rank_and_running_total(spark, small):
    assert_same_rows(
        states.state_pareto(spark, small),
        [
            ("A", 5, 1, 25.0, 10, 76.92),
            ("B", 5, 1, 25.0, 10, 76.92),
            ("C", 3, 3, 15.0, 13, 100.0),
        ],
    )


def test_unknown_states_count_only_in_national_shares(spark, small):
    all_time_df = regions.region_share(spark, small).filter(
        "filter_year <=> filter_quarter"
    )
    assert as_tuples(all_time_df.select("pct_share", "national_pct")) == [(100.0, 65.0)]


def test_row_and_period_uplift_differ_for_uneven_quarter_row_counts(spark, small):
    q4_row = national.quarter_seasonality(spark, small).filter("quarter = 4").first()
    assert (q4_row.row_uplift_pct, q4_row.period_uplift_pct) == (-62.5, -75.0)


@pytest.mark.parametrize("array_limit", [0, 10])
def test_medians_of_skewed_state_periods_match_reference_sql(spark, odd, array_limit):
    gaps_df = districts.district_leader_gap(spark, odd, array_limit)
    assert_matches_sql(gaps_df, districts_sql.DISTRICT_LEADER_GAP, odd)


def test_avg_ticket_ties_are_broken_by_name(spark, tmp_path):
    rows = [("a", 2024, 1, "c", 3, "0.30"), ("b", 2024, 1, "c", 1, "0.10")]
    source = write_warehouse(
        tmp_path, dim_state=make_state_rows("a", "b"), agg_transaction=rows
    )
    assert_same_rows(
        states.state_avg_ticket(spark, source), [("A", 0.1, 1), ("B", 0.1, 2)]
    )


def test_growth_targets_use_national_growth_rate(spark, small):
    assert_same_rows(
        planning.state_growth_targets(spark, small),
        [
            ("b", "B", 100.0, 100.0, 4, 4.0, 0.0),
            ("c", "C", -100.0, 100.0, 0, 12.0, 12.0),
        ],
    )


def test_purely_seasonal_series_is_flat_after_adjustment(spark, tmp_path):
    amounts = {1: 80, 2: 90, 3: 100, 4: 130}
    rows = [
        ("a", year, q, "c", 1, amounts[q])
        for year in (2022, 2023, 2024)
        for q in amounts
    ]

    source = write_warehouse(tmp_path, agg_transaction=rows)
    trend_df = planning.seasonally_adjusted_trend(spark, source)

    assert_same_rows(
        trend_df.select("quarter", "seasonal_factor", "adjusted_amount"),
        [(quarter, value / 100, 100.0) for quarter, value in amounts.items()] * 3,
    )


def test_accepts_dataframe_mapping_as_warehouse(spark, small):
    recent_df = read_table(spark, small, "agg_transaction").filter("year = 2022")
    assert as_tuples(national.peak_quarters(spark, {"agg_transaction": recent_df})) == [
        (2022, 1, 16, True)
    ]


def test_results_do_not_depend_on_ansi_mode(spark, odd):
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_matches_sql(
            districts.display_labels(spark, odd), districts_sql.DISPLAY_LABELS, odd
        )


@pytest.mark.parametrize(
    ("year", "quarter", "expected"),
    [
        (
            None,
            None,
            [("A", 38.46, 5.0, 1), ("B", 38.46, 0.12, 1), ("C", 23.08, None, 3)],
        ),
        (2022, 0, [("A", 55.56, 5.0, 1), ("B", 44.44, 0.12, 2)]),
        (None, 4, [("C", 75.0, None, 1), ("B", 25.0, 0.12, 2)]),
        (2022, 4, []),
    ],
)
def test_dashboard_ranks_states_within_period_filter(
    spark, small, year, quarter, expected
):
    dashboard = Dashboard(spark, small, year, quarter)
    ranking_df = dashboard.state_ranking().select(
        "state", "market_share_pct", "avg_ticket", "rank"
    )
    assert as_tuples(ranking_df) == expected
    assert as_tuples(dashboard.leading_state()) == [row[:2] for row in expected[:1]]


def test_kpis_are_zero_except_user_metrics_when_no_rows_match(spark, small):
    assert as_tuples(Dashboard(spark, small, 1999).kpi_summary()) == [
        (*[0] * 6, 20, 50, 2.5)
    ]


PANELS_OF_2022 = {
    Dashboard.available_years: [(2020,), (2022,)],
    Dashboard.available_quarters: [(1,), (4,)],
    Dashboard.kpi_summary: [(16, 34, 16 / 34, 8, 5, 1.6, 20, 50, 2.5)],
    Dashboard.top_states_by: [("B", "North", 4), ("A", "North", 5)],
    Dashboard.region_share: [("North", 9, 33, 100.0)],
    Dashboard.geo_rollup: [
        ("country", None, None, 9),
        ("region", "North", None, 9),
        ("state", "North", "A", 5),
        ("state", "North", "B", 4),
    ],
    Dashboard.category_breakdown: [
        ("Merchant payments", 11, 33, 68.75, 0.33),
        ("Recharge & bill payments", 5, 1, 31.25, 5.0),
    ],
    Dashboard.category_by_year: [
        (2020, "Merchant payments", 1),
        (2020, "Recharge & bill payments", 3),
        (2022, "Merchant payments", 11),
        (2022, "Recharge & bill payments", 5),
    ],
    Dashboard.national_trend: [
        (2020, 4, 4, 8, "Q4 2020", None, 4.0, 4),
        (2022, 1, 16, 34, "Q1 2022", 300.0, 10.0, 20),
    ],
    Dashboard.yoy_growth: [(2020, 4, 8, None), (2022, 16, 34, 300.0)],
    Dashboard.top_districts: [(name, 10, 4, 2.0) for name in "XYZ"],
    Dashboard.top_pincodes: [("01", 2, 1)],
    Dashboard.device_share: [("Bolt", 799, 99.88), ("Acme", 1, 0.12)],
    Dashboard.top_states_by_users: [("A", 60)],
    Dashboard.insurance_by_state: [("B", "North", 6, 1), ("A", "North", 2, 4)],
    Dashboard.insurance_by_region: [("North", 8, 5, 1.6)],
}


@pytest.mark.parametrize("panel", PANELS_OF_2022, ids=lambda panel: panel.__name__)
def test_dashboard_panel(spark, small, panel):
    assert as_tuples(panel(Dashboard(spark, small, 2022))) == PANELS_OF_2022[panel]


VIEW_ROWS = {
    "vw_national_quarter": [(2020, 4, 8, 4), (2022, 1, 34, 16)],
    "vw_category_share": [
        ("Merchant payments", 41, 12),
        ("Recharge & bill payments", 1, 8),
    ],
    "vw_state_avg_ticket": [
        ("A", "North", 5.0),
        ("B", "North", 0.125),
        ("C", "North", None),
    ],
    "vw_insurance_state": [("A", "North", 4, 2), ("B", "North", 1, 6)],
    "sp_top_states(2022, 1, 1)": [("A", 5, 1)],
    "sp_top_states(2020, 4, 9)": [("C", 3, 0), ("B", 1, 8)],
    "sp_yoy_growth()": [(2020, 4, None, None), (2022, 16, 4, 300.0)],
}


@pytest.mark.parametrize("name", VIEW_ROWS)
def test_register_views_replaces_existing_views_and_table_functions(
    spark, small, odd, name
):
    views.register_views(spark, odd)
    views.register_views(spark, small)
    assert_same_rows(spark.sql(f"SELECT * FROM {name}"), VIEW_ROWS[name])


def test_top_states_can_be_filtered_to_one_period(spark, small):
    top_states_df = states.top_states_in_period(spark, small, 2020, 4, limit=1)
    assert as_tuples(top_states_df) == [(2020, 4, 1, "C", 3, 0, False)]


def test_run_select_binds_parameters(spark, small):
    statement = """WITH late AS (SELECT * FROM dim_date WHERE year > :year)
                   SELECT quarter_label FROM late ORDER BY period_index DESC LIMIT :n;"""
    result_df = views.run_select(spark, small, statement, {"year": 2020, "n": 1})
    assert as_tuples(result_df) == [("Q4 2022",)]


@pytest.mark.parametrize(
    "ending", ["; -- note", " /* ; */ ;;\n", " -- it's; a note\n;"]
)
def test_run_select_allows_trailing_comments_and_semicolons(spark, small, ending):
    assert as_tuples(views.run_select(spark, small, f"SELECT '; -- a'{ending}")) == [
        ("; -- a",)
    ]


def test_run_select_registers_views_for_given_warehouse_only(spark, small, empty):
    session = spark.newSession()
    count_sql = "SELECT count(*) FROM vw_insurance_state"
    count_dfs = [
        views.run_select(session, source, count_sql) for source in (small, empty)
    ]
    assert [df.first()[0] for df in count_dfs] == [2, 0]

    partial_source = {"agg_transaction": read_table(session, small, "agg_transaction")}
    assert (
        views.run_select(
            session, partial_source, "SELECT * FROM sp_yoy_growth()"
        ).count()
        == 2
    )
    with pytest.raises(AnalysisException, match="vw_insurance_state"):
        views.run_select(session, partial_source, count_sql)


def test_parameter_binding_prevents_sql_injection(spark, small):
    assert views.zone_trend(spark, small, category="x' OR '1' = '1").count() == 0


@pytest.mark.parametrize(
    "statement", ["DROP VIEW dim_state", "INSERT INTO dim_state TABLE dim_state"]
)
def test_run_select_rejects_ddl_and_dml(spark, small, statement):
    with pytest.raises(ParseException):
        views.run_select(spark, small, statement)
