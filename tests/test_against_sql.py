"""Test that every query expressible in SQL returns the same columns, types and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from paylens.analytics import (
    dashboard,
    dashboard_sql,
    districts,
    districts_sql,
    insurance,
    insurance_sql,
    national,
    national_sql,
    pincodes,
    pincodes_sql,
    planning,
    planning_sql,
    regions,
    regions_sql,
    report_sql,
    states,
    states_sql,
    users,
    users_sql,
    views,
    views_sql,
)
from paylens.ingest import drift, drift_sql, flatten, flatten_sql
from paylens.models import anomalies, anomalies_sql
from paylens.plans import (
    history,
    history_sql,
    incremental,
    incremental_sql,
    release,
    release_sql,
    repair,
    repair_sql,
)
from paylens.plans.report import executive_report
from paylens.quality import (
    constraints,
    constraints_sql,
    reconciliation,
    reconciliation_sql,
)
from paylens.streaming import facts, facts_sql, monitors, monitors_sql
from tests.comparison import assert_same_rows, column_types, run_sql

SQL = {
    incremental.merge_corrections: incremental_sql.MERGE_CORRECTIONS,
    incremental.append_new_periods: incremental_sql.APPEND_NEW_PERIODS,
    incremental.rollup_refresh: incremental_sql.ROLLUP_REFRESH,
    incremental.restatement_report: incremental_sql.RESTATEMENT_REPORT,
    executive_report: report_sql.HEADLINE_FIGURES,
    release.warehouse_quarantine: release_sql.WAREHOUSE_QUARANTINE,
    repair.warehouse_repair: repair_sql.WAREHOUSE_REPAIR,
    drift.payload_schema_drift: drift_sql.PAYLOAD_SCHEMA_DRIFT,
    history.revision_history: history_sql.REVISION_HISTORY,
    views.analytic_views: views_sql.STATE_QUARTER_SUMMARY,
    views.zone_trend: views_sql.ZONE_TREND,
    views.state_profiles: views_sql.STATE_PROFILES,
    dashboard.dashboard_filter_options: dashboard_sql.FILTER_OPTIONS,
    flatten.flatten_transactions: flatten_sql.FLATTEN_TRANSACTIONS,
    flatten.flatten_users: flatten_sql.FLATTEN_USERS,
    flatten.flatten_devices: flatten_sql.FLATTEN_DEVICES,
    flatten.flatten_insurance: flatten_sql.FLATTEN_INSURANCE,
    flatten.flatten_district_transactions: flatten_sql.FLATTEN_DISTRICT_TRANSACTIONS,
    flatten.flatten_district_users: flatten_sql.FLATTEN_DISTRICT_USERS,
    flatten.flatten_district_insurance: flatten_sql.FLATTEN_DISTRICT_INSURANCE,
    flatten.flatten_top_districts: flatten_sql.FLATTEN_TOP_DISTRICTS,
    flatten.flatten_top_pincodes: flatten_sql.FLATTEN_TOP_PINCODES,
    flatten.flatten_top_user_pincodes: flatten_sql.FLATTEN_TOP_USER_PINCODES,
    constraints.key_uniqueness_check: constraints_sql.KEY_UNIQUENESS_CHECK,
    constraints.foreign_key_check: constraints_sql.FOREIGN_KEY_CHECK,
    constraints.column_constraint_check: constraints_sql.COLUMN_CONSTRAINT_CHECK,
    reconciliation.coverage_gaps: reconciliation_sql.COVERAGE_GAPS,
    reconciliation.unknown_states: reconciliation_sql.UNKNOWN_STATES,
    reconciliation.layer_reconciliation: reconciliation_sql.LAYER_RECONCILIATION,
    reconciliation.top_list_check: reconciliation_sql.TOP_LIST_CHECK,
    national.national_overview: national_sql.NATIONAL_OVERVIEW,
    national.dashboard_kpis: national_sql.DASHBOARD_KPIS,
    national.yearly_growth: national_sql.YEARLY_GROWTH,
    national.national_trend: national_sql.NATIONAL_TREND,
    national.quarter_seasonality: national_sql.QUARTER_SEASONALITY,
    national.peak_quarters: national_sql.PEAK_QUARTERS,
    regions.region_share: regions_sql.REGION_SHARE,
    regions.region_trend: regions_sql.REGION_TREND,
    regions.geo_rollup: regions_sql.GEO_ROLLUP,
    regions.region_champions: regions_sql.REGION_CHAMPIONS,
    regions.region_top_category: regions_sql.REGION_TOP_CATEGORY,
    states.state_ranking: states_sql.STATE_RANKING,
    states.state_pareto: states_sql.STATE_PARETO,
    states.state_extremes: states_sql.STATE_EXTREMES,
    states.state_avg_ticket: states_sql.STATE_AVG_TICKET,
    states.top_states_in_period: states_sql.TOP_STATES_IN_PERIOD,
    states.top_states_by_metric: states_sql.TOP_STATES_BY_METRIC,
    states.above_average_states: states_sql.ABOVE_AVERAGE_STATES,
    states.fastest_states: states_sql.FASTEST_STATES,
    states.state_quarterly_growth: states_sql.STATE_QUARTERLY_GROWTH,
    states.state_category_mix: states_sql.STATE_CATEGORY_MIX,
    districts.top_districts: districts_sql.TOP_DISTRICTS,
    districts.top_districts_per_state: districts_sql.TOP_DISTRICTS_PER_STATE,
    districts.district_ticket_leaders: districts_sql.DISTRICT_TICKET_LEADERS,
    districts.fastest_districts: districts_sql.FASTEST_DISTRICTS,
    districts.district_pareto: districts_sql.DISTRICT_PARETO,
    districts.district_concentration: districts_sql.DISTRICT_CONCENTRATION,
    districts.district_leader_gap: districts_sql.DISTRICT_LEADER_GAP,
    districts.district_scorecard: districts_sql.DISTRICT_SCORECARD,
    districts.display_labels: districts_sql.DISPLAY_LABELS,
    pincodes.top_pincodes: pincodes_sql.TOP_PINCODES,
    pincodes.top_pincodes_per_state: pincodes_sql.TOP_PINCODES_PER_STATE,
    pincodes.top_pincodes_by_users: pincodes_sql.TOP_PINCODES_BY_USERS,
    pincodes.pincode_concentration: pincodes_sql.PINCODE_CONCENTRATION,
    pincodes.pincode_hotspot_overlap: pincodes_sql.PINCODE_HOTSPOT_OVERLAP,
    users.user_quarterly_growth: users_sql.USER_QUARTERLY_GROWTH,
    users.user_yearly_engagement: users_sql.USER_YEARLY_ENGAGEMENT,
    users.top_states_by_users: users_sql.TOP_STATES_BY_USERS,
    users.state_engagement_leaders: users_sql.STATE_ENGAGEMENT_LEADERS,
    users.state_txn_per_user: users_sql.STATE_TXN_PER_USER,
    users.region_engagement: users_sql.REGION_ENGAGEMENT,
    users.signup_heavy_states: users_sql.SIGNUP_HEAVY_STATES,
    users.device_brand_share: users_sql.DEVICE_BRAND_SHARE,
    users.brand_share_trend: users_sql.BRAND_SHARE_TREND,
    insurance.insurance_by_state: insurance_sql.INSURANCE_BY_STATE,
    insurance.insurance_by_region: insurance_sql.INSURANCE_BY_REGION,
    insurance.insurance_penetration: insurance_sql.INSURANCE_PENETRATION,
    insurance.insurance_yearly_growth: insurance_sql.INSURANCE_YEARLY_GROWTH,
    insurance.insurance_top_districts: insurance_sql.INSURANCE_TOP_DISTRICTS,
    planning.state_growth_targets: planning_sql.STATE_GROWTH_TARGETS,
    planning.regional_headroom: planning_sql.REGIONAL_HEADROOM,
    planning.value_growth_bridge: planning_sql.VALUE_GROWTH_BRIDGE,
    planning.category_mix_drift: planning_sql.CATEGORY_MIX_DRIFT,
    planning.seasonally_adjusted_trend: planning_sql.SEASONALLY_ADJUSTED_TREND,
    anomalies.district_anomalies: anomalies_sql.DISTRICT_ANOMALIES,
    facts.stream_file_ingest: facts_sql.CURRENT_DISTRICT_FACT,
    facts.stream_national_totals: facts_sql.NATIONAL_TOTALS,
    monitors.stream_delivery_health: monitors_sql.DELIVERY_HEALTH,
    monitors.stream_period_completeness: monitors_sql.PERIOD_COMPLETENESS,
}


@pytest.fixture(scope="module")
def results_on(spark, request):
    """Run all selected queries on a warehouse concurrently, since one query leaves cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)

    @cache
    def run_queries(warehouse):
        def run_query(query):
            return query(spark, warehouse).toArrow()

        with ThreadPoolExecutor(4) as pool:
            return {query: pool.submit(run_query, query) for query in selected_queries}

    return run_queries


@pytest.mark.parametrize("query", SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results_on, warehouse, query):
    result = results_on(warehouse)[query].result()
    expected = run_sql(SQL[query], warehouse)
    assert column_types(result) == column_types(expected)
    assert_same_rows(result, expected)
