"""DuckDB reference queries that produce the sorted catalogue results expected by the tests."""

from paylens.analytics import categories_sql as categories
from paylens.analytics import districts_sql as districts
from paylens.analytics import insurance_sql as insurance
from paylens.analytics import national_sql as national
from paylens.analytics import pincodes_sql as pincodes
from paylens.analytics import regions_sql as regions
from paylens.analytics import states_sql as states
from paylens.analytics import users_sql as users
from paylens.functions.arithmetic_sql import ratio, rounded_percent

_UNFILTERED = "filter_year IS NULL AND filter_quarter IS NULL"
_IN_TIME = "year, quarter"


def _build_select(
    columns: str, subquery: str, order: str = "1", where: str = "true"
) -> str:
    return f"SELECT {columns} FROM ({subquery}) WHERE {where} ORDER BY {order}"


def _select_all_time(columns: str, subquery: str, order: str = "2 DESC, 1") -> str:
    return _build_select(columns, subquery, order, _UNFILTERED)


def _select_ranked(columns: str, subquery: str, where: str = "true") -> str:
    return _build_select(columns, subquery, "position", where)


def _select_state_pareto(columns: str) -> str:
    return _build_select(f"state_display, {columns}", states.STATE_PARETO, "2 DESC, 1")


def _select_quarterly_trend(columns: str) -> str:
    return _build_select(
        f"year, quarter, txn_amount AS amt, {columns}",
        national.NATIONAL_TREND,
        _IN_TIME,
    )


def _select_top_per_state(location_column: str, subquery: str) -> str:
    return _build_select(
        f"state_display, {location_column}, amt",
        subquery,
        "state_display, state, position",
    )


TOTALS = _build_select("total_value, total_volume", national.NATIONAL_OVERVIEW)
AVG_TICKET = _build_select("avg_ticket_value", national.NATIONAL_OVERVIEW)
YEARLY_TOTALS = _build_select("year, txn_count, txn_amount", national.YEARLY_GROWTH)
QUARTER_PROFILE = _build_select(
    "quarter, txn_amount, avg_row_amount AS avg_state_amount",
    national.QUARTER_SEASONALITY,
)
COVERAGE_COUNTS = _build_select("states, years, quarters", national.NATIONAL_OVERVIEW)
LATEST_QUARTER = (
    _build_select(
        "year, quarter, txn_amount, txn_count", national.NATIONAL_TREND, "ALL DESC"
    )
    + " LIMIT 1"
)
REGION_VALUE_SHARE = _select_all_time(
    "region, txn_amount, national_pct pct_share", regions.REGION_SHARE
)
TXN_PER_USER = _build_select("txn_per_user", national.NATIONAL_OVERVIEW)

TOP_STATES = _select_ranked(
    "state_display, txn_amount, txn_count", states.STATE_EXTREMES, "kind = 'top'"
)
BOTTOM_STATES = _select_ranked(
    "state_display, txn_amount", states.STATE_EXTREMES, "kind = 'bottom'"
)
STATE_RANK = _select_state_pareto("txn_amount, value_rank")
STATE_MARKET_SHARE = _select_state_pareto("txn_amount, market_share_pct")
STATE_PARETO = _select_state_pareto("txn_amount AS amt, running_value, cumulative_pct")
STATE_AVG_TICKET = _select_ranked("state_display, avg_ticket", states.STATE_AVG_TICKET)
LATEST_QUARTER_LEADERS = _select_ranked(
    "state_display, txn_amount", states.TOP_STATES_IN_PERIOD, "is_latest"
)
ABOVE_AVERAGE_STATES = _build_select(
    "state_display, amt", states.ABOVE_AVERAGE_STATES, "2 DESC, 1"
)
REGION_CHAMPIONS = _build_select("*", regions.REGION_CHAMPIONS, "amt DESC, region")
FASTEST_STATES = _select_ranked("state_display, growth_pct", states.FASTEST_STATES)

CATEGORY_TOTALS = _select_all_time(
    "category, txn_amount, txn_count", categories.CATEGORY_BREAKDOWN
)
CATEGORY_SHARE = _select_all_time(
    f"category, {rounded_percent('txn_amount', 'sum(txn_amount) OVER ()')} AS pct_value",
    categories.CATEGORY_BREAKDOWN,
)
CATEGORY_AVG_TICKET = _select_all_time(
    f"category, {ratio('txn_amount', 'txn_count')} AS avg_ticket",
    categories.CATEGORY_BREAKDOWN,
)
CATEGORY_SHARE_SHIFT = _build_select("*", categories.CATEGORY_SHARE_SHIFT, "3 DESC, 1")
REGION_TOP_CATEGORY = _build_select("*", regions.REGION_TOP_CATEGORY)
CATEGORY_PIVOT = _build_select("* EXCLUDE (merchant_to_p2p)", categories.CATEGORY_PIVOT)
MAJOR_CATEGORIES = _select_all_time(
    "category, txn_amount AS amt",
    f"FROM ({categories.CATEGORY_BREAKDOWN}) WHERE is_major",
)
CATEGORY_LATEST_YOY = _build_select(
    "category, yoy_pct",
    categories.CATEGORY_YEARLY_GROWTH,
    "2 DESC, 1",
    "is_latest_year",
)

VALUE_QOQ = _select_quarterly_trend("prev_amount AS prev_amt, qoq_pct")
VALUE_YOY = _build_select(
    "year, txn_amount AS amt, prev_amount AS prev, yoy_pct", national.YEARLY_GROWTH
)
MOVING_AVERAGE = _select_quarterly_trend("ma_4q")
RUNNING_TOTAL = _select_quarterly_trend("running_total")
PEAK_QUARTER = _build_select(
    "'peak' AS kind, * EXCLUDE (is_overall_peak)",
    national.PEAK_QUARTERS,
    where="is_overall_peak",
)
SEASONAL_UPLIFT = _build_select(
    "max(period_uplift_pct) AS q4_vs_q1_uplift_pct",
    national.QUARTER_SEASONALITY,
    where="quarter = 4",
)
YEAR_SHARE = _build_select("year, pct_of_all_time", national.YEARLY_GROWTH)
PEAK_QUARTER_PER_YEAR = _build_select("year, quarter, amt", national.PEAK_QUARTERS)
STATE_QOQ = _build_select(
    "* EXCLUDE (state)",
    states.STATE_QUARTERLY_GROWTH,
    _IN_TIME,
    """state = (SELECT state FROM agg_transaction WHERE state IS NOT NULL
                GROUP BY state ORDER BY sum(txn_amount) DESC, state LIMIT 1)""",
)
USERS_BY_YEAR = _build_select("year, registered_users", users.USER_YEARLY_ENGAGEMENT)
ENGAGEMENT_BY_YEAR = _build_select("year, opens_per_user", users.USER_YEARLY_ENGAGEMENT)
CAGR = _build_select("cagr_pct", national.NATIONAL_OVERVIEW)

DISTRICT_LEADERS = _select_all_time(
    "district, txn_amount, txn_count", districts.TOP_DISTRICTS
)
TOP_DISTRICTS_PER_STATE = _select_top_per_state(
    "district", districts.TOP_DISTRICTS_PER_STATE
)
DISTRICT_QUINTILE_SHARE = _build_select(
    "top20pct_district_share", districts.DISTRICT_CONCENTRATION
)
DISTRICT_AVG_TICKET = _select_ranked(
    "* EXCLUDE (position)", districts.DISTRICT_TICKET_LEADERS
)
ACTIVE_DISTRICTS = _build_select(
    "active_districts, states", districts.DISTRICT_CONCENTRATION
)
FASTEST_DISTRICTS = _select_ranked("district, growth_pct", districts.FASTEST_DISTRICTS)

PINCODE_LEADERS = _select_all_time(
    "pincode, txn_amount, txn_count", pincodes.TOP_PINCODES
)
TOP_PINCODES_PER_STATE = _select_top_per_state(
    "pincode", pincodes.TOP_PINCODES_PER_STATE
)
PINCODE_CONCENTRATION = _build_select(
    "top_fifty_share top50_pincode_share", pincodes.PINCODE_CONCENTRATION
)
PINCODES_BY_USERS = _select_ranked(
    "pincode, registered_users", pincodes.TOP_PINCODES_BY_USERS
)

LATEST_USERS = _build_select(
    "max(registered_users) AS registered_users, max(app_opens) AS app_opens",
    users.USER_QUARTERLY_GROWTH,
    where="is_latest",
)
STATES_BY_USERS = _select_ranked(
    "state_display, registered_users", users.TOP_STATES_BY_USERS
)
BRAND_SHARE = _build_select("*", users.DEVICE_BRAND_SHARE, "2 DESC, 1")
STATE_ENGAGEMENT = _select_ranked(
    "state_display, opens_per_user", users.STATE_ENGAGEMENT_LEADERS
)
STATE_TXN_PER_USER = _select_ranked(
    "state_display, txn_per_user", users.STATE_TXN_PER_USER
)
USERS_QOQ = _build_select(
    "year, quarter, registered_users AS ru, qoq_pct",
    users.USER_QUARTERLY_GROWTH,
    _IN_TIME,
)

INSURANCE_TOTALS = _build_select(
    "sum(policies)::BIGINT AS policies, sum(premium) AS premium",
    insurance.INSURANCE_YEARLY_GROWTH,
)
INSURANCE_TOP_STATES = f"""
SELECT state AS state_display, sum(premium) AS premium, sum(policies)::BIGINT AS policies
FROM ({insurance.INSURANCE_BY_STATE}) WHERE {_UNFILTERED}
GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10"""
INSURANCE_PENETRATION = _select_ranked(
    "* EXCLUDE (position, state)", insurance.INSURANCE_PENETRATION
)
INSURANCE_YOY = _build_select(
    "year, premium AS p, yoy_pct", insurance.INSURANCE_YEARLY_GROWTH
)
REGION_AVG_PREMIUM = _select_all_time(
    "region, avg_premium", insurance.INSURANCE_BY_REGION
)
INSURANCE_TOP_DISTRICTS = _select_ranked(
    "* EXCLUDE (position)", insurance.INSURANCE_TOP_DISTRICTS
)
