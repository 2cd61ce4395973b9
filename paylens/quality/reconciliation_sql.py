"""DuckDB SQL reference implementations of the reconciliation checks, used by the tests."""

from paylens.analytics.districts_sql import DISTRICT_KEY_NOT_NULL
from paylens.quality.gate import CORE_FACTS
from paylens.schema import FACTS

COVERAGE_GAPS = "\nUNION ALL ".join(
    f"""(
    WITH present AS (
        SELECT DISTINCT state, [year, quarter] AS period FROM {name} WHERE quarter BETWEEN 1 AND 4),
    spans AS (SELECT state, min(period) opening, max(period) closing FROM present GROUP BY ALL),
    due AS (
        SELECT state, unnest((SELECT list(DISTINCT period) FROM present)) AS period FROM dim_state)
    SELECT '{name}' AS table_name, state, period[1] AS year, period[2] AS quarter,
           CASE WHEN opening IS NULL THEN 'never' WHEN period < opening THEN 'before_first'
                WHEN period > closing THEN 'after_last' ELSE 'hole' END AS kind
    FROM due ANTI JOIN present USING (state, period) LEFT JOIN spans USING (state))"""
    for name in CORE_FACTS
)

_WORDS = r"regexp_extract_all(lower(replace(state, '&', ' and ')), '[\pL\pM\pN]+')"
_STATE_REFERENCES = " UNION ALL ".join(
    f"SELECT state, '{name}' AS source FROM {name}" for name in FACTS
)

UNKNOWN_STATES = f"""
WITH known AS (SELECT state, {_WORDS} AS words FROM dim_state),
strangers AS (
    SELECT state, count(*) AS fact_rows, count(DISTINCT source) AS tables, {_WORDS} AS words
    FROM ({_STATE_REFERENCES}) ANTI JOIN dim_state USING (state) WHERE state IS NOT NULL GROUP BY state)
SELECT s.state, fact_rows, tables, if(count(*) = 1, min(known.state), NULL) AS likely_state,
       CASE WHEN known.words = s.words THEN 'same'
            WHEN known.words IS NOT NULL THEN 'extra_words' END AS match_kind,
       count(known.state) AS candidates
FROM strangers s LEFT JOIN known ON known.words = s.words[:greatest(len(known.words), 1)]
GROUP BY s.state, fact_rows, tables, s.words, known.words
QUALIFY row_number() OVER (PARTITION BY s.state ORDER BY len(known.words) DESC) = 1"""

_LAYER_TOTALS_TEMPLATE = """(
    SELECT state, year, quarter, sum(txn_count)::BIGINT AS {layer}_count,
           sum(txn_amount) AS {layer}_amount
    FROM {table} WHERE state IS NOT NULL GROUP BY ALL)"""

LAYER_RECONCILIATION = f"""
SELECT *, coalesce(state_amount, 0) - coalesce(district_amount, 0) AS amount_gap,
       CASE WHEN district_amount IS NULL THEN 'state_only'
            WHEN state_amount IS NULL THEN 'district_only'
            WHEN state_count != district_count OR amount_gap != 0 THEN 'mismatch'
            ELSE 'match' END AS status
FROM {_LAYER_TOTALS_TEMPLATE.format(layer="state", table="agg_transaction")}
FULL JOIN {_LAYER_TOTALS_TEMPLATE.format(layer="district", table="map_transaction")} USING (state, year, quarter)"""

_DISTRICT_TOTALS_TEMPLATE = f"""(
    SELECT state, year, quarter, district, sum(txn_amount) AS value
    FROM {{}} WHERE {DISTRICT_KEY_NOT_NULL} GROUP BY ALL)"""

TOP_LIST_CHECK = f"""
WITH expected AS (
    FROM {_DISTRICT_TOTALS_TEMPLATE.format("map_transaction")}
    QUALIFY row_number() OVER (PARTITION BY state, year, quarter
                               ORDER BY value DESC, district) <= 10)
SELECT state, year, quarter, count(published.value) AS listed,
       count(*) - count(published.value) AS missing, count(*) - count(expected.value) AS unexpected,
       count(*) FILTER (published.value != expected.value) AS value_differs,
       greatest(missing, unexpected, value_differs) = 0 AS passed
FROM {_DISTRICT_TOTALS_TEMPLATE.format("top_transaction_district")} published
FULL JOIN expected USING (state, year, quarter, district)
GROUP BY state, year, quarter HAVING listed > 0"""
