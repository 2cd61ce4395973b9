"""DuckDB SQL reference implementation of anomaly scoring, used by the tests."""

from paylens.analytics.districts_sql import DISTRICT_KEY_NOT_NULL
from paylens.functions.arithmetic_sql import ratio

DISTRICT_ANOMALIES = f"""
WITH cells AS (
    SELECT state, district, year, quarter, sum(txn_amount) AS amount
    FROM map_transaction WHERE {DISTRICT_KEY_NOT_NULL} AND quarter BETWEEN 1 AND 4
    GROUP BY ALL HAVING amount > 0),
changes AS (
    SELECT state, district, year, quarter, cells.amount AS txn_amount,
           earlier.amount AS last_year_amount,
           ln({ratio("cells.amount", "earlier.amount")}) AS growth
    FROM cells JOIN (SELECT * REPLACE (year + 1 AS year) FROM cells) earlier
        USING (state, district, year, quarter)),
centred AS (SELECT *, growth - median(growth) OVER (PARTITION BY year, quarter) AS gap FROM changes)
SELECT * EXCLUDE (growth, gap),
       gap / nullif(1.4826 * median(abs(gap)) OVER (PARTITION BY year, quarter), 0) AS score
FROM centred QUALIFY abs(score) > 3.5"""
