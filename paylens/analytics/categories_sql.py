"""DuckDB reference queries for testing the category analyses."""

from paylens.functions.arithmetic_sql import ratio, rounded_percent, rounded_ratio
from paylens.operators.periods_sql import expand_period_filters
from paylens.schema import CATEGORIES

CATEGORY_BREAKDOWN = f"""
SELECT *, {rounded_percent("txn_amount", "sum(txn_amount) OVER f", even=True)} AS pct_value,
       {rounded_ratio("txn_amount", "txn_count", 2, even=True)} AS avg_ticket,
       txn_amount * 5 > sum(txn_amount) OVER f AS is_major
FROM (SELECT filter_year, filter_quarter, category, sum(txn_amount) AS txn_amount,
             sum(txn_count)::BIGINT AS txn_count
      FROM {expand_period_filters("agg_transaction")} GROUP BY ALL)
WINDOW f AS (PARTITION BY filter_year, filter_quarter)"""

CATEGORY_VOLUME_SHARE = f"""
SELECT *, {rounded_percent("txn_count", "sum(txn_count) OVER f", even=True)} AS pct_volume,
       {rounded_percent("txn_amount", "sum(txn_amount) OVER f", even=True)} AS pct_value,
       (rank() OVER (f ORDER BY txn_count DESC))::INT AS volume_rank,
       (rank() OVER (f ORDER BY txn_amount DESC))::INT AS value_rank
FROM (SELECT filter_year, filter_quarter, category, sum(txn_count)::BIGINT AS txn_count,
             sum(txn_amount) AS txn_amount
      FROM {expand_period_filters("agg_transaction")} GROUP BY ALL)
WINDOW f AS (PARTITION BY filter_year, filter_quarter)"""

CATEGORY_BY_YEAR = """
FROM agg_transaction SELECT year, category, sum(txn_amount) AS txn_amount GROUP BY ALL"""

CATEGORY_SHARE_SHIFT = f"""
SELECT category, any_value(share) FILTER (opening) AS share_first_year,
       any_value(share) FILTER (closing) AS share_latest_year
FROM (SELECT category, year = min(year) OVER () AS opening, year = max(year) OVER () AS closing,
             {rounded_percent("txn_amount", "sum(txn_amount) OVER (PARTITION BY year)")} AS share
      FROM ({CATEGORY_BY_YEAR}))
GROUP BY ALL"""

_CATEGORY_COLUMNS = ", ".join(
    f"""coalesce(sum(txn_amount) FILTER (category = '{category}'), 0) AS "{name}" """
    for name, category in CATEGORIES.items()
)

CATEGORY_PIVOT = f"""
SELECT *, {ratio("merchant", "p2p")} AS merchant_to_p2p
FROM (SELECT year, {_CATEGORY_COLUMNS} FROM agg_transaction GROUP BY ALL)"""

CATEGORY_YEARLY_GROWTH = f"""
SELECT *,
       {rounded_percent("txn_amount - lag(txn_amount) OVER w", "lag(txn_amount) OVER w", places=1)}
           AS yoy_pct,
       year = max(year) OVER () AS is_latest_year
FROM ({CATEGORY_BY_YEAR}) WINDOW w AS (PARTITION BY category ORDER BY year)"""
