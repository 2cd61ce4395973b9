"""DuckDB reference queries used to test the pincode analyses."""

from paylens.analytics.districts_sql import (
    top_n_per_filter,
    top_n_per_state,
    top_n_rows,
)
from paylens.functions.arithmetic_sql import rounded_percent

TOP_PINCODES = top_n_per_filter("top_transaction_pincode", "pincode", 20)

TOP_PINCODES_PER_STATE = top_n_per_state("top_transaction_pincode", "pincode", 5)

TOP_PINCODES_BY_USERS = top_n_rows(
    """FROM top_user_pincode
       SELECT pincode, sum(registered_users)::BIGINT AS registered_users GROUP BY ALL""",
    "registered_users DESC, pincode",
    20,
)

PINCODE_CONCENTRATION = f"""
SELECT *, {rounded_percent("top_fifty_amount", "total_amount")} AS top_fifty_share
FROM (SELECT count(*) AS pincodes, sum(value) AS total_amount,
             list_sum(max(value, 50)) AS top_fifty_amount
      FROM (SELECT sum(txn_amount) AS value FROM top_transaction_pincode GROUP BY pincode))"""

_PINCODE_LISTS_TEMPLATE = """(
    SELECT state, year, quarter, list(DISTINCT pincode) AS pincodes
    FROM {} WHERE pincode != '' GROUP BY ALL)"""

PINCODE_HOTSPOT_OVERLAP = f"""
SELECT state, year, quarter, len(v.pincodes) AS value_pincodes, len(u.pincodes) AS user_pincodes,
       len(list_intersect(v.pincodes, u.pincodes)) AS shared_pincodes,
       shared_pincodes / len(list_distinct(v.pincodes || u.pincodes)) AS overlap
FROM {_PINCODE_LISTS_TEMPLATE.format("top_transaction_pincode")} v
JOIN {_PINCODE_LISTS_TEMPLATE.format("top_user_pincode")} u USING (state, year, quarter)"""
