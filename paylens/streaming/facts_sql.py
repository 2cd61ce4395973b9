"""DuckDB reference queries that give the expected results for the streaming fact tests."""

from paylens.ingest.documents_sql import DOCUMENTS
from paylens.ingest.flatten_sql import build_flatten_select

CURRENT_DISTRICT_FACT = f"WITH {DOCUMENTS}\n{build_flatten_select('map_transaction', 'path', 'delivery_id')}"

NATIONAL_TOTALS = f"""
WITH {DOCUMENTS}
SELECT year, quarter, category, sum(txn_count)::BIGINT AS txn_count, sum(txn_amount) AS txn_amount,
       count(DISTINCT state) AS states
FROM ({build_flatten_select("agg_transaction")}) GROUP BY ALL"""
