"""DuckDB reference SQL for the revision history, used in tests."""

from paylens.ingest.documents_sql import DOCUMENTS
from paylens.ingest.flatten_sql import build_flatten_select

_CURRENT_VERSION_ROWS = build_flatten_select("agg_transaction", "delivery_id")
_ALL_VERSION_ROWS = _CURRENT_VERSION_ROWS.replace("current_files", "deliveries")

REVISION_HISTORY = f"""
WITH {DOCUMENTS},
versions AS (
    SELECT path, state, year, quarter, delivery_id, modified_at, row_number() OVER age AS number,
           lead(modified_at) OVER age AS superseded_at
    FROM deliveries WINDOW age AS (PARTITION BY path ORDER BY modified_at, delivery_id)),
figures AS (
    SELECT delivery_id, category, sum(txn_count)::BIGINT AS txn_count, sum(txn_amount) AS txn_amount
    FROM ({_ALL_VERSION_ROWS}) GROUP BY ALL),
runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY path, category, txn_count, txn_amount
                                          ORDER BY number) AS run
    FROM versions JOIN figures USING (delivery_id))
SELECT path, state, year, quarter, category, arg_min(delivery_id, number) AS delivery_id, txn_count,
       txn_amount, min(modified_at) AS valid_from, arg_max_null(superseded_at, number) AS valid_to
FROM runs GROUP BY path, state, year, quarter, category, txn_count, txn_amount, run"""
