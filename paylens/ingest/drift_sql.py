"""DuckDB reference SQL for payload schema drift, which the tests compare against."""

from paylens.ingest.documents_sql import DOCUMENTS

PAYLOAD_SCHEMA_DRIFT = f"""
WITH RECURSIVE {DOCUMENTS},
nodes AS (
    SELECT section, delivery_id, modified_at, '$' AS member_path, payload AS node
    FROM deliveries WHERE status = 'ok'
    UNION ALL
    SELECT section, delivery_id, modified_at,
           member_path || CASE WHEN name IS NULL THEN '[]'
                               WHEN member_path = '$.hoverData' THEN '.*' ELSE '.' || name END,
           child
    FROM (SELECT * EXCLUDE (node), unnest(json_keys(node)) AS name,
                 unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
          FROM nodes))
SELECT section, member_path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL')
            THEN lower(json_type(node)) ELSE 'number' END AS json_type,
       count(*) AS occurrences, count(DISTINCT delivery_id) AS deliveries,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM nodes WHERE member_path != '$' GROUP BY ALL"""
