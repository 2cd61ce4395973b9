"""DuckDB reference queries that give the expected results of the feed monitors in tests."""

from paylens.ingest.documents_sql import DOCUMENTS
from paylens.streaming.monitors import REQUIRED_SECTIONS

DELIVERY_HEALTH = f"""
WITH {DOCUMENTS}
SELECT make_timestamp(epoch_us(modified_at))::DATE AS day, section, count(*) AS deliveries,
       count(*) FILTER (status = 'ok') AS files_ok,
       count(*) FILTER (status = 'empty') AS files_empty,
       count(*) FILTER (status = 'corrupt') AS files_corrupt,
       count(*) FILTER (epoch_us(received_at) - epoch_us(modified_at) > 86400000000) AS files_late,
       sum(bytes)::BIGINT AS total_bytes
FROM deliveries GROUP BY ALL"""

PERIOD_COMPLETENESS = f"""
WITH {DOCUMENTS},
sections AS (
    SELECT state, year, quarter, section,
           min(received_at) FILTER (status = 'ok' AND section NOT LIKE '%insurance%') AS usable_at
    FROM deliveries GROUP BY ALL),
periods AS (
    SELECT state, year, quarter, max(usable_at) AS last_at,
           coalesce(list(section) FILTER (usable_at IS NOT NULL), []) AS ready
    FROM sections GROUP BY ALL)
SELECT state, year, quarter, len(ready)::INT AS sections_ready,
       array_to_string([s FOR s IN {list(REQUIRED_SECTIONS)} IF NOT list_contains(ready, s)], ',')
           AS missing_sections,
       CASE WHEN len(ready) = 6 THEN last_at END AS ready_at
FROM periods"""
