"""DuckDB reference SQL for document extraction, which the tests compare against."""

_PATH_PATTERN = (
    "(aggregated/(?:transaction|user|insurance)|map/(?:transaction|user|insurance)/hover"
    "|top/(?:transaction|user))/country/india/state/([^/]+)/([0-9]{1,9})/([0-9]{1,9})[.]json"
)

# CTEs that parse every distinct delivery and select the latest one per path.
DOCUMENTS = f"""
decoded AS (
    SELECT DISTINCT ON (delivery_id) *, try(decode(content)) AS text,
           regexp_extract(path, '{_PATH_PATTERN}', ['section', 'state', 'year', 'quarter']) AS place
    FROM raw_files WHERE regexp_full_match(path, '{_PATH_PATTERN}')),
unwrapped AS (
    SELECT *, CASE WHEN json_exists(document, '$.data') THEN json_extract(document, '$.data')
                   ELSE document END AS body
    FROM (SELECT *, try_cast(text AS JSON) AS document FROM decoded)),
deliveries AS MATERIALIZED (
    SELECT path, place.section, place.state, place.year::INT AS year, place.quarter::INT AS quarter,
           delivery_id, modified_at, received_at, octet_length(content) AS bytes,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
                WHEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 THEN 'ok'
                ELSE 'empty' END AS status,
           CASE WHEN status = 'ok' THEN body END AS payload
    FROM unwrapped),
current_files AS MATERIALIZED (
    SELECT DISTINCT ON (path) * FROM deliveries ORDER BY modified_at DESC, delivery_id DESC)"""

# The payload's JSON text may be formatted differently, so it is compared after parsing.
EXTRACT_DOCUMENTS = f"""
WITH {DOCUMENTS}
SELECT path, section, state, year, quarter, delivery_id, status, payload::VARCHAR AS payload
FROM current_files"""
