"""DuckDB SQL for flattening and its audits, used as the reference implementation in tests."""

from paylens.ingest.documents_sql import DOCUMENTS
from paylens.ingest.feeds import FEEDS, Feed
from paylens.schema import COLUMN_TYPES

_WHITESPACE = r"[\t-\r \x{85}\pZ]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def _clean_district(name_expr: str) -> str:
    trimmed = f"regexp_replace(replace({name_expr}, ' district', ''), '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"
    tokens = f"regexp_extract_all({trimmed}, '[{_CASED}]+|[^{_CASED}]+')"
    capitalised = (
        f"list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:]))"
    )
    return f"array_to_string({capitalised}, '')"


def _entries(feed: Feed) -> str:
    """Build a subquery of each entry's ``label`` and values as JSON; missing members are SQL NULL."""
    if feed.shape == "list":
        entry_expr = f"unnest(json_extract(payload, '{feed.entries}[*]')) AS entry"
    elif feed.shape == "object":
        entry_expr = f"json_extract(payload, '{feed.entries}') AS entry"
    else:
        entry_expr = f"""unnest(json_extract(payload, '{feed.entries}.*')) AS entry,
                    to_json(unnest(json_keys(payload, '{feed.entries}'))) AS member"""
    label_expr = (
        "member"
        if feed.shape == "members"
        else f"json_extract(entry, '{feed.label or '$'}')"
    )
    value_exprs = ", ".join(
        f"json_extract(entry, '{path}') AS {column}"
        for column, path in zip(feed.fact.values, feed.values)
    )
    return f"""(
        SELECT path, delivery_id, state, year, quarter, {label_expr} AS label, {value_exprs}
        FROM (SELECT *, {entry_expr} FROM current_files
              WHERE section = '{feed.section}' AND status = 'ok'))"""


def _extract_label(feed: Feed) -> str:
    text = "(label ->> '$')"
    text_or_empty = "if(label IS NULL, '', label ->> '$')"
    expr_by_label = {
        None: "NULL::VARCHAR",
        "district": _clean_district(text_or_empty),
        "pincode": text_or_empty,
    }
    return expr_by_label.get(feed.fact.label, text)


def _parse_measure(column: str) -> str:
    return f"if({column} IS NULL, 0, try_cast({column} ->> '$' AS DECIMAL(38,12)))"


def _cast_measure(column: str) -> str:
    column_type = COLUMN_TYPES[column]
    numeric_expr = (
        f"trunc({_parse_measure(column)})"
        if column_type == "bigint"
        else _parse_measure(column)
    )
    return f"try_cast({numeric_expr} AS {column_type})"


def build_flatten_select(table: str, *file_columns: str) -> str:
    """Build the SELECT that flattens one fact table from the ``current_files`` CTE."""
    feed = FEEDS[table]
    label_exprs = (
        [f"{_extract_label(feed)} AS {feed.fact.label}"] if feed.fact.label else []
    )
    value_exprs = [
        f"{_cast_measure(column)} AS {column}" for column in feed.fact.values
    ]
    valid_condition = " AND ".join(
        f"{_parse_measure(measure)} >= 0 AND {_cast_measure(measure)} IS NOT NULL"
        for measure in feed.fact.measures
    )
    return f"""SELECT {", ".join([*file_columns, "state, year, quarter", *label_exprs, *value_exprs])}
               FROM (FROM {_entries(feed)} WHERE {valid_condition})"""


def _build_fact_query(table: str) -> str:
    return f"WITH {DOCUMENTS}\n{build_flatten_select(table)}"


FLATTEN_TRANSACTIONS = _build_fact_query("agg_transaction")
FLATTEN_USERS = _build_fact_query("agg_user")
FLATTEN_DEVICES = _build_fact_query("agg_user_device")
FLATTEN_INSURANCE = _build_fact_query("agg_insurance")
FLATTEN_DISTRICT_TRANSACTIONS = _build_fact_query("map_transaction")
FLATTEN_DISTRICT_USERS = _build_fact_query("map_user")
FLATTEN_DISTRICT_INSURANCE = _build_fact_query("map_insurance")
FLATTEN_TOP_DISTRICTS = _build_fact_query("top_transaction_district")
FLATTEN_TOP_PINCODES = _build_fact_query("top_transaction_pincode")
FLATTEN_TOP_USER_PINCODES = _build_fact_query("top_user_pincode")

# CTEs that define ``new_<fact>`` for each of the ten fact tables.
NEW_FACTS = ",\n".join(
    [DOCUMENTS, *(f"new_{table} AS ({build_flatten_select(table)})" for table in FEEDS)]
)


def _build_rejected_query(feed: Feed) -> str:
    rejection_cases = ", ".join(
        f"""CASE WHEN json_type({measure}) = 'NULL' THEN ['{measure}', 'null']
                 WHEN {_parse_measure(measure)} IS NULL THEN ['{measure}', 'not_numeric']
                 WHEN {_parse_measure(measure)} < 0 THEN ['{measure}', 'negative']
                 WHEN {_cast_measure(measure)} IS NULL THEN ['{measure}', 'too_large'] END"""
        for measure in feed.fact.measures
    )
    return f"""SELECT '{feed.table}' AS table_name, path, {_extract_label(feed)} AS label,
                      fault[1] AS measure, fault[2] AS reason
               FROM (SELECT *, coalesce({rejection_cases}) AS fault FROM {_entries(feed)})
               WHERE fault IS NOT NULL"""


REJECTED_ENTRIES = f"WITH {DOCUMENTS}\n" + "\nUNION ALL ".join(
    map(_build_rejected_query, FEEDS.values())
)

_RAW_DISTRICT_NAMES = " UNION ALL ".join(
    f"SELECT label ->> '$' AS raw_name FROM {_entries(feed)} WHERE json_type(label) = 'VARCHAR'"
    for feed in FEEDS.values()
    if feed.fact.label == "district"
)

CLEAN_DISTRICT_NAMES = f"""
WITH {DOCUMENTS}
SELECT raw_name, {_clean_district("raw_name")} AS district, mentions
FROM (SELECT raw_name, count(*) AS mentions FROM ({_RAW_DISTRICT_NAMES}) GROUP BY ALL)"""
