"""DuckDB reference queries for the constraint checks, used as expected results in tests."""

from paylens.ingest.dimensions_sql import CALENDAR_DIMENSION
from paylens.quality.constraints import FOREIGN_KEYS, TEXT_WIDTHS
from paylens.schema import TABLES


def _union_all(queries: list[str]) -> str:
    return f"WITH dim_date AS ({CALENDAR_DIMENSION})\n" + "\nUNION ALL ".join(queries)


KEY_UNIQUENESS_CHECK = _union_all(
    [f"""SELECT '{name}' AS table_name, count(*) AS row_count,
                   count(*) FILTER (nth = 2) AS repeated_keys,
                   count(*) FILTER (nth > 1) AS surplus_rows,
                   count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) exact_repeats,
                   repeated_keys = 0 AS passed
            FROM (SELECT row_number() OVER (PARTITION BY {", ".join(table.key)}) AS nth
                  FROM {name})""" for name, table in TABLES.items()]
)

FOREIGN_KEY_CHECK = _union_all(
    [
        f"""SELECT '{fact}' AS table_name, '{parent.name}' AS parent, count(*) AS orphan_rows,
                   count(DISTINCT [{", ".join(parent.key)}]) AS orphan_keys, count(*) = 0 AS passed
            FROM {fact} ANTI JOIN {parent.name} USING ({", ".join(parent.key)})"""
        for fact, parent in FOREIGN_KEYS
    ]
)

_COLUMNS = [
    (name, column) for name, table in TABLES.items() for column in table.columns
]
_COLUMN_RULES = [
    *((name, column, "not_null", f"{column} IS NULL") for name, column in _COLUMNS),
    *(
        (name, column, "max_length", f"length({column}) > {TEXT_WIDTHS[column]}")
        for name, column in _COLUMNS
        if column in TEXT_WIDTHS
    ),
    ("dim_date", "quarter", "quarter_range", "quarter < 1 OR quarter > 4"),
    ("agg_transaction", "txn_count", "non_negative", "txn_count < 0"),
    ("agg_transaction", "txn_amount", "non_negative", "txn_amount < 0"),
]

COLUMN_CONSTRAINT_CHECK = _union_all(
    [
        f"""SELECT '{name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
                   count(*) AS violations, count(*) = 0 AS passed
            FROM {name} WHERE {predicate}"""
        for name, column, rule, predicate in _COLUMN_RULES
    ]
)
