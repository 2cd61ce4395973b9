"""Flatten parsed documents into the ten fact tables and report rejected entries.

The same rules apply to every fact:

* A missing or null array produces no rows. Duplicates, unknown states and invalid quarters are kept.
* Missing measures default to 0 and numeric strings are parsed as numbers. An entry is rejected if a
  measure is null, non-numeric, negative or too large for its column.
* Counts are truncated. Amounts are rounded half up to 2 decimal places.
* Labels never cause a rejection. A missing district or pincode becomes an empty string, a missing
  category or brand becomes null, and district names are cleaned.

Payloads are variants rather than structs so that missing fields can be distinguished from nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from paylens.functions.names import clean_district
from paylens.functions.numeric_text import parse_number, number_rejection_reason
from paylens.ingest.documents import read_documents
from paylens.ingest.feeds import FEEDS, Feed
from paylens.schema import COLUMN_TYPES, STATE_PERIOD
from paylens.sources.warehouse import Source


def flatten(documents: DataFrame, table: str, *file_columns: str) -> DataFrame:
    """Flatten documents into rows of the fact ``table``, prepending any ``file_columns``."""
    feed = FEEDS[table]
    fact = feed.fact
    label_columns = [_extract_label(feed).alias(fact.label)] if fact.label else []
    value_columns = [
        expr(f"{_parse_measure(column)} AS {column}") for column in fact.values
    ]
    rows = _entries(documents, feed).select(
        *file_columns, *STATE_PERIOD, *label_columns, *value_columns
    )
    # A filter would be pushed below the projection, so every measure would be read and parsed twice.
    # Exploding a one-element array or null keeps the same rows without predicate pushdown.
    is_valid = " AND ".join(f"{measure} IS NOT NULL" for measure in fact.measures)
    return rows.selectExpr(
        "*", f"explode(IF({is_valid}, array(0), NULL)) AS kept"
    ).drop("kept")


def get_rejected_entries(documents: DataFrame, table: str) -> DataFrame:
    """Return the entries ``flatten`` rejects, each with its first invalid measure and the reason."""
    feed = FEEDS[table]
    invalid_measure_cases = " ".join(
        f"""WHEN {_parse_measure(measure)} IS NULL
            THEN struct('{measure}' AS measure, {measure} AS text)"""
        for measure in feed.fact.measures
    )
    reason = number_rejection_reason("fault.text")
    return (
        _entries(documents, feed)
        .withColumn("fault", expr(f"CASE {invalid_measure_cases} END"))
        .filter("fault IS NOT NULL")
        .withColumn("label", _extract_label(feed))
        .selectExpr(
            f"'{table}' AS table_name",
            "path",
            "label",
            "fault.measure",
            f"{reason} AS reason",
        )
    )


def get_delivered_state_periods(documents: DataFrame, table: str) -> DataFrame:
    """Return the state-periods of ``table`` covered by a usable file, even one with no rows."""
    usable_documents = documents.filter(
        f"section = '{FEEDS[table].section}' AND status = 'ok'"
    )
    return usable_documents.select(*STATE_PERIOD).distinct()


def read_feed(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read the current documents of the section that feeds ``table``."""
    return read_documents(spark, source, [FEEDS[table].section])


def _entries(documents: DataFrame, feed: Feed) -> DataFrame:
    """Explode to one row per entry, with values as strings: ``0`` if missing, null if JSON null.

    Each row comes from either a variant payload (``entry``) or a chunk of a large file (``listed``).
    """
    entries_as_type = f"try_variant_get(payload, '{feed.entries}', '{{}}')".format
    # Null placeholders preserve payload rows in the first explode and chunk entries in the second.
    container, placeholder, aliases = {
        "list": (entries_as_type("array<variant>"), "array(NULL)", "entry"),
        "members": (
            entries_as_type("map<string, variant>"),
            "map('', NULL)",
            "(member_name, entry)",
        ),
        "object": (
            f"IF(status = 'ok', array({entries_as_type('variant')}), NULL)",
            "array(NULL)",
            "entry",
        ),
    }[feed.shape]
    chunk_entries = f"IF(entries IS NULL, array(NULL), filter(entries, e -> e.fact = '{feed.table}'))"
    value_exprs = [
        f"""IF(listed IS NULL,
               coalesce(try_variant_get(entry, '{path}', 'string'),
                        IF(try_variant_get(entry, '{path}') IS NULL, '0', NULL)),
               listed.texts[{position}]) AS {column}"""
        for position, (column, path) in enumerate(zip(feed.fact.values, feed.values))
    ]
    return (
        documents.filter(f"section = '{feed.section}'")
        .selectExpr("*", f"explode({chunk_entries}) AS listed")
        .selectExpr(
            "*", f"explode(IF(listed IS NULL, {container}, {placeholder})) AS {aliases}"
        )
        .selectExpr("*", *value_exprs)
        .withColumns(
            dict(
                zip(
                    feed.fact.values,
                    map(_restore_number_text, feed.fact.values, feed.values),
                )
            )
        )
    )


def _restore_number_text(column: str, path: str) -> Column:
    """Return ``column`` without the spurious digits that casting a double to a string can add."""
    value = f"try_variant_get(entry, '{path}')"
    is_long_double = (
        f"octet_length({column}) > 16 AND schema_of_variant({value}) = 'DOUBLE'"
    )
    return expr(f"IF({is_long_double}, {_format_double(value)}, {column})")


def _format_double(value: str) -> str:
    """Build SQL to format a double to 15 significant digits, the most any payload double has."""
    return f"format_string('%.14e', double({value}))"


def _parse_measure(column: str) -> str:
    """Build SQL to parse the string in ``column`` to its target type, or null if invalid."""
    return parse_number(column, COLUMN_TYPES[column], signed=column == "percentage")


def _extract_label(feed: Feed) -> Column:
    """Extract the category, brand, cleaned district or pincode; null if the fact has no label."""
    label_name = feed.fact.label
    if label_name is None:
        return lit(None).cast("string")
    label = expr(f"IF(listed IS NULL, {_extract_raw_label(feed)}, listed.label)")
    return clean_district(label) if label_name == "district" else label


def _extract_raw_label(feed: Feed) -> str:
    if feed.shape == "members":
        return "member_name"
    value = f"try_variant_get(entry, '{feed.label}')"
    text = f"try_variant_get(entry, '{feed.label}', 'string')"
    if feed.missing_label is not None:
        text = f"coalesce({text}, IF({value} IS NULL, '{feed.missing_label}', NULL))"
    # An integer in scientific notation parses as a double and would be formatted as 560001.0.
    is_double = f"contains({text}, '.') AND schema_of_variant({value}) = 'DOUBLE'"
    is_integral_double = f"{is_double} AND double({value}) % 1 = 0"
    integer_text = f"string(try_cast({_format_double(value)} AS decimal(38,0)))"
    return f"IF({is_integral_double}, {integer_text}, {text})"


def _flatten_deliveries(spark: SparkSession, source: Source, table: str) -> DataFrame:
    return flatten(read_feed(spark, source, table), table)


def flatten_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Build ``agg_transaction``: one row per delivered category, from its first payment instrument."""
    return _flatten_deliveries(spark, source, "agg_transaction")


def flatten_users(spark: SparkSession, source: Source) -> DataFrame:
    """Build ``agg_user``: one row per delivered file, with zeros if it has no user totals."""
    return _flatten_deliveries(spark, source, "agg_user")


def flatten_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Build ``agg_user_device``. An invalid percentage becomes null and the row is kept."""
    return _flatten_deliveries(spark, source, "agg_user_device")


def flatten_insurance(spark: SparkSession, source: Source) -> DataFrame:
    """Build ``agg_insurance``: one row of policies and premium per entry, regardless of its name."""
    return _flatten_deliveries(spark, source, "agg_insurance")


def flatten_district_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Build ``map_transaction``: one row per delivered district, from its first metric."""
    return _flatten_deliveries(spark, source, "map_transaction")


def flatten_district_users(spark: SparkSession, source: Source) -> DataFrame:
    """Build ``map_user`` from a JSON object keyed by district name."""
    return _flatten_deliveries(spark, source, "map_user")


def flatten_district_insurance(spark: SparkSession, source: Source) -> DataFrame:
    """Build ``map_insurance``: one row per delivered district, from its first metric."""
    return _flatten_deliveries(spark, source, "map_insurance")


def flatten_top_districts(spark: SparkSession, source: Source) -> DataFrame:
    """Build ``top_transaction_district`` from the source's own district leaderboards."""
    return _flatten_deliveries(spark, source, "top_transaction_district")


def flatten_top_pincodes(spark: SparkSession, source: Source) -> DataFrame:
    """Build ``top_transaction_pincode``. Pincodes are strings and keep their leading zeros."""
    return _flatten_deliveries(spark, source, "top_transaction_pincode")


def flatten_top_user_pincodes(spark: SparkSession, source: Source) -> DataFrame:
    """Build ``top_user_pincode``. The district lists in the same files are not loaded."""
    return _flatten_deliveries(spark, source, "top_user_pincode")
