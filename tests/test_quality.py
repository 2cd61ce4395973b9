"""Each data quality check detects the violations it targets and passes on a valid warehouse."""

import pytest

from paylens.quality import constraints, reconciliation
from paylens.schema import FACTS
from tests.builders import make_state_rows, write_warehouse
from tests.comparison import as_tuples, assert_same_rows


def _write_valid_warehouse_with(folder, **extra_rows):
    """Write a warehouse with one valid row per table, plus ``extra_rows``."""
    tables = {"dim_state": make_state_rows("a")}
    for name, fact in FACTS.items():
        tables[name] = [
            (*("a", 2024, 1, "x")[: len(fact.key)], *[1] * len(fact.values))
        ]
    return write_warehouse(
        folder, **{name: tables[name] + extra_rows.get(name, []) for name in tables}
    )


def _failed_checks(checks_df, *columns):
    return checks_df.filter("NOT passed").select(*columns)


@pytest.mark.parametrize(
    "check",
    [
        constraints.key_uniqueness_check,
        constraints.foreign_key_check,
        constraints.column_constraint_check,
        reconciliation.top_list_check,
    ],
)
def test_valid_warehouse_passes_checks(spark, tmp_path, check):
    results_df = (
        check(spark, _write_valid_warehouse_with(tmp_path)).select("passed").distinct()
    )
    assert as_tuples(results_df) == [(True,)]


def test_uniqueness_check_distinguishes_key_conflicts_from_exact_duplicates(
    spark, tmp_path
):
    source = _write_valid_warehouse_with(
        tmp_path,
        dim_state=[("a", "Again", "South", "Coast")],
        map_user=[(None, 2024, 1, None, user_count, 1) for user_count in (1, 1, 2)],
    )
    assert_same_rows(
        _failed_checks(constraints.key_uniqueness_check(spark, source), "*"),
        [("dim_state", 2, 1, 1, 0, False), ("map_user", 4, 1, 2, 1, False)],
    )


def test_period_without_transactions_violates_date_foreign_key(spark, tmp_path):
    source = _write_valid_warehouse_with(tmp_path, agg_user=[("a", 2023, 1, 1, 1)] * 2)
    assert as_tuples(
        _failed_checks(constraints.foreign_key_check(spark, source), "*")
    ) == [("agg_user", "dim_date", 2, 1, False)]


def test_max_length_counts_characters_including_trailing_spaces(spark, tmp_path):
    device_rows = [("a", 2024, 1, brand, 1, 1) for brand in ("é" * 32, "x" * 32 + " ")]
    source = _write_valid_warehouse_with(tmp_path, agg_user_device=device_rows)
    checks_df = constraints.column_constraint_check(spark, source)
    assert as_tuples(
        _failed_checks(checks_df, "column_name", "rule", "violations")
    ) == [("brand", "max_length", 1)]


def test_coverage_gaps_are_classified(spark, tmp_path):
    periods = [(2023, 4), (2024, 1), (2024, 2), (2024, 3), (2024, 4), (2024, 5)]
    rows = [(None, *period, 0, 0) for period in periods] + [
        ("a", 2024, q, 0, 0) for q in (1, 3, 5)
    ]
    source = write_warehouse(
        tmp_path, dim_state=make_state_rows("a", "b"), agg_user=rows
    )
    assert_same_rows(
        reconciliation.coverage_gaps(spark, source).drop("table_name"),
        [
            ("a", 2023, 4, "before_first"),
            ("a", 2024, 2, "hole"),
            ("a", 2024, 4, "after_last"),
            *(("b", *period, "never") for period in periods[:-1]),
        ],
    )


def test_misspelt_states_are_matched_only_when_unambiguous(spark, tmp_path):
    expected = {
        "Oak-&-Ash": "oak-&-ash",
        "oak-and-ash-ut": "oak-&-ash",
        "elm north": "elm-north",
        "elm old": "elm",
        "elm-north-union-territory": "elm-north",
        "Fir Top": None,
        "yew": None,
    }
    source = write_warehouse(
        tmp_path,
        dim_state=make_state_rows(
            "oak-&-ash", "elm", "elm-north", "fir", "fir-top", "fir_top"
        ),
        agg_user=[(slug, 2024, 1, 0, 0) for slug in (*expected, "elm", None)],
    )
    matches_df = reconciliation.unknown_states(spark, source).select(
        "state", "likely_state"
    )
    assert dict(as_tuples(matches_df)) == expected
