"""Test the sixty catalogue queries, individually and as a batch."""

import pytest

from paylens.catalogue import growth, questions_sql
from paylens.catalogue.questions import CATALOGUE
from paylens.plans.catalogue_run import query_catalogue_run
from tests.builders import write_warehouse
from tests.comparison import as_tuples, assert_same_rows, run_sql


def _expected(name, warehouse):
    return run_sql(getattr(questions_sql, name.upper()), warehouse)


def test_catalogue_has_sixty_unique_queries():
    assert len({question.name for question in CATALOGUE}) == len(CATALOGUE) == 60


@pytest.mark.parametrize("question", CATALOGUE, ids=lambda question: question.name)
def test_query_rows_and_order_match_reference_sql(spark, odd, cluster_like, question):
    result_df = question.answer(spark, odd)
    expected = _expected(question.name, odd)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected, ordered=True)


def test_batch_run_writes_every_query_result(spark, warehouse, tmp_path):
    manifest = (
        query_catalogue_run(spark, warehouse, str(tmp_path)).orderBy("number").collect()
    )

    assert [entry.name for entry in manifest] == [
        question.name for question in CATALOGUE
    ]
    for entry in manifest:
        expected = _expected(entry.name, warehouse)
        assert entry.row_count == expected.num_rows
        assert_same_rows(
            spark.read.parquet(str(tmp_path / f"name={entry.name}")), expected
        )


def test_state_qoq_returns_growth_for_requested_state(spark, tmp_path):
    rows = [
        ("big", 2024, 1, "c", 1, 99),
        ("a", 2024, 1, "c", 1, 8),
        ("a", 2024, 3, "c", 1, 9),
    ]
    growth_df = growth.state_qoq(
        spark, write_warehouse(tmp_path, agg_transaction=rows), state="a"
    )
    assert as_tuples(growth_df) == [(2024, 1, 8, None), (2024, 3, 9, 12.5)]
