"""Sketches and models against brute-force versions and held-out data."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from paylens.analytics.districts_sql import DISTRICT_KEY_NOT_NULL
from paylens.analytics.sketches import approx_coverage_counts, approx_district_quantiles
from paylens.models.forecast import district_value_forecast
from paylens.models.like_for_like import like_for_like_index
from paylens.models.potential import insurance_potential
from paylens.models.segments import FEATURES, district_segments
from paylens.sources.warehouse import read_table
from tests.builders import write_warehouse
from tests.comparison import as_tuples, assert_same_rows, run_sql

DISTRICT_TOTALS = f"""
SELECT state, district, year, quarter, sum(txn_amount) AS amount
FROM map_transaction WHERE {DISTRICT_KEY_NOT_NULL} GROUP BY ALL"""
VALID_DISTRICT_TOTALS = f"FROM ({DISTRICT_TOTALS}) WHERE quarter BETWEEN 1 AND 4"


def _read_district_tables(spark, folder):
    names = ("map_transaction", "map_user", "map_insurance")
    return {name: read_table(spark, folder, name) for name in names}


def _write_panel_warehouse(folder, **amounts):
    """A warehouse from ``district={period: amount}``, counting periods from 2019 Q1."""
    rows = [
        ("a", 2019 + period // 4, period % 4 + 1, district, 1, round(amount, 2))
        for district, cells in amounts.items()
        for period, amount in cells.items()
    ]
    return write_warehouse(folder, map_transaction=rows)


def test_coverage_estimates_are_close(spark, warehouse):
    exact = run_sql(
        f"""SELECT 'state', year, count(DISTINCT state), count(*)
            FROM map_transaction GROUP BY ROLLUP (year) UNION ALL
            SELECT 'district', year,
                   count(DISTINCT [state, district]) FILTER ({DISTRICT_KEY_NOT_NULL}), count(*)
            FROM map_transaction GROUP BY ROLLUP (year) UNION ALL
            SELECT 'pincode', year, count(DISTINCT pincode), count(*)
            FROM top_transaction_pincode GROUP BY ROLLUP (year)""",
        warehouse,
    )
    found = {
        row[:2]: row[2:] for row in as_tuples(approx_coverage_counts(spark, warehouse))
    }

    assert len(found) == exact.num_rows
    for entity, year, distinct, rows in as_tuples(exact):
        assert found[entity, year] == (pytest.approx(distinct, rel=0.05, abs=2), rows)


def test_quantiles_are_actual_values_near_their_position(spark, warehouse):
    periods = f"SELECT year, quarter, list(amount ORDER BY amount) FROM ({DISTRICT_TOTALS}) GROUP BY ALL"
    values = {row[:2]: row[2] for row in as_tuples(run_sql(periods, warehouse))}

    picks = sorted(as_tuples(approx_district_quantiles(spark, warehouse)))

    assert len(picks) == 5 * len(values)
    assert picks == sorted(picks, key=lambda pick: (*pick[:2], pick[4]))
    for year, quarter, percentile, size, amount in picks:
        positions = [
            n for n, value in enumerate(values[year, quarter], 1) if value == amount
        ]
        assert size == len(values[year, quarter])
        assert any(
            abs(n - percentile * size / 100) <= 0.01 * size + 1 for n in positions
        )


def test_a_quantile_too_large_for_a_double_keeps_its_paise(spark, tmp_path):
    amount = Decimal("123456789012345678.91")
    picks = approx_district_quantiles(
        spark, _write_panel_warehouse(tmp_path, big={0: amount})
    )
    assert as_tuples(picks.select("amount")) == [(amount,)] * 5


def test_the_index_agrees_with_proportional_fitting(spark, warehouse):
    cells = run_sql(f"{VALID_DISTRICT_TOTALS} AND amount > 0", warehouse).to_pandas()
    table = cells.pivot(
        index=["state", "district"], columns=["year", "quarter"], values="amount"
    )
    amounts = np.nan_to_num(table.to_numpy(float))
    present = amounts > 0
    levels = np.ones(amounts.shape[1])
    for _ in range(200_000):
        sizes = amounts.sum(axis=1) / (present @ levels)
        levels, earlier = amounts.sum(axis=0) / (sizes @ present), levels
        if np.allclose(levels, earlier, rtol=1e-13, atol=0):
            break
    by_period = dict(
        zip(table.columns, zip(present.sum(axis=0), amounts.sum(axis=0), levels))
    )

    index = sorted(as_tuples(like_for_like_index(spark, warehouse)))

    assert [row[:2] for row in index] == sorted(by_period)
    for year, quarter, *figures in index:
        districts, amount, level = by_period[year, quarter]
        expected = [districts, amount, 100 * level / by_period[min(by_period)][2]]
        assert list(map(float, figures)) == pytest.approx(expected, rel=1e-8)


def test_the_index_follows_a_thin_chain_and_stops_at_a_break(spark, tmp_path):
    # Each link doubles, but the links differ in size by up to twelve orders of magnitude.
    links = {
        f"d{n}": {n: 1000 ** (n % 5), n + 1: 2 * 1000 ** (n % 5)} for n in range(12)
    }
    source = _write_panel_warehouse(
        tmp_path, **links, alone={3: 10**15}, island={14: 5, 15: 6}, lost={17: 1}
    )

    index = like_for_like_index(spark, source).orderBy("year", "quarter")

    values = [value for (value,) in as_tuples(index.select("index_value"))]
    assert values[:13] == pytest.approx([100 * 2**n for n in range(13)], rel=1e-8)
    assert values[13:] == [None] * 3


def test_a_single_period_has_index_100(spark, tmp_path):
    index = like_for_like_index(
        spark, _write_panel_warehouse(tmp_path, x={0: 5}, y={0: 7, 1: 0})
    )
    assert as_tuples(index) == [(2019, 1, 2, 12, 100.0)]


def test_segments_are_settled_and_beat_equal_groups(spark, warehouse):
    active = f"""
        SELECT state, district, amount / volume, volume / users, opens / users
        FROM (SELECT state, district, sum(txn_amount) amount, sum(txn_count) volume
              FROM map_transaction GROUP BY ALL)
        JOIN (SELECT state, district, sum(registered_users) users, sum(app_opens) opens
              FROM map_user GROUP BY ALL) USING (state, district)
        WHERE least(amount, volume, users, opens) > 0"""
    result = district_segments(spark, warehouse)
    assert_same_rows(result.drop("segment"), run_sql(active, warehouse))
    rows = result.toPandas()
    if rows.empty:
        return

    logs = np.log(rows[list(FEATURES)])
    points = (logs - logs.mean()) / logs.std(ddof=0)
    means = points.groupby(rows.segment).mean()
    distances = ((points.to_numpy()[:, None] - means.to_numpy()) ** 2).sum(axis=2)

    def scatter(groups):
        return (
            ((points - points.groupby(groups).transform("mean")) ** 2).sum(axis=0).sum()
        )

    assert (
        list(means.index) == [1, 2, 3, 4] and means.avg_ticket.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == rows.segment).mean() >= 0.99
    quartiles = pd.qcut(rows.avg_ticket.rank(method="first"), 4, labels=False)
    assert scatter(rows.segment) <= scatter(quartiles)


@pytest.mark.parametrize(
    "tickets", [[5] * 300 + [6, 7, 900], [5] * 9 + [8], [5] * 6, [5]]
)
def test_every_distinct_point_gets_a_segment_while_there_are_some_left(
    spark, tmp_path, tickets
):
    source = write_warehouse(
        tmp_path,
        map_transaction=[
            ("a", 2024, 1, f"d{n}", 1, ticket) for n, ticket in enumerate(tickets)
        ],
        map_user=[("a", 2024, 1, f"d{n}", 3, 7) for n in range(len(tickets))],
    )
    segments = (
        district_segments(spark, source).select("segment", "avg_ticket").distinct()
    )
    assert sorted(as_tuples(segments)) == list(enumerate(sorted(set(tickets)), 1))


def test_the_forecast_covers_districts_with_enough_history(spark, warehouse):
    expected = f"""
        WITH cells AS (SELECT *, max(year) OVER () AS latest FROM ({VALID_DISTRICT_TOTALS})),
        due AS (
            SELECT state, district, latest AS year, unnest([1, 2, 3, 4]) AS quarter
            FROM cells WHERE cells.year < latest GROUP BY 1, 2, 3 HAVING count(*) >= 8)
        SELECT due.*, cells.amount, earlier.amount
        FROM due LEFT JOIN cells USING (state, district, year, quarter)
        LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM cells) earlier
            USING (state, district, year, quarter)"""
    forecast = district_value_forecast(spark, warehouse)

    assert_same_rows(forecast.drop("forecast"), run_sql(expected, warehouse))
    assert all(
        0 <= value < np.inf for (value,) in as_tuples(forecast.select("forecast"))
    )


def test_the_forecast_halves_the_error_of_repeating_last_year(spark, sample):
    rows = district_value_forecast(spark, sample).where(
        "actual > 0 AND last_year_amount > 0"
    )
    errors = rows.selectExpr(
        *(
            f"median(abs({guess} / actual - 1))"
            for guess in ("forecast", "last_year_amount")
        )
    ).first()
    assert errors[0] < errors[1] / 2


def test_the_forecast_recovers_trend_and_season_despite_a_spike(spark, tmp_path):
    def series(size):
        return {t: size * 1.05**t * (1, 1.2, 0.9, 1.5)[t % 4] for t in range(16)}

    spiked = {**series(3e6), 10: 9e8}
    idle = dict.fromkeys(range(16), 0)
    source = _write_panel_warehouse(
        tmp_path, x=series(1e6), y=series(2e6), spiked=spiked, idle=idle
    )

    rows = as_tuples(
        district_value_forecast(spark, source).select("forecast", "actual")
    )

    assert len(rows) == 16
    assert all(
        forecast == pytest.approx(float(actual), rel=0.02) for forecast, actual in rows
    )


def test_the_forecast_never_sees_the_held_out_year(spark, sample):
    facts = read_table(spark, sample, "map_transaction")
    (latest,) = facts.selectExpr("max(year)").first()
    altered = facts.withColumn(
        "txn_amount", expr(f"IF(year = {latest}, -1, txn_amount)")
    )

    before, after = (
        sorted(
            as_tuples(
                district_value_forecast(spark, {"map_transaction": rows}).drop("actual")
            )
        )
        for rows in (facts, altered)
    )
    assert before == after


def test_expected_premium_covers_every_active_district(spark, warehouse):
    def latest(table, sums):
        return f"""(SELECT state, district, {sums} FROM {table}
                    WHERE year = (SELECT max(year) FROM map_insurance) GROUP BY ALL)"""

    active = f"""
        SELECT state, district, users, premium
        FROM {latest("map_transaction", "sum(txn_amount) amount, sum(txn_count) volume")}
        JOIN {latest("map_user", "sum(registered_users) users")} USING (state, district)
        LEFT JOIN {latest("map_insurance", "sum(premium_amount) premium")} USING (state, district)
        WHERE least(amount, volume, users) > 0"""
    rows = as_tuples(insurance_potential(spark, warehouse))

    assert_same_rows([row[:4] for row in rows], run_sql(active, warehouse))
    for *_, premium, expected, shortfall in rows:
        assert 0 < expected < np.inf and shortfall == expected - float(premium or 0)


def test_expected_premium_beats_any_flat_rate(spark, sample):
    insured = insurance_potential(spark, sample).where("premium > 0")
    error, flat_error = insured.selectExpr(
        "avg(pow(ln(expected_premium / premium), 2))",
        "var_pop(ln(premium / registered_users))",
    ).first()
    assert error < flat_error / 2


def test_a_district_s_own_premium_does_not_move_its_expectation(spark, sample):
    tables = _read_district_tables(spark, sample)
    before = insurance_potential(spark, tables).where("premium > 0").first()
    is_it = (col("state") == before.state) & (col("district") == before.district)
    raised = col("premium_amount") * when(is_it, 1000).otherwise(1)
    tables["map_insurance"] = tables["map_insurance"].withColumn(
        "premium_amount", raised
    )

    after = insurance_potential(spark, tables).where(is_it).first()

    assert after.premium == 1000 * before.premium
    assert after.expected_premium == before.expected_premium


@pytest.mark.parametrize(
    "model", [district_segments, district_value_forecast, insurance_potential]
)
def test_models_do_not_depend_on_partitioning(spark, sample, request, model):
    usual = sorted(as_tuples(model(spark, sample)))

    request.getfixturevalue("cluster_like")
    shuffled = {
        name: rows.repartition(5)
        for name, rows in _read_district_tables(spark, sample).items()
    }

    assert sorted(as_tuples(model(spark, shuffled))) == usual


@pytest.mark.parametrize("model", [district_segments, like_for_like_index])
def test_a_fit_that_has_not_settled_is_an_error(spark, sample, monkeypatch, model):
    monkeypatch.setattr(f"{model.__module__}._MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        model(spark, sample)
