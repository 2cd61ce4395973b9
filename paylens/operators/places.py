"""Geographic aggregations and top-N rankings that use the state dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paylens.operators.ranking import largest_first, top_n, top_n_per_group
from paylens.operators.totals import sum_by


def identified(facts: DataFrame) -> DataFrame:
    """Return rows with a non-null state and district."""
    return facts.filter("state IS NOT NULL AND district IS NOT NULL")


def sum_per_state(
    facts: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    *measures: str,
    keep_unknown: bool = False,
    **aliases: str,
) -> DataFrame:
    """Sum measures by state and ``keys``, then join the state dimension.

    Aggregating first reduces a hot state to a few rows before the join. The dimension grows with
    the data, so it has no broadcast hint: Spark decides from its measured size. States missing
    from the dimension are dropped, or kept with null attributes if ``keep_unknown`` is set.
    """
    state_totals = sum_by(facts, ["state", *keys], *measures, **aliases)
    return state_totals.join(states, "state", "left" if keep_unknown else "inner")


def sum_by_geography(
    facts: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    *measures: str,
    keep_unknown: bool = False,
    **aliases: str,
) -> DataFrame:
    """Aggregate like ``sum_by``, allowing state dimension columns in ``keys``."""
    fact_keys = [key for key in keys if key not in states.columns]
    state_totals = sum_per_state(
        facts, states, fact_keys, *measures, keep_unknown=keep_unknown, **aliases
    )
    return sum_by(state_totals, keys, *measures, *aliases)


def top_states(
    metrics_df: DataFrame, states: DataFrame, metric: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` known states by ``metric``. Expects one input row per state."""
    order_by = largest_first(metric, "state_display", "state")
    joined = metrics_df.join(states, "state").select("state", "state_display", metric)
    return top_n(joined, limit, order_by)


def top_n_per_state(
    facts: DataFrame, states: DataFrame, place_col: str, limit: int
) -> DataFrame:
    """Return each known state's top ``limit`` values of ``place_col`` by transaction amount."""
    totals = sum_by(facts, ["state", place_col], amt="txn_amount")
    ranked = top_n_per_group(totals, ["state"], limit, "amt", ties=[place_col])
    return ranked.join(states, "state").select(
        "state", "position", "state_display", place_col, "amt"
    )
