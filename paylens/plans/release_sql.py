"""DuckDB reference query for the quarantine job, used as the expected result in tests."""

from paylens.plans.control_totals_sql import control_totals
from paylens.plans.release import OUTCOMES
from paylens.quality.constraints import TEXT_WIDTHS
from paylens.schema import FACTS, Fact


def _outcome_totals_sql(fact: Fact) -> str:
    label_col = fact.label or "state"
    return f"""
    SELECT '{fact.name}' AS table_name, outcome, count(found) AS row_count,
           {control_totals(fact.name)}
    FROM (SELECT unnest({list(OUTCOMES)}) AS outcome)
    LEFT JOIN (
        SELECT *, CASE WHEN {" OR ".join(f"{column} IS NULL" for column in fact.columns)}
                           THEN 'null_value'
                       WHEN state NOT IN (SELECT state FROM dim_state) THEN 'unknown_state'
                       WHEN quarter NOT IN (1, 2, 3, 4) THEN 'bad_quarter'
                       WHEN least({", ".join(fact.measures)}) < 0 THEN 'negative'
                       WHEN length(state) > 64 OR length({label_col}) > {TEXT_WIDTHS[label_col]}
                           THEN 'too_long'
                       ELSE 'kept' END AS found
        FROM {fact.name}) ON found = outcome
    GROUP BY outcome"""


WAREHOUSE_QUARANTINE = "\nUNION ALL".join(map(_outcome_totals_sql, FACTS.values()))
