"""District-by-quarter panel data shared by the time-series models.

A *cell* is a district's total ``txn_amount`` in one valid quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from paylens.operators.periods import VALID_QUARTER
from paylens.operators.places import identified
from paylens.schema import DISTRICT
from paylens.sources.warehouse import Source, read_table


def read_district_years(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per district and year with four quarterly ``amounts``, null where missing.

    Packing a year into one row cuts the row count of downstream shuffles and sorts to a quarter.
    """
    facts_df = identified(read_table(spark, source, "map_transaction")).filter(
        VALID_QUARTER
    )
    sums_sql = ", ".join(
        f"sum(txn_amount) FILTER (WHERE quarter = {n})" for n in range(1, 5)
    )
    return facts_df.groupBy(*DISTRICT, "year").agg(
        expr(f"array({sums_sql}) AS amounts")
    )


def read_district_histories(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per district with ``history``, a sorted array of (``period``, ``amount``).

    Periods count quarters from year zero. The array has at most one element per quarter, so its
    size is bounded by the time range regardless of how many fact rows a district has.
    """
    cells_sql = ", ".join(
        f"struct(year * 4L + {n} period, amounts[{n}] amount)" for n in range(4)
    )
    sorted_sql = f"flatten(sort_array(collect_list(array({cells_sql}))))"
    history = expr(f"filter({sorted_sql}, cell -> cell.amount IS NOT NULL) AS history")
    return read_district_years(spark, source).groupBy(*DISTRICT).agg(history)
