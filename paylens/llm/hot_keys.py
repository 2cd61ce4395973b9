"""Skew-aware joins that salt hot keys to spread their rows across multiple tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from paylens.runtime import materialize_with_metrics, unique_name

# Keys above this row count are hot and are salted into buckets of roughly this size.
PART_ROWS = 20_000
# Maximum number of keys to broadcast. Any other key has less than 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 100_000


class HotKeys:
    """Hot keys detected from ``counts``, which holds a row ``count`` per value of ``keys``.

    ``most`` is an upper bound on the counts, or None if there are none. If that bound rules out
    hot keys, ``counts`` is never evaluated.
    """

    def __init__(self, counts: DataFrame, *keys: str, most: int | None):
        self._keys = list(keys)
        self._parts = unique_name("parts")
        self._hot = None
        if (most or 0) > PART_ROWS:
            hot_counts = counts.filter(col("count") > PART_ROWS).orderBy(
                desc("count"), *keys
            )
            num_buckets = ceil(col("count") / PART_ROWS).alias(self._parts)
            hot_keys = hot_counts.limit(MAX_HOT_KEYS).select(*keys, num_buckets)
            hot_keys, metrics = materialize_with_metrics(hot_keys, keys="count(*)")
            self._hot = broadcast(hot_keys) if metrics["keys"] else None

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``rows`` into regular and hot-key rows. The latter is None if there are no hot keys."""
        if self._hot is None:
            return rows, None
        return tuple(
            rows.join(self._hot, self._keys, how) for how in ("left_anti", "left_semi")
        )

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted inner, left, semi or anti join, with the same result as an unsalted one.

        Hot keys are salted in ``rows``, and their rows in ``table`` are replicated for each salt.
        The salt is a hash of the row's content, so it is deterministic across task retries.
        """
        if self._hot is None:
            return rows.join(table, self._keys, how)
        num_buckets = col(self._parts)
        salt_col = unique_name("salt")
        row_salt = when(num_buckets.isNull(), 0).otherwise(
            pmod(xxhash64(*rows.columns), num_buckets)
        )
        all_salts = explode(sequence(lit(0), coalesce(num_buckets, lit(1)) - 1))
        salted, replicated = (
            df.join(self._hot, self._keys, "left")
            .withColumn(salt_col, salt_expr)
            .drop(self._parts)
            for df, salt_expr in ((rows, row_salt), (table, all_salts))
        )
        return salted.join(replicated, [*self._keys, salt_col], how).drop(salt_col)


def materialize_key_counts(counts: DataFrame, *keys: str) -> tuple[DataFrame, HotKeys]:
    """Materialize a DataFrame with a ``count`` per value of ``keys`` and detect its hot keys."""
    materialized, metrics = materialize_with_metrics(counts, most="max(count)")
    return materialized, HotKeys(materialized, *keys, **metrics)


def filter_duplicate_keys(rows: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Keep rows whose ``key`` occurs more than once. An inner join adds the key's row ``count``."""
    counts, hot_keys = materialize_key_counts(
        rows.groupBy(key).count().filter("count > 1"), key
    )
    return hot_keys.join(rows, counts, how)
