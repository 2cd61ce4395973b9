"""Sample labelled documents for classifier training."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from paylens.llm.corpus import sanitize_text
from paylens.runtime import materialize_with_metrics


class TrainingSample(NamedTuple):
    """Labelled ``(text, label, doc_id)`` rows, with their total and positive counts."""

    rows: DataFrame
    size: int
    positives: int

    @property
    def prior(self) -> float:
        """The Laplace-smoothed prior of the positive class, which is 0.5 for an empty sample."""
        return (self.positives + 1) / (self.size + 2)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` is in ``fold``, by CRC-32 of its string form. False if null."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> TrainingSample:
    """Sample at most ``max_examples`` documents with binary labels, by the hash of ``doc_id``.

    Labels that are null or neither 0 nor 1 are ignored. Rows are deduplicated by ``doc_id``,
    keeping the maximum label and the lexicographically smallest text.
    """
    int_labels_df = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    deduped_df = (
        int_labels_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched_df = deduped_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_df = matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts_df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    examples_df, metrics = materialize_with_metrics(
        texts_df.groupBy("doc_id", "label").agg(F.min(sanitize_text()).alias("text")),
        size="count(*)",
        positives="count_if(label = 1)",
    )
    return TrainingSample(examples_df.select("text", "label", "doc_id"), **metrics)
