"""Near-duplicate document detection using bottom-k MinHash sketches.

A single hash function maps a document's shingles to 64 bits, and its sketch retains the k smallest.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. An inverted index on sketch values gives the overlap of every pair of sketches sharing a value.
3. The k smallest values of two sketches form a sketch of the union. The fraction present in both
   estimates the Jaccard similarity, and pairs implausibly far below the threshold are pruned.
4. The remaining candidates are verified on their full shingle sets: first one candidate per
   document, then only the pairs that are not already connected.

Long posting lists are never self-joined. Pairs whose entire overlap could lie in long posting lists
are found by the exact search in ``crowded_sets`` instead.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from paylens.llm.arrays import distinct, lengths_to_offsets
from paylens.llm.batches import Columns, to_list_array, map_slices
from paylens.llm.components import find_connected_components, with_component
from paylens.llm.corpus import broadcast_if_small, sanitize_text
from paylens.llm.crowded_sets import RarestFirstIndex
from paylens.llm.hot_keys import HotKeys, filter_duplicate_keys
from paylens.llm.words import ASCII_LOWER, hash_ngrams, split_words
from paylens.operators.totals import union_by_name
from paylens.runtime import pin, materialize_with_metrics, short_lived_shuffles

# Maximum probability that a pair exactly at the threshold is pruned because of a low estimate.
MAX_FALSE_NEGATIVE_RATE = 1e-9


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    sketch_size: int = 64,
    short_list: int = 16,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. Documents with a Jaccard similarity of at least
    ``percent`` are connected. ``component_id`` is the smallest id in the connected component, and
    that document is kept.

    Text that is null or has no words never matches. Neither does a row with a null id, which is
    kept and has no component. Rows with the same id share a component. ``sketch_size`` and
    ``short_list`` (the maximum posting list length to self-join) affect performance, not results.
    Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(sanitize_text().alias("text"), col("doc_id").cast("long"))
    sketch_fn = partial(
        _compute_sketches, shingle_words=shingle_words, sketch_size=sketch_size
    )
    schema = "doc_id long, n_shingles long, digest binary, sketch array<long>"
    sketches, metrics = materialize_with_metrics(
        map_slices(texts, sketch_fn, schema), most="count(*)"
    )

    with short_lived_shuffles(docs.sparkSession):
        eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        with_canonical = _with_canonical_id(eligible, **metrics)
        canonical = with_canonical.filter("first IS NULL OR first = doc_id").select(
            "doc_id", "sketch"
        )

        candidates, fallback_ids = _find_candidate_pairs(
            canonical, percent, sketch_size, short_list
        )
        candidate_ids = broadcast_if_small(
            _explode_pair_ids(candidates).union(fallback_ids).distinct()
        )
        shingle_fn = partial(_compute_shingle_sets, shingle_words=shingle_words)
        candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi").select(
            "text", "doc_id"
        )
        shingle_sets = pin(
            map_slices(candidate_texts, shingle_fn, "doc_id long, shingles array<long>")
        )
        exact_pairs = with_canonical.filter("first != doc_id").selectExpr(
            "first AS a", "doc_id AS b"
        )
        components = _find_verified_components(
            exact_pairs, candidates, fallback_ids, shingle_sets, percent
        )

    return with_component(sketches, components, "doc_id", "component_id").selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, *versions: DataFrame, **settings: int
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``find_near_duplicates``, preserving all columns.

    ``versions`` holds alternative texts of the same documents. A match between any two texts counts.
    """
    texts = union_by_name(df.select("doc_id", "text") for df in (docs, *versions))
    duplicate_ids = (
        find_near_duplicates(texts, **settings).filter("NOT kept").select("doc_id")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def min_jaccard_estimate(percent: int, sketch_size: int) -> float:
    """Return the estimate cutoff that meets ``MAX_FALSE_NEGATIVE_RATE`` for a pair at the threshold."""
    threshold = percent / 100
    probabilities = (
        math.comb(sketch_size, overlap)
        * threshold**overlap
        * (1 - threshold) ** (sketch_size - overlap)
        for overlap in range(sketch_size)
    )
    return (
        sum(cdf <= MAX_FALSE_NEGATIVE_RATE for cdf in accumulate(probabilities))
        / sketch_size
    )


def _with_canonical_id(sketches: DataFrame, most: int) -> DataFrame:
    """Add ``first``, the smallest id with the same shingle set, or null if the set is unique.

    ``most`` is an upper bound on the row count.
    """
    groups = sketches.groupBy("digest").agg(
        expr("min(doc_id) first"), expr("count(*) count")
    )
    duplicates = broadcast_if_small(groups.filter("count > 1"))
    return HotKeys(duplicates, "digest", most=most).join(
        sketches, duplicates.drop("count"), "left"
    )


def _find_candidate_pairs(
    sketches: DataFrame, percent: int, sketch_size: int, short_list: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs ``(a, b)`` that pass the estimate cutoff, and the ids that need exact search."""
    min_estimate = min_jaccard_estimate(percent, sketch_size)
    with_min_overlap = sketches.selectExpr(
        "*", f"int(floor({min_estimate} * size(sketch))) AS needed"
    )
    postings = with_min_overlap.selectExpr(
        "doc_id", "needed", "explode(sketch) AS value"
    )
    shared = filter_duplicate_keys(postings, "value")
    long_list_count = count_if(col("count") > short_list).over(
        Window.partitionBy("doc_id")
    )
    # The overlap still required in short posting lists, even if a match shares all the long ones.
    shared = pin(shared.withColumn("needed", col("needed") - long_list_count))
    fallback_ids = (
        shared.filter("needed <= 0").select("doc_id")
        if min_estimate
        else sketches.select("doc_id")
    )

    short_postings = shared.filter(f"count <= {short_list}").select(
        "value", "doc_id", "needed"
    )
    left, right = (
        short_postings.toDF("value", side, f"needed_{side}") for side in "ab"
    )
    joined = left.join(right, "value")
    overlaps = joined.filter("a < b").groupBy("a", "b")
    overlap_checks = overlaps.agg(
        expr("count(*) >= min(greatest(needed_a, needed_b)) AS enough")
    )
    pairs = _join_pair_arrays(overlap_checks.filter("enough").drop("enough"), sketches)
    union_sketch = f"slice(sort_array(array_union(of_a, of_b)), 1, {sketch_size})"
    intersection_size = (
        f"size(array_intersect({union_sketch}, array_intersect(of_a, of_b)))"
    )
    candidates = pairs.filter(
        f"{intersection_size} >= floor({min_estimate} * size({union_sketch}))"
    )
    return pin(candidates.select("a", "b")), broadcast_if_small(fallback_ids.distinct())


def _find_verified_components(
    exact_pairs: DataFrame,
    candidates: DataFrame,
    fallback_ids: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
) -> DataFrame:
    """Return the connected components of all true matches, verifying only the pairs needed to find them."""
    fallback_index = None
    initial_pairs = candidates.groupBy("b").agg(F.min("a").alias("a"))
    if not fallback_ids.isEmpty():
        fallback_index = RarestFirstIndex(
            shingle_sets.join(fallback_ids, "doc_id", "left_semi"), percent
        )
        initial_pairs = initial_pairs.unionByName(fallback_index.hub_pairs())
    components = find_connected_components(
        exact_pairs.union(_verify_pairs(initial_pairs, shingle_sets, percent))
    )

    remaining = candidates.selectExpr(
        "*", "min(a) OVER (PARTITION BY b) AS tried"
    ).filter("a > tried")
    labelled = with_component(
        with_component(remaining, components, "a", "of_a"), components, "b", "of_b"
    )
    edges = _verify_pairs(
        labelled.filter("of_a != of_b").select("a", "b"), shingle_sets, percent
    )
    if fallback_index:
        edges = edges.union(fallback_index.open_links(components, shingle_sets))
    edges, metrics = materialize_with_metrics(edges, links="count(*)")
    return (
        find_connected_components(edges.union(components))
        if metrics["links"]
        else components
    )


def _verify_pairs(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    overlap = "size(array_intersect(of_a, of_b))"
    total_size = "size(of_a) + size(of_b)"
    joined = _join_pair_arrays(pairs.distinct(), shingle_sets)
    return joined.filter(
        f"{100 + percent}L * {overlap} >= {percent}L * ({total_size})"
    ).select("a", "b")


def _join_pair_arrays(pairs: DataFrame, arrays: DataFrame) -> DataFrame:
    """Add both documents' arrays to each pair as ``of_a`` and ``of_b``. No other arrays are shuffled.

    High-degree documents appear in ``a``, so that join is salted to spread their pairs across tasks.
    """
    pairs, metrics = materialize_with_metrics(pairs, most="count(*)")
    hot_keys = HotKeys(pairs.groupBy("a").count(), "a", **metrics)
    filtered = arrays.join(
        broadcast_if_small(_explode_pair_ids(pairs).distinct()), "doc_id", "left_semi"
    )
    return hot_keys.join(
        pairs.join(filtered.toDF("b", "of_b"), "b"), filtered.toDF("a", "of_a")
    )


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(a, b)) AS doc_id")


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles."""
    words = split_words(texts, ASCII_LOWER)
    ngram_hashes = hash_ngrams(words.hashes, shingle_words).view(np.int64)
    return [
        (
            distinct(ngram_hashes[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else hash_ngrams(words.hashes[start:end], end - start).view(np.int64)
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def _compute_sketches(
    texts: pa.Array, doc_ids: pa.Array, shingle_words: int, sketch_size: int
) -> Columns:
    shingle_sets = _hash_shingles(texts, shingle_words)
    sketches = _to_list_array([shingles[:sketch_size] for shingles in shingle_sets])
    return (
        doc_ids,
        list(map(len, shingle_sets)),
        list(map(xxhash.xxh3_128_digest, shingle_sets)),
        sketches,
    )


def _compute_shingle_sets(
    texts: pa.Array, doc_ids: pa.Array, shingle_words: int
) -> Columns:
    return doc_ids, _to_list_array(_hash_shingles(texts, shingle_words))


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(arrays), lengths_to_offsets(list(map(len, arrays)))
    )
