"""Test the toxicity and quality classifiers: held-out accuracy, reference parity and edge cases."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from paylens.llm import quality, toxicity
from paylens.llm.training import sample_labelled_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)


def make_toxicity_corpus(size: int) -> list[tuple[str, int]]:
    """Generate texts made toxic by a unigram, bigram or skip-gram. Far apart, the words are clean."""
    generator, rows = TextGenerator(3), []
    for i in range(size):
        is_toxic = i % 3 == 0
        toxic_phrases = ["zorg", "grim toad", f"vile {generator.text(1)} newt"]
        clean_phrases = [
            f"toad {generator.text(5)} grim",
            f"newt {generator.text(5)} vile",
        ]
        phrase = generator.choice(toxic_phrases if is_toxic else clean_phrases)
        rows.append(
            (
                f"{generator.text(generator.randint(5, 80))} {phrase} {generator.text(9)}",
                int(is_toxic),
            )
        )
    return rows


def make_quality_corpus(size: int) -> list[tuple[str, int]]:
    """Generate clean texts and low-quality texts deliberately corrupted in one of three ways."""
    generator, rows = TextGenerator(4), []
    for i in range(size):
        words = generator.words(generator.randint(20, 120))
        corrupted = [
            "!! ".join(words).upper(),
            "### ".join(words),
            " ".join(sorted(words[:5] * 12)),
        ]
        rows.append(
            (generator.choice(corrupted), 0) if i % 3 == 0 else (" ".join(words), 1)
        )
    return rows


def make_docs_and_labels(spark, rows, label_column, num_labelled):
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(rows[:num_labelled])]
    docs_df = documents(spark, enumerate(text for text, _ in rows))
    return docs_df, spark.createDataFrame(labels, f"doc_id long, {label_column} int")


@pytest.fixture(scope="module")
def trained(spark):
    toxicity_rows = make_toxicity_corpus(1500)
    quality_rows = make_quality_corpus(1500)
    return {
        toxicity: (
            toxicity.train(*make_docs_and_labels(spark, toxicity_rows, "toxic", 1000)),
            toxicity_rows[1000:],
        ),
        quality: (
            quality.train(*make_docs_and_labels(spark, quality_rows, "quality", 1000)),
            quality_rows[1000:],
        ),
    }


parametrize_classifiers = pytest.mark.parametrize("classifier", [toxicity, quality])


@parametrize_classifiers
def test_held_out_documents_are_classified_correctly(spark, trained, classifier):
    model, held_out = trained[classifier]
    docs_df = documents(spark, [(label, text) for text, label in held_out])
    assert classifier.score(docs_df, model).filter("predicted != doc_id").count() <= 5


@parametrize_classifiers
def test_edge_case_rows_are_scored_on_text_only(spark, trained, classifier):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (7, text) for text in EDGE_CASE_TEXTS
    ] * 2
    docs_df = with_conflicting_columns(documents(spark, rows))

    scored_df = classifier.score(docs_df, trained[classifier][0])

    assert scored_df.columns == docs_df.columns
    results = scored_df.collect()
    assert len(results) == len(rows) and all(0 <= row.score <= 1 for row in results)
    assert (
        len({(row.text or "", row.score) for row in results})
        == len(EDGE_CASE_TEXTS) - 1
    )
    assert classifier.score(docs_df.limit(0), trained[classifier][0]).collect() == []


@pytest.mark.parametrize(
    "classifier, label, unknown", [(toxicity, "toxic", 0), (quality, "quality", 0.5)]
)
def test_training_handles_empty_and_single_class_labels(
    spark, classifier, label, unknown
):
    rows = [("same words same", 0), ("same again", 0), (None, 0)] * 4
    docs_df, labels_df = make_docs_and_labels(spark, rows, label, len(rows))
    untrained_df = classifier.score(
        docs_df, classifier.train(docs_df, labels_df.limit(0))
    )
    assert {row.score for row in untrained_df.collect()} == {unknown}
    single_class_df = classifier.score(
        docs_df, classifier.train(with_conflicting_columns(docs_df), labels_df)
    )
    assert {row.predicted for row in single_class_df.collect()} == {0}


def test_training_sample_is_bounded_and_deduplicated_by_id(spark):
    docs_df = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    label_rows = [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (9, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    sample = sample_labelled_documents(
        docs_df.withColumn("label", lit(1)), labels_df, "toxic", 10
    )
    assert sorted(sample.rows.collect()) == [("", 0, 2), ("a", 1, 1)]
    assert sample_labelled_documents(docs_df, labels_df, "toxic", 1).size == 1


def test_detects_toxicity_at_end_of_long_text(trained):
    filler = " ".join(f"w{i}" for i in range(200_000))
    clean_score, toxic_score = trained[toxicity][0].probabilities(
        pa.array([filler, f"{filler} Zorg!"])
    )
    assert clean_score < toxicity.THRESHOLD < toxic_score


def test_flags_unseen_insult_variant_unless_diluted_by_long_text(spark):
    # Synthetic toxic examples in which every variant of the insult is unique.
    generator, rows = TextGenerator(5), []
    for i in range(300):
        insult = f"snarflk{i}" if i % 3 == 0 else ""
        rows.append(
            (f"{generator.text(30)} {insult} {generator.text(30)}", int(bool(insult)))
        )
    model = toxicity.train(*make_docs_and_labels(spark, rows, "toxic", len(rows)))

    filler = " ".join(f"w{i}" for i in range(500))
    texts = [
        f"{generator.text(40)} snarflkish",
        f"{filler}{' snarflkish' * 6}",
        f"{filler} snarflkish",
    ]
    short_score, repeated_score, diluted_score = model.probabilities(pa.array(texts))
    assert diluted_score < toxicity.THRESHOLD < min(short_score, repeated_score)


def test_l1_penalty_produces_sparse_weights(trained):
    assert 3 <= len(trained[toxicity][0].weights) < 300
    rng = np.random.default_rng(0)
    examples = [np.flatnonzero(rng.random(200) < 0.2) for _ in range(400)]
    labels = np.array([0 in example for example in examples], int)
    unregularized, regularized = (
        toxicity.Ftrl(l1=l1).fit(examples, labels, 200)[:-1] for l1 in (0, 4)
    )
    assert (
        np.flatnonzero(regularized).tolist() == [0]
        and np.count_nonzero(unregularized) > 20
    )


def test_ftrl_learns_weights_when_clean_examples_have_no_features():
    examples = [np.array([n % 4] * (n % 5 == 0), int) for n in range(200)]
    labels = np.array([len(example) for example in examples])
    *weights, intercept = toxicity.Ftrl().fit(examples, labels, 4)
    assert intercept < -2 and intercept + min(weights) > 2


def test_batched_knn_votes_match_brute_force(trained):
    model, held_out = trained[quality]
    random_labels = (
        np.random.default_rng(0).integers(2, size=len(model.labels)).astype(float)
    )
    noisy_model = quality.QualityModel(model.space, model.vectors, random_labels, 0.5)
    texts = pa.array([text for text, _ in held_out] * 2)
    for vector, vote in zip(
        model.space.embed(texts), noisy_model.votes(texts, 5), strict=True
    ):
        similarities = model.vectors @ vector
        is_neighbour = similarities > np.sort(similarities)[-5] - 1e-9
        assert vote == pytest.approx(
            np.average(random_labels[is_neighbour], weights=similarities[is_neighbour])
        )


def test_learns_rare_insults_across_partitions(spark, cluster_like):
    # Each synthetic insult appears in five of 6,000 labelled documents and in one held-out document.
    generator, rows = TextGenerator(6), []
    insults = ["".join(generator.choices("bcdfghjklqwxz", k=7)) for _ in range(300)]
    for insult in insults * 5 + [""] * 4500 + insults + [""] * 300:
        rows.append(
            (f"{generator.text(20)} {insult} {generator.text(20)}", int(bool(insult)))
        )

    model = toxicity.train(*make_docs_and_labels(spark, rows, "toxic", 6000))

    flagged = (
        model.probabilities(pa.array([text for text, _ in rows[6000:]]))
        >= toxicity.THRESHOLD
    )
    assert flagged[:300].mean() >= 0.95 and flagged[300:].mean() <= 0.01


def plain_features(text: str) -> set:
    words = text.lower().encode().split()
    skip_grams = {(a, gap, b) for gap in (1, 2, 3) for a, b in zip(words, words[gap:])}
    prefixes = Counter(
        (word[:size],) for word in words for size in range(4, min(len(word), 9))
    )
    return {
        *words,
        *skip_grams,
        *(prefix for prefix in prefixes if prefixes[prefix] >= len(words) / 100),
    }


def reference_ftrl(examples: list[set], labels: list[int]) -> dict:
    """Fit per-coordinate FTRL and return weights by feature, with the intercept under ``None``."""
    doc_freq = Counter(
        (feature, label) for row, label in zip(examples, labels) for feature in row
    )
    totals = [labels.count(label) + 1 for label in (0, 1)]
    scales = {None: 1.0}
    for feature in (
        feature for (feature, label), n in doc_freq.items() if label and n > 1
    ):
        clean, toxic = (
            doc_freq[feature, label] + 2 * totals[label] / sum(totals)
            for label in (0, 1)
        )
        log_ratio = abs(math.log(toxic / totals[1] * totals[0] / clean))
        scales[feature] = max(log_ratio - math.sqrt(1 / clean + 1 / toxic), 0)
    z = Counter()
    n = Counter()
    rng = np.random.default_rng(0)

    def compute_weight(feature):
        magnitude = max(abs(z[feature]) - (2 if feature else 0), 0)
        return -math.copysign(magnitude, z[feature]) / (1 + math.sqrt(n[feature]))

    for i in np.concatenate([rng.permutation(len(labels)) for _ in range(4)]):
        weights = {
            key: compute_weight(key) for key in (None, *examples[i]) if key in scales
        }
        margin = sum(weights[key] * scales[key] for key in weights)
        for key in weights:
            gradient = (1 / (1 + math.exp(-margin)) - labels[i]) * scales[key]
            sigma = math.sqrt(n[key] + gradient**2) - math.sqrt(n[key])
            z[key], n[key] = (
                z[key] + gradient - sigma * weights[key],
                n[key] + gradient**2,
            )
    return {
        feature: compute_weight(feature) * scale for feature, scale in scales.items()
    }


def test_toxicity_scores_match_reference_implementation(trained):
    texts, labels = map(list, zip(*make_toxicity_corpus(1500)))
    examples = list(map(plain_features, texts))

    weights = reference_ftrl(examples[:1000], labels[:1000])

    margins = np.array(
        [sum(weights.get(feature, 0) for feature in (None, *row)) for row in examples]
    )
    scores = trained[toxicity][0].probabilities(pa.array(texts))
    assert scores == pytest.approx(1 / (1 + np.exp(-margins)), abs=1e-9)


def test_quality_scores_match_brute_force_knn_with_exact_svd(spark):
    # The training set's rank is below the latent dimension, so the projection is exact.
    rows = [(text, i % 2) for i, (text, _) in enumerate(make_quality_corpus(100))]
    docs_df, labels_df = make_docs_and_labels(spark, rows, "quality", 40)
    model = quality.train(docs_df, labels_df)

    scored_rows = quality.score(docs_df, model).orderBy("doc_id").collect()

    features = model.space.weighted(pa.array([text for text, _ in rows]))
    vectors = features @ np.linalg.svd(features[:40], full_matrices=False).Vh.T
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row, similarities in zip(scored_rows, vectors @ vectors[:40].T, strict=True):
        nearest = np.argsort(similarities)[-7:]
        assert row.score == pytest.approx(
            np.average(nearest % 2, weights=similarities[nearest])
        )


def test_knn_vote_includes_all_tied_neighbours(spark):
    docs_df, labels_df = make_docs_and_labels(
        spark, [("all the same", i % 2) for i in range(20)], "q", 20
    )
    scored_df = quality.score(docs_df, quality.train(docs_df, labels_df, "q"))
    assert {(row.score, row.predicted) for row in scored_df.collect()} == {(0.5, 1)}
