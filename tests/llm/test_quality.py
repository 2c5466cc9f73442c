import random
import re
from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from groundtime.llm import quality
from tests.llm.corpus import to_multiset, documents, generate_text


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_corrupted_text(rng, n_words=120):
    """Generate synthetic text with symbol or punctuation noise between words."""
    text = generate_text(rng, n_words)
    return rng.choice(
        [
            text.replace(" ", "$$$ "),
            text.replace(" ", " | "),
            text.upper().replace(" ", "!! "),
        ]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("aab   \n\n\r\x0b\x1c\xa0é#|", max_size=60), min_size=2, max_size=6
    )
)
def test_text_counts_match_reference(texts):
    results = quality.count_text(pa.array(texts)[1:]).to_pylist()
    assert [tuple(counts.values())[:5] for counts in results] == [
        reference_counts(text) for text in texts[1:]
    ]
    assert [counts["n_distinct_words"] for counts in results] == [
        len(set(text.encode().split())) for text in texts[1:]
    ]


@pytest.fixture(scope="module")
def mixed_rows():
    """Return rows from three sources: one a third corrupted, one all uppercase, and one too small to fit on its own."""
    rng = random.Random(0)
    return [
        *(
            (doc_id, generate_text(rng, rng.randint(50, 900)), "en", "web")
            for doc_id in range(200)
        ),
        *(
            (doc_id, generate_text(rng, 150).upper(), "en", "telex")
            for doc_id in range(200, 260)
        ),
        (260, generate_text(rng, 100) + " R&D", "en", "tiny"),
        *(
            (doc_id, generate_corrupted_text(rng), "en", "web")
            for doc_id in range(1000, 1100)
        ),
        *(
            (doc_id, generate_text(rng, 100).replace(" ", "$$$ "), "en", "tiny")
            for doc_id in range(1100, 1103)
        ),
    ]


def test_detects_outliers_per_cohort(spark, mixed_rows, odd_rows, as_if_large):
    rows = mixed_rows + odd_rows
    results = quality.evaluate_quality(documents(spark, rows)).collect()
    assert to_multiset(row[:6] for row in results) == to_multiset(
        (row[0], *reference_counts(row[1] or "")) for row in rows
    )
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in results
    )
    assert Counter(row.doc_id for row in results if row.kept) == Counter(
        [*range(261), 9004, 9005, 9005, 9006, 9006, None]
    )
    assert all(
        row.kept is not None and (row.distance is None) == row.base_failed
        for row in results
    )


def test_cohort_fit_matches_brute_force_minimum_covariance_determinant(spark):
    points = np.random.default_rng(1).normal(size=(15, 6))
    points[9:] += np.arange(6)[:, None] * 10 + 60
    noise = np.eye(6) / 100

    def compute_covariance(subset):
        return np.cov(points[list(subset)].T, bias=True) + noise

    best_subset = min(
        combinations(range(15), 9),
        key=lambda subset: np.linalg.det(compute_covariance(subset)),
    )
    rows = [
        (["source", "language", "corpus"], point, [0.01] * 6)
        for point in points.tolist()
    ]
    fit = quality.fit_cohorts(
        spark.createDataFrame(rows, ["cohorts", "profile", "noise"]), 0.6, 0, 11
    ).first()
    whitening = np.reshape(fit.whitening, (6, 6))
    assert fit.centre == pytest.approx(points[list(best_subset)].mean(axis=0))
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
        compute_covariance(best_subset)
    )


def test_fit_adapts_to_source_as_sample_size_grows(spark):
    rng, sizes = random.Random(1), (2, 10, 49, 50)
    rows = [(0, generate_text(rng, 100), "en", "web") for _ in range(300)]
    rows += [
        (size, generate_text(rng, 100).upper(), "en", str(size))
        for size in sizes
        for _ in range(size)
    ]
    results = quality.evaluate_quality(documents(spark, rows)).collect()
    distances = [
        np.mean([row.distance for row in results if row.doc_id == size])
        for size in sizes
    ]
    assert (
        distances[0]
        > distances[1]
        > distances[2]
        == pytest.approx(distances[3], rel=0.05)
    )
    assert Counter(row.doc_id for row in results if row.kept) == {
        0: 300,
        10: 10,
        49: 49,
        50: 50,
    }


def test_drop_outliers_returns_inlier_rows_unchanged(spark, mixed_rows):
    docs = documents(spark, mixed_rows)
    assert to_multiset(quality.drop_outliers(docs).collect()) == to_multiset(
        docs.filter(col("doc_id") < 1000).collect()
    )


def test_concentration_step_returns_moments_of_nearest_points():
    points = np.random.default_rng(0).normal(size=(200, 6)) * 50
    moments = [
        [a * b for a, b in combinations_with_replacement([1.0, *point], 2)]
        for point in points
    ]
    fit = {"cohort": "c", "start": 0, "log_det": np.inf, "noise": [0.0] * 6}
    distance_bins = pa.Table.from_pylist(
        [fit | {"shell": n, "moments": row} for n, row in enumerate(moments)]
    )
    (estimate,) = quality._run_concentration_step(
        distance_bins[::-1], 0.5, limit=3
    ).to_pylist()
    assert estimate["inliers"] == pytest.approx(
        np.sum(moments[: int(64 * np.log(10)) + 1], axis=0)
    )
    whitening = np.reshape(estimate["whitening"], (6, 6))
    assert estimate["centre"] == pytest.approx(points[:100].mean(axis=0))
    # For half of a normal sample in six dimensions, the consistency factor is 1.785.
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
        1.785 * np.cov(points[:100].T, bias=True), 1e-3
    )


def test_interaction_terms_are_required_to_learn_xor():
    features = np.random.default_rng(0).random((6000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def held_out_accuracy(model):
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    interaction_model = quality.fit_boosted_model(
        features[:4000], labels[:4000], interactions=1
    )
    assert [term for term in interaction_model.tables if len(term) == 2] == [(1, 3)]
    assert held_out_accuracy(interaction_model) > 0.97
    assert (
        held_out_accuracy(
            quality.fit_boosted_model(features[:4000], labels[:4000], interactions=0)
        )
        < 0.6
    )


def test_scores_predict_held_out_labels(spark, small_dir):
    scores = quality.additive_quality_scores(spark, small_dir)
    held_out_rows = (
        scores.filter(col("held_out"))
        .join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if row.quality == label
                ]
            )
            > 0.9
        )


def test_logit_is_intercept_plus_one_entry_per_lookup_table():
    features = np.random.default_rng(1).random((400, 3))
    model = quality.fit_boosted_model(
        features, (features[:, 0] * features[:, 1] > 0.2).astype(float), interactions=2
    )
    for row, probability in zip(features, model.probabilities(features)):
        bins = [
            sum(edge < value for edge in edges)
            for edges, value in zip(model.edges, row)
        ]
        logit = model.intercept + sum(
            table[tuple(bins[n] for n in term)] for term, table in model.tables.items()
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, tiny_dir, tmp_path
):
    scores = quality.additive_quality_scores(spark, tiny_dir)
    flipped_label = (
        when(col("held_out"), 1 - col("quality"))
        .otherwise(col("quality"))
        .alias("quality")
    )
    labels = scores.join(
        spark.read.parquet(f"{tiny_dir}/labels.parquet"), "doc_id"
    ).select("doc_id", flipped_label)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").drop("lang", "source")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(
        quality.additive_quality_scores(spark, str(tmp_path)).collect()
    ) == to_multiset(scores.collect())


def test_scoring_handles_edge_case_rows_and_labels(spark, mixed_rows, odd_rows):
    docs = documents(spark, mixed_rows + odd_rows)
    true_labels = [(row[0], int(row[0] < 1000)) for row in mixed_rows]
    edge_case_labels = [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (77777, 0),
        (9001, 0),
        (9006, 1),
    ]
    labels = spark.createDataFrame(
        true_labels + edge_case_labels, "doc_id long, quality int"
    ).withColumn("label", lit("x"))
    rows = quality.score_quality(
        docs, quality.train_quality_model(docs, labels, max_examples=200)
    ).collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    scores = dict(rows)
    assert scores[9001] == scores[9002]
    assert (
        np.mean([(scores[doc_id] > 0.5) == label for doc_id, label in true_labels])
        > 0.97
    )


def test_handles_empty_input_and_single_label(spark, no_documents):
    docs = documents(spark, [(1, "a"), (2, None)])
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    untrained_model = quality.train_quality_model(no_documents, labels)
    assert [
        row.score for row in quality.score_quality(docs, untrained_model).collect()
    ] == [0.5, 0.5]
    positive_only_model = quality.train_quality_model(docs, labels)
    assert all(
        row.score > 0.5
        for row in quality.score_quality(docs, positive_only_model).collect()
    )
    assert quality.score_quality(no_documents, untrained_model).collect() == []
    assert quality.evaluate_quality(no_documents).collect() == []
