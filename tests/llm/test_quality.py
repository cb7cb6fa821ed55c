"""Tests for k-nearest-neighbor quality scoring, checked against brute force and held-out labels."""

import random
import zlib

import numpy as np
import pytest

from axlewise.llm import jobs
from axlewise.llm.cross_polytope import normalize_rows
from axlewise.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    collect_sorted_by_id,
    make_documents_df,
    held_out_confusion_counts,
    labels,
    random_text,
)


def generate_spam(rng, num_words):
    """Generate low-quality text: uppercase words separated by exclamation marks."""
    return random_text(rng, num_words).upper().replace(" ", "!! ")


def test_batched_knn_votes_match_brute_force():
    rng = np.random.default_rng(9)
    train_vectors = normalize_rows(rng.standard_normal((3000, 8)))
    query_vectors = normalize_rows(rng.standard_normal((800, 8)))
    model = QualityModel(
        np.eye(8), train_vectors, rng.integers(0, 2, 3000), neighbors=5
    )
    nearest_neighbors = [
        (cosines, np.argsort(cosines)[-5:])
        for cosines in query_vectors @ train_vectors.T
    ]
    expected = [
        np.average(model.labels[indices], weights=cosines[indices])
        for cosines, indices in nearest_neighbors
    ]
    np.testing.assert_allclose(model.vote(query_vectors), expected, atol=1e-9)


def test_vote_includes_tied_neighbors_and_ignores_negative_similarity():
    model = QualityModel(
        np.eye(2),
        np.array([[1.0, 0]] * 4 + [[0, 1]]),
        np.array([1, 1, 1, 0, 0]),
        neighbors=1,
    )
    assert model.vote(np.array([[1.0, 0], [-1, 0], [0, 0]])).tolist() == [
        0.75,
        0.6,
        0.6,
    ]


def test_scoring_handles_edge_case_rows_and_uses_full_text(spark):
    rng = random.Random(10)
    examples = [
        *(random_text(rng, 60) for _ in range(30)),
        *(generate_spam(rng, 60) for _ in range(9)),
        None,
        "unlabelled",
    ]
    model = fit_quality(
        make_documents_df(spark, examples),
        labels(spark, [1] * 30 + [0] * 10 + [None, 1, 1], [*range(41), None, 0]),
    )
    clean_text = random_text(rng, 200_000)
    spam_text = f"{random_text(rng, 500)} {generate_spam(rng, 200_000)}"
    docs_df = make_documents_df(
        spark,
        [clean_text, clean_text, spam_text, *EDGE_CASE_TEXTS],
        [0, 0, *range(1, len(EDGE_CASE_TEXTS) + 1), None],
    )
    rows = collect_sorted_by_id(
        score_quality(docs_df.withColumnRenamed("n_chars", "Score"), model)
    )
    assert [row["score"] for row in rows[:5]] == [1, 1, 0, 0.75, 0.75]
    assert all(0 <= row["score"] <= 1 and "Score" not in row for row in rows)
    assert_extra_columns_unchanged(rows)
    filtered_rows = collect_sorted_by_id(drop_low_quality(docs_df, model, 0.3))
    assert filtered_rows == [
        row
        for row, scored_row in zip(collect_sorted_by_id(docs_df), rows)
        if scored_row["score"] >= 0.3
    ]


@pytest.mark.parametrize(
    ("examples", "score"), [([], 0.5), ([None], 1), (["some words"], 1)]
)
def test_scores_with_empty_or_single_row_training_set(spark, examples, score):
    model = fit_quality(
        make_documents_df(spark, examples), labels(spark, [1] * len(examples))
    )
    assert [
        row["score"]
        for row in collect_sorted_by_id(
            score_quality(make_documents_df(spark, ["words", None]), model)
        )
    ] == [score] * 2
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_learns_vocabulary_based_labels(spark):
    rng = random.Random(11)
    vocabularies = [random_text(rng, 300).split() for _ in range(2)]
    docs_df = make_documents_df(
        spark, [" ".join(rng.choices(vocabularies[n % 2], k=80)) for n in range(200)]
    )
    scored_rows = collect_sorted_by_id(
        score_quality(docs_df, fit_quality(docs_df, labels(spark, [0, 1] * 50)))
    )
    assert (
        sum(round(row["score"]) == row["doc_id"] % 2 for row in scored_rows[100:]) >= 98
    )


def test_model_size_is_capped_at_max_rows(spark):
    model = fit_quality(
        make_documents_df(spark, [f"text {n}" for n in range(50)]),
        labels(spark, [1, 0] * 25),
        max_rows=12,
    )
    assert len(model.vectors) == 12


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = collect_sorted_by_id(jobs.rate_quality(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in predictions
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in predictions)
    counts = held_out_confusion_counts(predictions, data_dir, "quality")
    assert counts[1, 1] >= 99 * counts[1, 0] and counts[0, 0] >= 49 * counts[0, 1]
