"""Tests for fuzzy lexicon matching and toxicity scoring. The insults are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pytest

from axlewise.llm import jobs
from axlewise.llm.lexicon import Lexicon, allowed_edits
from axlewise.llm.toxic_terms import ContextWeights, Words
from axlewise.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    collect_sorted_by_id,
    make_documents_df,
    held_out_confusion_counts,
    labels,
    random_text,
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    clean = [
        f"{random_text(rng, 30)} {rng.choice(['closer', 'the', 'a'])}"
        for _ in range(300)
    ]
    toxic = [
        f"{random_text(rng, 15)} the {rng.choice(['loser', 'numbskull'])} {random_text(rng, 15)}"
        for _ in range(40)
    ]
    texts = [*clean, *toxic, *[toxic[0]] * 6, None, "no label", "bad label"]
    return fit_toxicity(
        make_documents_df(spark, texts),
        labels(spark, [0] * 300 + [1] * 46 + [0, None, 7]),
    )


def test_lexicon_matches_nearest_term_within_max_edit_distance():
    rng = random.Random(7)
    terms = [
        *{"".join(rng.choices("abé🚗", k=rng.randint(1, 11))): 0 for _ in range(40)},
        "ab" * 14 + "a",
    ]
    words = [
        "".join(rng.choices("abé🚗x", [4, 4, 4, 4, 1], k=rng.randint(0, 12)))
        for _ in range(1500)
    ]
    words += (
        ["x" + term[1:] for term in terms]
        + [term + "xx" for term in terms]
        + ["ab" * 16, "a" * 500]
    )
    expected = [
        min(
            (
                (edit_distance(word, term), n)
                for n, term in enumerate(terms)
                if edit_distance(word, term) <= allowed_edits(term)
            ),
            default=None,
        )
        for word in words
    ]
    term_indices, distances = Lexicon(terms).match(pa.array(words))
    assert [
        None if index < 0 else (distance, index)
        for index, distance in zip(term_indices, distances)
    ] == expected
    assert {match[0] for match in expected if match} == {0, 1, 2}


def test_stem_matches_only_its_inflections():
    term_indices, _ = Lexicon(["dolt*", "doltish"]).match(
        pa.array(["dolt", "dolts", "doltings", "doltistry", "bolts", "boltish"])
    )
    assert term_indices.tolist() == [-1, 0, 0, -1, -1, 1]


def test_hit_weight_depends_only_on_its_context_window():
    expected_weights = {
        "a LOSER.": 1,
        "you are such a l*ser": 2,
        "you 1 2 3 4 5 loser": 1,
        'a "you loser" b': 0.25,
        "she said «loser»": 0.125,
        "he called him a—loser": 0.5,
        '"a" loser "b"': 1,
        'an open " loser you': 2,
        'loser" there': 1,
        f'"loser{" far" * 20}"': 1,
    }
    hits = Words(pa.array(expected_weights)).hits(Lexicon(["loser"]), ContextWeights())
    assert hits.text.tolist() == list(
        range(len(expected_weights))
    ) and hits.weight.tolist() == list(expected_weights.values())


def test_training_keeps_toxic_terms_and_drops_cooccurring_words(model):
    assert sorted(model.lexicon.terms) == ["loser", "numbskull"]
    assert model.harmless == ["closer"]


def test_misspelled_abuse_scores_high_and_quoted_terms_score_low(spark, model):
    long_text = random_text(random.Random(8), 200_000)
    abusive = [
        "you loser",
        "you l0ser",
        "what a NUMSKUL you are",
        "1oser! nmbskull!",
        f"{long_text} you loser, you numbskull",
    ]
    benign = [
        "come closer",
        'the word "loser" is rude',
        "a lot",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        score_toxicity(
            make_documents_df(
                spark, [*abusive, *benign, "you loser"], [*range(19), None]
            ),
            model,
        )
    )
    assert [row["score"] >= 0.7 for row in rows] == [True] * len(abusive) + [
        False
    ] * len(benign) + [True]
    assert (
        all(0 <= row["score"] <= 1 for row in rows)
        and rows[0]["score"] == rows[-1]["score"]
    )
    assert rows[3]["toxic_words"] == ["1oser", "nmbskull"]
    assert_extra_columns_unchanged(rows)


@pytest.mark.parametrize("known_terms", [[], ["Dolt"]])
def test_model_without_labels_uses_only_known_terms(spark, known_terms):
    model = fit_toxicity(make_documents_df(spark, []), labels(spark, []), known_terms)
    scores = [
        row["score"]
        for row in collect_sorted_by_id(
            score_toxicity(make_documents_df(spark, ["you d0lt", "hello", None]), model)
        )
    ]
    assert [score >= 0.7 for score in scores] == [bool(known_terms), False, False]
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = collect_sorted_by_id(jobs.rate_toxicity(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in predictions
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in predictions)
    counts = held_out_confusion_counts(predictions, data_dir, "toxic")
    assert counts[1, 1] >= 9 * counts[1, 0] and counts[1, 1] >= 19 * counts[0, 1]
