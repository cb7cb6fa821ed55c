"""Tests for MinHash near-duplicate groups, checked against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from axlewise.llm import jobs, statements
from axlewise.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups
from tests.helpers import assert_matches_sql, fail_first_attempt, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    collect_sorted_by_id,
    make_documents_df,
    connected_component_labels,
    random_text,
)


def brute_force_dedup(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(connected_component_labels(len(texts), edges))
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


def test_signature_match_rate_estimates_jaccard_similarity():
    minhash, match_rates = MinHash(), []
    for start in range(0, 20_000, 100):
        shingles = [b"word %d" % i for i in range(start, start + 100)]
        left_signature, right_signature = (
            np.frombuffer(minhash.signature(set(subset)), "<u2")
            for subset in (shingles[:90], shingles[10:])
        )
        match_rates.append(np.mean(left_signature == right_signature))
    assert (
        np.mean(match_rates) == pytest.approx(0.8, abs=0.01)
        and np.std(match_rates) < 0.04
    )


@pytest.mark.parametrize(
    "method",
    [MinHash(shingle_words=2), MinHash(block_bytes=20_000)],
    ids=["pairs", "small-tiles"],
)
def test_duplicate_groups_match_brute_force(spark, method):
    rng = random.Random(13)
    edits_per_step = 10 // method.shingle_words
    original = random_text(rng, 100)
    chain = [random_text(rng, 100)]
    boundary_words = random_text(rng, 99 + method.shingle_words).split()
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], edits_per_step))
    outliers = [
        apply_random_edits(rng, original, 2 * edits_per_step) for _ in range(25)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE\x0bword",
        "one word",
        "É",
        *chain,
        original,
        *outliers,
    ]
    texts += [apply_random_edits(rng, outlier, 1) for outlier in outliers]
    texts += [
        apply_random_edits(rng, original, rng.randint(0, edits_per_step + 1))
        for _ in range(150)
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[20:]),
        " ".join(boundary_words[:-21]),
    ]
    rng.shuffle(texts)
    assert collect_sorted_tuples(
        near_duplicate_groups(make_documents_df(spark, texts), method)
    ) == brute_force_dedup(texts, method.shingle_words)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids_and_task_retries(spark):
    rng = random.Random(14)
    short_text = random_text(rng, 80)
    long_text = random_text(rng, 100_000)
    null_id_text = random_text(rng, 9)
    expected = [
        (1, short_text),
        (2, long_text),
        (3, None),
        (4, None),
        (5, ""),
        (6, "same id"),
        (6, "other text"),
        (None, null_id_text),
    ]
    duplicates = [
        (1, short_text),
        (None, short_text),
        (9, f"{short_text} more"),
        (7, apply_random_edits(rng, long_text, 500)),
        (3, None),
        (None, null_id_text),
    ]
    ids, texts = zip(*duplicates, *expected)
    rows = collect_sorted_by_id(
        drop_near_duplicates(
            fail_first_attempt(make_documents_df(spark, texts, ids, 1))
        )
    )
    assert sorted(((row["doc_id"], row["text"]) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    assert_extra_columns_unchanged(rows)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    deduplicated_df = drop_near_duplicates(empty_df)
    assert deduplicated_df.count() == 0 and deduplicated_df.dtypes == empty_df.dtypes


def test_sample_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.deduplicate_documents(spark, data_dir),
        data_dir,
        statements.NEAR_DUPLICATE_GROUPS_SQL,
    )
