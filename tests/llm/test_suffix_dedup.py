"""Tests for suffix sorting and exact substring deduplication, checked against brute force."""

import hashlib
import os
import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from axlewise.llm import jobs, suffix_dedup
from axlewise.llm.blocks import HASH_BASE
from axlewise.llm.suffix_dedup import RepeatConfig, remove_repeats, find_repeats
from axlewise.llm.suffix_sort import Suffixes
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    collect_sorted_by_id,
    make_documents_df,
    random_text,
    read_sample_table,
)


def brute_force_suffix_dedup(texts, window_size):
    """Yield the removed spans and remaining bytes for each text, in input order."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


# With base 1, any two strings with the same bytes in a different order collide.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
def test_suffixes_are_sorted_even_if_hashes_collide(base):
    rng = np.random.default_rng(0)
    data = rng.integers(0, 2, 600, np.uint8)
    starts = rng.integers(0, 560, 500)
    lengths = rng.integers(0, 40, 500)
    group_offsets = np.array([0, 1, 3, 10, 43, 500])
    texts = [
        data[start : start + length].tobytes() for start, length in zip(starts, lengths)
    ]
    order, lcp_lengths = Suffixes(data, starts, lengths, base).sort(group_offsets)
    for group_start, group_end in pairwise(group_offsets):
        expected = sorted(range(group_start, group_end), key=texts.__getitem__)
        assert order[group_start:group_end].tolist() == expected
        assert lcp_lengths[group_start:group_end].tolist() == [
            0,
            *(
                len(os.path.commonprefix([texts[a], texts[b]]))
                for a, b in pairwise(expected)
            ),
        ]


def test_hashed_longest_common_extension_matches_exact():
    rng = np.random.default_rng(1)
    suffixes = Suffixes(
        (rng.random(3000) < 0.02).astype(np.uint8),
        np.arange(2800),
        rng.integers(0, 200, 2800),
    )
    left_indices, right_indices = rng.integers(0, 2800, (2, 20_000))
    assert np.array_equal(
        suffixes.hashed_extension(left_indices, right_indices),
        suffixes.exact_extension(left_indices, right_indices),
    )


@pytest.mark.parametrize(
    "repeats",
    [
        RepeatConfig(),
        RepeatConfig(max_group=3, piece_windows=150),
        RepeatConfig(min_bytes=13, max_group=30),
        RepeatConfig(min_bytes=1),
    ],
    ids=["usual", "crowded", "short", "single-byte"],
)
def test_removed_spans_match_brute_force(spark, repeats):
    rng = random.Random(4)
    source_text = random_text(rng, 400)
    ascii_text = re.sub("[äé]", "a", random_text(rng, 40))
    texts = [
        *EDGE_CASE_TEXTS,
        source_text,
        source_text,
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "la " * 400,
        ascii_text[:60],
        ascii_text[60:120],
    ]
    texts += [
        f"<{ascii_text[:120]}>",
        f"[{ascii_text[:99]}]",
        f"({ascii_text[:100]})",
        "".join(rng.choices("01", k=3000)),
    ]
    texts += [
        "".join(
            rng.choice(["to ", "é", "tor "]) * rng.randint(20, 90) for _ in range(9)
        )
        for _ in range(9)
    ]
    for _ in range(60):
        slices = [
            (rng.randrange(len(source_text)), rng.randint(20, 160))
            for _ in range(rng.randint(1, 5))
        ]
        texts.append(
            "".join(
                source_text[start : start + size] + random_text(rng, rng.randint(0, 3))
                for start, size in slices
            )
        )
    texts += [
        f"{''.join(rng.choices('xy', k=30))}{ascii_text[130:215]}{''.join(rng.choices('xy', k=30))}"
        for _ in range(200)
    ]
    shuffled = rng.sample(list(enumerate(texts)), len(texts))
    rows = collect_sorted_by_id(
        find_repeats(
            make_documents_df(
                spark, [text for _, text in shuffled], [n - 50 for n, _ in shuffled]
            ),
            repeats,
        )
    )
    assert [(row["removed"], row["kept"]) for row in rows] == list(
        brute_force_suffix_dedup(texts, repeats.min_bytes)
    )
    assert_extra_columns_unchanged(rows)


def test_handles_null_or_duplicate_ids_long_texts_and_split_utf8_characters(spark):
    rng = random.Random(5)
    passage = random_text(rng, 40)
    long_text = random_text(rng, 150_000)
    rows = [
        (None, passage),
        (1, f"ä{passage}ä"),
        (1, f"ä{passage}ä"),
        (2, f"<Ĥ{passage}é>"),
        (3, f"{long_text}|{long_text}"),
        (4, None),
        (5, ""),
    ]
    deduplicated_rows = collect_sorted_by_id(
        remove_repeats(
            make_documents_df(
                spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
            )
        )
    )
    assert [(row["doc_id"], row["text"]) for row in deduplicated_rows] == [
        *rows[1:3],
        (2, "<>"),
        (3, f"{long_text}|"),
        *rows[5:],
    ]
    assert all(
        row["n_chars"] == len(row["text"])
        for row in deduplicated_rows
        if row["text"] is not None
    )
    assert_extra_columns_unchanged(deduplicated_rows)


def test_periodic_text_does_not_emit_one_anchor_per_byte():
    batch = pa.record_batch(
        {"piece": [1, 2], "data": [b"a" * 50_000, b"spam " * 10_000]}
    )
    assert len(suffix_dedup._choose_anchors(batch, 32, 100)[0]) <= 6


@pytest.mark.parametrize("copies", [1, 2, 3, 60, 500])
def test_batch_sends_at_most_two_occurrences_per_anchor_to_one_task(copies):
    batch = pa.record_batch(
        {
            "piece": range(copies),
            "data": [random_text(random.Random(6), 60).encode()] * copies,
        }
    )
    (anchors,) = suffix_dedup._list_anchors(32, RepeatConfig(), [batch])
    keys = anchors["key"].to_numpy()
    positions = anchors["place"].to_numpy()
    assert all(
        (keys == key).sum() == copies
        and (positions[keys == key] > 0).sum() == min(copies, 2)
        for key in set(keys)
    )


def test_deduplicates_many_identical_contexts_without_join(spark, monkeypatch):
    # Disable checkpointing so the query plan retains the full lineage.
    monkeypatch.setattr(suffix_dedup, "store", lambda df: df)
    originals = [(0, 7, 5, b"common"), (3, 7, 40, b"rare"), (None, 7, 20, b"unnamed")]
    duplicate_locations = [
        (0, 7, 9),
        (0, 8, 0),
        *((doc_id, 7, 0) for doc_id in range(1, 500)),
        (None, 7, 0),
    ]
    rows = 2 * [
        *originals,
        *((*location, b"common") for location in duplicate_locations),
    ]
    contexts_df = spark.createDataFrame(
        rows, "doc_id long, version long, start long, data binary"
    )
    first_occurrences_df, duplicate_spans_df = suffix_dedup._deduplicate_contexts(
        contexts_df
    )
    assert (
        "Join"
        not in duplicate_spans_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert collect_sorted_tuples(first_occurrences_df) == originals
    assert collect_sorted_tuples(duplicate_spans_df) == [
        (doc_id, version, start, start + 6)
        for doc_id, version, start in duplicate_locations
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(make_documents_df(spark, [])).count() == 0


def test_sample_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = sorted(
        read_sample_table(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            len(row["text"].encode()) - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for row, (spans, remaining_bytes) in zip(
            rows, brute_force_suffix_dedup([row["text"] for row in rows], 100)
        )
    ]
    assert collect_sorted_tuples(jobs.deduplicate_passages(spark, data_dir)) == expected
