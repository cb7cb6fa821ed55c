"""Tests for detecting benchmark n-grams in documents, checked against a brute-force search."""

import random
import re

import pyarrow as pa
import pytest

from axlewise.llm import blocks, decontamination, jobs, statements
from axlewise.llm.decontamination import (
    ContaminationRule,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    collect_sorted_by_id,
    make_documents_df,
    random_text,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text, items):
    doc_words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text))
        for item_id, item_text in items
        if tokenize_words(item_text)
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(doc_words))
            if doc_words[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add(str(item_id))
    return (
        len(doc_words),
        len(hit_positions),
        sorted(item_ids - {"None"}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize(
    "rule",
    [ContaminationRule(), ContaminationRule(max_index_bytes=400)],
    ids=["one-index", "several-indexes"],
)
def test_contamination_matches_brute_force(spark, rule):
    rng = random.Random(12)
    long_item_words = random_text(rng, 30).split()
    null_id_text = random_text(rng, 14)
    items = [
        (10, " ".join(long_item_words)),
        (9, " ".join(long_item_words[10:25])),
        (2, "Short, ITEM"),
        (2, "É1"),
        (3, None),
        (4, "?!"),
        (None, null_id_text),
    ]
    ngram = " ".join(long_item_words[:13])
    texts = [
        *EDGE_CASE_TEXTS,
        null_id_text,
        "short",
        "item",
        "SHORT_item É1",
        "é1 shorts item",
        " ".join(long_item_words[:12]),
        ",\n".join(long_item_words) + " short item",
    ]
    texts += [f"{ngram} {random_text(rng, count)}" for count in (247, 248)] + [
        f"{random_text(rng, 200_000)} {ngram}"
    ]
    texts += [
        " ".join(long_item_words[rng.randrange(15) : rng.randrange(15, 31)] * 2)
        for _ in range(30)
    ]
    benchmark_df = spark.createDataFrame(items * 2, ITEM_SCHEMA)
    rows = collect_sorted_by_id(
        find_contamination(
            make_documents_df(spark, texts, [None, 1, *range(1, len(texts) - 1)]),
            benchmark_df,
            rule,
        )
    )
    actual = [
        (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"])
        for row in rows
    ]
    assert len(rows) == len(texts) and actual == [
        brute_force_contamination(row["text"], items) for row in rows
    ]
    assert_extra_columns_unchanged(rows)


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    # With base 1, any two strings with the same bytes in a different order collide.
    monkeypatch.setattr(blocks.PrefixHashes.__init__, "__defaults__", (1,))
    index = decontamination._WindowIndex(
        pa.table({"item_id": ["1", "2", "3"], "text": ["ab c", "ba c", "ab c"]}), 13
    )
    empty_spans = pa.array(
        [[]] * 3, pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    )
    result = decontamination._scan_block(
        index, pa.array(["ab c", "c ab", "ba c"]), empty_spans
    )
    assert result.field("new_ids").to_pylist() == [["1", "3"], [], ["2"]]


def test_removes_contaminated_spans_or_whole_documents(spark):
    benchmark_df = spark.createDataFrame([(1, "secret answer")], ITEM_SCHEMA)
    filler = "x " * 50
    docs_df = make_documents_df(
        spark,
        ["é: Secret, answer! secret answer.", f"{filler}secret answer", "clean", None],
    )
    cleaned = [
        (row["text"], row["n_chars"])
        for row in collect_sorted_by_id(
            remove_contaminated_spans(docs_df, benchmark_df)
        )
    ]
    assert cleaned == [("é: .", 4), (filler, 100), ("clean", 5), (None, None)]
    assert (
        collect_sorted_by_id(drop_contaminated(docs_df, benchmark_df))
        == collect_sorted_by_id(docs_df)[1:]
    )


def test_handles_empty_benchmark_or_corpus(spark):
    (row,) = collect_sorted_by_id(
        find_contamination(
            make_documents_df(spark, ["two words"]),
            spark.createDataFrame([], ITEM_SCHEMA),
        )
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]) == (
        2,
        0,
        [],
        False,
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_sample_matches_reference_sql_without_shuffling_documents(spark, data_dir):
    assert_matches_sql(
        jobs.report_contamination(spark, data_dir),
        data_dir,
        statements.CONTAMINATION_SQL,
    )
    input_dfs = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = drop_contaminated(*input_dfs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
