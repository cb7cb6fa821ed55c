"""End-to-end pipeline test on the sample data, with a synthetic document injected for each stage."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import collect_dicts
from tests.llm.corpora import read_sample_table


def test_each_stage_processes_previous_stage_output(
    spark, data_root, tmp_path, tokenizer_file, monkeypatch
):
    tables = {
        name: read_sample_table(data_root / "sf0.001", name)
        for name in ("documents", "labels", "benchmark")
    }
    high_quality_ids = {row["doc_id"] for row in tables["labels"] if row["quality"]}
    template_doc = max(
        (row for row in tables["documents"] if row["doc_id"] in high_quality_ids),
        key=lambda row: row["n_chars"],
    )
    words = template_doc["text"].split(" ")
    unique_texts = [" ".join(words[start::3][:200]) for start in range(3)]
    benchmark_text = max(
        (item["text"] for item in tables["benchmark"]), key=len
    ).replace(" ", "  ")
    injected_texts = {
        "spam": unique_texts[0].upper().replace(" ", "!! "),
        "near copy": " ".join(["Changed", *words[1:]]),
        "passage": f"{unique_texts[0]}~{' '.join(words[100:160])}",
        "leak": f"{unique_texts[1]} {benchmark_text}",
        "clean": unique_texts[2],
    }
    ids = {name: 10**6 + i for i, name in enumerate(injected_texts)}
    tables["documents"] += [
        template_doc | {"doc_id": ids[name], "text": text, "n_chars": len(text)}
        for name, text in injected_texts.items()
    ]
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")

    stage_dfs = []
    original_store = corpus_pipeline.store
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda df: stage_dfs.append(original_store(df)) or stage_dfs[-1],
    )
    chunks = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))

    assert all(stage_df.columns == list(template_doc) for stage_df in stage_dfs[:-1])
    texts_by_stage = [
        {row["doc_id"]: row["text"] for row in collect_dicts(stage_df)}
        for stage_df in stage_dfs[:-1]
    ]
    assert [
        [name for name in injected_texts if ids[name] in stage_texts]
        for stage_texts in texts_by_stage
    ] == [
        ["near copy", "passage", "leak", "clean"],
        ["passage", "leak", "clean"],
        ["passage", "leak", "clean"],
        ["passage", "clean"],
    ]
    assert (texts_by_stage[-1][ids["passage"]], texts_by_stage[-1][ids["clean"]]) == (
        f"{unique_texts[0]}~",
        unique_texts[2],
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    token_ids_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids_by_doc[chunk["doc_id"]] += np.frombuffer(
            chunk["token_ids"], "<u4"
        ).tolist()
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 0]
        for doc_id, text in texts_by_stage[-1].items()
    }
