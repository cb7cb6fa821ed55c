"""Tests for running corpus operators: CLI invocation, task retries and checkpoint cleanup."""

import random
from pathlib import Path

import pytest

from axlewise.llm.__main__ import main
from axlewise.llm.packing import chunk_documents, pack_pieces
from axlewise.llm.sharding import shard_by_curve
from axlewise.llm.suffix_dedup import find_repeats
from tests.helpers import collect_dicts, fail_first_attempt
from tests.llm.corpora import make_documents_df, random_text, read_sample_table

OPERATORS = {
    "packing": lambda docs_df, tokenizer_file: pack_pieces(
        chunk_documents(docs_df, tokenizer_file)
    ),
    "sharding": lambda docs_df, _: shard_by_curve(docs_df, ["n_chars"], 3),
    "repeats": lambda docs_df, _: find_repeats(docs_df),
}


@pytest.fixture
def texts(spark):
    rng = random.Random(15)
    passage = random_text(rng, 30)
    return make_documents_df(
        spark,
        [f"{random_text(rng, num_words)} {passage}" for num_words in range(20)],
        partitions=1,
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(texts, tokenizer_file, name):
    baseline_rows, retried_rows = (
        collect_dicts(OPERATORS[name](df, tokenizer_file))
        for df in (texts, fail_first_attempt(texts))
    )
    assert sorted(baseline_rows, key=repr) == sorted(retried_rows, key=repr)


def test_only_final_checkpoint_is_retained(spark, texts):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("job-*"))
    assert find_repeats(texts).count() == 20
    assert len(set(checkpoint_dir.glob("job-*")) - existing_checkpoints) == 1


def test_job_runs_from_cli(spark, data_dir, tmp_path):
    main(
        [
            "report_contamination",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == len(
        read_sample_table(data_dir, "documents")
    )
