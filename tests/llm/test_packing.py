"""Tests for tokenization, best-fit window selection and end-to-end sequence packing."""

import random
import zlib
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from axlewise.llm import jobs, tokens
from axlewise.llm.packing import (
    OpenWindows,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_sample_table,
)


def encode_texts(tokenizer_file, texts):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(
    tokenizer_file, name, monkeypatch
):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 20_000)
    tokenizer_path = Path(tokenizer_file).with_name(name)
    rng = random.Random(0)
    fragments = [
        *"ab1 ..,,  \n\n\t\r'é€🚗\x00\x1c\x85\xa0 ᠎   　",
        "'s",
        "<|endoftext|>",
        "the",
    ]
    encoder = tokens.Encoder(tokenizer_path.read_text("utf-8"))
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(300)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == encode_texts(str(tokenizer_path), texts)


@pytest.mark.parametrize("window", [1, 7, 64])
def test_places_each_chunk_in_best_fit_window(window):
    windows, remaining_capacities = OpenWindows(window), []
    for length in random.Random(window).choices(range(1, window + 1), k=2000):
        best_fit_capacity = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=window,
        )
        window_id, offset = windows.place(length)
        remaining_capacities += [window] * (window_id == len(remaining_capacities))
        assert remaining_capacities[window_id] == best_fit_capacity == window - offset
        remaining_capacities[window_id] -= length
    with pytest.raises(ValueError, match="does not suit"):
        windows.place(window + 1)


def test_places_longest_chunks_first(spark):
    lengths = [2, 3, 4, 6, 7, 8]
    chunks_df = spark.createDataFrame(
        [(n, 0, n) for n in lengths], "doc_id long, start long, length long"
    )
    placements = collect_sorted_tuples(
        pack_pieces(chunks_df, window=10), "sequence_id", "offset", "length"
    )
    assert placements == [
        (0, 0, 8),
        (0, 8, 2),
        (1, 0, 7),
        (1, 7, 3),
        (2, 0, 6),
        (2, 6, 4),
    ]


def test_sequences_contain_each_token_once_for_edge_case_rows(spark, tokenizer_file):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 31,
        " a" * 32,
        random_text(rng, 30_000),
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 2), len(texts) - 3, None]
    chunks_df = chunk_documents(
        make_documents_df(spark, texts, doc_ids), tokenizer_file, window=32
    )
    actual = []
    for sequence in collect_dicts(
        assemble_sequences(pack_pieces(chunks_df, 32, pool_pieces=2000), 32, pad_id=7)
    ):
        sequence_tokens = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        ends = list(accumulate(chunk["length"] for chunk in sequence["pieces"]))
        assert [chunk["offset"] for chunk in sequence["pieces"]] == [0, *ends[:-1]]
        assert sequence_tokens[ends[-1] :] == [7] * (32 - ends[-1])
        actual += [
            (chunk["doc_id"], chunk["start"], sequence_tokens[chunk["offset"] : end])
            for chunk, end in zip(sequence["pieces"], ends)
        ]
    expected = [
        (doc_id, start, [*token_ids, 0][start : start + 32])
        for doc_id, token_ids in zip(doc_ids, encode_texts(tokenizer_file, texts))
        for start in range(0, len(token_ids) + 1, 32)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_chunks_and_invalid_utf8_is_replaced(
    spark, tokenizer_file
):
    assert (
        pack_pieces(
            chunk_documents(make_documents_df(spark, []), tokenizer_file)
        ).count()
        == 0
    )
    # This text deliberately contains invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert (
        chunk_documents(invalid_utf8_df, tokenizer_file).first().doc_tokens
        == len(encode_texts(tokenizer_file, ["a�b"])[0]) + 1
    )


def test_sample_is_fully_packed_with_little_padding(spark, data_dir, tokenizer_file):
    rows = read_sample_table(data_dir, "documents")
    packed_chunks = collect_sorted_tuples(jobs.pack_documents(spark, data_dir))
    expected = []
    for row, token_ids in zip(
        rows, encode_texts(tokenizer_file, [row["text"] for row in rows])
    ):
        for start in range(0, len(token_ids) + 1, 1024):
            chunk = np.array([*token_ids, 0][start : start + 1024], "<u4")
            expected.append(
                (
                    row["doc_id"],
                    start,
                    len(chunk),
                    zlib.crc32(chunk),
                    len(token_ids) + 1,
                )
            )
    assert [chunk[:5] for chunk in packed_chunks] == sorted(expected)

    sequences = [
        list(group)
        for _, group in groupby(
            sorted((*chunk[5:], chunk[2]) for chunk in packed_chunks),
            key=lambda placement: placement[0],
        )
    ]
    for chunks in sequences:
        ends = list(accumulate(length for *_, length in chunks))
        assert [offset for _, offset, _ in chunks] == [0, *ends[:-1]] and ends[
            -1
        ] <= 1024
    assert sum(chunk[2] for chunk in packed_chunks) > 0.995 * 1024 * len(sequences)
