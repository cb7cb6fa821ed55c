"""Batch tokenization with a per-task cache, so that each distinct word is encoded only once."""

import json
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from axlewise.functions.arrays import lengths_to_offsets, slices_by_size
from axlewise.llm.blocks import (
    byte_lookup_table,
    flatten,
    to_list_array,
    to_binary_array,
)

_CACHE_BYTES = 32 << 20
_BYTES_PER_CALL = 1 << 13
_SPACE = byte_lookup_table(b" \n")
_STOP = byte_lookup_table(b".,")
_LETTER = byte_lookup_table(string.ascii_letters.encode())
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MAY_PRECEDE_SPACE_END = byte_lookup_table(b"\x80\x81\x9a\xa0\xc2")


class Encoder:
    """Cached equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, built from a tokenizer's JSON.

    A byte-level tokenizer never merges a word with the whitespace, period or comma after it, so texts are split at
    those boundaries and cached word by word. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cuts_words = _splits_at_word_boundaries(json.loads(tokenizer_json))
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [*map(len, vocabulary)]
        self._forget()

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        if self._cuts_words:
            # Disable the model's own cache: it would never be hit, and each task's copy would leak worker memory.
            self._tokenizer.model._resize_cache(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the per-text offsets. Texts must be valid UTF-8."""
        data, offsets = flatten(texts)
        is_boundary = self._sure_splits(data)
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)
        words = to_binary_array(data, splits).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[
                np.searchsorted(splits, offsets)
            ],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        batches = slices_by_size(pc.binary_length(uncached).to_numpy(), _BYTES_PER_CALL)
        self._ids = pa.concat_arrays(
            [self._ids, *[self._encode_each(uncached[batch]) for batch in batches]]
        )
        self._words = pa.concat_arrays([self._words, uncached])
        return self._ids.take(cache_indices)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, concatenating words at guaranteed splits to save expensive tokenizer calls."""
        data, offsets = flatten(words)
        is_joined = self._sure_splits(data)[offsets]
        texts = to_binary_array(data, offsets[~is_joined]).cast(pa.string()).to_pylist()
        ids_per_text = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_text), np.uint32)
        if is_joined.any():
            return to_list_array(
                ids,
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets),
            )
        return to_list_array(ids, lengths_to_offsets([*map(len, ids_per_text)]))

    def _sure_splits(self, data: np.ndarray) -> np.ndarray:
        return (
            _word_boundaries(data)
            if self._cuts_words
            else np.zeros(len(data) + 1, bool)
        )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 to ``len(data)`` that marks where a byte-level tokenizer always splits."""
    prev_byte, next_byte = data[1:-1], data[2:]
    is_visible = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~_MAY_PRECEDE_SPACE_END[data[:-2]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (_SPACE[next_byte] & is_visible) | (
        _STOP[next_byte] & _LETTER[prev_byte]
    )
    return is_boundary


def _splits_at_word_boundaries(config: dict) -> bool:
    """Check for a plain byte-level BPE tokenizer, whose tokens are lossless and never cross a word boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or model.get("type") != "BPE"
    ):
        return False
    unsupported = [config.get("normalizer"), pre_tokenizer.get("add_prefix_space")]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in config.get("added_tokens", []):
        may_span_words = (
            not token["content"].isascii()
            or (_SPACE | _STOP)[list(token["content"].encode())].any()
        )
        unsupported += [
            may_span_words,
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
        ]
    return not any(unsupported) and model["vocab"].keys() >= set(ByteLevel.alphabet())
