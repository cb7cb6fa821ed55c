"""Remove spans from texts. A span is a half-open range of a text's UTF-8 bytes."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.functions.arrays import lengths_to_offsets
from axlewise.llm.blocks import (
    coverage_mask,
    flatten,
    to_list_array,
    find_true_runs,
    to_struct_array,
    to_binary_array,
)
from axlewise.llm.frames import apply_in_blocks, utf8

SPANS_TYPE = "array<struct<start: long, stop: long>>"
_MAX_CONTINUATION_BYTES = 3


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Remove ``spans`` from ``text``, returning a struct of the ``kept`` bytes and the merged ``removed`` spans.

    If ``whole_characters`` is set, spans are expanded to character boundaries so the result remains valid UTF-8.
    """
    return apply_in_blocks(
        partial(_remove_block_spans, whole_characters),
        f"kept binary, removed {SPANS_TYPE}",
        utf8(text),
        spans,
    )


def with_text(nested_df: DataFrame, text: Column) -> DataFrame:
    """Unnest the documents in ``row`` and replace their ``text``, recomputing ``n_chars`` where the text changed."""
    row = F.col("row")
    is_changed = F.col("new_text") != row["text"]
    columns = {name: row[name] for name in nested_df.schema["row"].dataType.names}
    for name, value in (("text", F.col("new_text")), ("n_chars", F.length("new_text"))):
        if name in columns:
            columns[name] = F.when(is_changed, value).otherwise(columns[name])
    return nested_df.withColumn("new_text", text).select(
        *[value.alias(name) for name, value in columns.items()]
    )


def spans_in_block(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans to start and stop byte offsets within the block. Null is treated as no spans."""
    text_starts = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, stops = spans.flatten().flatten()
    return starts.to_numpy() + text_starts, stops.to_numpy() + text_starts


def spans_per_text(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert sorted, non-empty block spans back to per-text spans. This is the inverse of `spans_in_block`."""
    list_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
    return to_list_array(
        to_struct_array(start=starts - text_starts, stop=stops - text_starts),
        list_offsets,
    )


def _remove_block_spans(
    whole_characters: bool, texts: pa.Array, spans: pa.Array
) -> pa.Array:
    data, offsets = flatten(texts)
    starts, stops = spans_in_block(spans, offsets)
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(_MAX_CONTINUATION_BYTES):
            starts = starts - is_continuation[starts]
            stops = stops + is_continuation[stops]
    is_removed = coverage_mask(len(data), starts, stops)
    starts, stops = find_true_runs(is_removed, offsets)
    bytes_removed_before = lengths_to_offsets(stops - starts)[
        np.searchsorted(starts, offsets)
    ]
    remaining_texts = to_binary_array(data[~is_removed], offsets - bytes_removed_before)
    return to_struct_array(
        kept=remaining_texts, removed=spans_per_text(starts, stops, offsets)
    )
