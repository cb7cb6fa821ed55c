"""Exact substring deduplication using a sparse suffix array.

A *window* is ``min_bytes`` consecutive bytes of a text, and is a duplicate if the same bytes also start earlier in the
corpus. Each window has an *anchor* (a minimizer): its short substring with the lowest hash. Equal windows have equal
anchors, and adjacent windows usually share one, so few suffixes need sorting. Consecutive windows that share an anchor
form a *context*.

1. Shuffle only the anchor hashes. Contexts with a unique anchor need no further work. Neither do contexts that repeat
   their predecessor byte for byte, of which a periodic text like ``aaaa`` has one per byte.
2. Group the remaining contexts by anchor. Sort their suffixes starting at the anchor, and the reversed bytes before
   it. Two windows are equal if the common prefixes in both suffix arrays are long enough to cover them.
3. Handle hot anchors, such as those in boilerplate lines, without collecting them in a single task. Deduplicate their
   contexts with an aggregation, then reprocess the distinct ones with every window as its own anchor.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from axlewise.functions import arrays
from axlewise.llm import blocks
from axlewise.llm.frames import (
    nest_input_columns,
    restore_input_columns,
    store,
    materialize_with_cleanup,
    utf8,
)
from axlewise.llm.spans import remove_spans, with_text
from axlewise.llm.suffix_sort import Suffixes
from axlewise.session import shuffle_partitions

_BLOCK_BYTES = 1 << 16
# Bits per field when packing a context's start within its piece, its length and its anchor offset into one long.
_FIELD_BITS = 20
# Sentinel anchor offset marking a span that is already known to be a duplicate.
_PERIODIC = 2**_FIELD_BITS - 1


@dataclass(frozen=True)
class RepeatConfig:
    """Deduplication settings. ``min_bytes`` is the minimum match length; the others only affect performance.

    Anchors are ``anchor_bytes`` long, capped at half a window. An anchor with more than ``max_group`` contexts is
    treated as a hot key. Long texts are split into overlapping pieces of ``piece_windows`` windows each.
    """

    min_bytes: int = 100
    anchor_bytes: int = 32
    max_group: int = 1024
    piece_windows: int = 1 << 16

    def __post_init__(self):
        if not 0 < self.min_bytes < 2**_FIELD_BITS - self.piece_windows:
            raise ValueError(
                f"min_bytes must be positive and, with piece_windows, below {2**_FIELD_BITS}."
            )


def find_repeats(
    documents: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Add the merged duplicate byte spans of each ``text`` as ``removed``, and the remaining bytes as ``kept``.

    A byte is removed if it lies in a substring of ``min_bytes`` that also starts earlier, either in a document with a
    smaller ``doc_id`` or in the same text. Occurrences may overlap but never cross document boundaries, and all are
    matched against the original input.

    Null text is treated as empty. Null ids sort last. Rows with the same id and text count as one document and get
    the same result; different texts with the same id are ordered by hash. Empty input yields an empty result.
    """
    removal_result = remove_spans(F.col("row.text"), F.col("spans"))
    annotated = _with_repeated_spans(documents, repeats).withColumn(
        "cut", removal_result
    )
    return restore_input_columns(
        annotated, removed=F.col("cut.removed"), kept=F.col("cut.kept")
    )


def remove_repeats(
    documents: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove the spans found by `find_repeats`, expanded to character boundaries so the text stays valid UTF-8.

    Documents whose entire text is removed are dropped. Documents that were already null or empty are unchanged.
    """
    remaining_text = remove_spans(
        F.col("row.text"), F.col("spans"), whole_characters=True
    )["kept"].cast("string")
    # Drop rows with explode: a filter would be pushed below the projection and run the span removal twice.
    text_array = F.when(
        (remaining_text != "") | F.col("spans").isNull(), F.array(remaining_text)
    )
    return with_text(_with_repeated_spans(documents, repeats), F.explode(text_array))


def _document_key_columns() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id"), "version": F.xxhash64("doc_id", "text")}


def _with_repeated_spans(documents: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Nest each document and add the possibly overlapping ``spans`` of its duplicate windows (null if it has none)."""
    spans = materialize_with_cleanup(_repeated_spans, documents, repeats).toDF(
        "marked_id", "marked_version", "spans"
    )
    join_condition = (F.col("version") == F.col("marked_version")) & F.col(
        "doc_id"
    ).eqNullSafe(F.col("marked_id"))
    return nest_input_columns(documents, **_document_key_columns()).join(
        spans, join_condition, "left"
    )


def _repeated_spans(documents: DataFrame, repeats: RepeatConfig) -> DataFrame:
    window = repeats.min_bytes
    stride = repeats.piece_windows
    pieces = (
        nest_input_columns(documents, **_document_key_columns(), data=utf8("text"))
        .where(F.length("data") >= window)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.length("data") - window, F.lit(stride))),
        )
        .withColumn(
            "data", F.substring("data", F.col("start") + 1, F.lit(stride + window - 1))
        )
        .select("doc_id", "version", F.col("start").cast("long"), "data")
    )
    span_dfs = []
    for anchor_bytes in (min(repeats.anchor_bytes, (window + 1) // 2), window):
        contexts = store(_shared_contexts(pieces, anchor_bytes, repeats))
        span_dfs.append(
            _spans_by_sorting(contexts.where(~F.col("crowded")), anchor_bytes, window)
        )
        span_dfs.append(_as_spans(contexts.where(F.col("anchor") == _PERIODIC)))
        hot_contexts = contexts.where(F.col("crowded") & (F.col("anchor") != _PERIODIC))
        if hot_contexts.isEmpty():
            break
        pieces, duplicate_spans = _deduplicate_contexts(hot_contexts)
        span_dfs.append(duplicate_spans)
    spans_by_document = reduce(DataFrame.unionByName, span_dfs).groupBy(
        "doc_id", "version"
    )
    return spans_by_document.agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )


def _shared_contexts(
    pieces: DataFrame, anchor_bytes: int, repeats: RepeatConfig
) -> DataFrame:
    """Return the contexts whose anchor hash occurs more than once, with the columns of ``pieces`` plus two more.

    ``anchor`` is the anchor's offset in the context. ``crowded`` flags hot anchors and has the same value for all
    contexts of an anchor.
    """
    pieces = pieces.withColumn("piece", F.xxhash64("version", "start"))
    anchors = pieces.select("piece", "data").mapInArrow(
        partial(_list_anchors, anchor_bytes, repeats),
        "key long, piece long, place long",
    )
    shared_anchors = materialize_with_cleanup(
        _shared_anchor_positions, anchors, repeats.max_group
    )

    offset, length, anchor = (
        (F.shiftright(F.abs("place"), field * _FIELD_BITS) % 2**_FIELD_BITS).cast("int")
        for field in (2, 1, 0)
    )
    return (
        pieces.join(shared_anchors, "piece")
        .withColumn("place", F.explode("places"))
        .where(offset + length <= F.length("data"))
        .select(
            "doc_id",
            "version",
            (F.col("start") + offset).alias("start"),
            F.substring("data", offset + 1, length).alias("data"),
            anchor.alias("anchor"),
            (F.col("place") < 0).alias("crowded"),
        )
    )


def _shared_anchor_positions(anchors: DataFrame, max_group: int) -> DataFrame:
    """Return the packed positions (``places``) of the non-unique anchors in each ``piece``, negated for hot keys.

    Anchors are partitioned by key only to check uniqueness. Those negated by `_list_anchors` are already known to
    repeat, so they are salted to avoid skew. Hot keys are then found by a count, which benefits from partial
    aggregation before the shuffle.
    """
    position = F.col("place")
    key_count = F.count("*").over(
        Window.partitionBy("key", F.when(position < 0, F.hash("piece", position)))
    )
    shared_anchors = store(
        anchors.withColumn("together", key_count)
        .where((position < 0) | (F.col("together") > 1))
        .select("key", "piece", F.abs(position).alias("place"))
    )
    hot_keys = store(
        shared_anchors.groupBy("key").count().where(F.col("count") > max_group)
    )
    is_hot = F.col("count").isNotNull() | (position % 2**_FIELD_BITS == _PERIODIC)
    positions = F.sort_array(
        F.collect_set(F.when(is_hot, -position).otherwise(position))
    )
    return (
        shared_anchors.join(hot_keys, "key", "left")
        .groupBy("piece")
        .agg(positions.alias("places"))
    )


def _deduplicate_contexts(contexts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct context as pieces, and the spans of all later duplicates.

    Partial aggregation reduces each task's duplicates to one row before the shuffle by content. First occurrences are
    then excluded from the full set of spans with a shuffle by position, which stays balanced however many duplicates
    a context has.
    """
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version", "start"
    )
    earliest = contexts.groupBy("data").agg(F.min(sort_key).alias("first"))
    first_occurrences = store(
        earliest.select("first.doc_id", "first.version", "first.start", "data")
    )
    spans = _as_spans(contexts)
    duplicate_spans = (
        spans.withColumn("is_first", F.lit(False))
        .unionByName(_as_spans(first_occurrences).withColumn("is_first", F.lit(True)))
        .groupBy(*spans.columns)
        .agg(F.bool_or("is_first").alias("is_first"))
        .where(~F.col("is_first"))
    )
    return first_occurrences, store(duplicate_spans.drop("is_first"))


def _as_spans(contexts: DataFrame) -> DataFrame:
    return contexts.select(
        "doc_id", "version", "start", (F.col("start") + F.length("data")).alias("stop")
    )


def _spans_by_sorting(contexts: DataFrame, anchor_bytes: int, window: int) -> DataFrame:
    key = F.xxhash64(F.substring("data", F.col("anchor") + 1, F.lit(anchor_bytes)))
    schema = (
        StructType([contexts.schema["doc_id"]])
        .add("version", "long")
        .add("start", "long")
        .add("stop", "long")
    )
    return (
        contexts.drop("crowded")
        .withColumn("key", key)
        .repartition(shuffle_partitions(contexts.sparkSession), "key")
        .sortWithinPartitions("key", F.asc_nulls_last("doc_id"), "version", "start")
        .mapInArrow(partial(_sort_contexts, window), schema)
    )


def _list_anchors(
    anchor_bytes: int, repeats: RepeatConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's anchors. A position is negated if periodic or if its key already occurs twice in the batch."""
    num_candidates = repeats.min_bytes - anchor_bytes + 1
    for batch in batches:
        sizes = pc.binary_length(batch["data"]).to_numpy()
        for batch_slice in arrays.slices_by_size(sizes, min(num_candidates, 4) << 20):
            block_anchors = [
                _choose_anchors(
                    batch[batch_slice][block], anchor_bytes, repeats.min_bytes
                )
                for block in arrays.slices_by_size(sizes[batch_slice], _BLOCK_BYTES)
            ]
            keys, piece_ids, positions = map(np.concatenate, zip(*block_anchors))
            key_order = np.argsort(keys)
            is_shared = positions % 2**_FIELD_BITS == _PERIODIC
            is_shared[key_order[2:]] |= keys[key_order[2:]] == keys[key_order[:-2]]
            yield pa.record_batch(
                {
                    "key": keys,
                    "piece": piece_ids,
                    "place": np.where(is_shared, -positions, positions),
                }
            )


def _choose_anchors(
    pieces: pa.RecordBatch, anchor_bytes: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, piece id and packed position of each context."""
    data, offsets = blocks.flatten(pieces["data"])
    hashes = blocks.PrefixHashes(data).of(
        slice(None, -anchor_bytes), slice(anchor_bytes, None)
    )

    # Compute a sliding-window minimum by doubling. The low bits hold the position, so ties go to the leftmost hash.
    position_mask = np.uint64(2**32 - 1)
    min_hashes = hashes & ~position_mask
    span = 1
    num_candidates = window - anchor_bytes + 1
    min_hashes |= np.arange(len(hashes), dtype=np.uint64)
    while span < num_candidates:
        shift = min(span, num_candidates - span)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        span = span + shift

    window_stops = offsets[1:] - window + 1
    is_boundary = np.concatenate(([True], min_hashes[1:] != min_hashes[:-1], [True]))
    is_boundary[offsets[:-1]] = is_boundary[window_stops] = True
    boundaries = np.flatnonzero(is_boundary)
    piece_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_stops[piece_indices]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds] + window - 1
    piece_indices = piece_indices[in_bounds]
    anchors = (min_hashes[starts] & position_mask).astype(np.int64)
    keys = hashes[anchors].view(np.int64)
    piece_ids = pieces["piece"].to_numpy()[piece_indices]
    anchor_offsets = anchors - starts

    periods = np.where(
        np.diff(keys, prepend=0) == 0, np.diff(anchors, prepend=anchors[0]), 0
    )
    is_periodic = _is_periodic_repeat(
        data,
        starts,
        stops,
        np.where(starts - periods >= offsets[piece_indices], periods, 0),
    )
    run_starts, run_stops = blocks.find_true_runs(is_periodic, [])
    should_emit = ~is_periodic
    should_emit[run_starts], stops[run_starts], anchor_offsets[run_starts] = (
        True,
        stops[run_stops - 1],
        _PERIODIC,
    )
    keys[run_starts] = (
        piece_ids[run_starts] + starts[run_starts] - offsets[piece_indices[run_starts]]
    )
    positions = (
        (starts - offsets[piece_indices]) << _FIELD_BITS | (stops - starts)
    ) << _FIELD_BITS | anchor_offsets
    return keys[should_emit], piece_ids[should_emit], positions[should_emit]


def _is_periodic_repeat(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return whether each span has a positive period and equals the bytes one period earlier."""
    is_periodic = periods > 0
    lengths = (stops - starts)[is_periodic]
    byte_indices = arrays.concat_ranges(starts[is_periodic], lengths)
    is_equal = (
        data[byte_indices]
        == data[byte_indices - np.repeat(periods[is_periodic], lengths)]
    )
    is_periodic[is_periodic] = np.logical_and.reduceat(
        is_equal, arrays.lengths_to_offsets(lengths)[:-1]
    )
    return is_periodic


def _sort_contexts(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "key"):
        contexts = batch.take(
            arrays.group_offsets(batch, "key", "version", "start")[:-1]
        )
        is_repeated = _repeated_windows(contexts, window)
        num_contexts, width = is_repeated.shape
        run_starts, run_stops = blocks.find_true_runs(
            is_repeated.ravel(), np.arange(num_contexts + 1) * width
        )
        run_contexts = contexts.select(["doc_id", "version", "start"]).take(
            run_starts // width
        )
        starts = run_contexts["start"].to_numpy() + run_starts % width
        stops = starts + run_stops - run_starts + window - 1
        yield pa.record_batch(
            {
                "doc_id": run_contexts["doc_id"],
                "version": run_contexts["version"],
                "start": starts,
                "stop": stops,
            }
        )


def _repeated_windows(contexts: pa.RecordBatch, window: int) -> np.ndarray:
    """Return a mask, indexed by context and start offset, of the windows that also occur in an earlier context."""
    data, offsets = blocks.flatten(contexts["data"])
    group_offsets = arrays.group_offsets(contexts, "key")
    prefix_lengths = contexts["anchor"].to_numpy().astype(np.int64)
    anchors = offsets[:-1] + prefix_lengths
    suffix_lengths = offsets[1:] - anchors
    forward_order, forward_lcp = Suffixes(data, anchors, suffix_lengths).sort(
        group_offsets
    )
    backward_order, backward_lcp = Suffixes(
        data[::-1], len(data) - anchors, prefix_lengths
    ).sort(group_offsets)
    forward_ranks = np.argsort(forward_order)
    backward_ranks = np.argsort(backward_order)

    bits = len(contexts).bit_length()
    is_repeated = np.zeros((len(contexts), prefix_lengths.max() + 1), bool)
    for anchor_offset in range(prefix_lengths.max() + 1):
        candidates = np.flatnonzero(
            (prefix_lengths >= anchor_offset)
            & (suffix_lengths >= window - anchor_offset)
        )
        suffix_groups = np.cumsum(forward_lcp < window - anchor_offset)[
            forward_ranks[candidates]
        ]
        prefix_groups = np.cumsum(backward_lcp < anchor_offset)[
            backward_ranks[candidates]
        ]
        sorted_keys = np.sort(
            (suffix_groups << bits | prefix_groups) << bits | candidates
        )
        duplicates = sorted_keys[1:][np.diff(sorted_keys >> bits) == 0] & (2**bits - 1)
        is_repeated[duplicates, prefix_lengths[duplicates] - anchor_offset] = True
    return is_repeated
