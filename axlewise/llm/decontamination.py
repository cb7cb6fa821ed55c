"""Detect and remove benchmark contamination in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is an n-gram of
``window_words`` words from a benchmark item; a shorter item forms a single window. All window hashes are broadcast,
each task hashes the windows of its documents, and every match is verified byte by byte. Documents are never
shuffled.
"""

import string
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewise.functions import arrays
from axlewise.llm import blocks
from axlewise.llm.frames import (
    BroadcastFunction,
    nest_input_columns,
    apply_in_blocks,
    restore_input_columns,
    store,
    utf8,
)
from axlewise.llm.spans import (
    SPANS_TYPE,
    remove_spans,
    spans_in_block,
    spans_per_text,
    with_text,
)
from axlewise.operators.numbering import add_running_total

_IS_WORD = blocks.byte_lookup_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)
_NORMALIZATION_TABLE = bytes(
    byte if _IS_WORD[byte] else ord(" ") for byte in range(256)
).lower()
_FILTER_SLOTS_PER_WINDOW = 16


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if matching windows cover at least one word and ``min_hit_percent`` of its words.

    At most ``max_index_bytes`` of benchmark text, plus one item, are broadcast at a time. A larger benchmark is
    split into chunks of that size and the documents are scanned once per chunk, with the same result.
    """

    window_words: int = 13
    min_hit_percent: int = 5
    max_index_bytes: int = 8 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Match each document's ``text`` against ``benchmark``, which has ``item_id`` and ``text`` columns.

    Adds ``n_words``; ``n_hit``, the number of words covered by a matching window; ``hit_spans``, the byte ranges of
    runs of those words; ``item_ids``, the ids of the matching items as sorted strings; and ``contaminated``.

    Null and empty texts in either input have no words. Each document row is evaluated independently, so null or
    duplicate document ids have no effect. Duplicate item ids are listed once; an item with a null id can match but
    isn't listed. An empty benchmark produces no matches.
    """
    return restore_input_columns(
        _scan(documents, benchmark, rule),
        "n_words",
        "n_hit",
        "hit_spans",
        "item_ids",
        "contaminated",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated and return the rest unchanged."""
    return restore_input_columns(
        _scan(documents, benchmark, rule).where(~F.col("contaminated"))
    )


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Remove every span matched by `find_contamination` from ``text``, keeping all rows."""
    cleaned_text = remove_spans(F.col("row.text"), F.col("hit_spans"))["kept"]
    return with_text(_scan(documents, benchmark, rule), cleaned_text.cast("string"))


def _scan(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    scanned = nest_input_columns(
        documents,
        hit_spans=F.array().cast(SPANS_TYPE),
        item_ids=F.array().cast("array<string>"),
    )
    for chunk_id, chunk in enumerate(_split_benchmark(benchmark, rule.max_index_bytes)):
        index = _WindowIndex(chunk.toArrow(), rule.window_words)
        matches = apply_in_blocks(
            BroadcastFunction(documents.sparkSession, partial(_scan_block, index)),
            f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, new_ids array<string>",
            utf8("row.text"),
            F.col("hit_spans"),
        )
        item_ids = F.sort_array(
            F.array_compact(F.array_union("item_ids", "found.new_ids"))
        )
        previous_scan = store(scanned) if chunk_id else scanned
        scanned = previous_scan.withColumn("found", matches).select(
            "row", "found.*", item_ids.alias("item_ids")
        )
    meets_threshold = 100 * F.col("n_hit") >= rule.min_hit_percent * F.col("n_words")
    return scanned.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8("text").alias("text")
    )
    item_bytes = F.length("text") + F.length(utf8("item_id")) + 1
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= max_bytes:
        return [items]
    distinct_items = store(
        items.distinct().withColumn("place", F.xxhash64("item_id", "text"))
    )
    with_running_total, total_bytes = add_running_total(
        distinct_items, ["place"], item_bytes, "up_to"
    )
    chunked_items = store(
        with_running_total.select(
            "item_id", "text", F.expr(f"(up_to - 1) div {max_bytes}").alias("part")
        )
    )
    return [
        chunked_items.where(F.col("part") == chunk_id)
        for chunk_id in range(ceil(total_bytes / max_bytes))
    ]


class _NormalizedWords:
    """A block of texts tokenized into normalized words. One space follows each word, so a window is a byte range."""

    def __init__(self, texts: pa.Array):
        data, self.text_offsets = blocks.flatten(texts)
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        in_word = normalized != ord(" ")
        self.starts, self.stops = blocks.find_true_runs(in_word, self.text_offsets)
        self.first_words = np.searchsorted(self.starts, self.text_offsets)
        self.text_of = arrays.parent_indices(np.diff(self.first_words))
        self.offsets = arrays.lengths_to_offsets(self.stops - self.starts + 1)
        is_word_byte = np.ones(self.offsets[-1], bool)
        is_word_byte[self.offsets[1:] - 1] = False
        self.data = np.full(len(is_word_byte), ord(" "), np.uint8)
        self.data[is_word_byte] = normalized[in_word]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.first_words[self.text_of + 1] - np.arange(len(self.text_of))


class _WindowIndex:
    """Inverted index from distinct benchmark windows, sorted by hash, to the items that contain them."""

    def __init__(self, items: pa.Table, window_words: int):
        words = _NormalizedWords(items["text"].combine_chunks())
        widths = np.minimum(np.diff(words.first_words), window_words)[words.text_of]
        start_words = np.flatnonzero(words.remaining() >= widths)
        starts = words.offsets[start_words]
        stops = words.offsets[start_words + widths[start_words]]
        hashes = blocks.PrefixHashes(words.data).of(starts, stops)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        starts = starts[order]
        stops = stops[order]

        hash_matches = np.flatnonzero(hashes[1:] == hashes[:-1])
        is_new = np.ones(len(order), bool)
        is_new[hash_matches + 1] = ~_spans_equal(
            (words.data, starts[hash_matches], stops[hash_matches]),
            (words.data, starts[hash_matches + 1], stops[hash_matches + 1]),
        )
        self.data = words.data
        self.widths = np.unique(widths)
        self.hashes = hashes[is_new]
        self.starts = starts[is_new]
        self.stops = stops[is_new]
        self.item_ids = items["item_id"].combine_chunks()
        self.holders = words.text_of[start_words[order]]
        self.holder_offsets = np.append(np.flatnonzero(is_new), len(order))

        # Prefilter on the leading hash bits so that most windows skip the binary search.
        bits = (len(self.hashes) * _FILTER_SLOTS_PER_WINDOW + 1).bit_length()
        self.shift = np.uint64(64 - bits)
        self.may_occur = np.zeros(2**bits, bool)
        self.may_occur[self.hashes >> self.shift] = True

    def occurrences(self, words: _NormalizedWords) -> np.ndarray:
        """Return verified matches as three rows: start word index, exclusive stop word index and window id."""
        prefix_hashes = blocks.PrefixHashes(words.data)
        remaining = words.remaining()
        matches = [np.empty((3, 0), np.int64)]
        for width in self.widths:
            hashes = prefix_hashes.of(words.offsets[:-width], words.offsets[width:])
            start_words = np.flatnonzero(
                self.may_occur[hashes >> self.shift]
                & (remaining[: len(hashes)] >= width)
            )
            low, high = (
                np.searchsorted(self.hashes, hashes[start_words], side)
                for side in ("left", "right")
            )
            start_words, window_ids = np.repeat(
                start_words, high - low
            ), arrays.concat_ranges(low, high - low)
            is_match = _spans_equal(
                (
                    words.data,
                    words.offsets[start_words],
                    words.offsets[start_words + width],
                ),
                (self.data, self.starts[window_ids], self.stops[window_ids]),
            )
            matches.append(
                np.stack((start_words, start_words + width, window_ids))[:, is_match]
            )
        return np.concatenate(matches, axis=1)

    def items_holding(self, window_ids: np.ndarray) -> np.ndarray:
        """Return the indices into ``item_ids`` of the items that contain any of the given windows."""
        window_ids = np.unique(window_ids)
        starts = self.holder_offsets[window_ids]
        return np.unique(
            self.holders[
                arrays.concat_ranges(
                    starts, self.holder_offsets[window_ids + 1] - starts
                )
            ]
        )


def _spans_equal(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Compare corresponding byte spans for equality. Each side is a ``(data, starts, stops)`` tuple."""

    def extract_spans(
        batch: slice, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> pa.Array:
        lengths = stops[batch] - starts[batch]
        return blocks.to_binary_array(
            data[arrays.concat_ranges(starts[batch], lengths)],
            arrays.lengths_to_offsets(lengths),
        )

    is_equal = np.zeros(len(left[1]), bool)
    for batch in arrays.slices_by_size(left[2] - left[1], 1 << 20):
        is_equal[batch] = pc.equal(
            extract_spans(batch, *left), extract_spans(batch, *right)
        ).to_numpy(zero_copy_only=False)
    return is_equal


def _scan_block(
    index: _WindowIndex, texts: pa.Array, earlier_spans: pa.Array
) -> pa.Array:
    words = _NormalizedWords(texts)
    matches = index.occurrences(words)
    start_words, stop_words, window_ids = matches[:, np.argsort(matches[0])]
    earlier_word_spans = np.searchsorted(
        words.starts, spans_in_block(earlier_spans, words.text_offsets)
    )
    is_hit = blocks.coverage_mask(
        len(words.starts),
        *np.concatenate((earlier_word_spans, (start_words, stop_words)), axis=1),
    )
    run_starts, run_stops = blocks.find_true_runs(is_hit, words.first_words)
    windows_per_text = np.split(
        window_ids, np.searchsorted(start_words, words.first_words[1:-1])
    )
    item_indices = [
        index.items_holding(windows) if len(windows) else windows
        for windows in windows_per_text
    ]
    return blocks.to_struct_array(
        n_words=np.diff(words.first_words),
        n_hit=np.bincount(words.text_of[is_hit], minlength=len(texts)),
        hit_spans=spans_per_text(
            words.starts[run_starts], words.stops[run_stops - 1], words.text_offsets
        ),
        new_ids=blocks.to_list_array(
            index.item_ids.take(np.concatenate(item_indices)),
            arrays.lengths_to_offsets([*map(len, item_indices)]),
        ),
    )
