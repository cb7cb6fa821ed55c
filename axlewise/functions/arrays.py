"""Indexing helpers for variable-length values, used by executor-side operator code.

An ``offsets`` array holds the start index of each consecutive value, followed by the end index of the last.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive values to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element's parent value, given the values' lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes``, excluding each slice's last element, sum to less than ``limit``."""
    block_ids = lengths_to_offsets(sizes)[:-1] // limit
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(sizes)]
    ):
        yield slice(int(start), int(stop))


def group_offsets(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return the offsets of groups of consecutive rows with equal ``keys``. Keys must be non-null."""
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.concatenate(
        ([0], np.flatnonzero(np.any(key_changes, axis=0)) + 1, [len(batch)])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches. Groups must be of bounded size."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(group_offsets(combined, *keys)[-2])
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
