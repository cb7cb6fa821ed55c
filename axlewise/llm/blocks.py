"""NumPy views of Arrow batches, used by executor-side operator code.

A block of texts is one flat byte array, with ``offsets`` marking the start of each text and the end of the last.
"""

import numpy as np
import pyarrow as pa

# Must be odd to be invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


class PrefixHashes:
    """Polynomial prefix hashes of ``data``, for hashing any substring in constant time."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.full(len(data), base, np.uint64)) * data, out=self.sums[1:]
        )
        self.rewind = np.cumprod(
            np.full(len(data) + 1, pow(base, -1, 2**64), np.uint64)
        ) * np.uint64(base)

    def of(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        """Return the hash of each ``data[start:stop]``. Hashes depend only on content, not position."""
        return (self.sums[stops] - self.sums[starts]) * self.rewind[starts]


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting the bytes of ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of maximal runs of true values, split at ``offsets``."""
    before = np.concatenate(([False], mask))
    after = np.concatenate((mask, [False]))
    is_boundary = before ^ after
    is_boundary[offsets] = True
    return np.flatnonzero(after & is_boundary), np.flatnonzero(before & is_boundary)


def coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any span. Spans may overlap or be unsorted."""
    starts, stops = np.sort(starts), np.sort(stops)
    starts[1:] = np.maximum(starts[1:], stops[:-1])
    lengths = np.diff(np.column_stack((starts, stops)).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))
