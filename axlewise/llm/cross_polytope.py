"""Multiprobe cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each hash rotates a vector and encodes the index and sign of its largest-magnitude coordinate. The rotation is three
rounds of random sign flips and a fast Hadamard transform. A table's bucket id combines several such hashes.
"""

from dataclasses import dataclass, replace
from math import ceil, log, log2, sqrt

import numpy as np

_ROTATION_ROUNDS = 3
_TRIAL_PAIRS = 2048


@dataclass(frozen=True)
class CrossPolytope:
    """LSH with ``tables`` hash tables of ``2**bits`` buckets, for vectors padded to ``dimension`` (a power of two)."""

    dimension: int
    bits: int
    probes: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls, dimension: int, min_buckets: float, cosine: float, recall: float, seed: int
    ) -> "CrossPolytope":
        """Configure at least ``min_buckets`` buckets and enough tables to reach ``recall`` for pairs at ``cosine``.

        After a random rotation only a pair's angle matters, so recall estimated on random pairs holds for any data.
        """
        bits_per_hash = dimension.bit_length()
        bits = max(bits_per_hash, ceil(log2(max(min_buckets, 1))))
        single_table = cls(
            dimension, bits, probes=ceil(bits / bits_per_hash) + 1, tables=1, seed=seed
        )
        anchors, noise = np.random.default_rng(seed).standard_normal(
            (2, _TRIAL_PAIRS, dimension), np.float32
        )
        anchors = normalize_rows(anchors)
        orthogonal = normalize_rows(
            noise - anchors * np.sum(anchors * noise, axis=1, keepdims=True)
        )
        left, right = (
            single_table.buckets(side)[:, 0]
            for side in (anchors, cosine * anchors + sqrt(1 - cosine**2) * orthogonal)
        )
        hit_rate = np.mean(
            probes_home_bucket(left, right) | probes_home_bucket(right, left)
        )
        miss_rate = np.clip(1 - hit_rate, 1 / _TRIAL_PAIRS, 1 - 1 / _TRIAL_PAIRS)
        return replace(single_table, tables=ceil(log(1 - recall) / log(miss_rate)))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per vector and table: the home bucket, then those likeliest to hold neighbors."""
        padded = np.zeros((self.dimension, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        return np.stack(
            [self._probe(padded, table) for table in range(self.tables)], axis=1
        )

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table])
        num_vectors = columns.shape[1]
        buckets, costs = np.zeros((num_vectors, 1), np.int64), np.zeros(
            (num_vectors, 1), np.float32
        )
        bits_per_hash = self.dimension.bit_length()
        for bits_left in range(self.bits, 0, -bits_per_hash):
            # The last hash uses only as many coordinates as the remaining bits can encode.
            rotated = rotate(columns, rng)[: 2 ** (min(bits_left, bits_per_hash) - 1)].T
            scores = np.concatenate((rotated, -rotated), axis=1)
            vertices = _smallest_k_indices(-scores, self.probes)
            top_scores = np.take_along_axis(scores, vertices, axis=1)
            buckets = (
                buckets[:, :, None] * scores.shape[1] + vertices[:, None]
            ).reshape(num_vectors, -1)
            costs = (
                costs[:, :, None] + ((top_scores[:, :1] - top_scores) ** 2)[:, None]
            ).reshape(num_vectors, -1)
            best_probes = _smallest_k_indices(costs, self.probes)
            buckets, costs = (
                np.take_along_axis(values, best_probes, axis=1)
                for values in (buckets, costs)
            )
        return buckets


def probes_home_bucket(probes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Check whether the buckets along the last axis of ``probes`` include the home bucket of ``other``."""
    return (probes == other[..., :1]).any(axis=-1)


def rotate(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply the same pseudo-random rotation to all ``columns``."""
    for signs in rng.choice(
        np.array([-1, 1], np.float32), (_ROTATION_ROUNDS, len(columns), 1)
    ):
        columns = hadamard(columns * signs)
    return columns


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Return the orthonormal Walsh-Hadamard transform of each column."""
    result = np.ascontiguousarray(columns / sqrt(len(columns)))
    for level in range(len(columns).bit_length() - 1):
        halves = result.reshape(2**level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows must be finite and nonzero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` smallest values, smallest value first."""
    values, indices = values.copy(), []
    for _ in range(min(k, values.shape[1])):
        indices.append(values.argmin(axis=1))
        values[np.arange(len(values)), indices[-1]] = np.inf
    return np.stack(indices, axis=1)
