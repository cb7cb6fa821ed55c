"""Detect cliques of similar vectors, whose members need no pairwise comparison.

By the triangle inequality for angles, all vectors within half the threshold angle of a center match each other and
form a clique. If two centers are more than twice the threshold angle apart, no edge connects their cliques.
"""

from dataclasses import dataclass
from math import acos, cos, pi

import numpy as np

from axlewise.llm.cross_polytope import normalize_rows

NO_CLIQUE = -1
_MIN_SAMPLE_MEMBERS = 4
# Much larger than the floating-point error of a cosine, so rounding never decides whether a pair matches.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Unit-length clique ``centers``, one per row, and the minimum cosine similarity to a center for membership."""

    centers: np.ndarray
    member_cosine: float

    @classmethod
    def seen_in(cls, sample: np.ndarray, min_cosine: float) -> "Cliques":
        """Fit centers to groups of neighbors at ``min_cosine`` in a sample of unit vectors, largest group first."""
        angle = acos(min_cosine)
        is_neighbor = sample @ sample.T >= max(min_cosine, 0)
        max_center_cosine = cos(min(2 * angle, pi)) - _MARGIN
        neighbor_counts = is_neighbor.sum(axis=1)
        centers = sample[:0]
        is_candidate = neighbor_counts >= _MIN_SAMPLE_MEMBERS
        for row in np.argsort(-neighbor_counts, kind="stable"):
            if is_candidate[row]:
                is_candidate &= ~is_neighbor[row]
                center = normalize_rows(
                    sample[is_neighbor[row]].sum(axis=0, keepdims=True)
                )
                if (centers @ center.T < max_center_cosine).all():
                    centers = np.vstack((centers, center))
        return cls(centers, cos(angle / 2) + _MARGIN)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the clique id of each unit vector, or `NO_CLIQUE` if it belongs to none."""
        labels = np.full(len(vectors), NO_CLIQUE)
        member_indices, clique_ids = np.nonzero(
            vectors @ self.centers.T >= self.member_cosine
        )
        labels[member_indices] = clique_ids
        return labels
