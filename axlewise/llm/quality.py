"""Score document quality with k-nearest neighbors in a latent semantic analysis (LSA) space.

Each document is represented as a weighted bag of hashed terms and projected onto the top singular vectors of the
labelled documents' term matrix. The labelled vectors are broadcast, and each task multiplies blocks of its documents
against all of them, so the neighbor search is exact and requires no shuffle.
"""

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from axlewise.functions import arrays
from axlewise.llm import blocks
from axlewise.llm.frames import (
    BroadcastFunction,
    nest_input_columns,
    apply_in_blocks,
    labelled_sample,
    restore_input_columns,
    utf8,
)

# Character classes used for word shape features. Any other non-whitespace ASCII byte counts as a symbol.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
)
_SYMBOL = 1 << len(_CHAR_CLASSES)
_NUM_WORD_SHAPES = 2 * _SYMBOL
_IS_SPACE = blocks.byte_lookup_table(string.whitespace.encode())
_BYTE_TO_CHAR_CLASS = np.select(
    [
        *(blocks.byte_lookup_table(chars.encode()) for chars in _CHAR_CLASSES),
        _IS_SPACE | (np.arange(256) >= 0x80),
    ],
    [*(1 << bit for bit in range(len(_CHAR_CLASSES))), 0],
    _SYMBOL,
).astype(np.uint8)
_NUM_LENGTH_BUCKETS = 4
_WORD_BITS = 10
_NUM_TERMS = (
    2**_WORD_BITS + _NUM_WORD_SHAPES * _NUM_LENGTH_BUCKETS * 2 + _NUM_LENGTH_BUCKETS * 2
)
_PRODUCTS_PER_STEP = 1 << 20
_DIGITS = 9
_WEIGHT_TYPE = np.float16


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the LSA ``projection`` of term weights and the labelled documents' unit ``vectors``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbors: int
    sharpness: float = 1

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's unit embedding, or a zero vector if it shares no terms with the labelled documents."""
        return _normalize_rows(_term_weights(texts) @ self.projection)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean label of each vector's nearest neighbors, weighted by ``cosine_similarity ** sharpness``."""
        prior = self.labels.mean() if len(self.labels) else 0.5
        scores = np.full(len(vectors), prior)
        k = min(self.neighbors, len(self.labels))
        if not k:
            return scores
        for block in arrays.slices_by_size(
            np.full(len(vectors), len(self.labels)), _PRODUCTS_PER_STEP
        ):
            similarities = vectors[block] @ self.vectors.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
            rows, neighbors = np.nonzero(
                similarities
                >= np.maximum(kth_similarity - 10.0**-_DIGITS, 10.0**-_DIGITS)
            )
            weights = similarities[rows, neighbors] ** self.sharpness
            total_weight = np.bincount(rows, weights, len(similarities))
            positive_weight = np.bincount(
                rows, weights * self.labels[neighbors], len(similarities)
            )
            np.divide(
                positive_weight, total_weight, out=scores[block], where=total_weight > 0
            )
        return scores.round(_DIGITS)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8192,
    rank: int = 32,
    neighbors: int = 7,
    sharpness: float = 8,
) -> QualityModel:
    """Fit a model on the ``text`` of at most ``max_rows`` documents whose ``doc_id`` has a ``label`` of 0 or 1.

    The row limit caps the model size at about ``8 * max_rows * rank`` bytes. A high ``sharpness`` prevents distant
    neighbors from outweighing the few close examples of a rare type of text.
    """
    weights = apply_in_blocks(_compressed_term_weights, "binary", utf8("text"))
    # Sort the sample so the model is exactly reproducible regardless of input row order.
    sample = sorted(
        labelled_sample(documents, labels, max_rows).select(weights, "label").collect()
    )
    matrix = np.zeros((len(sample), _NUM_TERMS), _WEIGHT_TYPE)
    for row, (compressed, _) in zip(matrix, sample):
        row[:] = np.frombuffer(zlib.decompress(compressed), _WEIGHT_TYPE)
    batches = np.array_split(matrix, matrix.size // _PRODUCTS_PER_STEP + 1)
    doc_freq = sum(np.count_nonzero(batch, axis=0) for batch in batches)
    observed_terms = np.flatnonzero(doc_freq)
    idf = 1 + np.log((1 + len(matrix)) / (1 + doc_freq[observed_terms]))

    tfidf_batches = (
        _normalize_rows(batch[:, observed_terms] * idf) for batch in batches
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(rows.T @ rows for rows in tfidf_batches)
    )
    top_components = np.flatnonzero(eigenvalues > 10.0**-_DIGITS)[-rank:]
    projection = np.zeros((_NUM_TERMS, len(top_components)))
    projection[observed_terms] = idf[:, None] * eigenvectors[:, top_components]
    vectors = np.vstack([_normalize_rows(batch @ projection) for batch in batches])
    return QualityModel(
        projection,
        vectors,
        np.array([label for _, label in sample]),
        neighbors,
        sharpness,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1: the weighted fraction of nearest neighbors with label 1.

    The score depends only on ``text``, so duplicate rows get the same score. All neighbors tied for k-th nearest are
    included. A text with no neighbor of positive cosine similarity, such as a null or empty text, gets the mean
    label, or 0.5 if there were no labels. Empty input yields an empty result.
    """
    return restore_input_columns(
        nest_input_columns(documents, score=_score(documents, model)), "score"
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least ``min_score``, unchanged."""
    return documents.where(_score(documents, model) >= min_score)


def _score(documents: DataFrame, model: QualityModel) -> Column:
    score_fn = BroadcastFunction(
        documents.sparkSession, lambda texts: pa.array(model.vote(model.embed(texts)))
    )
    return apply_in_blocks(score_fn, "double", utf8("text"))


def _compressed_term_weights(texts: pa.Array) -> pa.Array:
    return pa.array([zlib.compress(row, 1) for row in _term_weights(texts)])


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's frequency in each text.

    Each word produces two terms: its hash, and a combination of its shape, its length bucket and whether it repeats
    the previous word. Each line produces one: its length bucket and whether it duplicates an earlier line of the text.
    """
    data, offsets = blocks.flatten(texts)
    prefix_hashes = blocks.PrefixHashes(data)

    def tokenize(token_mask: np.ndarray, base_length: int) -> tuple[np.ndarray, ...]:
        starts, stops = blocks.find_true_runs(token_mask, offsets)
        length_buckets = np.minimum(
            np.frexp((stops - starts) // base_length)[1], _NUM_LENGTH_BUCKETS - 1
        )
        return (
            starts,
            arrays.parent_indices(np.diff(np.searchsorted(starts, offsets))),
            prefix_hashes.of(starts, stops),
            length_buckets,
        )

    def count_terms(
        text_indices: np.ndarray, terms: np.ndarray, num_terms: int
    ) -> np.ndarray:
        return np.bincount(
            text_indices * num_terms + terms, minlength=len(texts) * num_terms
        ).reshape(-1, num_terms)

    starts, text_indices, hashes, length_buckets = tokenize(
        ~_IS_SPACE[data], base_length=3
    )
    shapes = np.bitwise_or.reduceat(_BYTE_TO_CHAR_CLASS[data], starts).astype(np.int64)
    is_repeat = np.zeros(len(starts), bool)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    word_counts = count_terms(
        text_indices,
        (hashes >> np.uint64(64 - _WORD_BITS)).astype(np.int64),
        2**_WORD_BITS,
    )
    shape_counts = count_terms(
        text_indices,
        (shapes * _NUM_LENGTH_BUCKETS + length_buckets) * 2 + is_repeat,
        _NUM_WORD_SHAPES * _NUM_LENGTH_BUCKETS * 2,
    )

    _, text_indices, hashes, length_buckets = tokenize(
        data != ord("\n"), base_length=20
    )
    is_repeat = np.ones(len(text_indices), bool)
    is_repeat[
        np.unique(hashes + text_indices.astype(np.uint64), return_index=True)[1]
    ] = False
    line_counts = count_terms(
        text_indices, length_buckets * 2 + is_repeat, _NUM_LENGTH_BUCKETS * 2
    )
    return np.sqrt(
        np.hstack((word_counts, shape_counts, line_counts)), dtype=np.float32
    ).astype(_WEIGHT_TYPE)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(
        np.linalg.norm(rows, axis=1, keepdims=True), 10.0**-_DIGITS
    )
