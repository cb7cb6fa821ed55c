"""Near-duplicate detection for documents using MinHash locality-sensitive hashing (LSH).

Identical texts are collapsed into one node. A node's signature holds the minima of many universal hash functions over
its word shingles, and nodes whose signatures match on an entire band share a bucket. A candidate pair from a bucket is
linked if its signatures are similar enough and the exact Jaccard similarity of its shingle sets confirms the match.

A bucket's pairs are never materialized. Each node is first compared with a single hub, which connects a cluster of
near-duplicates of any size in linear time. Buckets that still span multiple components are then compared in tiles,
skipping pairs that are already connected. Buckets with the same hub share tiles, so a text is not shuffled once per
band. The resulting components are the same as those from an all-pairs comparison within every bucket.
"""

import zlib
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import islice
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.llm import blocks
from axlewise.llm.components import star_components, with_component
from axlewise.llm.frames import (
    nest_input_columns,
    apply_in_blocks,
    restore_input_columns,
    store,
    materialize_with_cleanup,
    utf8,
)
from axlewise.operators.keyed import lookup_join
from axlewise.operators.tiles import compare_in_tiles

_SHINGLES_PER_STEP = 512
# A tile's runtime is quadratic in its row count, even if the texts are short.
_MAX_BLOCK_ROWS = 256
# How many standard deviations the signature match count may fall below the expected count at the threshold.
_SIGNATURE_TOLERANCE = 5.5


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Texts are linked if their shingle sets have a Jaccard similarity of at least ``percent``%.

    Each shingle has ``shingle_words`` words, and a shorter text forms a single shingle. Words are split on ASCII
    whitespace and only A-Z are lowercased. With the default bands, the false negative rate is 6 in 100,000 at 80%
    similarity and 3 in 10,000,000 at 85%. A task compares two blocks of up to about ``block_bytes`` of text at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 6
    seed: int = 0
    block_bytes: int = 2 << 20

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct word shingles of ``text``."""
        words = text.lower().split()
        shifted = [
            islice(words, start, None)
            for start in range(min(self.shingle_words, len(words)))
        ]
        return set(map(b" ".join, zip(*shifted)))

    def signature(self, shingles: set[bytes]) -> bytes:
        """Compute the signature: the low 16 bits of the minimum of each 32-bit multiply-add hash over ``shingles``."""
        multipliers, offsets = self._coefficients
        keys = np.fromiter(map(zlib.crc32, shingles), np.uint32, len(shingles))
        min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _SHINGLES_PER_STEP):
            hashes = keys[start : start + _SHINGLES_PER_STEP, None] * multipliers
            hashes += offsets
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return min_hashes.astype("<u2").tobytes()

    def may_be_similar(self, matches: np.ndarray) -> np.ndarray:
        """Return whether each signature pair matches in enough positions, given one row of ``matches`` per pair."""
        threshold = self.percent / 100
        size = matches.shape[1]
        return matches.sum(axis=1) >= size * threshold - _SIGNATURE_TOLERANCE * sqrt(
            size * threshold * (1 - threshold)
        )

    def is_similar(self, total_size: int, diff_size: int) -> bool:
        """Check the Jaccard threshold, given the sum of two sets' sizes and the size of their symmetric difference."""
        return 100 * (total_size - diff_size) >= self.percent * (total_size + diff_size)

    @cached_property
    def _coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        shape = (2, self.bands * self.band_rows)
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            0, 2**32, shape, np.uint32
        )
        return multipliers | 1, offsets


def near_duplicate_groups(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the row's connected component. Null texts and texts with no words are never
    linked. Links are based on text rather than id: repeated rows get the same result, and rows that only share an id
    are unrelated. A null id is used as the component id only if the component has no other id. Other columns are
    ignored. Empty input gives empty output.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id"))
    return materialize_with_cleanup(_with_representatives, documents, method).select(
        "doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Keep exactly one unmodified row, with the minimum id, from each `near_duplicate_groups` component.

    Ties on id are broken by text digest. Among rows with the same id and text, an arbitrary one is kept.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (
        F.col("digest") == F.col("keeper.digest")
    )
    groups = materialize_with_cleanup(_with_representatives, documents, method)
    representatives = groups.where(is_kept).select(
        F.struct("doc_id", "digest").alias("identity")
    )
    rows = nest_input_columns(
        documents, identity=F.struct("doc_id", _digest().alias("digest"))
    )
    return restore_input_columns(
        rows.dropDuplicates(["identity"]).join(
            representatives.distinct(), "identity", "left_semi"
        )
    )


def _digest() -> Column:
    return F.unhex(F.sha2(utf8("text"), 256))


def _with_representatives(documents: DataFrame, method: MinHash) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``n_shingles`` and its representative's id and digest (``keeper``)."""
    sketch = apply_in_blocks(
        partial(_compute_signatures, method),
        "n_shingles long, signature binary",
        utf8("text"),
    )
    sketches = documents.select(
        "doc_id", _digest().alias("digest"), sketch.alias("sketch")
    )
    rows = store(sketches.select("doc_id", "digest", "sketch.*"))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    nodes = store(
        rows.where(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("rank"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    texts = documents.select(_digest().alias("digest"), utf8("text").alias("text"))
    components = store(
        with_component(nodes.drop("signature"), _find_components(nodes, texts, method))
    )
    representatives = lookup_join(
        components,
        components.groupBy("component").agg(F.min("rank").alias("keeper")),
        ["component"],
    )
    return rows.join(
        representatives.select("digest", "keeper"), "digest", "left"
    ).select(
        "doc_id", "digest", "n_shingles", F.coalesce("keeper", sort_key).alias("keeper")
    )


def _find_components(nodes: DataFrame, texts: DataFrame, method: MinHash) -> DataFrame:
    """Compute the connected components of all verified links using `star_components`."""
    members = _shared_buckets(nodes, method)
    hub_scores = store(members.groupBy("node").agg(F.sum("size").alias("reach")))
    candidates = nodes.join(hub_scores, "node", "left_semi").select(
        "digest", "node", "signature"
    )
    contents = store(
        texts.dropDuplicates(["digest"])
        .join(candidates, "digest")
        .select(
            "node",
            "signature",
            "text",
            (F.length("text") + F.length("signature")).alias("bytes"),
        )
    )
    # A bucket's hub is the member with the largest total bucket size, since the others are likely copies of it.
    hubs = (
        members.join(hub_scores, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", "node")).alias("hub"))
    )
    members = store(lookup_join(members, hubs, ["bucket"]))
    hub_components = star_components(_links_to_hubs(members, contents, method))
    remaining_links = store(
        _links_between_components(
            store(with_component(members, hub_components)), contents, method
        )
    )
    return (
        hub_components
        if remaining_links.isEmpty()
        else star_components(hub_components.union(remaining_links))
    )


def _shared_buckets(nodes: DataFrame, method: MinHash) -> DataFrame:
    """Return ``bucket``, ``band``, ``node`` and bucket ``size`` for each member of a bucket with multiple nodes."""
    band_bytes = 2 * method.band_rows
    banded = nodes.select(
        "node",
        "signature",
        F.explode(F.sequence(F.lit(0), F.lit(method.bands - 1))).alias("band"),
    )
    bucket = F.xxhash64(
        "band",
        F.substring("signature", F.col("band") * band_bytes + 1, F.lit(band_bytes)),
    )
    members = banded.select(bucket.alias("bucket"), "band", "node")
    shared_buckets = store(
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    return store(members.join(shared_buckets, "bucket"))


def _links_to_hubs(
    members: DataFrame, contents: DataFrame, method: MinHash
) -> DataFrame:
    """Compare each node with the highest-scoring hub among its buckets."""
    pairs = (
        members.groupBy("node")
        .agg(F.max("hub")["node"].alias("hub"))
        .where(F.col("node") != F.col("hub"))
        .join(
            contents.select("node", "text", "signature").toDF(
                "hub", "hub_text", "hub_signature"
            ),
            "hub",
        )
        .join(contents, "node")
    )
    columns = map(F.col, ("text", "signature", "hub_text", "hub_signature"))
    return pairs.select(
        "node",
        F.when(
            apply_in_blocks(partial(_verify_pairs, method), "boolean", *columns),
            F.col("hub"),
        ),
    )


def _links_between_components(
    members: DataFrame, contents: DataFrame, method: MinHash
) -> DataFrame:
    """Within each bucket, compare the nodes outside the largest component with all nodes in the bucket."""
    mixed_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.count("*").alias("components"),
        )
        .where(F.col("components") > 1)
    )
    candidates = (
        lookup_join(members, mixed_buckets, ["bucket"])
        .groupBy(F.col("hub.node").alias("bucket"), "node", "component")
        .agg(
            F.collect_list("band").alias("bands"),
            F.bool_or(F.col("component") != F.col("largest")).alias("is_left"),
        )
    )
    tile_input = (
        store(candidates).join(contents, "node").withColumn("is_right", F.lit(True))
    )
    verify = partial(_verify_tile, method)
    weight = F.greatest("bytes", F.lit(method.block_bytes // _MAX_BLOCK_ROWS))
    return compare_in_tiles(
        tile_input, weight, method.block_bytes, verify, "node long, component long"
    )


def _compute_signatures(method: MinHash, texts: pa.Array) -> pa.Array:
    sizes, signatures = zip(
        *[
            (len(shingles), method.signature(shingles))
            for shingles in map(method.shingles, texts.to_pylist())
        ]
    )
    return blocks.to_struct_array(
        n_shingles=pa.array(sizes), signature=pa.array(signatures)
    )


def _signature_matrix(signatures: pa.Array) -> np.ndarray:
    return blocks.flatten(signatures)[0].view("<u2").reshape(len(signatures), -1)


def _verify_pairs(
    method: MinHash,
    texts: pa.Array,
    signatures: pa.Array,
    other_texts: pa.Array,
    other_signatures: pa.Array,
) -> pa.Array:
    is_linked = method.may_be_similar(
        _signature_matrix(signatures) == _signature_matrix(other_signatures)
    )
    for pair_idx in np.flatnonzero(is_linked):
        left = method.shingles(texts[pair_idx].as_py())
        right = method.shingles(other_texts[pair_idx].as_py())
        is_linked[pair_idx] = method.is_similar(
            len(left) + len(right), len(left ^ right)
        )
    return pa.array(is_linked)


def _verify_tile(method: MinHash, tile: pa.RecordBatch) -> dict:
    """Verify the tile's candidate pairs and return edges that merge the linked components."""
    signatures = _signature_matrix(tile["signature"])
    bands = tile["bands"].to_pylist()
    old_labels = tile["component"].to_numpy()
    nodes = tile["node"].to_numpy()
    is_left = tile["is_left"].to_numpy(zero_copy_only=False)

    @cache
    def get_base_shingles() -> set[bytes]:
        return method.shingles(tile["text"][0].as_py())

    # A ^ B == (A ^ base) ^ (B ^ base), so cache the diffs against the base set, which are small for near-duplicates.
    @cache
    def get_size_and_diff(row: int) -> tuple[int, set[bytes]]:
        shingles = method.shingles(tile["text"][row].as_py())
        return len(shingles), shingles ^ get_base_shingles()

    def is_linked(*rows: int) -> bool:
        (size, diff), (other_size, other_diff) = map(get_size_and_diff, rows)
        return method.is_similar(
            size + other_size, len(diff) + len(other_diff) - 2 * len(diff & other_diff)
        )

    labels = old_labels.copy()
    is_right = tile["is_right"].to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(is_left).tolist():
        is_reverse_pair = is_left & is_right[row] & (nodes < nodes[row])
        candidates = np.flatnonzero(
            is_right & ~is_reverse_pair & (labels != labels[row])
        )
        matches = signatures[candidates] == signatures[row]
        # A pair that shares multiple buckets is only compared in the first one.
        band_matches = matches.reshape(-1, method.bands, method.band_rows).all(axis=2)
        is_first_collision = (band_matches & (band_matches.cumsum(axis=1) == 1))[
            :, bands[row]
        ].any(axis=1)
        for other in candidates[
            is_first_collision & method.may_be_similar(matches)
        ].tolist():
            if labels[other] != labels[row] and is_linked(row, other):
                labels[labels == max(labels[row], labels[other])] = min(
                    labels[row], labels[other]
                )
    return {
        "node": old_labels[old_labels != labels],
        "component": labels[old_labels != labels],
    }
