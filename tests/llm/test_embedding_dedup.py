"""Tests for embedding deduplication with cross-polytope LSH, checked against an all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from axlewise.llm import embedding_dedup, jobs
from axlewise.llm.cliques import NO_CLIQUE, Cliques
from axlewise.llm.cross_polytope import (
    CrossPolytope,
    hadamard,
    probes_home_bucket,
    normalize_rows,
)
from axlewise.llm.embedding_dedup import CosineSearch, near_duplicate_vectors
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    connected_component_labels,
    read_sample_table,
)


def create_embeddings_df(spark, vectors, ids=None, kind=pa.float64()):
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(kind)),
    }
    return spark.createDataFrame(
        pa.table(
            columns
            | dict.fromkeys(("node", "copies", *COLLIDING_COLUMNS), columns["vec_id"])
        )
    )


def random_vectors_at_cosine(rng, vectors, cosine):
    """For each input unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * np.sum(vectors * noise, axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    unit_vectors = normalize_rows(np.array(vectors, float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = connected_component_labels(
        len(unit_vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    np.testing.assert_allclose(hadamard(np.eye(16)), np.array(signs) / 4)


@pytest.mark.parametrize(
    ("length", "dimension", "buckets"),
    [(64, 64, 1), (64, 64, 10**6), (3, 32, 500), (200, 256, 10**4)],
)
def test_tuning_reaches_target_recall_across_bucket_counts(length, dimension, buckets):
    rng = np.random.default_rng(5)
    lsh = CrossPolytope.tuned(dimension, buckets, 0.9, 0.99, seed=1)
    vectors = normalize_rows(rng.standard_normal((3000, length)))
    left_buckets = lsh.buckets(vectors)
    right_buckets = lsh.buckets(random_vectors_at_cosine(rng, vectors, 0.9))
    assert (
        probes_home_bucket(left_buckets, right_buckets)
        | probes_home_bucket(right_buckets, left_buckets)
    ).any(axis=1).mean() >= 0.98
    assert (
        left_buckets.max() < 2**lsh.bits
        and (np.diff(np.sort(left_buckets), axis=2) > 0).all()
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"block_rows": 40, "pass_values": 500_000}],
    ids=["at-once", "in-pieces"],
)
def test_neighbor_counts_and_components_match_brute_force(spark, limits):
    rng = np.random.default_rng(6)
    base_vectors = normalize_rows(rng.standard_normal((400, 48)))
    chain = [base_vectors[:1]]
    for _ in range(6):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.92))
    cluster = random_vectors_at_cosine(
        rng, np.repeat(base_vectors[1:2], 300, axis=0), 0.95
    )
    above_threshold = random_vectors_at_cosine(rng, base_vectors[2:60], 0.900001)
    below_threshold = random_vectors_at_cosine(rng, base_vectors[60:120], 0.899999)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                *chain,
                cluster,
                cluster[:5],
                above_threshold * 1e6,
                below_threshold,
                base_vectors[[7] * 30],
            ]
        )
    )
    result_df = near_duplicate_vectors(
        create_embeddings_df(spark, vectors), CosineSearch(recall=0.999999, **limits)
    )
    assert collect_sorted_tuples(result_df) == brute_force_dedup(vectors)


@pytest.mark.parametrize("cosine", [0.99, 0.9, 0.5, -0.2])
def test_similarity_meets_threshold_within_but_not_between_cliques(cosine):
    vectors = normalize_rows(np.random.default_rng(8).standard_normal((3000, 3)))
    clique_ids = Cliques.seen_in(vectors[:1000], cosine).of(vectors)
    members = vectors[clique_ids != NO_CLIQUE]
    clique_ids = clique_ids[clique_ids != NO_CLIQUE]
    assert len(members) > 100
    assert np.array_equal(
        members @ members.T >= cosine, clique_ids[:, None] == clique_ids
    )


def test_dense_clusters_and_border_points_match_brute_force(spark):
    rng = np.random.default_rng(9)
    base_vectors = normalize_rows(rng.standard_normal((200, 48)))
    centers = [
        base_vectors[:1],
        base_vectors[1:2],
        random_vectors_at_cosine(rng, base_vectors[:1], 0.91),
    ]
    counts_by_cosine = {0.999: 150, 0.98: 40, 0.97: 40, 0.91: 40}
    groups = [
        random_vectors_at_cosine(rng, np.repeat(center, count, axis=0), cosine)
        for center in centers
        for cosine, count in counts_by_cosine.items()
    ]
    vectors = rng.permutation(
        np.vstack([base_vectors, *groups, groups[0][:9], groups[2][:9]])
    )
    lower_dim_vectors = [[1.0] * 47, [2.0] * 47]
    search = CosineSearch(recall=0.999999, block_rows=40, sample_rows=200)
    actual = collect_sorted_tuples(
        near_duplicate_vectors(
            create_embeddings_df(spark, [*vectors.tolist(), *lower_dim_vectors]), search
        )
    )
    lower_dim_id = len(vectors)
    assert actual == [
        *brute_force_dedup(vectors),
        (lower_dim_id, 1, lower_dim_id, True),
        (lower_dim_id + 1, 1, lower_dim_id, False),
    ]


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    original_verify_tile = embedding_dedup._verify_tile

    def verify_tile_spy(threshold, tile):
        comparison_count.add(tile["is_left"].true_count * tile["is_right"].true_count)
        return original_verify_tile(threshold, tile)

    monkeypatch.setattr(embedding_dedup, "_verify_tile", verify_tile_spy)
    rng = np.random.default_rng(10)
    base_vectors = normalize_rows(rng.standard_normal((300, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            random_vectors_at_cosine(
                rng, np.repeat(base_vectors[:1], 10_000, axis=0), 0.995
            ),
        ]
    )
    actual = collect_sorted_tuples(
        near_duplicate_vectors(create_embeddings_df(spark, vectors))
    )
    assert actual == [
        (
            (vec_id, 0, vec_id, True)
            if 0 < vec_id < 300
            else (vec_id, 10_000, 0, vec_id == 0)
        )
        for vec_id in range(10_300)
    ]
    assert 0 < comparison_count.value < 200 * len(vectors)


def test_default_search_has_high_recall_at_threshold(spark):
    rng = np.random.default_rng(7)
    base_vectors = normalize_rows(rng.standard_normal((3000, 64)))
    actual = collect_sorted_tuples(
        near_duplicate_vectors(
            create_embeddings_df(
                spark,
                np.vstack(
                    [base_vectors, random_vectors_at_cosine(rng, base_vectors, 0.9001)]
                ),
            )
        )
    )
    assert all(
        component in (vec_id, vec_id - 3000) for vec_id, _, component, _ in actual
    )
    assert sum(neighbor_count for _, neighbor_count, *_ in actual) >= 0.995 * 6000


def test_invalid_vectors_have_no_neighbors_and_null_or_duplicate_ids_are_preserved(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [-float("inf"), 1.0],
    ] * 2
    valid_vectors = {
        20: [1e300, 0.0],
        21: [1e-300, 0.0],
        22: [1.0, 0.0, 0.0],
        23: [-1.0, 0.0],
        None: [2.0, 0.1],
    }
    vectors = [*invalid_vectors, *valid_vectors.values(), valid_vectors[23]]
    ids = [*range(14), *valid_vectors, 23]
    assert collect_sorted_tuples(
        near_duplicate_vectors(create_embeddings_df(spark, vectors, ids))
    ) == [
        *[(vec_id, 0, vec_id, True) for vec_id in range(14)],
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
        *[(23, 1, 23, True)] * 2,
        (None, 2, 20, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(
            create_embeddings_df(spark, [], kind=pa.float32())
        ).count()
        == 0
    )


def test_sample_matches_brute_force(spark, data_dir):
    vectors = [row["embedding"] for row in read_sample_table(data_dir, "embeddings")]
    assert collect_sorted_tuples(
        jobs.deduplicate_embeddings(spark, data_dir)
    ) == brute_force_dedup(vectors)
