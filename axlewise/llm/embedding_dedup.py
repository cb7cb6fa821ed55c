"""Near-duplicate embeddings by cross-polytope hashing.

Equal vectors become one node. In every table a node lives in one bucket and probes a few more. The candidates of a
bucket are verified by one product of two blocks, in double precision. A tile returns only a count of links per node
and a forest that connects the same nodes, so even a huge group of near copies is never listed pair by pair.

A tight group that crowds a bucket is a clique. Its links are counted by an aggregate, and its members are compared
only with the nodes outside it, so its cost grows with its size and not with the square.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.functions import arrays
from axlewise.llm import blocks
from axlewise.llm.cliques import NO_CLIQUE, Cliques
from axlewise.llm.components import star_components, with_component
from axlewise.llm.cross_polytope import (
    CrossPolytope,
    probes_home_bucket,
    normalize_rows,
)
from axlewise.llm.frames import BroadcastFunction, store, materialize_with_cleanup
from axlewise.operators.components import label_local_components
from axlewise.operators.keyed import lookup_join
from axlewise.operators.sampling import hash_sample
from axlewise.operators.tiles import compare_in_tiles

# Sign flips and Hadamard transforms act like a random rotation only in enough dimensions.
_MIN_DIMENSION = 32
_VALUES_PER_STEP = 1 << 17


@dataclass(frozen=True)
class CosineSearch:
    """Vectors are linked if their cosine is at least ``cosine``.

    The number of buckets follows the input, so that each holds about ``bucket_rows``. Tables are added until a pair
    right at the threshold is found with the chance ``recall``; closer pairs are found more surely. Fuller buckets are
    split into blocks of about ``block_rows``, and no candidate is left out. Tables are searched in passes that
    shuffle about ``pass_values`` numbers, or one table, so a large input needs disk for only one at a time.

    The centers of cliques are chosen from at most ``sample_rows`` vectors of the fuller buckets. Every vector is held
    against them, and a group that the sample misses is compared block by block like all the rest.
    """

    cosine: float = 0.9
    recall: float = 0.999
    bucket_rows: int = 512
    block_rows: int = 2048
    pass_values: int = 1 << 26
    sample_rows: int = 2048
    seed: int = 0


def near_duplicate_vectors(
    embeddings: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """For each row with a ``vec_id`` and an ``embedding``: the id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows that are linked directly, and ``component_id`` is the least id that links reach.
    Vectors that are null, empty or zero, or hold a null or non-finite value, are linked with nothing, nor are vectors
    of different lengths. Repeated rows are copies of each other. A null id names a group only if it has no other.
    Other columns are ignored, and no rows give no rows.
    """
    return materialize_with_cleanup(
        _group_vectors, embeddings.select("vec_id", "embedding"), search
    )


def _group_vectors(rows: DataFrame, search: CosineSearch) -> DataFrame:
    vector = F.col("embedding")
    nodes, found = _search(rows.where(_is_valid_vector(vector)), search)
    grouped = store(
        with_component(
            nodes.select("node", "least_id"),
            star_components(found.select("node", "root")),
        )
    )
    least_ids = grouped.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    results = (
        nodes.join(
            found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(
            lookup_join(grouped, least_ids, ["component"]).select(
                "node", "component_id"
            ),
            "node",
        )
        .select(
            "fingerprint",
            "component_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    named = rows.select(
        "vec_id",
        F.when(_is_valid_vector(vector), _fingerprint(vector)).alias("fingerprint"),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return named.join(results, "fingerprint", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _search(rows: DataFrame, search: CosineSearch) -> tuple[DataFrame, DataFrame]:
    """The distinct vectors as nodes, and the links that their cliques and all tables give them."""
    vector = F.col("embedding")
    usable = rows.withColumns(
        {"fingerprint": _fingerprint(vector), "dimension": _padded_length(vector)}
    )
    counts = usable.groupBy("dimension").count().collect()
    hashes = {
        dimension: CrossPolytope.tuned(
            dimension,
            count / search.bucket_rows,
            search.cosine,
            search.recall,
            search.seed,
        )
        for dimension, count in counts
    }

    @F.arrow_udf("array<array<long>>")
    def probed_buckets(vectors: pa.Array) -> pa.Array:
        return _apply_by_dimension(partial(_probed_buckets, hashes), vectors)

    nodes = store(
        usable.groupBy("fingerprint", "dimension")
        .agg(
            F.first(vector).alias("embedding"),
            F.min("vec_id").alias("least_id"),
            F.count("*").alias("copies"),
        )
        .withColumns(
            {"node": F.monotonically_increasing_id(), "buckets": probed_buckets(vector)}
        )
    )
    values_per_table = sum(
        dimension * count * hashes[dimension].probes for dimension, count in counts
    )
    tables = max((own.tables for own in hashes.values()), default=1)
    passes = arrays.slices_by_size(
        np.full(tables, values_per_table), search.pass_values
    )
    nodes, found = _assign_cliques(nodes, search)
    found += [store(_find_links(nodes, chosen, search)) for chosen in passes]
    return nodes, reduce(DataFrame.union, found)


def _assign_cliques(
    nodes: DataFrame, search: CosineSearch
) -> tuple[DataFrame, list[DataFrame]]:
    """The nodes with their ``clique``, and the links within cliques, if there are any, as `_compare` gives them."""
    cliques = _find_cliques(nodes, search)
    if not cliques:
        return nodes.withColumn("clique", F.lit(NO_CLIQUE)), []
    assign = BroadcastFunction(
        nodes.sparkSession,
        partial(_apply_by_dimension, partial(_clique_numbers, cliques)),
    )

    @F.arrow_udf("long")
    def clique_of(vectors: pa.Array) -> pa.Array:
        return assign(vectors)

    nodes = store(nodes.withColumn("clique", clique_of("embedding")))
    members = nodes.where(F.col("clique") != NO_CLIQUE).withColumn(
        "length", F.size("embedding")
    )
    totals = members.groupBy("length", "clique").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    # There are fewer cliques than sampled vectors.
    linked = members.join(F.broadcast(totals), ["length", "clique"])
    return nodes, [
        store(
            linked.select(
                "node", (F.col("rows") - F.col("copies")).alias("links"), "root"
            )
        )
    ]


def _find_cliques(nodes: DataFrame, search: CosineSearch) -> dict[int, Cliques]:
    """For each length of vectors, the cliques that show in a sample of the first table's crowded buckets."""
    homes = nodes.select(
        "fingerprint", "embedding", "dimension", F.col("buckets")[0][0].alias("home")
    )
    crowded = (
        homes.groupBy("dimension", "home")
        .count()
        .where(F.col("count") > search.block_rows)
    )
    if crowded.isEmpty():
        return {}
    crowd = homes.join(store(crowded), ["dimension", "home"], "left_semi")
    sample = (
        hash_sample(crowd, "fingerprint", search.sample_rows)
        .toArrow()
        .sort_by("fingerprint")
    )
    vectors = sample["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    seen = {
        size: Cliques.seen_in(
            _to_unit_vectors(vectors.filter(lengths == size)), search.cosine
        )
        for size in set(lengths)
    }
    return {size: cliques for size, cliques in seen.items() if len(cliques.centers)}


def _is_valid_vector(vector: Column) -> Column:
    # NaN ranks above infinity.
    largest = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (
        (F.size(F.array_compact(vector)) == F.size(vector))
        & (largest > 0)
        & (largest < float("inf"))
    )


def _fingerprint(vector: Column) -> Column:
    """128 bits that stand for a vector, so that results find their rows without the vectors being shuffled again."""
    return F.concat(
        *[F.lpad(F.hex(F.xxhash64(F.lit(seed), vector)), 16, "0") for seed in (1, 2)]
    )


def _padded_length(vector: Column) -> Column:
    return F.pow(
        2, F.length(F.bin(F.greatest(F.size(vector), F.lit(_MIN_DIMENSION)) - 1))
    ).cast("int")


def _find_links(nodes: DataFrame, tables: slice, search: CosineSearch) -> DataFrame:
    """Per tile, each linked ``node`` with the rows that it ``links`` to there, and the ``root`` of its tree."""
    is_home = F.col("probe") == 0
    in_clique = F.col("clique") != NO_CLIQUE
    members = (
        nodes.select("*", F.posexplode("buckets").alias("table", "probed"))
        .where(F.col("table").between(tables.start, tables.stop - 1))
        .select("*", F.posexplode("probed").alias("probe", "cell"))
        .select(
            "node",
            "copies",
            "embedding",
            "table",
            F.slice("buckets", 1, F.col("table") + 1).alias("buckets"),
            F.xxhash64(F.size("embedding"), "table", "cell").alias("bucket"),
            is_home.alias("is_home"),
            in_clique.alias("in_clique"),
            (~in_clique).alias("is_left"),
            (is_home | in_clique).alias("is_right"),
        )
    )
    verify = partial(_verify_tile, search.cosine)
    return compare_in_tiles(
        members, F.lit(1), search.block_rows, verify, "node long, links long, root long"
    )


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return normalize_rows(_to_matrix(vectors).astype(np.float64))


def _apply_by_dimension(
    compute: Callable[[np.ndarray], pa.Array], vectors: pa.Array
) -> pa.Array:
    """What ``compute`` gives for each of ``vectors``. It is called on small matrices of unit vectors."""
    lengths = vectors.value_lengths().to_numpy()
    parts = []
    for length in np.unique(lengths):
        alike = np.flatnonzero(lengths == length)
        for step in arrays.slices_by_size(lengths[alike], _VALUES_PER_STEP):
            parts.append(compute(_to_unit_vectors(vectors.take(alike[step]))))
    return pa.concat_arrays(parts).take(np.argsort(np.argsort(lengths, kind="stable")))


def _probed_buckets(hashes: dict[int, CrossPolytope], units: np.ndarray) -> pa.Array:
    buckets = hashes[
        min(dimension for dimension in hashes if dimension >= units.shape[1])
    ].buckets(units)
    count, tables, probes = buckets.shape
    per_table = blocks.to_list_array(
        buckets.ravel(), np.arange(count * tables + 1) * probes
    )
    return blocks.to_list_array(per_table, np.arange(count + 1) * tables)


def _clique_numbers(cliques: dict[int, Cliques], units: np.ndarray) -> pa.Array:
    count, length = units.shape
    return pa.array(
        cliques[length].of(units) if length in cliques else np.full(count, NO_CLIQUE)
    )


def _iter_comparison_blocks(
    tile: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The blocks to multiply: loose nodes with all that live in the bucket, and cliques with its loose residents."""
    is_left, is_right, is_home, in_clique = (
        tile[flag].to_numpy(zero_copy_only=False)
        for flag in ("is_left", "is_right", "is_home", "in_clique")
    )
    for sides in ((is_left, is_right & is_home), (in_clique, is_left & is_home)):
        probing, at_home = map(np.flatnonzero, sides)
        for step in arrays.slices_by_size(
            np.full(len(probing), len(at_home)), _VALUES_PER_STEP
        ):
            yield probing[step], at_home


def _verify_tile(threshold: float, tile: pa.RecordBatch) -> dict:
    vectors = _to_matrix(tile["embedding"]).astype(np.float64)
    # Scaling by a power of two rounds nothing, and keeps the squares within range.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    table = tile["table"][0].as_py()
    per_table = _to_matrix(tile["buckets"].flatten())
    buckets = per_table.reshape(len(tile), -1, per_table.shape[1])

    links = np.zeros(len(tile), np.int64)
    rows = np.arange(len(tile))
    roots = rows
    for probing, at_home in _iter_comparison_blocks(tile):
        cosines = (
            vectors[probing]
            @ vectors[at_home].T
            / np.outer(norms[probing], norms[at_home])
        )
        lefts, rights = np.nonzero(cosines >= threshold)
        ones, others = probing[lefts], at_home[rights]
        # A pair counts in the first table in which it meets, and in one direction if each probes the other.
        counts = (nodes[ones] < nodes[others]) | ~probes_home_bucket(
            buckets[others, table], buckets[ones, table]
        )
        for earlier in range(table):
            ones, others = ones[counts], others[counts]
            one = buckets[ones, earlier]
            other = buckets[others, earlier]
            counts = ~(probes_home_bucket(one, other) | probes_home_bucket(other, one))
        ones, others = ones[counts], others[counts]
        np.add.at(links, ones, copies[others])
        np.add.at(links, others, copies[ones])
        roots = label_local_components(
            len(tile), np.append(ones, rows), np.append(others, roots)
        )
    return {
        "node": nodes[links > 0],
        "links": links[links > 0],
        "root": nodes[roots[links > 0]],
    }
