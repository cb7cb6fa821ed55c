"""Compute connected components and group vehicles linked by shared drivers.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): every node merges into the neighbor with the lowest hash. Each iteration removes a constant fraction
of the nodes in expectation, so the number of iterations is logarithmic regardless of the graph's diameter.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.operators.keyed import lookup_join
from axlewise.sources.files import materialize

MAX_TASK_EDGES = 200_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each ``node`` in the undirected ``(source, target)`` edges with its ``component``, a member node's id.

    The graph is contracted until at most ``max_task_edges`` edges remain, then labelled in a single task.
    """
    merges, edges = [], materialize(edges)
    while True:
        merges.append(materialize(_merge_targets(edges, seed=len(merges))))
        edges = materialize(_contract(edges, merges[-1]))
        if edges.count() <= max_task_edges:
            break

    labels = edges.coalesce(1).mapInArrow(
        _label_contracted_graph, merges[0].toDF("node", "component").schema
    )
    for merge in reversed(merges):
        labelled = lookup_join(
            merge, labels.withColumnRenamed("node", "into"), ["into"], "left"
        )
        labels = labelled.select(
            "node", F.coalesce("component", "into").alias("component")
        )
        if merge is not merges[0]:
            labels = materialize(labels)
    return labels


def with_component_totals(
    nodes: DataFrame,
    edges: DataFrame,
    *aggregates: Column,
    max_task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Add per-component ``aggregates`` to every row of ``nodes``. An isolated node forms its own component."""
    labelled = nodes.join(connected_components(edges, max_task_edges), "node", "left")
    members = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    return lookup_join(
        members, members.groupBy("component").agg(*aggregates), ["component"]
    ).drop("node", "component")


def driver_vehicle_groups(
    readings: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Group vehicles linked transitively by shared drivers, using the lowest vehicle id as the ``group_id``."""
    license_number = F.nullif("driving_license_number", F.lit(""))
    # Prefix node ids to avoid collisions between vehicle ids and license numbers.
    links = materialize(
        readings.where(F.col("vehicle_id") != "")
        .select("vehicle_id", F.concat(F.lit("d"), license_number).alias("target"))
        .distinct()
        .withColumn("source", F.concat(F.lit("v"), "vehicle_id"))
    )
    edges = links.select("source", "target").dropna()
    vehicles = links.select(F.col("source").alias("node"), "vehicle_id")
    nodes = vehicles.unionByName(
        edges.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    groups = with_component_totals(
        nodes.distinct(),
        edges,
        F.min("vehicle_id").alias("group_id"),
        F.count("vehicle_id").alias("group_vehicles"),
        F.count_if(F.col("vehicle_id").isNull()).alias("group_drivers"),
        max_task_edges=max_task_edges,
    )
    return groups.where(F.col("vehicle_id").isNotNull())


def label_local_components(
    num_nodes: int, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Label an in-memory graph by linking each root to its lowest neighboring root and applying path compression."""
    root = np.arange(num_nodes)
    while (root[source] != root[target]).any():
        np.minimum.at(
            root,
            np.maximum(root[source], root[target]),
            np.minimum(root[source], root[target]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its merge target (``into``): the node with the lowest hash among itself and its neighbors."""

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_endpoint = F.when(
        hash_node("source") <= hash_node("target"), F.col("source")
    ).otherwise(F.col("target"))
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"), min_endpoint.alias("into")
    )
    return candidates.groupBy("node").agg(
        F.min_by("into", hash_node("into")).alias("into")
    )


def _contract(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each endpoint with its merge target, then drop self-loops and duplicate edges."""
    for endpoint in ("source", "target"):
        edges = (
            lookup_join(edges, merges.withColumnRenamed("node", endpoint), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("into", endpoint)
        )
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return edges.where(F.col("source") != F.col("target")).select(*endpoints).distinct()


def _label_contracted_graph(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["source"].chunks + edges["target"].chunks
    ).dictionary_encode()
    root = label_local_components(
        len(endpoints.dictionary), *np.split(endpoints.indices.to_numpy(), 2)
    )
    yield pa.record_batch(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
    )
