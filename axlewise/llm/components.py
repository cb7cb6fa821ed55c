"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Edges point from the larger ``node`` to
the smaller ``parent``. Each step uses a per-node minimum and a join instead of collecting adjacency lists, so it
tolerates arbitrarily skewed node degrees.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewise.llm.frames import store
from axlewise.operators.keyed import lookup_join


def star_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node reachable via the two-column ``edges``.

    Component roots are omitted. Edge direction, duplicates, self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = edges.toDF("one", "other").where(F.col("one") != F.col("other"))
    oriented = valid_edges.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("parent"),
    )
    edges = store(oriented.distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges.withColumnRenamed("parent", "component")


def with_component(
    df: DataFrame, components: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Add ``component`` by joining the `star_components` result on ``node_col``, defaulting to the node itself."""
    component_lookup = components.toDF(node_col, "least")
    return (
        df.join(component_lookup, node_col, "left")
        .withColumn("component", F.coalesce("least", node_col))
        .drop("least")
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = lookup_join(
        edges,
        _min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its smallest neighbor."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(edges, _min_parents(edges), ["node"])
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a parent has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("edges"), F.max("is_child").alias("is_child")
    )
    return degrees.where((F.col("is_child") == 1) & (F.col("edges") > 1)).count() == 0
