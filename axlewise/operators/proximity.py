"""Exact fixed-radius neighbor counts between events of different vehicles, without materializing event pairs.

Events with the same vehicle and position are aggregated into a *site*. Space is partitioned into cubes, and each
site is replicated to every cube within the search radius. Dense cubes are subdivided, down to a side of one radius.
Only if a cube is still too dense, meaning most of its sites are neighbors, is it hash-partitioned into *blocks* of
bounded size. Each task compares a pair of blocks and returns partial aggregates per site.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from axlewise.functions.geo import (
    EARTH_RADIUS_KM,
    coordinates,
    to_ecef,
    has_valid_position,
)
from axlewise.functions.numbers import hash_bucket
from axlewise.operators.faults import fault_onsets
from axlewise.operators.keyed import lookup_join
from axlewise.session import shuffle_partitions
from axlewise.sources.files import materialize

SITES_PER_BLOCK = 25_000
_EARTH_DIAMETER_M = 2000 * EARTH_RADIUS_KM
_AXES = ("x", "y", "z")
_SITE_COLUMNS = ("vehicle_id", *_AXES)
_CUBE_SIDE_IN_RADII = 8
_MATRIX_CELLS = 2**16
_NEIGHBOR_TOTALS_SCHEMA = "vehicle_id string, x double, y double, z double, group string, events long, vehicles long, chord double"


def nearby_fault_onsets(readings: DataFrame, radius_m: float = 500) -> DataFrame:
    """Return the fault onsets within ``radius_m`` of another vehicle's onset, regardless of time."""
    onsets = fault_onsets(readings).where(has_valid_position())
    return count_neighbors(onsets.select("id", "vehicle_id", *coordinates()), radius_m)


def count_neighbors(
    events: DataFrame, radius_m: float, block_sites: int = SITES_PER_BLOCK
) -> DataFrame:
    """Return the neighbor count, vehicle count and nearest distance for each event near other vehicles' events."""
    reach = _EARTH_DIAMETER_M * math.sin(radius_m / _EARTH_DIAMETER_M)
    ecef_events = events.withColumns(to_ecef(F.col("latitude"), F.col("longitude")))
    ecef_events = materialize(ecef_events.select("id", *_SITE_COLUMNS))
    sites = ecef_events.groupBy(*_SITE_COLUMNS).agg(F.count("*").alias("events"))
    partitioned = _partition_sites(sites, reach, block_sites)
    block_pairs = _candidate_block_pairs(partitioned)
    num_partitions = shuffle_partitions(events.sparkSession)

    def group_by_pair(df: DataFrame, block_column: str) -> GroupedData:
        joined = df.join(
            block_pairs.withColumn("block", F.col(block_column)), ["cube", "block"]
        )
        pair_key = F.to_json(F.array("cube", "asking", "answering")).alias("meeting")
        # Both sides of the cogroup share a lineage, so re-alias the columns to avoid ambiguous references.
        fields = [
            F.col(name).alias(name) for name in (*_SITE_COLUMNS, "events", "group")
        ]
        # The comparison is CPU-heavy for its input size, so fix the partition count to prevent AQE coalescing.
        return (
            joined.select(pair_key, *fields)
            .repartition(num_partitions, "meeting")
            .groupBy("meeting")
        )

    cogrouped = group_by_pair(partitioned.where("is_home"), "asking").cogroup(
        group_by_pair(partitioned, "answering")
    )
    totals = (
        cogrouped.applyInArrow(
            lambda queries, candidates: _compare_blocks(queries, candidates, reach),
            _NEIGHBOR_TOTALS_SCHEMA,
        )
        .groupBy(*_SITE_COLUMNS, "group")
        .agg(
            F.sum("events").alias("events"),
            F.max("vehicles").alias("vehicles"),
            F.min("chord").alias("chord"),
        )
        .groupBy(*_SITE_COLUMNS)
        .agg(
            F.sum("events").alias("neighbors"),
            F.sum("vehicles").alias("other_vehicles"),
            (_EARTH_DIAMETER_M * F.asin(F.min("chord") / _EARTH_DIAMETER_M)).alias(
                "nearest_m"
            ),
        )
    )
    return lookup_join(ecef_events, totals, _SITE_COLUMNS).drop(*_AXES)


def _partition_sites(sites: DataFrame, reach: float, block_sites: int) -> DataFrame:
    """Replicate and materialize the sites, assigning each replica a ``cube``, ``group`` and ``block``."""
    replicas = materialize(
        _replicate_to_cubes(sites.withColumn("cube", F.lit("")), reach, F.lit(1))
    )
    # Sites lie on a surface, so n divisions per edge leave about 1 / n**2 of them in each cube, plus a margin.
    split_depth = F.ceil(F.log2(F.count("*") / block_sites) / 2) + 1
    divisions = F.least(F.pow(2, split_depth), F.lit(_CUBE_SIDE_IN_RADII)).cast("int")
    dense_cubes = (
        replicas.groupBy("cube")
        .agg(F.when(F.count("*") > block_sites, divisions).alias("parts"))
        .dropna()
    )
    if dense_cubes.isEmpty():
        return replicas.withColumns({"group": F.lit(""), "block": F.lit("")})
    subdivided = _replicate_to_cubes(
        lookup_join(replicas, dense_cubes, ["cube"], "left"),
        reach,
        F.coalesce("parts", F.lit(1)),
    )
    return materialize(_assign_blocks(subdivided.drop("parts"), block_sites))


def _replicate_to_cubes(sites: DataFrame, reach: float, divisions: Column) -> DataFrame:
    """Emit each site once for its containing cube (flagged ``is_home``) and once per other cube within ``reach``.

    Top-level cubes are split into ``divisions`` per edge. A site already assigned to a cube stays within that cube.
    """

    def to_index(position: Column) -> Column:
        return F.floor(position / (reach * _CUBE_SIDE_IN_RADII) * divisions)

    index_columns = [f"cube_{axis}" for axis in _AXES]
    for axis, name in zip(_AXES, index_columns):
        sites = sites.withColumn(
            name,
            F.explode(
                F.sequence(to_index(F.col(axis) - reach), to_index(F.col(axis) + reach))
            ),
        )
    parent_cube = F.concat_ws(
        "/", F.lit(""), *[F.floor(F.col(name) / divisions) for name in index_columns]
    )
    is_home = F.array(*index_columns) == F.array(
        *[to_index(F.col(axis)) for axis in _AXES]
    )
    return (
        sites.where(F.col("cube").isin(F.lit(""), parent_cube))
        .withColumns(
            {"cube": F.concat_ws("/", "cube", *index_columns), "is_home": is_home}
        )
        .drop(*index_columns)
    )


def _assign_blocks(sites: DataFrame, block_sites: int) -> DataFrame:
    """Add the ``group`` and ``block`` columns.

    A group is either one block holding all sites of several vehicles, or one vehicle split across several blocks.
    In both cases, a site's distinct vehicle count for a group is the maximum over that group's blocks.
    """

    def find_oversized(keys: list[str], name: str) -> DataFrame:
        num_blocks = F.ceil(F.count("*") / block_sites).alias(name)
        return sites.groupBy(*keys).agg(num_blocks).where(F.col(name) > 1)

    dense_cubes = materialize(find_oversized(["cube"], "cube_blocks"))
    if dense_cubes.isEmpty():
        return sites.withColumns({"group": F.lit(""), "block": F.lit("")})
    sized = lookup_join(sites, dense_cubes, ["cube"], "left")
    sized = lookup_join(
        sized,
        find_oversized(["cube", "vehicle_id"], "vehicle_blocks"),
        ["cube", "vehicle_id"],
        "left",
    )
    shared_group = F.concat_ws(
        "/", F.lit("shared"), hash_bucket(F.col("cube_blocks"), "vehicle_id")
    )
    group = F.when(F.col("vehicle_blocks").isNull(), shared_group).otherwise(
        F.concat(F.lit("own/"), "vehicle_id")
    )
    block = F.concat_ws("/", hash_bucket(F.col("vehicle_blocks"), *_AXES), group)
    return sized.withColumns({"group": group, "block": block}).drop(
        "cube_blocks", "vehicle_blocks"
    )


def _candidate_block_pairs(sites: DataFrame) -> DataFrame:
    """Return the block pairs to compare in each cube, skipping pairs whose sites all belong to one vehicle."""
    only_vehicle = F.when(
        F.min("vehicle_id") == F.max("vehicle_id"), F.min("vehicle_id")
    )
    queries = (
        sites.where("is_home")
        .groupBy("cube", F.col("block").alias("asking"))
        .agg(only_vehicle.alias("a"))
    )
    candidates = sites.groupBy("cube", F.col("block").alias("answering")).agg(
        only_vehicle.alias("b")
    )
    return (
        queries.join(candidates, "cube")
        .where(F.coalesce(F.col("a") != F.col("b"), F.lit(True)))
        .drop("a", "b")
    )


def _compare_blocks(queries: pa.Table, candidates: pa.Table, reach: float) -> pa.Table:
    """Aggregate other vehicles' candidates within ``reach`` of each query site, dropping sites with no neighbors."""
    sites = pa.concat_tables(
        [queries, candidates.sort_by("vehicle_id")], promote_options="default"
    )
    coords = np.stack([sites[axis].to_numpy() for axis in _AXES])
    vehicle_ids = (
        sites["vehicle_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    events, vehicles, chord = _search_neighbors(
        coords, vehicle_ids, sites["events"].to_numpy(), len(queries), reach
    )
    group = pa.repeat(candidates["group"][0], len(queries))
    totals = {"group": group, "events": events, "vehicles": vehicles, "chord": chord}
    return pa.table({name: queries[name] for name in _SITE_COLUMNS} | totals).filter(
        events > 0
    )


def _search_neighbors(
    coords: np.ndarray,
    vehicle_ids: np.ndarray,
    weights: np.ndarray,
    num_queries: int,
    reach: float,
):
    """Return the neighboring event count, distinct vehicle count and minimum chord distance for each query site.

    The first ``num_queries`` sites are the queries and the rest are candidates. Queries are bisected, as in a k-d
    tree, until a node is small enough for brute force. Candidates within ``reach`` of an entire node are counted in
    bulk; only those near the search boundary stay ``unresolved``.
    """
    events = np.zeros(num_queries, np.int64)
    vehicles = np.zeros(num_queries, np.int64)
    chord = np.full(num_queries, np.inf)

    def chords_from(origin: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return np.sqrt(
            sum((axis[targets] - start) ** 2 for axis, start in zip(coords, origin))
        )

    def chords_to_other_vehicles(
        queries: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        is_other_vehicle = vehicle_ids[queries, None] != vehicle_ids[targets]
        return np.where(
            is_other_vehicle, chords_from(coords[:, queries, None], targets), np.inf
        )

    candidates = np.arange(num_queries, len(vehicle_ids))
    stack = [
        (np.arange(num_queries), candidates, np.ones(len(candidates), bool), candidates)
    ]
    while stack:
        queries, unresolved, is_new_vehicle, nearest = stack.pop()
        if (
            len(queries) == 1
            or len(queries) * (len(unresolved) + len(nearest)) <= _MATRIX_CELLS
        ):
            in_range = chords_to_other_vehicles(queries, unresolved) <= reach
            vehicle_starts = np.flatnonzero(
                np.diff(vehicle_ids[unresolved], prepend=-1)
            )
            events[queries] += in_range @ weights[unresolved]
            vehicles[queries] += np.logical_or.reduceat(
                in_range & is_new_vehicle, vehicle_starts, axis=1
            ).sum(axis=1)
            chord[queries] = chords_to_other_vehicles(queries, nearest).min(
                axis=1, initial=np.inf
            )
            continue

        bbox_min = coords[:, queries].min(axis=1)
        bbox_max = coords[:, queries].max(axis=1)
        center = (bbox_min + bbox_max) / 2
        node_radius = chords_from(center, queries).max()
        distances = chords_from(center, unresolved)
        is_inside = distances + node_radius <= reach
        per_vehicle = np.bincount(
            vehicle_ids[unresolved[is_inside]],
            weights[unresolved[is_inside]],
            len(vehicle_ids),
        )
        events[queries] += weights[unresolved[is_inside]].sum() - per_vehicle[
            vehicle_ids[queries]
        ].astype(np.int64)
        counted_vehicles = np.unique(
            vehicle_ids[unresolved[is_inside & is_new_vehicle]]
        )
        vehicles[queries] += len(counted_vehicles) - np.isin(
            vehicle_ids[queries], counted_vehicles
        )

        is_boundary = ~is_inside & (distances - node_radius <= reach)
        unresolved = unresolved[is_boundary]
        is_new_vehicle = is_new_vehicle[is_boundary] & ~np.isin(
            vehicle_ids[unresolved], counted_vehicles
        )
        nearest = nearest[
            _nearest_candidate_mask(
                chords_from(center, nearest), vehicle_ids[nearest], node_radius
            )
        ]
        by_widest_axis = queries[
            np.argsort(coords[np.argmax(bbox_max - bbox_min), queries])
        ]
        stack += [
            (half, unresolved, is_new_vehicle, nearest)
            for half in np.array_split(by_widest_axis, 2)
        ]
    return events, vehicles, chord


def _nearest_candidate_mask(
    distances: np.ndarray, vehicle_ids: np.ndarray, node_radius: float
) -> np.ndarray:
    """Return a mask of the sites that could be a query's nearest neighbor from another vehicle.

    ``distances`` are measured from the node center, and all queries lie within ``node_radius`` of it. Two bounds
    are needed: the site nearest the center covers queries from every vehicle but its own, and the nearest site of
    any other vehicle covers the rest.
    """
    mask = np.zeros(len(distances), bool)
    is_nearest_vehicle = vehicle_ids == vehicle_ids[np.argmin(distances)]
    for indices in (
        np.flatnonzero(is_nearest_vehicle),
        np.flatnonzero(~is_nearest_vehicle),
    ):
        if indices.size:
            nearest = indices[np.argmin(distances[indices])]
            mask[indices] = distances[indices] < distances[nearest] + 2 * node_radius
            mask[nearest] = True
    return mask
