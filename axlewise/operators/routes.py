"""Exact top-k route similarity search, without materializing every vehicle pair in a high-traffic cell.

Vehicles with identical cell sets are compared once. Two sets that share a cell also share its district, so the
district serves as a blocking key: its vehicles are compared block by block, keeping only the top matches for each.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from axlewise.functions.arrays import parent_indices, concat_ranges
from axlewise.functions.geo import grid_cell, has_valid_position
from axlewise.functions.numbers import floor_div
from axlewise.operators.keyed import lookup_join
from axlewise.operators.tiles import compare_in_tiles
from axlewise.sources.files import materialize

BLOCK_CELLS = 500_000
# Must exceed the 36,001 cells in a grid row.
_ROW_WIDTH = 40_000
_CELLS_PER_DISTRICT = 100
_MATCH_SCHEMA = (
    "node string, other_vehicle_id string, shared_cells long, similarity double"
)


def similar_routes(
    readings: DataFrame, top_k: int = 3, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return each vehicle's ``top_k`` matches by Jaccard similarity of the 0.01-degree cells visited.

    Ties go to the lower id, and vehicles with no cells in common are never matched. Each task compares two blocks of
    about ``block_cells`` cells each.
    """
    routes = materialize(_build_routes(readings))
    # Only the first top_k vehicles with an identical route can be matches. Keep one extra to allow for self-matches.
    rank_in_route = F.row_number().over(
        Window.partitionBy("route").orderBy("vehicle_id")
    )
    candidates = materialize(
        routes.withColumn("rank", rank_in_route).where(F.col("rank") <= top_k + 1)
    )
    bucketed = candidates.select(
        F.explode("districts").alias("bucket"),
        F.col("vehicle_id").alias("node"),
        "cells",
        (F.col("rank") == 1).alias("is_left"),
        F.lit(True).alias("is_right"),
    )
    matches = compare_in_tiles(
        bucketed,
        F.size("cells"),
        block_cells,
        partial(_top_k_matches, top_k + 1),
        _MATCH_SCHEMA,
    )

    similarity_window = Window.partitionBy("node").orderBy(
        F.desc("similarity"), "other_vehicle_id"
    )
    top_matches = (
        matches.withColumn("rank", F.dense_rank().over(similarity_window))
        .where(F.col("rank") <= top_k + 1)
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_set(F.struct("rank", *matches.columns[1:]))).alias(
                "matches"
            )
        )
        .join(candidates.select(F.col("vehicle_id").alias("node"), "route"), "node")
    )
    non_self_matches = F.filter(
        "matches", lambda match: match.other_vehicle_id != F.col("vehicle_id")
    )
    return (
        lookup_join(routes, top_matches, ["route"])
        .select(
            "vehicle_id",
            F.posexplode(F.slice(non_self_matches, 1, top_k)).alias("index", "match"),
        )
        .select("vehicle_id", (F.col("index") + 1).alias("place"), "match.*")
        .drop("rank")
    )


def _build_routes(readings: DataFrame) -> DataFrame:
    """Collect each vehicle's ``cells`` and ``districts``, and add a hash of the cells as ``route``."""
    cell_lat, cell_lon = F.col("north"), F.col("east")
    district = floor_div(cell_lat, _CELLS_PER_DISTRICT) * _ROW_WIDTH + floor_div(
        cell_lon, _CELLS_PER_DISTRICT
    )
    return (
        readings.where(F.col("vehicle_id").isNotNull() & has_valid_position())
        .withColumns(
            {
                "north": grid_cell(F.col("latitude")),
                "east": grid_cell(F.col("longitude")),
            }
        )
        .groupBy("vehicle_id")
        .agg(
            F.sort_array(F.collect_set(cell_lat * _ROW_WIDTH + cell_lon)).alias(
                "cells"
            ),
            F.collect_set(district).alias("districts"),
        )
        .withColumn("route", F.sha2(F.to_json("cells"), 256))
    )


def _top_k_matches(count: int, tile: pa.RecordBatch) -> dict:
    """Find the ``count`` most similar right rows for each left row, using an inverted index on cells."""
    left_rows, right_rows = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("is_left", "is_right")
    )
    right_rows = right_rows[pc.sort_indices(tile["node"].take(right_rows))]
    sizes, cells = (
        tile["cells"].value_lengths().to_numpy(),
        tile["cells"].take(right_rows).flatten().to_numpy(),
    )
    cell_order = np.argsort(cells)
    cells, postings = cells[cell_order], parent_indices(sizes[right_rows])[cell_order]

    matches = []
    for left in left_rows:
        starts, ends = (
            np.searchsorted(cells, tile["cells"][left].values, side)
            for side in ("left", "right")
        )
        candidates, shared_cells = np.unique(
            postings[concat_ranges(starts, ends - starts)], return_counts=True
        )
        similarity = shared_cells / (
            sizes[left] + sizes[right_rows[candidates]] - shared_cells
        )
        top = np.argsort(-similarity, kind="stable")[:count]
        matches.append(
            (
                np.full(len(top), left),
                right_rows[candidates[top]],
                shared_cells[top],
                similarity[top],
            )
        )
    matched_left, matched_right, shared_cells, similarity = map(
        np.concatenate, zip(*matches)
    )
    vehicle_ids = tile["node"]
    return {
        "node": vehicle_ids.take(matched_left),
        "other_vehicle_id": vehicle_ids.take(matched_right),
        "shared_cells": shared_cells,
        "similarity": similarity,
    }
