"""Tests comparing geospatial and graph jobs with brute-force implementations, including partitioned execution."""

import math
import random
from decimal import Decimal, localcontext
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from axlewise.functions.geo import grid_cell
from axlewise.operators import proximity, tracks
from axlewise.operators.components import connected_components
from axlewise.operators.proximity import count_neighbors
from axlewise.operators.tracks import simplify_tracks
from axlewise.plans import places, sql
from axlewise.schemas import struct_of
from tests.helpers import (
    query_duckdb,
    assert_same_rows,
    make_df,
    make_reading,
    make_readings_df,
    collect_sorted_tuples,
)

EVENT_SCHEMA = struct_of(
    id=LongType(),
    vehicle_id=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)


def test_grid_cell_matches_exact_decimal_floor(spark):
    coordinates = [
        "0.29",
        "-0.001",
        "-0.010",
        "-0",
        "7",
        "-180",
        "007.5",
        "0.28" + "9" * 50,
        "-1." + "0" * 50 + "1",
    ]
    cells = spark.createDataFrame(
        [(text,) for text in coordinates], "text string"
    ).select("text", grid_cell(F.col("text")))
    with localcontext(prec=100):
        assert dict(collect_sorted_tuples(cells)) == {
            text: math.floor(Decimal(text) * 100) for text in coordinates
        }


def douglas_peucker(points):
    """Return the IDs of the ``(id, y, x)`` points retained by the textbook Douglas-Peucker algorithm."""
    if len(points) <= 2:
        return {point[0] for point in points}
    (_, y0, x0), (_, y1, x1) = points[0], points[-1]

    def distance_to_segment(point):
        y = point[1] - y0
        x = point[2] - x0
        squared_length = (y1 - y0) ** 2 + (x1 - x0) ** 2
        projection = (
            min(max((y * (y1 - y0) + x * (x1 - x0)) / squared_length, 0), 1)
            if squared_length
            else 0
        )
        return math.hypot(y - projection * (y1 - y0), x - projection * (x1 - x0))

    farthest = max(
        range(1, len(points) - 1), key=lambda i: distance_to_segment(points[i])
    )
    if distance_to_segment(points[farthest]) <= 0.0005:
        return {points[0][0], points[-1][0]}
    return douglas_peucker(points[: farthest + 1]) | douglas_peucker(points[farthest:])


def test_simplify_tracks_matches_reference_on_sample_data(spark, data_dir):
    gps_fixes = query_duckdb(
        data_dir,
        f"""SELECT vehicle_id, timestamp, id, latitude::DOUBLE, longitude::DOUBLE
            FROM {sql.load_statement("attributed")} WHERE {sql.load_statement("valid_position")} ORDER BY ALL""",
    )
    points_by_track = {}
    for vehicle, rows in groupby(gps_fixes, key=lambda fix: fix[0]):
        track_start = previous_time = None
        for _, time, *point in rows:
            track_start = (
                time
                if previous_time is None or (time - previous_time).total_seconds() > 300
                else track_start
            )
            points_by_track.setdefault((vehicle, track_start), []).append(point)
            previous_time = time
    expected = sorted(
        (point_id, *track)
        for track, points in points_by_track.items()
        for point_id in douglas_peucker(points)
    )
    assert (
        collect_sorted_tuples(
            places.simplify_tracks(spark, data_dir), "id", "vehicle_id", "track_start"
        )
        == expected
    )


def test_simplify_tracks_matches_reference_when_tracks_exceed_task_limit(spark):
    rng = random.Random(3)
    random_walk = [(0.0, 0.0)]
    for _ in range(150):
        random_walk += [
            tuple(round(value + rng.gauss(0, 0.0004), 6) for value in random_walk[-1])
        ] * rng.choice([1, 1, 2])
    shapes = {
        "loop": [*random_walk, (0.0, 0.0)],
        "straight": [(step / 100, 5.0) for step in range(100)],
        "parked": [(1.0, 1.0)] * 100 + [(1.0, 1.1), (1.0, 1.0)],
        "single": [(2.0, 2.0)],
    }
    readings, expected = [], set()
    for vehicle, positions in shapes.items():
        points = [(len(readings) + i, y, x) for i, (y, x) in enumerate(positions)]
        expected |= douglas_peucker(points)
        for point_id, y, x in points:
            readings.append(
                make_reading(
                    point_id // 2,
                    id=point_id,
                    vehicle_id=vehicle,
                    latitude=f"{y:f}",
                    longitude=f"{x:f}",
                )
            )
    simplified = simplify_tracks(make_readings_df(spark, readings), max_task_points=60)
    assert [
        point_id for (point_id,) in collect_sorted_tuples(simplified, "id")
    ] == sorted(expected)


@pytest.mark.parametrize(
    ("lap", "laps", "limit", "most_passes"), [(20, 20, 100, 4), (500, 1, 70, 4)]
)
def test_circular_tracks_are_split_in_bounded_number_of_passes(
    spark, monkeypatch, lap, laps, limit, most_passes
):
    rng = random.Random(7)
    materialize_calls = []
    original_materialize = tracks.materialize
    monkeypatch.setattr(
        tracks,
        "materialize",
        lambda df: materialize_calls.append(1) or original_materialize(df),
    )
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(lap))
    points = [
        (n, round(math.sin(angle), 9), round(math.cos(angle), 9))
        for n, angle in enumerate(angles * laps)
    ]
    readings = [
        make_reading(n, id=n, latitude=f"{y:.9f}", longitude=f"{x:.9f}")
        for n, y, x in points
    ]
    simplified = simplify_tracks(
        make_readings_df(spark, readings), max_task_points=limit
    )
    assert [
        point_id for (point_id,) in collect_sorted_tuples(simplified, "id")
    ] == sorted(douglas_peucker(points))
    assert len(materialize_calls) - 2 <= most_passes


def haversine_meters(point1, point2):
    lat1 = math.radians(point1["latitude"])
    lat2 = math.radians(point2["latitude"])
    lon_term = (
        math.sin(math.radians(point1["longitude"] - point2["longitude"]) / 2) ** 2
    )
    haversine = (
        math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * lon_term
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


@pytest.mark.parametrize("block_sites", [10_000, 100])
def test_neighbor_counts_match_brute_force(spark, block_sites):
    rng = random.Random(4)
    positions = [
        (rng.gauss(10, 0.004), (rng.gauss(180, 0.004) + 180) % 360 - 180)
        for _ in range(900)
    ]
    positions += [(rng.uniform(89.995, 90), rng.uniform(-180, 180)) for _ in range(60)]
    positions += [(10.0, 179.999)] * 200 + [(-40.0, 3.0)]
    vehicles = [rng.choice(["busy", str(rng.randint(0, 150))]) for _ in positions]
    events = [
        {
            "id": event_id,
            "vehicle_id": vehicles[event_id],
            "latitude": y,
            "longitude": x,
        }
        for event_id, (y, x) in enumerate(positions)
    ]
    expected = []
    for event, event_vehicle in zip(events, vehicles):
        candidates = [
            (haversine_meters(event, other), vehicle)
            for other, vehicle in zip(events, vehicles)
            if vehicle != event_vehicle
        ]
        if neighbors := [
            (distance, vehicle) for distance, vehicle in candidates if distance <= 500
        ]:
            expected.append(
                (
                    event["id"],
                    event_vehicle,
                    len(neighbors),
                    len({vehicle for _, vehicle in neighbors}),
                    min(neighbors)[0],
                )
            )
    assert_same_rows(
        collect_sorted_tuples(
            count_neighbors(make_df(spark, events, EVENT_SCHEMA), 500, block_sites)
        ),
        expected,
    )


def test_dense_cube_is_partitioned_spatially_before_block_join(spark):
    # 1,600 sites, 100 meters apart, fill one cube. Hash partitioning would produce 8 blocks that must be cross-joined.
    x, y = (
        (F.floor(grid_index) * 100 + 50).cast("double")
        for grid_index in (F.col("id") / 40, F.col("id") % 40)
    )
    sites = (
        spark.range(1600)
        .select(F.col("id").cast("string"), x, y, F.lit(2250.0))
        .toDF("vehicle_id", "x", "y", "z")
    )
    cubes = proximity._partition_sites(sites, reach=500, block_sites=200).groupBy(
        "cube"
    )
    comparisons = (
        cubes.agg((F.count_if("is_home") * F.count("*")).alias("pairs"))
        .agg(F.sum("pairs"))
        .first()[0]
    )
    assert comparisons < 1600**2 / 5


@pytest.mark.parametrize("max_task_edges", [10_000, 20])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, max_task_edges
):
    node_ids = random.Random(6).sample(range(10**6), 802)
    chain = node_ids[:500]
    star = node_ids[500:800]
    pair = node_ids[800:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        tuple(reversed(pair)),
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "source long, target long"), max_task_edges
    )
    members = labels.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_sorted_tuples(members, "nodes") == sorted(
        (sorted(nodes),) for nodes in (chain, star, pair)
    )
