"""Douglas-Peucker simplification of vehicle tracks.

A *span* is the part of a track between two retained points. Spans that fit in one task are simplified with NumPy.
Longer spans, such as the track of a vehicle that never stops, are first split into subspans that fit. The farthest
point is always a convex hull vertex, so each interior chunk is reduced to its hull, and a single task performs every
split that can be determined from those hulls and the two boundary chunks. Both code paths give the same result.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewise.functions.geo import coordinates, has_valid_position
from axlewise.functions.numbers import floor_div, hash_bucket
from axlewise.operators.sequences import (
    next_value,
    last_non_null,
    previous_non_null,
    running_sum,
    vehicle_timelines,
)
from axlewise.operators.trips import in_one_trip
from axlewise.session import shuffle_partitions
from axlewise.sources.files import materialize

MAX_TASK_POINTS = 100_000
_TRACK_KEY = ("vehicle_id", "track_start")
_TIME_COLUMNS = ("track_start", "timestamp")
_SPAN_KEY = ("vehicle_id", "first", "last")
_OUTLINE_COLUMNS = ("vehicle_id", "first", "last", "place", "latitude", "longitude")
_SUBSPAN_SCHEMA = "vehicle_id string, parent long, first long, last long, is_straight boolean, start array<double>, end array<double>"
# Levels of detail for a chunk's outline. All hulls in a span share a budget of one additional chunk of points.
_ALL_POINTS, _HULL, _FARTHEST_ONLY = range(3)
_MIN_HULL_VERTICES = 64
_JOIN_CHUNK = 1024
_RESULT_COLUMNS = (
    "id",
    "vehicle_id",
    "track_start",
    "timestamp",
    "latitude",
    "longitude",
)


def simplify_tracks(
    readings: DataFrame,
    tolerance: float = 0.0005,
    max_task_points: int = MAX_TASK_POINTS,
) -> DataFrame:
    """Return the readings that approximate each track to within ``tolerance`` degrees."""
    points = materialize(_track_points(readings))
    total_points, max_track_points = (
        points.groupBy(*_TRACK_KEY)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .na.fill(0)
        .first()
    )
    if max_track_points > max_task_points:
        span_points = _split_long_tracks(points, tolerance, max_task_points)
    else:
        span_points = _assign_whole_track_spans(points)

    num_batches = max(
        total_points // max_task_points, 4 * shuffle_partitions(readings.sparkSession)
    )
    return (
        span_points.withColumn("batch", hash_bucket(num_batches, "span"))
        .groupBy("batch")
        .applyInArrow(
            lambda batch: _simplify_spans(batch, tolerance),
            points.select(*_RESULT_COLUMNS).schema,
        )
        .withColumns({name: F.timestamp_micros(name) for name in _TIME_COLUMNS})
    )


def _track_points(readings: DataFrame) -> DataFrame:
    """Return valid positions with their track and per-vehicle sequence number (``place``).

    The earliest of several identical positions is always the one retained, so consecutive duplicates from a
    stationary vehicle are dropped up front, unless they end the track.
    """
    position = F.struct("latitude", "longitude")
    is_first = ~in_one_trip("previous_at", "timestamp")
    is_last = ~in_one_trip("timestamp", "next_at")
    points = (
        vehicle_timelines(
            readings.where(has_valid_position()).select(
                "id", "vehicle_id", "timestamp", *coordinates()
            )
        )
        .scan(
            previous_at=previous_non_null("timestamp"),
            next_at=next_value("timestamp"),
            came_from=previous_non_null(position),
        )
        .where(is_first | is_last | (position != F.col("came_from")))
        .scan(
            track_start=last_non_null(F.when(is_first, F.col("timestamp"))),
            place=running_sum(F.lit(1)),
        )
    )
    # Pass timestamps through Arrow as epoch microseconds to avoid session time zone conversion.
    return points.rows.select(*_RESULT_COLUMNS, "place").withColumns(
        {name: F.unix_micros(name) for name in _TIME_COLUMNS}
    )


def _assign_whole_track_spans(points: DataFrame) -> DataFrame:
    span_id = F.concat_ws("/", F.lit("track"), "track_start", "vehicle_id")
    return points.withColumns({"span": span_id, "is_borrowed": F.lit(False)})


def _split_long_tracks(
    points: DataFrame, tolerance: float, max_points: int
) -> DataFrame:
    """Assign each candidate point to a ``span`` of at most ``max_points`` points.

    A boundary point appears in both adjacent spans and is flagged ``is_borrowed`` in the later one.
    """
    first = F.col("first")
    last = F.col("last")
    seq_no = F.col("place")
    needs_split = (last - first >= max_points) & ~F.col("is_straight")

    def assign_to_spans(spans: DataFrame, parent_points: DataFrame) -> DataFrame:
        # Include the chunk index in the join key to bound the rows per key and avoid skew on long tracks.
        chunk_ids = F.explode(
            F.sequence(floor_div(first, _JOIN_CHUNK), floor_div(last, _JOIN_CHUNK))
        )
        chunked = parent_points.withColumn("chunk", floor_div(seq_no, _JOIN_CHUNK))
        joined = chunked.join(
            spans.withColumn("chunk", chunk_ids), ["vehicle_id", "parent", "chunk"]
        )
        is_candidate = F.when(F.col("is_straight"), seq_no.isin(first, last)).otherwise(
            seq_no.between(first, last)
        )
        return joined.where(is_candidate).drop("chunk", "parent")

    position = F.array("longitude", "latitude")
    endpoints = points.groupBy(*_TRACK_KEY).agg(
        F.min(seq_no).alias("first"),
        F.max(seq_no).alias("last"),
        F.min_by(position, seq_no).alias("start"),
        F.max_by(position, seq_no).alias("end"),
    )
    long_tracks = materialize(
        endpoints.withColumns(
            {"track_first": first, "is_straight": F.lit(False)}
        ).where(needs_split)
    )
    pending = points.join(long_tracks, list(_TRACK_KEY))
    completed = []
    outline_schema = pending.select(*_OUTLINE_COLUMNS).schema.add("detail", "long")
    while not completed or not pending.isEmpty():
        subspans = (
            pending.select(
                *_OUTLINE_COLUMNS,
                "start",
                "end",
                floor_div(seq_no, max_points).alias("chunk"),
            )
            .groupBy(*_SPAN_KEY, "chunk")
            .applyInArrow(
                lambda chunk: _outline_chunk(chunk, max_points), outline_schema
            )
            .groupBy(*_SPAN_KEY)
            .applyInArrow(
                lambda span: _split_span(span, tolerance, max_points), _SUBSPAN_SCHEMA
            )
        )
        assigned = materialize(
            assign_to_spans(
                subspans,
                pending.select(*points.columns, "track_first", first.alias("parent")),
            )
        )
        completed.append(assigned.where(~needs_split))
        pending = assigned.where(needs_split)

    subspan_points = reduce(DataFrame.unionByName, completed).select(
        *points.columns,
        F.concat_ws("/", first, "vehicle_id").alias("span"),
        ((seq_no == first) & (first > F.col("track_first"))).alias("is_borrowed"),
    )
    return subspan_points.unionByName(
        _assign_whole_track_spans(points.join(long_tracks, list(_TRACK_KEY), "anti"))
    )


def _outline_chunk(chunk: pa.Table, max_points: int) -> pa.Table:
    """Reduce a chunk of a span to its representative points, tagged with their level of ``detail``."""
    chunk = chunk.sort_by("place")
    first, last, chunk_id = (
        chunk[name][0].as_py() for name in ("first", "last", "chunk")
    )
    indices = np.arange(len(chunk))
    detail = _ALL_POINTS
    if first // max_points < chunk_id < last // max_points:
        positions = _positions(chunk)
        indices = _convex_hull(
            positions,
            max(_MIN_HULL_VERTICES, max_points * max_points // (last - first)),
        )
        detail = _HULL
        if indices is None:
            start, end = (complex(*chunk[name][0].as_py()) for name in ("start", "end"))
            indices = [np.argmax(_distance_to_segment(positions - start, end - start))]
            detail = _FARTHEST_ONLY
    return (
        chunk.select(_OUTLINE_COLUMNS)
        .take(indices)
        .append_column("detail", pa.repeat(detail, len(indices)))
    )


def _convex_hull(positions: np.ndarray, max_vertices: int) -> np.ndarray | None:
    """Return the hull's vertex indices using quickhull, or None if there are too many. Duplicates use the first index."""
    leftmost = np.argmin(positions)
    rightmost = np.argmax(positions)
    vertices = {leftmost, rightmost}
    all_indices = np.arange(len(positions))
    pending = [(leftmost, rightmost, all_indices), (rightmost, leftmost, all_indices)]
    while pending and len(vertices) <= max_vertices:
        start, end, candidates = pending.pop()
        offsets = positions[candidates] - positions[start]
        edge = positions[end] - positions[start]
        cross_product = edge.real * offsets.imag - edge.imag * offsets.real
        if (outside := candidates[cross_product > 0]).size:
            vertices.add(vertex := candidates[np.argmax(cross_product)])
            pending += [(start, vertex, outside), (vertex, end, outside)]
    return None if pending else np.array(sorted(vertices))


def _split_span(outline: pa.Table, tolerance: float, max_points: int) -> pa.Table:
    """Split a span until each subspan fits in a task, is straight, or requires points missing from the outline."""
    outline = outline.sort_by("place")
    positions = _positions(outline)
    seq_nos = outline["place"].to_numpy()
    detail = outline["detail"].to_numpy()
    full_span = (0, len(outline) - 1)
    subspans, pending = [], [full_span]
    while pending:
        start, end = pending.pop()
        has_hulls = (start, end) == full_span or _FARTHEST_ONLY not in detail[start:end]
        is_split_candidate = (
            seq_nos[end] - seq_nos[start] >= max_points
            and detail[start] == detail[end] == _ALL_POINTS
            and has_hulls
        )
        if is_split_candidate:
            distances = _distance_to_segment(
                positions[start:end] - positions[start],
                positions[end] - positions[start],
            )
            if distances.max() > tolerance:
                farthest = start + int(np.argmax(distances))
                pending += [(start, farthest), (farthest, end)]
                continue
        subspans.append((start, end, bool(is_split_candidate)))
    starts, ends, is_straight = map(list, zip(*subspans))
    endpoints = {
        name: [[z.real, z.imag] for z in positions[indices]]
        for name, indices in (("start", starts), ("end", ends))
    }
    return pa.table(
        {
            "vehicle_id": outline["vehicle_id"].take(starts),
            "parent": outline["first"].take(starts),
        }
        | {"first": seq_nos[starts], "last": seq_nos[ends], "is_straight": is_straight}
        | endpoints
    )


def _positions(points: pa.Table) -> np.ndarray:
    return points["longitude"].to_numpy() + 1j * points["latitude"].to_numpy()


def _simplify_spans(batch: pa.Table, tolerance: float) -> pa.Table:
    """Simplify all spans in a batch, with one vectorized pass over the pending points per recursion level."""
    span_ids = batch["span"].combine_chunks().dictionary_encode().indices.to_numpy()
    sort_order = np.lexsort((batch["place"].to_numpy(), span_ids))
    span_ids = span_ids[sort_order]
    positions = _positions(batch)[sort_order]
    keep_mask = (np.diff(span_ids, prepend=-1) != 0) | (
        np.diff(span_ids, append=-1) != 0
    )

    endpoints = np.flatnonzero(keep_mask)
    pending = np.flatnonzero(~keep_mask)
    next_endpoint = np.searchsorted(endpoints, pending)
    first = endpoints[next_endpoint - 1]
    last = endpoints[next_endpoint]
    while pending.size:
        distances = _distance_to_segment(
            positions[pending] - positions[first], positions[last] - positions[first]
        )
        is_segment_start = np.diff(first, prepend=-1) != 0
        segment_starts = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        max_distances = np.maximum.reduceat(distances, segment_starts)[segment_ids]
        farthest = np.minimum.reduceat(
            np.where(distances == max_distances, pending, len(span_ids)), segment_starts
        )[segment_ids]
        keep_mask[farthest[max_distances > tolerance]] = True
        first = np.where(pending > farthest, farthest, first)
        last = np.where(pending < farthest, farthest, last)
        still_pending = (max_distances > tolerance) & (pending != farthest)
        pending = pending[still_pending]
        first = first[still_pending]
        last = last[still_pending]
    return batch.select(_RESULT_COLUMNS).take(
        sort_order[keep_mask & ~batch["is_borrowed"].to_numpy()[sort_order]]
    )


def _distance_to_segment(points: np.ndarray, end: np.ndarray | complex) -> np.ndarray:
    """Return the distance in the complex plane from each point to the segment between 0 and its ``end``."""
    projection = np.divide(points, end, out=np.zeros_like(points), where=end != 0).real
    return np.abs(points - projection.clip(0, 1) * end)
