"""Linear referencing and point-to-line distances. All coordinates are in metres."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopflow.functions.columns import prevent_inlining
from stopflow.functions.geometry import (
    closest_fraction,
    distance,
    interpolate_point,
    relative_to,
    segments,
)
from stopflow.functions.wkb import line_matrices
from stopflow.operators.proximity import explode_to_cells
from stopflow.scaling import hint_sort_merge

_CELL_METRES = 500.0

# Offsets within this tolerance are ties, e.g. when a line traverses a street in both directions.
_TIE_TOLERANCE_METRES = 1e-9

_POINTS_PER_BATCH = 64
_SEGMENTS_PER_RUN = 16


def _explode_segments(
    lines: DataFrame, line_key: str, join_keys: list[str]
) -> DataFrame:
    """Explode lines into one row per segment ``(a, b)``, with the cumulative length before it."""
    preceding_window = (
        Window.partitionBy(line_key)
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lines.select(
            line_key,
            *join_keys,
            F.posexplode(segments(F.col("line"))).alias("index", "segment"),
        )
        .select(line_key, *join_keys, "index", "segment.*")
        .withColumn("length", distance(F.col("a"), F.col("b")))
        .withColumn(
            "length_before",
            F.coalesce(F.sum("length").over(preceding_window), F.lit(0.0)),
        )
    )


def locate_along(
    lines: DataFrame,
    points: DataFrame,
    line_key: str,
    join_keys: list[str],
    radius: float,
) -> DataFrame:
    """Compute ``offset_m`` and ``along_m`` for each ``position`` within ``radius`` of a ``line``.

    Ties resolve to the earliest position along the line. Segments are subdivided before being
    assigned to grid cells, so cost scales with segment length rather than bounding box area.
    """
    cell_size = max(_CELL_METRES, 2 * radius)
    a = F.col("a")
    b = F.col("b")
    position = F.col("position")
    n_subsegments = F.floor(F.col("length") / cell_size) + 1
    subsegments = _explode_segments(lines, line_key, join_keys).withColumn(
        "piece", F.explode(F.sequence(F.lit(0), n_subsegments - 1))
    )
    endpoints = (
        interpolate_point(a, b, (F.col("piece") + step) / n_subsegments)
        for step in (0, 1)
    )
    query_points = points.withColumn("position", prevent_inlining(position))
    candidates = explode_to_cells(subsegments, *endpoints, 0.0, cell_size).join(
        hint_sort_merge(
            explode_to_cells(query_points, position, position, radius, cell_size)
        ),
        ["cell_x", "cell_y", *join_keys],
    )
    for axis in "xy":
        lower_bound = F.least(a[axis], b[axis]) - radius
        upper_bound = F.greatest(a[axis], b[axis]) + radius
        candidates = candidates.filter(position[axis].between(lower_bound, upper_bound))

    fraction = F.col("fraction")
    offset = F.col("offset_m")
    offset_vector = interpolate_point(
        relative_to(a, position), relative_to(b, position), fraction
    )
    group_cols = [line_key, *(name for name in points.columns if name != "position")]
    return (
        candidates.withColumn("fraction", closest_fraction(position, a, b))
        .select(
            *group_cols,
            F.hypot(offset_vector["x"], offset_vector["y"]).alias("offset_m"),
            (F.col("length_before") + fraction * F.col("length")).alias("along_m"),
        )
        .filter(offset <= radius)
        .withColumn("least", F.min(offset).over(Window.partitionBy(*group_cols)))
        .filter(offset <= F.col("least") + _TIE_TOLERANCE_METRES)
        .groupBy(*group_cols)
        .agg(F.min(offset).alias("offset_m"), F.min("along_m").alias("along_m"))
    )


def _find_candidate_segments(
    points: np.ndarray, line: np.ndarray
) -> np.ndarray | slice:
    """Return a mask or slice selecting the segments that could be nearest to any of the points.

    Runs of consecutive segments are pruned using a lower bound on their distance from a point:
    the distance to the run's first vertex minus the run's length.
    """
    if len(line) <= 8 * _SEGMENTS_PER_RUN:
        return slice(None)
    run_starts = np.arange(0, len(line) - 1, _SEGMENTS_PER_RUN)
    run_lengths = np.add.reduceat(np.abs(np.diff(line)), run_starts)
    start_distances = np.abs(points[:, None] - line[run_starts])
    is_candidate = (
        start_distances - run_lengths <= start_distances.min(axis=1, keepdims=True)
    ).any(axis=0)
    return np.repeat(is_candidate, _SEGMENTS_PER_RUN)[: len(line) - 1]


def _nearest_segment_distances(points: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Return each point's distance to the nearest line segment. Positions are complex numbers."""
    batch_distances = [np.zeros(0)]
    for start in range(0, len(points) if len(line) > 1 else 0, _POINTS_PER_BATCH):
        batch = points[start : start + _POINTS_PER_BATCH]
        candidates = _find_candidate_segments(batch, line)
        segment_vectors = np.diff(line)[candidates]
        point_vectors = batch[:, None] - line[:-1][candidates]
        fraction = np.clip(
            (point_vectors / np.where(segment_vectors == 0, 1, segment_vectors)).real,
            0,
            1,
        )
        batch_distances.append(
            np.abs(point_vectors - fraction * segment_vectors).min(axis=1)
        )
    return np.concatenate(batch_distances)


def _as_complex(lines: pa.ListArray) -> list[np.ndarray]:
    return [matrix.view(complex).ravel() for matrix in line_matrices(lines)]


def distances_to_line(points: Column | str, line: Column | str) -> Column:
    """Return an array of each point's distance to a line, or an empty array if there is no line."""

    @F.arrow_udf("array<double>")
    def compute_distances(point_arrays: pa.Array, lines: pa.Array) -> pa.Array:
        distances = map(
            _nearest_segment_distances, _as_complex(point_arrays), _as_complex(lines)
        )
        return pa.array(list(distances), pa.list_(pa.float64()))

    return compute_distances(points, line)
