"""Find the points near each area and the share of the area they cover, in planar coordinates.

Areas have a ``key`` and one row per ``polygon``: rings of points in metres, with the exterior ring
first. Polygons that share a key may overlap.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions.geometry import (
    closest_fraction,
    distance,
    interpolate_point,
    segments,
)
from stopflow.functions.measures import safe_divide, sum_columns
from stopflow.operators.proximity import cell_of
from stopflow.scaling import hint_sort_merge

# Scanline density for an area: the target count across its shortest polygon, the minimum per
# radius, and the maximum across its tallest polygon.
_LINES_PER_POLYGON = 256
_LINES_PER_RADIUS = 8
_MAX_LINES_PER_POLYGON = 1 << 16

# Scanlines are partitioned into bands, and a task sorts about this many crossings per batch.
_LINES_PER_BAND, _CROSSINGS_AT_ONCE = 256, 1 << 16


def _polygon_edges() -> Column:
    closed_rings = F.transform(
        "polygon", lambda ring: F.concat(ring, F.slice(ring, 1, 1))
    )
    return F.flatten(
        F.transform(F.filter(closed_rings, lambda ring: F.size(ring) > 1), segments)
    )


def _crosses_scanline(edge: Column, y: Column) -> Column:
    return (edge["a"]["y"] > y) != (edge["b"]["y"] > y)


def _x_at(edge: Column, y: Column) -> Column:
    a, b = edge["a"], edge["b"]
    return a["x"] + F.try_divide((y - a["y"]) * (b["x"] - a["x"]), b["y"] - a["y"])


def join_points_near_areas(
    points: DataFrame, areas: DataFrame, key: str, radius: float
) -> DataFrame:
    """Join each distinct ``position`` to every area that contains it or is within ``radius``.

    Polygons and points are joined on grid cells, and each cell keeps only the edges near its row.
    """
    cell_size = 4 * radius
    point = F.col("position")
    edges = F.col("edges")

    def cell_range(low: Column, high: Column) -> tuple[Column, Column]:
        return F.floor((low - radius - 1) / cell_size), F.floor(
            (high + radius + 1) / cell_size
        )

    def explode_cells(axis: str) -> Column:
        coords = F.concat(edges["a"][axis], edges["b"][axis])
        return F.explode(
            F.sequence(*cell_range(F.array_min(coords), F.array_max(coords)))
        )

    def is_near_grid_row(edge: Column) -> Column:
        ys = edge["a"]["y"], edge["b"]["y"]
        return F.col("cell_y").between(*cell_range(F.least(*ys), F.greatest(*ys)))

    def is_within_radius(edge: Column) -> Column:
        endpoints = edge["a"], edge["b"]
        return (
            distance(
                point,
                interpolate_point(*endpoints, closest_fraction(point, *endpoints)),
            )
            <= radius
        )

    crossed_edges = F.filter(
        edges,
        lambda edge: _crosses_scanline(edge, point["y"])
        & (point["x"] < _x_at(edge, point["y"])),
    )
    area_cells = (
        areas.select(key, _polygon_edges().alias("edges"))
        .withColumn("cell_y", explode_cells("y"))
        .withColumn("edges", F.filter(edges, is_near_grid_row))
        .withColumn("cell_x", explode_cells("x"))
    )
    candidates = points.withColumns(cell_of(point, cell_size)).join(
        hint_sort_merge(area_cells), ["cell_x", "cell_y"]
    )
    return (
        candidates.filter(
            (F.size(crossed_edges) % 2 == 1) | F.exists(edges, is_within_radius)
        )
        .select(key, point)
        .distinct()
    )


def _compute_scanline_lengths(
    y: np.ndarray, edges: np.ndarray, centres: np.ndarray, radius: float
) -> np.ndarray:
    """Return the covered and total length inside the polygons along the scanlines at ``y``.

    ``y`` is a column vector. ``edges`` has rows of (polygon ID, ax, ay, bx, by), sorted by ID.
    """
    polygon_ids, ax, ay, bx, by = edges.T
    crosses = (ay > y) != (by > y)
    x = ax + np.divide(
        (y - ay) * (bx - ax), by - ay, out=np.zeros(crosses.shape), where=crosses
    )
    polygon_order = np.lexsort((x, np.broadcast_to(polygon_ids, x.shape)))
    x = np.take_along_axis(x, polygon_order, 1)
    crosses = np.take_along_axis(crosses, polygon_order, 1)
    n_before = crosses.cumsum(1) - crosses
    is_entry = (n_before - n_before[:, polygon_ids.searchsorted(polygon_ids)]) % 2 == 0

    half_chord = np.sqrt(np.maximum(radius**2 - (y - centres[:, 1]) ** 2, 0))
    x = np.hstack([x, centres[:, 0] - half_chord, centres[:, 0] + half_chord])
    polygon_deltas = np.zeros(x.shape, np.int8)
    polygon_deltas[:, : len(edges)] = crosses * np.where(is_entry, 1, -1)
    circle_deltas = np.repeat([0, 1, -1], [len(edges), len(centres), len(centres)])
    x_order = x.argsort(1)
    is_inside = np.take_along_axis(polygon_deltas, x_order[:, :-1], 1).cumsum(1) > 0
    lengths = np.diff(np.take_along_axis(x, x_order, 1)) * is_inside
    return np.array(
        [
            (lengths * (circle_deltas[x_order[:, :-1]].cumsum(1) > 0)).sum(),
            lengths.sum(),
        ]
    )


def _compute_band_lengths(band: pa.StructScalar, radius: float) -> np.ndarray:
    """Sum ``_compute_scanline_lengths`` over a band in batches of scanlines.

    Each batch uses only the edges and circles that overlap it.
    """
    edges = band["edges"].values.flatten().to_numpy().reshape(-1, 5)
    centres = band["centres"].values.flatten().to_numpy().reshape(-1, 2)
    edges = edges[edges[:, 0].argsort()]
    min_y, max_y = np.sort(edges[:, [2, 4]]).T
    line_indices = band["band"].as_py() * _LINES_PER_BAND + np.arange(_LINES_PER_BAND)
    line_ys = band["bottom"].as_py() + (line_indices + 0.5) * band["step"].as_py()
    batch_size = max(_CROSSINGS_AT_ONCE // (len(edges) + 2 * len(centres)), 1)
    lengths = np.zeros(2)
    for start in range(0, _LINES_PER_BAND, batch_size):
        y = line_ys[start : start + batch_size, None]
        if (edge_mask := (min_y <= y[-1]) & (max_y > y[0])).any():
            circle_mask = (centres[:, 1] > y[0] - radius) & (
                centres[:, 1] < y[-1] + radius
            )
            lengths += _compute_scanline_lengths(
                y, edges[edge_mask], centres[circle_mask], radius
            )
    return lengths


def compute_area_coverage(
    areas: DataFrame, nearby_points: DataFrame, key: str, radius: float
) -> DataFrame:
    """Compute ``covered_share`` per area in ``join_points_near_areas``; null if it has no extent.

    On each scanline, the intervals inside any polygon and any circle are measured exactly in one
    sweep over their endpoints, so overlaps count once without pairwise circle comparisons. Edges
    and circles are shuffled once per band and intersected with its scanlines only inside a task.
    """

    @F.arrow_udf("array<double>")
    def measure_bands(bands: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_band_lengths(band, radius) for band in bands],
            pa.list_(pa.float64()),
        )

    ys = F.flatten("polygon")["y"]
    height = F.nullif(F.array_max(ys) - F.array_min(ys), F.lit(0.0))
    target_step = F.least(
        F.min(height) / _LINES_PER_POLYGON, F.lit(radius / _LINES_PER_RADIUS)
    )
    scanline_grids = (
        areas.join(nearby_points, key, "left_semi")
        .groupBy(key)
        .agg(
            F.min(F.array_min(ys)).alias("bottom"),
            F.max(F.array_max(ys)).alias("top"),
            F.greatest(target_step, F.max(height) / _MAX_LINES_PER_POLYGON).alias(
                "step"
            ),
        )
    )
    a = F.col("edge")["a"]
    b = F.col("edge")["b"]
    centre = F.col("position")
    band_cols = ["band", "bottom", "step"]

    def explode_bands(*y_bounds: Column) -> Column:
        offsets = (
            F.least(F.greatest(value, "bottom"), "top") - F.col("bottom")
            for value in y_bounds
        )
        band_bounds = (
            F.floor(value / (F.col("step") * _LINES_PER_BAND)) for value in offsets
        )
        return F.explode(F.sequence(*band_bounds)).alias("band")

    # The polygon ID is its hash truncated to 53 bits, so a double can represent it exactly.
    edges = (
        areas.join(scanline_grids, key)
        .withColumn("part", F.shiftright(F.xxhash64("polygon"), 11).cast("double"))
        .withColumn("edge", F.explode(_polygon_edges()))
        .filter((a["x"] + a["y"] + b["x"] + b["y"]).isNotNull())
        .select("*", explode_bands(a["y"], b["y"]))
        .select(
            key,
            *band_cols,
            F.array("part", a["x"], a["y"], b["x"], b["y"]).alias("edges"),
        )
    )
    circles = (
        nearby_points.join(scanline_grids, key)
        .select("*", explode_bands(centre["y"] - radius, centre["y"] + radius))
        .select(key, *band_cols, F.array(centre["x"], centre["y"]).alias("centres"))
    )
    lengths = F.col("lengths")
    return (
        edges.unionByName(circles, allowMissingColumns=True)
        .repartition(key, "band")
        .groupBy(key, "band")
        .agg(
            *(F.first(name).alias(name) for name in ("bottom", "step")),
            *(F.collect_list(name).alias(name) for name in ("edges", "centres")),
        )
        .select(
            key,
            measure_bands(F.struct(*band_cols, "edges", "centres")).alias("lengths"),
        )
        .withColumns({"covered": lengths[0], "length": lengths[1]})
        .groupBy(key)
        .agg(*sum_columns("covered", "length"))
        .select(
            key,
            safe_divide(F.least("covered", "length"), "length").alias("covered_share"),
        )
    )
