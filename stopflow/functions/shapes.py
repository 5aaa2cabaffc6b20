"""GeoJSON geometries of any type, stored as a ``type`` and a JSON string of ``coordinates``.

For calculations, each geometry is normalized to *parts*: an array of polygons, each an array of
rings of points. A line is a part with one ring, and a point is a ring with one point.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopflow.functions.columns import let, map_lookup
from stopflow.functions.geometry import (
    line_length,
    point_is_located,
    relative_to,
    segments,
    xy,
)
from stopflow.functions.projection import project_line

# Array levels to add to each type's coordinates to match the nesting depth of a MultiPolygon.
_MISSING_NESTING_LEVELS = {
    "Point": 3,
    "LineString": 2,
    "MultiPoint": 2,
    "Polygon": 1,
    "MultiLineString": 1,
    "MultiPolygon": 0,
}


def geometry_parts(shape: Column) -> Column:
    """Parse a geometry into parts. Return null for null input, an unknown type or bad nesting."""
    n_missing = map_lookup(_MISSING_NESTING_LEVELS, shape["type"])
    opening, closing = (F.repeat(F.lit(bracket), n_missing) for bracket in "[]")
    nested = F.from_json(
        F.concat(opening, shape["coordinates"], closing),
        "array<array<array<array<double>>>>",
    )
    return transform_rings(
        nested,
        lambda ring: F.transform(
            ring, lambda coord: xy(F.get(coord, 0), F.get(coord, 1))
        ),
    )


def transform_rings(parts: Column, func) -> Column:
    """Apply a function to every ring."""
    return F.transform(parts, lambda rings: F.transform(rings, lambda ring: func(ring)))


def _all_points_match(parts: Column, predicate) -> Column:
    """Check that there are points and all satisfy ``predicate``. Null elements do not match."""
    points = F.flatten(F.flatten(parts))
    return (F.size(points) > 0) & F.forall(points, predicate)


def shape_in_region_or_null(shape: Column) -> Column:
    """Return a WGS84 geometry if it has points and all are in the service region, else null."""
    return F.when(
        let(
            geometry_parts(shape),
            lambda parts: _all_points_match(parts, point_is_located),
        ),
        shape,
    )


def project_shape(shape: Column, crs: str) -> Column:
    """Project a WGS84 geometry to ``crs`` in 2D. Return null if it is empty or malformed."""

    def project_ring(ring: Column) -> Column:
        return F.transform(
            project_line(ring, crs), lambda point: F.array(point["x"], point["y"])
        )

    def build_projected_shape(parts: Column) -> Column:
        is_valid = _all_points_match(
            parts, lambda point: (point["x"] + point["y"]).isNotNull()
        )
        nested = transform_rings(parts, project_ring)
        coords_json = F.lit(None)
        for n_missing in range(4):
            types = [
                name for name, n in _MISSING_NESTING_LEVELS.items() if n == n_missing
            ]
            nested, coords_json = (
                nested[0],
                F.when(shape["type"].isin(types), F.to_json(nested)).otherwise(
                    coords_json
                ),
            )
        return F.when(
            is_valid,
            F.struct(shape["type"].alias("type"), coords_json.alias("coordinates")),
        )

    return let(geometry_parts(shape), build_projected_shape)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _ring_area(ring: Column) -> Column:
    def cross_product(edge: Column) -> Column:
        a, b = (relative_to(edge[endpoint], ring[0]) for endpoint in "ab")
        return a["x"] * b["y"] - a["y"] * b["x"]

    return F.when(
        F.size(ring) > 2,
        F.abs(_array_sum(F.transform(segments(ring), cross_product))) / 2,
    ).otherwise(0.0)


def geometry_metrics(geom_type: Column, parts: Column) -> dict[str, Column]:
    """Compute a planar geometry's counts, bounds, length and area. The area excludes holes."""
    rings = F.flatten(parts)
    points = F.flatten(F.flatten(parts))
    is_polygon = geom_type.endswith("Polygon").cast("int")
    has_edges = (~geom_type.endswith("Point")).cast("int")

    def part_area(part: Column) -> Column:
        return _array_sum(
            F.transform(
                part, lambda ring, i: F.when(i == 0, 1).otherwise(-1) * _ring_area(ring)
            )
        )

    lines = F.filter(rings, lambda ring: F.size(ring) > 1)
    return {
        "n_rings": is_polygon * F.array_size(rings),
        "n_points": F.array_size(points),
        **{f"min_{axis}": F.array_min(points[axis]) for axis in "xy"},
        **{f"max_{axis}": F.array_max(points[axis]) for axis in "xy"},
        "length_m": has_edges * _array_sum(F.transform(lines, line_length)),
        "area_m2": is_polygon * _array_sum(F.transform(parts, part_area)),
    }
