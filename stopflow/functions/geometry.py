"""Points and lines as native columns: ``struct<x, y>`` and ``array<struct<x, y>>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopflow.functions.columns import as_column, let

# Service region bounds in WGS84 degrees. Out-of-range coordinates are zeros, swapped or mistyped.
REGION_LON = (-125.0, -114.0)
REGION_LAT = (32.0, 43.0)

_DECIMAL = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_WKT_POINT = rf"^ *(?i:POINT) *\( *({_DECIMAL} +{_DECIMAL}) *\) *\z"


def xy(x: Column, y: Column) -> Column:
    """Build a point struct from two coordinates."""
    return F.struct(x.alias("x"), y.alias("y"))


def make_point(
    lon: Column | str = "stop_lon", lat: Column | str = "stop_lat"
) -> Column:
    """Build a point with longitude as x; null if either coordinate is missing or non-numeric."""
    lon = as_column(lon).try_cast("double")
    lat = as_column(lat).try_cast("double")
    return F.when(lon.isNotNull() & lat.isNotNull(), xy(lon, lat))


def has_coordinates() -> Column:
    """Check whether both ``stop_lat`` and ``stop_lon`` are non-null."""
    return F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()


def is_in_region(
    lon: Column | str = "stop_lon", lat: Column | str = "stop_lat"
) -> Column:
    """Check whether coordinates fall within the service region's bounding box."""
    return as_column(lon).between(*REGION_LON) & as_column(lat).between(*REGION_LAT)


def point_is_located(point: Column) -> Column:
    """Apply ``is_in_region`` to a WGS84 point struct."""
    return is_in_region(point["x"], point["y"])


def _extract_wkt_coordinates(wkt: Column | str) -> Column:
    return F.regexp_extract(wkt, _WKT_POINT, 1)


def _coordinates_to_point(numbers: Column) -> Column:
    x, y = (
        F.substring_index(numbers, " ", index).try_cast("double") for index in (1, -1)
    )
    return xy(x, y)


def point_from_wkt(wkt: Column | str) -> Column:
    """Parse ``POINT(x y)``, ignoring case and extra spaces; null for any other input."""
    coords = _extract_wkt_coordinates(wkt)
    return F.when(coords != "", _coordinates_to_point(coords))


def line_from_wkt(wkt_points: Column | str) -> Column:
    """Parse a WKT point array into a line; null if any point is invalid or there are under two."""

    def to_line(coord_pairs: Column) -> Column:
        is_valid = (F.size(coord_pairs) > 1) & F.forall(
            coord_pairs, lambda coords: coords != ""
        )
        return F.when(is_valid, F.transform(coord_pairs, _coordinates_to_point))

    return let(F.transform(wkt_points, _extract_wkt_coordinates), to_line)


def line_in_region_or_null(line: Column) -> Column:
    """Return a WGS84 line if all its points are within the service region, otherwise null."""
    return let(line, lambda points: F.when(F.forall(points, point_is_located), points))


def distance(a: Column, b: Column) -> Column:
    """Compute the Euclidean distance between two planar points."""
    dx, dy = a["x"] - b["x"], a["y"] - b["y"]
    return F.sqrt(dx * dx + dy * dy)


def segments(line: Column) -> Column:
    """Split a line into segments, each a struct of consecutive points ``a`` and ``b``."""
    n_segments = F.greatest(F.size(line) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(line, 1, n_segments).alias("a"), F.slice(line, 2, n_segments).alias("b")
    )


def line_length(line: Column) -> Column:
    """Sum the lengths of a line's segments."""
    return F.aggregate(
        segments(line),
        F.lit(0.0),
        lambda acc, segment: acc + distance(segment["a"], segment["b"]),
    )


def closest_fraction(point: Column, a: Column, b: Column) -> Column:
    """Project a point onto a segment and return its position, from 0 at ``a`` to 1 at ``b``."""
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    dot_product = (point["x"] - a["x"]) * dx + (point["y"] - a["y"]) * dy
    return F.least(
        F.greatest(F.try_divide(dot_product, dx * dx + dy * dy), F.lit(0.0)), F.lit(1.0)
    )


def interpolate_point(a: Column, b: Column, fraction: Column) -> Column:
    """Linearly interpolate from ``a`` to ``b`` by the given fraction."""
    return xy(*(a[axis] + (b[axis] - a[axis]) * fraction for axis in "xy"))


def relative_to(point: Column, origin: Column) -> Column:
    """Return a point's offset from ``origin``. Small values preserve floating-point precision."""
    return xy(point["x"] - origin["x"], point["y"] - origin["y"])
