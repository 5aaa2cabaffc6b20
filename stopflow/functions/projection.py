"""The California Albers equal-area projection, implemented as column expressions.

Uses the ellipsoidal formulas from Snyder, *Map Projections: A Working Manual*, chapter 14.
NAD83 is treated as equivalent to WGS84.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopflow.functions.geometry import xy

# Supported coordinate systems: WGS84 in degrees, and California Albers in metres or US feet.
WGS84 = "EPSG:4326"
ALBERS_METRES = "EPSG:3310"
ALBERS_FEET = "ESRI:102600"

METRES_PER_UNIT = {ALBERS_METRES: 1.0, ALBERS_FEET: 1200 / 3937}

# GRS80 ellipsoid and projection parameters.
SEMI_MAJOR_AXIS = 6378137.0
INVERSE_FLATTENING = 298.257222101
STANDARD_PARALLELS = (34.0, 40.5)
ORIGIN_LAT = 0.0
ORIGIN_LON = -120.0
FALSE_NORTHING = -4_000_000.0

_E2 = (2 - 1 / INVERSE_FLATTENING) / INVERSE_FLATTENING
_E = math.sqrt(_E2)


def _snyder_q(sin_lat, atanh=math.atanh):
    """Compute Snyder's q from the sine of a latitude. Pass ``F.atanh`` for Column input."""
    return (1 - _E2) * (
        sin_lat / (1 - _E2 * sin_lat * sin_lat) + atanh(_E * sin_lat) / _E
    )


def _compute_cone_constants() -> tuple[float, float, float]:
    """Compute Snyder's n, C and rho0."""
    sines = [math.sin(math.radians(parallel)) for parallel in STANDARD_PARALLELS]
    m1_squared, m2_squared = ((1 - sine**2) / (1 - _E2 * sine**2) for sine in sines)
    n = (m1_squared - m2_squared) / (_snyder_q(sines[1]) - _snyder_q(sines[0]))
    c = m1_squared + n * _snyder_q(sines[0])
    return (
        n,
        c,
        SEMI_MAJOR_AXIS
        * math.sqrt(c - n * _snyder_q(math.sin(math.radians(ORIGIN_LAT))))
        / n,
    )


_N, _C, _RHO0 = _compute_cone_constants()


def _to_angles(point: Column) -> Column:
    theta = F.radians(point["x"] - ORIGIN_LON) * _N
    return F.struct(F.sin(F.radians(point["y"])).alias("sine"), theta.alias("theta"))


def _to_polar(angles: Column) -> Column:
    rho = F.sqrt(_C - _N * _snyder_q(angles["sine"], F.atanh)) * SEMI_MAJOR_AXIS / _N
    return F.struct(rho.alias("rho"), angles["theta"].alias("theta"))


def _to_planar(polar: Column, crs: str) -> Column:
    x = polar["rho"] * F.sin(polar["theta"])
    y = _RHO0 - polar["rho"] * F.cos(polar["theta"]) + FALSE_NORTHING
    return xy(x / METRES_PER_UNIT[crs], y / METRES_PER_UNIT[crs])


def _validate_crs(crs: str) -> None:
    if crs != WGS84 and crs not in METRES_PER_UNIT:
        supported = ", ".join([WGS84, *METRES_PER_UNIT])
        raise ValueError(
            f"unsupported coordinate system {crs!r}; use one of {supported}"
        )


def project_point(point: Column, crs: str = ALBERS_METRES) -> Column:
    """Project a WGS84 point to ``crs``."""
    _validate_crs(crs)
    if crs == WGS84:
        return point
    return F.when(point.isNotNull(), _to_planar(_to_polar(_to_angles(point)), crs))


def project_line(line: Column, crs: str = ALBERS_METRES) -> Column:
    """Project a WGS84 line to ``crs``, using one transform per step to avoid recomputation."""
    _validate_crs(crs)
    if crs == WGS84:
        return line
    polar_points = F.transform(F.transform(line, _to_angles), _to_polar)
    return F.transform(polar_points, lambda polar: _to_planar(polar, crs))


def position(lon: str = "stop_lon", lat: str = "stop_lat") -> Column:
    """Project a row's coordinates to California Albers in metres for distance calculations."""
    return project_point(xy(F.col(lon), F.col(lat))).alias("position")
