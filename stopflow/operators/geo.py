"""Geo tables: DataFrames whose ``geometry`` column has coordinate reference system (CRS) metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stopflow.functions.geometry import line_from_wkt, make_point, point_from_wkt
from stopflow.functions.projection import WGS84, project_line, project_point
from stopflow.functions.shapes import project_shape
from stopflow.functions.wkb import LINE, MIXED, POINT

GEOMETRY = "geometry"


def with_geometry(df: DataFrame, geometry: Column, crs: str = WGS84) -> DataFrame:
    """Add or replace the geometry column and store its CRS in the column metadata."""
    return df.withColumn(GEOMETRY, geometry).withMetadata(GEOMETRY, {"crs": crs})


def crs_of(geo_table: DataFrame) -> str:
    """Return the CRS of a geo table, or raise ``ValueError`` if it is not set."""
    crs = geo_table.schema[GEOMETRY].metadata.get("crs")
    if crs is None:
        raise ValueError(
            "the geometry column states no coordinate system; use with_geometry"
        )
    return crs


def geometry_kind(geo_table: DataFrame) -> str:
    """Infer the geometry type (point, line or mixed GeoJSON) from a geo table's schema."""
    data_type = geo_table.schema[GEOMETRY].dataType
    if isinstance(data_type, ArrayType):
        return LINE
    return POINT if data_type.names == ["x", "y"] else MIXED


def reproject(geo_table: DataFrame, crs: str) -> DataFrame:
    """Project a WGS84 geo table to ``crs``."""
    source_crs = crs_of(geo_table)
    geometry_type = geometry_kind(geo_table)
    if source_crs == crs:
        return geo_table
    if source_crs != WGS84:
        raise ValueError(f"only {WGS84} geometries can be projected, not {source_crs}")
    project = {POINT: project_point, LINE: project_line, MIXED: project_shape}[
        geometry_type
    ]
    return with_geometry(geo_table, project(F.col(GEOMETRY), crs), crs)


def points_from_lonlat(
    df: DataFrame,
    lon_col: str = "stop_lon",
    lat_col: str = "stop_lat",
    crs: str = WGS84,
) -> DataFrame:
    """Add point geometries in ``crs`` from WGS84 coordinates, keeping the source columns."""
    return reproject(with_geometry(df, make_point(lon_col, lat_col)), crs)


def from_wkt(df: DataFrame, wkt_col: str, geometry_type: str) -> DataFrame:
    """Replace a WKT ``point`` column, or a ``line`` column of WKT points, with a WGS84 geometry."""
    parsers = {"point": point_from_wkt, "line": line_from_wkt}
    if geometry_type not in parsers:
        raise ValueError(f"unknown geometry type {geometry_type!r}; use point or line")
    geo_table = with_geometry(df, parsers[geometry_type](wkt_col))
    return geo_table if wkt_col == GEOMETRY else geo_table.drop(wkt_col)


def split_axes(geo_table: DataFrame, x_col: str = "x", y_col: str = "y") -> DataFrame:
    """Replace the geometry with x and y columns: scalars for points, arrays for lines."""
    geometry = F.col(GEOMETRY)
    return geo_table.withColumns({x_col: geometry["x"], y_col: geometry["y"]}).drop(
        GEOMETRY
    )
