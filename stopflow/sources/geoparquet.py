"""Read GeoParquet files as geo tables."""

import json

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stopflow.arrow_files import open_input
from stopflow.functions.columns import quoted
from stopflow.functions.projection import WGS84
from stopflow.functions.wkb import LINE, MIXED, POINT, from_wkb
from stopflow.operators.geo import GEOMETRY, with_geometry
from stopflow.storage import escape_glob


def _get_declared_crs(column_metadata: dict) -> str:
    """Return a geometry column's CRS code. GeoParquet's default is WGS84."""
    if "crs" not in column_metadata:
        return WGS84
    identifier = (column_metadata["crs"] or {}).get("id")
    if identifier is None:
        raise ValueError("the file's coordinate system has no authority code")
    code = f"{identifier['authority']}:{identifier['code']}"
    return WGS84 if code == "OGC:CRS84" else code


def read_geoparquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoParquet file or folder, taking the geometry column, type and CRS from one footer."""
    df = spark.read.option("recursiveFileLookup", True).parquet(escape_glob(path))
    with open_input(df.inputFiles()[0]) as file:
        geo_metadata = json.loads(pq.read_metadata(file).metadata[b"geo"])
    primary_column = geo_metadata["primary_column"]
    column_metadata = geo_metadata["columns"][primary_column]
    if column_metadata["encoding"] != "WKB":
        raise ValueError(
            f"only WKB geometries can be read, not {column_metadata['encoding']}"
        )
    geom_types = column_metadata["geometry_types"]
    geometry = from_wkb(
        quoted(primary_column),
        geom_types[0] if geom_types in ([POINT], [LINE]) else MIXED,
    )
    geo_df = with_geometry(df, geometry, _get_declared_crs(column_metadata))
    return geo_df if primary_column == GEOMETRY else geo_df.drop(primary_column)
