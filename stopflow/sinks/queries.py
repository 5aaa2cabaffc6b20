"""Round-trip queries for the sinks: each exports a table from a data directory and reads it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow import schemas
from stopflow.functions.geometry import line_length, line_in_region_or_null
from stopflow.functions.projection import ALBERS_METRES
from stopflow.operators.catalog import build_dataset_catalog
from stopflow.operators.enrich import enrich_stops
from stopflow.operators.feeds import SNAPSHOT_KEY
from stopflow.operators.geo import (
    GEOMETRY,
    from_wkt,
    points_from_lonlat,
    reproject,
    split_axes,
    with_geometry,
)
from stopflow.operators.queries import load_feed_stops
from stopflow.scaling import spread
from stopflow.sinks import tabular
from stopflow.sinks.geojson import write_geojson
from stopflow.sinks.geoparquet import write_geoparquet
from stopflow.sources import geojson
from stopflow.sources.delimited import load_catalog, load_csv
from stopflow.sources.geojson import flat_coordinates, geometry_type
from stopflow.sources.geoparquet import read_geoparquet
from stopflow.sources.tables import Tables, read_parquet
from stopflow.storage import scratch_path


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fare transactions as Parquet, partitioned by dataset, and read them back."""
    path = scratch_path(spark, "taps")
    tabular.write_parquet(Tables(spark, data_dir).taps, path, ["dataset_name"])
    return read_parquet(spark, path, schemas.FARE_TAPS)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the GTFS stops as CSV with a header and read them back with their schema."""
    path = scratch_path(spark, "stops")
    tabular.write_csv(Tables(spark, data_dir).gtfs_stops, path)
    return load_csv(spark, path, schemas.GTFS_STOPS)


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog in its published format and read it back with its full schema."""
    tables = Tables(spark, data_dir)
    path = scratch_path(spark, "catalog")
    stops = enrich_stops(tables.counts, load_feed_stops(tables))
    tabular.write_indexed_catalog(
        build_dataset_catalog(tables.datasets, tables.counts, stops), path
    )
    return load_catalog(spark, path)


def publish_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the scheduled stops in a public folder under a new name."""
    private_path = Tables(spark, data_dir).path("scheduled_stops")
    public_path = tabular.publish_dataset(
        spark, private_path, scratch_path(spark, "public"), "stop_service"
    )
    return read_parquet(spark, public_path, schemas.SCHEDULED_STOPS)


def _export_and_read_back(geo_df: DataFrame, name: str, geojson_type: str) -> DataFrame:
    """Export a geo table as GeoJSON and read it back."""
    spark = geo_df.sparkSession
    properties_schema = geo_df.drop(GEOMETRY).schema
    folder = scratch_path(spark, "export")
    write_geojson(geo_df, folder, name, geojson_type)
    return geojson.read_geojson(
        spark, folder, properties_schema, geojson_type, name
    ).drop("source_file")


def export_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all GTFS stops as FeatureCollections of points and read them back."""
    stops = points_from_lonlat(Tables(spark, data_dir).gtfs_stops)
    x, y = (
        F.get(flat_coordinates(), index).alias(axis) for index, axis in enumerate("xy")
    )
    exported = _export_and_read_back(stops, "stops", geojson.COLLECTION)
    return exported.select(*SNAPSHOT_KEY, "stop_id", "stop_name", geometry_type(), x, y)


def export_geojsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all vehicle paths as line-delimited GeoJSON and read them back."""
    paths = spread(Tables(spark, data_dir).vehicle_paths, "path_key")
    exported = _export_and_read_back(
        from_wkt(paths, "pt_array", "line"), "vehicle_paths", geojson.LINES
    )
    property_columns = ["path_key", "service_date", "trip_id", "shape_key"]
    return exported.select(*property_columns, geometry_type(), flat_coordinates())


def export_geoparquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all route shapes as GeoParquet in metres; return point counts, bounds and lengths."""
    shapes = from_wkt(
        spread(Tables(spark, data_dir).shapes, "shape_key"), "pt_array", "line"
    )
    line = F.col(GEOMETRY)
    projected = reproject(
        with_geometry(shapes, line_in_region_or_null(line)), ALBERS_METRES
    )
    path = write_geoparquet(
        projected, scratch_path(spark, "export"), "lines/route_shapes"
    )
    return read_geoparquet(spark, path).select(
        "shape_key",
        "gtfs_dataset_name",
        "shape_id",
        F.array_size(line).alias("n_points"),
        *(F.array_min(line[axis]).alias(f"min_{axis}") for axis in "xy"),
        *(F.array_max(line[axis]).alias(f"max_{axis}") for axis in "xy"),
        line_length(line).alias("length_m"),
    )


def sink_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all route shapes as FeatureCollections of lines and read them back."""
    shapes = from_wkt(
        spread(Tables(spark, data_dir).shapes, "shape_key"), "pt_array", "line"
    )
    exported = _export_and_read_back(
        shapes, "lines/route_shapes.geojson", geojson.COLLECTION
    )
    return exported.select("*", geometry_type(), flat_coordinates()).drop(GEOMETRY)


def sink_geojsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the FeatureCollection map layers to splittable, line-delimited files."""
    files = Tables(spark, data_dir).geo_files
    features = geojson.layer_features(
        files, schemas.LAYER_PROPERTIES, geojson.COLLECTION
    )
    geometry_columns = [geometry_type(), geojson.ring_count(), flat_coordinates()]
    return (
        _export_and_read_back(features, "layers", geojson.LINES)
        .select("*", *geometry_columns)
        .drop(GEOMETRY)
    )


def sink_geoparquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all GTFS stops as GeoParquet points and read them back."""
    stops = points_from_lonlat(Tables(spark, data_dir).gtfs_stops)
    path = write_geoparquet(stops, scratch_path(spark, "export"), "stops.parquet")
    return split_axes(read_geoparquet(spark, path))
