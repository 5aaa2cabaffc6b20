"""Queries that run the source readers against a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow import schemas
from stopflow.operators.feeds import SNAPSHOT_KEY
from stopflow.operators.geo import split_axes
from stopflow.sinks.tabular import write_parquet
from stopflow.sources import geojson
from stopflow.sources.sheets import (
    WORKBOOK_DECODERS,
    decode_files,
    has_extension,
    labelled_cells,
    explode_sheet_records,
)
from stopflow.sources.tables import Tables
from stopflow.sources.warehouse import extract, register_table
from stopflow.storage import scratch_path

log = logging.getLogger(__name__)


def _read_raw_records(spark: SparkSession, data_dir: str, extension: str) -> DataFrame:
    files = Tables(spark, data_dir).uploads.filter(has_extension(extension))
    blocks = decode_files(
        files, ["file_id"], WORKBOOK_DECODERS if extension in WORKBOOK_DECODERS else {}
    )
    return explode_sheet_records(blocks).select("file_id", "row_no", labelled_cells())


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all readable CSV uploads as strings, with their original headers."""
    return _read_raw_records(spark, data_dir, "csv")


def scan_excel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records on each readable workbook's first sheet, with their original headers."""
    return _read_raw_records(spark, data_dir, "xlsx")


def _register_and_extract(
    spark: SparkSession, data_dir: str, table: str, **options
) -> DataFrame:
    return extract(spark, *register_table(Tables(spark, data_dir), table), **options)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse's entire route shapes table by its fully qualified name."""
    return _register_and_extract(spark, data_dir, "route_shapes")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract three columns of the scheduled stops in a specified order."""
    columns = ["stop_id", "n_trips", "stop_day_key"]
    return _register_and_extract(spark, data_dir, "scheduled_stops", columns=columns)


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-10-01",
    end: str = "2025-10-31",
) -> DataFrame:
    """Extract scheduled stops, filtering only by date range."""
    date_options = dict(date_column="service_date", start=start, end=end)
    return _register_and_extract(spark, data_dir, "scheduled_stops", **date_options)


def filter_custom(
    spark: SparkSession,
    data_dir: str,
    predicate: str = "n_trips >= 20 OR pt_geom IS NULL",
) -> DataFrame:
    """Extract scheduled stops, filtering only by a predicate."""
    return _register_and_extract(
        spark, data_dir, "scheduled_stops", predicate=predicate
    )


def coerce_date_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date of every vehicle path as a timestamp without time zone."""
    columns = ["path_key", "service_date"]
    return _register_and_extract(
        spark, data_dir, "vehicle_paths", columns=columns, date_column="service_date"
    )


def extract_table_filtered(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-10-01",
    end: str = "2025-10-31",
    predicate: str = "n_trips >= 20 OR n_trips IS NULL",
) -> DataFrame:
    """Extract scheduled stops as points, combining a date range, predicate and column list."""
    stops = _register_and_extract(
        spark,
        data_dir,
        "scheduled_stops",
        columns=["stop_day_key", "service_date", "stop_id", "pt_geom"],
        date_column="service_date",
        start=start,
        end=end,
        predicate=predicate,
        geometry_column="pt_geom",
    )
    return split_axes(stops, "lon", "lat")


def extract_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the IDs and names of all GTFS stops from the warehouse."""
    return _register_and_extract(
        spark, data_dir, "gtfs_stops", columns=["stop_id", "stop_name", *SNAPSHOT_KEY]
    )


def extract_stop_points(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-09-29",
    end: str = "2025-10-05",
) -> DataFrame:
    """Extract the scheduled stops in a date range as points."""
    date_options = dict(date_column="service_date", start=start, end=end)
    stops = _register_and_extract(
        spark, data_dir, "scheduled_stops", **date_options, geometry_column="pt_geom"
    )
    return split_axes(stops, "lon", "lat")


def extract_shape_lines(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-09-01",
    end: str = "2025-10-01",
) -> DataFrame:
    """Extract the route shapes in a range of months as lines."""
    date_options = dict(date_column="month_first_day", start=start, end=end)
    geometry_options = dict(geometry_column="pt_array", geometry_type="line")
    return split_axes(
        _register_and_extract(
            spark, data_dir, "route_shapes", **date_options, **geometry_options
        ),
        "lons",
        "lats",
    )


def extract_paths_filtered(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-09-01",
    end: str = "2025-09-30",
    predicate: str = "direction_id = 1 OR shape_key IS NULL",
) -> DataFrame:
    """Extract vehicle paths as lines, filtering by date range and predicate."""
    paths = _register_and_extract(
        spark,
        data_dir,
        "vehicle_paths",
        columns=[
            "path_key",
            "service_date",
            "gtfs_dataset_name",
            "trip_id",
            "pt_array",
        ],
        date_column="service_date",
        start=start,
        end=end,
        predicate=predicate,
        geometry_column="pt_array",
        geometry_type="line",
    )
    return split_axes(paths, "lons", "lats")


def _feature_columns() -> list[Column | str]:
    geometry_columns = [
        geojson.geometry_type(),
        geojson.ring_count(),
        geojson.flat_coordinates(),
    ]
    return [*schemas.LAYER_PROPERTIES.names, *geometry_columns]


def _read_layers(spark: SparkSession, data_dir: str, geojson_type: str) -> DataFrame:
    """Unpack one type of map layer to a folder, report malformed documents and parse the rest."""
    files = Tables(spark, data_dir).geo_files.filter(
        F.col("file_name").endswith(f".{geojson_type}")
    )
    folder = scratch_path(spark, "layers")
    report_path = scratch_path(spark, "broken-layers")
    geojson.unpack_layers(files, folder)

    documents = geojson.read_documents(spark, folder, geojson_type)
    write_parquet(geojson.broken_documents(documents, geojson_type), report_path)
    log.info("damaged GeoJSON is listed in %s", report_path)
    features = geojson.parse_features(documents, schemas.LAYER_PROPERTIES, geojson_type)
    return features.select(geojson.layer_id(), *_feature_columns())


def read_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the FeatureCollection map layer files as one table of features."""
    return _read_layers(spark, data_dir, geojson.COLLECTION)


def read_geojsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the line-delimited map layer files as one table of features."""
    return _read_layers(spark, data_dir, geojson.LINES)


def _scan_layers(spark: SparkSession, data_dir: str, geojson_type: str) -> DataFrame:
    files = Tables(spark, data_dir).geo_files
    features = geojson.layer_features(files, schemas.LAYER_PROPERTIES, geojson_type)
    return features.select("geo_file_id", *_feature_columns())


def scan_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse FeatureCollection features directly from the map layers table."""
    return _scan_layers(spark, data_dir, geojson.COLLECTION)


def scan_geojsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse line-delimited features directly from the map layers table."""
    return _scan_layers(spark, data_dir, geojson.LINES)
