"""Standalone queries over a data directory for inspecting each step of the release pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow import schemas
from stopflow.functions.geometry import is_in_region, make_point
from stopflow.functions.keys import PERIOD_KEYS, STOP_KEYS
from stopflow.functions.measures import FROM_DAILY, FROM_TOTAL, REPORTED
from stopflow.functions.projection import ALBERS_FEET, ALBERS_METRES, project_point
from stopflow.operators import (
    averages,
    catalog,
    counts,
    enrich,
    feeds,
    geo,
    release,
    standardize,
)
from stopflow.operators.averages import METHOD, AveragingRules
from stopflow.sources.tables import Tables
from stopflow.storage import materialize


def load_feed_stops(tables: Tables) -> DataFrame:
    """Load the deduplicated stops from each dataset's declared feed snapshot."""
    return feeds.select_feed_stops(tables.datasets, tables.gtfs_stops)


def build_release_from_tables(tables: Tables) -> DataFrame:
    """Build the stop ridership release from the tables in a data directory."""
    rules = AveragingRules(tables.holidays)
    return release.build_stop_ridership(
        tables.counts, tables.datasets, tables.gtfs_stops, rules
    )


def select_gtfs_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stop ID in each dataset's feed snapshot, flagging unique names."""
    return feeds.flag_unique_names(load_feed_stops(Tables(spark, data_dir)))


def transactions_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fare transactions into ridership per stop and day."""
    tables = Tables(spark, data_dir)
    return counts.transactions_to_daily(tables.taps, tables.holidays)


def rollup_to_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum counts by stop, period and day label."""
    return counts.rollup_to_stop(Tables(spark, data_dir).counts)


def rollup_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up time-of-day bands to full-day totals."""
    return counts.rollup_time_of_day(Tables(spark, data_dir).counts)


def collapse_stop_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each stop's ``name`` and ``name [id]`` rows both as partial counts and as duplicates."""
    return counts.collapse_stop_aliases(Tables(spark, data_dir).counts)


def _compute_averages(tables: Tables, method: str) -> DataFrame:
    """Compute averages for one method. Only daily counts need a pass to find collection windows."""
    rules = AveragingRules(tables.holidays, "window" if method == FROM_DAILY else "day")
    dataset_methods = averages.with_averaging_method(tables.datasets, only=method)
    matching_counts = catalog.attach_catalog(
        tables.counts, dataset_methods, [], "left_semi"
    )
    preaggregated = counts.preaggregate_counts(matching_counts, dataset_methods).drop(
        "min_lat", "max_lat", "min_lon", "max_lon"
    )
    if method == FROM_DAILY:
        preaggregated = materialize(preaggregated, "reduced")
    records = averages.select_all_period_records(preaggregated, dataset_methods, rules)
    return averages.compute_stop_averages(records, rules).drop(METHOD)


def avg_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily, trip and transaction counts over each dataset's collection window."""
    return _compute_averages(Tables(spark, data_dir), FROM_DAILY)


def avg_from_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide monthly and fiscal-year totals by the number of days they cover."""
    return _compute_averages(Tables(spark, data_dir), FROM_TOTAL)


def reported_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported averages to stop level, merging Saturday and Sunday into weekend."""
    return _compute_averages(Tables(spark, data_dir), REPORTED).drop("n_days")


def stop_ridership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute comparable averages for every period, grouping daily counts by month."""
    tables = Tables(spark, data_dir)
    rules = AveragingRules(tables.holidays, daily_period="month")
    return release.build_ridership_history(
        tables.counts, tables.datasets, tables.gtfs_stops, rules
    )


def reproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project in-region GTFS stops to California Albers, in both metres and feet."""
    stops = Tables(spark, data_dir).gtfs_stops.drop("stop_name")
    stop_points = stops.withColumn("point", F.when(is_in_region(), make_point()))
    point = F.col("point")
    crs_by_unit = {"m": ALBERS_METRES, "ft": ALBERS_FEET}
    projected = stop_points.withColumns(
        {unit: project_point(point, crs) for unit, crs in crs_by_unit.items()}
    )
    coordinate_cols = [
        F.col(unit)[axis].alias(f"{axis}_{unit}")
        for unit in crs_by_unit
        for axis in "xy"
    ]
    return projected.select(*stops.columns, *coordinate_cols)


def points_from_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build WGS84 points from the coordinates of all GTFS stops."""
    return geo.split_axes(geo.points_from_lonlat(Tables(spark, data_dir).gtfs_stops))


def points_from_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the WKT point of each scheduled stop."""
    return geo.split_axes(
        geo.from_wkt(Tables(spark, data_dir).schedule, "pt_geom", "point")
    )


def lines_from_wkt_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the WKT points of each vehicle path into a line."""
    return geo.split_axes(
        geo.from_wkt(Tables(spark, data_dir).vehicle_paths, "pt_array", "line")
    )


def _load_mapped_records(tables: Tables) -> DataFrame:
    sheets = standardize.read_submitted_sheets(tables.uploads, tables.datasets)
    return standardize.map_fields(sheets.filter(F.col("refusal").isNull()))


def drop_timepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter virtual timepoints out of the submitted records, leaving fields as strings."""
    records = _load_mapped_records(Tables(spark, data_dir)).filter(
        ~standardize.is_timepoint()
    )
    return records.select("file_id", "row_no", "dataset_name", *schemas.MAPPED_FIELDS)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform records from accepted files to the shared schema, with any validation ``reason``."""
    conformed = standardize.conform(_load_mapped_records(Tables(spark, data_dir)))
    return conformed.select(*schemas.LONG_TABLE.names, "row_no", "reason")


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot files with one column per day label into one row per day label."""
    conformed = standardize.conform(_load_mapped_records(Tables(spark, data_dir)))
    return standardize.build_long_table(conformed.filter(F.size("wide_cells") > 0))


def union_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all agencies' newly standardized rows with their existing rows, keeping duplicates."""
    tables = Tables(spark, data_dir)
    standardized = standardize.standardize(tables.uploads, tables.datasets)
    return standardize.union_agencies([standardized, tables.counts])


def attach_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reported stop to its dataset's metadata from the manifest."""
    tables = Tables(spark, data_dir)
    stops = enrich.build_stop_profiles(tables.counts).select(*STOP_KEYS, "n_records")
    return catalog.attach_catalog(stops, tables.datasets)


def _fill_stops_by_id(tables: Tables) -> DataFrame:
    return enrich.fill_by_id(
        enrich.build_stop_profiles(tables.counts), load_feed_stops(tables)
    )


def enrich_by_stop_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reported stop with a name and coordinates, matching on stop ID only."""
    return _fill_stops_by_id(Tables(spark, data_dir)).select(
        *STOP_KEYS, *enrich.STOP_ATTRIBUTES
    )


def resolve_coord_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stops with conflicting coordinates and the feed coordinates that replace them."""
    conflicting_stops = _fill_stops_by_id(Tables(spark, data_dir)).filter(
        "coords_conflict"
    )
    return conflicting_stops.select(*STOP_KEYS, "stop_lat", "stop_lon")


def enrich_by_stop_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up missing stop IDs by name, requiring a unique match in the feed."""
    tables = Tables(spark, data_dir)
    stops_without_id = enrich.build_stop_profiles(
        tables.counts.filter(F.col("stop_id").isNull())
    )
    return enrich.match_by_name(stops_without_id, load_feed_stops(tables)).select(
        "dataset_name",
        "stop_name",
        F.col("named_stop_id").alias("stop_id"),
        "n_records",
    )


def count_stop_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct coordinate pairs of each stop."""
    return enrich.count_stop_coords(Tables(spark, data_dir).counts)


def collection_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each dataset's earliest and latest date."""
    return catalog.collection_window(Tables(spark, data_dir).counts)


def field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which optional fields are present in each dataset."""
    return catalog.field_presence(Tables(spark, data_dir).counts)


def gtfs_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which datasets source stop names or coordinates from GTFS."""
    tables = Tables(spark, data_dir)
    return catalog.gtfs_provenance(
        enrich.enrich_stops(tables.counts, load_feed_stops(tables))
    )


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting period used in the release for each dataset, with its record count."""
    tables = Tables(spark, data_dir)
    dataset_methods = averages.with_averaging_method(tables.datasets)
    records = averages.select_latest_period_records(
        tables.counts, dataset_methods, AveragingRules()
    )
    by_period = records.select("dataset_name", "period.*").groupBy(
        "dataset_name", *PERIOD_KEYS
    )
    return by_period.agg(F.count("*").alias("n_records"))


def record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release row's ID and the five key columns it is derived from."""
    key_cols = ["dataset_id", "stop_key", "day_type", *PERIOD_KEYS]
    return build_release_from_tables(Tables(spark, data_dir)).select(
        "record_id", *key_cols
    )
