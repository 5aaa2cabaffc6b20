"""Batch jobs exposed as queries over a data directory.

Each query runs its job end to end, writes to scratch directories and returns the stored output.
"""

import json
from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from stopflow.functions.calendar import fiscal_year, timestamp_ntz_literal
from stopflow.functions.columns import prevent_inlining, quoted
from stopflow.functions.keys import PERIOD_KEYS
from stopflow.functions.measures import MEASURES, sum_columns
from stopflow.functions.projection import ALBERS_METRES
from stopflow.functions.shapes import geometry_metrics, geometry_parts
from stopflow.operators.averages import AveragingRules
from stopflow.operators.catalog import with_settings
from stopflow.operators.geo import GEOMETRY
from stopflow.operators.release import build_stop_ridership
from stopflow.operators.standardize import (
    checked_records,
    build_quarantine,
    standardize,
    union_agencies,
)
from stopflow.plans import ledger, stages, typed_ingest, updates
from stopflow.plans.collection import run_collection, run_incremental_collection
from stopflow.plans.layers import convert_layers
from stopflow.scaling import broadcast_if_small
from stopflow.schemas import LAYER_PROPERTIES, SITES, TEXT, extend_schema, struct_of
from stopflow.session import run_concurrently
from stopflow.sinks.tabular import write_parquet
from stopflow.sources.delimited import load_catalog, load_release
from stopflow.sources.geojson import geometry_type, layer_id, unpack_layers
from stopflow.sources.geoparquet import read_geoparquet
from stopflow.sources.sheets import (
    CONVERTED_WORKBOOK_DECODERS,
    decode_files,
    has_extension,
    labelled_cells,
    explode_sheet_records,
)
from stopflow.sources.tables import Tables
from stopflow.storage import materialize, scratch_path

# Per-dataset settings for the current collection: datasets whose alias rows are duplicates, and
# the last counted day for datasets with incomplete totals.
ALIAS_RULES = {"ilmarrow_metro_counts": "copies"}
COUNTED_THROUGH = {
    "peskadune_bus_counts": date(2026, 2, 4),
    "yarrowgate_transit_counts": date(2025, 11, 20),
}


def geojson_to_geoparquet(
    spark: SparkSession, data_dir: str, crs: str = ALBERS_METRES
) -> DataFrame:
    """Convert map layers to projected GeoParquet and return metrics for each stored geometry."""
    layers_dir = scratch_path(spark, "layers")
    unpack_layers(Tables(spark, data_dir).geo_files, layers_dir)
    path = convert_layers(
        spark, layers_dir, LAYER_PROPERTIES, scratch_path(spark, "map"), crs
    )
    features = read_geoparquet(spark, path).withColumn(
        "parts", prevent_inlining(geometry_parts(F.col(GEOMETRY)))
    )
    metrics = geometry_metrics(geometry_type(), F.col("parts"))
    return features.withColumns(metrics).select(
        layer_id(), *LAYER_PROPERTIES.names, geometry_type(), *metrics
    )


def standardize_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all count files into the typed long table and write the quarantine table."""
    tables = Tables(spark, data_dir)
    target = scratch_path(spark, "standardized")
    return stages.standardize_stage(tables.uploads, tables.datasets, target).drop(
        "received_at"
    )


def submission_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected files and invalid records and return counts by file and reason."""
    tables = Tables(spark, data_dir)
    rejects = build_quarantine(checked_records(tables.uploads, tables.datasets))
    quarantine = stages.store(rejects, scratch_path(spark, "quarantine"))
    by_reason = quarantine.groupBy("file_id", "reason", "dataset_name", "file_name")
    return by_reason.agg(F.count("*").alias("n"))


def enrich_stop_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the GTFS-enriched long table and return each stop with its resolved attributes."""
    tables = Tables(spark, data_dir)
    target = scratch_path(spark, "enriched")
    stops = stages.enrich_stage(
        tables.counts, tables.datasets, tables.gtfs_stops, target
    )
    return stops.drop("filled_from")


def avg_daily_stop_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main release table: latest-period average daily ridership by stop and day type."""
    tables = Tables(spark, data_dir)
    target = scratch_path(spark, "release")
    rules = AveragingRules(tables.holidays)
    return stages.release_stage(
        tables.counts, tables.datasets, tables.gtfs_stops, rules, target
    )


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the release catalog with each dataset's declared and derived metadata."""
    tables = Tables(spark, data_dir)
    target = scratch_path(spark, "catalog")
    return stages.catalog_stage(
        tables.counts, tables.datasets, tables.gtfs_stops, target
    )


def publish_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both release tables as CSV, reload them and return validation metrics per dataset."""
    tables = Tables(spark, data_dir)
    base_dir = scratch_path(spark, "publication")
    inputs = (
        tables.counts,
        tables.datasets,
        tables.gtfs_stops,
        AveragingRules(tables.holidays),
    )
    stages.private_stage(*inputs, f"{base_dir}/private")
    stages.publish_stage(spark, f"{base_dir}/private", f"{base_dir}/public")

    published = load_release(spark, f"{base_dir}/public/{stages.PUBLIC_RELEASE}")
    metrics = published.groupBy("dataset_id").agg(
        F.count("*").alias("n_records"),
        F.min("stop_id").alias("min_stop_id"),
        F.max("stop_name").alias("max_stop_name"),
        F.sum("avg_daily_boardings").alias("sum_boardings"),
    )
    catalog_cols = [
        "organization_name",
        "notes",
        "end_date_collected",
        "stop_coords_from_gtfs",
    ]
    return (
        load_catalog(spark, f"{base_dir}/public/{stages.PUBLIC_CATALOG}")
        .select("dataset_id", *catalog_cols)
        .join(metrics, "dataset_id", "left")
        .fillna({"n_records": 0})
    )


def replace_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite stored counts with each dataset's latest fiscal year and summarize the result."""
    target = scratch_path(spark, "counts")
    partition_cols = ["dataset_name", "fiscal_year"]
    counts = Tables(spark, data_dir).counts.withColumn(
        "fiscal_year", fiscal_year("end_date")
    )
    write_parquet(counts, target, partition_cols)

    latest_years = counts.groupBy("dataset_name").agg(
        F.max("fiscal_year").alias("fiscal_year")
    )
    latest_counts = counts.join(
        broadcast_if_small(materialize(latest_years, "latest")),
        partition_cols,
        "left_semi",
    )
    write_parquet(latest_counts, target, partition_cols)
    stored = spark.read.schema(counts.schema).parquet(target)
    return stored.groupBy(*partition_cols).agg(
        F.count("*").alias("n_records"), *sum_columns("boardings")
    )


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads in two runs, split at the median arrival time, and return the ledger."""
    tables = Tables(spark, data_dir)
    store = scratch_path(spark, "incremental")
    median_received_at = tables.uploads.agg(
        F.percentile_approx("received_at", 0.5)
    ).first()[0]
    for cutoff in (median_received_at, None):
        ledger.load_new_files(
            tables.path("agency_files"), tables.datasets, store, cutoff
        )
    return ledger.read_ledger(spark, store).drop("file_name", "received_at")


def merge_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded records into the stored counts and summarize by dataset and period."""
    tables = Tables(spark, data_dir)
    table = updates.long_table(tables.counts.sparkSession, scratch_path(spark, "long"))
    updates.store_counts(tables.counts, table)
    updates.upsert_counts(
        materialize(standardize(tables.uploads, tables.datasets), "new"), table
    )
    origins = ("kept", "updated", "inserted")
    count_aggs = [
        F.count_if(F.col("origin") == origin).alias(f"n_{origin}") for origin in origins
    ]
    return (
        table.read()
        .groupBy("dataset_name", *PERIOD_KEYS)
        .agg(*count_aggs, *sum_columns(*MEASURES))
    )


def refresh_release(
    spark: SparkSession, data_dir: str, released_at: datetime = datetime(2025, 11, 1)
) -> DataFrame:
    """Build the release as of ``released_at``, apply later submissions and return the changes."""
    tables = Tables(spark, data_dir)
    base_dir = scratch_path(spark, "refresh")
    inputs = tables.datasets, tables.gtfs_stops, AveragingRules(tables.holidays)
    table = updates.release_table(tables.counts.sparkSession, f"{base_dir}/release")
    is_before_release = F.col("received_at") < timestamp_ntz_literal(released_at)
    updates.store_release(
        build_stop_ridership(tables.counts.filter(is_before_release), *inputs), table
    )
    return updates.refresh_stored_release(
        tables.counts, *inputs, table, f"{base_dir}/changes", since=released_at
    )


def feed_stop_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the GTFS stop history, merge in the latest snapshot and return the result."""
    gtfs_stops = Tables(spark, data_dir).gtfs_stops
    table = updates.stop_history_table(spark, scratch_path(spark, "stop-history"))
    latest_date = gtfs_stops.agg(F.max("gtfs_snapshot_date")).first()[0]
    is_latest = F.col("gtfs_snapshot_date") == latest_date
    updates.merge_snapshots(gtfs_stops.filter(~is_latest), table)
    updates.merge_snapshots(gtfs_stops.filter(is_latest), table)
    return table.read().drop("seen_in", table.partition_column)
