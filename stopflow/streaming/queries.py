"""Queries that replay a table through a streaming job and return the stored result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow.functions.keys import PERIOD_KEYS, STOP_KEYS
from stopflow.functions.measures import MEASURES, sum_columns
from stopflow.operators.queries import load_feed_stops
from stopflow.sources.tables import Tables
from stopflow.storage import scratch_path
from stopflow.streaming import counts, submissions, taps
from stopflow.streaming.runner import replay_table

_STOP_PERIOD = ["dataset_name", "stop_id", "stop_name", *PERIOD_KEYS]
_TAP = ["tap_id", "dataset_name", "tapped_at", "stop_id"]


def stream_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize agency files as they arrive and return catalog statistics per dataset."""
    tables = Tables(spark, data_dir)
    store = scratch_path(spark, "submissions")
    uploads = replay_table(tables, "agency_files")
    submissions.start_submissions(uploads, tables.datasets, store).awaitTermination()
    fields = ("stop_id", "stop_name", "stop_lat", "alightings", "ridership")
    stats_df = submissions.dataset_stats_table(spark, store).read()
    return stats_df.select(
        "dataset_name",
        "n_files",
        "n_records",
        "start_date_collected",
        "end_date_collected",
        *(f"{field}_exists" for field in fields),
        "boardings",
    )


def stream_tap_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fare transactions per stop and hour as they arrive."""
    tables = Tables(spark, data_dir)
    store = scratch_path(spark, "hourly")
    stream_df = replay_table(tables, "fare_taps", [*_TAP, "riders"])
    taps.start_hourly(stream_df, store).awaitTermination()
    return taps.hourly_table(spark, store).read().drop("service_date")


def stream_tap_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's fare transactions into journeys as they arrive."""
    tables = Tables(spark, data_dir)
    store = scratch_path(spark, "journeys")
    stream_df = replay_table(tables, "fare_taps", [*_TAP, "card_id", "route_id"])
    taps.start_journeys(stream_df, store).awaitTermination()
    return taps.flatten_journeys(taps.journey_table(spark, store).read())


def stream_stop_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each stop's monthly average boardings as daily counts arrive."""
    tables = Tables(spark, data_dir)
    store = scratch_path(spark, "averages")
    stream_df = replay_table(tables, "stop_counts", [*_STOP_PERIOD, "boardings"])
    counts.start_stop_averages(
        stream_df, load_feed_stops(tables), tables.holidays, store
    ).awaitTermination()
    return counts.averages_table(spark, store).read().drop("boardings", "days")


def stream_latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain only each service's latest reporting period as counts arrive."""
    tables = Tables(spark, data_dir)
    store = scratch_path(spark, "latest-period")
    stream_df = replay_table(
        tables, "stop_counts", [*_STOP_PERIOD, "day_label", *MEASURES]
    )
    counts.start_latest_period(stream_df, tables.datasets, store).awaitTermination()
    return counts.latest_period_table(spark, store).read().drop("service_key")


def stream_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate count records to their latest version and summarize them per stop."""
    tables = Tables(spark, data_dir)
    store = scratch_path(spark, "corrections")
    stream_df = replay_table(tables, "stop_counts")
    counts.start_corrections(stream_df, tables.datasets, store).awaitTermination()
    by_stop = (
        counts.current_records_table(stream_df.sparkSession, store)
        .read()
        .groupBy(*STOP_KEYS)
    )
    return by_stop.agg(
        F.count("*").alias("n_current"),
        F.sum(F.col("n_versions") - 1).alias("n_discarded"),
        *sum_columns(*MEASURES),
    )
