"""Deduplicate GTFS stops by ID to prevent join fan-out from inflating ridership."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopflow.functions.geometry import has_coordinates, is_in_region
from stopflow.functions.keys import name_key
from stopflow.functions.projection import position
from stopflow.scaling import broadcast_if_small
from stopflow.storage import materialize

FEED = "gtfs_dataset_name"
SNAPSHOT_KEY = [FEED, "gtfs_snapshot_date"]
STOP_DETAILS = ["stop_name", "stop_lat", "stop_lon"]


def _deduplicate_by_stop_id(stops: DataFrame, group_cols: list[str]) -> DataFrame:
    """Deduplicate stop IDs per group, keeping the minimum name and minimum complete coordinates."""
    return (
        stops.groupBy("stop_id", *group_cols)
        .agg(
            F.min("stop_name").alias("stop_name"),
            F.min(F.when(has_coordinates(), F.struct("stop_lat", "stop_lon"))).alias(
                "pair"
            ),
            F.count("*").alias("n_source_rows"),
        )
        .select(*group_cols, "stop_id", "stop_name", "pair.*", "n_source_rows")
    )


def deduplicate_snapshot_stops(gtfs_stops: DataFrame) -> DataFrame:
    """Return one row per feed, snapshot date and stop ID."""
    return _deduplicate_by_stop_id(gtfs_stops, SNAPSHOT_KEY).drop("n_source_rows")


def select_feed_stops(datasets: DataFrame, gtfs_stops: DataFrame) -> DataFrame:
    """Return one row per dataset and stop ID from each dataset's declared feed snapshot."""
    dataset_snapshots = broadcast_if_small(
        datasets.select("dataset_name", *SNAPSHOT_KEY)
    )
    return _deduplicate_by_stop_id(
        gtfs_stops.join(dataset_snapshots, SNAPSHOT_KEY), ["dataset_name"]
    )


def summarize_feed_names(feed_stops: DataFrame) -> DataFrame:
    """Return the feed stop count and minimum stop ID for each dataset and non-null name key."""
    return (
        feed_stops.groupBy(name_key().alias("stop_key"), "dataset_name")
        .agg(F.count("*").alias("n_named"), F.min("stop_id").alias("named_stop_id"))
        .filter(F.col("stop_key").isNotNull())
    )


def flag_unique_names(feed_stops: DataFrame) -> DataFrame:
    """Add ``name_is_unique``, true when a feed stop's name key is unique within its dataset."""
    unique_name_stops = (
        summarize_feed_names(feed_stops)
        .filter(F.col("n_named") == 1)
        .select("dataset_name", F.col("named_stop_id").alias("stop_id"), "n_named")
    )
    joined = feed_stops.join(unique_name_stops, ["dataset_name", "stop_id"], "left")
    return joined.select(
        *feed_stops.columns, F.col("n_named").isNotNull().alias("name_is_unique")
    )


def build_snapshot_calendar(gtfs_stops: DataFrame) -> DataFrame:
    """Build a lookup of each feed's snapshot dates with ``previous_date`` and ``next_date``.

    The lookup is materialized so its size is known and it can be broadcast if small, which avoids
    shuffling the stops by feed.
    """
    feed_window = Window.partitionBy(FEED).orderBy("gtfs_snapshot_date")
    adjacent_dates = {
        "previous_date": F.lag("gtfs_snapshot_date").over(feed_window),
        "next_date": F.lead("gtfs_snapshot_date").over(feed_window),
    }
    calendar = gtfs_stops.select(*SNAPSHOT_KEY).distinct().withColumns(adjacent_dates)
    return broadcast_if_small(materialize(calendar, "snapshots"))


def get_latest_located_stops(gtfs_stops: DataFrame) -> DataFrame:
    """Return in-region stops from each feed's latest snapshot, with their ``position``."""
    latest_snapshots = build_snapshot_calendar(gtfs_stops).filter(
        F.col("next_date").isNull()
    )
    stops = deduplicate_snapshot_stops(
        gtfs_stops.join(latest_snapshots, SNAPSHOT_KEY, "left_semi")
    )
    return stops.filter(is_in_region()).select(FEED, "stop_id", position())
