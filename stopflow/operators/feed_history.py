"""Type 2 slowly changing dimension (SCD2) of GTFS stop names and coordinates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stopflow.operators.feeds import (
    FEED,
    SNAPSHOT_KEY,
    STOP_DETAILS,
    build_snapshot_calendar,
    deduplicate_snapshot_stops,
)
from stopflow.scaling import broadcast_if_small
from stopflow.schemas import DATE, DOUBLE, INT, TEXT, struct_of
from stopflow.storage import materialize

# valid_to is exclusive and null for current versions; seen_in lists the version's snapshot dates.
STOP_VERSIONS = struct_of(
    gtfs_dataset_name=TEXT,
    stop_id=TEXT,
    valid_from=DATE,
    valid_to=DATE,
    version_no=INT,
    stop_name=TEXT,
    stop_lat=DOUBLE,
    stop_lon=DOUBLE,
    seen_in=ArrayType(DATE),
)


def _get_merged_snapshots(history: DataFrame) -> DataFrame:
    date_runs = history.select(FEED, "seen_in").distinct()
    return date_runs.select(FEED, F.explode("seen_in")).toDF(*SNAPSHOT_KEY).distinct()


def filter_unmerged_stops(history: DataFrame, gtfs_stops: DataFrame) -> DataFrame:
    """Return stops from snapshots not yet merged into the history, regardless of snapshot date."""
    merged_snapshots = materialize(_get_merged_snapshots(history), "merged")
    return gtfs_stops.join(
        broadcast_if_small(merged_snapshots), SNAPSHOT_KEY, "left_anti"
    )


def _split_date_runs(seen_in_col: str, new_dates_col: str) -> Column:
    """Split a date array wherever a new snapshot date falls between two of its elements."""

    def count_new_dates_before(date: Column) -> Column:
        return F.size(F.filter(new_dates_col, lambda new_date: new_date < date))

    run_ids = F.array_distinct(F.transform(seen_in_col, count_new_dates_before))
    return F.transform(
        run_ids,
        lambda run_id: F.filter(
            seen_in_col, lambda date: count_new_dates_before(date) == run_id
        ),
    )


def apply_snapshots(history: DataFrame, new_stops: DataFrame) -> DataFrame:
    """Merge new snapshots, including late-arriving ones, into a possibly empty history.

    Existing versions are split wherever a new snapshot falls within them. Each resulting interval
    and each new stop record is valid until the feed's next snapshot. Contiguous intervals with the
    same name and coordinates are then merged into one version.
    """
    new_snapshots = materialize(
        new_stops.select(*SNAPSHOT_KEY).distinct(), "new-snapshots"
    )
    calendar = build_snapshot_calendar(
        _get_merged_snapshots(history).union(new_snapshots)
    )
    new_dates = new_snapshots.groupBy(FEED).agg(
        F.collect_list("gtfs_snapshot_date").alias("new_dates")
    )
    stop_cols = [FEED, "stop_id", *STOP_DETAILS]
    existing_versions = history.join(
        broadcast_if_small(new_dates, new_snapshots), FEED, "left"
    ).select(
        *stop_cols, "seen_in", F.coalesce("new_dates", F.array()).alias("new_dates")
    )
    split_versions = existing_versions.select(
        *stop_cols, F.explode(_split_date_runs("seen_in", "new_dates")).alias("seen_in")
    )
    stop_window = Window.partitionBy("stop_id", FEED).orderBy("valid_from")
    details = F.struct(*STOP_DETAILS)
    is_contiguous = F.lag("next_date").over(stop_window) == F.col("valid_from")
    starts_version = F.when(
        is_contiguous & (F.lag(details).over(stop_window) == details), 0
    ).otherwise(1)
    return (
        split_versions.union(
            deduplicate_snapshot_stops(new_stops).select(
                *stop_cols, F.array("gtfs_snapshot_date")
            )
        )
        .withColumns(
            {
                "valid_from": F.array_min("seen_in"),
                "gtfs_snapshot_date": F.array_max("seen_in"),
            }
        )
        .join(calendar, SNAPSHOT_KEY)
        .withColumn("starts_version", starts_version)
        .withColumn("version_no", F.sum("starts_version").over(stop_window).cast("int"))
        .groupBy(*stop_cols, "version_no")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("next_date", "valid_from").alias("valid_to"),
            F.sort_array(F.flatten(F.collect_list("seen_in"))).alias("seen_in"),
        )
        .select(*STOP_VERSIONS.names)
    )
