"""Incremental updates for the long table, the release and the GTFS stop history.

Each job is idempotent and rewrites only the affected partitions.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow import schemas, storage
from stopflow.functions.calendar import timestamp_ntz_literal
from stopflow.functions.keys import PERIOD_KEYS, SERVICE_KEYS, hash_partition_key
from stopflow.functions.measures import AVERAGES
from stopflow.operators.averages import AveragingRules
from stopflow.operators.catalog import attach_catalog
from stopflow.operators.feed_history import (
    STOP_VERSIONS,
    apply_snapshots,
    filter_unmerged_stops,
)
from stopflow.operators.feeds import FEED, STOP_DETAILS
from stopflow.operators.release import build_stop_ridership
from stopflow.operators.versions import (
    HASHED_IDENTITY,
    keep_latest_versions,
    with_identity,
)
from stopflow.scaling import (
    broadcast_if_small,
    salted_left_join,
    hint_sort_merge,
    create_sized_session,
)
from stopflow.schemas import DATE, DOUBLE, TEXT, extend_schema, struct_of
from stopflow.sinks.stored_table import StoredTable
from stopflow.sinks.tabular import write_parquet

RECORD_KEY = ["dataset_id", "stop_key", "day_type", *PERIOD_KEYS]

_DATASET_PERIOD_KEY = ["dataset_name", *PERIOD_KEYS]

CHANGE_LOG = struct_of(
    dataset_id=TEXT,
    stop_key=TEXT,
    day_type=TEXT,
    start_date=DATE,
    end_date=DATE,
    change_type=TEXT,
    old_boardings=DOUBLE,
    new_boardings=DOUBLE,
)

# Averages within this absolute tolerance are treated as unchanged.
AVERAGE_TOLERANCE = 1e-6


def long_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the long table. A row's ``origin`` is ``kept``, ``updated`` or ``inserted``."""
    schema = extend_schema(schemas.LONG_TABLE, origin=TEXT, dataset_month=TEXT)
    sized_spark = create_sized_session(spark, storage.get_size_bytes(spark, path))
    return StoredTable(sized_spark, path, schema, "dataset_month")


def _dataset_month() -> Column:
    """Build the partition key, per dataset so one agency's late data never rewrites another's."""
    return F.concat_ws(
        "_", hash_partition_key("dataset_name"), F.trunc("end_date", "month")
    )


def _build_partition_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup from dataset and period to the ``dataset_month`` partition key."""
    periods = df.select(*_DATASET_PERIOD_KEY).distinct()
    return storage.materialize(
        periods.withColumn("dataset_month", _dataset_month()), "periods"
    )


def _with_dataset_month(df: DataFrame, partition_lookup: DataFrame) -> DataFrame:
    """Add ``dataset_month`` from ``partition_lookup``, which is cheaper than hashing every row."""
    joined = df.drop("dataset_month").join(
        broadcast_if_small(partition_lookup), _DATASET_PERIOD_KEY, "left"
    )
    return joined.withColumn(
        "dataset_month", F.coalesce("dataset_month", _dataset_month())
    )


def store_counts(counts: DataFrame, table: StoredTable) -> None:
    """Initialize the long table from historical counts."""
    initial_rows = counts.withColumns({"file_id": F.lit(None), "origin": F.lit("kept")})
    table.create(_with_dataset_month(initial_rows, _build_partition_lookup(counts)))


def _find_matched_identities(
    existing_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Return identities in both inputs, with row counts and the file that first inserted them."""
    inserted_from = F.max(F.when(F.col("origin") == "inserted", F.col("file_id")))
    existing_keys = (
        with_identity(existing_rows)
        .groupBy(*HASHED_IDENTITY)
        .agg(F.count("*").alias("n_stored"), inserted_from.alias("inserted_from"))
    )
    incoming_keys = (
        with_identity(new_rows)
        .groupBy(*HASHED_IDENTITY)
        .agg(F.count("*").alias("n_sent"))
    )
    matched_keys = existing_keys.join(
        hint_sort_merge(incoming_keys), HASHED_IDENTITY
    ).withColumn("is_resent", F.lit(True))
    return storage.materialize(matched_keys, "resent")


def upsert_counts(new_rows: DataFrame, table: StoredTable) -> None:
    """Upsert standardized rows, replacing all rows of an identity with those from its latest file.

    Existing rows are matched by identity only for the periods present in ``new_rows``.
    """
    partition_lookup = _build_partition_lookup(new_rows)
    affected_partitions = table.partitions_of(partition_lookup)
    existing_rows = table.read(affected_partitions)
    candidates, unaffected = (
        existing_rows.join(
            broadcast_if_small(partition_lookup), _DATASET_PERIOD_KEY, how
        )
        for how in ("left_semi", "left_anti")
    )
    matched_keys = _find_matched_identities(candidates, new_rows)

    def flag_matches(df: DataFrame, count_column: str) -> DataFrame:
        return salted_left_join(
            with_identity(df), matched_keys, HASHED_IDENTITY, count_column
        )

    is_insert = F.col("is_resent").isNull() | (
        F.col("inserted_from") == F.col("file_id")
    )
    upserts = _with_dataset_month(
        flag_matches(keep_latest_versions(new_rows), "n_sent"), partition_lookup
    ).withColumn("origin", F.when(is_insert, "inserted").otherwise("updated"))
    unmatched = flag_matches(candidates, "n_stored").filter(F.col("is_resent").isNull())
    parts = (part.to(table.schema) for part in (unaffected, unmatched, upserts))
    table.replace(affected_partitions, reduce(DataFrame.union, parts))


def release_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the release table, partitioned by service because services are independent."""
    schema = extend_schema(schemas.RELEASE, stop_key=TEXT, service_key=TEXT)
    return StoredTable(spark, path, schema, "service_key")


def _with_service_key(df: DataFrame) -> DataFrame:
    return df.withColumn("service_key", hash_partition_key(*SERVICE_KEYS))


def store_release(release: DataFrame, table: StoredTable) -> None:
    """Initialize the release table from the output of ``build_stop_ridership``."""
    table.create(_with_service_key(release))


def compare_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two releases into ``old``, ``new`` and ``change_type`` (null if unchanged) columns."""
    before, after = F.col("old"), F.col("new")
    is_unchanged = F.lit(True)
    for name in STOP_DETAILS:
        is_unchanged &= before[name].eqNullSafe(after[name])
    for name in AVERAGES:
        is_close = F.abs(before[name] - after[name]) <= AVERAGE_TOLERANCE
        is_unchanged &= before[name].eqNullSafe(after[name]) | is_close
    change_type = (
        F.when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .when(is_unchanged, None)
        .otherwise("updated")
    )
    joined = old.select(*RECORD_KEY, F.struct("*").alias("old")).join(
        new.select(*RECORD_KEY, F.struct("*").alias("new")), RECORD_KEY, "full"
    )
    return joined.withColumn("change_type", change_type)


def refresh_stored_release(
    counts: DataFrame,
    datasets: DataFrame,
    gtfs_stops: DataFrame,
    rules: AveragingRules,
    table: StoredTable,
    log_folder: str,
    since: datetime | None = None,
) -> DataFrame:
    """Refresh the release table from ``counts``; write and return the change log.

    If ``since`` is set, only services with counts received at or after that time are recomputed.
    """
    datasets = _with_service_key(datasets)
    if since is None:
        service_keys = {
            *table.partitions_of(datasets),
            *table.partitions_of(table.read()),
        }
    else:
        recent_counts = counts.filter(
            F.col("received_at") >= timestamp_ntz_literal(since)
        )
        service_keys = table.partitions_of(
            attach_catalog(recent_counts, datasets, ["service_key"], "inner")
        )
        datasets = datasets.filter(F.col("service_key").isin(service_keys))
        counts = attach_catalog(counts, datasets, [], "left_semi")
    new_release = _with_service_key(
        build_stop_ridership(counts, datasets, gtfs_stops, rules)
    )
    diff = storage.materialize(
        compare_releases(table.read(service_keys), new_release), "compared"
    )

    boardings = {
        f"{side}_boardings": F.col(side)["avg_daily_boardings"]
        for side in ("old", "new")
    }
    changes = (
        diff.filter(F.col("change_type").isNotNull())
        .withColumns(boardings)
        .to(CHANGE_LOG)
    )
    if not changes.isEmpty():
        version = table.version() + 1
        write_parquet(changes, f"{log_folder}/refresh={version}")
        table.replace(
            service_keys, diff.filter(F.col("new").isNotNull()).select("new.*"), version
        )
    return changes


def stop_history_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the GTFS stop history table, partitioned by feed."""
    return StoredTable(
        spark, path, extend_schema(STOP_VERSIONS, feed_key=TEXT), "feed_key"
    )


def merge_snapshots(gtfs_stops: DataFrame, table: StoredTable) -> None:
    """Merge new snapshots into the stop history. Snapshots may arrive out of order."""
    new_stops = filter_unmerged_stops(table.read(), gtfs_stops)
    feed_key = hash_partition_key(FEED).alias("feed_key")
    if affected_partitions := table.partitions_of(
        new_stops.select(FEED).distinct().select(feed_key)
    ):
        table.replace(
            affected_partitions,
            apply_snapshots(table.read(affected_partitions), new_stops).select(
                "*", feed_key
            ),
        )
