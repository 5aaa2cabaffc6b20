"""Streaming jobs that maintain tables derived from the long-format counts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopflow import schemas
from stopflow.analysis.trends import MONTH_COL, aggregate_stop_months
from stopflow.functions.calendar import Holidays, day_type, normalize_day_label
from stopflow.functions.keys import (
    RECORD_KEYS,
    PERIOD_KEYS,
    SERVICE_KEYS,
    STOP_KEYS,
    hash_partition_key,
    id_key,
    stop_key,
)
from stopflow.functions.measures import MEASURES, sum_columns
from stopflow.functions.text import normalize_text
from stopflow.operators.catalog import attach_catalog
from stopflow.scaling import broadcast_if_small
from stopflow.schemas import DATE, DOUBLE, INT, LONG, TEXT, extend_schema, struct_of
from stopflow.sinks.merged_table import MergedTable
from stopflow.sinks.stored_table import StoredTable
from stopflow.storage import materialize
from stopflow.streaming import runner

MONTHLY_AVERAGES_SCHEMA = struct_of(
    dataset_name=TEXT,
    stop_key=TEXT,
    month_first_day=DATE,
    day_type=TEXT,
    gtfs_stop_name=TEXT,
    n_days=INT,
    avg_daily_boardings=DOUBLE,
    boardings=DOUBLE,
    days=LONG,
)

LATEST_PERIOD_SCHEMA = struct_of(
    dataset_name=TEXT,
    stop_key=TEXT,
    day_label=TEXT,
    start_date=DATE,
    end_date=DATE,
    n_records=LONG,
    boardings=DOUBLE,
    ridership=DOUBLE,
    service_key=TEXT,
)

CURRENT_RECORDS_SCHEMA = extend_schema(
    schemas.STOP_COUNTS, stop_key=TEXT, n_versions=LONG
)


def _merge_monthly_aggregates(parts: DataFrame) -> DataFrame:
    n_days = F.bit_count("days")
    return (
        parts.groupBy(*STOP_KEYS, MONTH_COL, "day_type")
        .agg(
            *sum_columns("boardings"),
            F.bit_or("days").alias("days"),
            F.max("gtfs_stop_name").alias("gtfs_stop_name"),
        )
        .withColumns(
            {"n_days": n_days, "avg_daily_boardings": F.col("boardings") / n_days}
        )
    )


def averages_table(spark: SparkSession, store: str) -> MergedTable:
    """Return the table of average daily boardings per stop, month and day type.

    Each row also stores the total boardings and a bitmask of the observed dates.
    """
    return MergedTable(
        spark, f"{store}/averages", MONTHLY_AVERAGES_SCHEMA, _merge_monthly_aggregates
    )


def start_stop_averages(
    counts: DataFrame,
    feed: DataFrame,
    holidays: Holidays,
    store: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start the stream that updates ``averages_table``, with stop names from ``select_feed_stops``.

    Each monthly aggregate is stored as a sum and a bitmask of dates, so a day split across
    several micro-batches is counted only once.
    """
    table = averages_table(counts.sparkSession, store)
    names = feed.select("dataset_name", id_key(), "stop_name").toDF(
        *STOP_KEYS, "gtfs_stop_name"
    )
    names = materialize(names, "feed-names")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        monthly_df = aggregate_stop_months(
            batch_df, day_type("service_date", holidays)
        ).join(names, STOP_KEYS, "left")
        table.upsert(
            monthly_df.withColumns(
                dict.fromkeys(["n_days", "avg_daily_boardings"], F.lit(None))
            ),
            batch_id,
        )

    return runner.start(counts, write_batch, f"{store}/checkpoint", every)


def latest_period_table(spark: SparkSession, store: str) -> StoredTable:
    """Return the table of totals per stop and day label for each service's latest period."""
    return StoredTable(
        spark, f"{store}/latest_period", LATEST_PERIOD_SCHEMA, "service_key"
    )


def start_latest_period(
    counts: DataFrame, datasets: DataFrame, store: str, every: str | None = None
) -> StreamingQuery:
    """Start the stream that updates ``latest_period_table`` for non-daily datasets.

    The table is the only state, so nothing is retained once a superseded period is deleted.
    """
    table = latest_period_table(counts.sparkSession, store)
    period_datasets = datasets.filter(F.col("reporting_unit") != "day")
    service_key = hash_partition_key(*SERVICE_KEYS).alias("service_key")
    group_keys = ["service_key", *STOP_KEYS, "day_label", *PERIOD_KEYS]
    measures = ["boardings", "ridership"]

    def aggregate_latest_period(df: DataFrame) -> DataFrame:
        latest = (
            df.groupBy("service_key")
            .agg(F.max(F.struct("end_date", "start_date")).alias("period"))
            .select("service_key", "period.*")
        )
        current_df = df.join(
            broadcast_if_small(latest, datasets), latest.columns, "left_semi"
        )
        return current_df.groupBy(*group_keys).agg(*sum_columns("n_records", *measures))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = (
            attach_catalog(batch_df, period_datasets, [service_key], "inner")
            .groupBy(*group_keys)
            .agg(F.count("*").alias("n_records"), *sum_columns(*measures))
        )
        batch_totals, service_keys = table.hold(batch_totals)
        table.replace(
            service_keys,
            aggregate_latest_period(table.read(service_keys).union(batch_totals)),
            batch_id,
        )

    valid_df = counts.filter(F.col("start_date") <= F.col("end_date"))
    keyed_df = valid_df.select(
        "dataset_name", stop_key(), normalize_day_label(), *PERIOD_KEYS, *measures
    )
    return runner.start(keyed_df, write_batch, f"{store}/checkpoint", every)


def current_records_table(spark: SparkSession, store: str) -> MergedTable:
    """Return the table of each count record's latest version and number of versions seen."""
    return MergedTable(
        spark, f"{store}/current_records", CURRENT_RECORDS_SCHEMA, _get_latest_versions
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the most recently received row per record key, breaking ties by largest measures."""
    other_columns = ["stop_id", "stop_name", "stop_lat", "stop_lon", "route_name"]
    return (
        versions.groupBy(*RECORD_KEYS)
        .agg(
            F.max(F.struct("received_at", *MEASURES, *other_columns)).alias("winner"),
            *sum_columns("n_versions"),
        )
        .select("*", "winner.*")
    )


def start_corrections(
    counts: DataFrame, datasets: DataFrame, store: str, every: str | None = None
) -> StreamingQuery:
    """Start the stream that upserts count records into ``current_records_table``.

    Transaction-grain datasets are excluded because identical rows are expected there. The state
    would be as large as the data, so it is kept in the table rather than in a state store.
    """
    table = current_records_table(counts.sparkSession, store)
    transaction_datasets = datasets.filter(F.col("geographic_grain") == "transaction")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions = attach_catalog(
            batch_df, transaction_datasets, [], "left_anti"
        ).withColumns(
            {
                "stop_key": stop_key(),
                "day_label": normalize_text("day_label"),
                "n_versions": F.lit(1),
            }
        )
        table.upsert(versions, batch_id)

    return runner.start(counts, write_batch, f"{store}/checkpoint", every)
