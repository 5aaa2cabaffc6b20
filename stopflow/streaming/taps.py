"""Streaming jobs that aggregate fare transactions, handling late and duplicate records."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopflow.functions.calendar import hour_start
from stopflow.functions.columns import all_not_null
from stopflow.functions.measures import riders_per_transaction, sum_columns
from stopflow.schemas import LOCAL_TIME, LONG, TEXT, TEXT_ARRAY, struct_of
from stopflow.sinks.merged_table import MergedTable
from stopflow.streaming import runner

# Maximum gap (inclusive) between a card's consecutive taps within one journey.
TRANSFER_WINDOW = timedelta(minutes=60)

CARD_KEY = ["card_id", "dataset_name"]

HOURLY_TAPS_SCHEMA = struct_of(
    dataset_name=TEXT,
    stop_id=TEXT,
    hour_start=LOCAL_TIME,
    n_transactions=LONG,
    ridership=LONG,
)

_TAP_SCHEMA = struct_of(tapped_at=LOCAL_TIME, tap_id=LONG, stop_id=TEXT)

JOURNEYS_SCHEMA = struct_of(
    dataset_name=TEXT,
    card_id=LONG,
    first_tap=_TAP_SCHEMA,
    last_tap=_TAP_SCHEMA,
    n_taps=LONG,
    route_ids=TEXT_ARRAY,
)


def _deduplicate_taps(taps: DataFrame, *required_columns: str) -> DataFrame:
    """Drop taps with null required fields and deduplicate by ID. State holds only the tap IDs."""
    return taps.filter(all_not_null("tapped_at", *required_columns)).dropDuplicates(
        ["tap_id"]
    )


def hourly_table(spark: SparkSession, store: str) -> MergedTable:
    """Return the table of transaction and rider counts per stop and clock hour."""

    def merge_hourly_totals(hourly_df: DataFrame) -> DataFrame:
        return hourly_df.groupBy("dataset_name", "stop_id", "hour_start").agg(
            *sum_columns("n_transactions", "ridership")
        )

    return MergedTable(
        spark, f"{store}/hourly", HOURLY_TAPS_SCHEMA, merge_hourly_totals
    )


def start_hourly(
    taps: DataFrame, store: str, every: str | None = None
) -> StreamingQuery:
    """Start the stream that adds each micro-batch's totals to ``hourly_table``."""
    deduplicated_df = _deduplicate_taps(taps).withColumns(
        {
            "hour_start": hour_start("tapped_at"),
            "n_transactions": F.lit(1),
            "ridership": riders_per_transaction(),
        }
    )
    return runner.start(
        deduplicated_df,
        hourly_table(taps.sparkSession, store).upsert,
        f"{store}/checkpoint",
        every,
    )


def journey_table(spark: SparkSession, store: str) -> MergedTable:
    """Return the table with one row per journey, holding its first tap, last tap and routes."""
    return MergedTable(
        spark, f"{store}/journeys", JOURNEYS_SCHEMA, _merge_partial_journeys
    )


def _journey_start_time() -> Column:
    return F.col("first_tap.tapped_at")


def _journey_end_time() -> Column:
    return F.col("last_tap.tapped_at")


def _build_hourly_partial_journeys(taps: DataFrame) -> DataFrame:
    """Pre-aggregate taps per card and clock hour, since they always belong to the same journey."""
    tap = F.struct(*_TAP_SCHEMA.names)
    return taps.groupBy(*CARD_KEY, hour_start("tapped_at")).agg(
        F.min(tap).alias("first_tap"),
        F.max(tap).alias("last_tap"),
        F.count("*").alias("n_taps"),
        F.collect_set("route_id").alias("route_ids"),
    )


def _merge_partial_journeys(pieces: DataFrame) -> DataFrame:
    """Merge partial journeys that are within the transfer window of each other.

    Even a high-volume card has at most one partial journey per hour in each stored segment. A
    partial journey stores its distinct routes rather than a list of its taps.
    """
    window = Window.partitionBy(*CARD_KEY).orderBy("first_tap")
    previous_end = F.max(_journey_end_time()).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_journey = F.when(
        _journey_start_time() <= previous_end + TRANSFER_WINDOW, 0
    ).otherwise(1)
    return (
        pieces.withColumn("starts_journey", starts_journey)
        .withColumn("journey_no", F.sum("starts_journey").over(window))
        .groupBy(*CARD_KEY, "journey_no")
        .agg(
            F.min("first_tap").alias("first_tap"),
            F.max("last_tap").alias("last_tap"),
            *sum_columns("n_taps"),
            F.array_distinct(F.flatten(F.collect_list("route_ids"))).alias("route_ids"),
        )
    )


def start_journeys(
    taps: DataFrame, store: str, every: str | None = None
) -> StreamingQuery:
    """Start the stream that updates ``journey_table``.

    A late tap can extend an existing journey or merge two journeys.
    """
    table = journey_table(taps.sparkSession, store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(_build_hourly_partial_journeys(batch_df), batch_id)

    deduplicated_df = _deduplicate_taps(taps, "card_id").select(
        *CARD_KEY, *_TAP_SCHEMA.names, "route_id"
    )
    return runner.start(deduplicated_df, write_batch, f"{store}/checkpoint", every)


def flatten_journeys(journeys: DataFrame) -> DataFrame:
    """Flatten ``journey_table`` rows into top-level time, stop and count columns."""
    return journeys.select(
        "dataset_name",
        "card_id",
        _journey_start_time().alias("started_at"),
        _journey_end_time().alias("ended_at"),
        F.col("first_tap.stop_id").alias("first_stop_id"),
        F.col("last_tap.stop_id").alias("last_stop_id"),
        "n_taps",
        F.size("route_ids").cast("long").alias("n_routes"),
    )
