"""First-stage aggregations of the long-format counts table.

Each is a hash aggregation with a map-side combine. The output has at most one row per stop and date
or period, so per-stop windows and joins are bounded by the number of dates, even for busy stops.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions.calendar import Holidays, day_type, normalize_day_label
from stopflow.functions.geometry import has_coordinates
from stopflow.functions.keys import PERIOD_KEYS, stop_key
from stopflow.functions.measures import (
    MEASURES,
    riders_per_transaction,
    sum_columns,
    total_ridership,
)
from stopflow.functions.text import extract_stop_id, normalize_text, strip_stop_id
from stopflow.operators.catalog import attach_catalog, with_settings
from stopflow.scaling import summary


def filter_daily_records(counts: DataFrame) -> DataFrame:
    """Keep the records that cover a single date, adding ``service_date`` and ``stop_key``."""
    return counts.filter(F.col("start_date") == F.col("end_date")).withColumns(
        {"service_date": F.col("start_date"), "stop_key": stop_key()}
    )


def filter_daily_boardings(counts: DataFrame) -> DataFrame:
    """Return the rows of ``filter_daily_records`` with non-null boardings."""
    return filter_daily_records(counts).filter(F.col("boardings").isNotNull())


def sum_boardings_by_stop_day(counts: DataFrame) -> DataFrame:
    """Sum boardings per stop and date. Dates without a value are omitted, not zero-filled."""
    by_day = filter_daily_boardings(counts).groupBy(
        "dataset_name", "stop_key", "service_date"
    )
    return by_day.agg(*sum_columns("boardings"))


def _sum_per_stop(counts: DataFrame, count_agg: Column) -> DataFrame:
    return (
        counts.groupBy("dataset_name", stop_key(), *PERIOD_KEYS, normalize_day_label())
        .agg(*sum_columns(*MEASURES), count_agg)
        .withColumn("ridership", total_ridership())
    )


def rollup_to_stop(counts: DataFrame) -> DataFrame:
    """Sum over trips, routes, directions and time bands, per stop, period and day label."""
    return _sum_per_stop(counts, F.count("*").alias("n_records"))


def rollup_time_of_day(counts: DataFrame) -> DataFrame:
    """Sum the averages of time-of-day bands into whole-day averages per stop."""
    banded = counts.withColumn("band", normalize_text("time_period")).filter(
        F.col("band").isNotNull()
    )
    return _sum_per_stop(banded, F.count_distinct("band").alias("n_bands"))


def strip_aliases(counts: DataFrame, condition: Column) -> DataFrame:
    """Split ``name [id]`` stop names where ``condition`` holds and flag them as ``is_alias``."""
    embedded_id = F.when(condition, extract_stop_id("stop_name"))
    return counts.withColumns(
        {
            "is_alias": embedded_id.isNotNull(),
            "stop_id": F.coalesce("stop_id", embedded_id),
            "stop_name": F.when(condition, strip_stop_id("stop_name")).otherwise(
                F.col("stop_name")
            ),
        }
    )


def max_sum_by_flag(measure: str, flag_col: str) -> Column:
    """Sum a measure separately over flagged and unflagged rows and return the greater sum."""
    return F.greatest(
        *(
            F.sum(F.when(condition, F.col(measure)))
            for condition in (F.col(flag_col), ~F.col(flag_col))
        )
    )


def coord_bounds_aggs() -> list[Column]:
    """Return aggregate expressions for the bounding box of complete coordinate pairs.

    The minimum and maximum are equal if there is only one distinct pair.
    """
    lat, lon = (
        F.when(has_coordinates(), F.col(axis)) for axis in ("stop_lat", "stop_lon")
    )
    return [
        F.min(lat).alias("min_lat"),
        F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"),
        F.max(lon).alias("max_lon"),
    ]


def preaggregate_counts(counts: DataFrame, datasets: DataFrame) -> DataFrame:
    """Pre-aggregate the counts for a release in a single pass. Materialize the result if reused.

    Returns one row per stop ID/name variant, period and label, with the summed measures,
    ``coord_bounds_aggs`` and ``n_records``. In datasets with an ``alias_rule``, ``name [id]`` is
    split into name and ID, and the rows are flagged ``is_copy`` if they duplicate others' values.
    """
    variant_keys = ["dataset_name", "stop_id", "stop_name"]
    aggregated = counts.groupBy(*variant_keys, *PERIOD_KEYS, "day_label").agg(
        *sum_columns(*MEASURES), *coord_bounds_aggs(), F.count("*").alias("n_records")
    )
    with_alias_rule = attach_catalog(
        aggregated, with_settings(datasets), ["alias_rule"]
    )
    stripped = strip_aliases(
        with_alias_rule, F.col("alias_rule").isin("parts", "copies")
    )
    is_copy = F.col("is_alias") & (F.col("alias_rule") == "copies")
    return stripped.withColumn("is_copy", is_copy).drop("alias_rule", "is_alias")


def collapse_stop_aliases(counts: DataFrame) -> DataFrame:
    """Sum stop boardings as both ``parts`` and ``copies`` in datasets with ``name [id]`` aliases."""
    aliased_datasets = summary(
        counts.filter(
            F.col("stop_name").endswith("]") & extract_stop_id("stop_name").isNotNull()
        )
        .select("dataset_name")
        .distinct()
    )
    variants = counts.groupBy("dataset_name", "stop_id", "stop_name", *PERIOD_KEYS).agg(
        *sum_columns("boardings"), F.count("*").alias("n")
    )
    is_alias, n = F.col("is_alias"), F.col("n")
    return (
        strip_aliases(
            variants.join(aliased_datasets, "dataset_name", "left_semi"), F.lit(True)
        )
        .groupBy("dataset_name", stop_key(), *PERIOD_KEYS)
        .agg(
            F.min("stop_name").alias("stop_name"),
            F.sum(F.when(is_alias, 0).otherwise(n)).alias("n_plain"),
            F.sum(F.when(is_alias, n).otherwise(0)).alias("n_alias"),
            F.sum("boardings").alias("boardings_as_parts"),
            max_sum_by_flag("boardings", "is_alias").alias("boardings_as_copies"),
        )
    )


def deduplicate_taps(taps: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated, timestamped fare transactions with their dataset and ``columns``.

    Rows that share a ``tap_id`` are exact duplicates, so a plain ``distinct`` removes them.
    """
    timestamped = taps.filter(F.col("tapped_at").isNotNull())
    return timestamped.select("tap_id", "dataset_name", *columns).distinct()


def tap_count_aggs() -> list[Column]:
    """Return aggregate expressions that count transactions and riders in ``deduplicate_taps``."""
    return [F.count("*").alias("n_transactions"), F.sum("riders").alias("ridership")]


def transactions_to_daily(taps: DataFrame, holidays: Holidays = ()) -> DataFrame:
    """Aggregate fare transactions to ridership per stop and local calendar day."""
    service_date = F.col("tapped_at").cast("date").alias("service_date")
    keys = ["dataset_name", "stop_id", "service_date"]
    return (
        deduplicate_taps(taps, "stop_id", service_date, riders_per_transaction())
        .groupBy(*keys)
        .agg(*tap_count_aggs())
        .select(
            *keys, day_type("service_date", holidays), "n_transactions", "ridership"
        )
    )
