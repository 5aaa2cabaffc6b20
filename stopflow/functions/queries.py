"""Queries that apply each column function to a data folder so its output can be inspected."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow.functions import calendar, keys, measures, text
from stopflow.functions.keys import PERIOD_KEYS
from stopflow.operators.catalog import attach_catalog
from stopflow.sources.sheets import decode_files, is_first_block
from stopflow.sources.tables import Tables


def _count_records(counts: DataFrame, *group_cols: Column | str) -> DataFrame:
    return counts.groupBy("dataset_name", *group_cols).agg(
        F.count("*").alias("n_records")
    )


def snakecase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each header in the agency files with its normalized name and occurrence count."""
    files = decode_files(Tables(spark, data_dir).uploads, []).filter(is_first_block())
    headers = files.select(F.explode("header").alias("header"))
    by_header = headers.groupBy(
        "header", text.clean_header(F.col("header")).alias("column_name")
    )
    return by_header.agg(F.count("*").alias("n_columns"))


def extract_stop_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each reported stop name into its base name and optional trailing ID."""
    return _count_records(Tables(spark, data_dir).counts, "stop_name").withColumns(
        {
            "bare_name": text.strip_stop_id("stop_name"),
            "embedded_id": text.extract_stop_id("stop_name"),
        }
    )


def dataset_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public ID of each dataset that has counts."""
    return _count_records(Tables(spark, data_dir).counts).select(keys.dataset_id(), "*")


def day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per dataset and day type (by date if single-day, otherwise by label)."""
    tables = Tables(spark, data_dir)
    by_date = calendar.day_type("start_date", tables.holidays)
    by_label = calendar.label_day_type(calendar.normalize_day_label())
    is_single_day = F.col("start_date") == F.col("end_date")
    return _count_records(
        tables.counts,
        F.when(is_single_day, by_date).otherwise(by_label).alias("day_type"),
    )


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by starting day, month or fiscal year, leaving custom periods unchanged."""
    tables = Tables(spark, data_dir)
    bounds_by_unit = [
        F.when(
            F.col("reporting_unit") == unit, calendar.period_bounds("start_date", unit)
        )
        for unit in ("day", "month", "fiscal_year")
    ]
    bounds = F.coalesce(*bounds_by_unit, calendar.make_period(*PERIOD_KEYS))
    counts_with_unit = attach_catalog(
        tables.counts, tables.datasets, ["reporting_unit"]
    )
    return _count_records(
        counts_with_unit, *(bounds[name].alias(name) for name in PERIOD_KEYS)
    )


def days_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days covered by each reported period and day label."""
    tables = Tables(spark, data_dir)
    n_days = calendar.days_in_period(
        *map(F.col, [*PERIOD_KEYS, "day_label"]), tables.holidays
    )
    return _count_records(
        tables.counts, *PERIOD_KEYS, calendar.normalize_day_label()
    ).withColumn("n_days", n_days)


def total_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's reported ridership, falling back to boardings plus alightings."""
    columns = ["dataset_name", *PERIOD_KEYS, "boardings", "alightings"]
    return Tables(spark, data_dir).counts.select(*columns, measures.total_ridership())


def avg_daily_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the averaging method for each dataset that has counts, or null if none applies."""
    tables = Tables(spark, data_dir)
    return attach_catalog(
        _count_records(tables.counts), tables.datasets, [measures.avg_daily_method()]
    )
