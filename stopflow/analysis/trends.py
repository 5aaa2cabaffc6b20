"""Time series analyses of daily boardings.

Daily windows are partitioned by stop over ``sum_boardings_by_stop_day``, so each partition has at
most one row per date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopflow.functions.calendar import (
    Holidays,
    day_bit,
    day_type,
    days_in_period,
    is_holiday,
    month_start,
    normalize_day_label,
)
from stopflow.functions.columns import all_not_null
from stopflow.functions.keys import PERIOD_KEYS, SERVICE_KEYS, STOP_KEYS, stop_key
from stopflow.functions.measures import safe_divide, sum_columns
from stopflow.functions.text import normalize_text
from stopflow.operators.catalog import attach_catalog
from stopflow.operators.counts import filter_daily_boardings, sum_boardings_by_stop_day
from stopflow.scaling import summary

MONTH_COL = "month_first_day"


def aggregate_stop_months(counts: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Sum boardings per stop and month, recording the observed dates in the ``days`` bitmask."""
    by_month = filter_daily_boardings(counts).groupBy(
        *STOP_KEYS, *extra_group_cols, month_start("service_date")
    )
    return by_month.agg(
        *sum_columns("boardings"), F.bit_or(day_bit("service_date")).alias("days")
    )


def monthly_stop_averages(counts: DataFrame, holidays: Holidays) -> DataFrame:
    """Compute mean daily boardings per stop, day type and month, for batch or streaming input."""
    n_days = F.bit_count("days")
    return aggregate_stop_months(counts, day_type("service_date", holidays)).select(
        *STOP_KEYS,
        "day_type",
        MONTH_COL,
        n_days.alias("n_days"),
        (F.col("boardings") / n_days).alias("avg_boardings"),
    )


def year_over_year(counts: DataFrame, holidays: Holidays) -> DataFrame:
    """Compare each stop's monthly average with the same month of the previous year."""
    month_number = F.year(MONTH_COL) * 12 + F.month(MONTH_COL)
    prior_year_window = (
        Window.partitionBy(*STOP_KEYS, "day_type")
        .orderBy(month_number)
        .rangeBetween(-12, -12)
    )
    return (
        monthly_stop_averages(counts, holidays)
        .withColumn(
            "prior_avg_boardings", F.max("avg_boardings").over(prior_year_window)
        )
        .withColumn("growth_ratio", safe_divide("avg_boardings", "prior_avg_boardings"))
    )


def monthly_boardings_rollup(counts: DataFrame, datasets: DataFrame) -> DataFrame:
    """Sum boardings by organization, service and month, with subtotals and exact distinct counts.

    Each stop belongs to one service, so stop counts are additive if each stop is counted only in
    its first month. Dates are merged as bitmasks. All rollup levels can therefore be derived from
    one aggregate per service and month.
    """
    is_first_month = F.col(MONTH_COL) == F.min(MONTH_COL).over(
        Window.partitionBy(*STOP_KEYS)
    )
    service_months = (
        attach_catalog(aggregate_stop_months(counts), datasets, SERVICE_KEYS, "inner")
        .withColumn("is_first_month", is_first_month)
        .groupBy(*SERVICE_KEYS, MONTH_COL)
        .agg(
            *sum_columns("boardings"),
            F.bit_or("days").alias("days"),
            F.count("*").alias("n_stops"),
            F.count_if("is_first_month").alias("n_new_stops"),
        )
    )
    rollup_keys = [*SERVICE_KEYS, MONTH_COL]
    rolled_up = (
        service_months.withColumn("calendar_month", F.unix_date(MONTH_COL))
        .groupingSets(
            [["calendar_month", *rollup_keys[:depth]] for depth in range(4)],
            "calendar_month",
            *rollup_keys,
        )
        .agg(
            *sum_columns("boardings", "n_stops", "n_new_stops"),
            F.bit_or("days").alias("days"),
        )
    )
    is_month = F.col(MONTH_COL).isNotNull()
    rollup_level = (
        F.when(is_month, "month")
        .when(F.col("service_name").isNotNull(), "service")
        .when(F.col("organization_name").isNotNull(), "organization")
        .otherwise("total")
    )
    n_stops = F.when(is_month, F.col("n_stops")).otherwise(F.col("n_new_stops"))
    return (
        rolled_up.groupBy(rollup_level.alias("rollup_level"), *rollup_keys)
        .agg(
            *sum_columns("boardings"),
            F.sum(n_stops).alias("n_stops"),
            F.sum(F.bit_count("days")).alias("n_dates"),
        )
        .withColumn("boardings_per_date", F.col("boardings") / F.col("n_dates"))
    )


def rolling_stop_boardings(
    counts: DataFrame, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute trailing averages over calendar days. Missing dates are excluded, not zero-filled."""
    stop_window = Window.partitionBy(*STOP_KEYS).orderBy("day_number")
    rolling_cols = {}
    for n_days in window_sizes:
        window = stop_window.rangeBetween(1 - n_days, 0)
        rolling_cols[f"avg_{n_days}d"] = F.avg("boardings").over(window)
        rolling_cols[f"n_{n_days}d"] = F.count("*").over(window).cast("int")
    stop_days = sum_boardings_by_stop_day(counts).withColumn(
        "day_number", F.unix_date("service_date")
    )
    return stop_days.withColumns(rolling_cols).drop("day_number")


def fill_missing_days(
    counts: DataFrame, holidays: Holidays, weeks: int = 4
) -> DataFrame:
    """Fill date gaps for each stop, imputing boardings from the same weekday in nearby weeks."""
    day = F.col("service_date")
    counted = F.col("counted")
    next_day = F.lead(day).over(Window.partitionBy(*STOP_KEYS).orderBy(day))
    dense_days = (
        sum_boardings_by_stop_day(counts)
        .withColumn("last_filled", F.coalesce(F.date_sub(next_day, 1), day))
        .withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.datediff("last_filled", day)))
        )
        .select(
            *STOP_KEYS,
            F.date_add(day, "step").alias("service_date"),
            F.when(F.col("step") == 0, F.col("boardings")).alias("counted"),
        )
    )
    is_non_holiday = ~is_holiday(day, holidays)
    weekday_window = (
        Window.partitionBy(*STOP_KEYS, F.weekday(day))
        .orderBy(day)
        .rowsBetween(-weeks, weeks)
    )
    estimate = F.when(
        is_non_holiday, F.avg(F.when(is_non_holiday, counted)).over(weekday_window)
    )
    status = (
        F.when(counted.isNotNull(), "counted")
        .when(F.col("boardings").isNotNull(), "estimated")
        .otherwise("missing")
    )
    filled = dense_days.withColumn("boardings", F.coalesce(counted, estimate))
    return filled.select(*STOP_KEYS, day, "boardings", status.alias("status"))


def _aggregate_daily_boardings(counts: DataFrame, holidays: Holidays) -> DataFrame:
    by_day = filter_daily_boardings(counts).groupBy("dataset_name", "service_date")
    return by_day.agg(*sum_columns("boardings")).select(
        "*", day_type("service_date", holidays)
    )


def peak_day_per_quarter(counts: DataFrame, holidays: Holidays) -> DataFrame:
    """Compare each dataset's busiest day per quarter with the quarter's mean for that day type."""
    quarter_keys = ["dataset_name", "quarter_first_day"]
    rank_window = Window.partitionBy(*quarter_keys).orderBy(
        F.desc("boardings"), "service_date"
    )
    return (
        _aggregate_daily_boardings(counts, holidays)
        .withColumn("quarter_first_day", F.trunc("service_date", "quarter"))
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn(
            "usual",
            F.avg("boardings").over(Window.partitionBy(*quarter_keys, "day_type")),
        )
        .filter(F.col("place") == 1)
        .select(
            *quarter_keys,
            F.col("service_date").alias("peak_date"),
            "day_type",
            F.col("boardings").alias("peak_boardings"),
            F.col("usual").alias("usual_boardings"),
            safe_divide("boardings", "usual").alias("peak_ratio"),
        )
    )


def averaging_sensitivity(counts: DataFrame, holidays: Holidays) -> DataFrame:
    """Average each stop's boardings per day type using three different denominators.

    These are the stop's observed days, its dataset's observed days, and all calendar days in the
    dataset's date range.
    """
    dataset_window = Window.partitionBy("dataset_name")
    first_date = F.min("first").over(dataset_window)
    last_date = F.max("last").over(dataset_window)
    calendar_days = days_in_period(
        F.col("first"), F.col("last"), F.col("day_type"), holidays
    )
    denominators = (
        _aggregate_daily_boardings(counts, holidays)
        .groupBy("dataset_name", "day_type")
        .agg(
            F.count("*").alias("dataset_days"),
            F.min("service_date").alias("first"),
            F.max("service_date").alias("last"),
        )
        .withColumns({"first": first_date, "last": last_date})
        .withColumn("calendar_days", calendar_days)
    )
    averages = [
        (F.col("boardings") / F.col(days_col)).alias(f"avg_{days_col}")
        for days_col in ("own_days", "dataset_days", "calendar_days")
    ]
    return (
        aggregate_stop_months(counts, day_type("service_date", holidays))
        .groupBy(*STOP_KEYS, "day_type")
        .agg(*sum_columns("boardings"), F.sum(F.bit_count("days")).alias("own_days"))
        .join(summary(denominators), ["dataset_name", "day_type"])
        .select(*STOP_KEYS, "day_type", "boardings", *averages)
    )


def approx_boarding_quantiles(
    counts: DataFrame, holidays: Holidays, accuracy: int = 5000
) -> DataFrame:
    """Estimate quantiles of daily stop boardings, with a relative rank error of 1/``accuracy``."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx("boardings", list(probabilities.values()), accuracy)
    by_day_type = sum_boardings_by_stop_day(counts).groupBy(
        "dataset_name", day_type("service_date", holidays)
    )
    return by_day_type.agg(
        F.count("*").alias("n_stop_days"),
        F.min("boardings").alias("min_boardings"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        F.max("boardings").alias("max_boardings"),
    )


def time_of_day_profile(counts: DataFrame) -> DataFrame:
    """Compute each time-of-day band's share of a stop's boardings and flag the peak band."""
    day_window = Window.partitionBy(*STOP_KEYS, *PERIOD_KEYS, "day_label")
    rank_window = day_window.orderBy(F.desc("boardings"), "time_period")
    return (
        counts.filter(all_not_null("time_period", "boardings"))
        .withColumn("time_period", normalize_text("time_period"))
        .filter(F.col("time_period").isNotNull())
        .groupBy(
            "dataset_name",
            stop_key(),
            *PERIOD_KEYS,
            normalize_day_label(),
            "time_period",
        )
        .agg(*sum_columns("boardings"))
        .withColumn("day_boardings", F.sum("boardings").over(day_window))
        .withColumn("band_share", safe_divide("boardings", "day_boardings"))
        .withColumn("is_peak", F.row_number().over(rank_window) == 1)
    )
