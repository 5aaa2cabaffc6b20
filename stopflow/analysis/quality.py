"""Data quality checks: rule violations, header drift, gaps, overlaps and outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopflow.functions.calendar import (
    LABEL_DAY_TYPES,
    Holidays,
    day_bit,
    bitset_to_dates,
    is_holiday,
    month_start,
    make_period,
)
from stopflow.functions.geometry import has_coordinates, is_in_region
from stopflow.functions.keys import (
    PERIOD_KEYS,
    STOP_KEYS,
    UNKNOWN_STOP,
    record_key_columns,
    stop_key,
)
from stopflow.functions.measures import MEASURES, sum_or_zero, sum_columns
from stopflow.operators.catalog import attach_catalog
from stopflow.operators.counts import filter_daily_records, sum_boardings_by_stop_day
from stopflow.operators.standardize import expected_headers, read_submitted_sheets
from stopflow.scaling import broadcast_if_small, hint_sort_merge, summary
from stopflow.sources.sheets import is_first_block
from stopflow.storage import materialize


def count_quality_report(counts: DataFrame, datasets: DataFrame) -> DataFrame:
    """Compute the count and share of violating records per dataset and rule in a single pass."""
    value_rules = {
        "no_measure": F.coalesce(*MEASURES).isNull(),
        "negative_count": F.least(*MEASURES) < 0,
        "half_pair": F.col("stop_lat").isNull() != F.col("stop_lon").isNull(),
        "outside_region": has_coordinates() & ~is_in_region(),
    }
    key_rules = {
        "unlisted_dataset": F.col("listed").isNull(),
        "reversed_period": F.col("start_date") > F.col("end_date"),
        "no_stop": F.col("stop_key") == UNKNOWN_STOP,
        "unknown_label": ~F.col("day_label").isin(*LABEL_DAY_TYPES),
    }
    n = F.col("n")
    value_aggs = [
        F.count_if(condition).alias(rule) for rule, condition in value_rules.items()
    ]
    key_counts = counts.groupBy(*record_key_columns()).agg(
        F.count("*").alias("n"), *value_aggs
    )
    rules = [*value_rules, *key_rules, "repeated_identity"]
    return (
        attach_catalog(key_counts, datasets, [F.lit(True).alias("listed")])
        .groupBy("dataset_name")
        .agg(
            *sum_columns("n", *value_rules),
            *(
                sum_or_zero(F.when(condition, n)).alias(rule)
                for rule, condition in key_rules.items()
            ),
            F.sum(n - 1).alias("repeated_identity"),
        )
        .unpivot(["dataset_name", "n"], rules, "rule_name", "n_violations")
        .withColumn("violation_share", F.col("n_violations") / n)
        .drop("n")
    )


def header_drift(uploads: DataFrame, datasets: DataFrame) -> DataFrame:
    """Report missing and unmapped headers in accepted files, relative to the declared layout."""
    accepted = read_submitted_sheets(uploads, datasets).filter(
        is_first_block() & F.col("refusal").isNull()
    )
    differences = {
        "unmapped": F.array_except("header", "expected"),
        "missing": F.array_except("expected", "header"),
    }
    return (
        accepted.withColumn("expected", expected_headers())
        .withColumns(differences)
        .unpivot(["dataset_name", "received_at"], list(differences), "problem", "names")
        .withColumn("header", F.explode("names"))
        .groupBy("dataset_name", "header", "problem")
        .agg(
            F.count("*").alias("n_files"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def collection_gaps(counts: DataFrame) -> DataFrame:
    """Find gaps in each stop's daily records and count the dataset's reporting days in each gap.

    Dates are shuffled as one bitset per stop and month. Each dataset's reporting days are numbered
    once, so the count for a gap comes from the difference between two row numbers.
    """
    day = F.col("service_date")
    month_col = "month_first_day"

    def get_reporting_days(*keys: str) -> DataFrame:
        by_month = filter_daily_records(counts).groupBy(*keys, month_start(day))
        bitsets = by_month.agg(F.bit_or(day_bit(day)).alias("days")).repartition(*keys)
        return bitsets.select(
            *keys, F.explode(bitset_to_dates(month_col, "days")).alias("service_date")
        )

    day_no = F.row_number().over(Window.partitionBy("dataset_name").orderBy(day))
    dataset_days = summary(
        get_reporting_days("dataset_name").withColumn("day_no", day_no)
    )
    gaps = (
        get_reporting_days(*STOP_KEYS)
        .withColumn(
            "before", F.lag(day).over(Window.partitionBy(*STOP_KEYS).orderBy(day))
        )
        .withColumns({"after": day, "n_days": F.datediff(day, "before") - 1})
        .filter(F.col("n_days") > 0)
    )
    for side in ("before", "after"):
        join_keys = ["dataset_name", side]
        gaps = gaps.join(dataset_days.toDF(*join_keys, f"{side}_no"), join_keys, "left")
    return gaps.select(
        *STOP_KEYS,
        F.date_add("before", 1).alias("gap_start"),
        F.date_sub("after", 1).alias("gap_end"),
        "n_days",
        (F.col("after_no") - F.col("before_no") - 1).alias("n_dataset_days"),
    )


def _month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day)


def _find_overlapping_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Self-join distinct periods on ``keys``, returning each overlapping pair once.

    In any overlapping pair, one period (``outer``) spans multiple days and contains the other's
    start date. That date's month is a join key, and two single-day periods are never compared.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    outer_start = F.col("outer_start")
    outer_end = F.col("outer_end")
    outer = periods.filter(start < end).select(
        *keys,
        start.alias("outer_start"),
        end.alias("outer_end"),
        F.explode(F.sequence(_month_number(start), _month_number(end))).alias("month"),
    )
    return (
        periods.withColumn("month", _month_number(start))
        .join(hint_sort_merge(outer), [*keys, "month"])
        .filter(
            start.between(outer_start, outer_end)
            & ((start > outer_start) | (end < outer_end))
        )
    )


def period_overlaps(counts: DataFrame) -> DataFrame:
    """Find pairs of periods that overlap at the same stops and would double count if summed.

    Only the few periods that overlap at the dataset level are compared at the stop level.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    join_keys = ["dataset_name", *PERIOD_KEYS]
    valid_counts = counts.filter(start <= end)
    pair = F.array_sort(
        F.array(make_period(*PERIOD_KEYS), make_period("outer_start", "outer_end"))
    )
    candidates = (
        _find_overlapping_periods(
            valid_counts.select(*join_keys).distinct(), ["dataset_name"]
        )
        .select("dataset_name", F.inline(pair))
        .distinct()
    )
    stop_periods = (
        valid_counts.join(
            broadcast_if_small(materialize(candidates, "periods")), join_keys
        )
        .select("dataset_name", stop_key(), *PERIOD_KEYS)
        .distinct()
    )
    a, b = F.col("pair")[0], F.col("pair")[1]
    return (
        _find_overlapping_periods(materialize(stop_periods, "stop-periods"), STOP_KEYS)
        .withColumn("pair", pair)
        .groupBy(
            "dataset_name",
            a["start_date"].alias("a_start"),
            a["end_date"].alias("a_end"),
            b["start_date"].alias("b_start"),
            b["end_date"].alias("b_end"),
            (F.datediff(F.least(end, "outer_end"), start) + 1).alias("n_shared_days"),
        )
        .agg(F.count("*").alias("n_stops"))
    )


def daily_outliers(
    counts: DataFrame, holidays: Holidays, min_days: int = 6, threshold: float = 6.0
) -> DataFrame:
    """Find outlier days per stop and day of the week using median absolute deviation (MAD)."""
    weekday_window = Window.partitionBy(*STOP_KEYS, "weekday")
    deviation = F.col("boardings") - F.col("median_boardings")
    scale = F.greatest("mad", F.lit(1.0))
    return (
        sum_boardings_by_stop_day(counts)
        .filter(~is_holiday("service_date", holidays))
        .withColumn("weekday", F.weekday("service_date"))
        .withColumn("n_days", F.count("*").over(weekday_window))
        .withColumn("median_boardings", F.median("boardings").over(weekday_window))
        .filter(F.col("n_days") >= min_days)
        .withColumn("mad", F.median(F.abs(deviation)).over(weekday_window))
        .filter(F.abs(deviation) > threshold * scale)
        .withColumn("score", deviation / scale)
        .drop("weekday", "n_days")
    )
