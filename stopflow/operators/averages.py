"""Convert daily counts, period totals and reported averages to one comparable daily average.

The input comes from ``preaggregate_counts``. ``select_all_period_records`` or
``select_latest_period_records`` selects the valid rows and assigns their reporting ``period``;
``compute_stop_averages`` then handles all three methods in one aggregation. Counts are always
summed per stop before averaging, because averaging trip records would give riders per trip instead
of per day.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopflow.functions.calendar import (
    Holidays,
    day_type,
    days_in_period,
    label_day_type,
    make_period,
    period_bounds,
    normalize_day_label,
)
from stopflow.functions.columns import prevent_inlining
from stopflow.functions.keys import PERIOD_KEYS, SERVICE_KEYS, STOP_KEYS, stop_key
from stopflow.functions.measures import (
    AVERAGES,
    FROM_DAILY,
    FROM_TOTAL,
    MEASURES,
    avg_daily_method,
    supports_method,
    sum_columns,
    total_ridership,
)
from stopflow.operators.catalog import attach_catalog, with_settings
from stopflow.operators.counts import max_sum_by_flag
from stopflow.operators.enrich import match_by_name
from stopflow.scaling import broadcast_if_small

METHOD = "avg_daily_method"

_AVERAGING_SETTINGS = [METHOD, "counted_through"]
_LABELLED_PERIOD_KEY = ["dataset_name", *PERIOD_KEYS, "day_label"]


@dataclass(frozen=True)
class AveragingRules:
    """Averaging options with the largest effect on the published figures.

    Attributes:
        holidays: Dates classified as ``holiday`` instead of ``weekday`` or ``weekend``.
        daily_period: Period that daily counts are averaged over: the dataset's whole collection
            ``window``, each ``month`` or each ``fiscal_year``.
        missing_days_are_zero: Divide daily counts by the days on which the dataset has records,
            instead of the days on which the stop has a value.
        derive_ridership_from: Fallback when ridership is not reported: ``both`` for boardings plus
            alightings, ``boardings`` or ``none``.
    """

    holidays: Holidays = ()
    daily_period: str = "window"
    missing_days_are_zero: bool = False
    derive_ridership_from: str = "both"


def with_averaging_method(datasets: DataFrame, only: str | None = None) -> DataFrame:
    """Add each dataset's averaging method to the manifest.

    If ``only`` is set, use that method and drop the datasets that do not support it.
    """
    datasets = with_settings(datasets)
    if only is None:
        return datasets.withColumn(METHOD, avg_daily_method())
    return datasets.filter(supports_method(only)).withColumn(METHOD, F.lit(only))


def _is_daily() -> Column:
    return F.col(METHOD) == FROM_DAILY


def _exclusion_reason() -> Column:
    """Return why a record cannot be averaged, or null. Daily records need only a start date."""
    return (
        F.when(F.col(METHOD).isNull(), "unknown_measure")
        .when(_is_daily(), None)
        .when(label_day_type(normalize_day_label()).isNull(), "unknown_label")
        .when(F.col("start_date") > F.col("end_date"), "reversed_period")
    )


def _with_manifest_columns(df: DataFrame, methods: DataFrame) -> DataFrame:
    return attach_catalog(
        df, methods, [*SERVICE_KEYS, *_AVERAGING_SETTINGS, F.lit(True).alias("listed")]
    )


def count_excluded_records(preaggregated: DataFrame, methods: DataFrame) -> DataFrame:
    """Count the records excluded from averaging, by dataset and reason."""
    reason = F.when(F.col("listed").isNull(), "unlisted_dataset").otherwise(
        _exclusion_reason()
    )
    return (
        _with_manifest_columns(
            preaggregated.groupBy(*_LABELLED_PERIOD_KEY).agg(*sum_columns("n_records")),
            methods,
        )
        .groupBy("dataset_name", reason.alias("reason"))
        .agg(*sum_columns("n_records"))
        .filter(F.col("reason").isNotNull())
    )


def _reporting_period(rules: AveragingRules, collection_window: Column) -> Column:
    use_window = rules.daily_period == "window"
    daily_period = (
        collection_window
        if use_window
        else period_bounds("start_date", rules.daily_period)
    )
    return F.when(_is_daily(), daily_period).otherwise(make_period(*PERIOD_KEYS))


def rank_reporting_periods(
    counts: DataFrame, methods: DataFrame, rules: AveragingRules
) -> DataFrame:
    """Rank each dataset's reporting periods within its service, latest first.

    Ranking periods instead of stops avoids putting a large service's rows in one window partition.
    """
    by_dataset = Window.partitionBy(*SERVICE_KEYS, "dataset_name")
    collection_window = make_period(
        F.min("start_date").over(by_dataset), F.max("end_date").over(by_dataset)
    )
    latest_first = Window.partitionBy(*SERVICE_KEYS).orderBy(
        F.desc("end_date"), F.desc("start_date")
    )
    return (
        _with_manifest_columns(counts.select(*_LABELLED_PERIOD_KEY).distinct(), methods)
        .filter(_exclusion_reason().isNull())
        .repartition(*SERVICE_KEYS)
        .withColumn("period", _reporting_period(rules, collection_window))
        .select(*SERVICE_KEYS, "dataset_name", *_AVERAGING_SETTINGS, "period.*")
        .distinct()
        .withColumn("period_rank", F.dense_rank().over(latest_first))
    )


def select_all_period_records(
    counts: DataFrame, methods: DataFrame, rules: AveragingRules
) -> DataFrame:
    """Return all valid records with their averaging method and reporting ``period``."""
    listed_counts = attach_catalog(counts, methods, _AVERAGING_SETTINGS, "inner")
    records = listed_counts.filter(_exclusion_reason().isNull())
    if rules.daily_period == "window":
        collection_windows = (
            rank_reporting_periods(counts, methods, rules)
            .filter(_is_daily())
            .select("dataset_name", make_period(*PERIOD_KEYS).alias("window"))
        )
        records = records.join(
            broadcast_if_small(collection_windows, methods), "dataset_name", "left"
        )
    return records.withColumn("period", _reporting_period(rules, F.col("window"))).drop(
        "window"
    )


def select_latest_period_records(
    counts: DataFrame, methods: DataFrame, rules: AveragingRules
) -> DataFrame:
    """Return the valid records in each service's latest period.

    Older records are filtered out before any shuffle.
    """
    latest_periods = (
        rank_reporting_periods(counts, methods, rules)
        .filter(F.col("period_rank") == 1)
        .select(
            "dataset_name",
            *_AVERAGING_SETTINGS,
            make_period(*PERIOD_KEYS).alias("period"),
        )
    )
    record_period = _reporting_period(rules, F.col("period"))
    target_period = F.col("period")
    return (
        counts.join(broadcast_if_small(latest_periods, methods), "dataset_name")
        .filter(record_period["start_date"] == target_period["start_date"])
        .filter(record_period["end_date"] == target_period["end_date"])
        .filter(_exclusion_reason().isNull())
    )


def _sum_by_stop(records: DataFrame, feed: DataFrame | None) -> DataFrame:
    """Sum per stop and date (daily counts), day type (totals) or label (reported averages)."""
    label = (
        F.when(_is_daily(), None)
        .when(F.col(METHOD) == FROM_TOTAL, label_day_type(normalize_day_label()))
        .otherwise(normalize_day_label())
    )
    keyed = records.withColumns(
        {
            "stop_key": stop_key(),
            "day": F.when(_is_daily(), F.col("start_date")),
            "label": label,
            **{bound: F.col("period")[bound] for bound in PERIOD_KEYS},
        }
    )
    by_stop = (keyed if feed is None else match_by_name(keyed, feed)).groupBy(
        *STOP_KEYS, *_AVERAGING_SETTINGS, *PERIOD_KEYS, "day", "label"
    )
    return by_stop.agg(
        *(max_sum_by_flag(measure, "is_copy").alias(measure) for measure in MEASURES)
    )


def _count_observed_days(records: DataFrame, holidays: Holidays) -> DataFrame:
    """Count the distinct dates with daily records, per dataset, day type and period."""
    days = records.filter(_is_daily()).select(
        "dataset_name", F.col("start_date").alias("day"), "period.*"
    )
    by_day_type = days.distinct().groupBy(
        "dataset_name", day_type("day", holidays), *PERIOD_KEYS
    )
    return by_day_type.agg(F.count("*").alias("n_observed"))


def _daily_average(measure: str) -> Column:
    """Aggregate a stop's sums to a daily average. Each covers ``n_days`` (1 for daily sums)."""
    value, n_days = F.col(measure), F.col("n_days")
    weighted_avg = F.try_divide(
        F.sum(value * n_days), F.sum(F.when(value.isNotNull(), n_days))
    )
    return (
        F.when(F.col(METHOD) == FROM_TOTAL, F.try_divide(F.sum(value), F.sum(n_days)))
        .when(F.max("n_observed").isNotNull(), F.sum(value) / F.max("n_observed"))
        .when(F.count(value) == 1, F.sum(value))
        .otherwise(weighted_avg)
    )


def compute_stop_averages(
    records: DataFrame, rules: AveragingRules, feed: DataFrame | None = None
) -> DataFrame:
    """Compute average daily boardings, alightings and ridership per stop, day type and period.

    If ``feed`` is given, name-only records are first merged with those that have the stop's ID.
    """
    label = F.col("label")
    last_day = F.least(
        "end_date", F.when(F.col(METHOD) == FROM_TOTAL, F.col("counted_through"))
    )
    label_days = days_in_period(F.col("start_date"), last_day, label, rules.holidays)
    resolved_day_type = F.coalesce(
        label_day_type(label), day_type("day", rules.holidays)
    )
    stop_sums = _sum_by_stop(records, feed).withColumns(
        {
            "ridership": total_ridership(rules.derive_ridership_from),
            "day_type": prevent_inlining(resolved_day_type),
            "n_days": F.when(_is_daily(), 1).otherwise(label_days),
        }
    )
    if rules.missing_days_are_zero:
        observed_days = _count_observed_days(records, rules.holidays)
        stop_sums = stop_sums.join(
            observed_days, ["dataset_name", "day_type", *PERIOD_KEYS], "left"
        )
    else:
        stop_sums = stop_sums.withColumn("n_observed", F.lit(None).cast("long"))
    return stop_sums.groupBy(*STOP_KEYS, "day_type", *PERIOD_KEYS, METHOD).agg(
        F.sum("n_days").cast("int").alias("n_days"),
        *(
            _daily_average(measure).alias(name)
            for measure, name in zip(MEASURES, AVERAGES)
        ),
    )
