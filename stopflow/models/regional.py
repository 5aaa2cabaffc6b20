"""Estimate total regional boardings for a target year from datasets covering different periods.

Each dataset's release averages are annualized over that year's calendar and multiplied by four
adjustment factors. A factor defaults to 1 when there is no data to estimate it.

* ``season_factor`` seasonally adjusts the dataset's period using a regional monthly index.
* ``growth_factor`` projects the period to the target year at the median year-over-year growth.
* ``coverage_factor`` adds the feed's uncounted stops, in proportion to their scheduled trips.
* ``counter_factor`` averages boardings with alightings, since the true totals must be equal.
"""

import math
from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopflow.analysis.trends import MONTH_COL, year_over_year
from stopflow.analysis.trips import summarize_weekday_service
from stopflow.functions.calendar import Holidays
from stopflow.functions.columns import all_not_null, map_lookup
from stopflow.functions.keys import PERIOD_KEYS, STOP_KEYS, UNKNOWN_STOP, id_key
from stopflow.functions.measures import safe_divide, sum_columns
from stopflow.operators.catalog import attach_catalog
from stopflow.operators.day_types import DAY_TYPES, complete_day_types
from stopflow.operators.feeds import FEED
from stopflow.storage import materialize

FACTORS = ["season_factor", "growth_factor", "coverage_factor", "counter_factor"]

_DAYS_PER_YEAR = 365.25


def estimate_trend_and_seasonality(
    counts: DataFrame, holidays: Holidays
) -> tuple[float, list[float]]:
    """Return the annual log growth of weekday boardings and twelve monthly indices with mean 1.

    Both are medians over stops; the indices only use stops with at least twelve months of data.
    """
    has_weekday_boardings = (F.col("day_type") == "weekday") & (
        F.col("avg_boardings") > 0
    )
    stop_months = materialize(
        year_over_year(counts, holidays).filter(has_weekday_boardings), "stop-months"
    )
    log_growth = (
        stop_months.agg(F.percentile_approx(F.log("growth_ratio"), 0.5)).first()[0]
        or 0.0
    )

    stop_window = Window.partitionBy(*STOP_KEYS)
    detrended = (
        F.log("avg_boardings") - log_growth * F.unix_date(MONTH_COL) / _DAYS_PER_YEAR
    )
    month_effects = dict(
        stop_months.withColumn("effect", detrended - F.avg(detrended).over(stop_window))
        .withColumn("n_months", F.count("*").over(stop_window))
        .filter(F.col("n_months") >= 12)
        .groupBy(F.month(MONTH_COL))
        .agg(F.percentile_approx("effect", 0.5))
        .collect()
    )
    seasonal_indices = [
        math.exp(month_effects.get(month, 0.0)) for month in range(1, 13)
    ]
    return log_growth, [
        index * 12 / sum(seasonal_indices) for index in seasonal_indices
    ]


def annualize_boardings(release: DataFrame, year: int, holidays: Holidays) -> DataFrame:
    """Annualize each stop's daily averages over the given year as ``unadjusted_boardings``.

    A stop's ``all`` row and its day-type rows cover the same riders, so they are not summed: each
    day type uses its own average and falls back to ``all``. Values that are still missing, null or
    negative are imputed from another day type using regional ratios.
    """
    days = [date(year, 1, 1) + timedelta(days=offset) for offset in range(366)]
    day_types = (
        "holiday" if day in holidays else DAY_TYPES[day.weekday() >= 5]
        for day in days
        if day.year == year
    )
    n_days = map_lookup(Counter(day_types), F.col("day_type"))
    daily_boardings = F.coalesce("avg_daily_boardings", "avg_daily_ridership")
    imputed = complete_day_types(
        release, holidays, daily_boardings, ("all", *DAY_TYPES)
    )
    return imputed.groupBy(*STOP_KEYS).agg(
        F.sum(F.col("figure") * n_days).alias("unadjusted_boardings")
    )


def _feed_coverage(
    stops: DataFrame, schedule: DataFrame, holidays: Holidays
) -> DataFrame:
    """Compute each feed's ratio of scheduled trips at all stops to those at counted stops.

    Each counted stop missing from the schedule is assumed to be one of the uncounted feed stops.
    """
    counted_stops = (
        stops.filter(F.col("stop_key") != UNKNOWN_STOP)
        .select(FEED, "stop_key")
        .distinct()
    )
    trips = F.col("avg_trips")
    is_counted = all_not_null("is_counted")
    n_uncounted = F.greatest(
        F.count_if(~is_counted) - F.count_if(trips.isNull()), F.lit(0)
    )
    uncounted_trips = n_uncounted * F.avg(F.when(~is_counted, trips))
    return (
        summarize_weekday_service(schedule, holidays)
        .withColumn("stop_key", id_key())
        .join(
            counted_stops.withColumn("is_counted", F.lit(True)),
            [FEED, "stop_key"],
            "full",
        )
        .groupBy(FEED)
        .agg(
            safe_divide(F.sum(trips), F.round(F.sum(trips) - uncounted_trips, 6)).alias(
                "coverage_factor"
            )
        )
    )


def _time_factors(
    log_growth: float, seasonal_indices: list[float], year: int
) -> dict[str, Column]:
    start = F.least(*PERIOD_KEYS)
    end = F.greatest(*PERIOD_KEYS)
    index_sum = F.aggregate(
        F.sequence(start, end),
        F.lit(0.0),
        lambda acc, day: acc + F.element_at(F.lit(seasonal_indices), F.month(day)),
    )
    mid_year = F.lit(date(year, 7, 2))
    years_ahead = (
        (F.datediff(mid_year, start) + F.datediff(mid_year, end)) / 2 / _DAYS_PER_YEAR
    )
    return {
        "season_factor": (F.datediff(end, start) + 1) / index_sum,
        "growth_factor": F.exp(log_growth * years_ahead),
    }


def estimate_regional_ridership(
    release: DataFrame,
    counts: DataFrame,
    datasets: DataFrame,
    schedule: DataFrame,
    holidays: Holidays,
    year: int,
) -> DataFrame:
    """Estimate boardings for ``year``, returning one row per ``dataset`` and a ``region`` total.

    The regional factors are averages of the dataset factors, weighted by unadjusted boardings.
    """
    release = materialize(release, "release")
    has_both_counts = all_not_null("avg_daily_boardings", "avg_daily_alightings")
    stops = release.groupBy(*STOP_KEYS, "stop_id", *PERIOD_KEYS).agg(
        F.sum(F.when(has_both_counts, F.col("avg_daily_boardings"))).alias("ons"),
        F.sum(F.when(has_both_counts, F.col("avg_daily_alightings"))).alias("offs"),
    )
    stops = stops.join(annualize_boardings(release, year, holidays), STOP_KEYS)
    stops = materialize(attach_catalog(stops, datasets, [FEED]), "stop-years")

    unadjusted = F.col("unadjusted_boardings")
    return (
        stops.groupBy("dataset_name", FEED, *PERIOD_KEYS)
        .agg(*sum_columns("unadjusted_boardings", "ons", "offs"))
        .join(_feed_coverage(stops, schedule, holidays), FEED, "left")
        .withColumns(
            _time_factors(*estimate_trend_and_seasonality(counts, holidays), year)
        )
        .withColumn("counter_factor", (1 + safe_divide("offs", "ons")) / 2)
        .fillna(1.0, FACTORS)
        .rollup("dataset_name")
        .agg(
            *sum_columns("unadjusted_boardings"),
            *(
                safe_divide(F.sum(unadjusted * F.col(f)), F.sum(unadjusted)).alias(f)
                for f in FACTORS
            ),
            F.sum(math.prod(map(F.col, FACTORS), start=unadjusted)).alias(
                "estimated_boardings"
            ),
        )
        .select(
            F.when(all_not_null("dataset_name"), "dataset")
            .otherwise("region")
            .alias("scope"),
            F.lit(year).alias("year"),
            "*",
        )
    )
