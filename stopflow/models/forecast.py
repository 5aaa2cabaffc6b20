"""Forecast daily boardings per stop from recent day-of-week and holiday medians."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from stopflow.functions.calendar import Holidays, date_array, is_holiday
from stopflow.functions.keys import STOP_KEYS
from stopflow.operators.counts import sum_boardings_by_stop_day

_SUNDAY, _HOLIDAY = 6, 7


def _fit(stop_days: DataFrame, first_day: date, lookback_weeks: int) -> DataFrame:
    """Compute each stop's ``baseline``, medians by day category (``usual``) and later ``actuals``.

    Both maps are small: there are eight categories, and ``stop_days`` ends at the forecast horizon.
    """
    day = F.col("service_date")
    boardings = F.col("boardings")
    median = F.col("usual")
    is_past = day < first_day
    recency_rank = F.row_number().over(
        Window.partitionBy(*STOP_KEYS, "kind", is_past).orderBy(day.desc())
    )
    median_entries = F.collect_list(
        F.when(median.isNotNull(), F.struct("kind", median))
    )
    return (
        stop_days.repartition(*STOP_KEYS)
        .withColumn("is_recent", is_past & (recency_rank <= lookback_weeks))
        .groupBy(*STOP_KEYS, "kind")
        .agg(
            F.median(F.when(F.col("is_recent"), boardings)).alias("usual"),
            F.sum(F.when(is_past, boardings)).alias("past_boardings"),
            F.count_if(is_past).alias("n_past"),
            F.collect_list(F.when(~is_past, F.struct(day, boardings))).alias("actuals"),
        )
        .groupBy(*STOP_KEYS)
        .agg(
            F.sum("n_past").alias("n_past"),
            F.try_divide(F.sum("past_boardings"), F.sum("n_past")).alias("baseline"),
            F.map_from_entries(median_entries).alias("usual"),
            F.map_from_entries(F.flatten(F.collect_list("actuals"))).alias("actuals"),
        )
    )


def forecast_stop_boardings(
    counts: DataFrame,
    holidays: Holidays,
    first_day: date,
    horizon: int = 14,
    min_days: int = 14,
    lookback_weeks: int = 8,
) -> DataFrame:
    """Forecast ``horizon`` days from ``first_day`` for stops with at least ``min_days`` of history.

    Each prediction is the median of the stop's last ``lookback_weeks`` observations in the same day
    category (day of the week, or holiday). Medians are robust to outliers from faulty counters.
    Counts from ``first_day`` onwards only populate ``actual``; ``baseline`` is the historical mean.
    """
    day = F.col("service_date")
    forecast_dates = [first_day + timedelta(days=offset) for offset in range(horizon)]
    day_category = F.when(is_holiday(day, holidays), _HOLIDAY).otherwise(F.weekday(day))
    stop_days = sum_boardings_by_stop_day(
        counts.filter(F.col("start_date") <= forecast_dates[-1])
    ).withColumn("kind", day_category)
    predicted = F.coalesce(
        F.try_element_at("usual", day_category),
        F.try_element_at("usual", F.least(day_category, F.lit(_SUNDAY))),
        "baseline",
    )
    return (
        _fit(stop_days, first_day, lookback_weeks)
        .filter(F.col("n_past") >= min_days)
        .withColumn("service_date", F.explode(date_array(forecast_dates)))
        .withColumn("actual", F.try_element_at("actuals", day))
        .withColumn("predicted", F.greatest(predicted, F.lit(0.0)))
        .select(*STOP_KEYS, day, "baseline", "actual", "predicted")
    )


def evaluate_forecast(forecast: DataFrame) -> Row:
    """Return the mean absolute error of the ``model`` and ``baseline`` on days with actuals."""
    actual = F.col("actual")
    return forecast.agg(
        F.count(actual).alias("n_days"),
        F.avg(F.abs(F.col("predicted") - actual)).alias("model"),
        F.avg(F.abs(F.col("baseline") - actual)).alias("baseline"),
    ).first()
