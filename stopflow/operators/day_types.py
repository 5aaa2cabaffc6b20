"""Impute a stop's missing day types from regional ratios between day types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions.calendar import Holidays, days_in_period
from stopflow.functions.keys import PERIOD_KEYS, STOP_KEYS
from stopflow.storage import materialize

DAY_TYPES = ("weekday", "weekend", "holiday")


def _regional_factors(stops: DataFrame) -> dict[str, float]:
    """Return the ratio of each day type's total to the weekday total, over stops that have both."""

    def factor_agg(name: str) -> Column:
        total, weekday_total = (
            F.sum(
                F.when(
                    F.col(name).isNotNull() & F.col("weekday").isNotNull(),
                    F.col(column),
                )
            )
            for column in (name, "weekday")
        )
        return (
            F.when((total > 0) & (weekday_total > 0), total / weekday_total)
            .otherwise(1.0)
            .alias(name)
        )

    return stops.agg(*map(factor_agg, DAY_TYPES)).first().asDict()


def complete_day_types(
    release: DataFrame,
    holidays: Holidays,
    measure: Column,
    sources: Sequence[str] = ("weekday", "all", "weekend", "holiday"),
) -> DataFrame:
    """Return a ``figure`` for each of ``DAY_TYPES`` at every stop with a non-negative ``measure``.

    Reported values are kept. Missing values are scaled from ``source_day_type``, the first of
    ``sources`` available for the stop. An ``all`` value is treated as an average weighted by the
    number of days of each type in its period.
    """
    pivot_aggs = (
        F.max(F.when(F.col("day_type") == name, measure)).alias(name)
        for name in sources
    )
    by_stop = release.filter(measure >= 0).groupBy(
        "dataset_id", *STOP_KEYS, *PERIOD_KEYS
    )
    stops = materialize(by_stop.agg(*pivot_aggs), "day-types")

    factors = {name: F.lit(value) for name, value in _regional_factors(stops).items()}
    start = F.least(*PERIOD_KEYS)
    end = F.greatest(*PERIOD_KEYS)
    weighted_days = (
        days_in_period(start, end, F.lit(name), holidays) * factors[name]
        for name in DAY_TYPES
    )
    factors["all"] = sum(weighted_days) / (F.datediff(end, start) + 1)
    fallback = F.coalesce(*(F.when(F.col(name).isNotNull(), name) for name in sources))
    weekday_equivalent = F.coalesce(*(F.col(name) / factors[name] for name in sources))

    def impute(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("day_type"),
            F.nvl2(name, F.lit(name), "fallback").alias("source_day_type"),
            F.coalesce(name, F.col("as_weekday") * factors[name]).alias("figure"),
        )

    with_fallback = stops.withColumns(
        {"fallback": fallback, "as_weekday": weekday_equivalent}
    )
    return with_fallback.select(
        "dataset_id", *STOP_KEYS, F.inline(F.array(*map(impute, DAY_TYPES)))
    )
