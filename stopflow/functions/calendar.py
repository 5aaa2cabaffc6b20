"""Day types, reporting periods and day counts. Period start and end dates are inclusive."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopflow.functions.columns import as_column, map_lookup
from stopflow.functions.text import normalize_text

Holidays = Collection[date]

FISCAL_START_MONTH = 7

# Maps agency day labels to day types.
LABEL_DAY_TYPES = {
    "weekday": "weekday",
    "saturday": "weekend",
    "sunday": "weekend",
    "weekend": "weekend",
    "holiday": "holiday",
    "all": "all",
}

# Bitmask of the days of the week each label can cover. Monday is the least significant bit.
_LABEL_WEEKDAY_MASKS = {
    "weekday": 0b0011111,
    "saturday": 0b0100000,
    "sunday": 0b1000000,
    "weekend": 0b1100000,
    "holiday": 0b1111111,
}


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def date_array(days: Collection[date]) -> Column:
    """Build an array literal of sorted, distinct dates."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(days)))
    return F.expr(f"CAST(array({date_literals}) AS ARRAY<DATE>)")


def is_holiday(day: Column | str, holidays: Holidays) -> Column:
    """Check whether a date is in ``holidays``."""
    return F.array_contains(date_array(holidays), as_column(day))


def day_type(day: Column | str, holidays: Holidays = ()) -> Column:
    """Classify a date as ``holiday``, ``weekend`` or ``weekday``. Holidays take precedence."""
    weekday = F.weekday(day)
    return (
        F.when(is_holiday(day, holidays), "holiday")
        .when(weekday >= 5, "weekend")
        .when(weekday < 5, "weekday")
        .alias("day_type")
    )


def normalize_day_label(label: Column | str = "day_label") -> Column:
    """Normalize an agency's day label, defaulting to ``all`` when it is missing."""
    return F.coalesce(normalize_text(label), F.lit("all")).alias("day_label")


def label_day_type(label: Column) -> Column:
    """Map a normalized label to its day type, or null if the label is unrecognized."""
    return map_lookup(LABEL_DAY_TYPES, label)


def days_in_period(
    start: Column, end: Column, label: Column, holidays: Holidays = ()
) -> Column:
    """Count the days in a period that match a normalized label or day type; 0 if ``start > end``.

    Holidays count only toward ``holiday`` and ``all``. The count is computed arithmetically, so
    its cost does not depend on the length of the period.
    """
    day_mask = map_lookup(_LABEL_WEEKDAY_MASKS, label)
    length = F.datediff(end, start) + 1
    two_week_mask = day_mask * 0b10000001
    partial_week_mask = _bit_mask(F.weekday(start) + length % 7) - _bit_mask(
        F.weekday(start)
    )
    n_dates = F.floor(length / 7) * F.bit_count(day_mask) + F.bit_count(
        partial_week_mask.bitwiseAND(two_week_mask)
    )
    period_holidays = F.filter(
        date_array(holidays), lambda day: day.between(start, end)
    )
    n_holidays = F.size(
        F.filter(period_holidays, lambda day: F.bit_get(day_mask, F.weekday(day)) == 1)
    )
    return (
        F.when(start > end, 0)
        .when(label == "all", length)
        .when(label == "holiday", n_holidays)
        .otherwise(n_dates - n_holidays)
        .cast("int")
    )


def make_period(start: Column | str, end: Column | str) -> Column:
    """Build a period struct with ``start_date`` and ``end_date`` fields."""
    return F.struct(
        as_column(start).alias("start_date"), as_column(end).alias("end_date")
    )


def period_bounds(
    day: Column | str, unit: str, fiscal_start_month: int = FISCAL_START_MONTH
) -> Column:
    """Return the ``day``, ``month`` or ``fiscal_year`` period that contains a date."""
    month = F.trunc(day, "month")
    if unit == "day":
        return make_period(day, day)
    if unit == "month":
        return make_period(month, F.last_day(day))
    if unit == "fiscal_year":
        start = F.add_months(
            month, -F.pmod(F.month(day) - fiscal_start_month, F.lit(12))
        )
        return make_period(start, F.last_day(F.add_months(start, 11)))
    raise ValueError(f"unknown period unit {unit!r}; use day, month or fiscal_year")


def fiscal_year(
    day: Column | str, fiscal_start_month: int = FISCAL_START_MONTH
) -> Column:
    """Return a date's fiscal year, identified by the calendar year in which it ends."""
    return F.year(period_bounds(day, "fiscal_year", fiscal_start_month)["end_date"])


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month").alias("month_first_day")


def day_bit(day: Column | str) -> Column:
    """Encode a date's day of the month as a single-bit mask.

    ``bit_or`` and ``bit_count`` then give an exact count of distinct dates per month, using one
    integer that can be merged across partial aggregates and streaming state.
    """
    return _bit_mask(F.dayofmonth(day))


def bitset_to_dates(month_first_day: Column | str, bitset: Column | str) -> Column:
    """Decode a month's bitset of ``day_bit`` values into an array of dates."""
    month_days = F.sequence(F.lit(1), F.lit(31))
    present_days = F.filter(month_days, lambda day: F.bit_get(bitset, day) == 1)
    return F.transform(present_days, lambda day: F.date_add(month_first_day, day - 1))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal without time zone conversion."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, unaffected by DST in the session time zone."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))
