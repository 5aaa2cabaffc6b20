"""Passenger measures (boardings, alightings, ridership) and their daily averaging methods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopflow.functions.columns import as_column

MEASURES = ["boardings", "alightings", "ridership"]
AVERAGES = [f"avg_daily_{measure}" for measure in MEASURES]

FROM_DAILY = "avg_from_daily"
FROM_TOTAL = "avg_from_total"
REPORTED = "reported_avg"


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, preserving its name. A sum is null if all its values are null."""
    return [F.sum(column).alias(column) for column in columns]


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if all values are null."""
    return F.coalesce(F.sum(column), F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def total_ridership(derive_from: str = "both") -> Column:
    """Return reported ridership, falling back to a derived value when it is null.

    ``derive_from`` selects ``both`` (boardings plus alightings), ``boardings`` or ``none``.
    """
    fallbacks = {
        "both": F.col("boardings") + F.col("alightings"),
        "boardings": F.col("boardings"),
        "none": F.lit(None),
    }
    if derive_from not in fallbacks:
        raise ValueError(
            f"cannot derive ridership from {derive_from!r}; use {', '.join(fallbacks)}"
        )
    return F.coalesce("ridership", fallbacks[derive_from]).alias("ridership")


def supports_method(method: str) -> Column:
    """Check whether a dataset's declared measure and grain support an averaging method."""
    measure = F.col("ridership_measure")
    return {
        FROM_DAILY: (measure == "daily") | (F.col("geographic_grain") == "transaction"),
        FROM_TOTAL: measure == "total",
        REPORTED: measure.isin("avg_daily", "avg_time_of_day"),
    }[method]


def avg_daily_method() -> Column:
    """Return the first averaging method a dataset supports, or null if its measure is unknown."""
    candidates = [
        F.when(supports_method(name), name)
        for name in (FROM_DAILY, FROM_TOTAL, REPORTED)
    ]
    return F.coalesce(*candidates).alias("avg_daily_method")


def riders_per_transaction() -> Column:
    """Return the rider count of a fare transaction, defaulting to 1 when it is null."""
    return F.coalesce("riders", F.lit(1)).alias("riders")
