"""Strict parsing of reporting periods in agency files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopflow.functions.calendar import make_period
from stopflow.functions.columns import map_lookup

_ISO_DATE = r"(\d{4}-\d{2}-\d{2})"
_CLOCK_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Maps each period format to a regex and a replacement template that yields one or two ISO dates.
_FORMATS = {
    "yyyy-MM-dd": (_ISO_DATE, "$1"),
    "M/d/yyyy": (r"(\d{1,2})/(\d{1,2})/(\d{4})", "$3-$1-$2"),
    "yyyyMMdd": (r"(\d{4})(\d{2})(\d{2})", "$1-$2-$3"),
    "yyyy-MM-dd HH:mm:ss": (f"{_ISO_DATE} {_CLOCK_TIME}", "$1"),
    "yyyy-MM": (r"(\d{4})-(\d{2})", "$1-$2-01"),
    "FYyyyy": (r"FY(\d{4})", "$1-07-01/$1-06-30"),
    "yyyy-MM-dd/yyyy-MM-dd": (f"{_ISO_DATE}/{_ISO_DATE}", "$1/$2"),
}


def normalize_period_dates(raw_period: Column, period_format: Column) -> Column:
    """Normalize a period to ``date`` or ``date/date``; empty unless it fully matches its format."""
    patterns = {name: rf"^{pattern}\z" for name, (pattern, _) in _FORMATS.items()}
    replacements = {name: replacement for name, (_, replacement) in _FORMATS.items()}
    pattern = map_lookup(patterns, period_format)
    replacement = map_lookup(replacements, period_format)
    matched_text = F.call_function("regexp_extract", raw_period, pattern, F.lit(0))
    return F.regexp_replace(matched_text, pattern, replacement)


def parse_period(dates: Column, period_format: Column) -> Column:
    """Parse ``normalize_period_dates`` output into a period, or null if a date is invalid."""
    first, last = (
        F.substring_index(dates, "/", index).try_cast("date") for index in (1, -1)
    )
    start = F.add_months(first, F.when(period_format == "FYyyyy", -12).otherwise(0))
    end = F.when(period_format == "yyyy-MM", F.last_day(last)).otherwise(last)
    return F.when((F.year(start) > 0) & (F.year(last) > 0), make_period(start, end))
