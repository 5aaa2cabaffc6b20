"""Functions for cleaning headers, names and numbers in raw agency data."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopflow.functions.columns import as_column

# In headers, separators are replaced with underscores and quotes are removed.
HEADER_SEPARATORS = " &().-/"
HEADER_QUOTES = "\"'"

_HEADER_TABLE = str.maketrans(
    HEADER_SEPARATORS, "_" * len(HEADER_SEPARATORS), HEADER_QUOTES
)

# Matches a stop ID at the end of a name, as in "Main St [12]".
STOP_ID_PATTERN = r" \[([0-9]+)\]\z"


def normalize_text(text: Column | str) -> Column:
    """Lowercase, collapse whitespace and trim for name matching. Return null for blank text.

    Most values have no whitespace to collapse, and checking first is far cheaper than a regex.
    """
    text = as_column(text)
    needs_collapse = reduce(
        or_, (text.contains(space) for space in ("  ", "\t", "\r", "\n"))
    )
    collapsed = F.when(
        text.rlike(r"[^ \t\r\n]"), F.regexp_replace(text, r"[ \t\r\n]+", " ")
    )
    return F.lower(
        F.trim(F.when(needs_collapse, collapsed).when(F.trim(text) != "", text))
    )


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def strip_bom(text: Column) -> Column:
    """Remove the leading byte order mark (BOM), if present."""
    return F.ltrim(text, F.lit("\ufeff"))


def snakecase(header: str) -> str:
    """Convert a column name to snake case, without trimming it or collapsing underscores."""
    return re.sub(r"^(?=\d)", "_", header.lower().translate(_HEADER_TABLE))


def clean_header(header: Column) -> Column:
    """Apply the ``snakecase`` rules to a column of header values."""
    replaced = F.translate(
        F.lower(header), HEADER_SEPARATORS + HEADER_QUOTES, "_" * len(HEADER_SEPARATORS)
    )
    return F.regexp_replace(replaced, r"^(?=\p{Nd})", "_")


def parse_number(cell: Column) -> Column:
    """Parse a decimal number with optional thousands separators. Return null if invalid."""
    cleaned = F.trim(F.replace(cell, F.lit(",")))
    return F.when(cleaned.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), cleaned.try_cast("double"))


def parse_digits(cell: Column) -> Column:
    """Parse a digits-only string as an integer. Return null if invalid."""
    return F.when(cell.rlike(r"^[0-9]+\z"), cell.try_cast("int"))


def extract_stop_id(name: Column | str, pattern: str = STOP_ID_PATTERN) -> Column:
    """Extract the ID in a stop name with the first group of ``pattern``, or null if no match."""
    name = as_column(name)
    return F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 1))


def strip_stop_id(name: Column | str, pattern: str = STOP_ID_PATTERN) -> Column:
    """Remove the text matching ``pattern`` from a stop name."""
    return F.regexp_replace(name, pattern, "")
