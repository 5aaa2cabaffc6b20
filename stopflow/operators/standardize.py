"""Standardize agency files into the long table, using the layouts configured in the manifest."""

from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow import schemas
from stopflow.functions.columns import prevent_inlining
from stopflow.functions.measures import MEASURES
from stopflow.functions.periods import normalize_period_dates, parse_period
from stopflow.functions.text import (
    clean_header,
    empty_to_null,
    extract_stop_id,
    parse_digits,
    parse_number,
    snakecase,
)
from stopflow.operators.catalog import attach_catalog
from stopflow.sources.sheets import column_position, is_first_block, read_sheets

UPLOAD_COLUMNS = ["file_id", "dataset_name", "file_name", "received_at"]

# The point_role value for virtual timepoints, which have no counts.
TIMEPOINT_ROLE = "T"

_PARSERS = {
    "stop_sequence": parse_digits,
    **dict.fromkeys(["stop_lat", "stop_lon", *MEASURES], parse_number),
}


def snakecase_columns(df: DataFrame) -> DataFrame:
    """Convert column names to snake_case, raising ``ValueError`` on empty or duplicate results."""
    names = [snakecase(name) for name in df.columns]
    if invalid_names := [
        name for name, n in Counter(names).items() if n > 1 or not name
    ]:
        raise ValueError(f"cleaned column names are empty or repeated: {invalid_names}")
    return df.toDF(*names)


def union_agencies(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_submitted_sheets(
    uploads: DataFrame, datasets: DataFrame, *extra_cols: str
) -> DataFrame:
    """Read count files into ``read_sheets`` blocks and join each to its dataset's layout."""
    count_files = uploads.filter(F.col("file_kind") == "counts")
    day_headers = F.array_compact(F.coalesce("wide_headers", F.array())).alias(
        "wide_headers"
    )
    blocks = read_sheets(
        count_files, [*UPLOAD_COLUMNS, *extra_cols], clean_headers=True
    )
    with_layout = attach_catalog(
        blocks, datasets, ["period_format", "headers", day_headers]
    )
    unlisted_reason = F.when(F.col("period_format").isNull(), "unlisted_dataset")
    return with_layout.withColumn("refusal", F.coalesce(unlisted_reason, "refusal"))


def expected_headers() -> Column:
    """Return the normalized headers listed in the layout of a ``read_submitted_sheets`` block."""
    mapped_headers = F.array(
        *(F.col("headers")[field] for field in schemas.MAPPED_FIELDS)
    )
    return F.transform(
        F.concat(F.array_compact(mapped_headers), "wide_headers"), clean_header
    )


def _wide_columns() -> Column:
    """Return a wide layout's day labels and column positions, deduplicated by position."""
    positions = F.transform(
        "wide_headers", lambda label: column_position(clean_header(label))
    )
    columns = F.arrays_zip(
        F.col("wide_headers").alias("label"), positions.alias("position")
    )
    return F.filter(
        columns,
        lambda column, index: F.array_position(positions, column["position"])
        == index + 1,
    )


def map_fields(sheets: DataFrame) -> DataFrame:
    """Explode sheets into one row per record, with a string column for each standard field.

    Missing fields are null. A rejected file produces a single row with no cells.
    """
    positions = {
        field: column_position(clean_header(F.col("headers")[field]))
        for field in schemas.MAPPED_FIELDS
    }
    records = (
        sheets.withColumns({**positions, "wide_columns": _wide_columns()})
        .select(
            "*", F.inline_outer(F.when(F.col("refusal").isNull(), F.col("records")))
        )
        .filter(
            (F.col("refusal").isNotNull() & is_first_block())
            | F.col("row_no").isNotNull()
        )
        .withColumn(
            "texts", F.transform("cells", lambda cell: empty_to_null(F.trim(cell)))
        )
    )
    wide_cells = F.transform(
        "wide_columns",
        lambda column: F.struct(
            column["label"].alias("label"),
            F.get("texts", column["position"]).alias("cell"),
        ),
    )
    field_cols = [F.get("texts", field).alias(field) for field in schemas.MAPPED_FIELDS]
    source_cols = [
        *UPLOAD_COLUMNS,
        "refusal",
        "row_no",
        "header",
        "cells",
        "period_format",
    ]
    return records.select(*source_cols, *field_cols, wide_cells.alias("wide_cells"))


def is_timepoint() -> Column:
    """Return whether a record is a virtual timepoint (false if ``point_role`` is null)."""
    return F.col("point_role").eqNullSafe(TIMEPOINT_ROLE)


def conform(records: DataFrame) -> DataFrame:
    """Parse ``map_fields`` output to typed columns and set ``reason`` to the first failed check."""
    period_format = F.col("period_format")
    dates = normalize_period_dates(F.col("period"), period_format)
    numbers = F.struct(
        *(parse(F.col(name)).alias(name) for name, parse in _PARSERS.items())
    )
    parsed = records.withColumns({"dates": dates, "numbers": numbers}).withColumn(
        "bounds", parse_period(F.col("dates"), period_format)
    )
    bounds, numbers = F.col("bounds"), F.col("numbers")
    has_invalid_number = F.exists(
        "wide_cells",
        lambda day: day["cell"].isNotNull() & parse_number(day["cell"]).isNull(),
    )
    for name in _PARSERS:
        has_invalid_number |= F.col(name).isNotNull() & numbers[name].isNull()
    reason = (
        F.when(is_timepoint(), "timepoint")
        .when(F.col("period").isNull(), "missing_period")
        .when(bounds.isNull(), "bad_period")
        .when(has_invalid_number, "bad_number")
    )
    typed_cols = {
        **{name: numbers[name] for name in _PARSERS},
        "start_date": bounds["start_date"],
        "end_date": bounds["end_date"],
        "stop_id": F.coalesce("stop_id", extract_stop_id("stop_name")),
        "reason": prevent_inlining(F.coalesce("refusal", reason)),
    }
    is_quarantined = F.col("reason").isNotNull()
    raw_cols = [
        F.when(is_quarantined, F.col(name)).alias(name) for name in ("header", "cells")
    ]
    return parsed.withColumns(typed_cols).select(
        *schemas.LONG_TABLE.names,
        "wide_cells",
        "file_name",
        "row_no",
        "reason",
        *raw_cols,
    )


def checked_records(uploads: DataFrame, datasets: DataFrame) -> DataFrame:
    """Parse and validate all count records for ``build_long_table`` and ``build_quarantine``."""
    return conform(map_fields(read_submitted_sheets(uploads, datasets)))


def wide_to_long(records: DataFrame) -> DataFrame:
    """Unpivot wide-layout records to one row per non-null cell, leaving other records unchanged."""
    is_wide = F.size("wide_cells") > 0
    day = F.col("day")
    unpivoted_cols = {
        "day_label": F.when(is_wide, day["label"]).otherwise(F.col("day_label")),
        "ridership": F.when(is_wide, parse_number(day["cell"])).otherwise(
            F.col("ridership")
        ),
    }
    return (
        records.withColumn("day", F.explode_outer("wide_cells"))
        .filter(~is_wide | day["cell"].isNotNull())
        .withColumns(unpivoted_cols)
        .drop("day", "wide_cells")
    )


def build_long_table(validated: DataFrame) -> DataFrame:
    """Build the long table, loading invalid numbers as null and dropping other failed records."""
    accepted = validated.filter(
        F.col("reason").isNull() | (F.col("reason") == "bad_number")
    )
    return wide_to_long(accepted).to(schemas.LONG_TABLE)


def build_quarantine(validated: DataFrame) -> DataFrame:
    """Return rejected files and dropped or malformed records, with their reason and raw cells."""
    return validated.filter(F.col("reason").isNotNull()).to(schemas.QUARANTINE)


def standardize(uploads: DataFrame, datasets: DataFrame) -> DataFrame:
    """Convert agency CSV files and workbooks of any layout into a single typed long table."""
    return build_long_table(checked_records(uploads, datasets))
