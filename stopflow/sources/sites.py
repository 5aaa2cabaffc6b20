"""Read agency workbooks that list sites, such as clinics and schools, by name, x and y."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.functions.text import empty_to_null, parse_number
from stopflow.sources.sheets import (
    cell_at,
    column_position,
    decode_files,
    has_extension,
    explode_sheet_records,
)

_REQUIRED_HEADERS = ["name", "x", "y"]


def read_sites(uploads: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Return one row per site, with ``name``, ``x``, ``y`` and an ``other_columns`` map.

    A workbook with no sites yields one row with a null ``row_no``, and with ``refusal`` set if the
    file is unreadable.
    """
    workbooks = uploads.filter((F.col("file_kind") == "sites") & has_extension("xlsx"))
    name, x, y = (cell_at(column_position(header)) for header in _REQUIRED_HEADERS)
    other_entries = F.transform(
        F.array_except("header", F.lit(_REQUIRED_HEADERS)),
        lambda header: F.struct(
            header, empty_to_null(cell_at(column_position(header)))
        ),
    )
    site_columns = {
        "name": empty_to_null(name),
        "x": parse_number(x),
        "y": parse_number(y),
        "other_columns": F.map_from_entries(other_entries),
        "refusal": F.when(F.col("header").isNull(), "unreadable"),
    }
    records = explode_sheet_records(
        decode_files(workbooks, passthrough_columns), keep_empty_files=True
    )
    return records.withColumns(site_columns).drop("cells")
