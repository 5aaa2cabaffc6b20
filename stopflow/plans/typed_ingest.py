"""Ingest agency files into typed tables, inferring each column's type from its values.

There is one table per dataset and file kind. A column stays a string if the manifest declares it an
ID or any cell has a leading zero; otherwise it gets the type of over half of its non-empty cells.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stopflow import storage
from stopflow.functions.columns import prevent_inlining, map_lookup
from stopflow.functions.geometry import make_point
from stopflow.functions.text import clean_header, empty_to_null, parse_number
from stopflow.operators.catalog import attach_catalog
from stopflow.operators.geo import GEOMETRY
from stopflow.plans.ingest import FILE, ORIGIN, set_aside, with_origin
from stopflow.scaling import broadcast_if_small
from stopflow.schemas import DOUBLE, LOCAL_TIME, TEXT, extend_schema
from stopflow.session import run_concurrently
from stopflow.sinks.table_set import TableSpec, write_tables
from stopflow.sinks.tabular import write_parquet
from stopflow.sources.folders import escaped
from stopflow.sources.landing import read_landing
from stopflow.sources.sheets import (
    cell_at,
    column_position,
    has_extension,
    read_sheets,
    explode_sheet_records,
)
from stopflow.sources.xlsx import first_sheet

TABLE_KEY = ["dataset_name", "file_kind"]
TYPES = {"string": TEXT, "double": DOUBLE, "timestamp_ntz": LOCAL_TIME}

# Sentinel prefix for workbook date cells. It is invalid in XML, so no other cell starts with it.
_DATE_PREFIX = "\x01"


def _is_date(cell: Column) -> Column:
    return F.col("is_workbook") & cell.startswith(_DATE_PREFIX)


def _text(cell: Column) -> Column:
    return F.when(_is_date(cell), F.substr(cell, F.lit(2))).otherwise(
        empty_to_null(F.trim(cell))
    )


def _normalize_cell(cell: Column, column_type: Column, is_declared: Column) -> Column:
    """Return the cell as a string castable to ``column_type``, or null if empty or invalid."""
    timestamp = F.when(
        _is_date(cell) | is_declared, _text(cell).try_cast("timestamp_ntz")
    )
    return (
        F.when(column_type == "double", parse_number(cell).cast("string"))
        .when(column_type == "timestamp_ntz", timestamp.cast("string"))
        .otherwise(_text(cell))
    )


def _resolve_column_types(
    valid_sheets: DataFrame, datasets: DataFrame, declared_types: Mapping[str, str]
) -> DataFrame:
    """Return each table's ``columns``, sorted by ``name``, with ``kind`` and ``is_declared``."""
    cell, name = F.col("cell"), F.col("name")
    cells = F.arrays_zip(
        F.col("header").alias("name"), F.coalesce("cells", F.array()).alias("cell")
    )
    column_stats = (
        explode_sheet_records(valid_sheets, keep_empty_files=True)
        .select(*TABLE_KEY, "is_workbook", F.inline(cells))
        .groupBy(*TABLE_KEY, "name")
        .agg(
            F.count_if(F.trim(cell) != "").alias("n_cells"),
            F.count_if(_is_date(cell)).alias("n_dates"),
            F.count(parse_number(cell)).alias("n_numbers"),
            F.bool_or(cell.rlike("^ *0[0-9]")).alias("has_leading_zero"),
        )
    )
    id_headers = F.array(
        *(
            clean_header(F.col("headers")[f"{entity}_id"])
            for entity in ("stop", "route", "trip")
        )
    )
    inferred_type = (
        F.when(F.array_contains("ids", name) | F.col("has_leading_zero"), "string")
        .when(2 * F.col("n_dates") > F.col("n_cells"), "timestamp_ntz")
        .when(2 * F.col("n_numbers") > F.col("n_cells"), "double")
        .otherwise("string")
    )
    lookup_keys = (
        (F.concat_ws(".", "dataset_name", name), name) if declared_types else ()
    )
    declared_type = F.coalesce(
        *(map_lookup(declared_types, key) for key in lookup_keys), F.lit(None)
    )
    column_spec = F.struct(
        name,
        F.coalesce(declared_type, inferred_type).alias("kind"),
        declared_type.isNotNull().alias("is_declared"),
    )
    by_table = attach_catalog(
        column_stats, datasets, [id_headers.alias("ids")]
    ).groupBy(*TABLE_KEY)
    table_schemas = by_table.agg(
        F.sort_array(F.collect_list(column_spec)).alias("columns")
    )
    return table_schemas.withColumn("table", F.to_json(F.array(*TABLE_KEY)))


def _build_layout(table: Row) -> TableSpec:
    column_types = {column.name: TYPES[column.kind] for column in table.columns}
    geometry_column = GEOMETRY if GEOMETRY not in column_types else f"point-{GEOMETRY}"
    folder = f"tables/{escaped(table.dataset_name) or '%'}/{escaped(table.file_kind)}"
    return TableSpec(
        folder,
        extend_schema(ORIGIN, **column_types),
        geometry_column if table.file_kind == "sites" else None,
    )


def ingest_typed(
    source: str,
    datasets: DataFrame,
    target: str,
    declared_types: Mapping[str, str] | None = None,
) -> dict[tuple[str, str], str]:
    """Overwrite ``tables``, ``misfits`` and ``refused`` under ``target``; return each table's path.

    A cell that does not match its column's type is written as null and logged in ``misfits``. Site
    tables are GeoParquet, with points built from ``x`` and ``y``. ``declared_types`` overrides type
    inference by mapping a cleaned header, or ``<dataset_name>.<header>``, to one of ``TYPES``.
    Columns declared as timestamps also accept ISO strings.
    """
    spark = datasets.sparkSession
    declared_types = declared_types or {}
    if unknown := set(declared_types.values()) - set(TYPES):
        raise ValueError(
            f"unknown column types {sorted(unknown)}; use one of {list(TYPES)}"
        )
    decoders = {"xlsx": partial(first_sheet, date_mark=_DATE_PREFIX)}
    sheets = read_sheets(
        read_landing(spark, source), [*FILE, "file_kind"], True, decoders
    )
    sheets = storage.materialize(
        sheets.withColumn("is_workbook", has_extension("xlsx")), "sheets"
    )
    valid_sheets = sheets.filter(F.col("refusal").isNull())
    table_schemas = storage.materialize(
        _resolve_column_types(valid_sheets, datasets, declared_types), "column-types"
    )
    schema_rows = table_schemas.collect()
    table_specs = {table.table: _build_layout(table) for table in schema_rows}

    def normalize_value(column_spec: Column, position: Column) -> Column:
        return _normalize_cell(
            cell_at(position), column_spec["kind"], column_spec["is_declared"]
        )

    def find_type_mismatch(normalized: Column, index: Column) -> Column:
        text = F.when(normalized.isNull(), _text(cell_at(F.col("positions")[index])))
        entry = F.struct(
            F.col("columns")[index]["name"].alias("column_name"), text.alias("text")
        )
        return F.when(text.isNotNull(), entry)

    positions = F.transform("columns.name", column_position)
    sheets_with_schema = valid_sheets.join(
        broadcast_if_small(table_schemas), TABLE_KEY
    ).withColumn("positions", positions)
    records = explode_sheet_records(
        sheets_with_schema, keep_empty_files=True
    ).withColumn(
        "stored", prevent_inlining(F.zip_with("columns", "positions", normalize_value))
    )
    x, y = (parse_number(cell_at(column_position(axis))) for axis in "xy")
    point = F.when(F.col("file_kind") == "sites", make_point(x, y)).alias("point")
    rows = records.select("table", with_origin(F.col("stored")), point)
    type_mismatches = records.select(
        *FILE,
        "file_kind",
        "row_no",
        F.inline(F.array_compact(F.transform("stored", find_type_mismatch))),
    )
    with storage.replacing(spark, target, stale="tables") as staging_dir:
        run_concurrently(
            spark,
            partial(write_tables, rows, table_specs, staging_dir),
            partial(write_parquet, type_mismatches, f"{staging_dir}/misfits"),
            partial(set_aside, sheets, staging_dir),
        )
    return {
        (t.dataset_name, t.file_kind): f"{target}/{table_specs[t.table].folder}"
        for t in schema_rows
    }
