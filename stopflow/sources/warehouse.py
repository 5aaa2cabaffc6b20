"""Extract warehouse tables from any catalog configured in the Spark session."""

import hashlib
from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow.functions.columns import quoted
from stopflow.operators.geo import from_wkt
from stopflow.sources.tables import TABLE_SCHEMAS, Tables
from stopflow.storage import scratch_path, to_uri

SESSION_CATALOG = "spark_catalog"


def register_table(tables: Tables, name: str) -> tuple[str, str, str]:
    """Register an input table in the session catalog and return its three-part name.

    The table is external, so no data is copied. Each data directory gets its own schema.
    """
    spark = tables.spark
    data_uri = to_uri(spark, tables.folder)
    schema = f"stopflow_{hashlib.sha1(data_uri.encode()).hexdigest()[:12]}"
    namespace = f"{SESSION_CATALOG}.{schema}"
    table = f"{namespace}.{name}"
    definition = f"({TABLE_SCHEMAS[name].toDDL()}) USING parquet"
    schema_path = scratch_path(spark, schema)
    table_path = unquote(to_uri(spark, tables.path(name)))
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {{at}}", at=schema_path
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} {definition} LOCATION {{at}}",
        at=table_path,
    )
    spark.catalog.refreshTable(table)
    return SESSION_CATALOG, schema, name


def extract(
    spark: SparkSession,
    catalog: str,
    schema: str,
    table: str,
    *,
    columns: Sequence[str] | None = None,
    date_column: str | None = None,
    start: date | str | None = None,
    end: date | str | None = None,
    predicate: str | None = None,
    geometry_column: str | None = None,
    geometry_type: str = "point",
) -> DataFrame:
    """Read a table by its three-part name, with predicate pushdown and column pruning.

    Args:
        columns: Columns to select, in order. Defaults to all columns.
        date_column: Column filtered by ``start`` and ``end`` (both inclusive). It is returned as
            a timestamp without time zone.
        predicate: Additional SQL filter, which may reference unselected columns. It is applied
            separately, so an ``OR`` inside it cannot bypass the date range.
        geometry_column: WKT column to replace with a WGS84 ``geometry`` column.
        geometry_type: ``point`` for a single WKT point, ``line`` for an array of WKT points.
    """
    if (start or end) and not date_column:
        raise ValueError("a date range needs a date column")
    df = spark.read.table(".".join(map(quoted, (catalog, schema, table))))
    if start:
        df = df.filter(
            F.col(quoted(date_column)).cast("date") >= F.lit(start).cast("date")
        )
    if end:
        df = df.filter(
            F.col(quoted(date_column)).cast("date") <= F.lit(end).cast("date")
        )
    if predicate:
        df = df.filter(predicate)
    if date_column:
        df = df.withColumn(
            date_column, F.col(quoted(date_column)).cast("timestamp_ntz")
        )
    if columns:
        df = df.select(*map(quoted, columns))
    return from_wkt(df, geometry_column, geometry_type) if geometry_column else df
