"""Read CSV files that share a schema, using Spark's built-in reader."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from stopflow import schemas
from stopflow.functions.columns import quoted
from stopflow.functions.text import empty_to_null
from stopflow.storage import escape_glob

# RFC 4180 with a header row. Leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_csv(spark: SparkSession, paths: str | list[str], **options) -> DataFrame:
    """Read CSV files as string columns, so that IDs keep their leading zeros."""
    paths = [
        escape_glob(path) for path in ([paths] if isinstance(paths, str) else paths)
    ]
    return (
        spark.read.options(**CSV_OPTIONS, multiLine=True).options(**options).csv(paths)
    )


def _cast_column(field: StructField) -> Column:
    cell = empty_to_null(F.col(quoted(field.name)))
    is_boolean = isinstance(field.dataType, BooleanType)
    return (
        cell.cast("double") != 0 if is_boolean else cell.cast(field.dataType)
    ).alias(field.name)


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load the columns of ``schema`` by name. Empty cells are null; booleans are 0/1 or 0.0/1.0."""
    return scan_csv(spark, path).select(*map(_cast_column, schema))


def load_release(spark: SparkSession, path: str) -> DataFrame:
    """Load a published ridership table, cast to the release schema."""
    return load_csv(spark, path, schemas.RELEASE)


def load_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Load a published catalog, cast to the catalog schema, without its index column."""
    return load_csv(spark, path, schemas.CATALOG)
