"""Data quality checks that fail a job before it publishes an invalid table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class CheckFailed(ValueError):
    """Raised when a table violates a constraint that downstream consumers rely on."""


def require_unique(rows: DataFrame, key: str) -> None:
    """Fail if ``key`` has null or duplicate values."""
    violations = (
        rows.groupBy(key).count().filter((F.col("count") > 1) | F.col(key).isNull())
    )
    if example := violations.first():
        raise CheckFailed(
            f"{key} must be unique and filled: {example[1]} rows have {example[0]!r}"
        )


def require_schema(rows: DataFrame, schema: StructType) -> None:
    """Fail unless the column names, order and types match ``schema``."""
    if rows.schema.simpleString() != schema.simpleString():
        raise CheckFailed(
            f"expected {schema.simpleString()}, got {rows.schema.simpleString()}"
        )


def require_same_count(before: DataFrame, after: DataFrame, step: str) -> None:
    """Fail if a step changed the row count."""
    n_before, n_after = before.count(), after.count()
    if n_before != n_after:
        raise CheckFailed(f"{step} turned {n_before} rows into {n_after}")
