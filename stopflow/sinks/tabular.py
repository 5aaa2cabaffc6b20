"""Parquet and CSV writers. Every write overwrites its target through Spark's commit protocol."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopflow.functions.columns import quoted
from stopflow.sources.delimited import CSV_OPTIONS, scan_csv
from stopflow.storage import replacing

# Cells may contain line breaks, so CSV files are not splittable and must stay small.
_CSV_ROWS_PER_FILE = 1_000_000


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with a Parquet dataset, removing any stale partitions."""
    rows = rows.hint("rebalance", *partition_by) if partition_by else rows
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files that have a header, ISO dates and booleans as 0/1."""
    boolean_columns = [name for name, dtype in rows.dtypes if dtype == "boolean"]
    output_df = rows.withColumns(
        {name: F.col(quoted(name)).cast("int") for name in boolean_columns}
    )
    writer = output_df.write.mode("overwrite").option(
        "maxRecordsPerFile", _CSV_ROWS_PER_FILE
    )
    writer.options(**CSV_OPTIONS, emptyValue="").csv(path)


def write_indexed_catalog(catalog: DataFrame, path: str) -> None:
    """Write the catalog, one row per dataset, as one CSV file with a leading unnamed index column."""
    index = F.row_number().over(Window.orderBy("dataset_name")) - 1
    write_csv(catalog.select(index.alias(""), "*"), path)


def publish_dataset(
    spark: SparkSession, source_path: str, public_folder: str, public_name: str
) -> str:
    """Republish a private table under a public name, and return its new path.

    Names ending in ``.csv`` are CSV and all others Parquet, so publishing can also convert formats.
    """
    df = (
        scan_csv(spark, source_path)
        if source_path.endswith(".csv")
        else spark.read.parquet(source_path)
    )
    target_path = f"{public_folder}/{public_name}"
    folder, name = posixpath.split(target_path)
    with replacing(spark, folder) as staging_dir:
        (write_csv if name.endswith(".csv") else write_parquet)(
            df, f"{staging_dir}/{name}"
        )
    return target_path
