"""Standardize agency files as they arrive and update each dataset's catalog statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopflow.functions.keys import dataset_id
from stopflow.functions.measures import sum_columns
from stopflow.operators.catalog import field_presence_aggs, collection_window_aggs
from stopflow.operators.standardize import checked_records
from stopflow.plans.stages import store_checked_records
from stopflow.schemas import (
    DATE,
    DOUBLE,
    BOOLEAN,
    LONG,
    TEXT,
    TRACKED_FIELDS,
    struct_of,
)
from stopflow.sinks.merged_table import MergedTable
from stopflow.streaming import runner

_PRESENCE_FLAG_COLUMNS = [f"{field}_exists" for field in TRACKED_FIELDS]

DATASET_STATS_SCHEMA = struct_of(
    dataset_name=TEXT,
    n_files=LONG,
    n_records=LONG,
    start_date_collected=DATE,
    end_date_collected=DATE,
    **dict.fromkeys(_PRESENCE_FLAG_COLUMNS, BOOLEAN),
    boardings=DOUBLE,
    dataset_id=TEXT,
)


def dataset_stats_table(spark: SparkSession, store: str) -> MergedTable:
    """Return the table of cumulative statistics for each dataset with ingested rows."""
    return MergedTable(
        spark, f"{store}/facts", DATASET_STATS_SCHEMA, _merge_dataset_stats
    )


def _compute_file_stats(long_df: DataFrame) -> DataFrame:
    return long_df.groupBy("dataset_name", "file_id").agg(
        F.lit(1).alias("n_files"),
        F.count("*").alias("n_records"),
        *collection_window_aggs(),
        *field_presence_aggs(),
        *sum_columns("boardings"),
        dataset_id(),
    )


def _merge_dataset_stats(facts: DataFrame) -> DataFrame:
    return facts.groupBy("dataset_name", "dataset_id").agg(
        *sum_columns("n_files", "n_records", "boardings"),
        F.min("start_date_collected").alias("start_date_collected"),
        F.max("end_date_collected").alias("end_date_collected"),
        *(F.bool_or(flag).alias(flag) for flag in _PRESENCE_FLAG_COLUMNS),
    )


def start_submissions(
    uploads: DataFrame, datasets: DataFrame, store: str, every: str | None = None
) -> StreamingQuery:
    """Start the stream that ingests uploads and updates ``dataset_stats_table``.

    Each micro-batch writes one partition of the ``long`` and ``quarantine`` tables in ``store``.
    """
    stats_table = dataset_stats_table(uploads.sparkSession, store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = (f"{store}/{name}/batch={batch_id}" for name in ("long", "quarantine"))
        stats_table.upsert(
            _compute_file_stats(store_checked_records(batch_df, *paths)), batch_id
        )

    records = checked_records(uploads, datasets)
    return runner.start(records, write_batch, f"{store}/checkpoint", every)
