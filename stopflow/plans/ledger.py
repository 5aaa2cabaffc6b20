"""Load new files incrementally and track every processed file in a ledger.

Each run writes ``long/run=N`` and ``quarantine/run=N``, then commits by writing ``ledger/run=N``.
An uncommitted run is retried with the same run number, so no rows are lost or duplicated.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow import schemas, storage
from stopflow.functions.calendar import timestamp_ntz_literal
from stopflow.operators.standardize import (
    UPLOAD_COLUMNS,
    conform,
    map_fields,
    read_submitted_sheets,
)
from stopflow.plans.stages import store_checked_records
from stopflow.schemas import LOCAL_TIME, LONG, TEXT, struct_of
from stopflow.sinks.tabular import write_parquet
from stopflow.sources.landing import fetch_uploads, list_uploads
from stopflow.sources.sheets import is_first_block
from stopflow.sources.tables import read_parquet

LEDGER = struct_of(
    file_id=LONG,
    dataset_name=TEXT,
    sha256=TEXT,
    status=TEXT,
    duplicate_of=LONG,
    n_rows=LONG,
    file_name=TEXT,
    received_at=LOCAL_TIME,
)


def _list_completed_runs(spark: SparkSession, store: str) -> list[str]:
    run_paths = [
        f"{store}/ledger/{name}"
        for name in storage.list_names(spark, f"{store}/ledger")
    ]
    return [path for path in run_paths if storage.is_write_complete(spark, path)]


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """Read the ledger: one row per file, with status ``loaded``, ``refused`` or ``duplicate``."""
    return spark.read.schema(LEDGER).parquet(*_list_completed_runs(spark, store))


def read_long_table(spark: SparkSession, store: str) -> DataFrame:
    """Read the standardized rows of all loaded files."""
    return read_parquet(spark, f"{store}/long", schemas.LONG_TABLE)


def _mark_duplicates(new_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``duplicate_of``, linking duplicates to the first file with the same dataset and hash."""
    dedup_keys = ["dataset_name", "sha256"]

    def select_arrival_order(files: DataFrame, is_new: bool) -> DataFrame:
        sort_key = F.struct(F.lit(is_new).alias("is_new"), "received_at", "file_id")
        return files.select(*dedup_keys, sort_key.alias("arrival"))

    originals = (
        select_arrival_order(ledger, False)
        .union(select_arrival_order(new_files, True))
        .groupBy(*dedup_keys)
        .agg(F.min("arrival")["file_id"].alias("original"))
    )
    joined = new_files.join(originals, dedup_keys)
    return joined.select(
        *new_files.columns, F.nullif("original", "file_id").alias("duplicate_of")
    )


def _build_ledger_entries(
    files: DataFrame, loaded: DataFrame, quarantine: DataFrame
) -> DataFrame:
    row_counts = loaded.groupBy("file_id").agg(F.count("*").alias("n_rows"))
    rejected_files = quarantine.filter(F.col("row_no").isNull()).select(
        "file_id", "reason"
    )
    status = (
        F.when(F.col("duplicate_of").isNotNull(), "duplicate")
        .when(F.col("reason").isNotNull(), "refused")
        .otherwise("loaded")
    )
    entries = files.join(row_counts, "file_id", "left").join(
        rejected_files, "file_id", "left"
    )
    return entries.withColumn("status", status).fillna({"n_rows": 0}).to(LEDGER)


def load_new_files(
    source: str, datasets: DataFrame, store: str, cutoff: datetime | None = None
) -> int:
    """Load count files from ``source`` that are not in the ledger and return the new file count.

    If ``cutoff`` is set, files received after it are deferred to the next run.
    """
    spark = datasets.sparkSession
    ledger = read_ledger(spark, store)
    partition = f"run={len(_list_completed_runs(spark, store))}"
    uploads = list_uploads(spark, source).filter(F.col("file_kind") == "counts")
    if cutoff is not None:
        uploads = uploads.filter(F.col("received_at") <= timestamp_ntz_literal(cutoff))
    new_files, n_new = storage.materialize_with_count(
        uploads.join(ledger, "file_id", "left_anti"), "new"
    )
    if not n_new:
        return 0

    hashed = fetch_uploads(new_files, source).withColumn(
        "sha256", F.sha2("content", 256)
    )
    sheets = storage.materialize(
        read_submitted_sheets(hashed, datasets, "sha256"), "sheets"
    )
    file_hashes = sheets.filter(is_first_block()).select(*UPLOAD_COLUMNS, "sha256")
    files = storage.materialize(_mark_duplicates(file_hashes, ledger), "files")
    deduplicated = sheets.join(
        files.filter(F.col("duplicate_of").isNull()), "file_id", "left_semi"
    )
    long_path = f"{store}/long/{partition}"
    quarantine_path = f"{store}/quarantine/{partition}"
    loaded = store_checked_records(
        conform(map_fields(deduplicated)), long_path, quarantine_path
    )
    quarantine = read_parquet(spark, quarantine_path, schemas.QUARANTINE)
    write_parquet(
        _build_ledger_entries(files, loaded, quarantine), f"{store}/ledger/{partition}"
    )
    return n_new
