"""Resumable end-to-end collection pipeline, from raw agency files to the published release."""

import hashlib
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow import __version__, schemas, storage
from stopflow.operators.averages import AveragingRules
from stopflow.operators.standardize import (
    checked_records,
    build_long_table,
    build_quarantine,
)
from stopflow.operators.versions import flag_latest_files
from stopflow.plans import stages, updates
from stopflow.session import run_concurrently
from stopflow.sinks.tabular import write_parquet
from stopflow.sources.folders import with_content
from stopflow.sources.landing import is_upload_table, list_uploads, read_uploads
from stopflow.sources.tables import read_counts, read_gtfs_stops, read_parquet

log = logging.getLogger(__name__)


def _fingerprint_inputs(
    uploads: DataFrame, tables: list[str], rules: AveragingRules
) -> str:
    """Hash the package version, rules, and each input file's path, size and modification time."""
    reader = uploads.sparkSession.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    table_file_hashes = reader.load(tables).select(
        F.xxhash64("path", "length", "modificationTime").alias("hash")
    )
    combined_hash = (
        table_file_hashes.union(uploads.select(F.xxhash64(*uploads.columns)))
        .agg(F.bit_xor("hash"))
        .first()[0]
    )
    return hashlib.sha1(f"{__version__} {combined_hash} {rules}".encode()).hexdigest()[
        :16
    ]


def _run_stage_if_incomplete(
    spark: SparkSession, folder: str, stage: Callable[[], object]
) -> None:
    """Run the stage that writes to ``folder``, skipping it if a previous attempt completed it."""
    if storage.is_write_complete(spark, folder):
        log.info("%s is already finished", folder)
        return
    stage()
    storage.touch(spark, f"{folder}/_SUCCESS")


def run_collection(
    spark: SparkSession,
    source: str,
    manifest: str,
    gtfs_stops: str,
    work: str,
    public: str,
    rules: AveragingRules = AveragingRules(),
) -> str:
    """Standardize, enrich, average and publish the files in ``source``.

    Stage outputs are written under ``work`` to a run directory named after the input fingerprint,
    so a restart skips completed stages, while changed inputs start a new run. Returns the run
    directory, which contains ``standardized``, ``enriched`` and the ``private`` release.
    """
    upload_metadata = list_uploads(spark, source)
    tables = [manifest, gtfs_stops, *([source] if is_upload_table(source) else [])]
    run_dir = f"{work}/{_fingerprint_inputs(upload_metadata, tables, rules)}"
    standardized_dir = f"{run_dir}/standardized"
    enriched_dir = f"{run_dir}/enriched"
    private_dir = f"{run_dir}/private"
    datasets = read_parquet(spark, manifest, schemas.MANIFEST)
    gtfs_stops_df = read_gtfs_stops(spark, gtfs_stops)

    def read_latest_counts() -> DataFrame:
        schema = schemas.extend_schema(schemas.LONG_TABLE, is_latest=schemas.BOOLEAN)
        return read_counts(spark, f"{standardized_dir}/long", schema).filter(
            "is_latest"
        )

    def run_standardize_stage() -> None:
        uploads = (
            read_uploads(spark, source)
            if is_upload_table(source)
            else with_content(upload_metadata)
        )
        checked_df = storage.materialize(checked_records(uploads, datasets), "checked")
        run_concurrently(
            spark,
            lambda: write_parquet(
                build_quarantine(checked_df), f"{standardized_dir}/quarantine"
            ),
            lambda: write_parquet(
                flag_latest_files(build_long_table(checked_df)),
                f"{standardized_dir}/long",
            ),
        )

    def run_enrich_stage() -> None:
        stages.enrich_stage(read_latest_counts(), datasets, gtfs_stops_df, enriched_dir)

    def run_private_stage() -> None:
        stages.private_stage(
            read_latest_counts(), datasets, gtfs_stops_df, rules, private_dir
        )

    _run_stage_if_incomplete(spark, standardized_dir, run_standardize_stage)
    run_concurrently(
        spark,
        partial(_run_stage_if_incomplete, spark, enriched_dir, run_enrich_stage),
        partial(_run_stage_if_incomplete, spark, private_dir, run_private_stage),
    )
    stages.publish_stage(spark, private_dir, public)
    return run_dir


def run_incremental_collection(
    source: str,
    long_table: str,
    datasets: DataFrame,
    gtfs_stops: DataFrame,
    work: str,
    public: str,
    rules: AveragingRules = AveragingRules(),
) -> None:
    """Upsert the files in ``source`` into the long table and publish a release of the full table.

    Each dataset's alias rule and last counted day come from ``datasets``; see ``with_settings``.
    Quarantined records and the private release are written under ``work``. Runs are idempotent,
    and a failed run leaves the previous release intact.
    """
    spark = datasets.sparkSession
    target_table = updates.long_table(spark, long_table)
    new_rows = stages.standardize_stage(
        read_uploads(spark, source), datasets, f"{work}/standardized"
    )
    updates.upsert_counts(new_rows, target_table)
    stages.private_stage(
        target_table.read(), datasets, gtfs_stops, rules, f"{work}/private"
    )
    stages.publish_stage(spark, f"{work}/private", public)
