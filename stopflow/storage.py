"""Hadoop file system utilities and shared scratch storage that survives executor loss."""

import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stopflow.session import is_local

REPLACED = "_replaced"

_RUN_FOLDER = f"stopflow-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Set modification times so that a file stream reads the files in name order."""
    now_ms = time.time_ns() // 1_000_000
    for offset, name in enumerate(list_names(spark, folder)):
        fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
        fs.setTimes(hadoop_path, now_ms + offset, -1)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a path within the same file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def read_marker(spark: SparkSession, folder: str) -> str | None:
    """Return the marker value last written to ``folder`` by ``set_mark``, if any."""
    return next(iter(list_names(spark, folder)), None)


def set_mark(spark: SparkSession, folder: str, mark: str) -> None:
    """Atomically store a short marker value as the name of the only file in ``folder``."""
    if previous_marker := read_marker(spark, folder):
        rename(spark, f"{folder}/{previous_marker}", f"{folder}/{mark}")
    else:
        touch(spark, f"{folder}/{mark}")


def _commit_staged_files(
    spark: SparkSession, draft: str, folder: str, stale: str | None
) -> None:
    staged = list_names(spark, draft)
    existing = list_names(spark, folder)
    outdated = [
        name
        for name in existing
        if name in staged or stale and re.fullmatch(stale, name)
    ]
    archive_dir = (
        f"{folder}/{REPLACED}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    )
    if outdated:
        fs, hadoop_path = _resolve_hadoop_path(spark, archive_dir)
        fs.mkdirs(hadoop_path)
    with ExitStack() as rollback:
        for names, source, target in (
            (outdated, folder, archive_dir),
            (staged, draft, folder),
        ):
            for name in names:
                rename(spark, f"{source}/{name}", f"{target}/{name}")
                rollback.callback(rename, spark, f"{target}/{name}", f"{source}/{name}")
        rollback.pop_all()


@contextmanager
def replacing(
    spark: SparkSession, folder: str, stale: str | None = None
) -> Iterator[str]:
    """Yield a staging directory and commit its entries to ``folder`` on success.

    On failure, ``folder`` is left unchanged. Existing entries that share a name with a staged entry
    or match the ``stale`` regex are never deleted: they are archived under ``_replaced``, which
    readers ignore.
    """
    staging_dir = f"{folder}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield staging_dir
        _commit_staged_files(spark, staging_dir, folder, stale)
    finally:
        fs.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified, percent-encoded URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or the SparkContext's checkpoint directory.

    If neither is set, local sessions fall back to a temporary directory and others raise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stopflow-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's shared scratch directory, which is deleted on exit."""
    run_dir = f"{get_checkpoint_dir(spark).rstrip('/')}/{_RUN_FOLDER}"
    fs, hadoop_path = _resolve_hadoop_path(spark, run_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{run_dir}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics, so the result is broadcast only if it is actually small.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and compute the row count in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count("*").alias("n")), label
    )
    return materialized_df, observation.get["n"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
