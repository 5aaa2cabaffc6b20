"""Streaming sources and helpers for starting streaming queries."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stopflow.session import is_local
from stopflow.sources.folders import FILES, list_files, with_content
from stopflow.sources.landing import as_uploads
from stopflow.sources.tables import Tables, read_parquet
from stopflow.storage import (
    materialize_with_count,
    set_mtimes_in_name_order,
    scratch_path,
    touch,
)

# State grows with the data, so keep it on disk in RocksDB and use changelog checkpointing.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def watch_landing(
    spark: SparkSession, landing_dir: str, store: str, every: str | None = None
) -> DataFrame:
    """Return the files in a landing directory as a stream of uploads.

    Spark's file source skips empty files and some file names, so the stream reads the
    ``<store>/arrivals`` table instead. New files are registered there immediately, and then at the
    interval ``every`` if it is set.
    """
    arrivals_path = f"{store}/arrivals"
    touch(spark, f"{arrivals_path}/_SUCCESS")

    def register_new_files(*_) -> None:
        registered_df = read_parquet(spark, arrivals_path, FILES)
        unregistered_df = list_files(spark, landing_dir).join(
            registered_df, ["relative_path", "modified_at"], "left_anti"
        )
        new_files_df, n_new_files = materialize_with_count(unregistered_df, "arrivals")
        if n_new_files:
            new_files_df.write.mode("append").parquet(arrivals_path)

    register_new_files()
    if every:
        poller = (
            spark.readStream.format("rate")
            .load()
            .writeStream.trigger(processingTime=every)
        )
        poller.foreachBatch(register_new_files).start(
            checkpointLocation=scratch_path(spark, "clock")
        )
    return with_content(as_uploads(read_parquet_stream(spark, arrivals_path, FILES)))


def replay_table(
    tables: Tables, name: str, columns: Sequence[str] = ("*",), n_batches: int = 3
) -> DataFrame:
    """Replay a stored table in about ``n_batches`` micro-batches to backfill a streaming job.

    A table with enough files is streamed in place; otherwise it is first split into more files.
    """
    df = tables.read(name).select(*columns)
    path = tables.path(name)
    spark = df.sparkSession
    if len(df.inputFiles()) < n_batches:
        n_files = n_batches * spark.sparkContext.defaultParallelism
        path = scratch_path(spark, f"{name}-deliveries")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
            path
        )
        set_mtimes_in_name_order(spark, path)
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = math.ceil(len(df.inputFiles()) / n_batches)
    return read_parquet_stream(spark, path, df.schema, files_per_batch)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, which must be idempotent.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query keeps running. Otherwise
    it processes the available data and stops, and the next run resumes from ``checkpoint_dir``.
    No watermark is set, so late data is never dropped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    settings = dict(_ROCKSDB_STATE_CONF)
    if is_local(spark):
        # Each shuffle partition opens a state store, and Spark's default is sized for a cluster.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _temporary_conf_defaults(spark, settings):
        return writer.start(checkpointLocation=checkpoint_dir)
