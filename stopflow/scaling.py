"""Utilities for task sizing, size-checked broadcasts and skewed joins."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow.storage import materialize

BROADCAST_BYTES = 8 << 20
BYTES_PER_TASK = 32 << 20
ROWS_PER_TASK = 1_000_000

# Input split size for count tables. A row takes under ten bytes in Parquet but hundreds in a sort
# or hash table, so Spark's default 128 MB split would expand to gigabytes in memory.
SPLIT_BYTES = 8 << 20

# Memory use scales with row count rather than file size, so also set a target average number of
# rows per split and a maximum number of output rows per scan task.
SPLIT_ROWS = 500_000
MAX_SCAN_ROWS = 4 * SPLIT_ROWS

# Keeps runs of consecutive rows long enough for map-side aggregation, but short enough to
# distribute evenly across tasks.
_RUNS_PER_TASK = 128

_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def create_sized_session(
    spark: SparkSession, n_bytes: int, n_rows: int = 0
) -> SparkSession:
    """Return a session tuned to keep task size bounded for ``n_bytes`` of compressed input.

    The session inherits the config of ``spark`` without modifying it, and partitions scans and
    shuffles at least as finely. If no overrides are needed, as for a small table, ``spark`` itself
    is returned. Pass ``n_rows`` to also size a highly compressed table by its row count.
    """
    if n_bytes <= SPLIT_BYTES:
        return spark
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    n_splits = max(math.ceil(n_rows / SPLIT_ROWS), 1)
    limits = {
        "spark.sql.files.maxPartitionBytes": min(
            SPLIT_BYTES, math.ceil(n_bytes / n_splits)
        ),
        "spark.sql.files.openCostInBytes": SPLIT_BYTES // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * SPLIT_BYTES,
    }
    overrides = {
        key: limit
        for key, limit in limits.items()
        if parse_bytes(spark.conf.get(key)) > limit
    }
    current_partitions = spark.conf.get(
        _FIRST_PARTITIONS, spark.conf.get("spark.sql.shuffle.partitions")
    )
    if (n_partitions := max(math.ceil(2 * n_bytes / SPLIT_BYTES), n_splits)) > int(
        current_partitions
    ):
        overrides[_FIRST_PARTITIONS] = n_partitions
    if not overrides:
        return spark
    sized_spark = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - sized_spark.conf.getAll.items())
    for key, value in (inherited_conf | overrides).items():
        sized_spark.conf.set(key, value)
    return sized_spark


def bounded_scan(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Scan a Parquet table via ``read`` with bounded task size, regardless of row group size.

    A large table is read in a session from ``create_sized_session``. Sizing it triggers a row
    count, which reads no column data.
    """
    scan = read(spark)
    if (n_bytes := estimate_size_bytes(scan)) <= SPLIT_BYTES:
        return scan
    sized_spark = create_sized_session(spark, n_bytes, scan.count())
    return _subdivide_oversized_splits(
        scan if sized_spark is spark else read(sized_spark)
    )


def _subdivide_oversized_splits(scan: DataFrame) -> DataFrame:
    """If any split has too many rows, read each split in several tasks that keep disjoint rows.

    A split cannot be smaller than a row group, and a typical 128 MB row group holds over ten
    million count records. This repeats the decoding, but a repartition would buffer the whole
    split in one task.
    """
    max_split_rows = (
        scan.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] or 0
    )
    if max_split_rows <= MAX_SCAN_ROWS:
        return scan
    n_shards = math.ceil(max_split_rows / MAX_SCAN_ROWS)
    run_length = math.ceil(MAX_SCAN_ROWS / _RUNS_PER_TASK)
    shard_id = (
        F.floor(scan.metadataColumn("_metadata")["row_index"] / run_length) % n_shards
    )
    return reduce(
        DataFrame.union, (scan.filter(shard_id == i) for i in range(n_shards))
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and huge if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast threshold."""
    return estimate_size_bytes(rows) <= BROADCAST_BYTES


def broadcast_if_small(
    rows: DataFrame, size_proxy: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if the estimated size is small enough; otherwise the join shuffles.

    The optimizer overestimates aggregates of large tables. If ``rows`` has at most a few rows per
    row of another table, such as the manifest, pass that table as ``size_proxy``.
    """
    return (
        F.broadcast(rows)
        if is_broadcastable(rows if size_proxy is None else size_proxy)
        else rows
    )


def summary(aggregated: DataFrame) -> DataFrame:
    """Materialize an aggregate before joining it back to rows with potentially skewed keys.

    The broadcast decision then uses its actual size. If it is too large to broadcast, the join
    runs in a separate stage, where Spark can split skewed partitions across tasks.
    """
    return broadcast_if_small(materialize(aggregated, "summary"))


def hint_sort_merge(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk and split skewed partitions.

    The optimizer estimates a table's size from its files and ignores growth from explode, so it
    would otherwise broadcast millions of generated rows.
    """
    return rows.hint("shuffle_merge")


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small but compute-heavy input across all cores.

    A large input already has enough splits and is not shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores, key)
        if estimate_size_bytes(rows) < n_cores * BYTES_PER_TASK
        else rows
    )


def with_row_position_hash(rows: DataFrame, name: str, content: Column) -> DataFrame:
    """Add a hash of each row's position, which distinguishes even duplicate rows.

    Each partition is first sorted by ``content``, a hash of the row, so positions are
    deterministic across task retries regardless of read order.
    """
    return rows.sortWithinPartitions(content).withColumn(
        name, F.xxhash64(F.monotonically_increasing_id())
    )


def with_salt(
    rows: DataFrame, key_counts: DataFrame, join_keys: list[str], n_salts: Column
) -> DataFrame:
    """Add ``n_salts``, the salt bucket count per key of ``key_counts``, and each row's ``salt``."""
    hot_keys = key_counts.select(*join_keys, n_salts.alias("n_salts")).filter(
        F.col("n_salts") > 1
    )
    joined = rows.join(summary(hot_keys), join_keys, "left").fillna({"n_salts": 1})
    hashed = with_row_position_hash(
        joined, "salt", F.when(F.col("n_salts") > 1, F.xxhash64(*rows.columns))
    )
    return hashed.withColumn("salt", F.pmod("salt", "n_salts"))


def explode_salts(rows: DataFrame, n_salts: Column) -> DataFrame:
    """Replicate each row once per ``salt`` value of its key."""
    return rows.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))


def salted_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    n_rows: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left-join a materialized ``lookup`` with one row per key, salting hot keys.

    ``n_rows`` names the lookup column that holds each key's row count in ``rows``; it is dropped
    from the result. Salting adds a sort of all rows, so it is used only if some key needs it.
    """
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup.drop(n_rows)), join_keys, "left")
    if lookup.filter(F.col(n_rows) > rows_per_task).isEmpty():
        return rows.join(hint_sort_merge(lookup.drop(n_rows)), join_keys, "left")
    n_salts = F.greatest(F.ceil(F.col(n_rows) / rows_per_task), F.lit(1))
    salted_rows = with_salt(rows, lookup, join_keys, n_salts)
    salted_lookup = explode_salts(lookup, n_salts)
    return salted_rows.join(
        hint_sort_merge(salted_lookup), [*join_keys, "salt"], "left"
    ).drop("salt", "n_salts", n_rows)
