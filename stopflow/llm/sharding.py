"""Size-balanced sharding by histogram sort (Kale and Krishnan, 1993), using DataFrame functions.

Rows are sorted by a hash key, which also randomises the corpus order. The key range is split into
buckets (the ``cell`` column), and each pass counts the exact bytes and rows below every bucket
boundary. Buckets are refined only where a splitter is still too far from its target or the data is
skewed. The passes read 16 bytes per document; the documents themselves are shuffled once, by
bucket, so no task ever sorts a whole shard.
"""

import json
import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopflow.scaling import BYTES_PER_TASK, with_row_position_hash
from stopflow.storage import materialize

# A key's high bits hash the text, so duplicates sort together. Its low bits hash the ID, so a group
# of duplicates can still be split.
_KEY_BITS, _ID_BITS = 62, 20

# The first pass has between 2**10 and 2**18 buckets, and later passes split a bucket into 2**6.
_MIN_CELL_BITS = 10
_MAX_CELL_BITS = 18
_PROBE_BITS = 6

# A bucket larger than this multiple of the average size is split even if it contains no splitter.
_HEAVY_KEY_FACTOR = 16


class _Bucket(NamedTuple):
    cell: int
    n_bytes: int
    n_rows: int
    min_key: int
    max_key: int


def _size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _sort_key(seed: int) -> Column:
    text_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "text"), 64 - _KEY_BITS + _ID_BITS
    )
    return F.shiftleft(text_bits, _ID_BITS) + F.pmod(
        F.xxhash64("doc_id"), F.lit(1 << _ID_BITS)
    )


def _build_broadcast_lookup(
    spark: SparkSession, rows: list[tuple], *column_names: str
) -> DataFrame:
    """Build a broadcast table of integers inside the JVM, with at most one row per bucket."""
    rows_json = F.lit(str([list(row) for row in rows]))
    values = spark.range(1).select(
        F.explode(F.from_json(rows_json, "array<array<long>>")).alias("row")
    )
    return F.broadcast(
        values.select(
            *(F.col("row")[i].alias(name) for i, name in enumerate(column_names))
        )
    )


def _build_split_lookup(
    spark: SparkSession, first_width: int, cuts: list[dict[int, int]]
) -> DataFrame:
    """Build a broadcast table mapping each split first-pass bucket to its ``cuts`` per pass."""
    cuts_by_root = defaultdict(lambda: [{} for _ in cuts])
    for pass_idx, widths in enumerate(cuts):
        for bucket_id, width in widths.items():
            cuts_by_root[bucket_id - bucket_id % first_width][pass_idx][
                bucket_id
            ] = width
    cuts_json = F.lit(
        json.dumps(
            [
                {"cell": root, "cuts": root_cuts}
                for root, root_cuts in cuts_by_root.items()
            ]
        )
    )
    entries = F.from_json(
        cuts_json, "array<struct<cell: long, cuts: array<map<string, long>>>>"
    )
    return F.broadcast(spark.range(1).select(F.inline(entries)))


def _with_bucket(
    rows: DataFrame, first_width: int, cuts: list[dict[int, int]], how: str = "left"
) -> DataFrame:
    """Add ``cell``, the lower bound of each ``key``'s bucket, and the last pass's ``width``.

    A single join covers all passes. ``how="inner"`` drops buckets that were never split.
    """
    lower_bound = F.col("key") - F.col("key") % F.col("width")
    rows = rows.withColumn("width", F.lit(first_width)).withColumn("cell", lower_bound)
    if cuts:
        rows = rows.join(
            _build_split_lookup(rows.sparkSession, first_width, cuts), "cell", how
        )
    for pass_idx in range(len(cuts)):
        width = F.try_element_at(F.col("cuts")[pass_idx], F.col("cell").cast("string"))
        rows = rows.withColumn("width", width).withColumn(
            "cell", F.coalesce(lower_bound, "cell")
        )
    return rows.drop("cuts")


def _compute_histogram(
    keys: DataFrame, first_width: int, cuts: list[dict[int, int]]
) -> list[_Bucket]:
    """Collect the size, row count and key range of each bucket created by the last pass."""
    bucket_stats = (
        _with_bucket(keys, first_width, cuts, "inner")
        .groupBy("cell")
        .agg(
            F.sum("size"),
            F.count("*"),
            F.min("key"),
            F.max("key"),
            F.max("width").alias("width"),
        )
    )
    return [
        _Bucket(*row)
        for row in bucket_stats.dropna(subset="width").drop("width").collect()
    ]


def _find_buckets_to_split(
    buckets: list[_Bucket],
    n_shards: int,
    tolerance: float,
    group_share: float,
    max_bucket_bytes: float,
) -> dict[int, int]:
    """Map each bucket that needs refining to the width of its sub-buckets."""
    byte_offsets = [0, *accumulate(bucket.n_bytes for bucket in buckets)]
    shard_bytes = byte_offsets[-1] / n_shards
    to_split = {bucket for bucket in buckets if bucket.n_bytes > max_bucket_bytes}
    for target in (shard * shard_bytes for shard in range(1, n_shards) if buckets):
        i = bisect_right(byte_offsets, target) - 1
        is_single_text = (
            buckets[i].min_key >> _ID_BITS == buckets[i].max_key >> _ID_BITS
        )
        if is_single_text and buckets[i].n_bytes <= group_share * shard_bytes:
            continue
        if (
            min(target - byte_offsets[i], byte_offsets[i + 1] - target)
            > tolerance * shard_bytes
        ):
            to_split.add(buckets[i])
    return {
        bucket.cell: 1
        << max((bucket.min_key ^ bucket.max_key).bit_length() - _PROBE_BITS, 0)
        for bucket in to_split
        if bucket.min_key < bucket.max_key
    }


def _refine_buckets(
    keyed: DataFrame, n_shards: int, tolerance: float, group_share: float
) -> tuple[list[_Bucket], Callable[[DataFrame], DataFrame]]:
    """Refine buckets until none needs splitting. Return them and a transform that adds ``cell``."""
    keys = materialize(keyed.select("key", "size"), "sort-keys")
    total_bytes = keys.agg(F.sum("size")).first()[0] or 1
    bits = min(
        max(math.ceil(math.log2(total_bytes / BYTES_PER_TASK)), _MIN_CELL_BITS),
        _MAX_CELL_BITS,
    )
    first_width = 1 << (_KEY_BITS - bits)
    max_bucket_bytes = _HEAVY_KEY_FACTOR * total_bytes / 2**bits

    cuts: list[dict[int, int]] = []
    buckets = sorted(_compute_histogram(keys, first_width, cuts))
    while widths := _find_buckets_to_split(
        buckets, n_shards, tolerance, group_share, max_bucket_bytes
    ):
        cuts.append(widths)
        unsplit = [bucket for bucket in buckets if bucket.cell not in widths]
        buckets = sorted(unsplit + _compute_histogram(keys, first_width, cuts))
    return buckets, partial(_with_bucket, first_width=first_width, cuts=cuts)


def _salt_hot_keys(keyed: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Salt the low bits of hot keys with a per-row hash and materialize the result."""
    is_hot = F.col("key").isin(hot_keys)
    key = F.col("key")
    hashed = with_row_position_hash(keyed, "place", F.when(is_hot, key))
    salt = F.when(is_hot, F.pmod("place", F.lit(1 << _ID_BITS))).otherwise(0)
    return materialize(
        hashed.withColumn("key", key.bitwiseXOR(salt)).drop("place"), "rekeyed"
    )


def _assign_buckets_to_shards(
    buckets: list[_Bucket], n_shards: int, total_bytes: int
) -> list[tuple[int, int, int]]:
    """Assign each bucket to the shard containing its middle byte, as (cell, shard, first slot)."""
    assignments = []
    n_slots = [0] * n_shards
    byte_offset = 0
    for bucket in buckets:
        shard = (2 * byte_offset + bucket.n_bytes) * n_shards // (2 * total_bytes)
        assignments.append((bucket.cell, shard, n_slots[shard]))
        n_slots[shard] += bucket.n_rows
        byte_offset += bucket.n_bytes
    return assignments


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.001,
    group_share: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (contiguous from 0 in each shard).

    Each splitter is within ``tolerance`` (a fraction of the shard size in bytes) of its target, or
    as close as document boundaries allow. Duplicate texts get consecutive slots, and are not split
    across shards for balance unless they exceed ``group_share`` of a shard.

    Null text has size 1, and a null ID is treated like any other value. Duplicate rows each get a
    slot, and are split like other duplicate texts. A text larger than a shard is never split, so
    adjacent shards may be empty. The result depends on ``seed`` and, only if duplicate rows must be
    split, on the input partitioning. Other columns pass through unless an output column overwrites
    them, and empty input produces empty output.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "shard", "slot")
    keyed = docs.select(
        F.struct("*").alias("row"), _sort_key(seed).alias("key"), _size().alias("size")
    )
    buckets, add_bucket = _refine_buckets(keyed, n_shards, tolerance, group_share)
    total_bytes = sum(bucket.n_bytes for bucket in buckets)
    oversized = (b for b in buckets if b.n_bytes > group_share * total_bytes / n_shards)
    if hot_keys := [
        b.min_key for b in oversized if b.min_key == b.max_key and b.n_rows > 1
    ]:
        keyed = _salt_hot_keys(keyed, hot_keys)
        buckets, add_bucket = _refine_buckets(keyed, n_shards, tolerance, group_share)

    shard_lookup = _build_broadcast_lookup(
        spark,
        _assign_buckets_to_shards(buckets, n_shards, total_bytes),
        "cell",
        "shard",
        "first_slot",
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("cell").orderBy("key", "row.doc_id", "size")
    )
    return (
        add_bucket(keyed)
        .join(shard_lookup, "cell")
        .withColumn("slot", F.col("first_slot") + rank_in_bucket - 1)
        .select("row.*", "size", F.col("shard").cast("int"), "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new directory, without another shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
