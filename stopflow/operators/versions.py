"""Deduplicate resubmitted count records by keeping the latest version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.functions.keys import record_join_key
from stopflow.scaling import salted_left_join
from stopflow.storage import materialize

# The hash comes first so that sorts only compare the full key when hashes are equal.
HASHED_IDENTITY = ["identity_hash", "identity"]


def with_identity(df: DataFrame) -> DataFrame:
    """Add the ``HASHED_IDENTITY`` columns, the join key for matching versions of a record."""
    keyed = df.withColumn("identity", record_join_key())
    return keyed.withColumn("identity_hash", F.xxhash64("identity"))


def flag_latest_files(counts: DataFrame) -> DataFrame:
    """Add ``is_latest``, which is true for rows from the latest file containing their record key.

    Only keys that appear in multiple files, usually a small fraction, are joined back.
    """
    keyed = with_identity(counts)
    resubmitted_keys = (
        keyed.groupBy(*HASHED_IDENTITY)
        .agg(
            F.max(F.struct("received_at", "file_id"))["file_id"].alias("latest_file"),
            (F.min("file_id") != F.max("file_id")).alias("is_contested"),
            F.count("*").alias("n_rows"),
        )
        .filter("is_contested")
        .drop("is_contested")
    )
    joined = salted_left_join(
        keyed, materialize(resubmitted_keys, "contested"), HASHED_IDENTITY, "n_rows"
    )
    is_latest = F.col("latest_file").isNull() | (
        F.col("file_id") == F.col("latest_file")
    )
    return joined.select(*counts.columns, is_latest.alias("is_latest"))


def keep_latest_versions(counts: DataFrame) -> DataFrame:
    """For each record key, keep all its rows from the latest file that contains it."""
    return flag_latest_files(counts).filter("is_latest").drop("is_latest")
