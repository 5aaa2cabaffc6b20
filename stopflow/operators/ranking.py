"""Exact ranking within groups that are too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopflow.scaling import hint_sort_merge


def compute_bucket_offsets(
    df: DataFrame, group_cols: list[str], weight: Column
) -> DataFrame:
    """Compute ``offset`` and ``group_size`` for each group and ``bucket``.

    ``offset`` is the cumulative weight of preceding buckets and ``group_size`` is the group total.
    ``df`` must have a ``bucket`` column of bounded cardinality that increases with the sort key.
    """
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_sizes = df.groupBy(*group_cols, "bucket").agg(F.sum(weight).alias("size"))
    return bucket_sizes.select(
        *group_cols,
        "bucket",
        F.coalesce(F.sum("size").over(preceding_window), F.lit(0)).alias("offset"),
        F.sum("size").over(group_window).alias("group_size"),
    )


def with_preceding_weight(
    df: DataFrame,
    offsets: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    weight: Column,
) -> DataFrame:
    """Add ``n_before``, the cumulative weight of preceding rows in the group, and ``group_size``.

    Each bucket is sorted independently. Rows whose bucket is missing from ``offsets`` are dropped.
    """
    preceding_window = (
        Window.partitionBy(*group_cols, "bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_weight = F.col("offset") + F.coalesce(
        F.sum(weight).over(preceding_window), F.lit(0)
    )
    joined = df.join(hint_sort_merge(offsets), [*group_cols, "bucket"])
    return joined.withColumn("n_before", preceding_weight).drop("offset")
