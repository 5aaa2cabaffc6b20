"""Stop rankings and ridership distribution statistics for a release."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopflow.functions.keys import UNKNOWN_STOP
from stopflow.functions.measures import safe_divide
from stopflow.operators.ranking import compute_bucket_offsets, with_preceding_weight
from stopflow.storage import materialize

RIDERSHIP_COL = "avg_daily_ridership"
GROUP_KEYS = ["dataset_id", "day_type"]

# Number of log-scale ranking buckets per power of two; each is about 0.07 percent wide.
_BUCKETS_PER_DOUBLING = 1024


def top_stops(release: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` busiest stops per dataset and day type, with their share of the group total.

    Spark keeps only each task's top ``n`` rows before the shuffle, avoiding a full sort per group.
    """
    valid_stops = release.filter(
        F.col(RIDERSHIP_COL).isNotNull() & (F.col("stop_key") != UNKNOWN_STOP)
    )
    stops = materialize(
        valid_stops.select(*GROUP_KEYS, "stop_key", "stop_name", RIDERSHIP_COL), "stops"
    )
    rank_window = Window.partitionBy(*GROUP_KEYS).orderBy(
        F.round(RIDERSHIP_COL, 6).desc(), "stop_key"
    )
    totals = stops.groupBy(*GROUP_KEYS).agg(F.sum(RIDERSHIP_COL).alias("total"))
    return (
        stops.withColumn("stop_rank", F.row_number().over(rank_window))
        .filter(F.col("stop_rank") <= n)
        .join(totals, GROUP_KEYS)
        .withColumn("ridership_share", safe_divide(RIDERSHIP_COL, "total"))
        .select(
            *GROUP_KEYS,
            "stop_rank",
            "stop_key",
            "stop_name",
            RIDERSHIP_COL,
            "ridership_share"
        )
    )


def ridership_concentration(release: DataFrame) -> DataFrame:
    """Compute the median, top-decile share and Gini coefficient per dataset and day type.

    Only positive stop averages are included. All three statistics are computed exactly from the
    ranks of the distinct values, without pairwise comparisons.
    """
    value = F.col(RIDERSHIP_COL)
    frequency = F.col("count")
    n = F.col("group_size")
    n_before = F.col("n_before")
    value_counts = release.filter(value > 0).groupBy(*GROUP_KEYS, RIDERSHIP_COL).count()
    bucketed = materialize(value_counts, "values").withColumn(
        "bucket", F.floor(F.log2(value) * _BUCKETS_PER_DOUBLING)
    )

    def sum_rank_range(first_rank: Column, last_rank: Column) -> Column:
        overlap = (
            F.least(n_before + frequency, last_rank)
            - F.greatest(n_before + 1, first_rank)
            + 1
        )
        return F.sum(value * F.greatest(overlap, F.lit(0)))

    lower = F.floor((n + 1) / 2)
    upper = F.ceil((n + 1) / 2)
    median = (sum_rank_range(lower, lower) + sum_rank_range(upper, upper)) / 2
    total = F.sum(value * frequency)
    offsets = compute_bucket_offsets(bucketed, GROUP_KEYS, frequency)
    return (
        with_preceding_weight(bucketed, offsets, GROUP_KEYS, [RIDERSHIP_COL], frequency)
        .groupBy(*GROUP_KEYS)
        .agg(
            F.sum(frequency).alias("n_stops"),
            total.alias("total_ridership"),
            median.alias("median_ridership"),
            (sum_rank_range(n - F.ceil(n / 10) + 1, n) / total).alias(
                "top_tenth_share"
            ),
            (
                F.sum(value * frequency * (2 * n_before + frequency - n) / n) / total
            ).alias("gini"),
        )
    )


def ridership_map_classes(release: DataFrame, n_classes: int = 5) -> DataFrame:
    """Bin all stops into approximate ridership quantiles per day type, for colouring a map."""
    value = F.col(RIDERSHIP_COL)
    valid_stops = release.filter(value.isNotNull()).select(
        "dataset_id", "stop_key", "day_type", value
    )
    stops = materialize(valid_stops, "stops")
    quantiles = [i / n_classes for i in range(1, n_classes)]
    # Safe to broadcast: there are four day types, so the breaks table has at most four rows.
    breaks = stops.groupBy("day_type").agg(
        F.percentile_approx(value, quantiles).alias("breaks")
    )
    map_class = 1 + F.size(F.filter("breaks", lambda boundary: boundary < value))
    stops_with_breaks = stops.join(F.broadcast(breaks), "day_type")
    return stops_with_breaks.select(*stops.columns, map_class.alias("map_class"))
