"""Cluster stops by weekly ridership profile, for example into commuter and leisure stops."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.functions.calendar import Holidays, is_holiday
from stopflow.functions.keys import STOP_KEYS
from stopflow.operators.counts import sum_boardings_by_stop_day
from stopflow.session import run_concurrently
from stopflow.storage import materialize_with_count


def build_weekly_profiles(
    counts: DataFrame, holidays: Holidays, min_days: int = 4
) -> DataFrame:
    """Build a ``profile`` of daily boarding shares, Monday to Sunday, for stops with enough data."""
    boardings_by_day = [
        F.when(F.weekday("service_date") == day, F.col("boardings")) for day in range(7)
    ]
    means, total = F.col("means"), F.col("total")
    return (
        sum_boardings_by_stop_day(counts)
        .filter(~is_holiday("service_date", holidays))
        .groupBy(*STOP_KEYS)
        .agg(
            F.array(*map(F.avg, boardings_by_day)).alias("means"),
            sum(map(F.avg, boardings_by_day)).alias("total"),
            F.least(*map(F.count, boardings_by_day)).alias("n_days"),
        )
        .filter((F.col("n_days") >= min_days) & (F.array_min(means) >= 0) & (total > 0))
        .select(
            *STOP_KEYS, F.transform(means, lambda mean: mean / total).alias("profile")
        )
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, n_init: int = 3) -> DataFrame:
    """Add ``cluster_id`` from the lowest-cost of ``n_init`` k-means runs."""
    profiles, n_profiles = materialize_with_count(profiles, "profiles")
    if n_profiles < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(k=k, seed=seed, predictionCol="cluster_id") for seed in range(n_init)
    ]
    models = run_concurrently(
        profiles.sparkSession, *(partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")
