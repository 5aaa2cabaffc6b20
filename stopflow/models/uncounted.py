"""Estimate weekday boardings at stops without counts from their scheduled service.

The model is a regression of ``ln(1 + boardings)`` with coefficients shared by all datasets and a
per-dataset intercept. Intercepts are removed by mean-centring instead of one-hot encoding, so the
number of coefficients does not grow with the number of datasets.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stopflow.analysis.trips import summarize_weekday_service
from stopflow.functions.calendar import Holidays
from stopflow.models.holdout import assign_split
from stopflow.operators.catalog import attach_catalog
from stopflow.operators.feeds import FEED
from stopflow.scaling import broadcast_if_small
from stopflow.storage import materialize

FEATURES = ["log_trips", "log_routes", "is_unscheduled"]

# Prior weight, in stops, used to shrink each dataset's intercept towards the global intercept.
_PRIOR_STOPS = 1.0
_RIDGE_PENALTY = 0.01


def build_stop_features(
    feed: DataFrame,
    release: DataFrame,
    datasets: DataFrame,
    schedule: DataFrame,
    holidays: Holidays,
) -> DataFrame:
    """Build ``FEATURES``, ``actual`` boardings and ``split`` per stop in ``select_feed_stops``."""
    join_keys = ["dataset_name", "stop_id"]
    actuals = release.filter(
        (F.col("day_type") == "weekday") & (F.col("avg_daily_boardings") >= 0)
    )
    n_routes = F.array_size(F.array_distinct(F.array_compact("route_ids")))
    route_counts = schedule.groupBy(FEED, "stop_id").agg(
        F.max(n_routes).alias("n_routes")
    )
    return (
        attach_catalog(feed.select(*join_keys), datasets, [FEED])
        .join(
            actuals.select(*join_keys, F.col("avg_daily_boardings").alias("actual")),
            join_keys,
            "left",
        )
        .join(summarize_weekday_service(schedule, holidays), [FEED, "stop_id"], "left")
        .join(route_counts, [FEED, "stop_id"], "left")
        .select(
            *join_keys,
            F.when(F.col("actual").isNull(), "uncounted")
            .otherwise(assign_split())
            .alias("split"),
            "actual",
            F.log1p(F.greatest("avg_trips", F.lit(0))).alias("log_trips"),
            F.log1p(F.greatest("n_routes", F.lit(0))).alias("log_routes"),
            F.col("avg_trips").isNull().cast("double").alias("is_unscheduled"),
        )
    )


def estimate_boardings(stops: DataFrame) -> DataFrame:
    """Fit on the ``train`` rows of ``build_stop_features`` and add ``predicted`` to every row."""
    stops = materialize(stops, "stop-features")
    train = stops.filter(F.col("split") == "train").withColumn(
        "label", F.log1p("actual")
    )
    if train.isEmpty():
        return stops.drop(*FEATURES).withColumn("predicted", F.lit(0.0))

    model_cols = [*FEATURES, "label"]
    means = train.groupBy("dataset_name").agg(
        F.count("*").alias("n"),
        *(F.avg(name).alias(f"mean_{name}") for name in model_cols),
    )
    means = materialize(means, "dataset-means")
    centred = train.join(broadcast_if_small(means), "dataset_name").select(
        *((F.col(name) - F.col(f"mean_{name}")).alias(name) for name in model_cols)
    )
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        centred
    )
    coefs = (
        LinearRegression(regParam=_RIDGE_PENALTY)
        .fit(assembled)
        .coefficients.toArray()
        .tolist()
    )

    def service_effect(prefix: str = ""):
        return sum(coef * F.col(prefix + name) for coef, name in zip(coefs, FEATURES))

    n = F.col("n")
    dataset_intercept = F.col("mean_label") - service_effect("mean_")
    global_intercept = means.agg(F.sum(n * dataset_intercept) / F.sum(n)).first()[0]
    shrunk_intercept = (n * dataset_intercept + _PRIOR_STOPS * global_intercept) / (
        n + _PRIOR_STOPS
    )
    intercept = F.coalesce(shrunk_intercept, F.lit(global_intercept))
    predicted = F.greatest(F.expm1(intercept + service_effect()), F.lit(0.0))
    with_means = stops.join(broadcast_if_small(means), "dataset_name", "left")
    return with_means.select(
        *stops.drop(*FEATURES).columns, predicted.alias("predicted")
    )


def evaluate_estimates(estimates: DataFrame) -> Row:
    """Return the test-set mean squared log error of the model and of a training-mean baseline."""
    is_test = F.col("split") == "test"
    log_actual = F.log1p("actual")
    bias = F.avg(F.when(is_test, log_actual)) - F.avg(
        F.when(F.col("split") == "train", log_actual)
    )
    return estimates.agg(
        F.count_if(is_test).alias("n_stops"),
        F.avg(F.when(is_test, (F.log1p("predicted") - log_actual) ** 2)).alias("model"),
        (F.var_pop(F.when(is_test, log_actual)) + bias**2).alias("baseline"),
    ).first()
