"""Model queries over a data directory. Holdout metrics are logged and written to ``report``."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stopflow.models import clusters, forecast, headers, matcher, regional, uncounted
from stopflow.operators.queries import load_feed_stops, build_release_from_tables
from stopflow.sources.tables import Tables
from stopflow.storage import materialize, scratch_path

log = logging.getLogger(__name__)


def _write_metrics(
    spark: SparkSession, path: str | None, score: str, figures: Row
) -> None:
    """Append a model's holdout metrics to the table at ``path``, or to a scratch table."""
    path = path or scratch_path(spark, "scores")
    entries = [
        F.struct(F.lit(name), F.lit(value).cast("double"))
        for name, value in figures.asDict().items()
    ]
    metrics = spark.range(1, numPartitions=1).select(
        F.current_timestamp(), F.lit(score), F.inline(F.array(*entries))
    )
    metrics.toDF("scored_at", "score", "figure", "value").write.mode("append").parquet(
        path
    )
    log.info("%s: %s, stored in %s", score, figures, path)


def forecast_stop_boardings(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 10, 18),
    report: str | None = None,
) -> DataFrame:
    """Forecast each stop's daily boardings for the two weeks from ``first_day``."""
    tables = Tables(spark, data_dir)
    predictions = forecast.forecast_stop_boardings(
        tables.counts, tables.holidays, first_day
    )
    predictions = materialize(predictions, "forecast")
    _write_metrics(
        spark,
        report,
        "mean absolute error on held-out days",
        forecast.evaluate_forecast(predictions),
    )
    return predictions


def estimate_uncounted_stops(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Estimate weekday boardings at every feed stop from its scheduled service."""
    tables = Tables(spark, data_dir)
    stops = uncounted.build_stop_features(
        load_feed_stops(tables),
        build_release_from_tables(tables),
        tables.datasets,
        tables.schedule,
        tables.holidays,
    )
    estimates = uncounted.estimate_boardings(stops)
    _write_metrics(
        spark,
        report,
        "mean squared log error on test stops",
        uncounted.evaluate_estimates(estimates),
    )
    return estimates


def stop_week_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops into four groups by weekly ridership profile, independent of volume."""
    tables = Tables(spark, data_dir)
    return clusters.cluster_profiles(
        clusters.build_weekly_profiles(tables.counts, tables.holidays)
    )


def learned_stop_matcher(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Match each reported stop to a GTFS stop using only its name and position."""
    tables = Tables(spark, data_dir)
    matches = matcher.match_stops(tables.counts, load_feed_stops(tables))
    _write_metrics(
        spark,
        report,
        "test stops matched to their own ID",
        matcher.evaluate_matches(matches),
    )
    return matches


def suggest_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a standard field for each column that the manifest does not map."""
    tables = Tables(spark, data_dir)
    return headers.suggest_header_mapping(tables.uploads, tables.datasets)


def estimate_regional_ridership(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Estimate the whole region's boardings in one year, with each dataset's adjustments."""
    tables = Tables(spark, data_dir)
    return regional.estimate_regional_ridership(
        build_release_from_tables(tables),
        tables.counts,
        tables.datasets,
        tables.schedule,
        tables.holidays,
        year,
    )
