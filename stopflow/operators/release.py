"""The ridership release: comparable daily averages with each stop's public details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow import schemas
from stopflow.functions.geometry import is_in_region
from stopflow.functions.keys import (
    PERIOD_KEYS,
    SERVICE_KEYS,
    STOP_KEYS,
    dataset_id,
    record_id,
)
from stopflow.functions.measures import AVERAGES
from stopflow.operators.averages import (
    METHOD,
    AveragingRules,
    select_all_period_records,
    select_latest_period_records,
    rank_reporting_periods,
    compute_stop_averages,
    with_averaging_method,
)
from stopflow.operators.catalog import attach_catalog
from stopflow.operators.counts import preaggregate_counts
from stopflow.operators.enrich import (
    enrich_stop_variants,
    profile_preaggregated_variants,
)
from stopflow.operators.feeds import select_feed_stops
from stopflow.scaling import summary
from stopflow.session import run_concurrently
from stopflow.storage import materialize


def format_release_rows(
    averages: DataFrame, stops: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Turn ``stop_averages`` into release rows, which also keep ``dataset_name``, ``stop_key``."""
    named = attach_catalog(
        averages.join(stops, STOP_KEYS, "left"), datasets, [*SERVICE_KEYS, dataset_id()]
    )
    return named.withColumn("record_id", record_id()).select(
        *schemas.RELEASE.names, *STOP_KEYS
    )


def build_release_rows(
    reduced: DataFrame, datasets: DataFrame, feed: DataFrame, rules: AveragingRules
) -> DataFrame:
    """``stop_ridership`` from the results of ``release_inputs``.

    Stop details join on the left, so a caller that selects none of them does not pay for them.
    """
    averages = compute_stop_averages(
        select_latest_period_records(reduced, with_averaging_method(datasets), rules),
        rules,
        feed,
    )
    return format_release_rows(
        averages,
        enrich_stop_variants(profile_preaggregated_variants(reduced), feed),
        datasets,
    )


def prepare_release_inputs(
    counts: DataFrame, datasets: DataFrame, gtfs_stops: DataFrame
) -> list[DataFrame]:
    """``reduce_counts`` and ``feed_stops``, each stored after one scan of its source."""
    return run_concurrently(
        counts.sparkSession,
        lambda: materialize(preaggregate_counts(counts, datasets), "reduced"),
        lambda: materialize(select_feed_stops(datasets, gtfs_stops), "feed"),
    )


def build_stop_ridership(
    counts: DataFrame,
    datasets: DataFrame,
    gtfs_stops: DataFrame,
    rules: AveragingRules = AveragingRules(),
) -> DataFrame:
    """Average daily ridership per enriched stop and day type in each service's latest period."""
    reduced, feed = prepare_release_inputs(counts, datasets, gtfs_stops)
    return build_release_rows(reduced, datasets, feed, rules)


def build_ridership_history(
    counts: DataFrame, datasets: DataFrame, gtfs_stops: DataFrame, rules: AveragingRules
) -> DataFrame:
    """The averages of every period, with ``period_rank`` 1 for each service's latest."""
    reduced, feed = prepare_release_inputs(counts, datasets, gtfs_stops)
    methods = with_averaging_method(datasets)
    records = select_all_period_records(reduced, methods, rules)
    dataset_period = ["dataset_name", *PERIOD_KEYS]
    ranks = rank_reporting_periods(reduced, methods, rules).select(
        *dataset_period, "period_rank"
    )
    return (
        compute_stop_averages(records, rules, feed)
        .join(summary(ranks), dataset_period)
        .select(*STOP_KEYS, "day_type", *PERIOD_KEYS, METHOD, *AVERAGES, "period_rank")
    )


def filter_located_weekday_stops(release: DataFrame) -> DataFrame:
    """The weekday rows of a release that can be put on a map."""
    return release.filter((F.col("day_type") == "weekday") & is_in_region())
