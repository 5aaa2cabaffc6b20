"""Fill missing stop IDs, names and coordinates from each dataset's GTFS feed.

Matching runs once per stop, not once per count record. ``feed`` is always the output of
``select_feed_stops``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions.keys import STOP_KEYS, id_key, stop_key
from stopflow.functions.measures import sum_columns
from stopflow.operators.counts import coord_bounds_aggs
from stopflow.operators.feeds import STOP_DETAILS, summarize_feed_names
from stopflow.scaling import broadcast_if_small, salted_left_join

STOP_ATTRIBUTES = ["stop_id", *STOP_DETAILS, "name_from_gtfs", "coords_from_gtfs"]

_VARIANT_KEY = ["dataset_name", "stop_id", "stop_name"]


def _merge_stats_aggs() -> list[Column]:
    min_aggs = [F.min(name).alias(name) for name in ("min_lat", "min_lon")]
    max_aggs = [F.max(name).alias(name) for name in ("max_lat", "max_lon")]
    return [*min_aggs, *max_aggs, *sum_columns("n_records")]


def _merge_profile_aggs() -> list[Column]:
    """Return aggregate expressions that merge multiple profiles of the same stop."""
    return [
        *(F.min(name).alias(name) for name in ("stop_id", "stop_name")),
        *_merge_stats_aggs(),
    ]


def profile_stop_variants(counts: DataFrame) -> DataFrame:
    """Compute the record count and coordinate bounds for each stop ID/name variant."""
    variants = counts.groupBy(*_VARIANT_KEY).agg(
        *coord_bounds_aggs(), F.count("*").alias("n_records")
    )
    return variants.withColumn("stop_key", stop_key())


def profile_preaggregated_variants(preaggregated: DataFrame) -> DataFrame:
    """Compute the same profiles as ``profile_stop_variants`` from ``preaggregate_counts`` output."""
    return (
        preaggregated.groupBy(*_VARIANT_KEY)
        .agg(*_merge_stats_aggs())
        .withColumn("stop_key", stop_key())
    )


def build_stop_profiles(counts: DataFrame) -> DataFrame:
    """Build one profile per stop from the agency-reported values."""
    return profile_stop_variants(counts).groupBy(*STOP_KEYS).agg(*_merge_profile_aggs())


def match_by_name(stops: DataFrame, feed: DataFrame) -> DataFrame:
    """Re-key name-only rows whose name matches exactly one feed stop.

    Matched rows get the feed's ID in ``named_stop_id`` and keep their old key in ``filled_from``.
    Rows with an ID have an ``id:`` key, so they never match and cause no null-key skew.
    """
    unique_names = (
        summarize_feed_names(feed).filter(F.col("n_named") == 1).drop("n_named")
    )
    return stops.join(
        broadcast_if_small(unique_names, feed), STOP_KEYS, "left"
    ).withColumns(
        {
            "filled_from": F.when(
                F.col("named_stop_id").isNotNull(), F.col("stop_key")
            ),
            "stop_key": F.coalesce(id_key("named_stop_id"), "stop_key"),
        }
    )


def fill_by_id(profiles: DataFrame, feed: DataFrame) -> DataFrame:
    """Resolve each stop profile's name and coordinates against the feed stop with the same ID.

    The agency's name takes precedence, as do its coordinates if it reported exactly one pair.
    Missing or conflicting coordinates fall back to the feed's, or to null if the stop is unmatched.
    """
    feed_lookup = feed.select(
        "dataset_name",
        id_key().alias("stop_key"),
        F.struct(*STOP_DETAILS).alias("match"),
    )
    match = F.col("match")
    same_bounds = (F.col("min_lat") == F.col("max_lat")) & (
        F.col("min_lon") == F.col("max_lon")
    )
    has_unique_coords = F.coalesce(same_bounds, F.lit(False))
    resolved_cols = {
        "stop_name": F.coalesce("stop_name", match["stop_name"]),
        "stop_lat": F.when(has_unique_coords, F.col("min_lat")).otherwise(
            match["stop_lat"]
        ),
        "stop_lon": F.when(has_unique_coords, F.col("min_lon")).otherwise(
            match["stop_lon"]
        ),
        "name_from_gtfs": F.col("stop_name").isNull() & match["stop_name"].isNotNull(),
        "coords_from_gtfs": ~has_unique_coords & match["stop_lat"].isNotNull(),
        "coords_conflict": ~has_unique_coords & F.col("min_lat").isNotNull(),
    }
    return (
        profiles.join(feed_lookup, STOP_KEYS, "left")
        .withColumns(resolved_cols)
        .drop("match")
    )


def enrich_stops(counts: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one enriched row per stop, with provenance columns."""
    return enrich_stop_variants(profile_stop_variants(counts), feed)


def enrich_stop_variants(variants: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the same rows as ``enrich_stops`` from ``profile_stop_variants`` output."""
    n_filled = F.when(F.col("filled_from").isNotNull(), F.col("n_records")).otherwise(0)
    profiles = (
        match_by_name(variants, feed)
        .withColumn("stop_id", F.coalesce("stop_id", "named_stop_id"))
        .groupBy(*STOP_KEYS)
        .agg(
            *_merge_profile_aggs(),
            F.sum(n_filled).alias("n_ids_filled"),
            F.min("filled_from").alias("filled_from"),
        )
    )
    return fill_by_id(profiles, feed).select(
        *STOP_KEYS, *STOP_ATTRIBUTES, "n_records", "n_ids_filled", "filled_from"
    )


def enrich_counts(counts: DataFrame, stops: DataFrame) -> DataFrame:
    """Join each count record to its stop's key, attributes and flags from ``enrich_stops``."""

    def make_source(key: str, n_rows: Column) -> Column:
        return F.struct(F.col(key).alias("source_key"), n_rows.alias("n_rows"))

    n_filled = F.col("n_ids_filled")
    sources = F.array(
        make_source("stop_key", F.col("n_records") - n_filled),
        make_source("filled_from", n_filled),
    )
    lookup = stops.select(*STOP_KEYS, *STOP_ATTRIBUTES, F.inline(sources)).filter(
        F.col("n_rows") > 0
    )
    keyed = counts.withColumn("source_key", stop_key()).drop(*STOP_ATTRIBUTES)
    enriched = salted_left_join(keyed, lookup, ["dataset_name", "source_key"], "n_rows")
    return enriched.select(
        *counts.columns, "stop_key", "name_from_gtfs", "coords_from_gtfs"
    )


def count_stop_coords(counts: DataFrame) -> DataFrame:
    """Count the distinct complete coordinate pairs reported for each stop."""
    stop_coords = counts.select("dataset_name", "stop_id", *STOP_DETAILS).distinct()
    n_pairs = F.count_distinct("stop_lat", "stop_lon").alias("n_pairs")
    return stop_coords.groupBy("dataset_name", stop_key()).agg(n_pairs)
