"""Match quality between agency stops and GTFS feeds, with suggestions for unmatched stops.

``feed`` is always the output of ``select_feed_stops``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.functions.columns import prevent_inlining
from stopflow.functions.geometry import has_coordinates, is_in_region
from stopflow.functions.keys import STOP_KEYS, UNKNOWN_STOP, id_key, stop_key
from stopflow.functions.measures import safe_divide, sum_or_zero, sum_columns
from stopflow.functions.projection import position
from stopflow.functions.text import normalize_text
from stopflow.operators.catalog import attach_catalog
from stopflow.operators.edit_distance import join_by_edit_distance
from stopflow.operators.feeds import (
    FEED,
    SNAPSHOT_KEY,
    STOP_DETAILS,
    summarize_feed_names,
    build_snapshot_calendar,
    deduplicate_snapshot_stops,
)
from stopflow.operators.proximity import join_within_distance
from stopflow.scaling import spread, summary
from stopflow.storage import materialize

_MATCHED_OUTCOMES = ("by_id", "by_name")


def classify_stop_matches(counts: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each reported stop with its totals and ``outcome`` (match method or failure cause)."""
    stops = counts.groupBy("dataset_name", stop_key()).agg(
        F.count("*").alias("n_records"), *sum_columns("boardings")
    )
    id_keys = feed.select(
        "dataset_name", id_key().alias("stop_key"), F.lit(1).alias("n_named")
    )
    feed_keys = id_keys.unionByName(summarize_feed_names(feed).drop("named_stop_id"))
    datasets_with_feed = feed.select(
        "dataset_name", F.lit(True).alias("has_feed")
    ).distinct()
    has_id = F.col("stop_key").startswith("id:")
    n_matches = F.col("n_named")
    outcome = (
        F.when(F.col("has_feed").isNull(), "no_feed")
        .when(F.col("stop_key") == UNKNOWN_STOP, "no_identity")
        .when(has_id, F.when(n_matches == 1, "by_id").otherwise("unknown_id"))
        .when(n_matches == 1, "by_name")
        .when(n_matches > 1, "ambiguous_name")
        .otherwise("unknown_name")
    )
    return (
        stops.join(feed_keys, STOP_KEYS, "left")
        .join(summary(datasets_with_feed), "dataset_name", "left")
        .select(*STOP_KEYS, outcome.alias("outcome"), "n_records", "boardings")
    )


def unmatched_stops(counts: DataFrame, feed: DataFrame) -> DataFrame:
    """Return stops without a confident match, with the reason, record count and boardings."""
    unmatched = classify_stop_matches(counts, feed).filter(
        ~F.col("outcome").isin(*_MATCHED_OUTCOMES)
    )
    return unmatched.withColumnRenamed("outcome", "reason")


def match_coverage(counts: DataFrame, feed: DataFrame) -> DataFrame:
    """Return matched stop counts and the matched share of records and boardings per dataset."""
    outcome = F.col("outcome")

    def matched_share(metric: str):
        return safe_divide(
            sum_or_zero(F.when(outcome.isin(*_MATCHED_OUTCOMES), F.col(metric))),
            F.sum(metric),
        )

    by_dataset = classify_stop_matches(counts, feed).groupBy("dataset_name")
    return by_dataset.agg(
        F.count("*").alias("n_stops"),
        *(
            F.count_if(outcome == method).alias(f"n_{method}")
            for method in _MATCHED_OUTCOMES
        ),
        matched_share("n_records").alias("record_share"),
        matched_share("boardings").alias("boardings_share"),
    )


def stop_coord_conflicts(counts: DataFrame, feed: DataFrame) -> DataFrame:
    """Return stops with conflicting coordinates, their spread and the feed's coordinates."""
    coords = counts.filter(has_coordinates()).select(
        "dataset_name", stop_key(), "stop_lat", "stop_lon"
    )
    point = F.col("place")
    extents = (F.max(point[axis]) - F.min(point[axis]) for axis in "xy")
    feed_coords = feed.select(
        "dataset_name", id_key().alias("stop_key"), "stop_lat", "stop_lon"
    )
    return (
        coords.distinct()
        .withColumn("place", F.when(is_in_region(), position()))
        .groupBy(*STOP_KEYS)
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(F.count(point) > 1, F.hypot(*extents)).alias("spread_m"),
        )
        .filter(F.col("n_pairs") > 1)
        .join(feed_coords, STOP_KEYS, "left")
    )


def get_most_frequent_positions(counts: DataFrame) -> DataFrame:
    """Return each stop's most frequent in-region coordinates; break ties by lowest (lat, lon)."""
    most_frequent = F.min(F.struct(-F.col("count"), "stop_lat", "stop_lon"))
    return (
        counts.filter(is_in_region())
        .groupBy("dataset_name", stop_key(), "stop_lat", "stop_lon")
        .count()
        .groupBy(*STOP_KEYS)
        .agg(most_frequent.alias("usual"))
        .select(*STOP_KEYS, "usual.stop_lat", "usual.stop_lon")
        .withColumn("position", position())
    )


def aggregate_feed_positions(feed: DataFrame) -> DataFrame:
    """Return the feed stop count and lowest stop ID per dataset and ``position``."""
    return (
        feed.filter(is_in_region())
        .groupBy("stop_lat", "stop_lon", "dataset_name")
        .agg(F.count("*").alias("n_here"), F.min("stop_id").alias("feed_stop_id"))
        .select("dataset_name", position(), "n_here", "feed_stop_id")
    )


def nearest_feed_stop(
    counts: DataFrame, feed: DataFrame, radius: float = 100.0
) -> DataFrame:
    """Find each stop's nearest feed stop within ``radius`` metres and flag whether IDs match."""
    candidates = join_within_distance(
        get_most_frequent_positions(counts),
        aggregate_feed_positions(feed),
        radius,
        ["dataset_name"],
        "left",
    )
    closest = F.min(F.when(F.col("n_here") > 0, F.struct("distance_m", "feed_stop_id")))
    return (
        candidates.groupBy(*STOP_KEYS, "stop_lat", "stop_lon")
        .agg(
            closest["feed_stop_id"].alias("nearest_stop_id"),
            closest["distance_m"].alias("distance_m"),
            sum_or_zero("n_here").alias("n_candidates"),
        )
        .withColumn(
            "same_id",
            F.when(
                F.col("stop_key").startswith("id:"),
                id_key("nearest_stop_id") == F.col("stop_key"),
            ),
        )
    )


def fuzzy_name_match(
    counts: DataFrame, feed: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Suggest the closest feed stop by edit distance for names with no ID and no exact match."""
    feed_names = (
        feed.groupBy(normalize_text("stop_name").alias("known_name"), "dataset_name")
        .agg(F.count("*").alias("n_named"), F.min("stop_id").alias("stop_id"))
        .dropna(subset="known_name")
    )
    feed_names = materialize(feed_names, "feed-names")
    name_keys = ["dataset_name", "written_name"]
    unmatched = (
        counts.filter(F.col("stop_id").isNull())
        .select("dataset_name", "stop_name")
        .distinct()
        .select(
            "dataset_name",
            prevent_inlining(normalize_text("stop_name")).alias("written_name"),
        )
        .dropna()
        .distinct()
        .join(
            feed_names.withColumnRenamed("known_name", "written_name"),
            name_keys,
            "left_anti",
        )
    )
    unmatched = materialize(unmatched, "unknown-names")
    closest = F.min(F.struct("n_edits", "stop_id", "n_best"))
    best_matches = (
        join_by_edit_distance(
            spread(unmatched, "written_name"), feed_names, ["dataset_name"], max_edits
        )
        .groupBy(*name_keys, "n_edits")
        .agg(F.min("stop_id").alias("stop_id"), F.sum("n_named").alias("n_best"))
        .groupBy(*name_keys)
        .agg(
            *(closest[field].alias(field) for field in ("stop_id", "n_edits", "n_best"))
        )
    )
    suggestions = unmatched.join(best_matches, name_keys, "left").fillna({"n_best": 0})
    return suggestions.withColumnRenamed("written_name", "folded_name")


def enrich_as_of(
    counts: DataFrame, datasets: DataFrame, gtfs_stops: DataFrame
) -> DataFrame:
    """Enrich stops from the snapshot as of each count's end date, falling back to the earliest."""
    end = F.col("end_date")
    snapshot_date = F.col("gtfs_snapshot_date")
    is_effective = (F.col("previous_date").isNull() | (snapshot_date <= end)) & (
        F.col("next_date").isNull() | (end < F.col("next_date"))
    )
    snapshot_stops = deduplicate_snapshot_stops(gtfs_stops).withColumn(
        "in_feed", F.lit(True)
    )
    metrics = ["n_records", "boardings"]
    return (
        attach_catalog(
            counts.filter(F.col("stop_id").isNotNull()), datasets, [FEED], "inner"
        )
        .join(build_snapshot_calendar(gtfs_stops), FEED)
        .filter(is_effective)
        .groupBy("dataset_name", "stop_id", *SNAPSHOT_KEY)
        .agg(F.count("*").alias("n_records"), *sum_columns("boardings"))
        .join(snapshot_stops, ["stop_id", *SNAPSHOT_KEY], "left")
        .fillna({"in_feed": False})
        .select(
            "dataset_name", "stop_id", snapshot_date, "in_feed", *STOP_DETAILS, *metrics
        )
    )
