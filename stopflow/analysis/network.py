"""Stop network analysis: hub clustering, stop ID lineage and reachability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.functions.columns import all_not_null
from stopflow.functions.geometry import is_in_region
from stopflow.functions.projection import position
from stopflow.functions.text import normalize_text
from stopflow.operators.feeds import (
    FEED,
    SNAPSHOT_KEY,
    STOP_DETAILS,
    get_latest_located_stops,
    build_snapshot_calendar,
    deduplicate_snapshot_stops,
)
from stopflow.operators.graph import resolve_chains
from stopflow.operators.hops import compute_min_hops
from stopflow.operators.proximity import cluster_by_distance, join_within_distance
from stopflow.scaling import broadcast_if_small, salted_left_join
from stopflow.storage import materialize

FEED_STOP_KEYS = [FEED, "stop_id"]


def stop_hubs(gtfs_stops: DataFrame, radius: float = 100.0) -> DataFrame:
    """Cluster all feeds' current stops into hubs using single linkage within ``radius`` metres."""
    stops = materialize(get_latest_located_stops(gtfs_stops), "stops")
    members = materialize(
        cluster_by_distance(stops, radius).drop("position"), "members"
    )
    representative = F.min(F.struct(*FEED_STOP_KEYS))
    hubs = members.groupBy("cluster").agg(
        representative[FEED].alias("hub_feed"),
        representative["stop_id"].alias("hub_stop_id"),
        F.count("*").alias("n_stops"),
        F.count_distinct(FEED).alias("n_feeds"),
    )
    hubs = materialize(hubs.withColumn("n_members", F.col("n_stops")), "hubs")
    return salted_left_join(members, hubs, ["cluster"], "n_members").drop("cluster")


def _find_successor_ids(lifespans: DataFrame, radius: float) -> DataFrame:
    """Link each removed stop ID to the nearest new ID with the same name in the next snapshot."""
    join_keys = [FEED, "date", "name"]

    def select_stops(struct_col: str, date_col: str, id_alias: str) -> DataFrame:
        stops = lifespans.select(*FEED_STOP_KEYS, f"{struct_col}.*").filter(
            is_in_region()
        )
        keyed = stops.withColumns(
            {"date": F.col(date_col), "name": normalize_text("stop_name")}
        )
        projected = keyed.select(
            *join_keys, position(), F.col("stop_id").alias(id_alias)
        )
        return projected.filter(all_not_null(*join_keys))

    removed = select_stops("last", "next_date", "source")
    added = (
        select_stops("first", "gtfs_snapshot_date", "target")
        .groupBy(*join_keys, "position")
        .agg(F.min("target").alias("target"))
    )
    nearest = F.min(F.struct("distance_m", "target"))["target"]
    by_source = join_within_distance(removed, added, radius, join_keys).groupBy(
        FEED, "source"
    )
    return by_source.agg(nearest.alias("target"))


def stop_lineage(gtfs_stops: DataFrame, radius: float = 50.0) -> DataFrame:
    """Resolve every stop ID in any snapshot to its final ID by following renumberings."""
    stop_version = F.struct("gtfs_snapshot_date", "next_date", *STOP_DETAILS)
    lifespans = (
        deduplicate_snapshot_stops(gtfs_stops)
        .join(build_snapshot_calendar(gtfs_stops), SNAPSHOT_KEY)
        .groupBy("stop_id", FEED)
        .agg(F.min(stop_version).alias("first"), F.max(stop_version).alias("last"))
    )
    lifespans = materialize(lifespans, "lives")
    status = lifespans.select(
        *FEED_STOP_KEYS, F.col("last.next_date").isNull().alias("is_current")
    )
    final_ids = (
        resolve_chains(_find_successor_ids(lifespans, radius), [FEED])
        .join(status.toDF(FEED, "target", "ends_current"), [FEED, "target"])
        .withColumnRenamed("source", "stop_id")
    )
    return status.join(final_ids, FEED_STOP_KEYS, "left").select(
        *FEED_STOP_KEYS,
        F.coalesce("target", "stop_id").alias("final_stop_id"),
        F.coalesce("n_steps", F.lit(0)).alias("n_steps"),
        F.coalesce("ends_current", "is_current").alias("is_current"),
    )


def rides_from_busiest_stop(schedule: DataFrame) -> DataFrame:
    """Count minimum rides from each feed's best-served stop to every stop; null if unreachable."""
    stop_routes = schedule.select(
        *FEED_STOP_KEYS, F.explode_outer("route_ids").alias("route_id")
    )
    stop_routes = materialize(stop_routes.distinct(), "calls")
    max_trips = F.max("n_trips").cast("long").alias("n_trips")
    best_served = F.min(
        F.struct(F.col("n_trips").isNull(), -F.col("n_trips"), "stop_id")
    )
    origins = (
        schedule.groupBy(*FEED_STOP_KEYS)
        .agg(max_trips)
        .groupBy(FEED)
        .agg(best_served["stop_id"].alias("stop_id"))
    )
    origins = materialize(origins, "origins")
    memberships = stop_routes.dropna().toDF("network", "node", "group")
    min_hops = compute_min_hops(memberships, origins.toDF("network", "node"))
    return (
        stop_routes.select(*FEED_STOP_KEYS)
        .distinct()
        .join(
            broadcast_if_small(origins.withColumnRenamed("stop_id", "origin_stop_id")),
            FEED,
        )
        .join(min_hops.toDF(*FEED_STOP_KEYS, "n_rides"), FEED_STOP_KEYS, "left")
    )
