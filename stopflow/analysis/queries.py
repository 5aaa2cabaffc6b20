"""Query entry points that run each analysis on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow import schemas
from stopflow.analysis import (
    matching,
    network,
    quality,
    rankings,
    spatial,
    trends,
    trips,
)
from stopflow.operators import day_types
from stopflow.operators.queries import load_feed_stops, build_release_from_tables
from stopflow.scaling import spread
from stopflow.sources import geojson
from stopflow.sources.sites import read_sites
from stopflow.sources.tables import Tables


def count_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each of the nine data quality rules per dataset."""
    tables = Tables(spark, data_dir)
    return quality.count_quality_report(tables.counts, tables.datasets)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or unexpected columns in agency files, relative to their declared layout."""
    tables = Tables(spark, data_dir)
    return quality.header_drift(tables.uploads, tables.datasets)


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each stop's daily records and show whether they are dataset-wide."""
    return quality.collection_gaps(Tables(spark, data_dir).counts)


def period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting periods that overlap at the same stops."""
    return quality.period_overlaps(Tables(spark, data_dir).counts)


def daily_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in daily boardings for each stop and day of the week."""
    tables = Tables(spark, data_dir)
    return quality.daily_outliers(tables.counts, tables.holidays)


def unmatched_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stops that enrichment cannot match, with the reason."""
    tables = Tables(spark, data_dir)
    return matching.unmatched_stops(tables.counts, load_feed_stops(tables))


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report enrichment match rates per dataset."""
    tables = Tables(spark, data_dir)
    return matching.match_coverage(tables.counts, load_feed_stops(tables))


def stop_coord_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stops reported with conflicting coordinates."""
    tables = Tables(spark, data_dir)
    return matching.stop_coord_conflicts(tables.counts, load_feed_stops(tables))


def nearest_feed_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each agency stop to the nearest GTFS stop within 100 metres."""
    tables = Tables(spark, data_dir)
    return matching.nearest_feed_stop(tables.counts, load_feed_stops(tables))


def fuzzy_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest GTFS stops for unmatched names, with a maximum edit distance of three."""
    tables = Tables(spark, data_dir)
    return matching.fuzzy_name_match(tables.counts, load_feed_stops(tables))


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each counted stop from the GTFS snapshot in effect at the time of the count."""
    tables = Tables(spark, data_dir)
    return matching.enrich_as_of(tables.counts, tables.datasets, tables.gtfs_stops)


def monthly_boardings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily boardings by organization, service and month, with subtotals."""
    tables = Tables(spark, data_dir)
    return trends.monthly_boardings_rollup(tables.counts, tables.datasets)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stop's monthly average with the previous year."""
    tables = Tables(spark, data_dir)
    return trends.year_over_year(tables.counts, tables.holidays)


def rolling_stop_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each stop's daily boardings over 7-day and 28-day rolling windows."""
    return trends.rolling_stop_boardings(Tables(spark, data_dir).counts)


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing days in each stop's daily time series."""
    tables = Tables(spark, data_dir)
    return trends.fill_missing_days(tables.counts, tables.holidays)


def peak_day_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each dataset's busiest day per quarter."""
    tables = Tables(spark, data_dir)
    return trends.peak_day_per_quarter(tables.counts, tables.holidays)


def averaging_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each stop's average depends on the treatment of missing days."""
    tables = Tables(spark, data_dir)
    return trends.averaging_sensitivity(tables.counts, tables.holidays)


def approx_boarding_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily stop boardings per dataset and day type."""
    tables = Tables(spark, data_dir)
    return trends.approx_boarding_quantiles(tables.counts, tables.holidays)


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each stop's boardings by time-of-day band."""
    return trends.time_of_day_profile(Tables(spark, data_dir).counts)


def route_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average daily boardings per route, direction and day type."""
    tables = Tables(spark, data_dir)
    return trips.route_ridership(tables.counts, tables.holidays)


def trip_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak load point of each counted trip."""
    return trips.trip_peak_load(Tables(spark, data_dir).counts)


def segment_passenger_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum passengers and passenger miles on each route's stop-to-stop segments."""
    tables = Tables(spark, data_dir)
    return trips.segment_passenger_miles(
        tables.counts, load_feed_stops(tables), tables.holidays
    )


def counter_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that counted boardings and alightings balance on each route."""
    return trips.counter_balance(Tables(spark, data_dir).counts)


def expand_uncounted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale trip-level counts up for scheduled trips that were not counted."""
    tables = Tables(spark, data_dir)
    return trips.expand_uncounted_trips(tables.counts, tables.datasets, tables.schedule)


def boardings_per_scheduled_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's weekday boardings per scheduled trip."""
    tables = Tables(spark, data_dir)
    return trips.boardings_per_scheduled_trip(
        build_release_from_tables(tables),
        tables.datasets,
        tables.schedule,
        tables.holidays,
    )


def ride_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic five percent sample of counted trips for manual checks."""
    tables = Tables(spark, data_dir)
    return trips.ride_check_sample(tables.counts, tables.holidays)


def route_od_fitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate origin-destination flows on each route from boardings and alightings."""
    return trips.route_od_fitting(Tables(spark, data_dir).counts)


def complete_day_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekday, weekend and holiday ridership for every stop, imputing missing values."""
    tables = Tables(spark, data_dir)
    ridership = F.col("avg_daily_ridership")
    imputed = day_types.complete_day_types(
        build_release_from_tables(tables), tables.holidays, ridership
    )
    return imputed.drop("dataset_name").withColumnRenamed("figure", "ridership")


def top_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten busiest stops of each dataset and day type."""
    return rankings.top_stops(build_release_from_tables(Tables(spark, data_dir)))


def ridership_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ridership concentration across each dataset's stops."""
    return rankings.ridership_concentration(
        build_release_from_tables(Tables(spark, data_dir))
    )


def ridership_map_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin all stops into five ridership classes for a map."""
    return rankings.ridership_map_classes(
        build_release_from_tables(Tables(spark, data_dir))
    )


def ridership_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekday ridership on a one-kilometre grid."""
    return spatial.ridership_grid(build_release_from_tables(Tables(spark, data_dir)))


def _map_features(tables: Tables) -> DataFrame:
    files = spread(tables.geo_files, "geo_file_id")
    collections, lines = (
        geojson.layer_features(files, schemas.LAYER_PROPERTIES, geojson_type)
        for geojson_type in (geojson.COLLECTION, geojson.LINES)
    )
    return collections.union(lines)


def ridership_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum weekday boardings by planning zone."""
    tables = Tables(spark, data_dir)
    return spatial.ridership_by_zone(
        build_release_from_tables(tables), _map_features(tables)
    )


def zone_walk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each planning zone's area share and population within 400 metres of a stop."""
    tables = Tables(spark, data_dir)
    return spatial.zone_walk_coverage(
        build_release_from_tables(tables), _map_features(tables)
    )


def site_catchment_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum weekday boardings within 400 metres of each site."""
    tables = Tables(spark, data_dir)
    sites = read_sites(tables.uploads, ["file_id"])
    return spatial.site_catchment_ridership(build_release_from_tables(tables), sites)


def stops_along_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate GTFS stops along the route shapes that pass within 30 metres."""
    tables = Tables(spark, data_dir)
    return spatial.stops_along_shapes(tables.shapes, tables.gtfs_stops)


def path_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each vehicle trip's deviation from its planned route shape."""
    tables = Tables(spark, data_dir)
    return spatial.path_deviation(tables.vehicle_paths, tables.shapes)


def stop_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby stops from all agencies into hubs."""
    return network.stop_hubs(Tables(spark, data_dir).gtfs_stops)


def stop_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track stop ID changes across GTFS snapshots."""
    return network.stop_lineage(Tables(spark, data_dir).gtfs_stops)


def rides_from_busiest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minimum rides from each feed's best-served stop to all its other stops."""
    return network.rides_from_busiest_stop(Tables(spark, data_dir).schedule)
