"""Spatial ridership aggregation and comparison of stops and vehicle paths with route shapes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions.columns import prevent_inlining
from stopflow.functions.geometry import (
    is_in_region,
    line_from_wkt,
    line_in_region_or_null,
    point_is_located,
)
from stopflow.functions.measures import safe_divide, sum_or_zero, sum_columns
from stopflow.functions.projection import position, project_line
from stopflow.functions.shapes import transform_rings, geometry_parts
from stopflow.operators.areas import join_containing_areas
from stopflow.operators.coverage import compute_area_coverage, join_points_near_areas
from stopflow.operators.feeds import FEED, get_latest_located_stops
from stopflow.operators.geo import GEOMETRY
from stopflow.operators.lines import distances_to_line, locate_along
from stopflow.operators.proximity import cell_of, join_within_distance
from stopflow.operators.release import filter_located_weekday_stops
from stopflow.scaling import salted_left_join, spread
from stopflow.sources.geojson import geometry_type, polygons
from stopflow.storage import materialize

_PATHS_PER_TASK = 1000


def ridership_grid(release: DataFrame, cell_metres: float = 1000.0) -> DataFrame:
    """Aggregate weekday ridership across all agencies on an equal-area grid."""
    cells = cell_of(position(), cell_metres)
    by_cell = filter_located_weekday_stops(release).groupBy(
        *(cell.cast("int").alias(name) for name, cell in cells.items())
    )
    return by_cell.agg(
        F.count("*").alias("n_stops"),
        F.count_distinct("organization_name").alias("n_organizations"),
        *sum_columns("avg_daily_boardings", "avg_daily_ridership"),
    )


def _aggregate_boardings_by_location(release: DataFrame, *extra_keys: str) -> DataFrame:
    by_location = filter_located_weekday_stops(release).groupBy(
        "stop_lon", "stop_lat", *extra_keys
    )
    return by_location.agg(
        F.count("*").alias("n_stops"),
        sum_or_zero("avg_daily_boardings").alias("boardings"),
    )


def _filter_zones(features: DataFrame) -> DataFrame:
    is_zone = (F.col("layer") == "zone") & geometry_type().isin(
        "Polygon", "MultiPolygon"
    )
    return features.filter(is_zone & F.col("feature_id").isNotNull())


def zone_walk_coverage(
    release: DataFrame, features: DataFrame, radius: float = 400.0
) -> DataFrame:
    """Estimate each zone's area share and population within ``radius`` metres of a stop."""
    projected = transform_rings(geometry_parts(F.col(GEOMETRY)), project_line).alias(
        "polygons"
    )
    zones = materialize(
        _filter_zones(features).select("feature_id", "population", projected), "zones"
    )
    areas = zones.select(
        "feature_id", F.explode("polygons").alias("polygon")
    ).distinct()
    stops = release.filter(is_in_region()).select("stop_lon", "stop_lat").distinct()
    stop_points = stops.select(prevent_inlining(position()).alias("position"))
    nearby = materialize(
        join_points_near_areas(stop_points, areas, "feature_id", radius), "near-zones"
    )
    return (
        zones.groupBy("feature_id")
        .agg(F.max("population").alias("population"))
        .join(
            nearby.groupBy("feature_id").agg(F.count("*").alias("n_stops")),
            "feature_id",
            "left",
        )
        .join(
            compute_area_coverage(areas, nearby, "feature_id", radius),
            "feature_id",
            "left",
        )
        .fillna({"n_stops": 0, "covered_share": 0.0})
        .withColumn("covered_residents", F.col("population") * F.col("covered_share"))
    )


def ridership_by_zone(release: DataFrame, features: DataFrame) -> DataFrame:
    """Compute total and per-resident weekday boardings per zone, merging features with equal IDs."""
    parts = materialize(
        _filter_zones(features).select("feature_id", "population", polygons()), "zones"
    )
    zone_stops = join_containing_areas(
        _aggregate_boardings_by_location(release), parts, "feature_id"
    )
    return (
        parts.select("feature_id", "population")
        .unionByName(zone_stops, allowMissingColumns=True)
        .groupBy("feature_id")
        .agg(
            F.max("population").alias("population"),
            *(sum_or_zero(metric).alias(metric) for metric in ("n_stops", "boardings")),
        )
        .withColumn("boardings_per_resident", safe_divide("boardings", "population"))
    )


def site_catchment_ridership(
    release: DataFrame, sites: DataFrame, radius: float = 400.0
) -> DataFrame:
    """Sum weekday boardings within ``radius`` metres of each site."""
    site_keys = ["file_id", "row_no", "name"]
    site_points = sites.filter(is_in_region("x", "y")).select(
        *site_keys, position("x", "y")
    )
    stops = _aggregate_boardings_by_location(release, "organization_name").select(
        "*", position()
    )
    by_site = join_within_distance(site_points, stops, radius, how="left").groupBy(
        *site_keys
    )
    return by_site.agg(
        sum_or_zero("n_stops").alias("n_stops"),
        F.count_distinct("organization_name").alias("n_organizations"),
        sum_or_zero("boardings").alias("boardings"),
        F.min("distance_m").alias("nearest_m"),
    )


def project_route_shapes(shapes: DataFrame) -> DataFrame:
    """Project route shapes to a ``line`` column in metres, keeping only valid in-region lines."""
    line = project_line(line_in_region_or_null(line_from_wkt("pt_array")))
    projected = spread(shapes, "shape_key").withColumn("line", prevent_inlining(line))
    return projected.filter(F.col("line").isNotNull()).drop("pt_array")


def stops_along_shapes(
    shapes: DataFrame, gtfs_stops: DataFrame, radius: float = 30.0
) -> DataFrame:
    """Find current stops within ``radius`` metres of each shape and their distance along it."""
    stops = get_latest_located_stops(gtfs_stops)
    located = locate_along(
        project_route_shapes(shapes), stops, "shape_key", [FEED], radius
    )
    return located.select("shape_key", "stop_id", FEED, "offset_m", "along_m")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def path_deviation(
    paths: DataFrame, shapes: DataFrame, off_route_m: float = 100.0
) -> DataFrame:
    """Measure each vehicle trip's deviation from its planned route shape.

    Only referenced shapes are parsed. The join is salted to split skewed shape keys across tasks.
    """
    path_counts = paths.groupBy("shape_key").agg(F.count("*").alias("n_paths"))
    lines = project_route_shapes(
        shapes.join(path_counts, "shape_key", "left_semi")
    ).join(path_counts, "shape_key")
    lines = materialize(lines.select("shape_key", "line", "n_paths"), "planned-lines")
    points = project_line(F.filter(line_from_wkt("pt_array"), point_is_located))
    actual_paths = (
        spread(paths.filter(F.col("shape_key").isNotNull()), "path_key")
        .select("path_key", "shape_key", prevent_inlining(points).alias("points"))
        .filter(F.size("points") > 0)
    )
    deviations = F.col("deviations")
    return (
        salted_left_join(actual_paths, lines, ["shape_key"], "n_paths", _PATHS_PER_TASK)
        .filter(F.col("line").isNotNull())
        .withColumn("deviations", distances_to_line("points", "line"))
        .select(
            "path_key",
            "shape_key",
            F.size(deviations).alias("n_points"),
            F.size(F.filter(deviations, lambda dist: dist > off_route_m)).alias(
                "n_off_route"
            ),
            (_array_sum(deviations) / F.size(deviations)).alias("mean_deviation_m"),
            F.array_max(deviations).alias("max_deviation_m"),
        )
    )
