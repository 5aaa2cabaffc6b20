"""Point-in-polygon join: an equi-join on lat/lon grid cells, refined by ray casting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions.geometry import REGION_LAT, REGION_LON, segments, xy
from stopflow.scaling import hint_sort_merge

CELL_DEGREES = 0.01


def _cell_index(degrees: Column) -> Column:
    return F.floor(degrees / CELL_DEGREES)


def _cells_spanning(degrees: Column, region: tuple[float, float]) -> Column:
    """Return the cell indices from the minimum to the maximum coordinate, clipped to the region."""
    first = _cell_index(F.greatest(F.array_min(degrees), F.lit(region[0])))
    last = _cell_index(F.least(F.array_max(degrees), F.lit(region[1])))
    return F.when((F.size(degrees) > 0) & (first <= last), F.sequence(first, last))


def _explode_rings_to_cells(areas: DataFrame, key: str) -> DataFrame:
    """Explode each ring to the cells it may cover, keeping only the edges in each cell's grid row.

    A horizontal ray cannot cross other edges, so this avoids copying a full boundary to every cell.
    """
    ring = F.col("ring")
    edges = F.col("edges")
    cell_y = F.col("cell_y")
    closed_ring = F.concat(ring, F.slice(ring, 1, 1))

    def overlaps_grid_row(edge: Column) -> Column:
        endpoint_rows = _cell_index(edge["a"]["y"]), _cell_index(edge["b"]["y"])
        return cell_y.between(F.least(*endpoint_rows), F.greatest(*endpoint_rows))

    return (
        areas.select(key, F.explode("polygons").alias("polygon"))
        .distinct()
        .select(
            key,
            F.xxhash64("polygon").alias("polygon_id"),
            F.posexplode("polygon").alias("ring_no", "ring"),
        )
        .withColumn(
            "ring",
            F.transform(
                closed_ring, lambda coord: xy(F.get(coord, 0), F.get(coord, 1))
            ),
        )
        .withColumn("cell_y", F.explode(_cells_spanning(ring["y"], REGION_LAT)))
        .withColumn("edges", F.filter(segments(ring), overlaps_grid_row))
        .drop("ring")
        .withColumn(
            "cell_x",
            F.explode(
                _cells_spanning(F.concat(edges["a"]["x"], edges["b"]["x"]), REGION_LON)
            ),
        )
    )


def join_containing_areas(points: DataFrame, areas: DataFrame, key: str) -> DataFrame:
    """Join distinct ``points`` to the areas that contain them, one row per point and area.

    Points have ``stop_lon`` and ``stop_lat`` in the service region. Areas have ``key`` and GeoJSON
    ``polygons``; rows that share a key form one area, and holes are excluded.
    """
    lon, lat = F.col("stop_lon"), F.col("stop_lat")

    def crosses_ray(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        crossing_lon = a["x"] + F.try_divide(
            (lat - a["y"]) * (b["x"] - a["x"]), b["y"] - a["y"]
        )
        return ((a["y"] > lat) != (b["y"] > lat)) & (lon < crossing_lon)

    return (
        points.withColumns({"cell_x": _cell_index(lon), "cell_y": _cell_index(lat)})
        .join(
            hint_sort_merge(_explode_rings_to_cells(areas, key)), ["cell_x", "cell_y"]
        )
        .filter(F.size(F.filter("edges", crosses_ray)) % 2 == 1)
        .groupBy(key, "polygon_id", *points.columns)
        .agg(F.max("ring_no").alias("last_ring"))
        .filter(F.col("last_ring") == 0)
        .select(key, *points.columns)
        .distinct()
    )
