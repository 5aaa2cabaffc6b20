"""DuckDB reference queries that define the expected result of each export round trip."""

from stopflow.functions.sql import LINE, distance, is_in_region, to_albers_metres
from stopflow.operators.sql import DATASET_CATALOG, POINTS_FROM_LONLAT
from stopflow.sources.sql import READ_GEOJSON

_LINE_FEATURE = f"""if({LINE} IS NOT NULL, 'LineString', NULL) AS geometry_type,
    flatten([[v.x, v.y] FOR v IN {LINE}]) AS coords"""

# Route shapes projected to metres. The line is null unless every vertex is in the region.
PROJECTED_SHAPES = f"""(
    SELECT * EXCLUDE (degrees), if(list_bool_and([{is_in_region("v.x", "v.y")} FOR v IN degrees]),
                                   [{to_albers_metres("v.x", "v.y")} FOR v IN degrees], NULL) AS line
    FROM (SELECT *, {LINE} AS degrees FROM route_shapes))"""

SINK_PARQUET = "SELECT * FROM fare_taps"

SINK_CSV = """
SELECT * REPLACE (nullif(stop_id, '') AS stop_id, nullif(stop_name, '') AS stop_name)
FROM gtfs_stops
"""

SCAN_CATALOG = f"SELECT * REPLACE (nullif(notes, '') AS notes) FROM ({DATASET_CATALOG})"

PUBLISH_DATASET = "SELECT * FROM scheduled_stops"

EXPORT_GEOJSON = f"""
SELECT gtfs_dataset_name, gtfs_snapshot_date, stop_id, stop_name,
    if(x IS NOT NULL, 'Point', NULL) AS geometry_type, x, y
FROM ({POINTS_FROM_LONLAT})
"""

EXPORT_GEOJSONL = f"""
SELECT path_key, service_date, trip_id, shape_key, {_LINE_FEATURE} FROM vehicle_paths
"""

EXPORT_GEOPARQUET = f"""
SELECT shape_key, gtfs_dataset_name, shape_id, len(line)::INT AS n_points,
    list_min([v.x FOR v IN line]) AS min_x, list_min([v.y FOR v IN line]) AS min_y,
    list_max([v.x FOR v IN line]) AS max_x, list_max([v.y FOR v IN line]) AS max_y,
    list_sum([{distance("line[i]", "line[i + 1]")} FOR i IN range(1, len(line))]) AS length_m
FROM {PROJECTED_SHAPES}
"""

SINK_GEOJSON = f"SELECT * EXCLUDE (pt_array), {_LINE_FEATURE} FROM route_shapes"
SINK_GEOJSONL = READ_GEOJSON
SINK_GEOPARQUET = POINTS_FROM_LONLAT
