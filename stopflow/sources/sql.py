"""DuckDB SQL equivalents of the warehouse extracts and GeoJSON readers."""

from stopflow.functions.sql import LINE, wkt_point

_LON_LAT = f"({wkt_point('pt_geom')}).x AS lon, ({wkt_point('pt_geom')}).y AS lat"
_LONS_LATS = f"[v.x FOR v IN {LINE}] AS lons, [v.y FOR v IN {LINE}] AS lats"
_AT_MIDNIGHT = "service_date::TIMESTAMP AS service_date"

SCAN_TABLE = "SELECT * FROM route_shapes"

SELECT_COLUMNS = "SELECT stop_id, n_trips, stop_day_key FROM scheduled_stops"

FILTER_DATE_RANGE = f"""
SELECT * REPLACE ({_AT_MIDNIGHT})
FROM scheduled_stops WHERE service_date BETWEEN '2025-10-01' AND '2025-10-31'
"""

FILTER_CUSTOM = "SELECT * FROM scheduled_stops WHERE n_trips >= 20 OR pt_geom IS NULL"

COERCE_DATE_COLUMN = f"SELECT path_key, {_AT_MIDNIGHT} FROM vehicle_paths"

EXTRACT_TABLE_FILTERED = f"""
SELECT stop_day_key, {_AT_MIDNIGHT}, stop_id, {_LON_LAT}
FROM scheduled_stops
WHERE service_date BETWEEN '2025-10-01' AND '2025-10-31' AND (n_trips >= 20 OR n_trips IS NULL)
"""

EXTRACT_TABLE = (
    "SELECT stop_id, stop_name, gtfs_dataset_name, gtfs_snapshot_date FROM gtfs_stops"
)

EXTRACT_STOP_POINTS = f"""
SELECT * EXCLUDE (pt_geom) REPLACE ({_AT_MIDNIGHT}), {_LON_LAT}
FROM scheduled_stops WHERE service_date BETWEEN '2025-09-29' AND '2025-10-05'
"""

EXTRACT_SHAPE_LINES = f"""
SELECT * EXCLUDE (pt_array) REPLACE (month_first_day::TIMESTAMP AS month_first_day), {_LONS_LATS}
FROM route_shapes WHERE month_first_day BETWEEN '2025-09-01' AND '2025-10-01'
"""

EXTRACT_PATHS_FILTERED = f"""
SELECT path_key, {_AT_MIDNIGHT}, gtfs_dataset_name, trip_id, {_LONS_LATS}
FROM vehicle_paths
WHERE service_date BETWEEN '2025-09-01' AND '2025-09-30' AND (direction_id = 1 OR shape_key IS NULL)
"""

_FEATURE_COLUMNS = r"""geo_file_id,
    feature ->> '$.properties.feature_id' AS feature_id,
    feature ->> '$.properties.layer' AS layer,
    feature ->> '$.properties.name' AS name,
    try_cast(feature ->> '$.properties.population' AS BIGINT) AS population,
    feature ->> '$.geometry.type' AS geometry_type,
    CASE WHEN geometry_type = 'Polygon' THEN len(feature -> '$.geometry.coordinates[*]')
        WHEN geometry_type = 'MultiPolygon' THEN len(feature -> '$.geometry.coordinates[*][*]')
        WHEN geometry_type IS NOT NULL THEN 0 END::INT AS n_rings,
    regexp_extract_all(feature ->> '$.geometry.coordinates', '[^\[\],\s]+')::DOUBLE[] AS coords"""

READ_GEOJSON = f"""
SELECT {_FEATURE_COLUMNS}
FROM (SELECT geo_file_id, unnest(document -> '$.features[*]') AS feature
      FROM (SELECT *, try_cast(content AS JSON) AS document FROM geo_files)
      WHERE ends_with(file_name, '.geojson') AND (document ->> 'type') = 'FeatureCollection')
"""

READ_GEOJSONL = f"""
SELECT {_FEATURE_COLUMNS}
FROM (SELECT geo_file_id, try_cast(unnest(string_split(content, chr(10))) AS JSON) AS feature
      FROM geo_files WHERE ends_with(file_name, '.geojsonl'))
WHERE (feature ->> 'type') = 'Feature'
"""

SCAN_GEOJSON = READ_GEOJSON
SCAN_GEOJSONL = READ_GEOJSONL
