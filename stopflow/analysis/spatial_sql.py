"""DuckDB SQL equivalents of the point, line and network analyses, using all-pairs comparison."""

from stopflow.functions.sql import (
    KEYED_COUNTS,
    LINE,
    distance,
    fold,
    is_in_region,
    to_albers_metres,
)
from stopflow.operators.sql import FEED_STOPS, PAIR, RELEASE
from stopflow.plans.sql import NUMBERED_STOPS
from stopflow.sinks.sql import PROJECTED_SHAPES

_POSITION = f"if({is_in_region()}, {to_albers_metres()}, NULL)"

_CURRENT_STOPS = f"""(
    SELECT gtfs_dataset_name, stop_id, {to_albers_metres()} AS p
    FROM {NUMBERED_STOPS} WHERE next_date IS NULL AND {is_in_region()})"""

_SEGMENTS = f"""(
    SELECT *, {distance("a", "b")} AS length,
        coalesce(sum(length) OVER (PARTITION BY shape_key ORDER BY i
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS behind
    FROM (SELECT shape_key, gtfs_dataset_name, unnest(range(1, len(line))) AS i,
              unnest(line[:-2]) AS a, unnest(line[2:]) AS b
          FROM {PROJECTED_SHAPES}))"""

# Closest point to p on segment a-b: its fraction along the segment (t) and distance from p (gap).
_CLOSEST = """if(length = 0, 0, least(1, greatest(0,
        ((p.x - a.x) * (b.x - a.x) + (p.y - a.y) * (b.y - a.y)) / length / length))) AS t,
    sqrt(pow(a.x - p.x + t * (b.x - a.x), 2) + pow(a.y - p.y + t * (b.y - a.y), 2)) AS gap"""

STOP_COORD_CONFLICTS = f"""
SELECT dataset_name, stop_key, n_pairs, spread_m, stop_lat, stop_lon
FROM (SELECT dataset_name, stop_key, stop_id, count(*) AS n_pairs,
          if(count(p) > 1, sqrt(pow(max(p.x) - min(p.x), 2) + pow(max(p.y) - min(p.y), 2)), NULL)
              AS spread_m
      FROM (SELECT *, {_POSITION} AS p
            FROM (SELECT DISTINCT dataset_name, stop_key, stop_id, stop_lat, stop_lon
                  FROM {KEYED_COUNTS} WHERE {PAIR} IS NOT NULL))
      GROUP BY ALL HAVING n_pairs > 1)
LEFT JOIN {FEED_STOPS} USING (dataset_name, stop_id)
"""

NEAREST_FEED_STOP = f"""
WITH stops AS MATERIALIZED (
    SELECT *, {to_albers_metres()} AS here
    FROM (SELECT dataset_name, stop_key, stop_id, stop_lat, stop_lon, count(*) AS n
          FROM {KEYED_COUNTS} WHERE {is_in_region()} GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY dataset_name, stop_key
                               ORDER BY n DESC, stop_lat, stop_lon) = 1),
feed AS MATERIALIZED (
    SELECT dataset_name, stop_id AS feed_id, {_POSITION} AS there FROM {FEED_STOPS}),
near AS (
    SELECT dataset_name, stop_key, first(feed_id ORDER BY gap, feed_id) AS nearest_stop_id,
        min(gap) AS distance_m, count(*) AS n_near
    FROM (SELECT *, {distance("here", "there")} AS gap FROM stops JOIN feed USING (dataset_name))
    WHERE gap <= 100 GROUP BY ALL)
SELECT dataset_name, stop_key, stop_lat, stop_lon, nearest_stop_id, distance_m,
    coalesce(n_near, 0) AS n_candidates, nearest_stop_id = stop_id AS same_id
FROM stops LEFT JOIN near USING (dataset_name, stop_key)
"""

RIDERSHIP_GRID = f"""
SELECT floor(p.x / 1000)::INT AS cell_x, floor(p.y / 1000)::INT AS cell_y, count(*) AS n_stops,
    count(DISTINCT organization_name) AS n_organizations,
    sum(avg_daily_boardings) AS avg_daily_boardings, sum(avg_daily_ridership) AS avg_daily_ridership
FROM (SELECT *, {to_albers_metres()} AS p FROM {RELEASE} WHERE day_type = 'weekday' AND {is_in_region()})
GROUP BY ALL
"""

STOPS_ALONG_SHAPES = f"""
WITH segments AS MATERIALIZED {_SEGMENTS}, stops AS MATERIALIZED {_CURRENT_STOPS}
SELECT shape_key, stop_id, gtfs_dataset_name, min(gap) AS offset_m,
    min(behind + t * length) AS along_m
FROM (SELECT *, {_CLOSEST} FROM segments JOIN stops USING (gtfs_dataset_name) WHERE gap <= 30
      QUALIFY gap <= min(gap) OVER (PARTITION BY shape_key, stop_id) + 1e-9)
GROUP BY ALL
"""

PATH_DEVIATION = f"""
WITH segments AS MATERIALIZED {_SEGMENTS},
points AS MATERIALIZED (
    SELECT path_key, shape_key, point_no, {to_albers_metres("v.x", "v.y")} AS p
    FROM (SELECT path_key, shape_key, unnest(line) AS v, unnest(range(len(line))) AS point_no
          FROM (SELECT *, {LINE} AS line FROM vehicle_paths))
    WHERE {is_in_region("v.x", "v.y")})
SELECT path_key, shape_key, count(*)::INT AS n_points,
    (count(*) FILTER (deviation > 100))::INT AS n_off_route,
    avg(deviation) AS mean_deviation_m, max(deviation) AS max_deviation_m
FROM (SELECT path_key, shape_key, point_no, min(gap) AS deviation
      FROM (SELECT *, {_CLOSEST} FROM points JOIN segments USING (shape_key)) GROUP BY ALL)
GROUP BY ALL
"""

STOP_HUBS = f"""
WITH RECURSIVE stops AS MATERIALIZED (
    SELECT [gtfs_dataset_name, stop_id] AS stop, p FROM {_CURRENT_STOPS}),
links AS MATERIALIZED (
    SELECT s.stop AS origin, t.stop AS neighbour
    FROM stops s, stops t WHERE {distance("s.p", "t.p")} <= 100),
reach(stop, other) AS (
    SELECT stop, stop FROM stops
    UNION SELECT stop, neighbour FROM reach JOIN links ON other = origin)
SELECT stop[1] AS gtfs_dataset_name, stop[2] AS stop_id, min(other)[1] AS hub_feed,
    min(other)[2] AS hub_stop_id, count(*) AS n_stops, count(DISTINCT other[1]) AS n_feeds
FROM reach GROUP BY stop
"""

STOP_LINEAGE = f"""
WITH RECURSIVE seen AS MATERIALIZED (
    SELECT gtfs_dataset_name AS feed, stop_id, snapshot_no, next_date, {_POSITION} AS p,
        {fold("stop_name")} AS name, snapshot_no = min(snapshot_no) OVER stop AS is_first,
        snapshot_no = max(snapshot_no) OVER stop AS is_last
    FROM {NUMBERED_STOPS} WINDOW stop AS (PARTITION BY gtfs_dataset_name, stop_id)),
successors AS MATERIALIZED (
    SELECT feed, o.stop_id AS reached,
        first(n.stop_id ORDER BY {distance("o.p", "n.p")}, n.stop_id) AS successor
    FROM seen o JOIN seen n USING (feed, name)
    WHERE o.is_last AND n.is_first AND n.snapshot_no = o.snapshot_no + 1
        AND {distance("o.p", "n.p")} <= 50
    GROUP BY ALL),
walk(feed, stop_id, reached, n_steps) AS (
    SELECT feed, stop_id, stop_id, 0 FROM seen WHERE is_last
    UNION ALL
    SELECT feed, stop_id, successor, n_steps + 1 FROM walk JOIN successors USING (feed, reached))
SELECT w.feed AS gtfs_dataset_name, w.stop_id, reached AS final_stop_id, n_steps,
    next_date IS NULL AS is_current
FROM walk w JOIN seen s ON s.feed = w.feed AND s.stop_id = reached AND is_last
QUALIFY n_steps = max(n_steps) OVER (PARTITION BY w.feed, w.stop_id)
"""
