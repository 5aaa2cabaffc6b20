"""DuckDB SQL equivalents of the batch jobs that read from tables."""

from stopflow.operators.sql import (
    DATASET_CATALOG,
    ENRICHED_STOPS,
    RELEASE,
    SNAPSHOT_STOPS,
)

ENRICH_STOP_ATTRIBUTES = ENRICHED_STOPS

AVG_DAILY_STOP_RIDERSHIP = f"SELECT * EXCLUDE (dataset_name, stop_key) FROM {RELEASE}"

BUILD_CATALOG = DATASET_CATALOG

PUBLISH_RELEASE = f"""
SELECT dataset_id, c.organization_name, nullif(notes, '') AS notes, end_date_collected,
    stop_coords_from_gtfs, count(record_id) AS n_records, min(nullif(stop_id, '')) AS min_stop_id,
    max(nullif(stop_name, '')) AS max_stop_name, sum(avg_daily_boardings) AS sum_boardings
FROM ({DATASET_CATALOG}) c LEFT JOIN {RELEASE} USING (dataset_id) GROUP BY ALL
"""

REPLACE_DATASET = """
SELECT dataset_name, fiscal_year, count(*) AS n_records, sum(boardings) AS boardings
FROM (SELECT *, year(end_date + INTERVAL 6 MONTH)::INT AS fiscal_year FROM stop_counts
      QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY dataset_name))
GROUP BY ALL
"""

_AVERAGE_DIFFERS = " OR ".join(
    f"coalesce(abs(o.{name} - n.{name}) > 1e-6, (o.{name} IS NULL) <> (n.{name} IS NULL))"
    for name in ("avg_daily_boardings", "avg_daily_alightings", "avg_daily_ridership")
)

REFRESH_RELEASE = f"""
WITH early AS (SELECT * FROM stop_counts WHERE received_at < '2025-11-01')
SELECT dataset_id, stop_key, day_type, start_date, end_date,
    CASE WHEN o.record_id IS NULL THEN 'inserted'
        WHEN n.record_id IS NULL THEN 'deleted'
        WHEN o.stop_name IS DISTINCT FROM n.stop_name OR o.stop_lat IS DISTINCT FROM n.stop_lat
            OR o.stop_lon IS DISTINCT FROM n.stop_lon OR {_AVERAGE_DIFFERS} THEN 'updated'
    END AS change_type,
    o.avg_daily_boardings AS old_boardings, n.avg_daily_boardings AS new_boardings
FROM (WITH stop_counts AS (SELECT * FROM early) SELECT * FROM {RELEASE}) o
FULL JOIN {RELEASE} n USING (dataset_id, stop_key, day_type, start_date, end_date)
WHERE change_type IS NOT NULL
"""

# Snapshot stops with the snapshot's sequence number within its feed and the next snapshot date.
NUMBERED_STOPS = f"""(
    SELECT * FROM {SNAPSHOT_STOPS}
    JOIN (SELECT *, row_number() OVER feed AS snapshot_no,
              lead(gtfs_snapshot_date) OVER feed AS next_date
          FROM (SELECT DISTINCT gtfs_dataset_name, gtfs_snapshot_date FROM gtfs_stops)
          WINDOW feed AS (PARTITION BY gtfs_dataset_name ORDER BY gtfs_snapshot_date))
    USING (gtfs_dataset_name, gtfs_snapshot_date))"""

FEED_STOP_VERSIONS = f"""
SELECT gtfs_dataset_name, stop_id, min(gtfs_snapshot_date) AS valid_from,
    last(next_date ORDER BY snapshot_no) AS valid_to,
    row_number() OVER (PARTITION BY gtfs_dataset_name, stop_id ORDER BY valid_from)::INT
        AS version_no,
    stop_name, stop_lat, stop_lon
FROM (SELECT *, snapshot_no - row_number() OVER (
          PARTITION BY gtfs_dataset_name, stop_id, stop_name, stop_lat, stop_lon
          ORDER BY snapshot_no) AS run
      FROM {NUMBERED_STOPS})
GROUP BY gtfs_dataset_name, stop_id, stop_name, stop_lat, stop_lon, run
"""
