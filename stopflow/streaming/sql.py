"""DuckDB SQL batch queries that reproduce the final state of the streaming jobs."""

from stopflow.functions.sql import (
    IDENTITY,
    KEYED_COUNTS,
    LABEL,
    STOP_DAYS,
    TAPS,
    month_start,
)
from stopflow.operators.sql import FEED_STOPS

STREAM_TAP_HOURLY = f"""
SELECT dataset_name, stop_id, date_trunc('hour', tapped_at) AS hour_start,
    count(*) AS n_transactions, sum(coalesce(riders, 1))::BIGINT AS ridership
FROM {TAPS} GROUP BY ALL
"""

STREAM_TAP_JOURNEYS = f"""
WITH marked AS (
    SELECT *, if(tapped_at <= lag(tapped_at) OVER card + INTERVAL 60 MINUTE, 0, 1) AS is_start
    FROM {TAPS} WHERE card_id IS NOT NULL
    WINDOW card AS (PARTITION BY dataset_name, card_id ORDER BY tapped_at, tap_id))
SELECT dataset_name, card_id, min(tapped_at) AS started_at, max(tapped_at) AS ended_at,
    first(stop_id ORDER BY tapped_at, tap_id) AS first_stop_id,
    last(stop_id ORDER BY tapped_at, tap_id) AS last_stop_id,
    count(*) AS n_taps, count(DISTINCT route_id) AS n_routes
FROM (SELECT *, sum(is_start) OVER (PARTITION BY dataset_name, card_id ORDER BY tapped_at, tap_id)
          AS journey
      FROM marked)
GROUP BY dataset_name, card_id, journey
"""

STREAM_STOP_AVERAGES = f"""
SELECT d.dataset_name, stop_key, {month_start("service_date")} AS month_first_day, day_type,
    f.stop_name AS gtfs_stop_name, count(*)::INT AS n_days, avg(boardings) AS avg_daily_boardings
FROM {STOP_DAYS} d
LEFT JOIN {FEED_STOPS} f ON d.dataset_name = f.dataset_name AND stop_key = 'id:' || f.stop_id
GROUP BY ALL
"""

STREAM_LATEST_PERIOD = f"""
SELECT dataset_name, stop_key, {LABEL} AS day_label, start_date, end_date, count(*) AS n_records,
    sum(boardings) AS boardings, sum(ridership) AS ridership
FROM (SELECT * FROM {KEYED_COUNTS} JOIN agency_datasets USING (dataset_name)
      WHERE reporting_unit <> 'day' AND start_date <= end_date
      QUALIFY rank() OVER (PARTITION BY organization_name, service_name
                           ORDER BY end_date DESC, start_date DESC) = 1)
GROUP BY ALL
"""

STREAM_CORRECTIONS = f"""
SELECT dataset_name, stop_key, count(*) FILTER (wins) AS n_current,
    count(*) FILTER (NOT wins) AS n_discarded, sum(boardings) FILTER (wins) AS boardings,
    sum(alightings) FILTER (wins) AS alightings, sum(ridership) FILTER (wins) AS ridership
FROM (SELECT *, row_number() OVER (
          PARTITION BY {IDENTITY}
          ORDER BY received_at DESC, boardings DESC NULLS LAST, alightings DESC NULLS LAST,
              ridership DESC NULLS LAST) = 1 AS wins
      FROM {KEYED_COUNTS} LEFT JOIN agency_datasets USING (dataset_name)
      WHERE geographic_grain IS DISTINCT FROM 'transaction')
GROUP BY ALL
"""
