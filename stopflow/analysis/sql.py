"""DuckDB SQL equivalents of the count, stop matching and fare analyses."""

from stopflow.functions.sql import (
    DAILY_ROWS,
    IDENTITY,
    KEYED_COUNTS,
    LABEL,
    LABEL_TYPE,
    STOP_DAYS,
    TAPS,
    dates,
    day_type,
    distance,
    fold,
    is_in_region,
    to_albers_metres,
    month_start,
    safe_divide,
)
from stopflow.operators.sql import (
    ENRICHED_STOPS,
    FEED_STOPS,
    FILLED_COUNTS,
    PAIR,
    RELEASE,
    SNAPSHOT_STOPS,
)

COUNT_QUALITY_REPORT = f"""
WITH tallies AS (
    SELECT dataset_name, count(*) AS n,
        count(*) FILTER (organization_name IS NULL) AS unlisted_dataset,
        count(*) FILTER (start_date > end_date) AS reversed_period,
        count(*) FILTER (stop_key = 'unknown') AS no_stop,
        count(*) FILTER (coalesce(boardings, alightings, ridership) IS NULL) AS no_measure,
        count(*) FILTER (boardings < 0 OR alightings < 0 OR ridership < 0) AS negative_count,
        count(*) FILTER ((stop_lat IS NULL) <> (stop_lon IS NULL)) AS half_pair,
        count(*) FILTER ({PAIR} IS NOT NULL AND NOT {is_in_region()}) AS outside_region,
        count(*) FILTER ({LABEL_TYPE} IS NULL) AS unknown_label,
        count(*) - count(DISTINCT ({IDENTITY})) AS repeated_identity
    FROM {KEYED_COUNTS} LEFT JOIN agency_datasets USING (dataset_name) GROUP BY dataset_name)
SELECT dataset_name, rule_name, n_violations, n_violations / n AS violation_share
FROM (UNPIVOT tallies ON COLUMNS(* EXCLUDE (dataset_name, n))
      INTO NAME rule_name VALUE n_violations)
"""

COLLECTION_GAPS = f"""
WITH reports AS (SELECT DISTINCT dataset_name, stop_key, service_date FROM {DAILY_ROWS}),
dataset_days AS (SELECT DISTINCT dataset_name, service_date FROM reports),
gaps AS (
    SELECT dataset_name, stop_key,
        lag(service_date) OVER (PARTITION BY dataset_name, stop_key ORDER BY service_date) + 1
            AS gap_start,
        service_date - 1 AS gap_end
    FROM reports QUALIFY gap_start <= gap_end)
SELECT g.*, (gap_end - gap_start + 1)::INT AS n_days, count(service_date)::INT AS n_dataset_days
FROM gaps g LEFT JOIN dataset_days d
    ON g.dataset_name = d.dataset_name AND service_date BETWEEN gap_start AND gap_end
GROUP BY ALL
"""

PERIOD_OVERLAPS = f"""
WITH periods AS (
    SELECT DISTINCT dataset_name, stop_key, start_date, end_date
    FROM {KEYED_COUNTS} WHERE start_date <= end_date)
SELECT dataset_name, a.start_date AS a_start, a.end_date AS a_end, b.start_date AS b_start,
    b.end_date AS b_end, (least(a.end_date, b.end_date) - b.start_date + 1)::INT AS n_shared_days,
    count(*) AS n_stops
FROM periods a JOIN periods b USING (dataset_name, stop_key)
WHERE [a.start_date, a.end_date] < [b.start_date, b.end_date] AND b.start_date <= a.end_date
GROUP BY ALL
"""

DAILY_OUTLIERS = f"""
SELECT dataset_name, stop_key, service_date, boardings, median_boardings,
    median(abs(boardings - median_boardings))
        OVER (PARTITION BY dataset_name, stop_key, isodow(service_date)) AS mad,
    (boardings - median_boardings) / greatest(mad, 1) AS score
FROM (SELECT *, median(boardings) OVER peers AS median_boardings
      FROM {STOP_DAYS} WHERE day_type <> 'holiday'
      WINDOW peers AS (PARTITION BY dataset_name, stop_key, isodow(service_date))
      QUALIFY count(*) OVER peers >= 6)
QUALIFY abs(boardings - median_boardings) > 6 * greatest(mad, 1)
"""

_MATCH_OUTCOMES = f"""(
    WITH feed AS {FEED_STOPS}
    SELECT dataset_name, stop_key, n_records, boardings, stop_id, CASE
        WHEN dataset_name NOT IN (SELECT dataset_name FROM feed) THEN 'no_feed'
        WHEN stop_key = 'unknown' THEN 'no_identity'
        WHEN stop_id IS NOT NULL THEN if(n_source_rows IS NULL, 'unknown_id', NULL)
        WHEN n_named > 1 THEN 'ambiguous_name'
        WHEN n_named IS NULL THEN 'unknown_name' END AS reason
    FROM (SELECT dataset_name, stop_key, stop_id, min({fold("stop_name")}) AS name,
              count(*) AS n_records, sum(boardings) AS boardings
          FROM {KEYED_COUNTS} GROUP BY ALL)
    LEFT JOIN feed USING (dataset_name, stop_id)
    LEFT JOIN (SELECT dataset_name, folded_name AS name, count(*) AS n_named FROM feed GROUP BY ALL)
        USING (dataset_name, name))"""

UNMATCHED_STOPS = f"""
SELECT dataset_name, stop_key, reason, n_records, boardings
FROM {_MATCH_OUTCOMES} WHERE reason IS NOT NULL
"""

MATCH_COVERAGE = f"""
SELECT dataset_name, count(*) AS n_stops, count(stop_id) FILTER (reason IS NULL) AS n_by_id,
    count(*) FILTER (reason IS NULL AND stop_id IS NULL) AS n_by_name,
    sum(if(reason IS NULL, n_records, 0)) / sum(n_records) AS record_share,
    {safe_divide("sum(if(reason IS NULL, coalesce(boardings, 0), 0))", "sum(boardings)")}
        AS boardings_share
FROM {_MATCH_OUTCOMES} GROUP BY ALL
"""


def _recode_single_byte(name: str) -> str:
    """Map each character in a name pair to one byte, as DuckDB measures edit distance in bytes."""
    return f"array_to_string([chr(list_position(letters, c)) FOR c IN split({name}, '')], '')"


FUZZY_NAME_MATCH = f"""
WITH feed AS {FEED_STOPS},
written AS (
    SELECT dataset_name, {fold("stop_name")} AS folded_name
    FROM stop_counts WHERE stop_id IS NULL AND folded_name IS NOT NULL
    EXCEPT SELECT dataset_name, folded_name FROM feed),
best AS (
    SELECT *, levenshtein({_recode_single_byte("folded_name")}, {_recode_single_byte("known")})::INT
        AS n_edits
    FROM (SELECT dataset_name, w.folded_name, f.folded_name AS known, stop_id,
              list_distinct(split(w.folded_name || f.folded_name, '')) AS letters
          FROM written w JOIN feed f USING (dataset_name))
    WHERE n_edits <= 3
    QUALIFY n_edits = min(n_edits) OVER (PARTITION BY dataset_name, folded_name))
SELECT dataset_name, folded_name, min(stop_id) AS stop_id, n_edits, count(stop_id) AS n_best
FROM written LEFT JOIN best USING (dataset_name, folded_name) GROUP BY ALL
"""

ENRICH_AS_OF = f"""
SELECT dataset_name, stop_id, gtfs_snapshot_date, n_source_rows IS NOT NULL AS in_feed, stop_name,
    stop_lat, stop_lon, count(*) AS n_records, sum(boardings) AS boardings
FROM (SELECT dataset_name, gtfs_dataset_name, stop_id, boardings,
          coalesce(list_max([d FOR d IN taken IF d <= end_date]), list_min(taken))
              AS gtfs_snapshot_date
      FROM stop_counts JOIN agency_datasets USING (dataset_name)
      JOIN (SELECT gtfs_dataset_name, list(DISTINCT gtfs_snapshot_date) AS taken
            FROM gtfs_stops GROUP BY ALL) USING (gtfs_dataset_name)
      WHERE stop_id IS NOT NULL)
LEFT JOIN {SNAPSHOT_STOPS} USING (gtfs_dataset_name, gtfs_snapshot_date, stop_id)
GROUP BY ALL
"""

MONTHLY_BOARDINGS_ROLLUP = f"""
SELECT ['month', 'service', 'organization', 'total']
        [1 + bit_count(grouping(organization_name, service_name, month_first_day))] AS rollup_level,
    organization_name, service_name, month_first_day, sum(boardings) AS boardings,
    count(DISTINCT (dataset_name, stop_key)) AS n_stops, count(DISTINCT service_date) AS n_dates,
    sum(boardings) / n_dates AS boardings_per_date
FROM (SELECT *, {month_start("service_date")} AS month_first_day FROM {STOP_DAYS})
JOIN agency_datasets USING (dataset_name)
GROUP BY ROLLUP (organization_name, service_name, month_first_day) HAVING count(*) > 0
"""

YEAR_OVER_YEAR = f"""
WITH months AS (
    SELECT dataset_name, stop_key, day_type, {month_start("service_date")} AS month_first_day,
        count(*)::INT AS n_days, avg(boardings) AS avg_boardings
    FROM {STOP_DAYS} GROUP BY ALL)
SELECT *, {safe_divide("avg_boardings", "prior_avg_boardings")} AS growth_ratio
FROM months
LEFT JOIN (SELECT dataset_name, stop_key, day_type, avg_boardings AS prior_avg_boardings,
               (month_first_day + INTERVAL 1 YEAR)::DATE AS month_first_day
           FROM months) USING (dataset_name, stop_key, day_type, month_first_day)
"""

ROLLING_STOP_BOARDINGS = f"""
SELECT dataset_name, stop_key, service_date, boardings,
    avg(boardings) OVER one_week AS avg_7d, (count(*) OVER one_week)::INT AS n_7d,
    avg(boardings) OVER four_weeks AS avg_28d, (count(*) OVER four_weeks)::INT AS n_28d
FROM {STOP_DAYS}
WINDOW one_week AS (PARTITION BY dataset_name, stop_key ORDER BY service_date
                    RANGE INTERVAL 6 DAYS PRECEDING),
    four_weeks AS (PARTITION BY dataset_name, stop_key ORDER BY service_date
                   RANGE INTERVAL 27 DAYS PRECEDING)
"""

FILL_MISSING_DAYS = f"""
WITH counted AS {STOP_DAYS},
estimates AS (
    SELECT dataset_name, stop_key, service_date + shift AS day, avg(boardings) AS estimate
    FROM counted, unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS shifts(shift)
    WHERE day_type <> 'holiday' AND service_date + shift NOT IN (SELECT holiday_date FROM holidays)
    GROUP BY ALL)
SELECT dataset_name, stop_key, service_date, coalesce(c.boardings, estimate) AS boardings,
    CASE WHEN c.boardings IS NOT NULL THEN 'counted' WHEN estimate IS NOT NULL THEN 'estimated'
        ELSE 'missing' END AS status
FROM (SELECT dataset_name, stop_key, {dates("min(service_date)", "max(service_date)")}
          AS service_date
      FROM counted GROUP BY dataset_name, stop_key)
LEFT JOIN counted c USING (dataset_name, stop_key, service_date)
LEFT JOIN (SELECT *, day AS service_date FROM estimates)
    USING (dataset_name, stop_key, service_date)
"""

PEAK_DAY_PER_QUARTER = f"""
SELECT dataset_name, date_trunc('quarter', service_date)::DATE AS quarter_first_day,
    service_date AS peak_date, day_type, total AS peak_boardings,
    avg(total) OVER (PARTITION BY dataset_name, quarter_first_day, day_type) AS usual_boardings,
    {safe_divide("total", "usual_boardings")} AS peak_ratio
FROM (SELECT dataset_name, service_date, day_type, sum(boardings) AS total
      FROM {STOP_DAYS} GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY dataset_name, quarter_first_day
                           ORDER BY total DESC, service_date) = 1
"""

AVERAGING_SENSITIVITY = f"""
WITH counted AS {STOP_DAYS},
calendar AS (
    SELECT dataset_name, {day_type("day")} AS day_type
    FROM (SELECT dataset_name, {dates("min(service_date)", "max(service_date)")} AS day
          FROM counted GROUP BY dataset_name))
SELECT dataset_name, stop_key, day_type, sum(boardings) AS boardings,
    avg(boardings) AS avg_own_days, sum(boardings) / min(n_observed) AS avg_dataset_days,
    sum(boardings) / min(n_calendar) AS avg_calendar_days
FROM counted
JOIN (SELECT dataset_name, day_type, count(DISTINCT service_date) AS n_observed
      FROM counted GROUP BY ALL) USING (dataset_name, day_type)
JOIN (SELECT *, count(*) AS n_calendar FROM calendar GROUP BY ALL) USING (dataset_name, day_type)
GROUP BY ALL
"""

TIME_OF_DAY_PROFILE = f"""
SELECT *, sum(boardings) OVER whole_day AS day_boardings,
    {safe_divide("boardings", "day_boardings")} AS band_share,
    row_number() OVER (whole_day ORDER BY boardings DESC, time_period) = 1 AS is_peak
FROM (SELECT dataset_name, stop_key, start_date, end_date, {LABEL} AS day_label,
          {fold("time_period")} AS time_period, sum(boardings) AS boardings
      FROM {KEYED_COUNTS} GROUP BY ALL)
WHERE time_period IS NOT NULL AND boardings IS NOT NULL
WINDOW whole_day AS (PARTITION BY dataset_name, stop_key, start_date, end_date, day_label)
"""

ROUTE_RIDERSHIP = f"""
SELECT dataset_name, route_id, direction, day_type, min(route_name) AS route_name,
    count(DISTINCT service_date)::INT AS n_days, count(DISTINCT stop_key) AS n_stops,
    sum(boardings) / count(DISTINCT service_date) AS avg_daily_boardings
FROM {DAILY_ROWS} WHERE route_id IS NOT NULL AND boardings IS NOT NULL GROUP BY ALL
"""

TRIP_PEAK_LOAD = f"""
SELECT dataset_name, trip_id, service_date, count(*)::INT AS n_calls, max(aboard) AS peak_load,
    first(stop_sequence ORDER BY aboard DESC, stop_sequence) AS peak_sequence,
    first(stop_key ORDER BY aboard DESC, stop_sequence) AS peak_stop_key,
    min(aboard) AS min_load, last(aboard ORDER BY stop_sequence) AS final_load
FROM (SELECT *, sum(change) OVER (PARTITION BY dataset_name, trip_id, service_date
                                  ORDER BY stop_sequence) AS aboard
      FROM (SELECT dataset_name, trip_id, service_date, stop_sequence, min(stop_key) AS stop_key,
                sum(coalesce(boardings, 0) - coalesce(alightings, 0)) AS change
            FROM {DAILY_ROWS} WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL GROUP BY ALL))
GROUP BY ALL
"""

COUNTER_BALANCE = f"""
SELECT dataset_name, route_id, count(*) AS n_runs,
    count(*) FILTER (20 * abs(ons - offs) > ons) AS n_unbalanced, sum(ons) AS boardings,
    sum(offs) AS alightings, {safe_divide("sum(abs(ons - offs))", "sum(ons)")} AS error_rate
FROM (SELECT dataset_name, route_id, trip_id, service_date, sum(coalesce(boardings, 0)) AS ons,
          sum(coalesce(alightings, 0)) AS offs
      FROM {DAILY_ROWS} WHERE trip_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

_PLANNED = """(
    SELECT gtfs_dataset_name, stop_id, service_date, max(n_trips)::BIGINT AS n_scheduled
    FROM scheduled_stops WHERE n_trips IS NOT NULL AND service_date IS NOT NULL GROUP BY ALL)"""

EXPAND_UNCOUNTED_TRIPS = f"""
SELECT *, greatest(n_scheduled / n_counted, 1) AS factor, boardings * factor AS expanded_boardings
FROM (SELECT dataset_name, stop_id, service_date, n_scheduled,
          count(DISTINCT (trip_id, stop_sequence)) AS n_counted, sum(boardings) AS boardings
      FROM {DAILY_ROWS} JOIN agency_datasets USING (dataset_name)
      JOIN {_PLANNED} USING (gtfs_dataset_name, stop_id, service_date)
      WHERE trip_id IS NOT NULL AND boardings IS NOT NULL AND n_scheduled > 0 GROUP BY ALL)
"""

BOARDINGS_PER_SCHEDULED_TRIP = f"""
SELECT *, {safe_divide("avg_daily_boardings", "avg_trips")} AS boardings_per_trip
FROM (SELECT dataset_id, stop_id, avg_daily_boardings, count(n_scheduled)::INT AS n_service_days,
          avg(n_scheduled) AS avg_trips
      FROM {RELEASE} JOIN agency_datasets USING (dataset_name)
      LEFT JOIN (SELECT * FROM {_PLANNED} WHERE {day_type("service_date")} = 'weekday')
          USING (gtfs_dataset_name, stop_id)
      WHERE day_type = 'weekday' AND stop_id IS NOT NULL AND avg_daily_boardings IS NOT NULL
      GROUP BY ALL)
"""

RIDE_CHECK_SAMPLE = f"""
SELECT dataset_name, trip_id, service_date, day_type, count(*) OVER stratum AS stratum_size,
    stratum_size / ceil(stratum_size / 20) AS weight, boardings
FROM (SELECT dataset_name, trip_id, service_date, day_type, sum(boardings) AS boardings
      FROM {DAILY_ROWS} WHERE trip_id IS NOT NULL GROUP BY ALL)
WINDOW stratum AS (PARTITION BY dataset_name, day_type)
QUALIFY row_number() OVER (stratum ORDER BY sha1(concat_ws('|', dataset_name, trip_id,
                                                           service_date)))
    <= ceil(stratum_size / 20)
"""

TAP_STOP_FLOWS = f"""
SELECT dataset_name, stop_id AS origin_stop_id, destination_stop_id, count(*) AS n_taps,
    count(DISTINCT card_id) AS n_cards, sum(coalesce(riders, 1))::BIGINT AS ridership
FROM (SELECT *, coalesce(lead(stop_id) OVER card_day, first_value(stop_id) OVER card_day)
          AS destination_stop_id
      FROM {TAPS} WHERE card_id IS NOT NULL AND stop_id IS NOT NULL
      WINDOW card_day AS (PARTITION BY dataset_name, card_id, tapped_at::DATE
                          ORDER BY tapped_at, tap_id))
WHERE stop_id <> destination_stop_id GROUP BY ALL
"""

TOP_STOPS = f"""
SELECT dataset_id, day_type,
    (row_number() OVER (peers ORDER BY round(avg_daily_ridership, 6) DESC, stop_key))::INT
        AS stop_rank,
    stop_key, stop_name, avg_daily_ridership,
    {safe_divide("avg_daily_ridership", "sum(avg_daily_ridership) OVER peers")} AS ridership_share
FROM {RELEASE} WHERE avg_daily_ridership IS NOT NULL AND stop_key <> 'unknown'
WINDOW peers AS (PARTITION BY dataset_id, day_type) QUALIFY stop_rank <= 10
"""

RIDERSHIP_CONCENTRATION = f"""
WITH stops AS (
    SELECT dataset_id, day_type, avg_daily_ridership AS riders, count(*) OVER peers AS n,
        row_number() OVER (peers ORDER BY riders DESC) AS place
    FROM {RELEASE} WHERE avg_daily_ridership > 0
    WINDOW peers AS (PARTITION BY dataset_id, day_type))
SELECT dataset_id, day_type, count(*) AS n_stops, sum(riders) AS total_ridership,
    median(riders) AS median_ridership,
    sum(riders) FILTER (place <= ceil(n / 10)) / sum(riders) AS top_tenth_share,
    min(differences) / count(*) / sum(riders) AS gini
FROM stops
JOIN (SELECT dataset_id, day_type, sum(abs(a.riders - b.riders)) / 2 AS differences
      FROM stops a JOIN stops b USING (dataset_id, day_type) GROUP BY ALL)
    USING (dataset_id, day_type)
GROUP BY ALL
"""

RECONCILE_FARES_COUNTS = f"""
WITH fares AS (
    SELECT dataset_name, stop_id, tapped_at::DATE AS day, sum(coalesce(riders, 1)) AS paid
    FROM {TAPS} WHERE stop_id IS NOT NULL GROUP BY ALL),
counts AS (
    SELECT dataset_name, stop_id, service_date AS day, sum(boardings) AS counted
    FROM {DAILY_ROWS} WHERE stop_id IS NOT NULL AND boardings IS NOT NULL GROUP BY ALL)
SELECT dataset_name, stop_id, count(paid + counted) AS n_both,
    count(*) - count(counted) AS n_fares_only, count(*) - count(paid) AS n_counts_only,
    coalesce(sum(paid) FILTER (counted IS NOT NULL), 0)::BIGINT AS paid_riders,
    coalesce(sum(counted) FILTER (paid IS NOT NULL), 0) AS counted_boardings,
    count(*) FILTER (counted < paid) AS n_undercounted,
    {safe_divide("paid_riders", "counted_boardings")} AS paid_share
FROM (FROM fares FULL JOIN counts USING (dataset_name, stop_id, day))
SEMI JOIN fares USING (dataset_name, day) SEMI JOIN counts USING (dataset_name, day)
GROUP BY dataset_name, stop_id
"""

SEGMENT_PASSENGER_MILES = f"""
WITH calls AS (
    SELECT dataset_name, trip_id, start_date, stop_sequence, min(stop_key) AS stop_key,
        min(route_id) AS own_route, min(direction) AS own_direction,
        sum(coalesce(boardings, 0) - coalesce(alightings, 0)) AS change
    FROM {FILLED_COUNTS}
    WHERE start_date = end_date AND trip_id IS NOT NULL AND stop_sequence IS NOT NULL GROUP BY ALL),
legs AS (
    SELECT dataset_name, start_date, min(own_route) OVER run AS route_id,
        min(own_direction) OVER run AS direction, stop_key AS from_stop_key,
        lead(stop_key) OVER (run ORDER BY stop_sequence) AS to_stop_key,
        greatest(sum(change) OVER (run ORDER BY stop_sequence), 0) AS aboard
    FROM calls WINDOW run AS (PARTITION BY dataset_name, trip_id, start_date)),
places AS (
    SELECT dataset_name, stop_key, {to_albers_metres()} AS place FROM ({ENRICHED_STOPS}) WHERE {is_in_region()})
SELECT s.*, {distance("a.place", "b.place")} AS length_m,
    passengers * length_m / 1609.344 AS passenger_miles
FROM (SELECT dataset_name, route_id, direction, day_type, from_stop_key, to_stop_key,
          count(*) AS n_legs, sum(aboard) AS passengers,
          sum(aboard) / count(DISTINCT start_date) AS avg_daily_passengers
      FROM (SELECT *, {day_type("start_date")} AS day_type FROM legs)
      WHERE to_stop_key IS NOT NULL GROUP BY ALL) s
LEFT JOIN places a ON a.dataset_name = s.dataset_name AND a.stop_key = from_stop_key
LEFT JOIN places b ON b.dataset_name = s.dataset_name AND b.stop_key = to_stop_key
"""

COMPLETE_DAY_TYPES = f"""
WITH figures AS MATERIALIZED (
    SELECT dataset_id, stop_key, day_type, start_date, end_date, avg_daily_ridership AS figure
    FROM {RELEASE} WHERE avg_daily_ridership >= 0),
factors AS (
    SELECT wanted, if(sum(own) > 0 AND sum(usual) > 0, sum(own) / sum(usual), 1) AS factor
    FROM unnest(['weekday', 'weekend', 'holiday']) t(wanted)
    LEFT JOIN (SELECT a.day_type AS wanted, a.figure AS own, b.figure AS usual
               FROM figures a JOIN figures b USING (dataset_id, stop_key)
               WHERE b.day_type = 'weekday') USING (wanted)
    GROUP BY wanted),
mixes AS (
    SELECT start_date, end_date, avg(factor) AS mix
    FROM (SELECT *, {day_type("day")} AS wanted
          FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
                FROM (SELECT DISTINCT start_date, end_date FROM figures)))
    JOIN factors USING (wanted) GROUP BY ALL)
SELECT dataset_id, stop_key, t.wanted AS day_type, f.day_type AS source_day_type,
    figure * t.factor / coalesce(s.factor, mix) AS ridership
FROM figures f LEFT JOIN mixes USING (start_date, end_date)
LEFT JOIN factors s ON s.wanted = f.day_type, factors t
QUALIFY row_number() OVER (
    PARTITION BY dataset_id, stop_key, t.wanted
    ORDER BY list_position([t.wanted, 'weekday', 'all', 'weekend', 'holiday'], f.day_type)) = 1
"""
