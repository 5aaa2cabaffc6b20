"""DuckDB SQL equivalents of the release transformations."""

from stopflow.functions.sql import (
    ID_IN_NAME,
    KEYED_COUNTS,
    LABEL,
    LABEL_DAYS,
    LABEL_TYPE,
    LINE,
    METHOD,
    PUBLIC_ID,
    STOP_KEY,
    TAPS,
    day_type,
    fold,
    is_in_region,
    to_albers_metres,
    month_start,
    safe_divide,
    wkt_point,
)
from stopflow.schemas import TRACKED_FIELDS

PAIR = "if(stop_lat IS NOT NULL AND stop_lon IS NOT NULL, [stop_lat, stop_lon], NULL)"

_SUMS = """sum(boardings) AS boardings, sum(alightings) AS alightings,
    coalesce(sum(ridership), sum(boardings) + sum(alightings)) AS ridership"""


def _measure_columns_sql(template: str) -> str:
    measures = ("boardings", "alightings", "ridership")
    return ", ".join(
        f"{template.replace('@', name)} AS avg_daily_{name}" for name in measures
    )


def _filter_datasets_sql(counts: str, condition: str) -> str:
    datasets_sql = f"SELECT dataset_name FROM agency_datasets WHERE {condition}"
    return f"(SELECT * FROM {counts} WHERE dataset_name IN ({datasets_sql}))"


def _averages_from_daily_sql(counts: str, by_month: bool = False) -> str:
    start, end = (
        (month_start("start_date"), "last_day(start_date)")
        if by_month
        else ("min(start_date) OVER dataset", "max(end_date) OVER dataset")
    )
    return f"""
    SELECT dataset_name, stop_key, day_type, opens AS start_date, closes AS end_date,
        count(*)::INT AS n_days, {_measure_columns_sql("avg(@)")}
    FROM (SELECT dataset_name, stop_key, start_date AS day, day_type, opens, closes, {_SUMS}
          FROM (SELECT *, {day_type("start_date")} AS day_type, {start} AS opens, {end} AS closes
                FROM {counts} WINDOW dataset AS (PARTITION BY dataset_name))
          GROUP BY ALL)
    GROUP BY ALL"""


def _label_sums_sql(counts: str, label: str) -> str:
    return f"""(
        SELECT dataset_name, stop_key, {LABEL_TYPE} AS day_type, start_date, end_date,
            {label} AS label, {_SUMS}
        FROM {counts} WHERE day_type IS NOT NULL AND start_date <= end_date GROUP BY ALL
    ) JOIN {LABEL_DAYS} USING (start_date, end_date, label)"""


def _averages_from_total_sql(counts: str) -> str:
    return f"""
    SELECT dataset_name, stop_key, day_type, start_date, end_date, n_days,
        {_measure_columns_sql(safe_divide("@", "n_days"))}
    FROM {_label_sums_sql(counts, LABEL_TYPE)}"""


def _reported_averages_sql(counts: str) -> str:
    weighted_avg = safe_divide("sum(@ * n_days)", "sum(n_days) FILTER (@ IS NOT NULL)")
    return f"""
    SELECT dataset_name, stop_key, day_type, start_date, end_date,
        {_measure_columns_sql(f"if(count(@) = 1, max(@), {weighted_avg})")}
    FROM {_label_sums_sql(counts, LABEL)} GROUP BY ALL"""


SNAPSHOT_STOPS = f"""(
    SELECT gtfs_dataset_name, gtfs_snapshot_date, stop_id, min(stop_name) AS stop_name,
        min({PAIR})[1] AS stop_lat, min({PAIR})[2] AS stop_lon, count(*) AS n_source_rows
    FROM gtfs_stops GROUP BY ALL)"""

SELECT_GTFS_SNAPSHOT = f"""
SELECT dataset_name, stop_id, stop_name, stop_lat, stop_lon, n_source_rows,
    count({fold("stop_name")}) OVER (PARTITION BY dataset_name, {fold("stop_name")}) = 1
        AS name_is_unique
FROM agency_datasets JOIN {SNAPSHOT_STOPS} USING (gtfs_dataset_name, gtfs_snapshot_date)
"""

FEED_STOPS = (
    f"(SELECT *, {fold('stop_name')} AS folded_name FROM ({SELECT_GTFS_SNAPSHOT}))"
)

_NAME_MATCH = f"""{FEED_STOPS} f ON c.dataset_name = f.dataset_name
    AND if(c.stop_id IS NULL, {fold("c.stop_name")}, NULL) = f.folded_name AND f.name_is_unique"""

FILLED_COUNTS = f"""(
    SELECT *, {STOP_KEY} AS stop_key
    FROM (SELECT c.* REPLACE (coalesce(c.stop_id, f.stop_id) AS stop_id), f.stop_id AS filled_id
          FROM stop_counts c LEFT JOIN {_NAME_MATCH}))"""


def _resolved_stops_sql(counts: str, extra_aggs: str) -> str:
    return f"""
    SELECT dataset_name, stop_key, stop_id, coalesce(own_name, f.stop_name) AS stop_name,
        if(n_pairs = 1, pair[1], f.stop_lat) AS stop_lat,
        if(n_pairs = 1, pair[2], f.stop_lon) AS stop_lon,
        own_name IS NULL AND f.stop_name IS NOT NULL AS name_from_gtfs,
        n_pairs <> 1 AND f.stop_lat IS NOT NULL AS coords_from_gtfs,
        s.* EXCLUDE (dataset_name, stop_key, stop_id, own_name, n_pairs, pair)
    FROM (SELECT dataset_name, stop_key, stop_id, min(stop_name) AS own_name,
              count(DISTINCT {PAIR}) AS n_pairs, min({PAIR}) AS pair, {extra_aggs}
          FROM {counts} GROUP BY ALL) s
    LEFT JOIN {FEED_STOPS} f USING (dataset_name, stop_id)"""


ENRICHED_STOPS = _resolved_stops_sql(
    FILLED_COUNTS, "count(*) AS n_records, count(filled_id) AS n_ids_filled"
)


def _ranked_averages_sql(by_month: bool) -> str:
    def filter_by_method(method: str) -> str:
        return _filter_datasets_sql("filled_counts", f"{METHOD} = '{method}'")

    return f"""(
    WITH filled_counts AS MATERIALIZED {FILLED_COUNTS}
    SELECT *, {METHOD} AS avg_daily_method, dense_rank() OVER (
        PARTITION BY organization_name, service_name ORDER BY end_date DESC, start_date DESC
    )::INT AS period_rank
    FROM (({_averages_from_daily_sql(filter_by_method("avg_from_daily"), by_month)})
          UNION ALL BY NAME ({_averages_from_total_sql(filter_by_method("avg_from_total"))})
          UNION ALL BY NAME ({_reported_averages_sql(filter_by_method("reported_avg"))}))
    JOIN agency_datasets USING (dataset_name))"""


RELEASE = f"""(
    SELECT upper(left(sha1(concat_ws('|', {PUBLIC_ID}, stop_key, day_type, start_date, end_date)),
                      32)) AS record_id,
        {PUBLIC_ID} AS dataset_id, organization_name, service_name, stop_id, stop_name, stop_lat,
        stop_lon, avg_daily_boardings, avg_daily_alightings, avg_daily_ridership, day_type,
        avg_daily_method, start_date, end_date, dataset_name, stop_key
    FROM {_ranked_averages_sql(by_month=False)} JOIN ({ENRICHED_STOPS}) USING (dataset_name, stop_key)
    WHERE period_rank = 1)"""

STOP_RIDERSHIP_HISTORY = f"""
SELECT dataset_name, stop_key, day_type, start_date, end_date, avg_daily_method,
    avg_daily_boardings, avg_daily_alightings, avg_daily_ridership, period_rank
FROM {_ranked_averages_sql(by_month=True)}
"""

RECORD_ID = f"SELECT record_id, dataset_id, stop_key, day_type, start_date, end_date FROM {RELEASE}"

LATEST_PERIOD = f"""
SELECT dataset_name, p.start_date, p.end_date, count(*) AS n_records
FROM (SELECT DISTINCT dataset_name, avg_daily_method, start_date, end_date FROM {RELEASE}) p
JOIN stop_counts c USING (dataset_name)
WHERE avg_daily_method = 'avg_from_daily'
    OR (c.start_date = p.start_date AND c.end_date = p.end_date AND {LABEL_TYPE} IS NOT NULL)
GROUP BY ALL
"""

AVG_FROM_DAILY = _averages_from_daily_sql(
    _filter_datasets_sql(KEYED_COUNTS, f"{METHOD} = 'avg_from_daily'")
)

AVG_FROM_TOTAL = _averages_from_total_sql(
    _filter_datasets_sql(KEYED_COUNTS, "ridership_measure = 'total'")
)

REPORTED_AVG = _reported_averages_sql(
    _filter_datasets_sql(
        KEYED_COUNTS, "ridership_measure IN ('avg_daily', 'avg_time_of_day')"
    )
)

TRANSACTIONS_TO_DAILY = f"""
SELECT dataset_name, stop_id, service_date, day_type, count(*) AS n_transactions,
    sum(coalesce(riders, 1))::BIGINT AS ridership
FROM (SELECT *, tapped_at::DATE AS service_date, {day_type("tapped_at::DATE")} AS day_type
      FROM {TAPS})
GROUP BY ALL
"""

ROLLUP_TO_STOP = f"""
SELECT dataset_name, stop_key, start_date, end_date, {LABEL} AS day_label, {_SUMS},
    count(*) AS n_records
FROM {KEYED_COUNTS} GROUP BY ALL
"""

ROLLUP_TIME_OF_DAY = f"""
SELECT dataset_name, stop_key, start_date, end_date, {LABEL} AS day_label, {_SUMS},
    count(DISTINCT {fold("time_period")}) AS n_bands
FROM {KEYED_COUNTS} WHERE {fold("time_period")} IS NOT NULL GROUP BY ALL
"""

COLLAPSE_STOP_ALIASES = f"""
WITH stripped AS (
    SELECT * REPLACE (
            coalesce(stop_id, nullif(regexp_extract(stop_name, {ID_IN_NAME}, 1), '')) AS stop_id,
            regexp_replace(stop_name, {ID_IN_NAME}, '') AS stop_name),
        coalesce(regexp_matches(stop_name, {ID_IN_NAME}), false) AS is_alias
    FROM stop_counts)
SELECT dataset_name, {STOP_KEY} AS stop_key, start_date, end_date, min(stop_name) AS stop_name,
    count(*) FILTER (NOT is_alias) AS n_plain, count(*) FILTER (is_alias) AS n_alias,
    sum(boardings) AS boardings_as_parts,
    greatest(sum(boardings) FILTER (is_alias), sum(boardings) FILTER (NOT is_alias))
        AS boardings_as_copies
FROM stripped WHERE dataset_name IN (SELECT dataset_name FROM stripped WHERE is_alias)
GROUP BY ALL
"""

REPROJECT_POINTS = f"""
SELECT gtfs_dataset_name, gtfs_snapshot_date, stop_id, stop_lat, stop_lon, p.x AS x_m, p.y AS y_m,
    p.x * 3937 / 1200 AS x_ft, p.y * 3937 / 1200 AS y_ft
FROM (SELECT *, if({is_in_region()}, {to_albers_metres()}, NULL) AS p FROM gtfs_stops)
"""

POINTS_FROM_LONLAT = f"SELECT *, {PAIR}[2] AS x, {PAIR}[1] AS y FROM gtfs_stops"

POINTS_FROM_WKT = (
    f"SELECT * EXCLUDE (pt_geom), unnest({wkt_point('pt_geom')}) FROM scheduled_stops"
)

LINES_FROM_WKT_ARRAY = f"""
SELECT * EXCLUDE (pt_array, line), [v.x FOR v IN line] AS x, [v.y FOR v IN line] AS y
FROM (SELECT *, {LINE} AS line FROM vehicle_paths)
"""

ATTACH_CATALOG = f"""
SELECT dataset_name, stop_key, count(*) AS n_records, organization_name, service_name,
    reporting_unit, ridership_measure, geographic_grain
FROM {KEYED_COUNTS} LEFT JOIN agency_datasets USING (dataset_name) GROUP BY ALL
"""

_SETTLED_BY_ID = _resolved_stops_sql(
    KEYED_COUNTS, f"count(DISTINCT {PAIR}) > 1 AS has_conflict"
)

ENRICH_BY_STOP_ID = f"SELECT * EXCLUDE (has_conflict) FROM ({_SETTLED_BY_ID})"

RESOLVE_COORD_CONFLICTS = f"""
SELECT dataset_name, stop_key, stop_lat, stop_lon FROM ({_SETTLED_BY_ID}) WHERE has_conflict
"""

ENRICH_BY_STOP_NAME = f"""
SELECT c.dataset_name, min(c.stop_name) AS stop_name, f.stop_id, count(*) AS n_records
FROM {KEYED_COUNTS} c LEFT JOIN {_NAME_MATCH}
WHERE c.stop_id IS NULL GROUP BY c.dataset_name, c.stop_key, f.stop_id
"""

COUNT_STOP_COORDS = f"""
SELECT dataset_name, stop_key, count(DISTINCT {PAIR}) AS n_pairs FROM {KEYED_COUNTS} GROUP BY ALL
"""

COLLECTION_WINDOW = """
SELECT dataset_name, min(start_date) AS start_date_collected, max(end_date) AS end_date_collected
FROM stop_counts GROUP BY ALL
"""

FIELD_PRESENCE = f"""
SELECT dataset_name,
    {", ".join(f"bool_or({field} IS NOT NULL) AS {field}_exists" for field in TRACKED_FIELDS)}
FROM stop_counts GROUP BY ALL
"""

GTFS_PROVENANCE = f"""
SELECT dataset_name, bool_or(name_from_gtfs) AS stop_name_from_gtfs,
    bool_or(coords_from_gtfs) AS stop_coords_from_gtfs
FROM ({ENRICHED_STOPS}) GROUP BY ALL
"""

_FLAGS = [
    "stop_name_from_gtfs",
    "stop_coords_from_gtfs",
    *(f"{f}_exists" for f in TRACKED_FIELDS),
]

DATASET_CATALOG = f"""
SELECT {PUBLIC_ID} AS dataset_id, dataset_name, organization_name, service_name,
    start_date_collected, end_date_collected, reporting_unit, ridership_measure, geographic_grain,
    notes, gtfs_url, gtfs_snapshot_date, gtfs_dataset_name,
    {", ".join(f"coalesce({flag}, false) AS {flag}" for flag in _FLAGS)}
FROM agency_datasets
LEFT JOIN ({COLLECTION_WINDOW}) USING (dataset_name)
LEFT JOIN ({GTFS_PROVENANCE}) USING (dataset_name)
LEFT JOIN ({FIELD_PRESENCE}) USING (dataset_name)
"""
