"""DuckDB SQL equivalents of the column functions.

Each ``sql`` module is a reference implementation of the queries in its package, written for
clarity rather than scale. The tests compare the output of the Spark jobs against this SQL.
"""


def fold(text: str) -> str:
    """Return SQL that lowercases text and collapses its whitespace."""
    return (
        rf"nullif(trim(regexp_replace(lower({text}), '[ \t\r\n]+', ' ', 'g'), ' '), '')"
    )


def day_type(day: str) -> str:
    """Return SQL that classifies a date as a holiday, weekend or weekday."""
    return f"""CASE WHEN {day} IN (SELECT holiday_date FROM holidays) THEN 'holiday'
        WHEN isodow({day}) >= 6 THEN 'weekend' ELSE 'weekday' END"""


def dates(start: str, end: str) -> str:
    """Return SQL that explodes a date range into one row per date."""
    return f"unnest(generate_series({start}, {end}, INTERVAL 1 DAY))::DATE"


def month_start(day: str) -> str:
    """Return SQL for the first day of a date's month."""
    return f"date_trunc('month', {day})::DATE"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields null unless the denominator is positive."""
    return f"CASE WHEN {denominator} > 0 THEN ({numerator}) / ({denominator}) END"


def is_in_region(lon: str = "stop_lon", lat: str = "stop_lat") -> str:
    """Return SQL that checks whether a point is in the service region."""
    return f"({lat} BETWEEN 32 AND 43 AND {lon} BETWEEN -125 AND -114)"


def to_albers_metres(lon: str = "stop_lon", lat: str = "stop_lat") -> str:
    """Return SQL that projects a point to California Albers metres, as an (x, y) struct."""
    e2 = "(2 / 298.257222101::DOUBLE - pow(298.257222101::DOUBLE, -2))"

    def q(degrees: str | float) -> str:
        sine = f"sin(radians({degrees}))"
        atanh_term = f"atanh(sqrt({e2}) * {sine}) / sqrt({e2})"
        return f"((1 - {e2}) * ({sine} / (1 - {e2} * pow({sine}, 2)) + {atanh_term}))"

    def m2(degrees: float) -> str:
        return f"(pow(cos(radians({degrees})), 2) / (1 - {e2} * pow(sin(radians({degrees})), 2)))"

    n = f"(({m2(34)} - {m2(40.5)}) / ({q(40.5)} - {q(34)}))"
    rho, rho0 = (
        f"6378137 * sqrt({m2(34)} + {n} * ({q(34)} - {q(phi)})) / {n}"
        for phi in (lat, 0)
    )
    theta = f"{n} * radians({lon} + 120)"
    return f"{{x: {rho} * sin({theta}), y: {rho0} - {rho} * cos({theta}) - 4000000}}"


def distance(a: str, b: str) -> str:
    """Return SQL for the Euclidean distance between two point structs."""
    return f"sqrt(pow({a}.x - {b}.x, 2) + pow({a}.y - {b}.y, 2))"


def wkt_point(text: str) -> str:
    """Return SQL that parses a WKT point into an (x, y) struct, with null fields if invalid."""
    number = r"([-+]?(?:\d+\.?\d*|\.\d+))"
    pattern = rf"'(?i)^ *point *\( *{number} +{number} *\) *$'"
    x, y = (
        f"try_cast(regexp_extract({text}, {pattern}, {group}) AS DOUBLE)"
        for group in (1, 2)
    )
    return f"{{x: {x}, y: {y}}}"


STOP_KEY = f"coalesce('id:' || stop_id, 'name:' || {fold('stop_name')}, 'unknown')"
LABEL = f"coalesce({fold('day_label')}, 'all')"
PUBLIC_ID = "upper(left(sha1(dataset_name), 16))"
ID_IN_NAME = r"' \[([0-9]+)\]$'"

LABEL_TYPE = f"""CASE WHEN {LABEL} IN ('saturday', 'sunday') THEN 'weekend'
    WHEN {LABEL} IN ('weekday', 'weekend', 'holiday', 'all') THEN {LABEL} END"""

METHOD = """CASE
    WHEN ridership_measure = 'daily' OR geographic_grain = 'transaction' THEN 'avg_from_daily'
    WHEN ridership_measure = 'total' THEN 'avg_from_total'
    WHEN ridership_measure IN ('avg_daily', 'avg_time_of_day') THEN 'reported_avg' END"""

IDENTITY = f"""dataset_name, stop_key, start_date, end_date, {fold("day_label")}, time_period,
    route_id, direction, trip_id, stop_sequence"""

_POINTS = f"[{wkt_point('p')} FOR p IN pt_array]"
LINE = f"""CASE WHEN len(pt_array) > 1 AND list_count([q.x FOR q IN {_POINTS}]) = len(pt_array)
    THEN {_POINTS} END"""

KEYED_COUNTS = f"(SELECT *, {STOP_KEY} AS stop_key FROM stop_counts)"

DAILY_ROWS = f"""(
    SELECT *, start_date AS service_date, {day_type("start_date")} AS day_type
    FROM {KEYED_COUNTS} WHERE start_date = end_date)"""

STOP_DAYS = f"""(
    SELECT dataset_name, stop_key, service_date, day_type, sum(boardings) AS boardings
    FROM {DAILY_ROWS} WHERE boardings IS NOT NULL GROUP BY ALL)"""

TAPS = "(SELECT DISTINCT * FROM fare_taps WHERE tapped_at IS NOT NULL)"

# Number of days matching each label in every reported period, counted by enumerating the dates.
LABEL_DAYS = f"""(
    SELECT start_date, end_date, label, count(*) FILTER (
        label IN ('all', day_type) OR (day_type = 'weekend' AND label = lower(dayname(day)))
    )::INT AS n_days
    FROM (SELECT *, {day_type("day")} AS day_type
          FROM (SELECT *, {dates("start_date", "end_date")} AS day
                FROM (SELECT DISTINCT start_date, end_date FROM stop_counts))),
         unnest(['weekday', 'saturday', 'sunday', 'weekend', 'holiday', 'all']) AS labels(label)
    GROUP BY ALL)"""

EXTRACT_STOP_ID = f"""
SELECT dataset_name, stop_name, count(*) AS n_records,
    regexp_replace(stop_name, {ID_IN_NAME}, '') AS bare_name,
    nullif(regexp_extract(stop_name, {ID_IN_NAME}, 1), '') AS embedded_id
FROM stop_counts GROUP BY ALL
"""

DATASET_ID = f"""
SELECT {PUBLIC_ID} AS dataset_id, dataset_name, count(*) AS n_records FROM stop_counts GROUP BY ALL
"""

DAY_TYPE = f"""
SELECT dataset_name, day_type, count(*) AS n_records
FROM (SELECT *, if(start_date = end_date, {day_type("start_date")}, {LABEL_TYPE}) AS day_type
      FROM stop_counts)
GROUP BY ALL
"""

PERIOD_BOUNDS = f"""
SELECT dataset_name, bounds[1] AS start_date, bounds[2] AS end_date, count(*) AS n_records
FROM (
    SELECT dataset_name, year(start_date + INTERVAL 6 MONTH) AS ends_in,
        CASE reporting_unit
            WHEN 'day' THEN [start_date, start_date]
            WHEN 'month' THEN [{month_start("start_date")}, last_day(start_date)]
            WHEN 'fiscal_year' THEN [make_date(ends_in - 1, 7, 1), make_date(ends_in, 6, 30)]
            ELSE [start_date, end_date] END AS bounds
    FROM stop_counts LEFT JOIN agency_datasets USING (dataset_name))
GROUP BY ALL
"""

DAYS_IN_PERIOD = f"""
SELECT dataset_name, start_date, end_date, label AS day_label, n_records,
    if(start_date > end_date, 0, n_days) AS n_days
FROM (SELECT dataset_name, start_date, end_date, {LABEL} AS label, count(*) AS n_records
      FROM stop_counts GROUP BY ALL)
LEFT JOIN {LABEL_DAYS} USING (start_date, end_date, label)
"""

TOTAL_RIDERSHIP = """
SELECT dataset_name, start_date, end_date, boardings, alightings,
    coalesce(ridership, boardings + alightings) AS ridership
FROM stop_counts
"""

AVG_DAILY_METHOD = f"""
SELECT dataset_name, count(*) AS n_records, {METHOD} AS avg_daily_method
FROM stop_counts LEFT JOIN agency_datasets USING (dataset_name) GROUP BY ALL
"""
