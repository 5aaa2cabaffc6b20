"""Unit tests for the column functions."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from stopflow.functions import calendar, keys, measures, text
from stopflow.functions.projection import ALBERS_FEET, ALBERS_METRES, WGS84
from stopflow.operators import geo
from stopflow.operators.standardize import snakecase_columns
from tests.builders import table
from tests.comparing import assert_same_rows

HEADERS = {
    "Stop ID": "stop_id",
    "Avg. Ons (Weekday)": "avg__ons__weekday_",
    "On/Off & Load": "on_off___load",
    "2025-Total": "_2025_total",
    '"1st"': "_1st",
    "Load %": "load_%",
    " SEÑAL's": "_señals",
}


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_header_cleaning_is_consistent_for_column_names_and_values(spark):
    headers_df = table(spark, "header string", [(header,) for header in HEADERS])
    assert values(headers_df, text.clean_header(F.col("header"))) == list(
        HEADERS.values()
    )
    aliased_df = spark.range(1).select(
        *(F.col("id").alias(header) for header in HEADERS)
    )
    assert snakecase_columns(aliased_df).columns == list(HEADERS.values())


@pytest.mark.parametrize("names", [["Stop ID", "stop-id"], ["a", "''"]])
def test_rejects_empty_or_duplicate_column_names(spark, names):
    with pytest.raises(ValueError, match="empty or repeated"):
        snakecase_columns(spark.range(1).select("id", "id").toDF(*names))


def test_normalize_text(spark):
    cases = {" Élm \t\r\n SQ ": "élm sq", "A  b": "a b", " a": "a"}
    cases |= dict.fromkeys([" ", "\n", None])
    names = table(spark, "name string", [(name,) for name in cases])
    assert values(names, text.normalize_text("name")) == list(cases.values())


def test_record_id_hashes_five_key_columns(spark):
    row = ("43F1E009FA3B827E", "id:S1", "weekday", date(2025, 9, 1), date(2025, 9, 30))
    schema = "dataset_id string, stop_key string, day_type string, start_date date, end_date date"
    df = table(spark, schema, [row])
    assert values(df, keys.record_id(digits=16)) == ["40FD18208F8AFAF4"]
    assert values(df, keys.record_id())[0].startswith("40FD18208F8AFAF4")


def test_fiscal_year_starts_in_july_or_configured_month(spark):
    days = table(spark, "day date", [(date(2025, 6, 30),), (date(2025, 7, 1),)])
    assert values(days, calendar.fiscal_year("day")) == [2025, 2026]
    october_bounds = calendar.period_bounds("day", "fiscal_year", fiscal_start_month=10)
    assert values(days, october_bounds) == [(date(2024, 10, 1), date(2025, 9, 30))] * 2


def test_days_in_period_matches_brute_force_count(spark):
    holidays = [
        date(1969, 12, 27),
        date(1969, 12, 28),
        date(1970, 1, 1),
        date(1970, 1, 1),
    ]

    def matches_label(label, day):
        kind = "weekday" if day.weekday() < 5 else "weekend"
        return label in (
            "all",
            *(["holiday"] if day in holidays else [kind, f"{day:%A}".lower()]),
        )

    expected = []
    for start in (date(1969, 12, 22) + timedelta(offset) for offset in range(8)):
        for length in (*range(-1, 16), 366):
            days = [start + timedelta(step) for step in range(length)]
            for label in calendar.LABEL_DAY_TYPES:
                n_days = sum(matches_label(label, day) for day in days)
                expected.append((start, start + timedelta(length - 1), label, n_days))
    periods = table(spark, "start date, end date, label string", expected)
    day_count = calendar.days_in_period(*map(F.col, periods.columns), holidays)
    assert_same_rows(periods.withColumn("n", day_count).collect(), expected)


@pytest.mark.parametrize(
    ("derive_from", "expected"),
    [
        ("both", [7.0, 9.0, None]),
        ("boardings", [3.0, 9.0, 3.0]),
        ("none", [None, 9.0, None]),
    ],
)
def test_total_ridership(spark, derive_from, expected):
    rows = [(3, 4, None), (3, 4, 9), (3, None, None)]
    counts = table(spark, "boardings double, alightings double, ridership double", rows)
    assert values(counts, measures.total_ridership(derive_from)) == expected


@pytest.mark.parametrize(
    ("lon", "lat", "crs", "expected"),
    [
        (-120.0, 0.0, ALBERS_METRES, (0.0, -4_000_000.0)),
        (-122.4194, 37.7749, ALBERS_METRES, (-212792.01, -24127.71)),
        (-118.2437, 34.0522, ALBERS_METRES, (162138.86, -438874.83)),
        (-120.0, 0.0, ALBERS_FEET, (0.0, -13123333.33)),
        (-118.2437, 34.0522, WGS84, (-118.2437, 34.0522)),
    ],
)
def test_projection(spark, lon, lat, crs, expected):
    stops = table(spark, "stop_lon double, stop_lat double", [(lon, lat), (lon, None)])
    points = geo.points_from_lonlat(stops, crs=crs)
    assert geo.crs_of(points) == crs
    assert values(points, "geometry") == [pytest.approx(expected, abs=0.01), None]


def test_rejects_unsupported_crs(spark):
    with pytest.raises(ValueError, match="unsupported"):
        geo.points_from_lonlat(spark.range(1), "id", "id", "EPSG:3857")


def test_from_wkt_accepts_input_column_named_geometry(spark):
    arrays = [["POINT(0 0)", "point ( 1  2.5 )"], ["POINT(0 0)"], [], None]
    df = table(spark, "geometry array<string>", [(array,) for array in arrays])
    lines = geo.from_wkt(df, "geometry", "line")
    assert values(lines, "geometry") == [[(0, 0), (1, 2.5)], None, None, None]
