"""Tests for enrichment and averaging, with hand-computed expected values."""

from datetime import date

import pytest

from stopflow import schemas
from stopflow.operators.averages import (
    AveragingRules,
    count_excluded_records,
    with_averaging_method,
)
from stopflow.operators.catalog import with_settings
from stopflow.operators.counts import preaggregate_counts
from stopflow.operators.release import build_stop_ridership
from stopflow.plans.stages import enrich_stage
from tests.builders import count, make_dataset, make_gtfs_stop, table
from tests.comparing import assert_same_rows

FEED = [
    make_gtfs_stop("1", "Main St", 34.1, -118.1),
    make_gtfs_stop("2", "Twin", 34.2, -118.2),
    make_gtfs_stop("3", "TWIN", 34.3, -118.3),
]


@pytest.fixture
def inputs(spark):
    def build_inputs(rows, measure="daily"):
        return (
            table(spark, schemas.STOP_COUNTS, rows),
            table(spark, schemas.AGENCY_DATASETS, [make_dataset(measure=measure)]),
            table(spark, schemas.GTFS_STOPS, FEED),
        )

    return build_inputs


def collect_avg_boardings(tables, **rules) -> dict:
    release_df = build_stop_ridership(*tables, AveragingRules(**rules))
    return {
        (row.stop_key, row.day_type): row.avg_daily_boardings
        for row in release_df.collect()
    }


def test_sums_trips_and_name_variants_before_averaging_days(inputs):
    tables = inputs(
        [
            count("2025-09-02", trip_id="a", boardings=4),
            count(
                "2025-09-02",
                trip_id="b",
                boardings=6,
                stop_id=None,
                stop_name="MAIN  ST",
            ),
            count("2025-09-03", boardings=20),
            count("2025-10-02", boardings=3, stop_id="2"),
        ]
    )
    stop1_key = ("id:1", "weekday")
    stop2_key = ("id:2", "weekday")
    assert collect_avg_boardings(tables) == {stop1_key: 15, stop2_key: 3}
    assert collect_avg_boardings(tables, missing_days_are_zero=True) == {
        stop1_key: 10,
        stop2_key: 1,
    }
    assert collect_avg_boardings(tables, daily_period="month") == {stop2_key: 3}


def test_divides_totals_by_days_covered(inputs):
    year = "2023-07-01", "2024-06-30"
    rows = [
        count(*year, boardings=3660),
        count(*year, boardings=5, day_label="Holiday"),
    ]
    tables = inputs(
        [*rows, count("2022-07-01", "2023-06-30", stop_id="2", boardings=1)], "total"
    )
    assert collect_avg_boardings(tables) == {
        ("id:1", "all"): 10,
        ("id:1", "holiday"): None,
    }
    partial_datasets_df = with_settings(
        tables[1], counted_through={"bus": date(2023, 7, 10)}
    )
    averages = collect_avg_boardings(
        [tables[0], partial_datasets_df, tables[2]], holidays=[date(2023, 7, 4)]
    )
    assert averages == {("id:1", "all"): 366, ("id:1", "holiday"): 5}


def test_sums_time_bands_and_weights_weekend_days(inputs):
    may = "2025-05-01", "2025-05-31"
    band_rows = [
        count(*may, day_label="Weekday", boardings=value) for value in (10.5, 20, 4.5)
    ]
    weekend_rows = [
        count(*may, day_label="Saturday", boardings=18),
        count(*may, day_label="Sunday", boardings=9),
    ]
    averages = collect_avg_boardings(
        inputs(band_rows + weekend_rows, "avg_time_of_day")
    )
    assert averages == {("id:1", "weekday"): 35, ("id:1", "weekend"): 14}


@pytest.mark.parametrize(("how", "expected"), [("parts", 40), ("copies", 30)])
def test_merges_aliases_according_to_alias_rule(inputs, how, expected):
    base_row = count("2025-09-02", stop_name="Main St", boardings=30)
    alias_row = count("2025-09-02", stop_name="Main St [1]", boardings=10, stop_id=None)
    counts_df, datasets_df, gtfs_stops_df = inputs([base_row, alias_row])
    assert collect_avg_boardings(
        [counts_df, with_settings(datasets_df, {"bus": how}), gtfs_stops_df]
    ) == {("id:1", "weekday"): expected}


def test_settings_apply_per_dataset(spark):
    september = "2025-09-01", "2025-09-30"
    manifest = [
        make_dataset("plain", "total"),
        make_dataset("early", "total", counted_through=date(2025, 9, 10)),
        make_dataset("unbegun", "total", counted_through=date(2025, 8, 31)),
        make_dataset("copied", "total", alias_rule="copies"),
    ]
    rows = [
        count(
            *september,
            dataset_name=entry["dataset_name"],
            stop_name=name,
            boardings=total,
        )
        for entry in manifest
        for name, total in (("Main St", 240), ("Main St [1]", 60))
    ]
    release_df = build_stop_ridership(
        table(spark, schemas.STOP_COUNTS, rows),
        table(spark, schemas.MANIFEST, manifest),
        table(spark, schemas.GTFS_STOPS, FEED),
    )
    actual = {row.dataset_name: row.avg_daily_boardings for row in release_df.collect()}
    assert actual == {"plain": 10, "early": 30, "unbegun": None, "copied": 8}


def test_enriches_every_record_with_stop_attributes(spark, inputs, tmp_path):
    day = "2025-09-02"
    rows = [
        count(day, trip_id="named", stop_id=None, stop_name="main st"),
        count(day, trip_id="ambiguous", stop_id=None, stop_name="Twin"),
        count(day, trip_id="own pair", stop_id="2", stop_lat=0.0, stop_lon=0.0),
        count(day, trip_id="conflict", stop_id="3", stop_lat=34.0, stop_lon=-118.0),
        count(day, trip_id="conflict", stop_id="3", stop_lat=34.0, stop_lon=-119.0),
        count(day, trip_id="unmatched", stop_id="03", stop_lat=34.0, stop_lon=-118.0),
        count(day, trip_id="unmatched", stop_id="03", stop_lat=35.0, stop_lon=-118.0),
    ]
    enrich_stage(*inputs(rows), str(tmp_path))
    columns = (
        "trip_id stop_id stop_name stop_lat name_from_gtfs coords_from_gtfs".split()
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/counts").select(columns).collect(),
        [
            ("named", "1", "main st", 34.1, False, True),
            ("ambiguous", None, "Twin", None, False, False),
            ("own pair", "2", "Twin", 0.0, True, False),
            *[("conflict", "3", "TWIN", 34.3, True, True)] * 2,
            *[("unmatched", "03", None, None, False, False)] * 2,
        ],
    )


def test_counts_excluded_records_by_reason(spark):
    manifest = [make_dataset("bus", "total"), make_dataset("van", None)]
    rows = [
        count("2025-05-01", "2025-05-31"),
        count("2025-05-31", "2025-05-01"),
        *[count("2025-05-01", "2025-05-31", day_label="School Day")] * 2,
        count("2025-05-01", dataset_name="van"),
        count("2025-05-01", dataset_name="new"),
    ]
    methods_df = with_averaging_method(table(spark, schemas.AGENCY_DATASETS, manifest))
    assert_same_rows(
        count_excluded_records(
            preaggregate_counts(table(spark, schemas.STOP_COUNTS, rows), methods_df),
            methods_df,
        ).collect(),
        [
            ("bus", "reversed_period", 1),
            ("bus", "unknown_label", 2),
            ("van", "unknown_measure", 1),
            ("new", "unlisted_dataset", 1),
        ],
    )
