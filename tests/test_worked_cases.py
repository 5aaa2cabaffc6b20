"""Tests for the analysis queries on small synthetic tables, with hand-computed expected values.

September 1, 2025 is a Monday and the only holiday in the test data.
"""

import hashlib
import json
import math
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from stopflow.registry import QUERIES
from stopflow.sources.tables import TABLE_SCHEMAS
from tests.builders import make_arrow_table, count, make_dataset, make_gtfs_stop
from tests.comparing import assert_same_rows

# Metres per degree of longitude and latitude at 34 N, where the projection has no scale
# distortion.
METRES_PER_DEGREE = 92_384.8, 110_922.4


def september_date(day: int) -> date:
    return date(2025, 8, 31) + timedelta(day)


def make_daily_count(day: int, boardings=None, stop_id="1", **fields) -> dict:
    return count(
        str(september_date(day)), boardings=boardings, stop_id=stop_id, **fields
    )


def lon_lat(east_m: float, north_m: float) -> list[float]:
    return [-120 + east_m / METRES_PER_DEGREE[0], 34 + north_m / METRES_PER_DEGREE[1]]


def at(east_m: float, north_m: float = 0) -> dict:
    return dict(zip(["stop_lon", "stop_lat"], lon_lat(east_m, north_m)))


def make_wkt_points(*offsets: tuple) -> list[str]:
    return ["POINT({:.9f} {:.9f})".format(*lon_lat(*offset)) for offset in offsets]


def make_tap(tap_id: int, stop_id: str, day=2, hour=8, card_id=1, **fields) -> dict:
    tapped_at = datetime(2025, 9, day, hour)
    return (
        dict(
            tap_id=tap_id,
            dataset_name="bus",
            tapped_at=tapped_at,
            card_id=card_id,
            stop_id=stop_id,
        )
        | fields
    )


def make_scheduled_stop(day: int, n_trips: int | None) -> dict:
    return dict(
        gtfs_dataset_name="feed",
        stop_id="1",
        service_date=september_date(day),
        n_trips=n_trips,
    )


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on the given rows and assert that selected columns match to two decimals."""

    def round_values(rows) -> list:
        return [
            [round(v, 2) + 0.0 if type(v) in (int, float) else v for v in row]
            for row in rows
        ]

    def check_query(
        query_name: str, columns: str, expected: list, counts=(), where="true", **tables
    ):
        default_tables = dict(
            stop_counts=counts,
            agency_datasets=[make_dataset()],
            holidays=[dict(holiday_date=september_date(1))] * 2,
        )
        for table_name, schema in TABLE_SCHEMAS.items():
            rows = list((default_tables | tables).get(table_name, []))
            pq.write_table(
                make_arrow_table(schema, rows), tmp_path / f"{table_name}.parquet"
            )
        result_df = (
            QUERIES[query_name](spark, str(tmp_path))
            .filter(where)
            .selectExpr(*columns.split())
        )
        assert_same_rows(round_values(result_df.collect()), round_values(expected))

    return check_query


def test_row_can_violate_multiple_quality_rules(check):
    rows = [
        make_daily_count(2, -1, stop_lat=34.0),
        make_daily_count(2, 5, stop_lat=0.0, stop_lon=0.0),
        make_daily_count(3, 1, day_label=" SUNDAY "),
    ]
    rows.append(
        count(
            "2025-09-09", "2025-09-01", stop_id=None, stop_name=" ", day_label="school"
        )
    )
    violated_rules = (
        "reversed_period no_stop no_measure negative_count half_pair "
        "outside_region unknown_label repeated_identity"
    )
    expected = [
        ("unlisted_dataset", 0, 0),
        *((rule, 1, 0.25) for rule in violated_rules.split()),
    ]
    check(
        "count_quality_report", "rule_name n_violations violation_share", expected, rows
    )


def test_collection_gaps_span_months_and_treat_null_counts_as_reported(check):
    rows = [
        make_daily_count(28),
        make_daily_count(28),
        make_daily_count(33, 1),
        make_daily_count(35, 1),
        make_daily_count(30, 1, "2"),
    ]
    expected = [
        (september_date(29), september_date(32), 4, 1),
        (september_date(34), september_date(34), 1, 0),
    ]
    check("collection_gaps", "gap_start gap_end n_days n_dataset_days", expected, rows)


def test_period_overlap_requires_shared_date_and_stop(check):
    periods = [
        (1, 40, "1"),
        (1, 40, "1"),
        (1, 40, "2"),
        (25, 35, "1"),
        (25, 35, "2"),
        (41, 50, "1"),
        (5, 5, "3"),
        (40, 40, "2"),
    ]
    rows = [
        count(str(september_date(start)), str(september_date(end)), stop_id=stop_id)
        for start, end, stop_id in periods
    ]
    expected = [
        (september_date(1), september_date(25), 11, 2),
        (september_date(1), september_date(40), 1, 1),
    ]
    check("period_overlaps", "a_start b_start n_shared_days n_stops", expected, rows)


def test_flags_outliers_with_absolute_score_above_six(check):
    rows = [
        make_daily_count(8 + 7 * week, value)
        for week, value in enumerate([20, 20, 20, 20, 26, 13])
    ]
    check(
        "daily_outliers",
        "boardings median_boardings mad score",
        [(13, 20, 0, -7)],
        [make_daily_count(1, 999), *rows],
    )


def test_matches_stops_by_exact_id_or_unique_name(check):
    feed = [
        make_gtfs_stop("1", "Main St"),
        make_gtfs_stop("2", "Twin"),
        make_gtfs_stop("3", "TWIN"),
    ]
    rows = [make_daily_count(2, 6), make_daily_count(2, 1, "01", stop_name="Main St")]
    rows += [
        make_daily_count(2, 1, None, stop_name=name)
        for name in (" main  st", "twin", "other", None)
    ]
    expected_reasons = [
        ("id:01", "unknown_id"),
        ("name:twin", "ambiguous_name"),
        ("name:other", "unknown_name"),
        ("unknown", "no_identity"),
    ]
    check("unmatched_stops", "stop_key reason", expected_reasons, rows, gtfs_stops=feed)
    columns = "n_stops n_by_id n_by_name record_share boardings_share"
    check("match_coverage", columns, [(6, 1, 1, 1 / 3, 7 / 11)], rows, gtfs_stops=feed)


def test_coord_conflicts_count_all_pairs_and_measure_spread_of_valid_ones(check):
    rows = [
        make_daily_count(2, **at(0)),
        make_daily_count(2, **at(0)),
        make_daily_count(2, **at(30, 40)),
        make_daily_count(2, stop_lat=0.0, stop_lon=0.0),
        make_daily_count(2, stop_lat=34.0),
    ]
    check(
        "stop_coord_conflicts",
        "n_pairs spread_m stop_lon",
        [(3, 50, -118)],
        rows,
        gtfs_stops=[make_gtfs_stop("1", None)],
    )


def test_nearest_stop_uses_most_frequent_position_and_breaks_ties_by_min_id(check):
    feed = [
        make_gtfs_stop(stop_id, None, **at(east_m))
        for stop_id, east_m in (("9", 20), ("10", 20), ("1", 99), ("2", 101))
    ]
    rows = [
        make_daily_count(2, **at(0)),
        make_daily_count(3, **at(0)),
        make_daily_count(4, **at(99)),
    ]
    check(
        "nearest_feed_stop",
        "nearest_stop_id distance_m n_candidates same_id",
        [("10", 20, 3, False)],
        rows,
        gtfs_stops=feed,
    )


def test_fuzzy_match_counts_transposition_as_two_edits_and_rejects_four(check):
    feed = [
        make_gtfs_stop("2", "Main St"),
        make_gtfs_stop("10", "MAIN ST"),
        make_gtfs_stop("3", "Café"),
    ]
    rows = [
        make_daily_count(2, 1, None, stop_name=name)
        for name in ("Mian St", "cafe", "main st", "main street")
    ]
    expected = [
        ("mian st", "10", 2, 2),
        ("cafe", "3", 1, 1),
        ("main street", None, None, 0),
    ]
    check(
        "fuzzy_name_match",
        "folded_name stop_id n_edits n_best",
        expected,
        rows,
        gtfs_stops=feed,
    )


def test_as_of_join_uses_effective_snapshot_or_falls_back_to_earliest(check):
    feed = [
        make_gtfs_stop("1", "Old", gtfs_snapshot_date=september_date(10)),
        make_gtfs_stop("2", "New", gtfs_snapshot_date=september_date(20)),
    ]
    expected = [
        (september_date(10), True, "Old", 3),
        (september_date(20), False, None, 4),
    ]
    check(
        "enrich_as_of",
        "gtfs_snapshot_date in_feed stop_name boardings",
        expected,
        [make_daily_count(2, 1), make_daily_count(19, 2), make_daily_count(20, 4)],
        gtfs_stops=feed,
    )


def test_rollup_sums_boardings_and_counts_distinct_stops_and_dates(check):
    rows = [
        make_daily_count(2, 1),
        make_daily_count(2, 1),
        make_daily_count(31, 4),
        make_daily_count(2, 8, dataset_name="van"),
        make_daily_count(3),
        make_daily_count(2, 99, dataset_name="unlisted"),
    ]
    manifest = [make_dataset(), make_dataset("van", organization_name="bus board")]
    expected = [
        ("month", 2, 1, 1),
        ("month", 4, 1, 1),
        ("month", 8, 1, 1),
        ("service", 6, 1, 2),
        ("service", 8, 1, 1),
    ]
    expected += [("organization", 14, 2, 2), ("total", 14, 2, 2)]
    check(
        "monthly_boardings_rollup",
        "rollup_level boardings n_stops n_dates",
        expected,
        rows,
        agency_datasets=manifest,
    )


def test_year_over_year_compares_same_month_and_day_type(check):
    rows = [
        make_daily_count(2, 10),
        make_daily_count(3, 20),
        make_daily_count(6, 5),
        count("2024-09-03", boardings=12),
        count("2024-08-31", boardings=1),
    ]
    expected = [("weekday", 15, 12, 1.25), ("weekend", 5, None, None)]
    check(
        "year_over_year",
        "day_type avg_boardings prior_avg_boardings growth_ratio",
        expected,
        rows,
        "year(month_first_day) = 2025",
    )


def test_rolling_windows_use_calendar_days(check):
    expected = [(2, 2, 1, 2, 1), (4, 3, 2, 3, 2), (6, 5, 2, 4, 3), (8, 8, 1, 6, 3)]
    check(
        "rolling_stop_boardings",
        "boardings avg_7d n_7d avg_28d n_28d",
        expected,
        [
            make_daily_count(1, 2),
            make_daily_count(7, 4),
            make_daily_count(8, 6),
            make_daily_count(29, 8),
        ],
    )


def test_imputes_missing_days_from_same_weekday_excluding_holidays(check):
    expected = [(september_date(8), 15), (september_date(22), 15)]
    check(
        "fill_missing_days",
        "service_date boardings",
        expected,
        [make_daily_count(1, 99), make_daily_count(15, 10), make_daily_count(29, 20)],
        "status = 'estimated'",
    )


def test_peak_day_breaks_ties_by_earliest_date(check):
    rows = [
        make_daily_count(3, 4),
        make_daily_count(3, 2, "2"),
        make_daily_count(6, 6),
        make_daily_count(4, 2),
    ]
    check(
        "peak_day_per_quarter",
        "peak_date day_type usual_boardings peak_ratio",
        [(september_date(3), "weekday", 4, 1.5)],
        rows,
    )


def test_averaging_sensitivity_divides_by_stop_dataset_and_calendar_days(check):
    rows = [
        make_daily_count(2, 30),
        make_daily_count(1, 1, "2"),
        make_daily_count(4, 1, "2"),
        make_daily_count(8, 1, "2"),
    ]
    check(
        "averaging_sensitivity",
        "avg_own_days avg_dataset_days avg_calendar_days",
        [(30, 10, 6)],
        rows,
        "stop_key = 'id:1'",
    )


def test_time_of_day_profile_sums_bands_and_picks_first_peak_on_tie(check):
    rows = [
        make_daily_count(2, boardings, time_period=band)
        for band, boardings in (
            ("PM", 4),
            ("am", 1),
            (" AM", 3),
            ("night", 2),
            (None, 9),
        )
    ]
    check(
        "time_of_day_profile",
        "time_period band_share is_peak",
        [("am", 0.4, True), ("pm", 0.4, False), ("night", 0.2, False)],
        rows,
    )


def test_route_ridership_averages_over_days_reported_for_route(check):
    rows = [
        make_daily_count(day, 4, stop_id, route_id="7", route_name=name)
        for day, stop_id, name in ((2, "1", "b"), (2, "2", "a"), (31, "1", None))
    ]
    check(
        "route_ridership",
        "route_name n_days n_stops avg_daily_boardings",
        [("a", 2, 2, 6)],
        rows,
    )


def test_loads_and_segments_follow_stop_sequence(check):
    stop_visits = [
        (2, "a", 5, None, 0),
        (9, "b", 1, 1, 100),
        (10, "c", 0, 7, 300),
        (30, "d", 2, 0, 300),
    ]
    rows = [
        make_daily_count(
            2,
            boardings,
            stop_id,
            trip_id="t",
            stop_sequence=sequence,
            alightings=alightings,
            **at(east_m),
        )
        for sequence, stop_id, boardings, alightings, east_m in stop_visits
    ]
    rows[-1]["route_id"] = "7"
    check(
        "trip_peak_load",
        "n_calls peak_load peak_stop_key min_load final_load",
        [(4, 5, "id:a", -2, 0)],
        rows,
    )
    expected_segments = [
        ("7", "id:a", 5, 100, 500 / 1609.344),
        ("7", "id:b", 5, 200, 1000 / 1609.344),
        ("7", "id:c", 0, 0, 0),
    ]
    check(
        "segment_passenger_miles",
        "route_id from_stop_key passengers length_m passenger_miles",
        expected_segments,
        rows,
    )


def test_counter_balance_five_percent_tolerance_is_inclusive(check):
    rows = [
        make_daily_count(2, 100, trip_id="a", alightings=95),
        make_daily_count(2, 100, trip_id="b", alightings=107),
    ]
    check("counter_balance", "n_runs n_unbalanced error_rate", [(2, 1, 0.06)], rows)


def test_deduplicates_schedule_rows_keeping_max_trips(check):
    rows = [
        make_daily_count(2, 3, trip_id="a"),
        make_daily_count(2, 3, trip_id="a"),
        make_daily_count(2, 6, trip_id="b"),
    ]
    daily_trips = [(2, 6), (2, 4), (3, 0), (1, 50), (6, 50)]
    schedule = [make_scheduled_stop(*entry) for entry in daily_trips]
    check(
        "expand_uncounted_trips",
        "n_scheduled n_counted expanded_boardings",
        [(6, 2, 36)],
        rows,
        scheduled_stops=schedule,
    )
    check(
        "boardings_per_scheduled_trip",
        "n_service_days avg_trips boardings_per_trip",
        [(2, 3, 4)],
        rows,
        scheduled_stops=schedule,
    )


def test_samples_five_percent_of_runs_by_hash_rounding_up(check):
    trip_ids = sorted(
        map(str, range(21)),
        key=lambda trip_id: hashlib.sha1(
            f"bus|{trip_id}|2025-09-02".encode()
        ).hexdigest(),
    )
    rows = [
        make_daily_count(2, 1, trip_id=trip_id) for trip_id in reversed(trip_ids)
    ] * 2
    check(
        "ride_check_sample",
        "trip_id stratum_size weight boardings",
        [(trip_id, 21, 10.5, 2) for trip_id in trip_ids[:2]],
        rows,
    )


def test_rank_and_concentration_of_eleven_stops(check):
    rows = [
        make_daily_count(2, stop_id=str(stop_id), ridership=10 if stop_id == 7 else 1)
        for stop_id in range(11)
    ]
    expected = [(1, "id:7", 0.5), (4, "id:10", 0.05), (10, "id:8", 0.05)]
    check(
        "top_stops",
        "stop_rank stop_key ridership_share",
        expected,
        rows,
        "stop_rank IN (1, 4, 10, 11)",
    )
    check(
        "ridership_concentration",
        "n_stops median_ridership top_tenth_share gini",
        [(11, 1, 11 / 20, 90 / 220)],
        rows,
    )


def test_imputed_day_types_preserve_all_days_average(check):
    reported_averages = [
        ("1", "Weekday", 10),
        ("1", "Weekend", 5),
        ("1", "Holiday", 10),
        ("2", "All", 6),
    ]
    rows = [
        count(
            "2025-09-01",
            "2025-09-07",
            stop_id=stop_id,
            day_label=label,
            ridership=ridership,
        )
        for stop_id, label, ridership in reported_averages
    ]
    expected = [("weekday", "all", 7), ("weekend", "all", 3.5), ("holiday", "all", 7)]
    manifest = [make_dataset("bus", "avg_daily")]
    check(
        "complete_day_types",
        "day_type source_day_type ridership",
        expected,
        rows,
        "stop_key = 'id:2'",
        agency_datasets=manifest,
    )


def test_grid_cell_index_uses_floor(check):
    rows = [
        make_daily_count(2, 1, "a", **at(-1)),
        make_daily_count(2, 2, "b", **at(1)),
        make_daily_count(2, None, "c", **at(999)),
    ]
    check(
        "ridership_grid",
        "cell_x n_stops avg_daily_boardings",
        [(-1, 1, 1), (0, 2, 2)],
        rows,
    )


def test_shape_distance_uses_nearest_segment_and_picks_earliest_on_tie(check):
    shapes = [
        dict(
            shape_key=1,
            gtfs_dataset_name="feed",
            pt_array=make_wkt_points((0, 0), (0, 0), (0, 200), (0, 0)),
        )
    ]
    feed = [
        make_gtfs_stop(stop_id, None, **at(*offset))
        for stop_id, offset in dict(a=(29, 50), b=(31, 50), c=(3, 204)).items()
    ]
    check(
        "stops_along_shapes",
        "stop_id offset_m along_m",
        [("a", 29, 50), ("c", 5, 200)],
        route_shapes=shapes,
        gtfs_stops=feed,
    )
    paths = [
        dict(
            path_key=1,
            shape_key=1,
            pt_array=[*make_wkt_points((10, 100), (10, 100), (0, 301)), "POINT(0 0)"],
        )
    ]
    columns = "n_points n_off_route mean_deviation_m max_deviation_m"
    check(
        "path_deviation",
        columns,
        [(3, 1, 121 / 3, 101)],
        route_shapes=shapes,
        vehicle_paths=paths,
    )


def test_hubs_group_stops_transitively_across_feeds(check):
    stops = [("b", "1", 0), ("a", "9", 99), ("b", "2", 198), ("b", "3", 299)]
    feed = [
        make_gtfs_stop(stop_id, None, gtfs_dataset_name=name, **at(east_m))
        for name, stop_id, east_m in stops
    ]
    check(
        "stop_hubs",
        "stop_id hub_stop_id n_stops n_feeds",
        [*((stop_id, "9", 3, 2) for stop_id in "192"), ("3", "3", 1, 1)],
        gtfs_stops=feed,
    )


def test_lineage_resolves_renumbered_stop_to_final_id(check):
    stops = [
        ("a", 1, 0),
        ("far", 1, 200),
        ("b", 2, 40),
        ("other", 2, -45),
        ("c", 3, 80),
    ]
    feed = [
        make_gtfs_stop(
            stop_id, "Main St", gtfs_snapshot_date=september_date(day), **at(east_m)
        )
        for stop_id, day, east_m in stops
    ]
    expected = [
        ("a", "c", 2, True),
        ("b", "c", 1, True),
        ("c", "c", 0, True),
        ("far", "far", 0, False),
        ("other", "other", 0, False),
    ]
    check(
        "stop_lineage",
        "stop_id final_stop_id n_steps is_current",
        expected,
        gtfs_stops=feed,
    )


def test_walk_coverage_counts_overlaps_once_and_excludes_holes(check):
    def make_bbox_ring(west, south, east, north):
        return [
            lon_lat(*corner)
            for corner in (
                (west, south),
                (east, south),
                (east, north),
                (west, north),
                (west, south),
            )
        ]

    zones = [
        ("whole circle", [make_bbox_ring(-500, -500, 500, 500)]),
        (
            "holed",
            [
                make_bbox_ring(-500, -500, 500, 500),
                make_bbox_ring(-250, -250, 250, 250),
            ],
        ),
        ("quarter", [make_bbox_ring(0, 0, 400, 300)]),
        ("quarter", [make_bbox_ring(0, 100, 400, 400)[::-1]]),
        ("just too far", [make_bbox_ring(290, 290, 900, 900)]),
        ("vast", [make_bbox_ring(-9000, -9000, 9000, 9000)]),
    ]
    features = [
        dict(
            type="Feature",
            properties=dict(feature_id=name, layer="zone"),
            geometry=dict(type="Polygon", coordinates=rings),
        )
        for name, rings in zones
    ]
    layers = [
        dict(
            geo_file_id=1,
            file_name="zones.geojsonl",
            content="\n".join(map(json.dumps, features)),
        )
    ]
    buffer_area_km2 = math.pi * 0.4**2
    expected_shares = {
        "whole circle": buffer_area_km2,
        "holed": (buffer_area_km2 - 0.25) / 0.75,
        "quarter": math.pi / 4,
        "vast": buffer_area_km2 / 324,
    }
    expected = [
        ("just too far", 0, 0),
        *(
            (name, 2, round(share * 100) / 100)
            for name, share in expected_shares.items()
        ),
    ]
    check(
        "zone_walk_coverage",
        "feature_id n_stops covered_share",
        expected,
        [make_daily_count(2, 1, **at(0)), make_daily_count(2, 1, "2", **at(0.5))],
        geo_files=layers,
    )


def test_model_queries_return_expected_deterministic_columns(check):
    rows = [
        make_daily_count(day, 8 if september_date(day).weekday() == 0 else 2)
        for day in range(2, 30)
    ] + [make_daily_count(48, 2)]
    check(
        "stop_week_clusters",
        "stop_key profile[0] profile[6]",
        [("id:1", 0.4, 0.1)],
        [*rows, make_daily_count(1, 99), make_daily_count(2, 5, "2")],
    )
    expected = [
        (september_date(day), 20 / 7, 2 if day == 48 else None) for day in range(48, 62)
    ]
    check(
        "forecast_stop_boardings",
        "service_date baseline actual",
        expected,
        [*rows, make_daily_count(2, 5, "2")],
    )
    feed = [make_gtfs_stop(stop_id, None) for stop_id in "123"]
    expected = [("1", "test", 4), ("2", "train", 5), ("3", "uncounted", None)]
    check(
        "estimate_uncounted_stops",
        "stop_id split actual",
        expected,
        [
            make_daily_count(2, 4),
            make_daily_count(2, 5, "2"),
            make_daily_count(2, -1, "3"),
        ],
        gtfs_stops=feed,
    )
