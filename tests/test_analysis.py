"""Test analyses that have no reference SQL against brute-force results or their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from stopflow.analysis import queries
from stopflow.functions.sql import DAILY_ROWS, STOP_DAYS, is_in_region, to_albers_metres
from stopflow.operators.sql import RELEASE
from tests import by_hand
from tests.comparing import assert_same_rows, connect

WEEKDAY_STOPS_SQL = f"""
SELECT stop_lon, stop_lat, {to_albers_metres()}, organization_name, coalesce(avg_daily_boardings, 0)
FROM {RELEASE} WHERE day_type = 'weekday' AND {is_in_region()}
"""


@pytest.fixture
def sql(data_dir):
    return lambda statement: connect(data_dir).execute(statement).fetchall()


def is_within_rank_error(
    sorted_values: list[float], value: float, quantile: float, relative_error: float
) -> bool:
    ranks = range(
        bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value) + 1
    )
    return any(
        abs(rank - quantile * len(sorted_values))
        <= relative_error * len(sorted_values) + 1
        for rank in ranks
    )


def test_boarding_quantiles_are_within_rank_error(spark, data_dir, sql):
    groups = sql(
        f"SELECT (dataset_name, day_type), list(boardings) FROM {STOP_DAYS} GROUP BY 1"
    )
    rows_by_key = {
        row[:2]: row
        for row in queries.approx_boarding_quantiles(spark, data_dir).collect()
    }
    assert len(rows_by_key) == len(groups)
    for key, boardings in groups:
        row, sorted_boardings = rows_by_key[key], sorted(boardings)
        assert (row.n_stop_days, row.min_boardings) == (
            len(sorted_boardings),
            sorted_boardings[0],
        )
        assert row.min_boardings <= row.p50 <= row.p90 <= row.p99 <= row.max_boardings
        assert row.max_boardings == sorted_boardings[-1]
        for value, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert is_within_rank_error(sorted_boardings, value, quantile, 0.002)


def test_map_class_breaks_match_quintiles(spark, data_dir, sql):
    rows = queries.ridership_map_classes(spark, data_dir).collect()
    stops_sql = f"SELECT dataset_id, stop_key, day_type, avg_daily_ridership AS riders FROM {RELEASE}"
    assert_same_rows(
        [row[:4] for row in rows], sql(f"{stops_sql} WHERE riders IS NOT NULL")
    )
    for day_type in {row.day_type for row in rows}:
        classified = sorted(row[3:] for row in rows if row.day_type == day_type)
        assert all(
            a[1] == b[1] or (a[0] < b[0] and a[1] < b[1])
            for a, b in pairwise(classified)
        )
        for quintile in range(1, 5):
            upper_bound = max(
                value for value, map_class in classified if map_class <= quintile
            )
            assert is_within_rank_error(
                [value for value, _ in classified], upper_bound, quintile / 5, 0.01
            )


def test_route_flows_match_dense_iterative_proportional_fitting(spark, data_dir, sql):
    routes = sql(f"""
        SELECT dataset_name, route_id, direction, list([stop_sequence, ons, offs])
        FROM (SELECT dataset_name, route_id, direction, stop_sequence,
                  sum(greatest(boardings, 0)) AS ons, sum(greatest(alightings, 0)) AS offs
              FROM {DAILY_ROWS} GROUP BY ALL)
        WHERE route_id IS NOT NULL AND direction IS NOT NULL AND stop_sequence IS NOT NULL
        GROUP BY ALL""")
    expected = []
    for *route_key, stop_counts in routes:
        sequence, ons, offs = np.array(sorted(stop_counts)).T
        feasible_mask = np.triu(np.outer(ons > 0, offs > 0), 1)
        flows = feasible_mask.astype(float)
        for _ in range(20):
            flows *= (ons / np.where(feasible_mask.any(1), flows.sum(1), 1))[:, None]
            flows *= offs / np.where(feasible_mask.any(0), flows.sum(0), 1)
        for i, j in np.argwhere(feasible_mask):
            expected.append(
                (*route_key, int(sequence[i]), int(sequence[j]), float(flows[i, j]))
            )
    assert_same_rows(queries.route_od_fitting(spark, data_dir).collect(), expected)


def test_ride_counts_match_breadth_first_search(spark, data_dir):
    feeds = defaultdict(lambda: defaultdict(set))
    origin_candidates = defaultdict(list)
    for row in by_hand.read_rows(data_dir, "scheduled_stops"):
        feed, n_trips = row["gtfs_dataset_name"], row["n_trips"]
        feeds[feed][row["stop_id"]] |= set(row["route_ids"] or []) - {None}
        origin_candidates[feed].append(
            (math.inf if n_trips is None else -n_trips, row["stop_id"])
        )
    expected = []
    for feed, routes_by_stop in feeds.items():
        origin = min(origin_candidates[feed])[1]
        ride_counts, queue = {origin: 0}, [origin]
        for stop in queue:
            for candidate in routes_by_stop.keys() - ride_counts.keys():
                if routes_by_stop[stop] & routes_by_stop[candidate]:
                    ride_counts[candidate] = ride_counts[stop] + 1
                    queue.append(candidate)
        expected += [
            (feed, stop, origin, ride_counts.get(stop)) for stop in routes_by_stop
        ]
    assert_same_rows(
        queries.rides_from_busiest_stop(spark, data_dir).collect(), expected
    )


def test_zone_ridership_matches_brute_force_point_in_polygon(spark, data_dir, sql):
    stops = sql(WEEKDAY_STOPS_SQL)
    points = np.array([complex(*stop[:2]) for stop in stops])[:, None]
    boardings = np.array([stop[4] for stop in stops])

    def is_inside_ring(ring):
        offsets = np.array([complex(*vertex) for vertex in ring]) - points
        return abs(np.angle(offsets[:, 1:] / offsets[:, :-1]).sum(axis=1)) > math.pi

    zone_masks = defaultdict(lambda: np.zeros(len(stops), bool))
    populations = defaultdict(list)
    for properties, polygons in by_hand.read_zones(data_dir):
        populations[properties["feature_id"]].append(properties.get("population"))
        for shell, *holes in polygons:
            in_hole = np.any([is_inside_ring(hole) for hole in holes], axis=0)
            zone_masks[properties["feature_id"]] |= is_inside_ring(shell) & ~in_hole
    expected = []
    for zone, zone_populations in populations.items():
        population = max(set(zone_populations) - {None}, default=None)
        total_boardings = float(boardings[zone_masks[zone]].sum())
        per_resident = total_boardings / population if population else None
        expected.append(
            (
                zone,
                population,
                int(zone_masks[zone].sum()),
                total_boardings,
                per_resident,
            )
        )
    assert_same_rows(queries.ridership_by_zone(spark, data_dir).collect(), expected)


def test_site_catchments_match_brute_force(spark, data_dir, sql):
    stops, expected = sql(WEEKDAY_STOPS_SQL), []
    sites = [site for site in by_hand.read_sites(data_dir) if None not in site[3:]]
    values_sql = ", ".join(
        f"({n}, {x}::DOUBLE, {y}::DOUBLE)" for n, (*_, x, y) in enumerate(sites)
    )
    projected_sql = (
        f"SELECT n, {to_albers_metres('x', 'y')} FROM (VALUES {values_sql}) t(n, x, y)"
    )
    for n, site_position in sql(f"{projected_sql} WHERE {is_in_region('x', 'y')}"):
        stop_distances = [
            (math.dist(site_position.values(), stop[2].values()), *stop[3:])
            for stop in stops
        ]
        nearby = [stop for stop in stop_distances if stop[0] <= 400]
        totals = (
            len(nearby),
            len({stop[1] for stop in nearby}),
            math.fsum(stop[2] for stop in nearby),
        )
        expected.append((*sites[n][:3], *totals, min(nearby)[0] if nearby else None))
    assert_same_rows(
        queries.site_catchment_ridership(spark, data_dir).collect(), expected
    )
