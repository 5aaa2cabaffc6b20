"""Test walking coverage of the sample zones against an estimate from dense point sampling."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stopflow.functions.sql import is_in_region, to_albers_metres
from stopflow.operators.coverage import compute_area_coverage
from stopflow.operators.sql import RELEASE
from stopflow.registry import QUERIES
from tests import by_hand
from tests.builders import table
from tests.comparing import connect


def is_inside(points: np.ndarray, polygons: list) -> np.ndarray:
    """Return a mask of the points (complex numbers) inside any polygon, using winding numbers."""

    def is_inside_ring(ring: np.ndarray) -> np.ndarray:
        offsets = ring - points[:, None]
        return abs(np.angle(np.roll(offsets, -1, 1) * offsets.conj()).sum(1)) > np.pi

    polygon_masks = [
        is_inside_ring(shell) > sum(map(is_inside_ring, holes))
        for shell, *holes in polygons
    ]
    return np.any([np.zeros(len(points), bool), *polygon_masks], axis=0)


def distance_to_ring(points: np.ndarray, ring: np.ndarray) -> np.ndarray:
    edges = np.roll(ring, -1) - ring
    offsets = points[:, None] - ring
    edge_fractions = (
        (offsets * edges.conj()).real / np.maximum(abs(edges) ** 2, 1e-12)
    ).clip(0, 1)
    return abs(offsets - edge_fractions * edges).min(1)


def test_stop_counts_are_exact_and_coverage_is_within_tolerance(spark, sample_root):
    sample_dir = str(sample_root / "sf0.01")
    connection = connect(sample_dir)
    zones = defaultdict(list)

    def project_points(relation) -> np.ndarray:
        return np.array(
            [
                complex(*xy)
                for xy in relation.select(f"unnest({to_albers_metres()})").fetchall()
            ]
        )

    def project_ring(positions: list) -> np.ndarray:
        vertices = pa.table(
            list(np.array(positions, float).T[:2]), ["stop_lon", "stop_lat"]
        )
        return project_points(connection.from_arrow(vertices))

    for properties, polygons in by_hand.read_zones(sample_dir):
        zones[properties["feature_id"]] += [
            [*map(project_ring, rings)] for rings in polygons if rings
        ]
    stop_coordinates = connection.sql(
        f"SELECT DISTINCT stop_lon, stop_lat FROM {RELEASE} WHERE {is_in_region()}"
    )
    stops = project_points(stop_coordinates)
    sample_indices = np.arange(20_000)

    actual = QUERIES["zone_walk_coverage"](spark, sample_dir).collect()
    assert sorted(row.feature_id for row in actual) == sorted(zones)
    for row in actual:
        polygons = zones[row.feature_id]
        rings, is_nearby = [
            ring for polygon in polygons for ring in polygon
        ], is_inside(stops, polygons)
        for ring in rings:
            is_nearby |= distance_to_ring(stops, ring) <= 400
        assert row.n_stops == is_nearby.sum()
        expected_share = 0
        if is_nearby.any():
            x, y = (
                get_component(np.concatenate(rings))
                for get_component in (np.real, np.imag)
            )
            samples = x.min() + np.ptp(x) * sample_indices / len(sample_indices)
            samples = samples + 1j * (
                y.min() + np.ptp(y) * (sample_indices * 0.6180339887 % 1)
            )
            zone_samples = samples[is_inside(samples, polygons)]
            expected_share = np.mean(
                abs(zone_samples[:, None] - stops[is_nearby]).min(1) <= 400
            )
        assert row.covered_share == pytest.approx(expected_share, abs=0.005)


def test_coverage_counts_overlaps_once_without_window_operator(spark, capsys):
    def make_square(left: float, bottom: float, side: float) -> list[dict]:
        corners = [(0, 0), (side, 0), (side, side), (0, side)]
        return [{"x": left + x, "y": bottom + y} for x, y in corners]

    point_ddl = "struct<x: double, y: double>"
    polygons = [
        [make_square(0, 0, 2000), make_square(950, 950, 100)],
        [make_square(1900, 0, 200)],
    ]
    areas_df = table(
        spark,
        f"zone long, polygon array<array<{point_ddl}>>",
        [(1, p) for p in polygons],
    )
    stops = [(1, {"x": offset, "y": offset}) for offset in [0] + [1000] * 300]
    stops_df = table(spark, f"zone long, position {point_ddl}", stops)
    coverage_df = compute_area_coverage(areas_df, stops_df, "zone", 400.0)
    coverage_df.explain()
    assert "Window" not in capsys.readouterr().out
    covered_area = 1.25 * np.pi * 400**2 - 100**2
    total_area = 2000**2 - 100**2 + 100 * 200
    assert coverage_df.collect() == [
        (1, pytest.approx(covered_area / total_area, abs=1e-4))
    ]
