"""Test the optimized joins and graph algorithms against brute-force reference implementations."""

import math
import random
from itertools import accumulate, pairwise, product

import pytest
from pyspark.sql import functions as F

from stopflow import scaling
from stopflow.operators.edit_distance import join_by_edit_distance
from stopflow.operators.graph import connected_components, resolve_chains
from stopflow.operators.hops import compute_min_hops
from stopflow.operators.lines import distances_to_line
from stopflow.operators.proximity import cluster_by_distance, join_within_distance
from tests.builders import table
from tests.comparing import assert_same_rows

POSITION_DDL = "position struct<x:double,y:double>"


def reference_edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_nodes_by_label(rows) -> set[frozenset]:
    return {
        frozenset(node for node, node_label in rows if node_label == label)
        for _, label in rows
    }


def make_random_points(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    points = [(rng.uniform(-900, 900), rng.uniform(-900, 900)) for _ in range(n)]
    boundary_points = [(5000.0, 0.0), (5060.0, 80.0), (5160.001, 80.0)]
    return list(enumerate([*points, *[points[0]] * 30, *boundary_points]))


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "abé𝒳𝒴 "
    known_names = {
        "".join(rng.choices(alphabet, k=rng.randint(1, 26))) for _ in range(120)
    }

    def apply_random_edits(name: str) -> str:
        for _ in range(rng.randint(0, max_edits + 1)):
            index = rng.randint(0, len(name))
            inserted = rng.choice(["", *alphabet[:2]])
            name = name[:index] + inserted + name[index + rng.randint(0, 1) :]
        return name

    written_names = {apply_random_edits(name) for name in sorted(known_names) * 4}
    pairs_df = join_by_edit_distance(
        table(spark, "written_name string", zip(written_names)),
        table(spark, "known_name string", zip(known_names)),
        [],
        max_edits,
    )
    distances = [
        (a, b, reference_edit_distance(a, b))
        for a, b in product(written_names, known_names)
        if abs(len(a) - len(b)) < 4
    ]
    assert_same_rows(
        pairs_df.collect(), [pair for pair in distances if pair[2] <= max_edits]
    )


def test_distance_join_matches_brute_force(spark):
    probe_points = make_random_points(200, 1)
    target_points = make_random_points(200, 2)
    probes_df = table(spark, f"a int, {POSITION_DDL}", probe_points)
    targets_df = table(spark, f"b int, {POSITION_DDL}", target_points)
    distances = [
        (a, b, math.dist(p, q))
        for (a, p), (b, q) in product(probe_points, target_points)
    ]
    assert_same_rows(
        join_within_distance(probes_df, targets_df, 100.0)
        .select("a", "b", "distance_m")
        .collect(),
        [pair for pair in distances if pair[2] <= 100],
    )


def test_clusters_are_connected_components_of_nearby_points(spark):
    points = make_random_points(400, 3)
    edges = [
        (a, b) for (a, p), (b, q) in product(points, points) if math.dist(p, q) <= 100
    ]
    clustered_df = cluster_by_distance(
        table(spark, f"n int, {POSITION_DDL}", points), 100.0
    )
    actual = clustered_df.select("n", "cluster").collect()
    assert group_nodes_by_label(actual) == reference_connected_components(
        dict(points), edges
    )


def test_distances_to_long_line_match_brute_force(spark):
    rng = random.Random(4)
    line = list(
        accumulate(complex(rng.gauss(0, 30), rng.gauss(0, 30)) for _ in range(700))
    )
    line[5:8] = [line[5], line[5], 9000j]

    def distance_to_segment(p: complex, a: complex, b: complex) -> float:
        rotated = (p - a) * (b - a).conjugate()
        projects_onto_segment = 0 < rotated.real < abs(b - a) ** 2
        return (
            abs(rotated.imag) / abs(b - a)
            if projects_onto_segment
            else min(abs(p - a), abs(p - b))
        )

    paths = [[point + 7] for point in line[::25]] + [[4000j], line[:150], []]
    rows = [
        [[(p.real, p.imag) for p in points] for points in (path, line)]
        for path in paths
    ]
    points_ddl = "array<struct<x:double,y:double>>"
    paths_df = table(spark, f"path {points_ddl}, line {points_ddl}", rows)
    assert_same_rows(
        paths_df.select(distances_to_line("path", "line")).collect(),
        [
            (
                [
                    min(distance_to_segment(p, a, b) for a, b in pairwise(line))
                    for p in path
                ],
            )
            for path in paths
        ],
    )


def test_connected_components_handles_long_path_star_and_self_loops(spark):
    path = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1000, 1200)]
    edges = [*path, *star, (-1, -2), (-1, -2)]
    actual = connected_components(table(spark, "a long, b long", edges)).collect()
    assert group_nodes_by_label(actual) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert connected_components(table(spark, "a long, b long", [(1, 1)])).isEmpty()


def test_chains_resolve_to_terminal_node_per_feed(spark):
    edges = [("a", n, n + 1) for n in range(9)] + [("a", 20, 8), ("b", 9, 10)]
    resolved_df = resolve_chains(
        table(spark, "feed string, source int, target int", edges), ["feed"]
    )
    expected = [("a", n, 9, 9 - n) for n in range(9)] + [
        ("a", 20, 9, 2),
        ("b", 9, 10, 1),
    ]
    assert_same_rows(resolved_df.collect(), expected)


@pytest.mark.parametrize("members_per_task", [1, 30, 1000])
def test_min_hops_are_independent_of_partitioning(spark, members_per_task):
    hub = [("hub", n, 0) for n in range(100)] + [
        ("hub", 99, 1),
        ("hub", 100, 1),
        ("hub", 300, 2),
    ]
    ring = [("ring", (n + step) % 7, n) for n in range(7) for step in (0, 1)]
    memberships_df = table(
        spark, "network string, node int, group int", [*hub, *ring, ("lost", 0, 0)]
    )
    origins_df = table(
        spark, "network string, node int", [("hub", 0), ("ring", 0), ("lone", 5)]
    )
    expected = [
        ("lone", 5, 0),
        ("hub", 100, 2),
        *(("hub", n, min(n, 1)) for n in range(100)),
    ]
    expected += [("ring", n, min(n, 7 - n)) for n in range(7)]
    assert_same_rows(
        compute_min_hops(memberships_df, origins_df, members_per_task).collect(),
        expected,
    )


def test_salted_left_join_matches_unsalted_join(spark, monkeypatch):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 0)
    skewed_df = spark.range(3000).withColumn(
        "key", F.least(F.col("id") % 30, F.lit(10))
    )
    lookup_df = (
        skewed_df.filter("key > 0")
        .groupBy("key")
        .count()
        .withColumn("value", -F.col("key"))
    )
    salted_df = scaling.salted_left_join(
        skewed_df, lookup_df, ["key"], "count", rows_per_task=150
    )
    assert_same_rows(
        salted_df.collect(),
        skewed_df.join(lookup_df.drop("count"), "key", "left").collect(),
    )


def test_identical_rows_are_distributed_across_salts(spark):
    skewed_df = spark.range(3000).selectExpr("'interchange' AS key", "1 AS riders")
    salted_df = scaling.with_salt(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], F.lit(30)
    )
    bucket_sizes = [row["count"] for row in salted_df.groupBy("salt").count().collect()]
    assert len(bucket_sizes) == 30 and max(bucket_sizes) < 150
