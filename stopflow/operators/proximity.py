"""Distance joins as equi-joins on grid cells. Inputs need a ``position`` point column in metres."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions.columns import prevent_inlining
from stopflow.functions.geometry import distance
from stopflow.operators.graph import connected_components
from stopflow.scaling import hint_sort_merge

# Pad search areas by this many metres so floating-point error cannot exclude a candidate.
_MARGIN = 1e-3


def cell_of(point: Column, cell_size: float) -> dict[str, Column]:
    """Return the ``cell_x`` and ``cell_y`` columns for the grid cell containing a point."""
    return {f"cell_{axis}": F.floor(point[axis] / cell_size) for axis in "xy"}


def explode_to_cells(
    df: DataFrame, a: Column, b: Column, buffer: float, cell_size: float
) -> DataFrame:
    """Explode each row to the grid cells within ``buffer`` of the bounding box of two points."""
    for axis in "xy":
        min_cell = F.floor((F.least(a[axis], b[axis]) - buffer - _MARGIN) / cell_size)
        max_cell = F.floor(
            (F.greatest(a[axis], b[axis]) + buffer + _MARGIN) / cell_size
        )
        df = df.withColumn(f"cell_{axis}", F.explode(F.sequence(min_cell, max_cell)))
    return df


def join_within_distance(
    probes: DataFrame,
    targets: DataFrame,
    radius: float,
    on: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each probe to the targets at most ``radius`` metres away, adding ``distance_m``.

    Deduplicate ``targets`` by position first to avoid redundant comparisons. A left join also emits
    a row with a null target for each searched cell without a match, so aggregate its result.
    """
    cell_size = 2 * radius
    position = F.col("position")
    join_keys = ["cell_x", "cell_y", *on]
    probes = probes.withColumn("position", prevent_inlining(position))
    targets = targets.withColumn("position", prevent_inlining(position))
    indexed_targets = targets.withColumns(
        cell_of(position, cell_size)
    ).withColumnsRenamed({name: f"target_{name}" for name in [*join_keys, "position"]})
    distance_m = distance(position, F.col("target_position"))
    key_conditions = [F.col(key) == F.col(f"target_{key}") for key in join_keys]
    return (
        explode_to_cells(probes, position, position, radius, cell_size)
        .join(
            hint_sort_merge(indexed_targets),
            [*key_conditions, distance_m <= radius],
            how,
        )
        .withColumn("distance_m", distance_m)
        .drop(
            "cell_x", "cell_y", *(f"target_{name}" for name in [*join_keys, "position"])
        )
    )


def _cell_id(cell_x: Column, cell_y: Column) -> Column:
    return F.shiftleft(cell_x, 32) + cell_y


def cluster_by_distance(points: DataFrame, radius: float) -> DataFrame:
    """Add a single-linkage ``cluster`` ID, linking points at most ``radius`` metres apart.

    Cells are small enough that all points in a cell are linked, so cells serve as graph nodes.
    A semi-join stops at the first match in a nearby cell, which avoids enumerating point pairs.
    ``points`` is read several times and should be materialized.
    """
    cell_size = radius / math.sqrt(2) * (1 - 1e-9)
    position = F.col("position")
    cell_x, cell_y = cell_of(position, cell_size).values()
    distinct_positions = points.select("position").distinct()

    forward_offsets = [
        (dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
    ]
    nearby_cells = F.array(
        *(_cell_id(cell_x + dx, cell_y + dy) for dx, dy in forward_offsets)
    )
    cell_id = _cell_id(cell_x, cell_y)
    probes = distinct_positions.select(
        "position", cell_id.alias("a"), F.explode(nearby_cells).alias("b")
    )
    targets = distinct_positions.select(
        position.alias("target"), cell_id.alias("target_cell")
    )
    join_condition = (F.col("b") == F.col("target_cell")) & (
        distance(position, F.col("target")) <= radius
    )
    components = connected_components(
        probes.join(hint_sort_merge(targets), join_condition, "left_semi")
    )
    return (
        points.withColumn("node", cell_id)
        .join(components, "node", "left")
        .select(*points.columns, F.coalesce("component", "node").alias("cluster"))
    )
