"""Breadth-first search in networks where nodes that share a group are one hop apart.

The search traverses the bipartite node-group graph, which avoids a self-join on group members.
``memberships`` has the columns ``network``, ``node`` and ``group``; ``origins`` has the first two.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.scaling import explode_salts, with_salt
from stopflow.storage import cached, materialize_with_count

MEMBERS_PER_TASK = 200_000

_NODE_KEY = ["network", "node"]
_GROUP_KEY = ["network", "group"]


def compute_min_hops(
    memberships: DataFrame, origins: DataFrame, members_per_task: int = MEMBERS_PER_TASK
) -> DataFrame:
    """Compute the minimum ``n_hops`` from any origin to each reachable node, with no depth limit.

    ``memberships`` should be materialized. It is partitioned once by node and once by group, and
    groups larger than ``members_per_task`` are salted to limit skew. Each iteration then shuffles
    and materializes only its frontier.
    """
    n_salts = F.ceil(F.col("count") / members_per_task)
    salted = with_salt(
        memberships, memberships.groupBy(*_GROUP_KEY).count(), _GROUP_KEY, n_salts
    )
    with (
        cached(salted.repartition(*_NODE_KEY)) as by_node,
        cached(salted.repartition(*_GROUP_KEY, "salt")) as by_group,
    ):
        frontier, frontier_size = materialize_with_count(origins, "frontier")
        levels = [frontier]
        while frontier_size:
            groups = by_node.join(frontier, _NODE_KEY, "left_semi").select(
                *_GROUP_KEY, "n_salts"
            )
            salted_groups = explode_salts(groups.distinct(), F.col("n_salts"))
            neighbours = by_group.join(
                salted_groups, [*_GROUP_KEY, "salt"], "left_semi"
            ).select(*_NODE_KEY)
            # The graph is undirected, so any visited neighbour is in one of the last two levels.
            visited = reduce(DataFrame.union, levels[-2:])
            unvisited = neighbours.distinct().join(visited, _NODE_KEY, "left_anti")
            frontier, frontier_size = materialize_with_count(unvisited, "frontier")
            levels.append(frontier)
    levels_with_hops = [
        level.withColumn("n_hops", F.lit(n_hops)) for n_hops, level in enumerate(levels)
    ]
    return reduce(DataFrame.union, levels_with_hops)
