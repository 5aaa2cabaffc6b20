"""Iterative graph algorithms. Each iteration is materialized to tolerate executor loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.storage import materialize, materialize_with_count


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative, the lowest-hash node among itself and its neighbours."""

    def hash_node(node_col: str):
        return F.xxhash64(node_col, F.lit(seed))

    min_hash_endpoint = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", hash_node("leader")).alias("leader")
    )


def _relabel(df: DataFrame, label_col: str, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(label_mapping.toDF(label_col, "new_label"), label_col, "left")
    return joined.withColumn(label_col, F.coalesce("new_label", label_col)).select(
        *df.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given edges ``(a, b)`` of numeric node IDs.

    Each component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): merging every node into its representative shrinks the graph by a constant
    fraction, so even long chains converge in a logarithmic number of iterations.
    """
    contractions = []
    edges, n_edges = materialize_with_count(_normalize_edges(edges), "edges")
    while n_edges:
        representatives = materialize(
            _select_representatives(edges, seed=len(contractions)), "leaders"
        )
        contractions.append(representatives)
        contracted_edges = _relabel(
            _relabel(edges, "a", representatives), "b", representatives
        )
        edges, n_edges = materialize_with_count(
            _normalize_edges(contracted_edges), "edges"
        )
    labels = contractions.pop() if contractions else edges
    for representatives in reversed(contractions):
        labels = _relabel(representatives, "leader", labels)
    return labels.toDF("node", "component")


def resolve_chains(edges: DataFrame, group_cols: list[str]) -> DataFrame:
    """Resolve acyclic edges ``(source, target)`` to their final ``target``, counting ``n_steps``.

    Uses pointer jumping: each iteration self-joins the edges, doubling the path length covered.
    """
    edges = materialize(edges.withColumn("n_steps", F.lit(1)), "links")
    max_steps = 1
    while not edges.filter(F.col("n_steps") == max_steps).isEmpty():
        next_edges = edges.select(*group_cols, "source", "target", "n_steps").toDF(
            *group_cols, "target", "beyond", "n_more"
        )
        extended_edges = edges.join(next_edges, [*group_cols, "target"], "left").select(
            *group_cols,
            "source",
            F.coalesce("beyond", "target").alias("target"),
            (F.col("n_steps") + F.coalesce("n_more", F.lit(0))).alias("n_steps"),
        )
        edges = materialize(extended_edges, "links")
        max_steps = 2 * max_steps
    return edges
