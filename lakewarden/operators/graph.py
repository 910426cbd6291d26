"""Graph traversal for paths of any length in a logarithmic number of iterations.

Each iteration is materialized, which keeps query plans short and limits recomputation after an
executor failure to one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.operators.skew import skew_join
from lakewarden.sources.scratch import materialize, materialize_with_count


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node of the undirected edges ``(a, b)`` to the minimum node in its component.

    Returns ``(node, component)``; nodes with only self-loops are excluded. Uses randomised
    contraction (Boegeholz, Brand and Todor, 2020): each node merges into the neighbour with the
    lowest hash, which shrinks the graph by a constant factor per iteration for any topology.
    """
    edges, edge_count = _normalize_edges(input_edges)
    leader_maps: list[DataFrame] = []
    while edge_count or not leader_maps:
        leaders = _choose_leaders(edges, seed=len(leader_maps))
        leader_maps.append(leaders)
        contracted = skew_join(edges, leaders.toDF("a", "new_a"), ["a"])
        contracted = skew_join(
            contracted, leaders.toDF("b", "new_b"), ["b"], census=edges
        )
        edges, edge_count = _normalize_edges(
            contracted.select("new_a", "new_b").toDF("a", "b")
        )

    labels = leader_maps.pop()
    for leaders in reversed(leader_maps):
        labels = skew_join(
            leaders, labels.toDF("leader", "final"), ["leader"], "left"
        ).select("node", F.coalesce("final", "leader").alias("leader"))
    labels = materialize(labels)
    component_ids = materialize(
        labels.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return skew_join(labels, component_ids, ["leader"]).select("node", "component")


def _normalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_with_count(ordered.filter(F.col("a") != F.col("b")).distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_node("a") <= hash_node("b"), F.col("a"))
        .otherwise(F.col("b"))
        .alias("leader"),
    )
    return materialize(
        endpoints.groupBy("node").agg(
            F.min_by("leader", hash_node("leader")).alias("leader")
        )
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve acyclic ``(node, parent)`` edges to ``(node, root, depth)``.

    Each node must have exactly one row. Uses pointer jumping: every iteration doubles the distance
    a pointer spans, and only nodes that have not reached their root enter the next iteration.
    """
    pointers = materialize(
        parents.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).cast("long").alias("depth"),
            F.lit(False).alias("arrived"),
        )
    )
    resolved = pointers.filter(F.lit(False))
    pending = pointers
    while not pending.isEmpty():
        next_hops = resolved.union(pending).toDF(
            "root", "next_root", "next_depth", "next_arrived"
        )
        pointers = materialize(
            skew_join(pending, next_hops, ["root"], "left").select(
                "node",
                F.coalesce("next_root", "root").alias("root"),
                (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
                F.coalesce("next_arrived", F.lit(True)).alias("arrived"),
            )
        )
        resolved = resolved.union(pointers.filter("arrived"))
        pending = pointers.filter(~F.col("arrived"))
    return resolved.drop("arrived")
