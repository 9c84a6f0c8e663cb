"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration assigns every node to the node with the lowest hash within two hops, then contracts
each group into a single node. A star graph collapses in one iteration, a long path takes a
logarithmic number of iterations, and converged components need no further work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecare.operators.relational import lookup
from duecare.sources.folders import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``cluster_id`` (its component's minimum node) and ``cluster_size``.

    ``nodes`` must be unique by ``node``; ``edges`` holds undirected edges between ``a`` and ``b``.
    Each iteration is materialized to shared storage, so executor loss recomputes at most one.
    """
    mappings = [nodes.withColumn("group", F.col("node"))]
    edges = materialize(_simplify_edges(edges), "edges")
    while not edges.isEmpty():
        groups = materialize(_assign_groups(edges, seed=len(mappings)), "groups")
        mappings.append(groups)
        edges = materialize(
            _simplify_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", groups), "b", groups)
            ),
            "edges",
        )

    # Compose the mappings in reverse, starting with the smallest, so each is read only once.
    members = mappings.pop()
    while mappings:
        members = _relabel_nodes(mappings.pop(), "group", members)
    members = materialize(members, "members")

    clusters = members.groupBy("group").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup(members, clusters, "group", "inner").drop("group")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _assign_groups(edges: DataFrame, seed: int) -> DataFrame:
    def select_min_hash_group(candidates: DataFrame) -> DataFrame:
        sort_key = F.struct(F.xxhash64(F.lit(seed), "group"), "group")
        return candidates.groupBy("node").agg(F.min(sort_key)["group"].alias("group"))

    # Each node picks among itself and its neighbours, then among the groups those nodes picked.
    endpoints = F.explode(F.array("a", "b"))
    candidates = edges.withColumn("node", endpoints).select(
        "node", endpoints.alias("group")
    )
    return select_min_hash_group(
        _relabel_nodes(candidates, "group", select_min_hash_group(candidates))
    )


def _relabel_nodes(df: DataFrame, column: str, groups: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its group, leaving unmapped nodes unchanged."""
    mapping = groups.select(
        F.col("node").alias(column), F.col("group").alias("regrouped")
    )
    joined = lookup(df, mapping, column)
    return joined.withColumn(column, F.coalesce("regrouped", column)).drop("regrouped")
