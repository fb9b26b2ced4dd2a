"""Connected components by iterative graph contraction.

Each phase merges every node into its leader, the node with the smallest hash within two hops, and
rewrites the edges to connect leaders (Łącki, Mirrokni and Włodarczyk, "Connected Components at
Scale via Local Contractions", 2018). The graph shrinks by a constant factor per phase, so even a
long chain takes a logarithmic number of phases, and only the first processes the full graph.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.operators.joins import find_hot_keys, lookup_join
from scorelake.sources.scratch import stage


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Compute the connected components of an undirected graph.

    Returns one row per node: node, component (the component's smallest node ID) and size.
    """
    remaining_edges = _distinct_edges(edges, src_col, dst_col)
    leaders_by_phase = []
    while not leaders_by_phase or not remaining_edges.isEmpty():
        hot_keys = find_hot_keys(
            remaining_edges, ["low"], ["high"], lookups=[remaining_edges]
        )
        leaders = _choose_leaders(remaining_edges, hot_keys, seed=len(leaders_by_phase))
        leaders_by_phase.append(leaders)
        remaining_edges = _contract_edges(remaining_edges, leaders, hot_keys)

    members = leaders_by_phase.pop()
    for leaders in reversed(leaders_by_phase):
        final_leaders = members.toDF("leader", "final")
        members = lookup_join(
            leaders, final_leaders, ["leader"], spread_by=["node"]
        ).select("node", F.coalesce("final", "leader").alias("leader"))
    members = stage(members, "members")
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(members, components, ["leader"], spread_by=["node"]).drop(
        "leader"
    )


def _distinct_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.least(src_col, dst_col).alias("low"), F.greatest(
        src_col, dst_col
    ).alias("high")
    return stage(edges.select(*endpoints).distinct(), "links")


def _choose_leaders(edges: DataFrame, hot_keys: list[int], seed: int) -> DataFrame:
    """Map each node to its leader, the node with the smallest hash within two hops."""

    def hash_node(name: str) -> Column:
        return F.xxhash64(F.lit(seed), name)

    symmetric_edges = edges.select(
        F.stack(F.lit(2), "low", "high", "high", "low").alias("node", "neighbor")
    )
    min_hash_node = F.when(
        hash_node("node") < hash_node("neighbor"), F.col("node")
    ).otherwise(F.col("neighbor"))
    one_hop_min = (
        symmetric_edges.withColumn("best", min_hash_node)
        .groupBy("neighbor")
        .agg(F.min_by("best", hash_node("best")).alias("best"))
    )
    candidates = lookup_join(
        symmetric_edges, one_hop_min, ["neighbor"], spread_by=["node"], hot=hot_keys
    )
    leaders = candidates.groupBy("node").agg(
        F.min_by("best", hash_node("best")).alias("leader")
    )
    return stage(leaders, "leaders")


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint, other_endpoint in (("low", "high"), ("high", "low")):
        leader_lookup = leaders.toDF(endpoint, f"{endpoint}_leader")
        edges = lookup_join(
            edges, leader_lookup, [endpoint], spread_by=[other_endpoint], hot=hot_keys
        )
    contracted_edges = edges.filter(F.col("low_leader") != F.col("high_leader"))
    return _distinct_edges(contracted_edges, "low_leader", "high_leader")
