"""Connected components by iterative graph contraction.

In each iteration, every node picks as its leader the lowest-ranked node within two hops, under a
new pseudo-random order, and nodes with the same leader are merged. A star or clique collapses in
one iteration, and a chain in a logarithmic number of progressively cheaper ones. Iterations use
only aggregations and salted joins, so no neighbourhood is collected into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import join_on
from tallyard.operators.salting import Join, salted_join_for
from tallyard.workspace import materialize


def link_by_shared_key(
    df: DataFrame, node_col: str, keys: Sequence[str], join: Join = join_on
) -> DataFrame:
    """Build edges (a, b) connecting nodes that share a key, as a star per key, not all pairs."""
    hubs = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("b"), F.max(node_col).alias("_last"))
        .filter("b != _last")
        .drop("_last")
    )
    joined_df = join(df, hubs, keys, "inner")
    return joined_df.select(F.col(node_col).alias("a"), "b").filter("a != b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (a, b) to a ``component``, identified by one of its nodes."""
    directed_edges = _materialize_symmetric_edges(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    )
    iterations = []
    while edge_count := directed_edges.count():
        join = salted_join_for(
            directed_edges, ["node"], deal_by=["arc"], rows_at_most=edge_count
        )
        leaders = _choose_leaders(directed_edges, join, seed=len(iterations))
        iterations.append((leaders, edge_count))
        directed_edges = _materialize_symmetric_edges(
            _contract_edges(directed_edges, leaders, join)
        )
    if not iterations:
        return directed_edges.selectExpr("node", "neighbour AS component")

    components, _ = iterations.pop()
    for leaders, edge_count in reversed(iterations):
        join = salted_join_for(
            leaders, ["component"], deal_by=["node"], rows_at_most=edge_count
        )
        components = join(
            leaders, components.toDF("component", "later"), ["component"]
        ).select("node", F.coalesce("later", "component").alias("component"))
    return components


def _materialize_symmetric_edges(edges: DataFrame) -> DataFrame:
    """Materialize symmetric edges without duplicates or self-loops, adding a hash for salting."""
    distinct_edges = materialize(edges.filter("node != neighbour").distinct())
    return distinct_edges.withColumn("arc", F.hash("node", "neighbour"))


def _choose_leaders(edges: DataFrame, join: Join, seed: int) -> DataFrame:
    def select_lowest_ranked(candidates: DataFrame) -> DataFrame:
        leader_expr = f"min_by(component, xxhash64({seed}, component)) AS component"
        return candidates.groupBy("node").agg(F.expr(leader_expr))

    one_hop_leaders = select_lowest_ranked(
        edges.selectExpr("node", "explode(array(node, neighbour)) AS component")
    )
    two_hop_candidates = join(edges, one_hop_leaders, ["node"], "inner").selectExpr(
        "explode(array(node, neighbour)) AS node", "component"
    )
    return materialize(select_lowest_ranked(two_hop_candidates))


def _contract_edges(edges: DataFrame, leaders: DataFrame, join: Join) -> DataFrame:
    """Replace both endpoints with their leaders. Each pass maps one end and reverses the edge."""
    for _ in range(2):
        edges = join(edges, leaders, ["node"], "inner").selectExpr(
            "neighbour AS node", "component AS neighbour", "arc"
        )
    return edges.drop("arc")
