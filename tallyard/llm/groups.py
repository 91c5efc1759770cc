"""Shared near-duplicate helpers that collapse exact duplicates into nodes and assign groups.

Both near-duplicate searches start from materialized rows with an ``id`` and a content ``digest``.
The digest is null for rows that are excluded from matching.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.components import connected_components
from tallyard.operators.joins import join_on
from tallyard.operators.salting import salted_join_for
from tallyard.workspace import materialize


def deduplicate_by_digest(df: DataFrame, content_cols: Sequence[str]) -> DataFrame:
    """Materialize one row per digest with ``node``, ``first_id``, ``copies`` and its content."""
    content_aggs = (F.any_value(name).alias(name) for name in content_cols)
    distinct_df = (
        df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), *content_aggs)
    )
    return materialize(distinct_df.withColumn("node", F.monotonically_increasing_id()))


def materialize_components(edges: DataFrame) -> DataFrame:
    """Materialize the connected ``component`` of every ``node`` in the edge list (a, b)."""
    return materialize(connected_components(edges))


def assign_groups(df: DataFrame, nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Join each row to its node's columns and add ``component_id`` and ``kept``.

    ``component_id`` is the group's minimum ID, and ``kept`` is true for rows with that ID.
    """
    members = materialize(nodes.select("node", "first_id").join(components, "node"))
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    join_by_component = salted_join_for(members, ["component"], deal_by=["node"])
    node_labels = join_by_component(members, min_ids, ["component"]).select(
        "node", "component_id"
    )
    join_by_digest = salted_join_for(df, ["digest"], deal_by=["id"])
    return (
        join_by_digest(df, join_on(nodes, node_labels, ["node"]), ["digest"])
        .withColumn("component_id", F.coalesce("component_id", "first_id", "id"))
        .withColumn("kept", F.expr("id <=> component_id"))
    )
