"""Surrogate keys: consecutive ids assigned to dimension members in order of first appearance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.aggregates import distinct_with_first_position
from tallyard.operators.joins import join_on
from tallyard.operators.ordered import with_row_number


def assign_surrogate_keys(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    existing_dim: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct ``keys``, including nulls, with their first position and an ``id``.

    If ``existing_dim`` is given, only new members are returned, and their ids continue from its
    highest id.
    """
    members = distinct_with_first_position(df, keys, position_col)
    if existing_dim is None:
        return with_row_number(members, "id", position_col)
    new_members = join_on(
        members, existing_dim.select(*keys), keys, "left_anti", match_nulls=True
    )
    max_id = F.coalesce(existing_dim.agg(F.max("id")).scalar(), F.lit(0))
    return with_row_number(new_members, "id", position_col).withColumn(
        "id", F.col("id") + max_id
    )


def build_latest_id_lookup(dimension: DataFrame, key: str, name: str) -> DataFrame:
    """Map each natural key to its highest surrogate id, in a column called ``name``."""
    return dimension.groupBy(key).agg(F.max("id").alias(name))
