"""Exact medians of finite numbers. For an even count, the two middle values are averaged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.joins import join_on
from tallyard.operators.ordered import with_exclusive_prefix_sum
from tallyard.workspace import materialize


def group_median(
    df: DataFrame, name: str, value: Column, keys: Sequence[str], small_groups: bool
) -> DataFrame:
    """Return the median for each key that has non-null values.

    Spark's built-in median collects a group's values in one task. For large groups, values are
    instead counted and ranked block by block, and only the middle values are aggregated.
    See ``skew.apply_by_group_size`` for ``small_groups``.
    """
    values = df.select(*keys, value.cast("double").alias("_value")).dropna(
        subset=["_value"]
    )
    if small_groups:
        return values.groupBy(*keys).agg(F.median("_value").alias(name))
    value_counts = materialize(values.groupBy(*keys, "_value").count())
    group_sizes = materialize(
        value_counts.groupBy(*keys).agg(F.sum("count").alias("_size"))
    )
    ranked_df = with_exclusive_prefix_sum(
        value_counts, "_below", "count", "_value", keys, block=_value_bucket("_value")
    )
    middle_values = join_on(ranked_df, group_sizes, keys).filter(
        "_size BETWEEN 2 * _below AND 2 * (_below + count)"
    )
    median = F.min("_value") / 2 + F.max("_value") / 2
    return materialize(middle_values.groupBy(*keys).agg(median.alias(name)))


def with_median(
    df: DataFrame, name: str, value: Column, keys: Sequence[str], small_groups: bool
) -> DataFrame:
    """Add a column with the median of each row's group."""
    if small_groups:
        return df.withColumn(name, F.median(value).over(Window.partitionBy(*keys)))
    return materialize(
        join_on(df, group_median(df, name, value, keys, small_groups), keys)
    )


def _value_bucket(value_col: str) -> Column:
    """Map a double to an order-preserving integer bucket of at most about 2**17 distinct values."""
    # No double has a binary logarithm below -1074, so the magnitude is positive.
    magnitude = F.floor((F.log2(F.abs(value_col)) + 1075) * 2**36)
    return F.coalesce(F.signum(value_col).cast("bigint") * magnitude, F.lit(0))
