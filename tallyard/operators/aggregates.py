"""Aggregation helpers. By report convention, grouped sums and means drop null keys and skip NaN."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.numbers import nan_to_null, sum_or_zero


def distinct_with_first_position(
    df: DataFrame, columns: Sequence[str], position_col: str
) -> DataFrame:
    """Return the distinct values of ``columns``, including nulls, with their first position."""
    return df.groupBy(*columns).agg(F.min(position_col).alias(position_col))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key. Its nulls are not filled from earlier rows."""
    sort_key = F.struct(*order_by) if len(order_by) > 1 else order_by[0]
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.max_by(name, sort_key).alias(name) for name in value_cols)
    )


def group_sum(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sum_func: Callable[[Column], Column] = sum_or_zero,
) -> DataFrame:
    """Sum ``value_col`` per key, dropping rows with any null key. All-null groups sum to 0."""
    grouped = df.dropna(subset=list(keys)).groupBy(*keys)
    return grouped.agg(sum_func(nan_to_null(value_col)).alias(value_col))


def group_mean(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Average ``value_col`` per key, dropping rows with any null key. All-null groups give null."""
    grouped = df.dropna(subset=list(keys)).groupBy(*keys)
    return grouped.agg(F.avg(nan_to_null(value_col)).alias(name))


def with_period_running_total(
    totals: DataFrame, name: str, value_col: str, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Add a running total to a DataFrame that has one row per key and calendar period.

    The number of periods bounds the window size. For raw rows use ``ordered.with_running_total``.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return totals.withColumn(name, F.sum(value_col).over(window))
