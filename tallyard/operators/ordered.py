"""Row numbers, running totals and lag values over groups of any size.

A plain window sorts a whole group in one task. Here rows are ordered by a unique 64-bit
position, so a *block* of 65,536 consecutive positions holds at most that many rows, however the
positions are distributed. Each block gets its own window, combined with the prefix aggregate of
the preceding blocks. Those prefixes are computed the same way one level up, in *spans* of 2**24
blocks. Only the span totals share a single window, and each span covers a trillion positions.

Nothing is sampled or collected, so plans stay lazy and task retries are deterministic.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyard.functions.text import as_column
from tallyard.session import group_limit

_SPAN_BITS = 24


class _AssociativeAggregate(NamedTuple):
    """An associative operation that ignores nulls, in both aggregate and binary form."""

    over_rows: Callable[[Column | str], Column]
    of_two: Callable[[Column, Column], Column]


_SUM = _AssociativeAggregate(F.sum, lambda a, b: F.coalesce(a + b, a, b))
_MAX = _AssociativeAggregate(F.max, F.greatest)


def with_exclusive_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column | str,
    order_by: str,
    keys: Sequence[str] = (),
    *,
    block: Column | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows with the same non-null keys, starting at 0.

    If ``order_by`` is not a unique integer, pass as ``block`` an integer that is non-decreasing
    in that order and shared by few rows. Set ``small_groups`` to use a plain window; the caller
    must guarantee that every group fits in one task.
    """
    summed_df = _with_prefix_aggregate(
        df, name, value, order_by, keys, _SUM, block, small_groups
    )
    return summed_df.withColumn(name, F.coalesce(name, F.lit(0)))


def with_row_number(
    df: DataFrame, name: str, order_by: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers, ordered by a unique integer position."""
    numbered_df = with_exclusive_prefix_sum(df, name, F.lit(1), order_by)
    return numbered_df.withColumn(name, F.col(name) + start)


def with_running_total(
    df: DataFrame, name: str, value_col: str, order_by: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive running total of ``value_col``. Rows with a null value get a null total."""
    summed_df = with_exclusive_prefix_sum(df, name, value_col, order_by, keys)
    return summed_df.withColumn(name, F.col(name) + F.col(value_col))


def sum_running_totals(
    df: DataFrame,
    name: str,
    value_col: str,
    order_by: str,
    keys: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Sum the results of ``with_running_total`` by ``keys`` and the low-cardinality ``group_cols``.

    A block's prefix sum applies to each of its rows, so it is multiplied by their count instead of
    being joined back to them. The input is read once, and each level is far smaller than the last.
    """
    partial_sums = df.selectExpr(
        *keys,
        *group_cols,
        f"{order_by} AS _place",
        f"{value_col} AS _sum",
        f"nvl2({value_col}, 1L, NULL) AS _count",
        f"{value_col} AS _totals",
    )
    for level, bits in enumerate((_block_bits(df), _SPAN_BITS, None)):
        parent = F.shiftright("_place", bits) if bits else F.lit(0)
        parent_keys = [*keys, "_parent"]
        window = _preceding_rows_window(parent_keys, "_place")
        if level:
            # Aggregated levels have one row per position and group, so use a range frame.
            window = window.rangeBetween(Window.unboundedPreceding, -1)
        partial_sums = (
            partial_sums.withColumn("_parent", parent)
            .withColumn("_carry", F.sum("_sum").over(window))
            .groupBy(*parent_keys, *group_cols)
            .agg(
                F.sum("_sum").alias("_sum"),
                F.sum("_count").alias("_count"),
                F.expr("sum(_totals + nvl(_carry * _count, 0)) AS _totals"),
            )
            .withColumnRenamed("_parent", "_place")
        )
    return partial_sums.select(*keys, *group_cols, F.col("_totals").alias(name))


def with_lag(
    df: DataFrame,
    name: str,
    value: Column | str,
    order_by: str,
    keys: Sequence[str] = (),
    *,
    small_groups: bool = False,
) -> DataFrame:
    """Add ``value`` from the previous row with the same keys, or null for the first row."""
    ordered_value = F.struct(order_by, as_column(value).alias("value"))
    lagged_df = _with_prefix_aggregate(
        df, name, ordered_value, order_by, keys, _MAX, None, small_groups
    )
    return lagged_df.withColumn(name, F.col(name)["value"])


def position_slices(
    df: DataFrame, position_col: str, num_slices: int
) -> list[DataFrame]:
    """Split a DataFrame into consecutive position ranges, to load it in restartable batches."""
    low, high = df.agg(F.min(position_col), F.max(position_col)).first()
    if low is None:
        return [df]
    width = (high - low) // num_slices + 1
    return [
        df.filter(F.col(position_col).between(start, min(start + width - 1, high)))
        for start in range(low, high + 1, width)
    ]


def _with_prefix_aggregate(
    df: DataFrame,
    name: str,
    value: Column | str,
    order_by: str,
    keys: Sequence[str],
    aggregate: _AssociativeAggregate,
    block: Column | None,
    small_groups: bool,
) -> DataFrame:
    if small_groups:
        return df.withColumn(
            name,
            aggregate.over_rows(value).over(_preceding_rows_window(keys, order_by)),
        )
    if block is None:
        block = F.shiftright(order_by, _block_bits(df))
    block_keys = [*keys, "_block"]
    blocked_df = df.withColumn("_block", block.cast("bigint"))
    return (
        blocked_df.withColumn(
            "_local",
            aggregate.over_rows(value).over(
                _preceding_rows_window(block_keys, order_by)
            ),
        )
        .join(
            _compute_block_prefixes(blocked_df, value, keys, aggregate),
            block_keys,
            "left",
        )
        .select(
            *df.columns, aggregate.of_two(F.col("_carry"), F.col("_local")).alias(name)
        )
    )


def _compute_block_prefixes(
    blocked_df: DataFrame,
    value: Column | str,
    keys: Sequence[str],
    aggregate: _AssociativeAggregate,
) -> DataFrame:
    """For each block, aggregate all preceding blocks with the same key.

    Block totals and span totals share one aggregation and one window, in which blocks are
    partitioned by their span and spans by a null parent.
    """
    span_keys = [*keys, "_span"]
    block_keys = [*span_keys, "_block"]
    totals = (
        blocked_df.withColumn("_span", F.shiftright("_block", _SPAN_BITS))
        .groupingSets([block_keys, span_keys], *block_keys)
        .agg(aggregate.over_rows(value).alias("_total"))
        .selectExpr(
            "*", "nvl2(_block, _span, NULL) AS _parent", "nvl(_block, _span) AS _place"
        )
    )
    prefix = aggregate.over_rows("_total").over(
        _preceding_rows_window([*keys, "_parent"], "_place")
    )
    # A span's subtotal row has a null block, so it sorts before the span's blocks.
    span_prefix = F.first("_before").over(_preceding_rows_window(span_keys, "_block"))
    return totals.withColumn("_before", prefix).select(
        *keys, "_block", aggregate.of_two(span_prefix, F.col("_before")).alias("_carry")
    )


def _block_bits(df: DataFrame) -> int:
    return max(1, group_limit(df.sparkSession).bit_length() - 1)


def _preceding_rows_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
