"""Profiling of string columns for completeness, cardinality and skew."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.text import strip
from tallyard.operators.columns import named


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact column statistics in one scan. Ties for the top value go to the smallest."""
    values = df.unpivot([], list(map(named, columns)), "column_name", "value")
    value_counts = values.groupBy("column_name", "value").count()
    # Add a zero-count null per column so that every column is reported even for an empty table.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("count")
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("padded", strip("value") != F.col("value"))
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("sum(if(padded, count, 0)) AS padded_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min_by(value, nvl2(value, struct(-count, value), NULL)) AS top_value"
            ),
            F.expr("max(nvl2(value, count, 0)) AS top_count"),
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return values that account for at least ``min_share`` of a column's non-null rows.

    The value count and column total are both exact. Partial aggregation before the shuffle keeps
    frequent values from causing skew.
    """
    totals = df.agg(F.array(*(F.count(named(name)) for name in columns))).scalar()
    total = F.map_from_arrays(F.lit(list(columns)), totals)[F.col("column_name")]
    return (
        df.unpivot([], list(map(named, columns)), "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("approx_count"))
        .withColumn("total_count", total)
        .filter(F.col("approx_count") >= F.col("total_count") * Decimal(str(min_share)))
    )
