"""Primary and foreign key checks."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.columns import stack_tables
from tallyard.operators.joins import join_on


class ForeignKey(NamedTuple):
    table: str
    column: str
    parent: str
    parent_column: str


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return stack_tables(counts, "table_name")


def profile_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row of null and duplicate statistics for the candidate primary key ``key``.

    Rows with a null in the key are counted but excluded from the duplicate statistics.
    """
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key)
    return (
        df.groupBy(*key)
        .count()
        .selectExpr("count", f"if({key_not_null}, count, 0) AS keyed")
        .selectExpr(
            "coalesce(sum(count), 0) AS row_count",
            "coalesce(sum(count - keyed), 0) AS null_key_rows",
            "count_if(keyed > 1) AS repeated_keys",
            "coalesce(sum(greatest(keyed - 1, 0)), 0) AS surplus_rows",
            "coalesce(max(keyed), 0) AS max_rows_per_key",
        )
    )


def key_violations(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, Sequence[str]],
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Return one row per ``constraint``, with the number of violating rows as ``violations``."""
    checks = {}
    for table, key in primary_keys.items():
        checks[f"{table}({', '.join(key)}) is a key"] = profile_key(
            tables[table], key
        ).selectExpr("null_key_rows + surplus_rows AS violations")
    for table, column, parent, parent_column in foreign_keys:
        child_key_counts = tables[table].dropna(subset=[column]).groupBy(column).count()
        parent_keys = tables[parent].selectExpr(f"{parent_column} AS {column}")
        checks[f"{table}.{column} is in {parent}"] = join_on(
            child_key_counts, parent_keys, [column], "left_anti"
        ).selectExpr("coalesce(sum(count), 0) AS violations")
    return stack_tables(checks, "constraint")


def require_keys(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, Sequence[str]],
    foreign_keys: Sequence[ForeignKey],
) -> None:
    """Validate the key constraints, raising a ValueError that lists any that are violated."""
    violations = (
        key_violations(tables, primary_keys, foreign_keys)
        .filter("violations > 0")
        .collect()
    )
    if violations:
        details = "; ".join(
            f"{count} rows break '{rule}'" for rule, count in sorted(violations)
        )
        raise ValueError(f"Key check failed: {details}")
