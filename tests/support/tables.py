"""Helpers for writing source tables, querying them with DuckDB, and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.session import GROUP_LIMIT_SETTING
from tallyard.sources.tables import SCHEMAS

# Forces small test datasets through the large-scale code paths: split groups and salted joins.
LARGE_DATA_CONF = {
    GROUP_LIMIT_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.files.minPartitionNum": "2",
}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from rows; ``ddl`` is a DDL schema or the name of a source table."""
    ddl = SCHEMAS.get(ddl, ddl)
    return spark.createDataFrame(create_arrow_table(rows, ddl), ddl)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables as Parquet; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), ddl), folder / f"{name}.parquet"
        )
    return str(folder)


def create_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def replace_rows(
    connection: duckdb.DuckDBPyConnection, name: str, rows: Iterable[Sequence]
) -> None:
    connection.execute(f"DELETE FROM {name}")
    connection.from_arrow(create_arrow_table(rows, SCHEMAS[name])).insert_into(name)


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Compare rows as multisets, with a tolerance for doubles because summation order varies."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql).to_arrow_table()
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def assert_union_matches_sql(
    union_df: DataFrame,
    connection: duckdb.DuckDBPyConnection,
    sql_by_table: Mapping[str, str],
) -> None:
    """Compare a union of tables against each table's SQL; the first column is the table name."""
    tag_col = union_df.columns[0]
    tagged_queries = (
        f"SELECT '{name}' AS {tag_col}, * FROM ({sql})"
        for name, sql in sql_by_table.items()
    )
    union_sql = " UNION ALL BY NAME ".join(tagged_queries)
    assert_matches_sql(
        union_df, connection, f"SELECT {', '.join(union_df.columns)} FROM ({union_sql})"
    )


def _sort_key(row: Sequence) -> tuple:
    exact_key = [
        (v is None, v) if not isinstance(v, float) else (False, 0) for v in row
    ]
    return exact_key, [round(v, 4) for v in row if isinstance(v, float)]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
