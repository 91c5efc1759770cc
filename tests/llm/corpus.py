"""Small synthetic corpora for the tests."""

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import create_dataframe, collect_tuples

_SYLLABLES = "ka lo mi ne su ta ri vo pe da gu zo é ñu bra sch".split()

# Extra column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id row node size digest start end score label spans matches kept_text n_lines n_tokens "
    "n_words kept component_id payload address _kept0 _salt"
).split()


def words(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(seed: int, count: int = 80) -> str:
    """Generate ``count`` words of synthetic text with one sentence per line."""
    tokens = words(seed, count)
    return "\n".join(
        " ".join(tokens[n : n + 16]).capitalize() + "." for n in range(0, count, 16)
    )


# Nulls, blanks, special characters, a very long text, a duplicate row and boundary IDs.
EDGE_CASE_ROWS = [
    (-(2**63), None),
    (-7, ""),
    (-6, " \t\r\n\x0b\x0c"),
    (-5, "\n\nOne\n\n"),
    (-4, "İstanbul ΣΑΣ straße 😀𝒳 é \x00 a b　c d\x85 \x1c ▁x"),
    (-3, generate_prose(9003, 30_000)),
    (-2, generate_prose(9002)),
    (-2, generate_prose(9002)),
    (None, generate_prose(9001)),
    (2**63 - 1, "x" * 20_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id BIGINT, text STRING")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {n: F.lit("extra") for n in CONFLICTING_COLUMN_NAMES if n not in df.columns}
    )


def sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return collect_tuples(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def create_corpus_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return connection


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
