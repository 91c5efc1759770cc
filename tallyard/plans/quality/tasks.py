"""Data quality audits for the raw task rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.dates import parse_day
from tallyard.functions.numbers import (
    all_digits_price,
    first_run_price,
    parse_amount,
    parse_hours,
    parse_integer,
)
from tallyard.operators.joins import join_on
from tallyard.plans.landing.tasks import TASK_CELLS
from tallyard.sinks.store import TableStore, publish_tables
from tallyard.workspace import materialize

TYPED_COLUMNS = ("task_date", "hours", "manufacture_year", "price")

# Parse error label -> (raw column, typed column).
_CONVERSIONS = {
    "date": ("sheet_name", "task_date"),
    "hours": ("number_of_hours", "hours"),
    "year": ("manufacture_year_text", "manufacture_year"),
    "price": ("price_of_repair", "price"),
}


def dedupe_tasks(tasks: DataFrame) -> DataFrame:
    """Deduplicate tasks across workbooks, keeping the first occurrence and counting ``copies``."""
    return (
        tasks.groupBy("sheet_name", *TASK_CELLS)
        .agg(
            F.min("row_no").alias("row_no"),
            F.min_by("workbook", "row_no").alias("workbook"),
            F.count("*").alias("copies"),
        )
        .select("row_no", "workbook", "sheet_name", *TASK_CELLS, "copies")
    )


def audit_prices(tasks: DataFrame) -> DataFrame:
    """Compare the landing and warehouse parsers with the intended amount for each price string."""
    price_counts = (
        tasks.dropna(subset=["price_of_repair"]).groupBy("price_of_repair").count()
    )
    parsed_prices = price_counts.toDF("price_text", "task_count").withColumns(
        {
            "first_run": first_run_price("price_text"),
            "all_digits": all_digits_price("price_text"),
            "amount": parse_amount("price_text"),
        }
    )
    return parsed_prices.selectExpr(
        "*", "coalesce(first_run = all_digits AND all_digits = amount, false) AS agree"
    )


def with_typed_columns(tasks: DataFrame) -> DataFrame:
    """Add ``TYPED_COLUMNS`` and a ``problems`` column listing the fields that failed to parse."""
    typed = tasks.withColumnRenamed(
        "manufacture_year", "manufacture_year_text"
    ).withColumns(
        {
            "task_date": parse_day("sheet_name"),
            "hours": parse_hours("number_of_hours"),
            "manufacture_year": parse_integer("manufacture_year_text", "[0-9]{4}").cast(
                "int"
            ),
            "price": all_digits_price("price_of_repair"),
        }
    )
    error_exprs = ", ".join(
        f"if({raw_column} IS NOT NULL AND {typed_column} IS NULL, '{label}', NULL)"
        for label, (raw_column, typed_column) in _CONVERSIONS.items()
    )
    return typed.selectExpr("*", f"concat_ws(',', {error_exprs}) AS problems")


def load_typed_tasks(tasks: DataFrame, root: str) -> TableStore:
    """Publish valid typed rows to ``tasks`` and the rest, with raw values, to ``quarantine_tasks``."""
    typed = with_typed_columns(tasks)
    raw_columns = [raw_column for raw_column, _ in _CONVERSIONS.values()]
    tables = {
        "tasks": typed.filter("problems = ''").drop("problems", *raw_columns),
        "quarantine_tasks": typed.filter("problems != ''"),
    }
    return publish_tables(tasks.sparkSession, root, tables)


def find_duplicate_sheets(tasks: DataFrame) -> DataFrame:
    """Find sheets that duplicate a same-named sheet in an earlier workbook, ignoring row order.

    To avoid collecting sheets or comparing them pairwise, each gets a fingerprint that supports
    partial aggregation: its row count and the exact sums of two differently seeded 64-bit row hashes.
    """
    # xxhash64 skips nulls, so include a null flag for each column.
    hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in TASK_CELLS)
    sheets = materialize(
        tasks.groupBy("workbook", "sheet_name").agg(
            F.count("*").alias("row_count"),
            F.min("row_no").alias("first_row"),
            F.expr(
                f"sum(cast(xxhash64(1, {hash_inputs}) AS decimal(28))) AS first_hash"
            ),
            F.expr(
                f"sum(cast(xxhash64(2, {hash_inputs}) AS decimal(28))) AS second_hash"
            ),
        )
    )
    fingerprint_columns = ["sheet_name", "row_count", "first_hash", "second_hash"]
    originals = (
        sheets.groupBy(*fingerprint_columns)
        .agg(
            F.min_by("workbook", "first_row").alias("original_workbook"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return (
        join_on(sheets, originals, fingerprint_columns, "inner")
        .filter("workbook != original_workbook")
        .select("workbook", "sheet_name", "original_workbook", "row_count")
    )
