"""Land each source feed as a lightly cleaned Parquet dataset with only string columns.

Every write overwrites its dataset, so jobs are idempotent and safe to rerun after an interruption.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import all_digits_price, first_run_price
from tallyard.operators.columns import (
    cast_to_string,
    named,
    transform_if_present,
    union_by_name,
    unique_names,
)
from tallyard.operators.ordered import with_row_number
from tallyard.operators.pivots import alias_with_heading
from tallyard.plans.landing.clients import CLIENT_LAYOUT
from tallyard.plans.landing.staff import clean_names, read_staff_text
from tallyard.plans.landing.tasks import PRICE_HEADER, TASK_CELLS
from tallyard.sinks.datasets import write_parquet
from tallyard.sources.files import Intake, Source
from tallyard.sources.fixed_width import Layout, parse_fixed_width, read_lines
from tallyard.sources.workbooks import (
    ROW_COLUMNS,
    distinct_headers,
    read_workbooks,
    sheet_rows,
)
from tallyard.workspace import run_concurrently


class LandingResult(NamedTuple):
    """A landed dataset and its quarantined files, both as written."""

    rows: DataFrame
    rejected: DataFrame


def land_fixed_width(
    spark: SparkSession, source: Source, path: str, layout: Layout = CLIENT_LAYOUT
) -> DataFrame:
    """Land fixed-width lines with one column per field."""
    return write_parquet(
        cast_to_string(parse_fixed_width(read_lines(spark, source), layout)), path
    )


def land_json(
    spark: SparkSession, source: Source, path: str, quarantine_path: str
) -> LandingResult:
    """Land the staff records with abbreviations removed from their names."""
    return _write_with_quarantine(
        read_staff_text(spark, source).then(clean_names), path, quarantine_path
    )


def land_workbooks(
    spark: SparkSession, source: Source, path: str, quarantine_path: str
) -> LandingResult:
    """Land all sheet rows with one column per distinct header and the sheet name as ``date``.

    Headers are preserved. Spark column names are case-insensitive, so when two headers differ only
    by case, the later one gets a suffix. Each column's metadata stores its original header.
    """
    return _write_with_quarantine(
        read_workbooks(spark, source).then(_with_original_headers),
        path,
        quarantine_path,
    )


def land_sources(
    spark: SparkSession,
    clients: Source,
    workbooks: Source,
    staff: Source,
    output_dir: str,
) -> DataFrame:
    """Land all three feeds under ``output_dir``; return row and rejected file counts for each."""

    def get_output_paths(dataset: str) -> tuple[str, str]:
        return f"{output_dir}/{dataset}", f"{output_dir}/quarantine/{dataset}"

    client_rows, tasks_result, staff_result = run_concurrently(
        spark,
        lambda: land_fixed_width(spark, clients, f"{output_dir}/clients"),
        lambda: land_workbooks(spark, workbooks, *get_output_paths("master_tasks")),
        lambda: land_json(spark, staff, *get_output_paths("master_emps")),
    )
    results = {
        "clients": LandingResult(client_rows, rejected=client_rows.limit(0)),
        "master_tasks": tasks_result,
        "master_emps": staff_result,
    }
    return union_by_name(
        rows.groupBy()
        .count()
        .select(
            F.lit(dataset).alias("dataset"),
            F.col("count").alias("row_count"),
            rejected.groupBy().count().scalar().alias("rejected_files"),
        )
        for dataset, (rows, rejected) in results.items()
    )


def combine_tasks(existing_tasks: DataFrame, new_tasks: DataFrame) -> DataFrame:
    """Append tasks from ``read_task_rows`` to the existing tasks and number them all 1 to N."""
    existing_count = existing_tasks.groupBy().count().scalar()
    tasks = union_by_name(
        [
            with_row_number(existing_tasks, "task_no", "row_no"),
            new_tasks.withColumn("task_no", F.col("row_no") + existing_count),
        ]
    )
    return tasks.withColumn(
        "price_of_repair", all_digits_price("price_of_repair")
    ).selectExpr("task_no", "workbook", "file_no", "sheet_name AS date", *TASK_CELLS)


def _write_with_quarantine(
    intake: Intake, path: str, quarantine_path: str
) -> LandingResult:
    return LandingResult(
        *run_concurrently(
            intake.records.sparkSession,
            lambda: write_parquet(cast_to_string(intake.records), path),
            lambda: write_parquet(intake.rejected, quarantine_path),
        )
    )


def _with_original_headers(chunks: DataFrame) -> DataFrame:
    headers = sorted(
        distinct_headers(chunks), key=lambda header: header != PRICE_HEADER
    )
    column_names = unique_names(headers, reserved=[*ROW_COLUMNS, "date"])
    rows = sheet_rows(chunks, dict(zip(headers, column_names)), strip_headers=False)
    parsed_rows = transform_if_present(
        rows, PRICE_HEADER, lambda price: first_run_price(price).cast("string")
    )
    cell_columns = (
        alias_with_heading(named(name), name, header=h)
        for name, h in zip(column_names, headers)
    )
    return parsed_rows.select(
        "file_no", "sheet_no", "sheet_row", *cell_columns, F.expr("sheet_name AS date")
    )
