"""Entry points that run the landing and conversion jobs on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.pivots import unpivot
from tallyard.plans.indicators.dictionaries import INDICATOR_ELEMENTS
from tallyard.plans.landing import conversions, job
from tallyard.plans.landing.clients import CLIENT_LAYOUT
from tallyard.plans.landing.staff import STAFF_FIELDS
from tallyard.sinks.datasets import write_parquet
from tallyard.sources.tables import read_table, read_tables
from tallyard.sources.xml import read_xml
from tallyard.workspace import new_output_folder


def land_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land clients, tasks and staff in one run, and return row and rejected file counts."""
    sources = read_tables(
        spark, data_dir, "client_lines", "task_workbooks", "employee_files"
    )
    return job.land_sources(spark, *sources, new_output_folder(spark, "landing"))


def land_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the client lines and return the parsed records."""
    lines = read_table(spark, data_dir, "client_lines")
    landed = job.land_fixed_width(spark, lines, new_output_folder(spark, "clients"))
    return landed.selectExpr("bigint(line_no) AS line_no", *CLIENT_LAYOUT.fields)


def land_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the task sheets and unpivot to one row per non-null cell, since their schemas vary."""
    output_dir = new_output_folder(spark, "landing")
    workbooks = read_table(spark, data_dir, "task_workbooks")
    landed = job.land_workbooks(
        spark, workbooks, f"{output_dir}/master_tasks", f"{output_dir}/quarantine"
    )
    cells = unpivot(landed.rows, "header STRING", "cell_text", "STRING")
    return cells.dropna(subset=["cell_text"]).selectExpr(
        "bigint(file_no) AS file_no",
        "int(sheet_no) AS sheet_no",
        "int(sheet_row) AS sheet_row",
        "header",
        "date",
        "cell_text",
    )


def land_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and return the staff records."""
    output_dir = new_output_folder(spark, "landing")
    files = read_table(spark, data_dir, "employee_files")
    landed = job.land_json(
        spark, files, f"{output_dir}/master_emps", f"{output_dir}/quarantine"
    )
    return landed.rows.selectExpr(
        "bigint(file_no) AS file_no", "int(element_no) AS element_no", *STAFF_FIELDS
    )


def scan_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from every parseable version of the indicator lookup table."""
    intake = read_xml(
        spark, read_table(spark, data_dir, "indicator_files"), INDICATOR_ELEMENTS
    )
    return intake.quarantine()


def convert_parquet_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the indicator facts to CSV and return the written data."""
    facts = read_table(spark, data_dir, "indicator_facts")
    return conversions.parquet_to_csv(
        spark, facts, new_output_folder(spark, "facts-csv")
    )


def convert_avro_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each version of the road lookup table to JSON and return the written data.

    The output schema requires numeric codes, so files with string codes are quarantined.
    Call ``conversions.avro_to_json`` without a schema to convert those too.
    """
    output_dir = new_output_folder(spark, "roads-json")
    files = read_table(spark, data_dir, "road_files")
    converted = conversions.avro_to_json(
        spark,
        files,
        f"{output_dir}/roads",
        f"{output_dir}/quarantine",
        "DOR_ID BIGINT, NAME STRING",
    )
    return converted.selectExpr(
        "file_no", "record_no", "int(DOR_ID) AS dor_id", "NAME AS dor_name"
    )
