"""Steps that select, rename and derive columns, and filter rows."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.dates import in_year
from tallyard.functions.numbers import all_digits_price
from tallyard.operators import columns
from tallyard.plans.indicators import facts, reports
from tallyard.plans.indicators.queries import read_facts, read_report_inputs
from tallyard.plans.indicators.reports import DEFAULT_SETTINGS
from tallyard.plans.landing.clients import CLIENT_LAYOUT
from tallyard.plans.landing.staff import clean_names
from tallyard.plans.landing.tasks import PRICE_HEADER, TASK_HEADERS
from tallyard.plans.warehouse.export import SHEETS
from tallyard.plans.warehouse.queries import dim_employee
from tallyard.sources.fixed_width import drop_marker_lines
from tallyard.sources.tables import read_table
from tallyard.sources.workbooks import (
    ROW_COLUMNS,
    distinct_headers,
    read_workbooks,
    sheet_rows,
)


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the car attribute columns from the tasks."""
    tasks = read_table(spark, data_dir, "task_rows")
    return columns.project(
        tasks, ["row_no", "vin", "manufacturer", "model", "manufacture_year"]
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the employee dimension's columns to the export headers used by the shops."""
    _, headers = SHEETS["dim_employee"]
    return dim_employee(spark, data_dir).withColumnsRenamed(headers)


def trim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all sheet rows, using the whitespace-trimmed headers as column names."""
    chunks = read_workbooks(
        spark, read_table(spark, data_dir, "task_workbooks")
    ).quarantine()
    headers = distinct_headers(chunks, stripped=True)
    column_names = columns.unique_names(headers, reserved=ROW_COLUMNS)
    return sheet_rows(chunks, dict(zip(headers, column_names))).drop("row_no")


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet row's source location, with the sheet name as the business date."""
    chunks = read_workbooks(
        spark, read_table(spark, data_dir, "task_workbooks")
    ).quarantine()
    return sheet_rows(chunks, {}).drop("row_no").withColumnRenamed("sheet_name", "date")


def relabel_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide comparison report, with column names from the indicator dictionary."""
    return reports.comparison(*read_report_inputs(spark, data_dir))


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each fact's code and value, and derive its year."""
    return facts.normalize(read_facts(spark, data_dir))


def transform_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse task prices as numbers, under either the raw or the standardized column name."""
    tasks = read_table(spark, data_dir, "task_rows")
    for column_name in (PRICE_HEADER, TASK_HEADERS[PRICE_HEADER]):
        tasks = columns.transform_if_present(tasks, column_name, all_digits_price)
    return tasks


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same cleaning function to all three employee name columns."""
    return clean_names(read_table(spark, data_dir, "employees"))


def cast_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every employee column to string."""
    return columns.cast_to_string(read_table(spark, data_dir, "employees"))


def filter_marker_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the header and type lines from the client lines."""
    return drop_marker_lines(
        read_table(spark, data_dir, "client_lines"), CLIENT_LAYOUT.markers
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter facts to the revenue reports' period type and indicator."""
    return facts.select(
        read_facts(spark, data_dir),
        DEFAULT_SETTINGS.revenue_period,
        [DEFAULT_SETTINGS.revenue_code],
    )


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter facts to the summary report's indicators."""
    return facts.normalize(
        read_facts(spark, data_dir).filter(
            facts.has_code(DEFAULT_SETTINGS.summary_codes)
        )
    )


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter facts to the comparison report's year."""
    in_comparison_year = in_year("fact_date", DEFAULT_SETTINGS.comparison_year)
    return facts.normalize(read_facts(spark, data_dir).filter(in_comparison_year))
