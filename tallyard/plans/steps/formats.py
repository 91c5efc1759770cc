"""Steps that read and write each file format."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.constraints import count_rows
from tallyard.plans.landing.clients import parse_clients
from tallyard.plans.landing.staff import read_staff
from tallyard.plans.warehouse.queries import read_shop_records
from tallyard.sinks import datasets, store, workbooks
from tallyard.sources.avro import read_avro
from tallyard.sources.tables import read_table
from tallyard.sources.workbooks import read_workbooks, sheet_cells
from tallyard.workspace import new_output_folder, get_stable_output_folder


def scan_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staff files into typed records without cleaning them."""
    return read_staff(spark, read_table(spark, data_dir, "employee_files")).quarantine()


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw value of every non-empty cell in the task workbooks."""
    read_result = read_workbooks(spark, read_table(spark, data_dir, "task_workbooks"))
    return sheet_cells(read_result.quarantine())


def scan_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the road files using their embedded Avro schema."""
    return read_avro(spark, read_table(spark, data_dir, "road_files")).quarantine()


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tasks to Parquet and read them back."""
    tasks = read_table(spark, data_dir, "task_rows")
    return datasets.write_parquet(tasks, new_output_folder(spark, "tasks"))


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the client lines to CSV, preserving padding, and read them back."""
    lines = read_table(spark, data_dir, "client_lines")
    return datasets.write_csv(lines, new_output_folder(spark, "client-lines"))


def sink_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the employees to JSON Lines and read them back."""
    employees = read_table(spark, data_dir, "employees")
    return datasets.write_json_lines(employees, new_output_folder(spark, "employees"))


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tasks, employees and clients atomically and return each table's row count."""
    tables = dict(
        zip(("tasks", "employees", "clients"), read_shop_records(spark, data_dir))
    )
    published = store.publish_tables(
        spark, new_output_folder(spark, "shop-records"), tables
    )
    return count_rows(published.read_all())


def export_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each fixed-width client file as a workbook and return one row per sheet written."""
    lines = read_table(spark, data_dir, "client_lines").withColumnRenamed(
        "file_name", "workbook"
    )
    sheet = workbooks.Sheet(
        "Клиенты", parse_clients(lines, keep=["workbook"]), ["line_no"]
    )
    return workbooks.export_workbooks(
        [sheet], get_stable_output_folder(spark, "client-workbooks", data_dir)
    )
