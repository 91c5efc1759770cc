"""Queries that run data quality audits on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.profiling import frequent_values, profile_columns
from tallyard.plans.indicators.queries import read_facts, read_report_inputs
from tallyard.plans.quality import deliveries, facts, links, tasks
from tallyard.plans.warehouse.build import build_tables
from tallyard.plans.warehouse.queries import read_shop_records
from tallyard.sources.json import describe_json_fields
from tallyard.sources.tables import read_table
from tallyard.workspace import new_output_folder


def dedupe_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and redelivered task rows."""
    return tasks.dedupe_tasks(read_table(spark, data_dir, "task_rows"))


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the output of the two price parsers with the intended amount."""
    return tasks.audit_prices(read_table(spark, data_dir, "task_rows"))


def type_task_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tasks with typed columns and return both the valid and quarantined rows."""
    raw = read_table(spark, data_dir, "task_rows")
    store = tasks.load_typed_tasks(raw, new_output_folder(spark, "typed-tasks"))
    columns = ["row_no", *tasks.TYPED_COLUMNS]
    valid = store.read("tasks").selectExpr(*columns, "'' AS problems")
    return valid.unionByName(
        store.read("quarantine_tasks").select(*columns, "problems")
    )


def find_resent_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sheets that would be loaded twice."""
    return tasks.find_duplicate_sheets(read_table(spark, data_dir, "task_rows"))


def profile_task_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, padding, cardinality and skew for each string column of the tasks."""
    raw = read_table(spark, data_dir, "task_rows").drop("row_no")
    return profile_columns(raw, raw.columns)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values, such as placeholders, in the tasks' join keys."""
    raw = read_table(spark, data_dir, "task_rows")
    return frequent_values(raw, ["vin", "master", "operation", "model"])


def validate_client_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine client lines that fail layout validation and return one row per violation."""
    lines = read_table(spark, data_dir, "client_lines")
    quarantined = deliveries.quarantine_client_lines(
        lines, new_output_folder(spark, "quarantine")
    )
    violations = quarantined.selectExpr("line_no", "file_name", "inline(broken)")
    return violations.select("line_no", "rule", "file_name", "found")


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys and value types found in the staff files."""
    return describe_json_fields(spark, read_table(spark, data_dir, "employee_files"))


def check_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the warehouse tables' expected unique keys for nulls and duplicates."""
    return links.check_warehouse_keys(build_tables(*read_shop_records(spark, data_dir)))


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find task ``master`` and ``vin`` values with no matching employee or client."""
    return links.find_unmatched_values(*read_shop_records(spark, data_dir))


def reconcile_fact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure order fact fan-out caused by shared surnames and co-owned cars, per date."""
    return links.reconcile_fact_totals(*read_shop_records(spark, data_dir))


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmapped road and indicator codes and total the data that reports drop as a result."""
    return facts.unmapped_codes(*read_report_inputs(spark, data_dir))


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and revised rows inflate each indicator's yearly total."""
    return facts.compute_revision_impact(read_facts(spark, data_dir))


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each road's facts arrive."""
    return facts.compute_reporting_delays(read_facts(spark, data_dir))


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreadable files of every type that need to be redelivered."""
    sources = {name: read_table(spark, data_dir, name) for name in deliveries.READERS}
    return deliveries.find_unreadable_files(spark, sources)
