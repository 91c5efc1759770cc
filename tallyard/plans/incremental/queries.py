"""Incremental jobs that run on a directory of base tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.columns import stack_tables
from tallyard.operators.ordered import position_slices
from tallyard.plans.incremental import employees, history, indicators, sheets, warehouse
from tallyard.plans.indicators.queries import read_facts, read_indicators, read_roads
from tallyard.plans.landing.clients import parse_clients
from tallyard.plans.warehouse.build import build_tables
from tallyard.plans.warehouse.queries import dim_employee, read_shop_records
from tallyard.sinks.store import TableStore, publish_tables
from tallyard.sources.tables import read_table, read_tables
from tallyard.workspace import new_output_folder

_ADDED_COLUMNS = (
    *("id", "name", "manufacturer_id"),
    *("client_id", "operation_id", "emp_num", "vin", "date", "hours", "price"),
)


def upsert_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the employee dimension and upsert the incoming staff files into it."""
    initial_tables = {"dim_employee": dim_employee(spark, data_dir)}
    store = publish_tables(spark, new_output_folder(spark, "employees"), initial_tables)
    return employees.upsert_employees(
        store, read_table(spark, data_dir, "employee_files")
    )


def client_history(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Build the SCD Type 2 history of names and licences from the client lines, in batches."""
    store = TableStore(spark, new_output_folder(spark, "client-history"))
    for batch in position_slices(
        read_table(spark, data_dir, "client_lines"), "line_no", num_batches
    ):
        history.update_client_history(store, parse_clients(batch))
    return history.read_client_history(store)


def append_warehouse_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse, load the incoming workbooks, and return the inserted rows."""
    tasks, staff, clients = read_shop_records(spark, data_dir)
    store = TableStore(spark, new_output_folder(spark, "warehouse"))
    with store.transaction() as txn:
        build_tables(tasks, staff, clients, txn.replace)
    workbooks = read_table(spark, data_dir, "task_workbooks")
    inserted_by_table = warehouse.append_workbooks(store, workbooks)
    return stack_tables(inserted_by_table, "table_name", _ADDED_COLUMNS)


def replace_resent_sheets(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Load the workbooks in batches, keeping only the latest version of each sheet."""
    tasks = read_table(spark, data_dir, "task_rows")
    store = TableStore(spark, new_output_folder(spark, "current-sheets"))
    for batch_id in range(num_batches):
        sheets.load_sheets(
            store,
            tasks.filter(
                F.pmod(F.xxhash64("workbook"), F.lit(num_batches)) == batch_id
            ),
        )
    return store.read("tasks").select(*tasks.columns)


def merge_indicator_revisions(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Upsert the facts in batches, keeping the latest revision of each value."""
    store = TableStore(spark, new_output_folder(spark, "latest-values"))
    for batch in position_slices(read_facts(spark, data_dir), "row_no", num_batches):
        indicators.merge_revisions(store, batch)
    return store.read("latest_values")


def merge_dictionary_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the base dictionaries and merge the incoming editions into them."""
    base_labels = indicators.dictionary_labels(
        read_roads(spark, data_dir), read_indicators(spark, data_dir)
    )
    store = publish_tables(
        spark, new_output_folder(spark, "dictionaries"), {"dictionaries": base_labels}
    )
    editions = read_tables(spark, data_dir, "road_files", "indicator_files")
    return indicators.merge_editions(store, *editions)


def refresh_report_late_rows(
    spark: SparkSession, data_dir: str, watermark: str = "2005-07-01"
) -> DataFrame:
    """Store the yearly totals as of ``watermark``, apply later facts, and return the changed rows."""
    facts = read_facts(spark, data_dir)
    is_new = (F.col("loaded_at") >= F.lit(watermark).cast("timestamp_ntz")).eqNullSafe(
        True
    )
    store = TableStore(spark, new_output_folder(spark, "yearly-totals"))
    indicators.refresh_yearly_totals(
        store, facts.filter(~is_new), f"before {watermark}"
    )
    indicators.refresh_yearly_totals(store, facts.filter(is_new), f"since {watermark}")
    return store.read("last_refresh")
