"""Warehouse jobs that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.columns import stack_tables
from tallyard.operators.constraints import count_rows
from tallyard.plans.landing.clients import parse_clients
from tallyard.plans.warehouse import build, dimensions, export, normalized, orders
from tallyard.sources.tables import read_table, read_tables
from tallyard.workspace import (
    materialize,
    new_output_folder,
    run_concurrently,
    get_stable_output_folder,
)

_STACKED_COLUMNS = (
    *("id", "name", "emp_num", "last_name", "first_name", "patronymic", "coeff"),
    *("passport", "license", "manufacturer_id", "vin", "manufacture_year", "model_id"),
    *("client_id", "operation_id", "date", "hours", "price"),
)


def read_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the raw client lines."""
    return parse_clients(read_table(spark, data_dir, "client_lines"))


def read_shop_records(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the tasks, employees and parsed clients from the source tables."""
    return [
        *read_tables(spark, data_dir, "task_rows", "employees"),
        read_clients(spark, data_dir),
    ]


def dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the employee dimension, with initials removed from names."""
    return dimensions.dim_employee(read_table(spark, data_dir, "employees"))


def dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client dimension, with split names and surrogate keys in first-seen order."""
    return dimensions.dim_client(read_clients(spark, data_dir))


def dim_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manufacturer dimension, with surrogate keys in first-seen order."""
    return dimensions.dim_manufacturer(read_table(spark, data_dir, "task_rows"))


def dim_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model dimension, with a foreign key to the manufacturer."""
    return dimensions.dim_model(read_table(spark, data_dir, "task_rows"))


def dim_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the car dimension, looking up each model by name."""
    tasks = read_table(spark, data_dir, "task_rows")
    return dimensions.dim_car(tasks, materialize(dimensions.assign_model_ids(tasks)))


def dim_car_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the car dimension, looking up each model by name and manufacturer."""
    tasks = read_table(spark, data_dir, "task_rows")
    return dimensions.dim_car_composite_key(
        tasks, materialize(dimensions.assign_model_ids(tasks))
    )


def dim_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the operation dimension, with surrogate keys in first-seen order."""
    return dimensions.dim_operation(read_table(spark, data_dir, "task_rows"))


def fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table: every task with its operation, employee and client keys."""
    tasks, employees, clients = read_shop_records(spark, data_dir)
    staff_lookup, owner_lookup, operation_dim = run_concurrently(
        spark,
        lambda: orders.build_staff_lookup(employees),
        lambda: orders.build_owner_lookup(clients, dimensions.dim_client(clients)),
        lambda: materialize(dimensions.dim_operation(tasks)),
    )
    return orders.fact_order(tasks, staff_lookup, owner_lookup, operation_dim)


def fact_order_many_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact row per task, with counts of matching employees and owners."""
    tasks, employees, clients = read_shop_records(spark, data_dir)
    client_dim, operation_dim = run_concurrently(
        spark,
        lambda: materialize(dimensions.dim_client(clients)),
        lambda: materialize(dimensions.dim_operation(tasks)),
    )
    return orders.fact_order_many_to_one(
        tasks, employees, clients, client_dim, operation_dim
    )


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the warehouse into one wide order table."""
    return orders.flatten_orders(
        build.build_tables(*read_shop_records(spark, data_dir))
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse from the raw inputs and return the union of all seven tables."""
    sources = read_tables(
        spark, data_dir, "client_lines", "employee_files", "task_workbooks"
    )
    store = build.build_warehouse(
        spark, *sources, new_output_folder(spark, "warehouse")
    )
    return stack_tables(
        store.read_all(build.WAREHOUSE_TABLES), "table_name", _STACKED_COLUMNS
    )


def export_warehouse_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a seven-sheet workbook per business date and return one row per sheet written."""
    tasks, employees, clients = read_shop_records(spark, data_dir)
    output_dir = get_stable_output_folder(spark, "warehouse-workbooks", data_dir)
    manifest = export.export_warehouse(
        build.build_tables(tasks, employees, clients), tasks, output_dir
    )
    return manifest.drop("column_count")


def car_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per VIN with its latest known manufacturer, model and year."""
    tasks = read_table(spark, data_dir, "task_rows")
    return normalized.build_cars_table(tasks, read_clients(spark, data_dir))


def current_owner_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently listed owner of each VIN."""
    return normalized.get_current_owners(read_clients(spark, data_dir))


def bridge_client_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table linking clients to the cars they own."""
    clients = read_clients(spark, data_dir)
    return normalized.build_client_car_bridge(
        clients, normalized.build_clients_table(clients)
    )


def bridge_task_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the task-employee bridge table, disambiguating shared last names by first initial."""
    return normalized.build_task_employee_bridge(
        *read_tables(spark, data_dir, "task_rows", "employees")
    )


def build_normalized_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the normalized tables and return their row counts."""
    root = new_output_folder(spark, "normalized")
    store = normalized.build_normalized_store(*read_shop_records(spark, data_dir), root)
    return count_rows(store.read_all())
