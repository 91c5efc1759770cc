"""Repair-shop analytics queries over a directory of base tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.analytics import operations, revenue, sketches
from tallyard.plans.warehouse.queries import read_clients
from tallyard.sinks.datasets import write_parquet
from tallyard.sources.tables import read_table, read_tables
from tallyard.workspace import new_output_folder


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by manufacturer and model, with subtotals."""
    return revenue.revenue_rollup(read_table(spark, data_dir, "task_rows"))


def employee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task count, hours and revenue per mechanic and month."""
    return revenue.employee_workload(
        *read_tables(spark, data_dir, "task_rows", "employees")
    )


def client_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return car count, visit count, spend and recency per client."""
    tasks = read_table(spark, data_dir, "task_rows")
    return revenue.client_spend(tasks, read_clients(spark, data_dir))


def repeat_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cars that returned for the same operation within 30 days."""
    return operations.repeat_repairs(read_table(spark, data_dir, "task_rows"))


def top_operations_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent operations for each model."""
    return operations.top_operations(read_table(spark, data_dir, "task_rows"))


def operation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of operations that co-occur in a visit."""
    return operations.operation_pairs(read_table(spark, data_dir, "task_rows"))


def approx_distinct_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist monthly sketches and estimate the distinct cars serviced per month and overall."""
    monthly = sketches.monthly_car_sketches(read_table(spark, data_dir, "task_rows"))
    stored = write_parquet(monthly, new_output_folder(spark, "car-sketches"))
    return sketches.estimate_cars_per_month(stored).unionByName(
        sketches.estimate_cars_in_period(stored, "all")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for each operation."""
    return sketches.price_quantiles(read_table(spark, data_dir, "task_rows"))
