"""Join and lookup steps that resolve keys for tasks and names for facts."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import joins
from tallyard.operators.salting import SkewAwareLookup
from tallyard.plans.indicators.dictionaries import read_periods, with_road_name
from tallyard.plans.indicators.queries import read_facts, read_roads
from tallyard.plans.warehouse import dimensions, orders
from tallyard.plans.warehouse.queries import read_clients, read_shop_records
from tallyard.sources.tables import read_table


def join_cleaned_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each task to all staff records matching the surname in ``master``."""
    tasks, employees, _ = read_shop_records(spark, data_dir)
    return _join_all_matches(tasks, orders.build_staff_lookup(employees), "surname")


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join tasks to client lines on VIN, returning every matching passport."""
    tasks, _, clients = read_shop_records(spark, data_dir)
    return _join_all_matches(
        tasks, SkewAwareLookup(clients.select("vin", "passport"), "vin"), "vin"
    )


def build_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and license from the last client line for each passport."""
    clients = read_clients(spark, data_dir)
    return joins.build_lookup(
        clients, "passport", ["full_client_name", "license"], ["line_no"]
    )


def build_record_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each period's NAME to its other fields, rejecting duplicate NAME values within a file."""
    periods = read_periods(
        spark, read_table(spark, data_dir, "period_files")
    ).quarantine()
    return periods.selectExpr("code AS name", "to_json(cells) AS record")


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each fact's road name; null if the road is missing from the lookup table."""
    facts = read_facts(spark, data_dir).select("row_no", "dor_id")
    return with_road_name(facts, read_roads(spark, data_dir)).drop("road_code")


def resolve_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the ``operation_id`` surrogate key for each task."""
    tasks = read_table(spark, data_dir, "task_rows")
    join = orders.build_salted_order_join(orders.build_order_lines(tasks))
    keyed_tasks = orders.with_operation_id(tasks, dimensions.dim_operation(tasks), join)
    return keyed_tasks.select("row_no", "operation_id")


def resolve_two_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each task's client IDs with a two-hop lookup: VIN to passport to client ID."""
    tasks, _, clients = read_shop_records(spark, data_dir)
    owner_lookup = orders.build_owner_lookup(clients, dimensions.dim_client(clients))
    return _join_all_matches(tasks, owner_lookup, "vin")


def _join_all_matches(tasks: DataFrame, lookup: SkewAwareLookup, key: str) -> DataFrame:
    order_lines = orders.build_order_lines(tasks)
    return lookup.join_to(
        order_lines.select("row_no", key), orders.build_salted_order_join(order_lines)
    )
