"""Audit table relationships for duplicate keys, unmatched references and join fan-out."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.numbers import sum_money, sum_or_zero
from tallyard.operators.columns import stack_tables
from tallyard.operators.constraints import profile_key
from tallyard.operators.joins import join_on
from tallyard.plans.warehouse.orders import (
    build_salted_order_join,
    build_order_lines,
    select_staff_surnames,
)

# The warehouse schema and lookups assume these keys are unique, but the load does not enforce it.
EXPECTED_UNIQUE_KEYS = {
    "dim_employee": ["emp_num"],
    "dim_client": ["passport"],
    "dim_model": ["name"],
    "dim_car": ["vin"],
    "fact_order": ["client_id", "operation_id", "emp_num", "vin"],
}


def check_warehouse_keys(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Profile null and duplicate keys for each table in ``EXPECTED_UNIQUE_KEYS``."""
    profiles = {
        name: profile_key(warehouse[name], key)
        for name, key in EXPECTED_UNIQUE_KEYS.items()
    }
    return stack_tables(profiles, "table_name")


def find_unmatched_values(
    tasks: DataFrame, employees: DataFrame, clients: DataFrame
) -> DataFrame:
    """Find ``master`` surnames with no matching employee and VINs with no matching client."""
    order_lines = build_order_lines(tasks)

    def find_unmatched(reference: DataFrame, column: str) -> DataFrame:
        value_counts = order_lines.groupBy(F.col(column).alias("value")).agg(
            F.count("*").alias("task_count"), F.min("row_no").alias("first_row_no")
        )
        return join_on(
            value_counts.dropna(),
            reference.toDF("value").distinct(),
            ["value"],
            "left_anti",
        )

    unmatched = {
        "master": find_unmatched(
            select_staff_surnames(employees).select("surname"), "surname"
        ),
        "vin": find_unmatched(clients.select("vin"), "vin"),
    }
    return stack_tables(unmatched, "kind")


def reconcile_fact_totals(
    tasks: DataFrame, employees: DataFrame, clients: DataFrame
) -> DataFrame:
    """Reconcile daily row counts and revenue between the tasks and the order fact table.

    Each task is weighted by its join fan-out, so the fact table does not need to be built.
    """
    staff_counts = (
        select_staff_surnames(employees)
        .groupBy("surname")
        .count()
        .toDF("surname", "staff")
    )
    owner_counts = clients.groupBy("vin").count().toDF("vin", "owners")
    order_lines = build_order_lines(tasks)
    join = build_salted_order_join(order_lines)
    with_staff_counts = join(order_lines, staff_counts, ["surname"], match_nulls=True)
    weighted = join(with_staff_counts, owner_counts, ["vin"]).selectExpr(
        "date", "price", "coalesce(staff, 1) * coalesce(owners, 1) AS weight"
    )
    weighted_price = F.expr("cast(price AS decimal(19)) * cast(weight AS decimal(18))")
    return weighted.groupBy("date").agg(
        F.count("*").alias("task_count"),
        sum_money("price").alias("task_total"),
        F.sum("weight").alias("fact_count"),
        sum_or_zero(weighted_price).alias("fact_total"),
        F.count_if(F.col("weight") > 1).alias("multiplied_tasks"),
    )
