"""Revenue by car make, mechanic and client. Tasks are pre-aggregated before joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.dates import parse_day, sheet_month
from tallyard.functions.numbers import (
    all_digits_price,
    parse_hours,
    sum_money,
    sum_or_zero,
)
from tallyard.operators.joins import join_on
from tallyard.operators.salting import salted_join_for
from tallyard.plans.warehouse.orders import get_identifiable_staff, build_order_lines
from tallyard.workspace import materialize


def revenue_rollup(tasks: DataFrame) -> DataFrame:
    """Roll up task count, distinct cars and revenue by month, manufacturer and model."""
    hierarchy = ["month", "manufacturer", "model"]
    by_car = (
        tasks.withColumn("month", sheet_month("sheet_name"))
        .groupBy(*hierarchy, "vin")
        .agg(
            F.count("*").alias("task_count"),
            sum_money(all_digits_price("price_of_repair")).alias("revenue"),
        )
    )
    # Aggregate each level to one row per car first, so a plain count replaces a distinct count.
    grouping_sets = [[*hierarchy[:depth], "vin"] for depth in (3, 2, 1, 0)]
    level = """
        CASE WHEN grouping(model) = 0 THEN 'model'
             WHEN grouping(manufacturer) = 0 THEN 'manufacturer'
             WHEN grouping(month) = 0 THEN 'month'
             ELSE 'all' END AS level"""
    task_count = F.sum("task_count").alias("task_count")
    revenue = F.sum("revenue").alias("revenue")
    car_totals = by_car.groupingSets(grouping_sets, *hierarchy, "vin").agg(
        F.expr(level), task_count, revenue
    )
    # Emit a grand total row even when there are no tasks.
    zero_total = tasks.sparkSession.sql(
        "SELECT 'all' AS level, 0 AS task_count, 0 AS revenue"
    )
    return (
        car_totals.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", *hierarchy)
        .agg(task_count, F.count("vin").alias("car_count"), revenue)
    )


def employee_workload(tasks: DataFrame, employees: DataFrame) -> DataFrame:
    """Aggregate task count, hours and revenue per mechanic and month.

    Mechanics who share a surname are each credited with all tasks under that surname.
    """
    by_surname = (
        build_order_lines(tasks)
        .groupBy("surname", sheet_month("date").alias("month"))
        .agg(
            F.count("*").alias("task_count"),
            F.sum(parse_hours("hours")).alias("hours"),
            sum_money("price").alias("revenue"),
        )
    )
    staff = get_identifiable_staff(employees)
    surname_flags = staff.groupBy("surname").agg(F.expr("count(*) > 1 AS shared"))
    flagged_staff = materialize(join_on(staff, surname_flags, ["surname"]))
    return (
        join_on(by_surname, flagged_staff, ["surname"], "inner")
        .groupBy("emp_num", "month")
        .agg(
            F.sum("task_count").alias("task_count"),
            F.expr("sum(if(shared, task_count, 0)) AS shared_count"),
            sum_or_zero("hours").cast("decimal(18,2)").alias("hours"),
            F.sum("revenue").alias("revenue"),
        )
    )


def client_spend(tasks: DataFrame, clients: DataFrame) -> DataFrame:
    """Aggregate cars, tasks, visits, spend and first and last visit dates per passport.

    A visit is one car on one day. All of a car's tasks are attributed to each co-owner.
    """
    by_car = (
        build_order_lines(tasks)
        .groupBy("vin", parse_day("date").alias("day"))
        .agg(F.count("*").alias("tasks"), sum_money("price").alias("spend"))
        .groupBy("vin")
        .agg(
            F.sum("tasks").alias("tasks"),
            F.count("day").alias("visits"),
            F.sum("spend").alias("spend"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    client_cars = clients.filter("passport != ''").selectExpr(
        "passport", "nullif(vin, '') AS vin"
    )
    join = salted_join_for(client_cars, ["vin"], deal_by=["passport"])
    return (
        join(client_cars.distinct(), by_car, ["vin"])
        .groupBy("passport")
        .agg(
            F.count("vin").alias("car_count"),
            sum_or_zero("tasks").alias("task_count"),
            sum_or_zero("visits").alias("visit_count"),
            sum_or_zero("spend").alias("spend"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
