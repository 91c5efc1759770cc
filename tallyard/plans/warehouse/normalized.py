"""Normalized warehouse schema: four entity tables with primary keys, and two bridge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.text import drop_abbreviations, first_initial, split_full_name
from tallyard.operators.aggregates import distinct_with_first_position, last_per_key
from tallyard.operators.constraints import ForeignKey, require_keys
from tallyard.operators.ordered import with_row_number
from tallyard.operators.salting import salted_join_for
from tallyard.plans.warehouse.dimensions import EMPLOYEE_COLUMNS, dim_employee
from tallyard.plans.warehouse.orders import build_order_lines
from tallyard.sinks.store import TableStore
from tallyard.workspace import materialize, run_concurrently

PRIMARY_KEYS = {
    "tasks": ["id"],
    "clients": ["id"],
    "employees": ["emp_num"],
    "cars": ["vin"],
    "client_cars": ["client_id", "vin"],
    "task_employees": ["task_id", "emp_num"],
}
FOREIGN_KEYS = (
    ForeignKey("client_cars", "client_id", "clients", "id"),
    ForeignKey("client_cars", "vin", "cars", "vin"),
    ForeignKey("task_employees", "task_id", "tasks", "id"),
    ForeignKey("task_employees", "emp_num", "employees", "emp_num"),
)

_CAR_ATTRIBUTES = ("manufacturer", "model", "manufacture_year")


def build_clients_table(clients: DataFrame) -> DataFrame:
    """Return one client per non-empty passport, with the latest name and ids in first-seen order."""
    unique_clients = (
        clients.filter("passport != ''")
        .groupBy("passport")
        .agg(
            F.min("line_no").alias("line_no"),
            F.max_by("full_client_name", "line_no").alias("name"),
        )
    )
    return with_row_number(unique_clients, "id", "line_no").select(
        "id", *split_full_name("name"), "passport"
    )


def build_employees_table(employees: DataFrame) -> DataFrame:
    """Deduplicate by ``emp_num``. Records are unordered, so keep the highest ``coeff``, then name."""
    valid_employees = dim_employee(employees.dropna(subset=["emp_num"]))
    deduplicated = last_per_key(
        valid_employees, ["emp_num"], ["coeff", "last_name", "first_name", "patronymic"]
    )
    return deduplicated.select(*EMPLOYEE_COLUMNS)


def build_cars_table(tasks: DataFrame, clients: DataFrame) -> DataFrame:
    """Return one car per VIN, with each attribute's latest non-null value and a conflict flag."""
    car_records = tasks.select("vin", "row_no", *_CAR_ATTRIBUTES).unionByName(
        clients.select("vin"), allowMissingColumns=True
    )
    latest_values = (
        F.expr(f"max_by({c}, nvl2({c}, row_no, NULL)) AS {c}") for c in _CAR_ATTRIBUTES
    )
    conflict_sql = " OR ".join(
        f"min({c}) IS DISTINCT FROM max({c})" for c in _CAR_ATTRIBUTES
    )
    return (
        car_records.filter("vin != ''")
        .groupBy("vin")
        .agg(
            *latest_values,
            F.count("row_no").alias("task_count"),
            F.expr(conflict_sql).alias("conflicting"),
        )
    )


def get_current_owners(clients: DataFrame) -> DataFrame:
    """Return each VIN's last listed owner, with its line count and distinct owner count."""
    per_owner = (
        clients.filter("vin != ''")
        .groupBy("vin", "passport")
        .agg(
            F.max(F.struct("line_no", "full_client_name", "passport", "license")).alias(
                "last"
            ),
            F.count("*").alias("lines"),
        )
    )
    return (
        per_owner.groupBy("vin")
        .agg(
            F.max("last").alias("last"),
            F.sum("lines").alias("line_count"),
            F.expr("count_if(passport != '') AS owner_count"),
        )
        .select(
            *(
                "vin",
                "last.full_client_name",
                "last.passport",
                "last.license",
                "last.line_no",
            ),
            *("line_count", "owner_count"),
        )
    )


def build_client_car_bridge(clients: DataFrame, clients_table: DataFrame) -> DataFrame:
    """Link clients to their cars. ``clients_table`` is the output of ``build_clients_table``."""
    valid_clients = clients.filter("passport != '' AND vin != ''")
    ownership = distinct_with_first_position(
        valid_clients, ["passport", "vin"], "line_no"
    )
    join = salted_join_for(clients, ["passport"], deal_by=["line_no"])
    return join(
        ownership, clients_table.select("passport", "id"), ["passport"]
    ).selectExpr("id AS client_id", "vin", "passport", "line_no AS first_line_no")


def build_task_employee_bridge(tasks: DataFrame, employees: DataFrame) -> DataFrame:
    """Match tasks to candidate employees on surname and initial, falling back to surname only.

    The first join checks whether a task's initial has a match. The second then produces only
    the final pairs, which avoids generating candidates just to filter them out.
    """
    staff = employees.select(
        drop_abbreviations("last_name").alias("surname"),
        F.substring(drop_abbreviations("first_name"), 1, 1).alias("initial"),
        "emp_num",
    ).filter("surname != '' AND emp_num IS NOT NULL")
    join_keys = ["surname", "initial"]
    # Key each employee by their initial, and also by null for the surname-only fallback.
    exploded_staff = staff.selectExpr(
        "surname", "explode(array(initial, NULL)) AS initial", "emp_num"
    )
    staff_lookup = materialize(exploded_staff.distinct())
    staff_initials = (
        staff_lookup.select(*join_keys).distinct().withColumn("fits", F.lit(True))
    )
    task_mechanics = tasks.select(
        F.col("row_no").alias("task_id"),
        drop_abbreviations("master").alias("surname"),
        first_initial("master").alias("initial"),
    )
    join = salted_join_for(task_mechanics, ["surname"], deal_by=["task_id"])
    task_keys = join(task_mechanics, staff_initials, join_keys).selectExpr(
        "task_id", "surname", "if(fits, initial, NULL) AS initial"
    )
    return join(
        task_keys, staff_lookup, join_keys, "inner", match_nulls=True
    ).selectExpr("task_id", "emp_num", "initial IS NOT NULL AS by_initial")


def build_normalized_store(
    tasks: DataFrame, employees: DataFrame, clients: DataFrame, root: str
) -> TableStore:
    """Write the six tables, validate their key constraints, then commit them atomically."""
    store = TableStore(tasks.sparkSession, root)
    tasks_table = build_order_lines(tasks).selectExpr(
        "row_no AS id", "hours", "operation", "date", "price", "vin"
    )
    with store.transaction() as txn:

        def write_client_tables() -> None:
            clients_table = txn.replace("clients", build_clients_table(clients))
            txn.replace("client_cars", build_client_car_bridge(clients, clients_table))

        run_concurrently(
            store.spark,
            write_client_tables,
            lambda: txn.replace("tasks", tasks_table),
            lambda: txn.replace("employees", build_employees_table(employees)),
            lambda: txn.replace("cars", build_cars_table(tasks, clients)),
            lambda: txn.replace(
                "task_employees", build_task_employee_bridge(tasks, employees)
            ),
        )
        require_keys(txn.read_all(), PRIMARY_KEYS, FOREIGN_KEYS)
    return store
