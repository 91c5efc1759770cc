"""The order fact table: tasks with foreign keys to their operation, mechanic and car owner.

Tasks join to mechanics on surname and to clients on VIN. Neither join key is unique, so
``fact_order`` fans out to one row per matching employee and client line, duplicating prices.
``fact_order_many_to_one`` keeps one row per task and reports the match counts instead.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.numbers import all_digits_price
from tallyard.functions.text import drop_abbreviations
from tallyard.operators.dimensions import build_latest_id_lookup
from tallyard.operators.joins import join_on
from tallyard.operators.salting import Join, SkewAwareLookup, Store, salted_join_for
from tallyard.workspace import materialize

FACT_COLUMNS = ("client_id", "operation_id", "emp_num", "vin", "date", "hours", "price")


def build_order_lines(tasks: DataFrame) -> DataFrame:
    """Select the fact table's source columns, stripping initials from the mechanic's ``surname``."""
    return tasks.select(
        "row_no",
        drop_abbreviations("master").alias("surname"),
        "vin",
        "operation",
        F.col("sheet_name").alias("date"),
        F.col("number_of_hours").alias("hours"),
        all_digits_price("price_of_repair").alias("price"),
    )


def build_salted_order_join(order_lines: DataFrame) -> Join:
    """Return a join function for order lines that salts skewed operations, surnames and VINs."""
    return salted_join_for(
        order_lines, ["operation", "surname", "vin"], deal_by=["row_no"]
    )


def select_staff_surnames(employees: DataFrame) -> DataFrame:
    """Select ``surname`` and ``emp_num`` for each staff record."""
    return employees.select(drop_abbreviations("last_name").alias("surname"), "emp_num")


def get_identifiable_staff(employees: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-empty ``surname`` and non-null ``emp_num``."""
    return (
        select_staff_surnames(employees)
        .filter("surname != '' AND emp_num IS NOT NULL")
        .distinct()
    )


def build_staff_lookup(
    employees: DataFrame, store: Store = materialize
) -> SkewAwareLookup:
    """Build a null-safe lookup from surname to ``emp_num``, with one row per staff record."""
    return SkewAwareLookup(
        select_staff_surnames(employees), "surname", match_nulls=True, store=store
    )


def build_owner_rows(clients: DataFrame, dim_client: DataFrame) -> DataFrame:
    """Return each client line's ``vin``, ``passport`` and that passport's highest ``client_id``."""
    client_ids = build_latest_id_lookup(dim_client, "passport", "client_id")
    join = salted_join_for(clients, ["passport"], deal_by=["line_no"])
    return join(clients, client_ids, ["passport"], match_nulls=True).select(
        "vin", "passport", "client_id"
    )


def build_owner_lookup(
    clients: DataFrame, dim_client: DataFrame, store: Store = materialize
) -> SkewAwareLookup:
    """Build an owner lookup by VIN. Resolving passports first avoids an extra fact table shuffle."""
    owner_rows = build_owner_rows(clients, dim_client)
    return SkewAwareLookup(
        owner_rows, "vin", store=lambda df: store(df).drop("passport")
    )


def with_operation_id(
    order_lines: DataFrame, dim_operation: DataFrame, join: Join
) -> DataFrame:
    """Add ``operation_id`` using a null-safe join, so null operations also get an id."""
    operation_ids = dim_operation.selectExpr("name AS operation", "id AS operation_id")
    return join(order_lines, operation_ids, ["operation"], match_nulls=True)


def fact_order(
    tasks: DataFrame,
    staff_lookup: SkewAwareLookup,
    owner_lookup: SkewAwareLookup,
    dim_operation: DataFrame,
) -> DataFrame:
    """Return one row per task, staff match and owner match, retaining unmatched tasks."""
    order_lines = build_order_lines(tasks)
    join = build_salted_order_join(order_lines)
    enriched_lines = with_operation_id(order_lines, dim_operation, join)
    return owner_lookup.join_to(
        staff_lookup.join_to(enriched_lines, join), join
    ).select(*FACT_COLUMNS)


def fact_order_many_to_one(
    tasks: DataFrame,
    employees: DataFrame,
    clients: DataFrame,
    dim_client: DataFrame,
    dim_operation: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Return exactly one row per task, setting mechanic and owner keys only for unique matches.

    If ``strict`` is set, evaluating the result fails when any task has multiple matches.
    """
    mechanics = _resolve_unique_match(
        get_identifiable_staff(employees), "surname", "emp_num", "employee_matches"
    )
    ownership = (
        clients.filter("vin != '' AND passport != ''")
        .select("vin", "passport")
        .distinct()
    )
    # Resolve passports to ids before nulling out ambiguous owners, to avoid joining on null keys.
    passport_join = salted_join_for(clients, ["passport"], deal_by=["vin"])
    resolved = passport_join(
        ownership,
        build_latest_id_lookup(dim_client, "passport", "client_id"),
        ["passport"],
    )
    owners = _resolve_unique_match(resolved, "vin", "client_id", "owner_matches")
    order_lines = build_order_lines(tasks)
    join = build_salted_order_join(order_lines)
    enriched_lines = with_operation_id(order_lines, dim_operation, join)
    count_columns = ["employee_matches", "owner_matches"]
    facts = join(join(enriched_lines, mechanics, ["surname"]), owners, ["vin"]).fillna(
        0, count_columns
    )
    if strict:
        message = F.format_string(
            "Task %d matches several employees or owners", "row_no"
        )
        facts = facts.filter(
            F.assert_true(F.greatest(*count_columns) <= 1, message).isNull()
        )
    return facts.select("row_no", *FACT_COLUMNS, *count_columns)


def flatten_orders(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize each fact into one wide row. Ambiguous matches yield nulls, not extra rows."""
    clients = warehouse["dim_client"].selectExpr(
        "id AS client_id", "passport", "last_name AS client_last_name"
    )
    operations = warehouse["dim_operation"].selectExpr(
        "id AS operation_id", "name AS operation"
    )
    employees = (
        warehouse["dim_employee"]
        .groupBy("emp_num")
        .agg(
            F.count("*").alias("records"),
            F.first("last_name").alias("employee_last_name"),
            F.first("coeff").alias("coeff"),
        )
        .filter("records = 1")
    )
    cars = (
        warehouse["dim_car"]
        .groupBy("vin")
        .agg(
            F.expr("if(min(model_id) = max(model_id), min(model_id), NULL) AS model_id")
        )
    )
    models = join_on(
        warehouse["dim_model"].selectExpr(
            "id AS model_id", "name AS model", "manufacturer_id"
        ),
        warehouse["dim_manufacturer"].selectExpr(
            "id AS manufacturer_id", "name AS manufacturer"
        ),
        ["manufacturer_id"],
    )
    dimensions_by_key = {
        "client_id": clients,
        "vin": join_on(cars, materialize(models), ["model_id"], "inner"),
        "emp_num": employees,
        "operation_id": operations,
    }
    orders = warehouse["fact_order"]
    join = salted_join_for(
        orders, ["vin", "client_id", "emp_num", "operation_id"], FACT_COLUMNS
    )
    for join_key, dimension in dimensions_by_key.items():
        orders = join(orders, dimension, [join_key])
    return orders.select(
        *("date", "vin", "emp_num", "hours", "price"),
        *("passport", "client_last_name", "operation"),
        *("employee_last_name", "coeff", "model", "manufacturer"),
    )


def _resolve_unique_match(
    df: DataFrame, key: str, value_column: str, count_column: str
) -> DataFrame:
    return df.groupBy(key).agg(
        F.count("*").alias(count_column),
        F.expr(f"if(count(*) = 1, min({value_column}), NULL) AS {value_column}"),
    )
