"""The six dimension tables. Source spellings are preserved, and null is a valid member.

Builders that accept the ``existing`` rows of a stored dimension return only new members if given.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.text import split_full_name
from tallyard.operators.dimensions import build_latest_id_lookup, assign_surrogate_keys
from tallyard.operators.joins import join_on
from tallyard.operators.ordered import with_exclusive_prefix_sum
from tallyard.operators.salting import salted_join_for
from tallyard.plans.landing.staff import STAFF_FIELDS, clean_names
from tallyard.workspace import materialize

EMPLOYEE_COLUMNS = ("emp_num", "last_name", "first_name", "patronymic", "coeff")
CLIENT_KEY = ("passport", "license", "last_name", "first_name", "patronymic")


def prepare_employee_rows(employees: DataFrame) -> DataFrame:
    """Clean staff names and rename columns to match the dimension schema."""
    return clean_names(employees).withColumnRenamed("second_name", "patronymic")


def dim_employee(employees: DataFrame) -> DataFrame:
    """Clean and deduplicate staff records. An ``emp_num`` repeats if its records still differ."""
    return prepare_employee_rows(employees.select(*STAFF_FIELDS)).distinct()


def prepare_client_rows(clients: DataFrame) -> DataFrame:
    """Return ``line_no`` and the ``CLIENT_KEY`` columns for each client line."""
    return clients.select(
        "line_no", "passport", "license", *split_full_name("full_client_name")
    )


def dim_client(clients: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Return one row per passport, license and name, regardless of the number of cars owned."""
    members = assign_surrogate_keys(
        prepare_client_rows(clients), CLIENT_KEY, "line_no", existing
    )
    return members.select("id", *CLIENT_KEY)


def build_task_dimensions(tasks: DataFrame) -> dict[str, DataFrame]:
    """Build the manufacturer, model and operation dimensions and assign their ids in one pass."""
    grouping_sets = [["manufacturer"], ["manufacturer", "model"], ["operation"]]
    kind_sql = "CASE 0 WHEN grouping(model) THEN 'model' WHEN grouping(operation) THEN 'operation'"
    first_seen = tasks.groupingSets(
        grouping_sets, "manufacturer", "model", "operation"
    ).agg(
        F.expr(f"{kind_sql} ELSE 'manufacturer' END AS kind"),
        F.min("row_no").alias("row_no"),
    )
    ranked = materialize(
        with_exclusive_prefix_sum(first_seen, "earlier", F.lit(1), "row_no", ["kind"])
    )

    def select_dimension(name: str, *extra_columns: str) -> DataFrame:
        members = ranked.filter(F.col("kind") == name)
        return members.selectExpr(
            f"{name} AS name", "earlier + 1 AS id", *extra_columns
        )

    manufacturers = select_dimension("manufacturer")
    return {
        "dim_manufacturer": manufacturers,
        "dim_model": _with_manufacturer_id(
            select_dimension("model", "manufacturer"), manufacturers
        ),
        "dim_operation": select_dimension("operation"),
    }


def dim_manufacturer(tasks: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Return one row per distinct manufacturer."""
    return _build_name_dimension(tasks, "manufacturer", existing)


def dim_operation(tasks: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Return one row per distinct operation name."""
    return _build_name_dimension(tasks, "operation", existing)


def assign_model_ids(tasks: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Assign a surrogate ``id`` to each distinct model ``name`` and ``manufacturer`` pair."""
    models = tasks.selectExpr("row_no", "model AS name", "manufacturer")
    return assign_surrogate_keys(models, ["name", "manufacturer"], "row_no", existing)


def dim_model(tasks: DataFrame) -> DataFrame:
    """Return one row per model and manufacturer, with a foreign key to ``dim_manufacturer``."""
    return build_task_dimensions(tasks.withColumn("operation", F.lit("")))["dim_model"]


def find_new_models(
    tasks: DataFrame, manufacturers: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return ``dim_model`` rows for the models in ``tasks`` that are not in ``existing``."""
    manufacturer_lookup = manufacturers.selectExpr(
        "name AS manufacturer", "id AS manufacturer_id"
    )
    new_models = assign_model_ids(
        tasks, join_on(existing, manufacturer_lookup, ["manufacturer_id"])
    )
    return _with_manufacturer_id(new_models, manufacturers)


def dim_car(tasks: DataFrame, models: DataFrame) -> DataFrame:
    """Return one row per VIN, year and model, so a VIN can appear more than once.

    Models are joined on name only. If manufacturers share a model name, all its cars get the
    highest matching model id. ``dim_car_composite_key`` avoids this ambiguity.
    """
    cars = tasks.selectExpr("vin", "manufacture_year", "model AS name")
    ids_by_name = build_latest_id_lookup(models, "name", "model_id")
    join = salted_join_for(cars, ["name"], deal_by=["vin"])
    return join(cars.distinct(), ids_by_name, ["name"], match_nulls=True).drop("name")


def dim_car_composite_key(tasks: DataFrame, models: DataFrame) -> DataFrame:
    """Return cars with both the (name, manufacturer) model id and the name-only model id.

    ``models`` is the output of ``assign_model_ids``.
    """
    cars = tasks.selectExpr("vin", "manufacture_year", "model AS name", "manufacturer")
    ids_by_name = build_latest_id_lookup(models, "name", "name_only_model_id")
    model_lookup = join_on(models, ids_by_name, ["name"], match_nulls=True)
    join = salted_join_for(cars, ["name"], deal_by=["vin"])
    return join(
        cars.distinct(), model_lookup, ["name", "manufacturer"], match_nulls=True
    ).selectExpr("vin", "manufacture_year", "id AS model_id", "name_only_model_id")


def _with_manufacturer_id(models: DataFrame, manufacturers: DataFrame) -> DataFrame:
    manufacturer_lookup = manufacturers.selectExpr(
        "name AS manufacturer", "id AS manufacturer_id"
    )
    joined = join_on(models, manufacturer_lookup, ["manufacturer"], match_nulls=True)
    return joined.select("id", "name", "manufacturer_id")


def _build_name_dimension(
    tasks: DataFrame, column: str, existing: DataFrame | None
) -> DataFrame:
    names = tasks.selectExpr("row_no", f"{column} AS name")
    return assign_surrogate_keys(names, ["name"], "row_no", existing).select(
        "name", "id"
    )
