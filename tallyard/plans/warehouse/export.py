"""Export the warehouse as one self-contained workbook per business date."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyard.operators.dimensions import build_latest_id_lookup
from tallyard.operators.joins import join_on
from tallyard.operators.salting import salted_join_for
from tallyard.sinks.workbooks import Sheet, export_workbooks
from tallyard.workspace import materialize

# Sheet name and column headers for each table, in tab order.
SHEETS = {
    "dim_employee": (
        "DIM_Мастер",
        {
            "emp_num": "emp_num",
            "last_name": "фамилия",
            "first_name": "имя",
            "patronymic": "отчество",
            "coeff": "коэффициент",
        },
    ),
    "dim_client": (
        "DIM_Клиент",
        {
            "id": "id",
            "passport": "паспорт",
            "license": "вод_удостоверение",
            "last_name": "фамилия",
            "first_name": "имя",
            "patronymic": "отчество",
        },
    ),
    "dim_manufacturer": ("DIM_Производитель", {"name": "наименование", "id": "id"}),
    "dim_model": (
        "DIM_Модель",
        {"id": "id", "name": "наименование", "manufacturer_id": "производитель"},
    ),
    "dim_car": (
        "DIM_Автомобиль",
        {"vin": "vin", "manufacture_year": "год_выпуска", "model_id": "модель"},
    ),
    "dim_operation": ("DIM_Операция", {"name": "наименование", "id": "id"}),
    "fact_order": (
        "FACT_Заказ",
        {
            "client_id": "id_клиент",
            "operation_id": "id_операция",
            "emp_num": "emp_num",
            "vin": "vin_автомобиля",
            "date": "дата",
            "hours": "кол-во часов",
            "price": "цена ремонта",
        },
    ),
}


def split_by_date(
    warehouse: Mapping[str, DataFrame], tasks: DataFrame
) -> dict[str, DataFrame]:
    """Return each table's rows once per date that references them, with the date as ``workbook``.

    Facts reference cars only by VIN, so ``tasks`` determines which car rows belong to each date.
    """

    def get_referenced_rows(
        df: DataFrame, foreign_key: str, table: str, key: str = "id"
    ) -> DataFrame:
        referenced_keys = df.selectExpr(
            "workbook", f"{foreign_key} AS {key}"
        ).distinct()
        return join_on(referenced_keys, warehouse[table], [key], "inner")

    facts = warehouse["fact_order"].selectExpr("date AS workbook", "*")
    task_cars = tasks.selectExpr(
        "sheet_name AS workbook", "vin", "manufacture_year", "model AS name"
    )
    model_ids = build_latest_id_lookup(warehouse["dim_model"], "name", "model_id")
    join = salted_join_for(task_cars, ["name"], deal_by=["vin", "workbook"])
    cars = materialize(
        join(task_cars.distinct(), model_ids, ["name"], match_nulls=True).drop("name")
    )
    models = get_referenced_rows(cars, "model_id", "dim_model")
    return {
        "dim_employee": get_referenced_rows(
            facts, "emp_num", "dim_employee", key="emp_num"
        ),
        "dim_client": get_referenced_rows(facts, "client_id", "dim_client"),
        "dim_manufacturer": get_referenced_rows(
            models, "manufacturer_id", "dim_manufacturer"
        ),
        "dim_model": models,
        "dim_car": cars,
        "dim_operation": get_referenced_rows(facts, "operation_id", "dim_operation"),
        "fact_order": facts,
    }


def export_warehouse(
    warehouse: Mapping[str, DataFrame], tasks: DataFrame, output_dir: str
) -> DataFrame:
    """Write the seven-sheet workbooks, preserving warehouse ids, and return one row per sheet."""
    dated_tables = split_by_date(warehouse, tasks)
    sheets = [
        Sheet(
            sheet_name,
            dated_tables[table].select("workbook", *headers),
            order_by=["id" if "id" in headers else next(iter(headers))],
            headings=headers,
        )
        for table, (sheet_name, headers) in SHEETS.items()
    ]
    return export_workbooks(sheets, output_dir).withColumnRenamed("workbook", "date")
