"""Build all seven warehouse tables and publish them atomically."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.salting import SkewAwareLookup
from tallyard.plans.landing.clients import parse_clients
from tallyard.plans.landing.staff import read_staff
from tallyard.plans.landing.tasks import read_task_rows
from tallyard.plans.warehouse import dimensions, orders
from tallyard.plans.warehouse.export import export_warehouse
from tallyard.sinks.store import TableStore
from tallyard.sources.files import Source
from tallyard.sources.fixed_width import read_lines
from tallyard.workspace import SaveFn, materialize, run_concurrently, save_temporarily

WAREHOUSE_TABLES = (
    "dim_employee",
    "dim_client",
    "dim_manufacturer",
    "dim_model",
    "dim_car",
    "dim_operation",
    "fact_order",
)
STAFF_LOOKUP = "lookup_staff"
OWNER_LOOKUP = "lookup_owners"


def build_tables(
    tasks: DataFrame,
    employees: DataFrame,
    clients: DataFrame,
    save: SaveFn = save_temporarily,
) -> dict[str, DataFrame]:
    """Build each table once from its saved upstream tables, and return them keyed by name.

    The staff and owner lookups are also saved for reuse by later loads.
    """
    spark, tables = tasks.sparkSession, {}

    def save_table(name: str, df: DataFrame) -> DataFrame:
        tables[name] = save(name, df)
        return tables[name]

    def save_client_tables() -> SkewAwareLookup:
        dim_client = save_table("dim_client", dimensions.dim_client(clients))
        return orders.build_owner_lookup(
            clients, dim_client, partial(save, OWNER_LOOKUP)
        )

    def save_task_dimensions() -> None:
        task_dimensions = dimensions.build_task_dimensions(tasks)
        run_concurrently(
            spark, *(partial(save_table, *table) for table in task_dimensions.items())
        )

    owner_lookup, staff_lookup, *_ = run_concurrently(
        spark,
        save_client_tables,
        lambda: orders.build_staff_lookup(employees, partial(save, STAFF_LOOKUP)),
        save_task_dimensions,
        lambda: save_table("dim_employee", dimensions.dim_employee(employees)),
    )
    operations = tables["dim_operation"]
    run_concurrently(
        spark,
        lambda: save_table(
            "fact_order",
            orders.fact_order(tasks, staff_lookup, owner_lookup, operations),
        ),
        lambda: save_table("dim_car", dimensions.dim_car(tasks, tables["dim_model"])),
    )
    return {name: tables[name] for name in WAREHOUSE_TABLES}


def build_warehouse(
    spark: SparkSession,
    client_source: Source,
    staff_source: Source,
    workbook_source: Source,
    root: str,
    export_dir: str | None = None,
) -> TableStore:
    """Rebuild the warehouse from the three raw sources and publish it in one atomic commit.

    Readers see either the old tables or the new ones, never a mix. Surrogate keys are regenerated
    on every run but are deterministic for the same input. Unreadable files go to the
    ``quarantine_*`` tables. If ``export_dir`` is set, the tables are also exported as workbooks.
    """
    clients, employees, tasks = run_concurrently(
        spark,
        lambda: materialize(parse_clients(read_lines(spark, client_source))),
        lambda: read_staff(spark, staff_source),
        lambda: read_task_rows(spark, workbook_source).materialized(),
    )
    audit_tables = {
        "seen_workbooks": tasks.fingerprints,
        "quarantine_workbooks": tasks.rejected,
        "quarantine_staff": employees.rejected,
    }
    store = TableStore(spark, root)
    with store.transaction() as txn:
        txn.together(
            lambda: build_tables(
                tasks.records, employees.records, clients, txn.replace
            ),
            lambda: txn.replace_all(audit_tables),
        )
    if export_dir:
        export_warehouse(store.read_all(WAREHOUSE_TABLES), tasks.records, export_dir)
    return store
