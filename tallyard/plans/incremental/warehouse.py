"""Incremental loads into a published warehouse, with cost proportional to the batch size."""

from pyspark.sql import DataFrame

from tallyard.operators.dimensions import build_latest_id_lookup
from tallyard.operators.joins import broadcast_if_small, join_on, probe_join
from tallyard.operators.salting import SkewAwareLookup, join_lookup
from tallyard.plans.landing.clients import parse_clients
from tallyard.plans.landing.staff import read_staff
from tallyard.plans.landing.tasks import read_task_rows
from tallyard.plans.warehouse import dimensions, orders
from tallyard.plans.warehouse.build import OWNER_LOOKUP, STAFF_LOOKUP
from tallyard.sinks.store import TableStore, Transaction
from tallyard.sources.files import Source, read_files
from tallyard.sources.fixed_width import read_lines
from tallyard.workspace import materialize


def append_workbooks(
    store: TableStore,
    workbooks: Source,
    staff: Source | None = None,
    clients: Source | None = None,
) -> dict[str, DataFrame]:
    """Load unprocessed workbooks in a single commit and return the inserted rows by table.

    The result matches a full rebuild over the existing tasks followed by the new ones: surrogate
    keys are stable, new dimension members continue the sequence, and existing facts are unchanged.
    ``seen_workbooks`` tracks files by name and content, so a corrected file is loaded again.

    Tasks are joined to the stored mechanics and owners. Pass ``staff`` or ``clients`` to insert
    new ones first; existing facts keep their foreign keys.
    """
    files = read_files(store.spark, workbooks)
    if "seen_workbooks" in store.names():
        files = files.unseen(store.read("seen_workbooks"))
    intake = read_task_rows(store.spark, files).materialized()
    with store.transaction() as txn:
        if staff is not None:
            _add_staff(txn, staff)
        if clients is not None:
            _add_clients(txn, clients)
        car_inserts, order_inserts, *_ = txn.together(
            lambda: _add_cars(txn, intake.records),
            lambda: _add_orders(txn, intake.records),
            lambda: txn.append("seen_workbooks", intake.fingerprints),
            lambda: txn.append("quarantine_workbooks", intake.rejected),
        )
    return car_inserts | order_inserts


def _add_staff(txn: Transaction, source: Source) -> None:
    intake = read_staff(txn.spark, source)
    txn.together(
        lambda: txn.append_new("dim_employee", dimensions.dim_employee(intake.records)),
        lambda: txn.append_new(
            STAFF_LOOKUP, orders.select_staff_surnames(intake.records)
        ),
        lambda: txn.append_new(
            "quarantine_staff", intake.rejected, ["file_name", "body"]
        ),
    )


def _add_clients(txn: Transaction, source: Source) -> None:
    clients = materialize(parse_clients(read_lines(txn.spark, source)))
    txn.append("dim_client", dimensions.dim_client(clients, txn.read("dim_client")))
    owners = orders.build_owner_rows(clients, txn.read("dim_client"))
    txn.append_new(OWNER_LOOKUP, owners, ["vin", "passport"])


def _add_cars(txn: Transaction, tasks: DataFrame) -> dict[str, DataFrame]:
    existing_models = txn.read("dim_model")
    new_manufacturers = txn.append(
        "dim_manufacturer",
        dimensions.dim_manufacturer(tasks, txn.read("dim_manufacturer")),
    )
    new_models = txn.append(
        "dim_model",
        dimensions.find_new_models(
            tasks, txn.read("dim_manufacturer"), existing_models
        ),
    )
    incoming_cars = materialize(dimensions.dim_car(tasks, txn.read("dim_model")))
    shard = txn.spread("dim_car", incoming_cars, ["model_id"])

    # When a new model reuses a name, remap the previous model's stored cars to the new model ID.
    matched_models = join_on(
        build_latest_id_lookup(existing_models, "name", "model_id"),
        build_latest_id_lookup(new_models, "name", "successor"),
        ["name"],
        "inner",
        match_nulls=True,
    )
    id_mapping = materialize(matched_models.drop("name"))
    if not id_mapping.isEmpty():
        stored_cars = txn.read_shards("dim_car", id_mapping, shard)
        affected_cars = join_lookup(
            stored_cars, id_mapping, "model_id", ["vin"]
        ).filter("successor IS NOT NULL")
        txn.delete("dim_car", id_mapping, ["model_id"], shard)
        remapped_cars = affected_cars.select("vin", "manufacture_year", "successor")
        incoming_cars = materialize(incoming_cars.union(remapped_cars).distinct())
    stored_cars = txn.read_shards("dim_car", incoming_cars, shard)
    txn.append(
        "dim_car",
        probe_join(incoming_cars, stored_cars, incoming_cars.columns, "left_anti"),
        shard,
    )
    return {"dim_manufacturer": new_manufacturers, "dim_model": new_models}


def _add_orders(txn: Transaction, tasks: DataFrame) -> dict[str, DataFrame]:
    def build_batch_owner_lookup() -> SkewAwareLookup:
        vins = broadcast_if_small(materialize(tasks.select("vin").distinct()))
        batch_owners = txn.read(OWNER_LOOKUP).join(vins, "vin", "left_semi")
        return SkewAwareLookup(batch_owners.select("vin", "client_id"), "vin")

    new_operations, staff_lookup, owner_lookup = txn.together(
        lambda: txn.append(
            "dim_operation", dimensions.dim_operation(tasks, txn.read("dim_operation"))
        ),
        lambda: SkewAwareLookup(txn.read(STAFF_LOOKUP), "surname", match_nulls=True),
        build_batch_owner_lookup,
    )
    facts = orders.fact_order(
        tasks, staff_lookup, owner_lookup, txn.read("dim_operation")
    )
    return {
        "dim_operation": new_operations,
        "fact_order": txn.append("fact_order", facts),
    }
