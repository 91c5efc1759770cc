"""Streaming jobs for shop data. Each function returns a writer for tables in ``root``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyard.functions.numbers import sum_money
from tallyard.functions.text import matches
from tallyard.operators.aggregates import distinct_with_first_position
from tallyard.operators.columns import union_by_name
from tallyard.operators.joins import probe_join
from tallyard.operators.ordered import with_row_number
from tallyard.plans.landing.clients import PASSPORT_PATTERN, VIN_PATTERN, parse_clients
from tallyard.plans.landing.tasks import conform_tasks
from tallyard.plans.warehouse import dimensions, orders
from tallyard.plans.warehouse.dimensions import CLIENT_KEY
from tallyard.sinks.store import Transaction
from tallyard.sources.workbooks import read_workbooks, sheets
from tallyard.streaming.runner import build_transactional_writer, with_empty_files
from tallyard.workspace import materialize


def land_clients(lines: DataFrame, root: str) -> DataStreamWriter:
    """Append parsed clients to ``landed``, or to ``quarantine`` if passport or VIN is invalid."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        is_valid = matches("passport", PASSPORT_PATTERN) & matches("vin", VIN_PATTERN)
        txn.together(
            lambda: txn.append("landed", batch_df.filter(is_valid)),
            lambda: txn.append("quarantine", batch_df.filter(~is_valid)),
        )

    return build_transactional_writer(parse_clients(lines), root, process_batch)


def take_in_workbooks(workbooks: DataFrame, root: str) -> DataStreamWriter:
    """Ingest workbooks into ``tasks``, quarantine bad files and log all files to ``intake_log``."""

    def process_batch(files: DataFrame, txn: Transaction) -> None:
        files = with_empty_files(files, workbooks, txn, "quarantine")
        read_result = read_workbooks(txn.spark, files)
        tasks, rejected = txn.together(
            lambda: txn.append("tasks", conform_tasks(read_result.records)),
            lambda: txn.append("quarantine", read_result.rejected),
        )
        audit_rows = union_by_name(
            [
                rejected.selectExpr("file_no", "file_name", "true AS rejected"),
                sheets(read_result.records).select("file_no", "file_name", "sheet_no"),
                tasks.select("file_no", "sheet_row", "price_of_repair"),
            ]
        )
        intake_log = audit_rows.groupBy("file_no").agg(
            F.max("file_name").alias("file_name"),
            F.expr("if(bool_or(rejected), 'rejected', 'loaded') AS status"),
            F.count("sheet_no").cast("int").alias("sheet_count"),
            F.count("sheet_row").alias("row_count"),
            sum_money("price_of_repair").alias("price_total"),
        )
        txn.append("intake_log", intake_log)

    return build_transactional_writer(workbooks, root, process_batch)


def maintain_dim_client(lines: DataFrame, root: str) -> DataStreamWriter:
    """Upsert clients into ``dim_client``, giving new members sequential, stable surrogate keys.

    The table is sharded by a hash of the natural key. New members are appended, and a shard is
    rewritten only when an existing member arrives with an earlier line number.
    """
    columns = ("first_line_no", "id", *CLIENT_KEY)

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        member_count = txn.note("members", 0)
        deduplicated = distinct_with_first_position(batch_df, CLIENT_KEY, "line_no")
        incoming = materialize(
            deduplicated.selectExpr("line_no", "bigint(NULL)", *CLIENT_KEY).toDF(
                *columns
            )
        )
        shard = txn.spread("dim_client", incoming, CLIENT_KEY)
        existing = txn.read_shards("dim_client", incoming, shard).toDF(
            "known", *columns[1:]
        )
        joined = probe_join(incoming.drop("id"), existing, CLIENT_KEY, "left")
        changes = materialize(joined.filter("id IS NULL OR first_line_no < known"))
        new_members = changes.filter("id IS NULL").drop("id")
        updates = changes.filter("id IS NOT NULL")
        inserts = materialize(
            with_row_number(new_members, "id", "first_line_no", start=member_count + 1)
        )
        txn.delete("dim_client", updates, ["id"], shard)
        txn.append("dim_client", inserts.unionByName(updates).select(*columns), shard)
        txn.set_note("members", member_count + inserts.count())

    return build_transactional_writer(
        dimensions.prepare_client_rows(parse_clients(lines)), root, process_batch
    )


def append_order_facts(
    tasks: DataFrame, employees: DataFrame, clients: DataFrame, root: str
) -> DataStreamWriter:
    """Join tasks to static employee and parsed client tables and append them to ``fact_order``."""
    staff_lookup = orders.build_staff_lookup(employees)
    owner_lookup = orders.build_owner_lookup(clients, dimensions.dim_client(clients))
    columns = (
        "row_no",
        "client_id",
        "operation",
        "emp_num",
        "vin",
        "date",
        "hours",
        "price",
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        salted_join = orders.build_salted_order_join(batch_df)
        facts = owner_lookup.join_to(
            staff_lookup.join_to(batch_df, salted_join), salted_join
        )
        txn.append("fact_order", facts.select(*columns))

    return build_transactional_writer(
        orders.build_order_lines(tasks), root, process_batch
    )
