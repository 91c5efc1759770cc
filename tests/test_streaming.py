"""Test that streaming jobs match their batch results after recovering from two injected failures."""

from collections.abc import Callable
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallyard.plans.indicators import sql as indicators_sql
from tallyard.plans.indicators.queries import read_roads
from tallyard.plans.warehouse import sql as warehouse_sql
from tallyard.plans.warehouse.queries import read_shop_records
from tallyard.sinks.store import TableStore
from tallyard.streaming import indicators, shops, sql
from tallyard.streaming.runner import run_available_now, read_file_inbox, read_inbox
from tests.support import files
from tests.support.plans import executed_plans, count_scratch_scans
from tests.support.stops import stopped
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    create_database,
    create_dataframe,
    settings,
    collect_tuples,
)


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Stream a table through a job in three batches and return a store snapshot for each."""

    def run_batches(
        table: str, job: Callable, order: tuple = (2, 0, 1)
    ) -> list[TableStore]:
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        rows = rows.sort_by(rows.column_names[0])
        batch_size = -(-len(rows) // 3)
        inbox = tmp_path / "inbox"
        root = str(tmp_path / "tables")
        inbox.mkdir()

        def restart_stream() -> None:
            run_available_now(job(read_inbox(spark, str(inbox), table), root))

        snapshots = []
        for batch_index, failure_point in zip(order, (None, "before", "after")):
            pq.write_table(
                rows.slice(batch_index * batch_size, batch_size),
                inbox / f"{batch_index}.parquet",
            )
            if failure_point:
                with stopped(failure_point):
                    restart_stream()
            restart_stream()
            snapshots.append(TableStore(spark, root))
        return snapshots

    return run_batches


def test_land_clients(deliver, awkward_dir):
    *_, store = deliver("client_lines", shops.land_clients)
    for name in ("landed", "quarantine"):
        expected_sql = f"""
            SELECT * EXCLUDE (destination) FROM ({sql.ROUTED_CLIENTS})
            WHERE destination = '{name}'"""
        assert_matches_sql(store.read(name), create_database(awkward_dir), expected_sql)


def test_stream_with_new_checkpoint_fails_instead_of_skipping_batches(
    spark, deliver, tmp_path
):
    *_, store = deliver("client_lines", shops.land_clients, order=(0,))
    lines_df = read_inbox(spark, str(tmp_path / "inbox"), "client_lines")
    new_writer = shops.land_clients(lines_df, store.root).option(
        "checkpointLocation", str(tmp_path / "new")
    )
    with pytest.raises(Exception, match="checkpoint is gone"):
        run_available_now(new_writer)


def test_workbook_ingestion(deliver, awkward_dir):
    *_, store = deliver("task_workbooks", shops.take_in_workbooks)
    expected_tasks = [
        (*t[:7], files.price(t[7]), *t[8:]) for t in files.read_raw_tasks(awkward_dir)
    ]
    expected_log = []
    for file_no, name, body in files.delivered(awkward_dir, "task_workbooks"):
        sheets = files.read_workbook(body) or {}
        prices = [task[7] or 0 for task in expected_tasks if task[0] == file_no]
        status = "loaded" if sheets else "rejected"
        expected_log.append(
            (file_no, name, status, len(sheets), len(prices), sum(prices))
        )
    assert_same_rows(store.read("tasks"), expected_tasks)
    assert_same_rows(store.read("intake_log"), expected_log)
    assert store.read("quarantine").count() == 2


def test_maintain_dim_client(deliver, awkward_dir, as_if_huge):
    snapshots = deliver("client_lines", shops.maintain_dim_client)
    previous_members = set()
    for store in snapshots:
        members = set(collect_tuples(store.read("dim_client").drop("first_line_no")))
        assert previous_members < members
        assert sorted(member[0] for member in members) == list(
            range(1, len(members) + 1)
        )
        previous_members = members
    final_df = snapshots[-1].read("dim_client").drop("id")
    assert_matches_sql(
        final_df, create_database(awkward_dir), warehouse_sql.CLIENT_MEMBERS
    )


def test_small_batch_does_not_rewrite_existing_shards(spark, tmp_path, as_if_huge):
    # The client records are synthetic.
    lines = [
        (n, "list", files.format_client_line("Ким Ли", str(n), "1", "VIN"))
        for n in range(2001)
    ]
    facts = [
        (n, datetime(2003, 1 + n % 2, 1), 1, "7", "H", 1.0, n, None)
        for n in range(2001)
    ]
    streams = {
        "dim_client": (shops.maintain_dim_client, "client_lines", lines),
        "seen_rows": (indicators.maintain_monthly_totals, "indicator_facts", facts),
    }
    for name, (job, table, rows) in streams.items():
        inbox = str(tmp_path / table)
        root = str(tmp_path / name)
        folders = []
        for batch in (rows[:2000], rows[1999:]):
            create_dataframe(spark, batch, table).write.parquet(inbox, mode="append")
            run_available_now(job(read_inbox(spark, inbox, table), root))
            folders.append(set(TableStore(spark, root).folders(name)))
        before, after = folders
        assert len(before) >= 8 and before < after and len(after - before) == 1
        assert TableStore(spark, root).read(name).count() == 2001


def test_empty_inbox_file_is_logged_and_quarantined_once(spark, tmp_path):
    inbox = tmp_path / "in box"
    root = str(tmp_path / "tables")
    contents = {"1+пусто.xlsx": b"", "2.xlsx": files.workbook({"day": [files.HEADERS]})}
    for name, body in contents.items():
        files.write_files(inbox, {name: body})
        run_available_now(
            shops.take_in_workbooks(read_file_inbox(spark, str(inbox)), root)
        )
        assert collect_tuples(
            TableStore(spark, root).read("quarantine").select("body")
        ) == [(b"",)]
    log_df = TableStore(spark, root).read("intake_log").select("file_name", "status")
    assert_same_rows(
        log_df,
        zip((f"file:{inbox}/{name}" for name in contents), ["rejected", "loaded"]),
    )


def test_append_order_facts(spark, deliver, awkward_dir):
    _, *static_dfs = read_shop_records(spark, awkward_dir)
    *_, store = deliver(
        "task_rows", lambda df, root: shops.append_order_facts(df, *static_dfs, root)
    )
    assert_matches_sql(
        store.read("fact_order"),
        create_database(awkward_dir),
        warehouse_sql.MATCHED_TASKS,
    )


def test_maintain_revenue_report(spark, deliver, awkward_dir):
    roads_df = read_roads(spark, awkward_dir)
    *_, store = deliver(
        "indicator_facts",
        lambda df, root: indicators.maintain_revenue_report(df, roads_df, root),
    )
    assert_matches_sql(
        store.read("report"), create_database(awkward_dir), sql.REVENUE_REPORT
    )


def test_append_running_totals(deliver, awkward_dir, as_if_huge):
    *_, store = deliver(
        "indicator_facts", indicators.append_running_totals, order=(0, 1, 2)
    )
    assert_matches_sql(
        store.read("running_totals"), create_database(awkward_dir), sql.RUNNING_TOTALS
    )


def test_running_totals_reject_out_of_order_batch(deliver):
    with pytest.raises(Exception, match="arrived after later rows"):
        deliver("indicator_facts", indicators.append_running_totals)


def test_maintain_monthly_totals(deliver, awkward_dir):
    *_, store = deliver("indicator_facts", indicators.maintain_monthly_totals)
    connection = create_database(awkward_dir)
    assert_matches_sql(store.read("monthly_totals"), connection, sql.MONTHLY_TOTALS)
    input_rows = connection.execute(indicators_sql.ROAD_SERIES_FACTS).fetchall()
    assert store.read("seen_rows").count() < len(input_rows)


def add_to_monthly_totals(spark, folder, facts: list[tuple]) -> TableStore:
    inbox = str(folder / "inbox")
    root = str(folder / "tables")
    create_dataframe(spark, facts, "indicator_facts").write.parquet(
        inbox, mode="append"
    )
    run_available_now(
        indicators.maintain_monthly_totals(
            read_inbox(spark, inbox, "indicator_facts"), root
        )
    )
    return TableStore(spark, root)


def test_fact_batch_is_scanned_once_for_sharding_and_once_for_writing(
    spark, tmp_path, as_if_huge
):
    facts = [
        (n, datetime(2003, 1 + n % 12, 1), 1, "7", "H", 1.0, n, None)
        for n in range(600)
    ]
    for batch in (facts[:400], facts[300:]):
        with executed_plans() as plans:
            store = add_to_monthly_totals(spark, tmp_path, batch)
        assert count_scratch_scans(plans) == 2
    assert_same_rows(store.read("monthly_totals").select("row_count"), [(50,)] * 12)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_monthly_totals_handle_nulls_duplicates_and_empty_batches(
    spark, tmp_path, broadcast_limit
):
    may = datetime(2003, 5, 1)
    june = datetime(2003, 6, 1)
    initial_batch = [
        (1, may, 1, "7", "H", 2.0, None, None),
        (1, may, 1, "7", "H", 2.0, None, None),
        (2, june, 1, "7", "H", None, 5, None),
    ]
    null_key_batch = [
        (3, None, 1, "7", "H", 1.0, 5, None),
        (4, may, 1, None, "H", 1.0, 5, None),
    ]
    final_batch = [
        (5, may, 1, " 7", "H", 2.0, None, None),
        (5, may, 1, "7", "H", 3.0, None, None),
        (6, june, 1, "7", "H", float("nan"), 5, None),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for batch in ([], initial_batch, null_key_batch, final_batch):
            store = add_to_monthly_totals(spark, tmp_path, batch)
    assert_same_rows(
        store.read("monthly_totals"),
        [("7", "H", 1, "2003-05", 2, 5.0), ("7", "H", 1, "2003-06", 1, 0.0)],
    )
