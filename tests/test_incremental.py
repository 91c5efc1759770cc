"""Test that incremental job output is unaffected by batch boundaries, interruptions or replays."""

from datetime import datetime
from pathlib import Path

import pytest

from tallyard.operators.ordered import position_slices
from tallyard.plans.incremental import employees, history, indicators, sheets, sql
from tallyard.plans.incremental.warehouse import append_workbooks
from tallyard.plans.indicators.queries import read_facts
from tallyard.plans.indicators.sql import ROAD_SERIES_FACTS
from tallyard.plans.landing.clients import parse_clients
from tallyard.plans.warehouse.build import build_tables
from tallyard.plans.warehouse.queries import dim_employee, read_clients
from tallyard.sinks.store import TableStore, publish_tables
from tallyard.sources.fixed_width import read_lines
from tallyard.sources.tables import read_table, read_tables
from tallyard.workspace import materialize
from tests.support.files import HEADERS, format_client_line, workbook, write_files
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
def reopen(spark, tmp_path):
    """Return a factory that reopens the store to simulate a job restart."""
    return lambda: TableStore(spark, str(tmp_path))


def test_upsert_employees(spark, awkward_dir, reopen):
    initial_df = dim_employee(spark, awkward_dir)
    publish_tables(spark, reopen().root, {"dim_employee": initial_df})
    employee_files_df = read_table(spark, awkward_dir, "employee_files")
    with stopped("before"):
        employees.upsert_employees(reopen(), employee_files_df)
    assert_same_rows(reopen().read("dim_employee"), collect_tuples(initial_df))

    employees.upsert_employees(reopen(), employee_files_df)
    first_run_store = reopen()
    rerun_df = employees.upsert_employees(reopen(), employee_files_df)
    assert {action for *_, action in collect_tuples(rerun_df)} == {"unchanged", "kept"}
    for name in ("dim_employee", "quarantine_staff", "quarantine_staff_records"):
        assert not first_run_store.read(name).isEmpty()
        assert_same_rows(
            reopen().read(name), collect_tuples(first_run_store.read(name))
        )


def test_client_history_handles_overlapping_loads(spark, awkward_dir, reopen):
    clients_df = read_clients(spark, awkward_dir)
    line_nos = sorted(line_no for line_no, *_ in collect_tuples(clients_df))
    for max_line_no in (
        line_nos[20],
        line_nos[21],
        line_nos[5],
        line_nos[90],
        line_nos[-1],
    ):
        history.update_client_history(
            reopen(), clients_df.filter(clients_df.line_no <= max_line_no)
        )
    stored_df = history.read_client_history(reopen())
    assert_matches_sql(stored_df, create_database(awkward_dir), sql.CLIENT_HISTORY)


def test_merge_handles_out_of_order_interrupted_and_replayed_batches(
    spark, awkward_dir, reopen
):
    first, second, third = position_slices(read_facts(spark, awkward_dir), "row_no", 3)
    indicators.merge_revisions(reopen(), third)
    with stopped("before"):
        indicators.merge_revisions(reopen(), first)
    for batch in (first, second, first):
        indicators.merge_revisions(reopen(), batch)
    connection = create_database(awkward_dir)
    assert_matches_sql(reopen().read("latest_values"), connection, sql.LATEST_REVISIONS)
    null_keys_sql = (
        "FROM indicator_facts WHERE unit_id || var_id || operiod || fact_date IS NULL"
    )
    assert_matches_sql(reopen().read("quarantine_facts"), connection, null_keys_sql)


def test_merge_materializes_inserted_rows_only_once(spark, reopen, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(indicators, "materialize", materialize_and_count)
    facts = [
        (n, datetime(2003, 1, 1), 1, "7", "H", 1.0, n % 97, None) for n in range(100)
    ]
    for batch in (facts[:50], facts[50:]):
        indicators.merge_revisions(
            reopen(), create_dataframe(spark, batch, "indicator_facts")
        )
    assert row_counts == [50, 0, 50, 3]
    assert_same_rows(
        reopen().read("latest_values").select("row_no"), zip(range(3, 100))
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_merge_handles_stale_duplicate_null_and_missing_rows(
    spark, reopen, broadcast_limit
):
    fact_date = datetime(2003, 5, 1)

    def make_fact(row_no: int, unit_id: int | None, value: float | None) -> tuple:
        return row_no, fact_date, 1, " 7", "H", value, unit_id, None

    null_key_row = make_fact(13, None, 4.0)
    first = [
        make_fact(10, 1, 1.0),
        make_fact(10, 1, 1.0),
        make_fact(11, 2, 2.0),
        make_fact(12, 3, 3.0),
        null_key_row,
    ]
    second = [
        make_fact(5, 1, 9.0),
        make_fact(20, 2, None),
        make_fact(12, 3, 9.0),
        make_fact(20, 4, float("nan")),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for batch in ([], first, [null_key_row], second):
            indicators.merge_revisions(
                reopen(), create_dataframe(spark, batch, "indicator_facts")
            )
    latest = [(1, 10, 1.0), (2, 20, None), (3, 12, 3.0), (4, 20, None)]
    assert_same_rows(
        reopen().read("latest_values"),
        [
            (unit_id, "7", "H", fact_date, row_no, 1, value)
            for unit_id, row_no, value in latest
        ],
    )
    assert_same_rows(reopen().read("quarantine_facts"), [null_key_row])


def test_merge_editions_is_idempotent(spark, awkward_dir, reopen):
    source_dfs = read_tables(spark, awkward_dir, "road_files", "indicator_files")
    first_run_rows = collect_tuples(indicators.merge_editions(reopen(), *source_dfs))
    rerun_df = indicators.merge_editions(reopen(), *source_dfs)
    assert_same_rows(
        rerun_df, [(*row[:3], row[2], "unchanged") for row in first_run_rows]
    )
    assert reopen().read("quarantine_roads").count() == 2
    assert reopen().read("quarantine_indicators").count() == 1


def test_refresh_yearly_totals_is_idempotent(spark, awkward_dir, reopen):
    early_df, late_df = position_slices(read_facts(spark, awkward_dir), "row_no", 2)
    indicators.refresh_yearly_totals(reopen(), early_df, "early")
    for failure_point in ("before", "after"):
        with stopped(failure_point):
            indicators.refresh_yearly_totals(reopen(), late_df, "late")
    indicators.refresh_yearly_totals(reopen(), late_df, "late")
    expected_sql = f"""
        SELECT *,
               sum(fact) OVER (PARTITION BY var_id, operiod, dor_id ORDER BY year) AS cumulative_sum
        FROM (SELECT var_id, operiod, dor_id, year, coalesce(sum(fact), 0) AS fact
              FROM ({ROAD_SERIES_FACTS}) GROUP BY ALL)"""
    assert_matches_sql(
        reopen().read("yearly_totals"), create_database(awkward_dir), expected_sql
    )


def test_incremental_client_loads_match_full_load(spark, tmp_path):
    # The client data is synthetic.
    original, updated, new_client = (
        format_client_line("Орлов Антон Ильич", passport, license, "A" * 17)
        for passport, license in (("1", "111111"), ("1", "222222"), ("2", "333333"))
    )
    write_files(
        tmp_path,
        {
            "may/list": f"{original}\n{original}",
            "june/list": f"{updated}\n{new_client}",
        },
    )
    store = TableStore(spark, str(tmp_path / "history"))
    for month in ("may", "june", "may"):
        history.load_client_files(store, str(tmp_path / month))
    assert_same_rows(
        history.read_client_history(store).drop("full_client_name"),
        [
            ("1", 1, "111111", 1, 3, False),
            ("1", 2, "222222", 3, None, True),
            ("2", 1, "333333", 4, None, True),
        ],
    )
    no_offset_df = parse_clients(read_lines(spark, str(tmp_path / "june")))
    with pytest.raises(ValueError, match="later lines are already loaded"):
        history.update_client_history(store, no_offset_df)


def test_late_revision_rewrites_only_one_shard(spark, reopen, as_if_huge):
    def make_facts(start: int, stop: int):
        return spark.range(start, stop).selectExpr(
            "id AS row_no",
            "make_timestamp_ntz(2003, int(id % 2) + 1, 1, 0, 0, 0) AS fact_date",
            *("1L AS dor_id", "'7' AS var_id", "'H' AS operiod", "double(id) AS fact"),
            "id % 3000 AS unit_id",
        )

    indicators.merge_revisions(reopen(), make_facts(0, 50))
    indicators.merge_revisions(reopen(), make_facts(50, 3000))
    before = set(reopen().folders("latest_values"))
    indicators.merge_revisions(reopen(), make_facts(3000, 3001))
    assert len({Path(folder).name for folder in before}) >= 10
    rewritten = before - set(reopen().folders("latest_values"))
    assert len({Path(folder).name for folder in rewritten}) == 1
    stored_df = reopen().read("latest_values").select("row_no")
    assert_same_rows(stored_df, [(row_no,) for row_no in range(1, 3001)])


def test_new_model_rewrites_only_affected_car_shard(spark, reopen, as_if_huge):
    def make_task(car_no: int, manufacturer: str = "Alfa") -> tuple:
        return (
            "Зуев",
            f"VIN{car_no}",
            "oil",
            "1",
            "5",
            "2020",
            manufacturer,
            f"M{car_no % 50}",
        )

    def append_task(car_no: int, manufacturer: str) -> set[str]:
        body = workbook({"day": [HEADERS, make_task(car_no, manufacturer)]})
        append_workbooks(
            reopen(), create_dataframe(spark, [(1, "new.xlsx", body)], "task_workbooks")
        )
        return set(reopen().folders("dim_car"))

    tasks_df = create_dataframe(
        spark, [(n, "old.xlsx", "day", *make_task(n)) for n in range(2000)], "task_rows"
    )
    empty_dfs = create_dataframe(spark, [], "employees"), parse_clients(
        create_dataframe(spark, [], "client_lines")
    )
    with reopen().transaction() as transaction:
        build_tables(tasks_df, *empty_dfs, transaction.replace)
    before = append_task(2000, "Alfa")
    after = append_task(2001, "Beta")
    assert (
        len(before) >= 8 and len({Path(folder).name for folder in before - after}) == 1
    )
    expected = [
        (f"VIN{n}", "2020", 51 if n % 50 == 1 else n % 50 + 1) for n in range(2002)
    ]
    assert_same_rows(reopen().read("dim_car"), expected)


def test_load_sheets_handles_out_of_order_interrupted_and_replayed_loads(
    spark, reopen, as_if_huge
):
    def make_rows(
        file_name: str, start: int, sheet_nos: range, rows_per_sheet: int
    ) -> list[tuple]:
        sheet_names = [str(sheet) for sheet in sheet_nos for _ in range(rows_per_sheet)]
        return [
            (start + n, file_name, sheet, *[None] * 8)
            for n, sheet in enumerate(sheet_names)
        ]

    original = make_rows("a.xlsx", 0, range(50), 3)
    unrelated = make_rows("a_v2.xls", 900, range(1), 1)
    v2_rows = make_rows("a_v2.xlsx", 200, range(2), 5)
    v10_rows = make_rows("a_v10.xlsx", 300, range(1), 1)
    sheets.load_sheets(
        reopen(), create_dataframe(spark, original + unrelated, "task_rows")
    )
    with stopped("before"):
        sheets.load_sheets(reopen(), create_dataframe(spark, v2_rows, "task_rows"))
    for batch in (v10_rows, v2_rows, original):
        sheets.load_sheets(reopen(), create_dataframe(spark, batch, "task_rows"))
    stored_df = reopen().read("tasks").drop("base_workbook")
    assert_same_rows(stored_df, v10_rows + v2_rows[5:] + original[6:] + unrelated)
