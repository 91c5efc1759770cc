"""End-to-end CLI tests from input files to published tables, with hand-computed expected results.

All names and document numbers are fictional.
"""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyard import cli
from tallyard.sinks.store import TableStore
from tests.support.files import (
    HEADERS,
    format_client_line,
    build_indicator_file,
    read_workbook,
    build_road_file,
    workbook,
    write_files,
)
from tests.support.tables import assert_same_rows, collect_tuples

A, B, C, D, E = (letter * 17 for letter in "ABCDE")
FIRST, SECOND = "01.03.2024", "02.03.2024"

CLIENTS = [
    ("FULL_CLIENT_NAME", "PASSPORT", "LICENS", "VIN"),
    ("Орлов Антон Ильич", "0000000001", "000001", A),
    ("Лебедева Нина Олеговна", "0000000002", "000002", B),
    ("Орлов Антон Ильич", "0000000001", "000001", C),
    ("Ким Ли", "0000000003", "000003", B),
    ("Лебедева Нина Олеговна", "0000000002", "000009", D),
]
STAFF = [
    {
        "emp_num": 1,
        "last_name": "Громов",
        "first_name": "Олег",
        "second_name": "Петрович",
        "coeff": 2,
    },
    {
        "emp_num": 2,
        "last_name": "Зуев П.Р.",
        "first_name": "Павел",
        "second_name": "Р.",
        "coeff": 1,
    },
    {"emp_num": 3, "last_name": "Громов", "first_name": "Иван", "coeff": 1},
]
SHEETS = {
    FIRST: [
        HEADERS,
        ("Зуев П.Р.", A, "oil", 2, "1500 руб.", 2015, "Alfa", "M1"),
        ("Громов О.П.", C, "brakes", 3, "12 500 руб.", 2018, "Beta", "M1"),
    ],
    SECOND: [
        [*HEADERS[:7], "Модель ", "модель"],
        ("Зуев", B, "oil", 1, "99.50", 2020, "Alfa", "M2", "ignored"),
        ("Нилов", E, "paint", None, "free", 2011, None, "M3"),
    ],
}
FACTS = [
    ("31.01.2003", 1, "4110", "H", 1000.5),
    ("31.01.2002", 1, " 4110 ", "H", 200),
    ("28.02.2002", 1, "4110", "H", 100),
    ("31.01.2002", 17, "4110", "H", None),
    ("31.01.2002", 99, "4110", "H", 600),
    ("31.01.2002", 1, "4110", "P", 7777),
    ("31.01.2003", 1, "17050", "H", 10),
    ("31.01.2002", 1, "17050", "H", 1),
    ("28.02.2002", 1, "17050", "H", None),
    ("31.03.2002", 1, "17050", "H", 2),
    (None, 17, "17050", "H", 4),
    ("31.01.2003", 17, "17050", "H", 5),
    ("31.01.2003", 1, "17070", "H", 8),
    ("31.05.2003", 1, "200047", "P", 3),
    ("30.06.2003", 1, "200047", "P", 4),
    ("31.05.2003", 17, "200048", "P", 6),
    ("31.05.2002", 17, "200047", "P", 50),
]
ROADS = [(1, "Old"), (17, "South"), (1, "North")]
INDICATORS = [("4110", "Revenue"), ("17050", "Units"), ("200047", "Idle, pcs.")]


@pytest.fixture
def run(spark, tmp_path):
    """Write sample inputs and return a CLI runner that maps path options to ``tmp_path / name``."""
    write_files(
        tmp_path,
        {
            "clients/list": "\n".join(
                format_client_line(*client) for client in CLIENTS
            ),
            "staff/1.json": json.dumps(STAFF, indent=2),
            "staff/2.json": "",
            "workbooks/1.xlsx": workbook(SHEETS),
            "workbooks/2.xlsx": "export failed",
            "roads/1.avro": build_road_file(spark, ROADS),
            "indicators/1.xml": build_indicator_file(INDICATORS),
            "periods/1.csv": "NAME,DESCRIPTION\nH,month\n",
        },
    )
    column_names = ["DATE", "DOR_ID", "VAR_ID", "OPERIOD", "fact"]
    pq.write_table(
        pa.table(list(map(list, zip(*FACTS))), column_names), tmp_path / "facts"
    )

    def run_command(command: str, path_names: str, *options: str):
        path_options = (
            f"--{name}={tmp_path / name}" for name in [*path_names.split(), "output"]
        )
        return cli.run(spark, [command, *path_options, *options])

    return run_command


def test_landing_is_idempotent_and_writes_three_string_typed_datasets(run, tmp_path):
    run("land", "clients staff workbooks")
    summary = run("land", "clients staff workbooks")
    assert_same_rows(
        summary, [("clients", 5, 0), ("master_tasks", 4, 1), ("master_emps", 3, 1)]
    )
    landed = {
        name: pq.read_table(tmp_path / "output" / name)
        for name, _, _ in collect_tuples(summary)
    }
    assert {dtype for table in landed.values() for dtype in table.schema.types} == {
        pa.string()
    }
    assert_same_rows(
        collect_tuples(
            landed["master_tasks"].select(
                ["Цена ремонта", "Модель", "Модель ", "модель~2"]
            )
        ),
        [
            ("1500", "M1", None, None),
            ("12", "M1", None, None),
            ("99", None, "M2", "ignored"),
            (None, None, "M3", None),
        ],
    )
    quarantined = pq.read_table(tmp_path / "output/quarantine/master_tasks")
    assert quarantined["body"].to_pylist() == [b"export failed"]


def test_warehouse_build_export_and_incremental_append(spark, run, tmp_path):
    run("warehouse", "clients staff workbooks xlsx")
    expected = {
        "dim_employee": [
            (1, "Громов", "Олег", "Петрович", 2),
            (2, "Зуев", "Павел", "", 1),
            (3, "Громов", "Иван", None, 1),
        ],
        "dim_client": [
            (1, "0000000001", "000001", "Орлов", "Антон", "Ильич"),
            (2, "0000000002", "000002", "Лебедева", "Нина", "Олеговна"),
            (3, "0000000003", "000003", "Ким", "Ли", None),
            (4, "0000000002", "000009", "Лебедева", "Нина", "Олеговна"),
        ],
        "dim_manufacturer": [("Alfa", 1), ("Beta", 2), (None, 3)],
        "dim_model": [(1, "M1", 1), (2, "M1", 2), (3, "M2", 1), (4, "M3", 3)],
        "dim_car": [(A, "2015", 2), (C, "2018", 2), (E, "2011", 4), (B, "2020", 3)],
        "dim_operation": [("oil", 1), ("brakes", 2), ("paint", 3)],
        "fact_order": [
            (1, 1, 2, A, FIRST, "2", 1500),
            (1, 2, 1, C, FIRST, "3", 12500),
            (1, 2, 3, C, FIRST, "3", 12500),
            (4, 1, 2, B, SECOND, "1", 9950),
            (3, 1, 2, B, SECOND, "1", 9950),
            (None, 3, None, E, SECOND, None, None),
        ],
    }
    initial_store = TableStore(spark, str(tmp_path / "output"))
    for name, rows in expected.items():
        assert_same_rows(initial_store.read(name), rows)
    exported = [
        read_workbook(path.read_bytes()) for path in (tmp_path / "xlsx").iterdir()
    ]
    assert [len(sheets["FACT_Заказ"]) for sheets in exported] == [4, 4]

    # The new file sorts first and renumbers the existing files, which must not be reloaded.
    new_sheets = {
        "03.03.2024": [HEADERS, ("Зуев", D, "tyres", 1, 70, 2021, "Gamma", "M2")]
    }
    write_files(tmp_path, {"workbooks/0.xlsx": workbook(new_sheets)})
    assert {
        count for _, count in collect_tuples(run("append", "clients staff workbooks"))
    } == {1}
    assert {
        count for _, count in collect_tuples(run("append", "clients staff workbooks"))
    } == {0}
    expected["dim_manufacturer"].append(("Gamma", 4))
    expected["dim_model"].append((5, "M2", 4))
    expected["dim_car"][3:] = [(B, "2020", 5), (D, "2021", 5)]
    expected["dim_operation"].append(("tyres", 4))
    expected["fact_order"].append((4, 4, 2, D, "03.03.2024", "1", 70))
    updated_store = TableStore(spark, initial_store.root)
    for name, rows in expected.items():
        assert_same_rows(updated_store.read(name), rows)
    assert (
        updated_store.folders("fact_order")[0] == initial_store.folders("fact_order")[0]
    )
    assert updated_store.read("quarantine_workbooks").count() == 1

    write_files(
        tmp_path,
        {"staff/3.json": json.dumps([{**STAFF[0], "coeff": 3}, {"emp_num": 4}])},
    )
    upsert_summary = run("upsert-staff", "staff")
    assert_same_rows(
        upsert_summary, [("updated", 1), ("unchanged", 2), ("inserted", 1)]
    )

    new_files = {
        "clients/later": format_client_line("Новиков Лев", "0000000005", "000005", E),
        "staff/4.json": json.dumps([{"emp_num": 5, "last_name": "Нилов"}]),
        "workbooks/3.xlsx": workbook(
            {"04.03.2024": [HEADERS, ("Нилов", E, "oil", 1, 80)]}
        ),
    }
    write_files(tmp_path, new_files)
    run("append", "clients staff workbooks")
    facts = TableStore(spark, initial_store.root).read("fact_order")
    assert_same_rows(
        facts, [*expected["fact_order"], (5, 1, 5, E, "04.03.2024", "1", 80)]
    )


def test_streams_ingest_only_new_files(run, tmp_path, awkward_dir):
    inbox_option = f"--inbox={tmp_path / 'workbooks'}"
    run("stream", "", "workbooks", inbox_option, "--files-per-batch=1")
    write_files(tmp_path, {"workbooks/0.xlsx": workbook(SHEETS)})
    summary = run("stream", "", "workbooks", inbox_option)
    assert_same_rows(summary, [("intake_log", 3), ("quarantine", 1), ("tasks", 8)])

    facts = Path(awkward_dir, "indicator_facts.parquet").read_bytes()
    write_files(tmp_path, {"inbox/1.parquet": facts})
    options = "revenue", f"--output={tmp_path / 'revenue'}"
    with pytest.raises(SystemExit, match="needs --tables"):
        run("stream", "inbox", *options)
    assert (
        dict(
            collect_tuples(run("stream", "inbox", *options, f"--tables={awkward_dir}"))
        )["report"]
        > 0
    )


def test_builds_reports_from_raw_export(spark, run, tmp_path):
    run("reports", "facts roads indicators xlsx", "--date-pattern=dd.MM.yyyy")
    store = TableStore(spark, str(tmp_path / "output"))

    def read_in_file_order(name: str) -> list[tuple]:
        (folder,) = store.folders(name)
        table = pa.concat_tables(
            map(pq.read_table, sorted(Path(folder).glob("part-*")))
        )
        return [tuple(table.column_names), *collect_tuples(table)]

    assert read_in_file_order("report_cumulative")[1:] == [
        (2002, "North", 300, 300, "300.00 ₽"),
        (2002, "South", 0, 0, "0.00 ₽"),
        (2003, "North", 1000.5, 1300.5, "1,300.50 ₽"),
    ]
    assert read_in_file_order("report_average")[1:] == [(2002, 300), (2003, 1000.5)]
    assert read_in_file_order("report_summary_pivot") == [
        ("dor_name", "var_name", "2002", "2003"),
        ("North", "Units", 24, 10),
        ("South", "Units", 0, 9),
    ]
    assert read_in_file_order("report_comparison") == [
        ("dor_name", "Idle, pcs.", "200048"),
        ("North", 7, 0),
        ("South", 0, 6),
    ]
    assert len(list((tmp_path / "xlsx").iterdir())) == 2

    overrides = ["--revenue-code=17070", "--revenue-unit=т", "--comparison-year=2002"]
    run("reports", "facts roads indicators", "--date-pattern=dd.MM.yyyy", *overrides)
    store = TableStore(spark, store.root)
    assert read_in_file_order("report_cumulative")[1:] == [
        (2003, "North", 8, 8, "8.00 т")
    ]
    assert read_in_file_order("report_comparison")[1:] == [("South", 50, 0)]


def test_dictionaries_accept_json_roads_and_reject_duplicate_periods(
    spark, run, tmp_path
):
    run(
        "avro-to-json",
        "",
        f"--source={tmp_path / 'roads'}",
        f"--output={tmp_path / 'copy'}",
    )
    roads_json = json.dumps([{"DOR_ID": code, "NAME": name} for code, name in ROADS])
    write_files(tmp_path, {"array/roads.json": roads_json})
    for folder, file_format in (("copy/records", "json-lines"), ("array", "json")):
        road_options = f"--roads={tmp_path / folder}", f"--road-format={file_format}"
        run("dictionaries", "indicators periods", *road_options)
        store = TableStore(spark, str(tmp_path / "output"))
        assert_same_rows(store.read("road"), [("001", "North"), ("017", "South")])

    write_files(tmp_path, {"periods/2.csv": "NAME,DESCRIPTION\nP,one\nP,two\n"})
    with pytest.raises(Exception, match="not unique"):
        run("dictionaries", "roads indicators periods")
    assert TableStore(spark, store.root).version == store.version


def test_conversion_and_named_query(run, tmp_path, awkward_dir):
    conversion_summary = run("parquet-to-csv", "", f"--source={tmp_path / 'facts'}")
    assert collect_tuples(conversion_summary) == [("records", len(FACTS))]
    query_summary = run(
        "query", "", "quality.profile_task_columns", f"--tables={awkward_dir}"
    )
    assert collect_tuples(query_summary) == [("result", 10)]
    with pytest.raises(SystemExit):
        run("query", "", "quality.nothing", f"--tables={awkward_dir}")
