"""Test jobs that read or write XLSX, Avro and XML against reference readers of the same files."""

import json
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyard.plans.incremental import queries as incremental
from tallyard.plans.indicators import queries as indicators
from tallyard.plans.indicators import sql as indicators_sql
from tallyard.plans.indicators.facts import enrich_fact_files_with_road_names
from tallyard.plans.landing import queries as landing
from tallyard.plans.landing import sql as landing_sql
from tallyard.plans.quality import queries as quality
from tallyard.plans.steps import formats, lookups, rows
from tallyard.plans.warehouse import queries as warehouse
from tallyard.plans.warehouse import sql as warehouse_sql
from tests.support import files
from tests.support.tables import (
    assert_same_rows,
    assert_union_matches_sql,
    create_database,
    replace_rows,
    collect_tuples,
    write_tables,
)

WAREHOUSE_SQL = {
    "dim_employee": warehouse_sql.DIM_EMPLOYEE,
    "dim_client": warehouse_sql.DIM_CLIENT,
    "dim_manufacturer": warehouse_sql.DIM_MANUFACTURER,
    "dim_model": warehouse_sql.DIM_MODEL,
    "dim_car": warehouse_sql.DIM_CAR,
    "dim_operation": warehouse_sql.DIM_OPERATION,
    "fact_order": warehouse_sql.FACT_ORDER,
}
REPORT_SQL = {
    "report_cumulative": indicators_sql.CUMULATIVE_REPORT,
    "report_average": indicators_sql.AVERAGE_REPORT,
    "report_summary_pivot": indicators_sql.SUMMARY_REPORT,
    "report_comparison": indicators_sql.COMPARISON_REPORT,
}


def read_delivered_labels(spark, data_dir: str) -> dict[tuple[str, str], str | None]:
    roads = {
        ("road", str(r[2]).zfill(3)): r[3]
        for r in files.read_road_records(spark, data_dir)
    }
    return roads | {
        ("indicator", r[2]): r[3]
        for r in files.read_indicator_records(data_dir)
        if r[2]
    }


def test_land_workbooks(spark, data_dir):
    expected = []
    for file_no, sheet_no, name, headers, sheet_rows in files.read_task_sheets(
        data_dir
    ):
        first_column_by_header = {
            text: column for column, text in reversed(headers.items())
        }
        for row_no, row in enumerate(sheet_rows, start=2):
            for header, column in first_column_by_header.items():
                value = row.get(column)
                if value and header == "Цена ремонта":
                    value = files.bigint(re.search("[0-9]+|$", value)[0])
                if value is not None:
                    expected.append(
                        (file_no, sheet_no, row_no, header, name, str(value))
                    )
    assert_same_rows(landing.land_workbooks(spark, data_dir), expected)


def test_land_sources(spark, awkward_dir):
    connection = create_database(awkward_dir)
    assert_same_rows(
        landing.land_sources(spark, awkward_dir),
        [
            ("clients", len(connection.execute(landing_sql.CLIENTS).fetchall()), 0),
            ("master_tasks", len(files.read_raw_tasks(awkward_dir)), 2),
            (
                "master_emps",
                len(connection.execute(landing_sql.STAFF_TEXT).fetchall()),
                5,
            ),
        ],
    )


def test_unreadable_files(spark, awkward_dir):
    corrupt_file_indices = {
        "task_workbooks": [1, 3],
        "employee_files": [3, 4, 5, 6, 7],
        "road_files": [2, 3],
        "indicator_files": [2],
        "period_files": [2, 3],
    }
    assert_same_rows(
        quality.unreadable_files(spark, awkward_dir).select(
            "delivery", "file_no", "file_name"
        ),
        [
            (source, *files.delivered(awkward_dir, source)[index][:2])
            for source, indices in corrupt_file_indices.items()
            for index in indices
        ],
    )


def test_workbook_steps(spark, awkward_dir):
    cells = [
        (file_no, sheet_no, name, row_no, ord(column) - 64, headers.get(column), text)
        for file_no, sheet_no, name, headers, sheet_rows in files.read_task_sheets(
            awkward_dir
        )
        for row_no, row in enumerate(sheet_rows, start=2)
        for column, text in row.items()
    ]
    tasks = files.read_raw_tasks(awkward_dir)
    assert_same_rows(formats.scan_workbooks(spark, awkward_dir), cells)
    assert_same_rows(
        rows.tag_source(spark, awkward_dir), [(*t[:3], t[11]) for t in tasks]
    )


def read_rows_by_stripped_header(data_dir: str) -> list[tuple]:
    """Return (file_no, sheet_no, sheet_row, sheet name, cells by header) for each source row."""
    records = []
    for file_no, sheet_no, name, headers, sheet_rows in files.read_task_sheets(
        data_dir
    ):
        columns = {text.strip(): column for column, text in reversed(headers.items())}
        for row_no, row in enumerate(sheet_rows, start=2):
            cells = {
                header: row.get(column) for header, column in columns.items() if header
            }
            records.append((file_no, sheet_no, row_no, name, cells))
    return records


def test_trim_headers_preserves_all_columns(spark, awkward_dir):
    source_rows = read_rows_by_stripped_header(awkward_dir)
    headers = sorted({header for *_, cells in source_rows for header in cells})
    assert {"модель", "date", "ВИН"} < set(headers)
    trimmed_df = rows.trim_headers(spark, awkward_dir)
    assert [name.removesuffix("~2") for name in trimmed_df.columns[4:]] == headers
    assert_same_rows(
        trimmed_df, [(*key, *map(cells.get, headers)) for *key, cells in source_rows]
    )


def test_scan_quarantines_unreadable_files(spark, awkward_dir, caplog):
    with caplog.at_level("INFO", "tallyard.sources.files"):
        formats.scan_json_array(spark, awkward_dir)
    assert spark.read.parquet(caplog.records[-1].args[0]).count() == 5


def test_period_records_by_name(spark, awkward_dir, tmp_path):
    records = collect_tuples(lookups.build_record_lookup(spark, awkward_dir))
    assert {name: json.loads(record) for name, record in records} == {
        "H": {"DESCRIPTION": 'месяц, "основной"\nучёт', "OLD": "1"},
        "P": {"DESCRIPTION": " новый "},
        "P ": {"DESCRIPTION": "иной"},
    }
    duplicates_dir = write_tables(
        tmp_path, period_files=[(1, "periods.csv", "NAME,N\nH,1\nH,2\n")]
    )
    with pytest.raises(Exception, match="not unique"):
        lookups.build_record_lookup(spark, duplicates_dir).collect()


def test_road_codes_accept_numeric_and_string_types(spark, tmp_path):
    fields = [{"name": name, "type": "string"} for name in ("DOR_ID", "NAME")]
    records = [{"DOR_ID": code, "NAME": f"road {code}"} for code in ("017", "8K", "")]
    string_avro = files.build_avro_file(
        spark, {"type": "record", "name": "r", "fields": fields}, records
    )
    numeric_avro = files.build_road_file(spark, [(1, "North"), (17, "replaced")])
    files.write_files(
        tmp_path,
        {"roads/1": numeric_avro, "roads/2": string_avro, "facts/4": b"PAR1 cut"},
    )
    for file_no, codes in enumerate([[17, 0], ["1", "8K"], [1.0, None]], start=1):
        base_record = {"DATE": "2003-01-31", "VAR_ID": 7, "OPERIOD": "H", "fact": 1}
        fact_table = pa.Table.from_pylist(
            [base_record | {"DOR_ID": code} for code in codes]
        )
        pq.write_table(fact_table, tmp_path / "facts" / str(file_no))
    enriched_df = enrich_fact_files_with_road_names(
        spark, *(str(tmp_path / x) for x in ("facts", "roads", "bad"))
    )
    assert [row[1:3] for row in sorted(collect_tuples(enriched_df))] == [
        *(("017", "road 017"), ("000", None), ("001", "North"), ("08K", "road 8K")),
        *(("001", "North"), (None, None)),
    ]
    assert pq.read_table(tmp_path / "bad" / "facts")["body"].to_pylist() == [
        b"PAR1 cut"
    ]


def test_build_warehouse(spark, data_dir):
    connection = create_database(data_dir)
    staff = connection.execute(landing_sql.RAW_STAFF).fetchall()
    replace_rows(connection, "employees", [record[2:] for record in staff])
    replace_rows(
        connection, "task_rows", files.as_task_rows(files.read_raw_tasks(data_dir))
    )
    assert_union_matches_sql(
        warehouse.build_warehouse(spark, data_dir), connection, WAREHOUSE_SQL
    )


def test_append_warehouse_batch(spark, data_dir):
    connection = create_database(data_dir)
    new_rows_sql = {}
    for name in ("dim_manufacturer", "dim_model", "dim_operation", "fact_order"):
        connection.execute(f"CREATE TABLE {name} AS {WAREHOUSE_SQL[name]}")
        new_rows_sql[name] = f"FROM ({WAREHOUSE_SQL[name]}) EXCEPT ALL FROM {name}"
    existing_rows = connection.execute("FROM task_rows").fetchall()
    batch = files.as_task_rows(
        files.read_raw_tasks(data_dir), max(existing_rows)[0] + 1
    )
    replace_rows(connection, "task_rows", existing_rows + batch)
    assert_union_matches_sql(
        incremental.append_warehouse_batch(spark, data_dir), connection, new_rows_sql
    )


def test_scan_xml(spark, data_dir):
    assert_same_rows(
        landing.scan_xml(spark, data_dir), files.read_indicator_records(data_dir)
    )


def test_avro_scan_and_json_conversion(spark, data_dir):
    expected = files.read_road_records(spark, data_dir)
    assert_same_rows(formats.scan_avro(spark, data_dir), expected)
    assert_same_rows(landing.convert_avro_json(spark, data_dir), expected)


def test_load_dictionaries(spark, awkward_dir):
    names = [
        (*key, "NAME", name)
        for key, name in read_delivered_labels(spark, awkward_dir).items()
    ]
    periods = [
        ("period", "H", "DESCRIPTION", 'месяц, "основной"\nучёт'),
        ("period", "H", "OLD", "1"),
        ("period", "P", "DESCRIPTION", " новый "),
        ("period", "P ", "DESCRIPTION", "иной"),
    ]
    assert_same_rows(indicators.load_dictionaries(spark, awkward_dir), names + periods)


def test_merge_dictionary_editions(spark, data_dir):
    connection = create_database(data_dir)
    roads = connection.execute(indicators_sql.ROAD_NAMES).fetchall()
    indicator_names = connection.execute(indicators_sql.INDICATOR_NAMES).fetchall()
    old = {("road", str(code).zfill(3)): name for code, name in roads}
    old |= {("indicator", code): name for code, name in indicator_names if code}
    new = read_delivered_labels(spark, data_dir)
    expected = [(*key, old[key], old[key], "kept") for key in old.keys() - new]
    expected += [(*key, new[key], None, "inserted") for key in new.keys() - old]
    expected += [
        (*key, new[key], old[key], "unchanged" if new[key] == old[key] else "updated")
        for key in new.keys() & old
    ]
    assert_same_rows(incremental.merge_dictionary_editions(spark, data_dir), expected)


def test_build_reports(spark, data_dir):
    connection = create_database(data_dir)
    lookup_records = {
        "roads": files.read_road_records(spark, data_dir),
        "indicators": files.read_indicator_records(data_dir),
    }
    for name, records in lookup_records.items():
        replace_rows(
            connection, name, [(n, *record[2:]) for n, record in enumerate(records)]
        )
    assert_union_matches_sql(
        indicators.build_reports(spark, data_dir), connection, REPORT_SQL
    )


def test_export_warehouse_workbooks(spark, awkward_dir):
    connection = create_database(awkward_dir)
    manifest = collect_tuples(warehouse.export_warehouse_workbooks(spark, awkward_dir))
    assert_same_rows(
        [(date, sheet_no, count) for date, sheet_no, _, count, _ in manifest],
        connection.execute(warehouse_sql.EXPORTED_SHEET_SIZES).fetchall(),
    )
    date = "02.03.2024"
    sheets = sorted(row for row in manifest if row[0] == date)
    workbook = files.read_workbook(Path(sheets[0][4]).read_bytes())
    assert [(name, len(cells) - 1) for name, cells in workbook.items()] == [
        s[2:4] for s in sheets
    ]
    assert list(workbook["DIM_Модель"][1].values()) == [
        "id",
        "наименование",
        "производитель",
    ]
    assert "0000000001" in {row.get("B") for row in workbook["DIM_Клиент"].values()}
    facts = [
        [row.get(c) for c in "ABCDEFG"]
        for n, row in workbook["FACT_Заказ"].items()
        if n > 1
    ]
    expected_sql = f"""
        SELECT client_id::DOUBLE, operation_id::DOUBLE, emp_num::DOUBLE, nullif(vin, ''), date,
               nullif(hours, ''), price::DOUBLE
        FROM ({warehouse_sql.FACT_ORDER}) WHERE date = '{date}'"""
    assert_same_rows(facts, connection.execute(expected_sql).fetchall())


def test_export_report_workbooks(spark, data_dir):
    connection = create_database(data_dir)
    cumulative, average, summary, comparison = (
        connection.execute(f"FROM ({sql}) ORDER BY ALL").fetchall()
        for sql in REPORT_SQL.values()
    )
    years = sorted({str(cell[2]) for cell in summary})
    manifest = collect_tuples(indicators.export_report_workbooks(spark, data_dir))
    paths = {row[0]: row[5] for row in manifest}
    assert paths.keys() == {r[1] for r in cumulative} | {
        c[0] for c in summary + comparison
    }
    assert len(set(paths.values())) == len(paths)
    for road, path in paths.items():
        names = sorted({cell[1] for cell in summary if cell[0] == road})
        comparison_values = [cell[3] for cell in comparison if cell[0] == road]
        expected = {
            "Списочный отчёт": [row for row in cumulative if row[1] == road],
            "Стат. отчёт": average,
            "Сводный отчёт": [
                (road, name, *(c[3] for c in summary if c[:2] == (road, name)))
                for name in names
            ],
            "График (данные)": (
                [(road, *comparison_values)] if comparison_values else []
            ),
        }
        workbook = files.read_workbook(Path(path).read_bytes())
        assert list(workbook) == list(expected)
        assert list(workbook["Сводный отчёт"][1].values()) == [
            "DOR_NAME",
            "VAR_NAME",
            *years,
        ]
        for sheet_no, (name, cells) in enumerate(workbook.items(), start=1):
            header, *data = (tuple(row.values()) for row in cells.values())
            assert (road, sheet_no, name, len(data), len(header), path) in manifest
            for row, expected_row in zip(data, expected[name], strict=True):
                assert_same_rows([row], [expected_row])


def test_export_client_files(spark, awkward_dir):
    row_counts_sql = f"SELECT file_name, count(*) FROM ({landing_sql.CLIENT_DATA_LINES}) GROUP BY ALL"
    assert_same_rows(
        formats.export_workbooks(spark, awkward_dir).select("workbook", "row_count"),
        create_database(awkward_dir).execute(row_counts_sql).fetchall(),
    )
