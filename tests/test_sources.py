"""Test readers against files on disk. All data, including corrupt input, is synthetic."""

import json
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallyard.sources.avro import read_avro
from tallyard.sources.csv import read_csv
from tallyard.sources.decoders.avro import flat_records
from tallyard.sources.decoders.documents import csv_records
from tallyard.sources.files import Intake, decode_files, read_files
from tallyard.sources.fixed_width import Layout, parse_fixed_width, read_lines
from tallyard.sources.json import (
    describe_json_fields,
    read_json_arrays,
    read_json_lines,
)
from tallyard.sources.parquet import read_parquet_with_row_no
from tallyard.sources.xml import read_xml
from tests.support.files import build_avro_file, build_road_file, workbook, write_files
from tests.support.plans import operators, explain_plan, written_plans
from tests.support.tables import (
    assert_same_rows,
    create_dataframe,
    settings,
    collect_tuples,
)


def get_rejected_file_names(intake: Intake) -> set[str]:
    return {
        Path(name).name
        for (name,) in collect_tuples(intake.rejected.select("file_name"))
    }


def test_files_with_special_characters_are_numbered_in_path_order(spark, tmp_path):
    contents = {"a b+c%20#.txt": b"1", "b/пусто": b"", "b/я.txt": b"3", "c=1/d": b"4"}
    files = read_files(spark, write_files(tmp_path / "входящие файлы", contents))
    numbered_df = files.numbered(files.bodies)
    assert_same_rows(
        numbered_df.select("file_no", "body"), enumerate(contents.values(), start=1)
    )


def test_file_exceeding_batch_size_loads_atomically(spark):
    body = "key\n" + "".join(f"{number}\n" for number in range(50))
    files = read_files(
        spark,
        create_dataframe(spark, [(1, "a", body), (2, "b", body + '"')], "period_files"),
    )
    schema = "record_no INT, code STRING, cells MAP<STRING, STRING>"
    intake = decode_files(files, partial(csv_records, key="key"), schema, batch_size=1)
    assert_same_rows(
        intake.records.select("file_no", "code"), [(1, str(n)) for n in range(50)]
    )
    assert get_rejected_file_names(intake) == {"b"}


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    lines = [f"строка {n}" if n % 7 else "" for n in range(1, 3000)]
    contents = {
        "1.txt": "\r\n".join(lines[:2000]),
        "2 пустой.txt": "",
        "3 я.txt": "\n".join(lines[2000:]),
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines_df = read_lines(spark, write_files(tmp_path, contents))
        assert_same_rows(
            lines_df.select("line_no", "line_text"), enumerate(lines, start=1)
        )


def test_fixed_width_parses_custom_layout_by_character_offset(spark, tmp_path):
    folder = write_files(tmp_path, {"f": "# заголовок\n🚗ёж 007хвост\nя\n\n"})
    layout = Layout({"name": (0, 4), "code": (4, 7)}, markers=["#"])
    assert_same_rows(
        parse_fixed_width(read_lines(spark, folder), layout),
        [(2, "🚗ёж", "007"), (3, "я", ""), (4, "", "")],
    )


def test_json_files_load_atomically(spark, tmp_path):
    valid_files = {
        "0": json.dumps([{"b": "я", "a": 7}, {"a": None, "c": 1}], indent=2),
        "1": " [] ",
    }
    malformed = [
        '[{"a": 1}',
        '[{"a": 1}] x',
        '[{"a": 1}],[]',
        '{"a": 1}',
        '[{"a": 1}, 2]',
        "[null]",
    ]
    malformed += [
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 1},]',
        '[]],"seal":"x"}',
        "null",
        "",
    ]
    invalid_files = {f"bad{n}": body for n, body in enumerate(malformed)}
    intake = read_json_arrays(
        spark, write_files(tmp_path, valid_files | invalid_files), "a STRING, b STRING"
    )
    assert_same_rows(intake.records, [(1, 1, "7", "я"), (1, 2, None, None)])
    assert_same_rows(
        intake.rejected.select("body"), [(body.encode(),) for body in malformed]
    )


def test_json_schema_is_inferred_from_all_files(spark, tmp_path):
    contents = {
        "1": '[{"n": 1, "x": 1, "код": "007"}]',
        "2": '[{"n": null, "x": 0.5, "код": 7}]',
    }
    df = read_json_arrays(spark, write_files(tmp_path, contents)).records
    assert df.dtypes[2:] == [("n", "bigint"), ("x", "double"), ("код", "string")]
    assert_same_rows(df, [(1, 1, 1, 1.0, "007"), (2, 1, None, 0.5, "7")])


def test_reads_single_large_json_file(spark, tmp_path):
    folder = write_files(
        tmp_path, {"f": json.dumps([{"a": n} for n in range(200_000)])}
    )
    with settings(spark, {"spark.sql.codegen.wholeStage": "false"}):
        df = read_json_arrays(spark, folder, "a INT").records
    assert df.filter("a = element_no - 1").count() == 200_000


def test_describe_json_fields_distinguishes_types(spark, tmp_path):
    body = r"""[{"n": 1, "n": "1", "big": 123456789012345678901234567890123456789012, "e": 1e2},
                {"n": 1.0, "q\"": "null", "o": {"x": 1, "x": 2}, "l": ["s"],
                 "t": true, "N": null}]"""
    fields_df = describe_json_fields(spark, write_files(tmp_path, {"f": body}))
    assert_same_rows(
        fields_df.select("field", "json_type"),
        [
            *(("n", "string"), ("n", "float"), ("big", "integer"), ("e", "float")),
            *(
                ('q"', "string"),
                ("o", "object"),
                ("l", "array"),
                ("t", "boolean"),
                ("N", "null"),
            ),
        ],
    )


def test_malformed_json_line_rejects_entire_file(spark, tmp_path):
    folder = write_files(
        tmp_path, {"good": '{"a": 1}\n{"a": null}\n', "cut": '{"a": 2}\n{"a"'}
    )
    intake = read_json_lines(spark, folder, "a INT")
    assert_same_rows(intake.records, [(1,), (None,)])
    assert get_rejected_file_names(intake) == {"cut"}


def test_xml_reads_only_direct_children_of_root(spark, tmp_path):
    document = """<list>
        <item><b lang="ru">&#160;<![CDATA[a<b]]> &amp;<!-- no --> c </b><a>007</a><a>8</a></item>
        <group><item><a>nested</a></item></group>
        <item><a> </a></item>
    </list>"""
    cp1251_document = (
        '<?xml version="1.0" encoding="windows-1251"?><r><item><b>я</b></item></r>'
    )
    contents = {
        "1": document,
        "2": cp1251_document.encode("cp1251"),
        "cut": document[:-3],
        "two": document * 2,
    }
    intake = read_xml(
        spark, write_files(tmp_path, contents), {"a": "code", "b": "name"}, "item"
    )
    assert_same_rows(
        intake.records,
        [(1, 1, "007", "a<b & c"), (1, 2, None, None), (2, 1, None, "я")],
    )
    assert get_rejected_file_names(intake) == {"cut", "two"}


def test_csv_with_custom_separator_and_encoding(spark, tmp_path):
    text = 'код; имя\r\n007;" а;""б""\nв\\"\r\n8;\r\n'
    folder = write_files(tmp_path, {"f.csv": text.encode("cp1251")})
    dialect = {"separator": ";", "encoding": "windows-1251"}
    explicit_schema_df = read_csv(spark, folder, "code STRING, name STRING", **dialect)
    assert collect_tuples(explicit_schema_df) == [("007", ' а;"б"\nв\\'), ("8", None)]
    assert read_csv(spark, folder, **dialect).dtypes == [
        ("код", "int"),
        ("имя", "string"),
    ]
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, folder, "code INT, name INT", **dialect).collect()


def test_avro_supports_all_codecs(spark, tmp_path):
    roads = [(-(2**31), " Север "), (0, None), (2**31 - 1, "я" * 300)]
    codecs = ["bzip2", "deflate", "null", "snappy", "xz", "zstandard"]
    folder = write_files(
        tmp_path, {codec: build_road_file(spark, roads, codec) for codec in codecs}
    )
    df = read_avro(spark, folder).records
    assert df.dtypes[2:] == [("DOR_ID", "int"), ("NAME", "string")]
    assert_same_rows(
        df, [(f, n, *road) for f in range(1, 7) for n, road in enumerate(roads, 1)]
    )


def test_truncated_avro_raises_except_at_block_boundaries(spark):
    body = build_road_file(spark, [(n, "дорога") for n in range(5)])
    for length in range(len(body)):
        if not body[:length].endswith(body[-16:]):
            with pytest.raises(EOFError):
                list(flat_records(body[:length], {}, required=False))


def test_avro_splits_large_file_and_rejects_truncated_file(spark, tmp_path):
    small_file = build_road_file(spark, [(1, "a"), (2, "b"), (3, None)])
    blocks = small_file[small_file.index(small_file[-16:]) + 16 :]
    large_file = small_file + blocks * 9_999
    folder = write_files(
        tmp_path, {"[a],b* %20+я": large_file, "cut": large_file[:-17], "empty": b""}
    )
    intake = read_avro(spark, folder)
    df = intake.records.select("file_no", "record_no", "DOR_ID")
    assert sorted(collect_tuples(df)) == [(1, n + 1, n % 3 + 1) for n in range(30_000)]
    # Each task that read an input split wrote a part file of the materialized records.
    part_counts = Counter(Path(name).parent for name in df.inputFiles())
    assert max(part_counts.values()) >= spark.sparkContext.defaultParallelism
    assert get_rejected_file_names(intake) == {"cut", "empty"}


@pytest.mark.parametrize("in_table", [False, True])
def test_mismatched_avro_type_is_widened_or_rejected_but_never_nulled(
    spark, tmp_path, in_table
):
    def build_file(avro_type, value) -> bytes:
        fields = [{"name": "code", "type": avro_type}]
        schema = {"type": "record", "name": "r", "fields": fields}
        return build_avro_file(spark, schema, [{"code": value}])

    contents = {"1": build_file("int", 7), "2": build_file("string", "017")}
    files_df = create_dataframe(
        spark,
        [(int(name), name, body) for name, body in contents.items()],
        "road_files",
    )
    source = files_df if in_table else write_files(tmp_path, contents)
    assert_same_rows(
        read_avro(spark, source, "code STRING").records, [(1, 1, "7"), (2, 1, "017")]
    )
    bigint_intake = read_avro(spark, source, "code BIGINT")
    assert (
        collect_tuples(bigint_intake.records),
        get_rejected_file_names(bigint_intake),
    ) == ([(1, 1, 7)], {"2"})


def test_avro_types_are_inferred_from_embedded_schemas(spark, tmp_path):
    def build_file(fields: dict[str, tuple]) -> bytes:
        schema_fields = [
            {"name": name, "type": spec[0]} for name, spec in fields.items()
        ]
        schema = {
            "type": "record",
            "name": "r",
            "namespace": "made.up",
            "fields": schema_fields,
        }
        return build_avro_file(
            spark, schema, [{name: spec[1] for name, spec in fields.items()}]
        )

    def make_logical_type(base_type: str, name: str, **attributes) -> dict:
        return {"type": base_type, "logicalType": name, **attributes}

    point_schema = {
        "type": "record",
        "name": "point",
        "fields": [{"name": "x", "type": "double"}],
    }
    # Field name -> (Avro type, written value, expected value).
    fields = {
        "flag": ("boolean", True, True),
        "ratio": ("float", 0.5, 0.5),
        "raw": ("bytes", "\0\xff", b"\0\xff"),
        "pair": ({"type": "fixed", "name": "two", "size": 2}, "ab", b"ab"),
        "kind": ({"type": "enum", "name": "kind", "symbols": ["H", "P"]}, "P", "P"),
        "first": (point_schema, {"x": 1.25}, {"x": 1.25}),
        "more": ({"type": "array", "items": "point"}, [{"x": -1e300}], [{"x": -1e300}]),
        "sizes": ({"type": "map", "values": "long"}, {"я": 2**62}, [("я", 2**62)]),
        "day": (make_logical_type("int", "date"), -1, date(1969, 12, 31)),
        "at": (
            make_logical_type("long", "timestamp-millis"),
            1500,
            datetime(1970, 1, 1, 0, 0, 1, 500000, UTC),
        ),
        "local": (
            make_logical_type("long", "local-timestamp-micros"),
            7,
            datetime(1970, 1, 1, 0, 0, 0, 7),
        ),
        "sum": (
            make_logical_type("bytes", "decimal", precision=5, scale=2),
            "\xff",
            Decimal("-0.01"),
        ),
        "code": ("int", 7, "7"),
    }
    folder = write_files(
        tmp_path,
        {"1": build_file(fields), "2": build_file({"code": ("string", "007")})},
    )
    first_row, second_row = collect_tuples(
        read_avro(spark, folder).records.orderBy("file_no")
    )
    assert first_row[2:] == tuple(spec[2] for spec in fields.values())
    assert second_row[2:] == (*[None] * (len(fields) - 1), "007")
    assert get_rejected_file_names(read_avro(spark, folder, "flag BOOLEAN")) == {"2"}


def test_parquet_row_numbers_follow_file_and_row_order(spark, tmp_path):
    values = list(range(900, 0, -1))
    pq.write_table(
        pa.table({"a.b": values[:700]}), tmp_path / "1.parquet", row_group_size=100
    )
    pq.write_table(pa.table({"a.b": values[700:]}), tmp_path / "2 я.parquet")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_parquet_with_row_no(spark, str(tmp_path)).records
        assert [value for _, value in sorted(collect_tuples(df))] == values


def test_folder_readers_do_not_shuffle_raw_input(spark, tmp_path, as_if_huge):
    folder = write_files(
        tmp_path, {"1": "<r><row><a>1</a></row></r>", "2": '[{"a": 1}]', "3": ""}
    )
    with written_plans() as plans:
        read_xml(spark, folder, {"a": "a"}).materialized()
        read_json_arrays(spark, folder, "a INT").materialized()
        plans.append(explain_plan(read_lines(spark, folder)))
    exchanges_and_sorts = operators(plans, "Exchange", "Sort", "BroadcastExchange")
    assert exchanges_and_sorts and not any(
        "body#" in node or "content#" in node for node in exchanges_and_sorts
    )
    assert not any("line_text#" in node for node in operators(plans, "Window"))
    assert sum("Scan text" in node for node in operators(plans, "Scan")) == 1
