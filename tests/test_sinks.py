"""Test writer output on disk and read consistency after failed writes."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyard.sinks import datasets
from tallyard.sinks.store import TableStore, publish_tables
from tallyard.sinks.workbooks import Sheet, export_workbooks, find_stale_workbooks
from tallyard.workspace import (
    get_application_folder,
    materialize,
    own_scratch,
    run_concurrently,
    get_stable_output_folder,
)
from tests.support.files import read_workbook
from tests.support.tables import (
    assert_same_rows,
    create_dataframe,
    settings,
    collect_tuples,
)

EDGE_CASE_TEXTS = [
    " 007 ",
    'а, "б"',
    "\\",
    "a\r\nb\rc\n",
    "<&>",
    "_x0041_",
    "\x01\x1f",
    "#🚗",
    "null",
]


def read_output_text(folder: Path) -> str:
    return "".join(part.read_bytes().decode() for part in sorted(folder.glob("part-*")))


def test_csv_output_format(spark, tmp_path):
    rows = [
        (' а,"б" ', float("nan"), datetime(2003, 1, 31, 0, 0, 0, 7)),
        ("", 0.1, None),
    ]
    df = create_dataframe(spark, rows, "name STRING, fact DOUBLE, at TIMESTAMP_NTZ")
    datasets.write_csv(df.coalesce(1), str(tmp_path / "out"))
    expected = 'name,fact,at\n" а,""б"" ",,2003-01-31 00:00:00.000007\n,0.1,\n'
    assert read_output_text(tmp_path / "out") == expected


@pytest.mark.parametrize(
    "setting, sizes",
    [("0", [250_000, 10]), ("4", [4, 4, 2])],
    ids=["default", "session"],
)
def test_large_partition_is_split_into_multiple_csv_files(
    spark, tmp_path, setting, sizes
):
    df = spark.range(sum(sizes), numPartitions=1).withColumn("note", F.lit("a\nb"))
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": setting}):
        stored_df = datasets.write_csv(df, str(tmp_path / "out"))
    file_contents = [
        part.read_text() for part in sorted((tmp_path / "out").glob("part-*"))
    ]
    assert [text.count('"a\nb"') for text in file_contents] == sizes
    assert all(text.startswith("id,note\n") for text in file_contents)
    assert stored_df.count() == sum(sizes) and df.exceptAll(stored_df).isEmpty()


def test_json_lines_output_format(spark, tmp_path):
    df = create_dataframe(spark, [(1, "Север"), (2, None)], "id INT, name STRING")
    datasets.write_json_lines(df.coalesce(1), str(tmp_path / "out"))
    assert (
        read_output_text(tmp_path / "out")
        == '{"id":1,"name":"Север"}\n{"id":2,"name":null}\n'
    )


@pytest.mark.parametrize(
    "write", [datasets.write_csv, datasets.write_json_lines, datasets.write_parquet]
)
def test_write_overwrites_dataset_and_round_trips_values(spark, tmp_path, write):
    timestamp = datetime(1999, 12, 31, 23, 59, 59, 999999)
    rows = [
        (text, 1e22 / 3**n, timestamp)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "я" * 100_000])
    ]
    path = str(tmp_path / "out")
    write(spark.range(3), path)
    stored_df = write(
        create_dataframe(spark, rows, "text STRING, fact DOUBLE, at TIMESTAMP_NTZ"),
        path,
    )
    assert sorted(collect_tuples(stored_df)) == sorted(rows)


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    def list_part_files() -> set[Path]:
        return set(tmp_path.rglob("part-*"))

    path = str(tmp_path / "out")
    schema = "year INT, fact INT"
    datasets.write_parquet(
        create_dataframe(spark, [(2002, 1), (2003, 2), (None, 3)], schema),
        path,
        ["year"],
    )
    files_before = list_part_files()
    stored_df = datasets.overwrite_partitions(
        create_dataframe(spark, [(2003, 4)], schema), path, ["year"]
    )
    assert_same_rows(stored_df, [(2002, 1), (2003, 4), (None, 3)])
    assert {part.parent.name for part in files_before ^ list_part_files()} == {
        "year=2003"
    }


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path):
    root = str(tmp_path)
    publish_tables(spark, root, {"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).select(
        F.raise_error("stopped").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, root, {"a": spark.range(2), "b": failing_df})
    snapshot = TableStore(spark, root)
    publish_tables(spark, root, {"a": spark.range(3), "b": spark.range(3)})
    assert [df.count() for df in snapshot.read_all().values()] == [1, 1]
    assert [df.count() for df in TableStore(spark, root).read_all().values()] == [3, 3]


def test_store_loads_latest_commit_and_rejects_stale_writer(spark, tmp_path):
    stale_store = TableStore(spark, str(tmp_path))
    for version in range(1, 20):
        store = TableStore(spark, str(tmp_path))
        assert store.note("number", 0) == store.version == version - 1
        with store.transaction() as txn:
            txn.set_note("number", version)
    with pytest.raises(FileExistsError), stale_store.transaction() as txn:
        txn.set_note("number", 0)


def test_upsert_rewrites_only_affected_shards(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    schema = "year INT, key STRING, value INT"
    folders = []
    for rows in (
        [(1, "a", 1), (2, "a", 2), (2, None, 3)],
        [(2, None, 4), (3, "a", 5)],
        [],
    ):
        with store.transaction() as txn:
            txn.upsert(
                "t",
                create_dataframe(spark, rows, schema),
                ["year", "key"],
                F.col("year"),
            )
        folders.append(set(store.folders("t")))
    assert_same_rows(
        store.read("t"), [(1, "a", 1), (2, "a", 2), (2, None, 4), (3, "a", 5)]
    )
    assert [Path(folder).name for folder in folders[0] & folders[1]] == ["shard=1"]
    assert folders[1] == folders[2]


def test_read_shards_uses_requested_rows_not_last_sharded_batch(
    spark, tmp_path, as_if_huge
):
    df, period = spark.range(600), F.expr("id % 3")
    with TableStore(spark, str(tmp_path)).transaction() as txn:
        txn.append("t", df, txn.spread("t", df, ["id"], period))
        incoming_df = df.filter("id % 3 = 0")
        other_df = df.filter("id % 3 = 1")
        shard = txn.spread("t", incoming_df, ["id"], period)
        for requested_df in (incoming_df, other_df):
            assert_same_rows(
                txn.read_shards("t", requested_df, shard), collect_tuples(requested_df)
            )


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyard.sinks.store._PIECES_PER_MERGE", 3)
    store = TableStore(spark, str(tmp_path))
    for i in range(10):
        with store.transaction() as txn:
            txn.append("plain", spark.range(i, i + 1))
            txn.append("sharded", spark.range(i, i + 1), F.expr("id % 2"))
    assert [len(store.folders(name)) for name in ("plain", "sharded")] == [2, 6]
    for df in store.read_all().values():
        assert_same_rows(df, [(i,) for i in range(10)])


def test_workbook_for_removed_key_is_reported_as_stale(spark, tmp_path, caplog):
    df = spark.range(2).selectExpr("string(id) AS workbook", "id")
    previous_export = export_workbooks([Sheet("s", df, ["id"])], str(tmp_path))
    current_export = export_workbooks(
        [Sheet("s", df.filter("id = 0"), ["id"])], str(tmp_path)
    )
    assert "also holds 1 workbooks" in caplog.text
    stale_paths = collect_tuples(
        previous_export.filter("workbook = '1'").select("path")
    )
    assert (
        collect_tuples(find_stale_workbooks(current_export, str(tmp_path)))
        == stale_paths
    )


def test_oversized_sheets_and_invalid_names_are_rejected_before_writing(
    spark, tmp_path
):
    df = spark.range(7).selectExpr("string(id < 4) AS workbook", "id")
    with pytest.raises(ValueError, match="'true' would have 5 rows"):
        export_workbooks([Sheet("s", df, ["id"])], str(tmp_path), max_rows=4)
    for name in ("x" * 32, "a/b", ""):
        with pytest.raises(ValueError, match="name of a sheet"):
            Sheet(name, df, ["id"])
    assert not list(tmp_path.iterdir())
    assert (
        export_workbooks([Sheet("s", df, ["id"])], str(tmp_path), max_rows=5).count()
        == 2
    )


def test_materialize_writes_to_shared_application_folder(spark):
    shared_folder = get_application_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def get_folder(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    before = get_folder(materialize(spark.range(1)))
    with own_scratch(spark):
        (inside,) = run_concurrently(
            spark, lambda: get_folder(materialize(spark.range(1)))
        )
        assert inside.exists()
    after = get_folder(materialize(spark.range(1)))
    assert [path.exists() for path in (before, inside, after)] == [True, False, True]


def test_application_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_application_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:/x/"})
        )
        == "hdfs:/x/tallyard-app"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_application_folder(make_cluster_session({}))


def test_stable_output_folder_is_independent_of_application_id(spark):
    assert spark.sparkContext.applicationId not in get_stable_output_folder(
        spark, "reports", "tables"
    )
