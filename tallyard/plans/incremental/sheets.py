"""Incremental task loads in which a resent sheet replaces its previous version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import probe_join
from tallyard.operators.salting import salted_join_for
from tallyard.sinks.store import TableStore
from tallyard.workspace import materialize

SHEET_KEY = ("base_workbook", "sheet_name")

# Version suffix in a workbook name: 'a_v2.xlsx' is a later version of 'a.xlsx'.
_VERSION_SUFFIX = r"_v[0-9]+(?=\.xlsx\z)"


def load_sheets(store: TableStore, tasks: DataFrame) -> None:
    """Load the rows of complete workbooks into the ``tasks`` table in a single commit.

    The version of a sheet with the highest ``row_no`` fully replaces the others.
    ``sheet_versions`` tracks the latest versions, so loads are idempotent and independent of batch
    order. New sheets are appended, and only shards containing replaced sheets are rewritten.
    """
    rows = tasks.withColumn(
        "base_workbook", F.regexp_replace("workbook", _VERSION_SUFFIX, "")
    )
    incoming_versions = materialize(
        rows.groupBy(*SHEET_KEY).agg(
            F.max_by("workbook", "row_no").alias("workbook"),
            F.max("row_no").alias("last_row_no"),
        )
    )
    with store.transaction() as txn:
        shard = txn.spread("sheet_versions", incoming_versions, SHEET_KEY)
        stored_versions = txn.read_shards("sheet_versions", incoming_versions, shard)
        stored_row_nos = stored_versions.selectExpr(*SHEET_KEY, "last_row_no AS known")
        joined = probe_join(incoming_versions, stored_row_nos, SHEET_KEY, "left")
        new_versions = materialize(
            joined.filter("known IS NULL OR last_row_no > known")
        )
        salted_join = salted_join_for(rows, ["workbook"], deal_by=["row_no"])
        new_tasks = materialize(
            salted_join(rows, new_versions, ["workbook", "sheet_name"], "left_semi")
        )

        def upsert(table_name: str, new_rows: DataFrame) -> None:
            table_shard = txn.spread(table_name, new_rows, SHEET_KEY)
            txn.delete(
                table_name,
                new_versions.filter("known IS NOT NULL"),
                SHEET_KEY,
                table_shard,
            )
            txn.append(table_name, new_rows, table_shard)

        txn.together(
            lambda: upsert("tasks", new_tasks),
            lambda: upsert("sheet_versions", new_versions.drop("known")),
        )
