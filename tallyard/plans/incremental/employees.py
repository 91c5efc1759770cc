"""Upsert incoming staff files into the employee dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.aggregates import last_per_key
from tallyard.operators.joins import join_on
from tallyard.plans.landing.staff import read_staff
from tallyard.plans.warehouse.build import STAFF_LOOKUP
from tallyard.plans.warehouse.dimensions import EMPLOYEE_COLUMNS, prepare_employee_rows
from tallyard.plans.warehouse.orders import select_staff_surnames
from tallyard.sinks.store import TableStore
from tallyard.sources.files import Source


def upsert_employees(store: TableStore, staff_files: Source) -> DataFrame:
    """Upsert staff files into ``dim_employee`` and return its rows with their merge ``action``.

    The latest record per emp_num replaces all existing rows with that key. New mechanics are also
    added to the staff lookup so later tasks can match them. Unreadable files and records without
    an emp_num are appended to the ``quarantine_staff*`` tables.
    """
    parsed = read_staff(store.spark, staff_files)
    valid_records = prepare_employee_rows(parsed.records).filter("emp_num IS NOT NULL")
    latest = last_per_key(valid_records, ["emp_num"], ["file_no", "element_no"])
    with store.transaction() as txn:
        merged = txn.replace(
            "employee_merge", _merge_employees(txn.read("dim_employee"), latest)
        )
        txn.together(
            lambda: txn.replace("dim_employee", merged.drop("action")),
            lambda: txn.append_new(STAFF_LOOKUP, select_staff_surnames(latest)),
            lambda: txn.append_new("quarantine_staff", parsed.rejected),
            lambda: txn.append_new(
                "quarantine_staff_records", parsed.records.filter("emp_num IS NULL")
            ),
        )
    return merged


def _merge_employees(existing: DataFrame, latest: DataFrame) -> DataFrame:
    record = f"struct({', '.join(EMPLOYEE_COLUMNS)})"
    existing_by_key = existing.groupBy("emp_num").agg(
        F.count("*").alias("stored_rows"), F.expr(f"first({record}) AS stored")
    )
    action = f"""
        CASE WHEN stored_rows IS NULL THEN 'inserted'
             WHEN stored_rows = 1 AND stored <=> {record} THEN 'unchanged'
             ELSE 'updated' END AS action"""
    incoming = join_on(latest, existing_by_key, ["emp_num"]).selectExpr(
        *EMPLOYEE_COLUMNS, action
    )
    unmatched = join_on(existing, latest.select("emp_num"), ["emp_num"], "left_anti")
    return incoming.unionByName(unmatched.withColumn("action", F.lit("kept")))
