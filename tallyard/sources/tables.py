"""Source tables of raw records and input files, stored as Parquet in a single directory.

``line_no``, ``row_no``, ``record_no`` and ``file_no`` are sequence numbers. They are unique, may
have gaps, and define the source order when sorted ascending. Do not rely on physical row order.
"""

from pyspark.sql import DataFrame, SparkSession

_TEXT_FILE_SCHEMA = "file_no BIGINT, file_name STRING, body STRING"
_BINARY_FILE_SCHEMA = "file_no BIGINT, file_name STRING, body BINARY"

SCHEMAS = {
    "client_lines": "line_no BIGINT, file_name STRING, line_text STRING",
    "employees": (
        "emp_num BIGINT, last_name STRING, first_name STRING, second_name STRING, coeff BIGINT"
    ),
    "task_rows": (
        "row_no BIGINT, workbook STRING, sheet_name STRING, master STRING, vin STRING, "
        "operation STRING, number_of_hours STRING, price_of_repair STRING, "
        "manufacture_year STRING, manufacturer STRING, model STRING"
    ),
    "indicator_facts": (
        "row_no BIGINT, fact_date TIMESTAMP_NTZ, dor_id BIGINT, var_id STRING, operiod STRING, "
        "fact DOUBLE, unit_id BIGINT, loaded_at TIMESTAMP_NTZ"
    ),
    "roads": "record_no BIGINT, dor_id BIGINT, dor_name STRING",
    "indicators": "record_no BIGINT, var_id STRING, var_name STRING",
    "employee_files": _TEXT_FILE_SCHEMA,
    "task_workbooks": _BINARY_FILE_SCHEMA,
    "road_files": _BINARY_FILE_SCHEMA,
    "indicator_files": _TEXT_FILE_SCHEMA,
    "period_files": _TEXT_FILE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple source tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
