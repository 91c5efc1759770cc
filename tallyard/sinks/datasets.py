"""Single-dataset writers. Each overwrites its target and returns the data read back from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyard.functions.numbers import nan_to_null
from tallyard.operators.columns import map_columns, project
from tallyard.sources.csv import CSV_DIALECT, read_csv

# Spark's default timestamp formats only have millisecond precision.
_MICROSECOND_TIMESTAMPS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# CSV files may contain quoted line breaks, so they are not splittable: one task reads each file.
_CSV_FILE_ROWS = 250_000


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet, optionally partitioned by the ``partition_by`` columns."""
    return _save_parquet(rows, path, partition_by, "static")


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the whole table."""
    return _save_parquet(rows, path, partition_by, "dynamic")


def write_csv(
    rows: DataFrame, path: str, *, separator: str = ",", encoding: str = "UTF-8"
) -> DataFrame:
    """Write CSV with a header in every file. Null, NaN and '' all become empty fields.

    Files are capped at 250,000 rows, or at ``spark.sql.files.maxRecordsPerFile`` if that is set.
    """
    spark = rows.sparkSession
    max_rows_per_file = (
        int(spark.conf.get("spark.sql.files.maxRecordsPerFile")) or _CSV_FILE_ROWS
    )
    float_columns = [
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]
    map_columns(rows, float_columns, nan_to_null).write.options(
        **CSV_DIALECT,
        **_MICROSECOND_TIMESTAMPS,
        sep=separator,
        encoding=encoding,
        emptyValue="",
    ).option("maxRecordsPerFile", max_rows_per_file).csv(path, mode="overwrite")
    return read_csv(spark, path, rows.schema, separator=separator, encoding=encoding)


def write_json_lines(rows: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per line, with explicit nulls and non-ASCII text unescaped."""
    rows.write.options(**_MICROSECOND_TIMESTAMPS, ignoreNullFields=False).json(
        path, "overwrite"
    )
    return rows.sparkSession.read.schema(rows.schema).json(path)


def _save_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrame:
    writer = rows.write.option("partitionOverwriteMode", overwrite_mode).partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite")
    return project(
        rows.sparkSession.read.schema(rows.schema).parquet(path), rows.columns
    )
