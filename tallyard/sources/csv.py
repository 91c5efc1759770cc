"""Read RFC 4180 CSV: a header row, doubled quotes in quoted fields and no backslash escapes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyard.operators.columns import trim_headers
from tallyard.sources.decoders.documents import csv_records
from tallyard.sources.files import Intake, Source, decode_files, read_files

CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    separator: str = ",",
    encoding: str = "UTF-8",
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV dataset. If no ``schema`` is given, infer one and trim the column names.

    Empty fields are null, and a record that does not match the schema fails the job. Multiline
    parsing makes files unsplittable; pass ``multi_line=False`` for very large files that have no
    quoted line breaks.
    """
    reader = spark.read.options(
        **CSV_DIALECT,
        sep=separator,
        encoding=encoding,
        multiLine=multi_line,
        mode="FAILFAST",
    )
    if schema is None:
        return trim_headers(reader.csv(path, inferSchema=True))
    return reader.csv(path, schema)


def read_keyed_csv(spark: SparkSession, source: Source, key: str) -> Intake:
    """Read CSV files whose headers may differ, as long as each has the column ``key``.

    Each record has ``file_no``, ``record_no``, the key value as ``code`` and a ``cells`` map of
    the other columns. Empty cells are null. A file is rejected if it has an unclosed quote or a
    record with the wrong number of fields.
    """
    schema = "record_no INT, code STRING, cells MAP<STRING, STRING>"
    return decode_files(
        read_files(spark, source), partial(csv_records, key=key), schema
    )
