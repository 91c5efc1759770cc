"""Convert binary datasets to text formats without changing any values."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.sinks.datasets import write_csv, write_json_lines
from tallyard.sources.avro import read_avro
from tallyard.sources.files import Source


def parquet_to_csv(spark: SparkSession, source: Source, path: str) -> DataFrame:
    """Convert a Parquet dataset to CSV and return the written data."""
    return write_csv(
        spark.read.parquet(source) if isinstance(source, str) else source, path
    )


def avro_to_json(
    spark: SparkSession,
    source: Source,
    path: str,
    quarantine_path: str,
    schema: str | None = None,
) -> DataFrame:
    """Convert Avro files to JSON Lines and return the written data.

    Each object also includes ``file_no`` and ``record_no``, because part files do not preserve
    order and later records in a lookup table override earlier ones.
    """
    return write_json_lines(
        read_avro(spark, source, schema).quarantine(quarantine_path), path
    )
