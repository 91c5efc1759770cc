"""Inspect file schemas before the JVM scan, without loading entire files.

Avro and Parquet files embed their schema, referred to here as the *layout*. Files with different
layouts must be read separately, and truncated files must be excluded. Tasks open the files through
PyArrow and seek within them, so file size is not a constraint.
"""

import re
from collections.abc import Callable, Iterator
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.pivots import collect_headings
from tallyard.sources.files import Intake
from tallyard.sources.listing import list_files, scan_files
from tallyard.workspace import materialize, register_pickle_by_value

# Rejected files above this size are reported without a body. The source file remains in place.
_MAX_COPIED_BYTES = 64 << 20


def inspect_file_layouts(
    spark: SparkSession, path: str, read_layout: Callable[[BinaryIO], str]
) -> Intake:
    """Return ``file_no``, ``file_name``, ``path_key`` and ``layout`` for each valid file in ``path``.

    ``read_layout`` raises ``ValueError`` or ``EOFError`` to reject a file. Any other error, such
    as a storage failure, fails the task.
    """

    def inspect_file(uri: str) -> tuple[str | None, str | None, bytes | None]:
        # Arrow requires ASCII URIs and uses the s3 scheme in place of Hadoop's s3a.
        filesystem, file_path = FileSystem.from_uri(
            re.sub("^s3a:", "s3:", quote(uri, safe=punctuation))
        )
        with filesystem.open_input_file(file_path) as file:
            try:
                return read_layout(file), None, None
            except (ValueError, EOFError) as error:
                body = (
                    file.read_at(file.size(), 0)
                    if file.size() <= _MAX_COPIED_BYTES
                    else None
                )
                return None, f"{type(error).__name__}: {error}", body

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        result_fields = {
            "layout": pa.string(),
            "reason": pa.string(),
            "body": pa.binary(),
        }
        for batch in batches:
            for row_index, uri in enumerate(batch["file_name"].to_pylist()):
                result_arrays = (
                    pa.array([value], data_type)
                    for value, data_type in zip(
                        inspect_file(uri), result_fields.values()
                    )
                )
                columns = [*batch.slice(row_index, 1).columns, *result_arrays]
                yield pa.record_batch(columns, [*batch.column_names, *result_fields])

    register_pickle_by_value(read_layout)
    listing = list_files(scan_files(spark, path)).select(
        "file_no", "file_name", "path_key"
    )
    schema = f"{listing.schema.toDDL()}, layout STRING, reason STRING, body BINARY"
    repartitioned_df = listing.repartition(
        spark.sparkContext.defaultParallelism, "file_no"
    )
    inspected_df = materialize(repartitioned_df.mapInArrow(inspect_partition, schema))
    return Intake(
        inspected_df.filter("reason IS NULL").drop("reason", "body"),
        inspected_df.filter("reason IS NOT NULL").select(
            "file_no", "file_name", "reason", "body"
        ),
    )


def get_distinct_layouts(files: DataFrame) -> list[str]:
    """Return the distinct ``layout`` values, ordered by the first ``file_no`` that uses each."""
    first_occurrences = files.groupBy("layout").agg(F.min("file_no").alias("first"))
    return [
        row.layout
        for row in sorted(
            collect_headings(first_occurrences), key=lambda row: row.first
        )
    ]
