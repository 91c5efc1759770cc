"""Streaming readers for inbox folders, and exactly-once micro-batch commits.

The jobs keep their state in stored tables rather than in Spark's state store. They must accept
rows that are years late, so no watermark could ever expire that state, and a table can be
sharded, read by other jobs, and updated without sending all of a hot key's rows to one task.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyard.sinks.store import Snapshot, TableStore, Transaction
from tallyard.sources.listing import get_file_names, decode_path, scan_files
from tallyard.sources.tables import SCHEMAS
from tallyard.workspace import materialize, own_scratch

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
# Metadata key on the ``file_name`` column that holds a raw file stream's source folder.
_INBOX = "inbox"


def read_inbox(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of the source table ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_file_inbox(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw files moved into ``folder`` as rows of ``file_no``, ``file_name`` and ``body``.

    Files cannot be numbered in order ahead of their arrival, so ``file_no`` is a hash of the path.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder).select(
        F.xxhash64("path").alias("file_no"),
        F.col("path").alias("file_name", metadata={_INBOX: folder}),
        F.col("content").alias("body"),
    )


def with_empty_files(
    batch_df: DataFrame, stream: DataFrame, store: Snapshot, processed_table: str
) -> DataFrame:
    """Add empty files not yet recorded in ``processed_table`` to a ``read_file_inbox`` batch.

    A zero-byte file triggers a micro-batch but produces no row, so the inbox is listed directly.
    """
    folder = stream.schema["file_name"].metadata.get(_INBOX)
    if folder is None:
        return batch_df
    listing = get_file_names(
        scan_files(batch_df.sparkSession, folder, recursive=False)
    ).filter("is_empty")
    empty_files = listing.select(decode_path().alias("file_name"))
    new_files = empty_files.join(
        store.read(processed_table, like=empty_files), "file_name", "left_anti"
    )
    return batch_df.union(
        materialize(new_files).selectExpr("xxhash64(file_name)", "file_name", "X''")
    )


def build_transactional_writer(
    stream: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, Transaction], None],
) -> DataStreamWriter:
    """Return an unstarted writer that runs ``process_batch`` in one transaction per micro-batch.

    Spark may replay the last batch after a restart. The batch ID is committed with the tables,
    so an already committed batch is detected and skipped. Batch IDs reset when a checkpoint is
    lost, so only the streaming query that created the tables may write to them.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, root)
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        owner_query_id, last_batch_id = store.note("stream", (query_id, -1))
        if owner_query_id != query_id:
            raise RuntimeError(
                f"The tables in {root} belong to a stream whose checkpoint is gone"
            )
        if batch_id <= last_batch_id:
            log.info("Skipping batch %d, which %s already holds", batch_id, root)
            return
        with own_scratch(store.spark), store.transaction() as txn:
            process_batch(batch_df, txn)
            txn.set_note("stream", (query_id, batch_id))

    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{root}/_stream"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. Use ``writer.start()`` for a long-running query."""
    writer.trigger(availableNow=True).start().awaitTermination()
