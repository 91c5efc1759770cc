"""Load input files as a table and decode them on the executors.

A *file table* has one row per file: ``file_no``, ``file_name`` and ``body``. Every reader accepts
a file table or a directory. Each file loads atomically: an unreadable file produces no records
and is reported with its rejection reason and contents so that it can be repaired.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256
from itertools import batched, chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.operators.joins import broadcast_if_small, probe_join
from tallyard.sources.listing import list_files, path_key, scan_files, with_file_no
from tallyard.workspace import (
    materialize,
    new_output_folder,
    register_pickle_by_value,
    task_count,
)

log = logging.getLogger(__name__)

# Records are emitted only after the whole file decodes successfully. A file with more batches than
# this is validated to the end without buffering the rest, then decoded a second time.
_MAX_BUFFERED_BATCHES = 16


@dataclass(frozen=True)
class Files:
    """A batch of input files, with their contents in the ``bodies`` file table.

    File contents are never joined just to assign file numbers. For a directory source, ``file_no``
    initially holds a path hash, which ``numbered`` resolves against ``listing`` after decoding.
    """

    bodies: DataFrame
    listing: DataFrame | None = None

    def numbered(self, df: DataFrame, salt_by: Sequence[str] = ()) -> DataFrame:
        """Resolve ``file_no``. Pass position columns as ``salt_by`` if a file can have many rows."""
        return df if self.listing is None else with_file_no(df, self.listing, salt_by)

    def unseen(self, fingerprints: DataFrame) -> "Files":
        """Return the files that do not match the ``fingerprints`` of previously ingested files."""
        current_df = self.bodies.select(
            "file_no", "file_name", F.sha2("body", 256).alias("digest")
        )
        new_files = probe_join(
            materialize(current_df),
            fingerprints.drop("file_no"),
            ["file_name", "digest"],
            "left_anti",
        )
        new_file_nos = broadcast_if_small(materialize(new_files.select("file_no")))
        return replace(
            self, bodies=self.bodies.join(new_file_nos, "file_no", "left_semi")
        )


Source = DataFrame | str | Files
Decoder = Callable[[bytes | str], Iterable[tuple]]


@dataclass(frozen=True)
class Intake:
    """An ingestion result: ``records`` from readable files and ``rejected`` files with reasons.

    ``decode_files`` also populates ``fingerprints`` with each file's name and content digest,
    which identify the file across loads.
    """

    records: DataFrame
    rejected: DataFrame
    fingerprints: DataFrame | None = None

    @classmethod
    def split(cls, decoded_df: DataFrame, files: Files) -> "Intake":
        """Materialize the decoder output and separate data records from file status rows.

        File status rows have a non-null ``reason``, ``digest`` or both.
        """
        materialized_df = materialize(
            decoded_df.withColumn("_place", F.monotonically_increasing_id())
        )
        records = materialized_df.where("reason IS NULL AND digest IS NULL").drop(
            "reason", "digest", "body"
        )
        status_df = files.numbered(
            materialized_df.where("reason IS NOT NULL OR digest IS NOT NULL")
        )
        return cls(
            files.numbered(records, ["_place"]).drop("_place"),
            status_df.where("reason IS NOT NULL").select(
                "file_no", "file_name", "reason", "body"
            ),
            status_df.where("digest IS NOT NULL").select(
                "file_no", "file_name", "digest"
            ),
        )

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "Intake":
        """Transform the records, keeping the rejected files."""
        return replace(self, records=transform(self.records))

    def materialized(self) -> "Intake":
        """Materialize the records for reuse by multiple downstream steps."""
        return self.then(materialize)

    def quarantine(self, path: str | None = None) -> DataFrame:
        """Write the rejected files to ``path`` or a new shared directory and return the records."""
        path = path or new_output_folder(self.records.sparkSession, "quarantine")
        self.rejected.write.mode("overwrite").parquet(path)
        log.info("Unreadable files, if there were any, are in %s", path)
        return self.records


def read_files(spark: SparkSession, source: Source) -> Files:
    """Load a file table, directory or glob. Files read from a path are numbered in path order."""
    if isinstance(source, Files):
        return source
    if isinstance(source, DataFrame):
        return Files(source.select("file_no", "file_name", "body"))
    scan_df = scan_files(spark, source)
    listing = list_files(scan_df)
    # Scans skip zero-byte files, so add them back to ensure they are reported too.
    bodies = scan_df.union(listing.where("is_empty").selectExpr("file_name", "X''"))
    return Files(
        bodies.select(path_key().alias("file_no"), "file_name", "body"), listing
    )


def decode_files(
    files: Files, decoder: Decoder, record_schema: str, batch_size: int = 10_000
) -> Intake:
    """Run ``decoder(body)`` on every file, for formats Spark cannot read natively.

    The decoder yields tuples matching ``record_schema``, or raises to reject the file.
    """
    status_schema = "reason STRING, digest STRING, body BINARY"
    schema = StructType.fromDDL(
        f"file_no BIGINT, file_name STRING, {status_schema}, {record_schema}"
    )
    row_type = pa.struct(to_arrow_schema(schema))
    null_record = (None,) * (len(schema) - 5)

    def to_record_batch(rows: Iterable[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    def decode_file(
        file_no: int, file_name: str, body: bytes | str
    ) -> Iterable[pa.RecordBatch]:
        content = body.encode() if isinstance(body, str) else body
        digest = sha256(content or b"").hexdigest()

        def decode_batches() -> Iterator[pa.RecordBatch]:
            rows = (
                (file_no, file_name, None, None, None, *record)
                for record in decoder(body)
            )
            status_row = (file_no, file_name, None, digest, None, *null_record)
            return map(to_record_batch, batched(chain(rows, [status_row]), batch_size))

        try:
            batches = decode_batches()
            buffered_batches = list(islice(batches, _MAX_BUFFERED_BATCHES))
            return decode_batches() if sum(1 for _ in batches) else buffered_batches
        except MemoryError:
            # This is a worker failure rather than a bad file, so let Spark retry the task.
            raise
        except Exception as error:
            reason = f"{type(error).__name__}: {error}"
            return [
                to_record_batch(
                    [(file_no, file_name, reason, digest, content, *null_record)]
                )
            ]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_row in zip(*batch.columns):
                yield from decode_file(*(value.as_py() for value in file_row))

    register_pickle_by_value(decoder)
    return Intake.split(
        _repartition_for_decoding(files).mapInArrow(decode_partition, schema), files
    )


def _repartition_for_decoding(files: Files) -> DataFrame:
    """Repartition a file table that could leave cores idle, as decoding costs far more than scanning.

    Spark already distributes the files of a directory source across partitions.
    """
    parallelism = files.bodies.sparkSession.sparkContext.defaultParallelism
    if files.listing is not None or task_count(files.bodies) > parallelism:
        return files.bodies
    return files.bodies.repartition(parallelism, "file_no")
