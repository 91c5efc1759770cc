"""A content-addressed archive of WARC records.

Each distinct payload is stored once, keyed by its SHA-256. The original headers are stored
separately with their payload's address. Joining the two reconstructs each record byte for byte.

Payloads are bucketed by address. They are shuffled once, for deduplication on write. Reading the
archive shuffles only the headers.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.warc import BLANK_LINE, content_address, split_records
from tallyard.operators.salting import salted_join_for
from tallyard.operators.skew import apply_by_group_size
from tallyard.storage import Folder
from tallyard.workspace import run_concurrently

# Commit marker: written last, so its presence means the archive is complete.
_MANIFEST = "manifest.json"


class ContentArchive:
    """A write-once archive in the ``root`` directory, readable from any session."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._root = self._folder.absolute_path()

    def store_records(self, records: DataFrame) -> None:
        """Archive complete WARC records, as returned by ``read_warc_files``."""
        parts = split_records(records)
        address = content_address(F.col("payload")).alias("address")
        self.store(parts.select("header", address), parts.select("payload"))

    def store(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Archive (header, address) and (payload) rows, as returned by ``capture_pages``.

        Payloads are deduplicated by content, and a hash collision fails the job. An interrupted
        write can be retried; a completed archive is never overwritten.
        """
        if self._folder.exists(_MANIFEST):
            raise FileExistsError(f"{self._root} already holds an archive")
        buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        attempt = uuid4().hex[:12]
        collision_message = F.concat(
            F.lit("Different payloads have the address "), "address"
        )
        deduplicated = (
            payloads.groupBy(content_address(F.col("payload")).alias("address"))
            .agg(F.collect_set("payload").alias("versions"))
            .filter(F.assert_true(F.size("versions") == 1, collision_message).isNull())
            .selectExpr("address", "versions[0] AS payload")
        )
        writer = deduplicated.write.bucketBy(buckets, "address").options(
            compression="zstd"
        )
        with self._table_name() as table:
            run_concurrently(
                self._spark,
                lambda: writer.saveAsTable(
                    table, "parquet", path=self._path("payloads", attempt)
                ),
                lambda: headers.write.parquet(
                    self._path("headers", attempt), compression="zstd"
                ),
            )
        self._folder.create_text(
            _MANIFEST, json.dumps({"attempt": attempt, "buckets": buckets})
        )

    def headers(self) -> DataFrame:
        """Return each record's ``header`` and payload ``address`` (null if it has no payload)."""
        path = self._path("headers", self._manifest()["attempt"])
        return self._spark.read.schema("header BINARY, address STRING").parquet(path)

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload`` and its ``address``."""
        manifest = self._manifest()
        location = self._path("payloads", manifest["attempt"]).replace("'", r"\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (address STRING, payload BINARY) USING parquet "
                f"CLUSTERED BY (address) INTO {manifest['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    def records(self) -> DataFrame:
        """Reconstruct every original ``record``, including duplicates, in no particular order.

        An empty archive returns no rows. Each payload is verified against its address, so a
        missing or corrupted payload fails the job.
        """
        headers = self.headers()
        payloads = self.payloads()

        def join_payloads(df: DataFrame, is_small_group: bool) -> DataFrame:
            if is_small_group:
                return df.join(payloads, "address", "left")
            salted_join = salted_join_for(df, ["address"], deal_by=["header"])
            return salted_join(df, payloads, ["address"])

        hash_matches = content_address(F.col("payload")).eqNullSafe(F.col("address"))
        error_message = F.concat(
            F.lit("The archive lost or altered the payload "), "address"
        )
        payload = F.when(hash_matches, F.col("payload")).otherwise(
            F.raise_error(error_message)
        )
        trailer = F.lit(BLANK_LINE.encode())
        joined = apply_by_group_size(
            headers.filter("address IS NOT NULL"), ["address"], join_payloads
        )
        header_only = headers.filter("address IS NULL").select(
            F.concat("header", trailer)
        )
        return joined.select(
            F.concat("header", payload, trailer).alias("record")
        ).union(header_only)

    def _manifest(self) -> dict:
        return json.loads(self._folder.read_text(_MANIFEST))

    def _path(self, dataset: str, attempt: str) -> str:
        return f"{self._root}/{dataset}-{attempt}"

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit, leaving its files in place.

        The table is needed because Spark stores bucketing metadata only in its catalog.
        """
        name = f"tallyard_payloads_{uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
