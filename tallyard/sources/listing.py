"""List the files in a directory and assign file and row numbers to scanned data.

A scan exposes each row's file path but not that file's position in the listing. Rows therefore
carry a path hash, which is later joined to the much smaller listing to get the file number. The
list of paths stays in the JVM, which already holds it to plan the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.joins import build_record_lookup
from tallyard.operators.ordered import with_row_number, with_exclusive_prefix_sum
from tallyard.operators.salting import join_lookup
from tallyard.workspace import materialize

# The URI of the file that a scanned row came from.
FILE_PATH_COLUMN = "_metadata.file_path"


def scan_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Scan a directory or glob into ``file_name`` and ``body``, skipping zero-byte files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    return reader.load(path).selectExpr(
        f"{FILE_PATH_COLUMN} AS file_name", "content AS body"
    )


def get_file_names(scan_df: DataFrame) -> DataFrame:
    """Return every ``file_name`` discovered by ``scan_files``, with an ``is_empty`` flag."""
    spark = scan_df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uris = DataFrame(
        spark._jsparkSession.createDataset(
            input_files, _get_string_encoder(spark)
        ).toDF(),
        spark,
    )
    # Normalize URIs without a host: the scan reports 'file:/a' but the listing has 'file:///a'.
    file_names = uris.select(
        F.regexp_replace("value", "^([^/]*:)///", "$1/").alias("file_name")
    )
    non_empty_files = scan_df.selectExpr("file_name", "false AS is_empty")
    return file_names.join(non_empty_files, "file_name", "left").fillna(True)


def list_files(scan_df: DataFrame) -> DataFrame:
    """Materialize the file listing with a 1-based ``file_no`` in path order and a unique ``path_key``."""
    sorted_df = get_file_names(scan_df).orderBy("file_name")
    indexed_df = materialize(
        sorted_df.withColumn("place", F.monotonically_increasing_id())
    )
    keyed_df = indexed_df.withColumn("path_key", path_key())
    numbered_df = with_row_number(keyed_df, "file_no", "place").drop("place")
    return materialize(build_record_lookup(numbered_df, ["path_key"]))


def path_key(uri_column: str = "file_name") -> Column:
    """Hash a file's URI into the join key used to look up its file number."""
    return F.xxhash64(uri_column)


def decode_path(uri_column: str = "file_name") -> Column:
    """Percent-decode a file's URI to match Hadoop's path format."""
    return F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))


def escape_glob_path(uri_column: str = "file_name") -> Column:
    """Decode a file's URI and escape glob metacharacters so it matches only that file."""
    return F.regexp_replace(decode_path(uri_column), r"[\\*?\[\]{}]", r"\\$0")


def to_java_string_array(df: DataFrame, column: Column):
    """Collect a column as a Java array, to pass paths to a reader without loading them in Python."""
    return getattr(df.select(column)._jdf, "as")(
        _get_string_encoder(df.sparkSession)
    ).collect()


def with_file_no(
    df: DataFrame, listing: DataFrame, salt_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the ``path_key`` placeholder in ``file_no`` with the file number from ``listing``."""
    file_lookup = listing.selectExpr("path_key AS file_no", "file_no AS _number")
    file_no = F.coalesce(
        "_number", F.raise_error("A file is not among the listed ones")
    )
    return (
        join_lookup(df, file_lookup, "file_no", salt_by)
        .withColumn("file_no", file_no)
        .drop("_number")
    )


def number_scanned_rows(
    df: DataFrame, listing: DataFrame, output_column: str, per_file: bool
) -> DataFrame:
    """Add ``file_no`` and a 1-based row number in source order, per file or across all files.

    ``df`` must come directly from a scan and include ``path_key`` and ``split``, the start offset
    of the row's input split. Each task numbers its rows in read order, so only per-split row
    counts are shuffled to compute the offsets.
    """
    indexed_df = materialize(df.withColumn("_arrival", F.monotonically_increasing_id()))
    split_key = F.xxhash64("path_key", "split").alias("_part")
    split_sizes = indexed_df.groupBy("path_key", "split").agg(
        F.count("*").alias("size"), F.min("_arrival").alias("first")
    )
    sort_key = F.struct("file_no", "split")
    splits = split_sizes.join(listing, "path_key", "left").withColumn("place", sort_key)
    partition_keys = ["file_no"] if per_file else []
    offsets = with_exclusive_prefix_sum(
        splits,
        "before",
        "size",
        "place",
        partition_keys,
        block=F.col("file_no"),
        small_groups=per_file,
    )
    file_no = F.coalesce(
        "file_no", F.raise_error("A file is not among the listed ones")
    )
    offset_lookup = offsets.select(
        split_key, file_no.alias("file_no"), F.expr("before + 1 - first AS _shift")
    )
    return (
        join_lookup(
            indexed_df.select("*", split_key),
            materialize(offset_lookup),
            "_part",
            ["_arrival"],
        )
        .withColumn(output_column, F.expr("_arrival + _shift"))
        .drop("path_key", "split", "_arrival", "_part", "_shift")
    )


def _get_string_encoder(spark: SparkSession):
    return spark._jvm.org.apache.spark.sql.Encoders.STRING()
