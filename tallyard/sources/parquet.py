"""Read Parquet datasets where row order matters and schemas may differ between files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.columns import named, union_by_name
from tallyard.sources import listing
from tallyard.sources.decoders.parquet import layout_of
from tallyard.sources.files import Intake
from tallyard.sources.layouts import get_distinct_layouts, inspect_file_layouts
from tallyard.storage import Folder

# Leaves room for 68 billion rows in each of 134 million files.
_ROW_BITS = 36


def read_parquet_with_row_no(
    spark: SparkSession,
    path: str,
    conform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Intake:
    """Read each file with its own schema, rejecting files that are not valid Parquet.

    If ``row_no`` is missing, it is generated in order of file path and row index. ``conform``
    casts each layout's rows to a common schema. Raises ``ValueError`` if no file is readable.
    """
    inspected = inspect_file_layouts(spark, path, layout_of)
    layouts = get_distinct_layouts(inspected.records)
    if not layouts:
        raise ValueError(f"{path} holds no readable Parquet file")

    def read_layout_group(layout: str) -> DataFrame:
        files = inspected.records.filter(F.col("layout") == layout)
        paths = listing.to_java_string_array(files, listing.escape_glob_path())
        reader = spark._jsparkSession.read()
        if Folder(spark, path).is_there():
            # Preserve the partition columns encoded in directory names.
            reader = reader.option("basePath", path)
        scan_df = DataFrame(reader.parquet(paths), spark)
        return conform(
            scan_df if "row_no" in scan_df.columns else _with_row_no(scan_df, files)
        )

    return inspected.then(lambda _: union_by_name(map(read_layout_group, layouts)))


def _with_row_no(scan_df: DataFrame, files: DataFrame) -> DataFrame:
    indexed_df = scan_df.select(
        listing.path_key(listing.FILE_PATH_COLUMN).alias("file_no"),
        F.col("_metadata.row_index").alias("index"),
        F.struct(*map(named, scan_df.columns)).alias("row"),
    )
    row_no_expr = f"shiftleft(file_no - 1, {_ROW_BITS}) + index + 1 AS row_no"
    return listing.with_file_no(indexed_df, files, ["index"]).selectExpr(
        row_no_expr, "row.*"
    )
