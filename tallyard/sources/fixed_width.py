"""Parse fixed-width text using character offsets rather than byte offsets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.text import slice_chars, strip
from tallyard.sources import listing
from tallyard.sources.files import Source


@dataclass(frozen=True)
class Layout:
    """Field character ranges (0-based, end-exclusive) and markers that identify non-data lines."""

    fields: Mapping[str, tuple[int, int]]
    markers: Sequence[str] = ()

    @property
    def width(self) -> int:
        return max(end for _, end in self.fields.values())

    def columns(self, line: Column | str = "line_text") -> list[Column]:
        """Return a trimmed column per field. Fields past the end of a line are empty, not null."""
        return [
            strip(slice_chars(line, *span)).alias(name)
            for name, span in self.fields.items()
        ]


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read UTF-8 files as ``line_no``, ``file_name`` and ``line_text``, numbered in path order.

    Large files are read in parallel splits. Lines are numbered within each split, then offset by
    the row counts of the preceding splits. A DataFrame source is returned unchanged.
    """
    if isinstance(source, DataFrame):
        return source
    scan_df = spark.read.option("recursiveFileLookup", True).text(source)
    lines = scan_df.select(
        listing.path_key(listing.FILE_PATH_COLUMN).alias("path_key"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col(listing.FILE_PATH_COLUMN).alias("file_name"),
        F.col("value").alias("line_text"),
    )
    files = listing.list_files(listing.scan_files(spark, source))
    numbered_df = listing.number_scanned_rows(lines, files, "line_no", per_file=False)
    return numbered_df.select("line_no", "file_name", "line_text")


def drop_marker_lines(lines: DataFrame, markers: Sequence[str]) -> DataFrame:
    """Drop lines that contain any of the markers (case-sensitive)."""
    for marker in markers:
        lines = lines.filter(~F.contains("line_text", F.lit(marker)))
    return lines


def parse_fixed_width(
    lines: DataFrame, layout: Layout, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse each data line, even if blank, into ``line_no``, the fields and ``extra_columns``."""
    return drop_marker_lines(lines, layout.markers).select(
        "line_no", *layout.columns(), *extra_columns
    )
