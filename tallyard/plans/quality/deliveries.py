"""Validate delivered files against their expected layout."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.text import matches, strip
from tallyard.operators.columns import stack_tables
from tallyard.plans.indicators import dictionaries
from tallyard.plans.landing import clients
from tallyard.plans.landing.staff import read_staff
from tallyard.plans.landing.tasks import TASK_HEADERS
from tallyard.sinks.datasets import write_parquet
from tallyard.sources.files import Source
from tallyard.sources.workbooks import read_workbooks, sheets
from tallyard.workspace import run_concurrently

# Maps each delivery type that can fail to parse to the reader used to load it.
READERS = {
    "task_workbooks": read_workbooks,
    "employee_files": read_staff,
    "road_files": dictionaries.read_road_names,
    "indicator_files": dictionaries.read_indicator_names,
    "period_files": dictionaries.read_periods,
}

# Rule name -> (field, regex that the entire field must match).
_FIELD_RULES = {
    "name": ("full_client_name", clients.NAME_PATTERN),
    "passport": ("passport", clients.PASSPORT_PATTERN),
    "license": ("license", clients.LICENSE_PATTERN),
    "vin": ("vin", clients.VIN_PATTERN),
}


def quarantine_client_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write invalid lines to ``path`` unchanged, listing their rule violations in ``broken``."""
    length = F.length("line_text")
    checks = [("length", length.cast("string"), length == clients.CLIENT_LAYOUT.width)]
    checks += [
        (rule, F.col(field), matches(field, pattern))
        for rule, (field, pattern) in _FIELD_RULES.items()
    ]
    violations = (
        F.when(~is_valid, F.struct(F.lit(rule).alias("rule"), actual.alias("found")))
        for rule, actual, is_valid in checks
    )
    validated = clients.parse_clients(lines, keep=["file_name", "line_text"]).select(
        "line_no",
        "file_name",
        "line_text",
        F.array_compact(F.array(*violations)).alias("broken"),
    )
    return write_parquet(validated.filter("size(broken) > 0"), path)


def detect_header_drift(
    chunks: DataFrame, expected: Sequence[str] = tuple(TASK_HEADERS)
) -> DataFrame:
    """Report each sheet's headers that are 'padded' with whitespace, 'unknown' or 'missing'."""
    expected_array = F.lit(list(expected))
    unexpected = F.transform(
        F.array_except("headers", expected_array),
        lambda header: F.struct(
            F.when(strip(header).isin(*expected), "padded")
            .otherwise("unknown")
            .alias("issue"),
            header.alias("header"),
        ),
    )
    missing = F.transform(
        F.array_except(expected_array, F.transform("headers", strip)),
        lambda header: F.struct(
            F.lit("missing").alias("issue"), header.alias("header")
        ),
    )
    issues = F.inline(F.concat(unexpected, missing))
    return sheets(chunks).select("file_no", "sheet_no", issues, "sheet_name")


def find_unreadable_files(
    spark: SparkSession, sources: Mapping[str, Source]
) -> DataFrame:
    """List files a load would quarantine, with size and reason, for any types in ``READERS``."""
    read_calls = (
        partial(READERS[delivery_type], spark, source)
        for delivery_type, source in sources.items()
    )
    results = run_concurrently(spark, *read_calls)
    rejected = {
        delivery_type: result.rejected
        for delivery_type, result in zip(sources, results)
    }
    return stack_tables(rejected, "delivery").selectExpr(
        "delivery", "file_no", "file_name", "length(body) AS byte_count", "reason"
    )
