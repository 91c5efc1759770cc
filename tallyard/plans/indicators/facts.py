"""Normalize, filter and enrich the indicator facts.

``roads`` and ``indicators`` are the lookup tables built by the ``dictionaries`` module.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.dates import in_year, parse_timestamp
from tallyard.functions.numbers import nan_to_null, plain_number
from tallyard.functions.text import strip
from tallyard.operators.joins import join_on
from tallyard.plans.indicators.dictionaries import read_road_names, with_road_name
from tallyard.sinks.datasets import overwrite_partitions, write_parquet
from tallyard.sources.files import Intake, Source
from tallyard.sources.parquet import read_parquet_with_row_no
from tallyard.workspace import run_concurrently

# Keys of a monthly time series, at reporting-unit grain and at road grain.
UNIT_SERIES_KEY = ("unit_id", "var_id", "operiod")
ROAD_SERIES_KEY = ("var_id", "operiod", "dor_id")
# Natural key of a single value; rows with the same key are duplicates or revisions.
VALUE_KEY = (*UNIT_SERIES_KEY, "fact_date")


def read_fact_dataset(
    spark: SparkSession, path: str, date_pattern: str | None = None
) -> Intake:
    """Read Parquet facts in either the base table schema or the raw export schema.

    An export has the columns DATE, DOR_ID, VAR_ID, OPERIOD and fact, and its file and row order
    defines the source order. Each file may store dates and codes as native types or as strings;
    ``dor_id`` is always returned as a string.
    """

    def conform_schema(df: DataFrame) -> DataFrame:
        if "fact_date" in df.columns:
            return df.withColumn("dor_id", F.col("dor_id").cast("string"))
        return df.select(
            "row_no",
            parse_timestamp("DATE", date_pattern).alias("fact_date"),
            F.col("DOR_ID").cast("string").alias("dor_id"),
            F.col("VAR_ID").cast("string").alias("var_id"),
            F.col("OPERIOD").alias("operiod"),
            F.col("fact").cast("double").alias("fact"),
        )

    return read_parquet_with_row_no(
        spark, path, lambda df: conform_schema(_with_integer_road_ids(df))
    )


def _with_integer_road_ids(df: DataFrame) -> DataFrame:
    """Convert IDs like 17.0 to '17'; some writers store integer columns with nulls as doubles."""
    if df.select("dor_id").dtypes[0][1] not in ("float", "double"):
        return df
    return df.withColumn(
        "dor_id", F.regexp_replace(plain_number("dor_id"), r"\.0$", "")
    )


def normalize(facts: DataFrame) -> DataFrame:
    """Strip ``var_id``, replace NaN in ``fact`` with null, and add the calendar ``year``."""
    return facts.withColumns(
        {
            "var_id": strip("var_id"),
            "fact": nan_to_null("fact"),
            "year": F.year("fact_date"),
        }
    )


def filter_complete_facts(facts: DataFrame, *required: str) -> DataFrame:
    """Drop facts with a null in any ``required`` column and normalize the rest."""
    return normalize(
        facts.filter(" AND ".join(f"{name} IS NOT NULL" for name in required))
    )


def has_code(codes: Sequence[str]) -> Column:
    """Return a predicate that checks whether the stripped ``var_id`` is in ``codes``.

    Stripping cannot be pushed down to Parquet, so prefilter with a substring match that can.
    """
    contains_code = reduce(
        or_, (F.col("var_id").contains(code) for code in codes), F.lit(False)
    )
    return contains_code & strip("var_id").isin(*codes)


def matches_report_filter(period: str, codes: Sequence[str]) -> Column:
    """Return a predicate matching the exact period type and any of the indicator codes."""
    return (F.col("operiod") == period) & has_code(codes)


def select(facts: DataFrame, period: str, codes: Sequence[str]) -> DataFrame:
    """Filter facts by period type and indicator codes, then normalize them."""
    return normalize(facts.filter(matches_report_filter(period, codes)))


def enrich(facts: DataFrame, roads: DataFrame, indicators: DataFrame) -> DataFrame:
    """Normalize codes and add the road name, indicator name and year, keeping one row per fact."""
    enriched = join_on(with_road_name(normalize(facts), roads), indicators, ["var_id"])
    return enriched.select(
        *(
            "row_no",
            "fact_date",
            F.col("road_code").alias("dor_id"),
            "var_id",
            "operiod",
            "fact",
        ),
        *("dor_name", "var_name", "year"),
    )


def enrich_fact_files_with_road_names(
    spark: SparkSession, fact_files: str, road_files: Source, quarantine_dir: str
) -> DataFrame:
    """Return each fact's padded road code, road name and value, regardless of the code's data type.

    Unreadable files are quarantined under ``facts`` and ``roads`` in ``quarantine_dir``.
    """
    facts, roads = run_concurrently(
        spark,
        lambda: read_fact_dataset(spark, fact_files).quarantine(
            f"{quarantine_dir}/facts"
        ),
        lambda: read_road_names(spark, road_files).quarantine(
            f"{quarantine_dir}/roads"
        ),
    )
    enriched = with_road_name(normalize(facts), roads)
    return enriched.selectExpr("row_no", "road_code AS dor_id", "dor_name", "fact")


def publish_by_year(enriched: DataFrame, path: str) -> DataFrame:
    """Write the enriched facts partitioned by year, including rows with a null date."""
    return write_parquet(enriched, path, ["year"])


def overwrite_year_partition(enriched: DataFrame, path: str, year: int) -> DataFrame:
    """Overwrite one year's partition of the published table, leaving the others untouched."""
    return overwrite_partitions(
        enriched.filter(in_year("fact_date", year)), path, ["year"]
    )
