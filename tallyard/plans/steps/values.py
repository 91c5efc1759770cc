"""Cleaning and parsing steps, each returning its result alongside the source columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions import dates, numbers, text
from tallyard.plans.indicators.dictionaries import road_code
from tallyard.plans.indicators.queries import read_facts
from tallyard.plans.indicators.reports import DEFAULT_SETTINGS
from tallyard.plans.landing.clients import CLIENT_LAYOUT
from tallyard.plans.warehouse.queries import read_clients
from tallyard.sources.tables import read_table


def slice_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fixed-width fields of each client line without trimming them."""
    spans = CLIENT_LAYOUT.fields.items()
    fields = (text.slice_chars("line_text", *span).alias(name) for name, span in spans)
    return read_table(spark, data_dir, "client_lines").select("line_no", *fields)


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from indicator codes."""
    stripped = text.strip("var_id").alias("stripped")
    return read_facts(spark, data_dir).select("row_no", "var_id", stripped)


def drop_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each mechanic's surname by removing the initials from ``master``."""
    surname = text.drop_abbreviations("master").alias("surname")
    return read_table(spark, data_dir, "task_rows").select("row_no", "master", surname)


def split_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split client names into last name, first name and patronymic."""
    name_parts = text.split_full_name("full_client_name")
    return read_clients(spark, data_dir).select(
        "line_no", "full_client_name", *name_parts
    )


def first_digit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first sequence of digits from each price."""
    digits = numbers.extract_first_digits("price_of_repair").alias("digits")
    return read_table(spark, data_dir, "task_rows").select(
        "row_no", "price_of_repair", digits
    )


def keep_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all digits from each price."""
    digits = numbers.extract_all_digits("price_of_repair").alias("digits")
    return read_table(spark, data_dir, "task_rows").select(
        "row_no", "price_of_repair", digits
    )


def to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each price's digits to an integer, returning null if empty or on overflow."""
    return keep_digits(spark, data_dir).withColumn("price", numbers.to_number("digits"))


def zero_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format road numbers as zero-padded codes."""
    return read_facts(spark, data_dir).select(
        "row_no", "dor_id", road_code().alias("code")
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each task's sheet name as a start-of-day timestamp, or null if it is not a date."""
    date_text = F.when(dates.parse_day("sheet_name").isNotNull(), F.col("sheet_name"))
    day_start = dates.parse_timestamp(date_text, "dd.MM.yyyy").alias("day_start")
    return read_table(spark, data_dir, "task_rows").select(
        "row_no", "sheet_name", day_start
    )


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar year from each fact's date."""
    year = F.year("fact_date").alias("year")
    return read_facts(spark, data_dir).select("row_no", "fact_date", year)


def format_with_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each fact value with its unit, as in the summary report."""
    facts = read_facts(spark, data_dir).select(
        "row_no", numbers.nan_to_null("fact").alias("fact")
    )
    formatted_value = numbers.format_with_unit("fact", DEFAULT_SETTINGS.summary_unit)
    return facts.withColumn("formatted_value", formatted_value)
