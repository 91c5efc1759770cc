"""Steps for deduplication, surrogate keys, aggregations, running totals and pivots."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import aggregates
from tallyard.operators.dimensions import assign_surrogate_keys
from tallyard.operators.pivots import pivot_sum, unpivot
from tallyard.plans.indicators.facts import normalize
from tallyard.plans.indicators.queries import read_facts
from tallyard.plans.indicators.reports import DEFAULT_SETTINGS
from tallyard.sources.tables import read_table


def distinct_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct (VIN, year, model) with the row number of its first occurrence."""
    tasks = read_table(spark, data_dir, "task_rows")
    return aggregates.distinct_with_first_position(
        tasks, ["vin", "manufacture_year", "model"], "row_no"
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to VINs in order of first occurrence."""
    tasks = read_table(spark, data_dir, "task_rows")
    return assign_surrogate_keys(tasks, ["vin"], "row_no").select("id", "vin")


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each indicator by road number and year."""
    facts = normalize(read_facts(spark, data_dir))
    return aggregates.group_sum(facts, ["var_id", "dor_id", "year"], "fact")


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each indicator by year."""
    facts = normalize(read_facts(spark, data_dir))
    return aggregates.group_mean(facts, ["var_id", "year"], "fact", "average_fact")


def sort_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the totals in report order: by year, road number and indicator."""
    return group_sum(spark, data_dir).orderBy("year", "dor_id", "var_id")


def running_total_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a running total across years for each indicator and road."""
    return aggregates.with_period_running_total(
        group_sum(spark, data_dir),
        "cumulative_sum",
        "fact",
        ["var_id", "dor_id"],
        "year",
    )


def pivot_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the totals into one column per year present in the data."""
    return pivot_sum(
        normalize(read_facts(spark, data_dir)), ["var_id", "dor_id"], "year", "fact"
    )


def pivot_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the totals per road number and year into one column per comparison indicator."""
    facts = normalize(read_facts(spark, data_dir))
    return pivot_sum(
        facts,
        ["dor_id", "year"],
        "var_id",
        "fact",
        codes=DEFAULT_SETTINGS.comparison_codes,
    )


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every year in the data, with 0 where a road did not report an indicator."""
    return unpivot(pivot_discovered(spark, data_dir), "year INT", "fact", "DOUBLE")
