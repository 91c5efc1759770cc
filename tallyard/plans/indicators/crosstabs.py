"""Pivoted (wide-format) views of the indicators for analysts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.dates import month_index, month_label
from tallyard.operators.columns import named
from tallyard.operators.pivots import pivot_sum, unpivot
from tallyard.plans.indicators.facts import filter_complete_facts, has_code


def pivot_yearly_by_indicator(
    facts: DataFrame, indicators: DataFrame, period: str
) -> DataFrame:
    """Pivot to one row per road ID and year, with a labelled column for each indicator present."""
    filtered = filter_complete_facts(
        facts.filter(F.col("operiod") == period), "dor_id", "var_id", "fact_date"
    )
    return pivot_sum(filtered, ["dor_id", "year"], "var_id", "fact", labels=indicators)


def unpivot_yearly_indicators(pivoted: DataFrame) -> DataFrame:
    """Unpivot ``pivot_yearly_by_indicator`` output to one row per road ID, year and indicator."""
    return unpivot(
        pivoted, "var_id STRING, column_no INT, label STRING", "fact", "DOUBLE"
    )


def pivot_monthly_by_indicator(facts: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Pivot to one row per road ID, period type and month, with a ``fact_<code>`` column per code."""
    filtered = filter_complete_facts(
        facts.filter(has_code(codes)), "dor_id", "operiod", "fact_date"
    )
    monthly = filtered.withColumn("month", month_index("fact_date"))
    pivoted = pivot_sum(
        monthly, ["dor_id", "operiod", "month"], "var_id", "fact", codes=codes
    )
    value_cols = (named(name).alias(f"fact_{name}") for name in pivoted.columns[3:])
    return pivoted.select(
        "dor_id", "operiod", month_label("month").alias("month"), *value_cols
    )
