"""Point-in-time yearly totals as of each month end."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.dates import month_index, month_label
from tallyard.functions.numbers import is_finite, sum_or_zero
from tallyard.operators.skew import apply_by_group_size
from tallyard.plans.indicators.facts import ROAD_SERIES_KEY, filter_complete_facts

_TOTAL_KEY = (*ROAD_SERIES_KEY, "year")
_VALUE_KEY = (*ROAD_SERIES_KEY, "unit_id", "fact_date")


def compute_point_in_time_totals(facts: DataFrame) -> DataFrame:
    """Count and sum the values per series and year, as of each month in which rows were loaded.

    A value as of a month is the fact with the highest ``row_no`` loaded by then, if it is finite.
    Each value's revisions are first reduced to validity intervals in months. Intervals are
    aggregated before being exploded into months, so no subtraction is needed and every window is
    bounded by the calendar.
    """
    rows = filter_complete_facts(facts, *_VALUE_KEY, "loaded_at").select(
        *_VALUE_KEY, "year", month_index("loaded_at").alias("first"), "row_no", "fact"
    )
    # The row count per unit and year is an upper bound on rows per value, and far cheaper to compute.
    revisions = apply_by_group_size(
        rows, ["unit_id", "year"], _deduplicate_large_groups
    )
    value_window = Window.partitionBy(*_VALUE_KEY).orderBy("first")
    # Rows loaded in the same month share a latest revision; only the last has a non-empty interval.
    effective_revisions = revisions.select(
        *_VALUE_KEY,
        "first",
        F.lead("first").over(value_window).alias("next"),
        F.max_by("fact", "row_no").over(value_window).alias("fact"),
    ).filter("next IS NULL OR next > first")
    finite_fact = F.when(is_finite("fact"), F.col("fact"))
    # Recompute the year from the date to keep that column out of the largest shuffle.
    intervals = effective_revisions.groupBy(
        *ROAD_SERIES_KEY, F.year("fact_date").alias("year"), "first", "next"
    ).agg(F.count(finite_fact).alias("values"), F.sum(finite_fact).alias("total"))
    months_in_interval = (
        "filter(months, month -> month >= first AND (next IS NULL OR month < next))"
    )
    return (
        intervals.withColumn(
            "months", F.collect_set("first").over(Window.partitionBy(*_TOTAL_KEY))
        )
        .withColumn("month", F.explode(F.expr(months_in_interval)))
        .groupBy(*_TOTAL_KEY, month_label("month").alias("as_of_month"))
        .agg(F.sum("values").alias("value_count"), sum_or_zero("total").alias("total"))
    )


def _deduplicate_large_groups(rows: DataFrame, small_groups: bool) -> DataFrame:
    """Keep the latest revision per value and load month in groups that may overload one task.

    Small groups are skipped because this costs an extra shuffle and would remove few rows.
    """
    if small_groups:
        return rows
    return rows.groupBy(*_VALUE_KEY, "year", "first").agg(
        F.max("row_no").alias("row_no"), F.max_by("fact", "row_no").alias("fact")
    )
