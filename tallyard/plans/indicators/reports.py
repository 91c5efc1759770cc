"""The four standard reports and their variants.

Facts are pre-aggregated by road ID, so only totals are joined to the name lookup.
Duplicate and revised rows are all included. Roads with the same name are aggregated together, and
roads without a name are excluded from all per-road reports.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.dates import in_year
from tallyard.functions.numbers import exact_sum, format_with_unit, sum_or_zero
from tallyard.operators.aggregates import (
    group_mean,
    group_sum,
    with_period_running_total,
)
from tallyard.operators.joins import join_on
from tallyard.operators.ordered import sum_running_totals, with_running_total
from tallyard.operators.pivots import pivot_sum, unpivot
from tallyard.plans.indicators.dictionaries import with_road_name
from tallyard.plans.indicators.facts import filter_complete_facts, select


@dataclass(frozen=True)
class ReportSettings:
    """Period types, indicator codes, units and comparison year for the standard reports."""

    revenue_period: str = "H"
    revenue_code: str = "4110"
    revenue_unit: str = "₽"
    summary_period: str = "H"
    summary_codes: Sequence[str] = ("17050", "17070", "17090")
    summary_unit: str = "ед."
    comparison_period: str = "P"
    comparison_codes: Sequence[str] = ("200047", "200048")
    comparison_year: int = 2003


DEFAULT_SETTINGS = ReportSettings()


def filter_revenue_facts(
    facts: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return revenue facts with a non-null date, for the cumulative and average reports."""
    dated_facts = facts.filter("fact_date IS NOT NULL")
    return select(dated_facts, settings.revenue_period, [settings.revenue_code])


def build_cumulative_report(
    facts: DataFrame, roads: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum revenue per year and road, with a running total across years, also formatted as currency."""
    totals_by_id = group_sum(
        filter_revenue_facts(facts, settings), ["year", "dor_id"], "fact", exact_sum
    )
    yearly_totals = group_sum(
        with_road_name(totals_by_id, roads), ["year", "dor_name"], "fact", exact_sum
    )
    return (
        with_period_running_total(
            yearly_totals, "cumulative_sum", "fact", ["dor_name"], "year"
        )
        .withColumn(
            "formatted_value", format_with_unit("cumulative_sum", settings.revenue_unit)
        )
        .orderBy("year", "dor_name")
    )


def build_average_report(
    facts: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute mean revenue per year over the raw rows of all roads, including unnamed ones."""
    revenue_facts = filter_revenue_facts(facts, settings)
    return group_mean(revenue_facts, ["year"], "fact", "average_fact").orderBy("year")


def running_totals(
    facts: DataFrame, roads: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return summary facts with a running total per indicator and road, computed in source order."""
    filtered = select(facts, settings.summary_period, settings.summary_codes)
    enriched = with_road_name(filtered, roads).select(
        "row_no", "var_id", "dor_name", "year", "fact"
    )
    with_totals = with_running_total(
        enriched, "cumulative_sum", "fact", "row_no", ["var_id", "dor_name"]
    )
    total = F.expr("nvl2(dor_name, cumulative_sum, NULL)")
    return with_totals.withColumns(
        {
            "cumulative_sum": total,
            "formatted_value": format_with_unit(total, settings.summary_unit),
        }
    )


def summary(
    facts: DataFrame,
    roads: DataFrame,
    indicators: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the summary pivot table: one row per road and indicator name, one column per year.

    Each cell sums its rows' running totals, so the values 1, 2, 3 give 10. Rows with a null date
    contribute to subsequent running totals. Use ``build_closing_summary`` for year-end totals.
    """
    filtered = select(facts, settings.summary_period, settings.summary_codes)
    matched = with_road_name(filtered, roads).filter("dor_name IS NOT NULL")
    series_key = ["var_id", "dor_name"]
    totals_by_code = sum_running_totals(
        matched, "cumulative_sum", "fact", "row_no", series_key, ["year"]
    )
    index_cols = ["dor_name", "var_name"]
    enriched = join_on(totals_by_code, indicators, ["var_id"])
    return pivot_sum(enriched, index_cols, "year", "cumulative_sum").orderBy(
        *index_cols
    )


def unpivot_summary(pivoted: DataFrame) -> DataFrame:
    """Unpivot ``summary`` output to one row per road, indicator name and year."""
    return unpivot(pivoted, "year INT", "total", "DOUBLE")


def build_closing_summary(
    facts: DataFrame,
    roads: DataFrame,
    indicators: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute yearly closing totals per road and indicator name, forward-filling empty years."""
    filtered = select(facts, settings.summary_period, settings.summary_codes)
    totals_by_code = group_sum(filtered, ["dor_id", "var_id", "year"], "fact")
    enriched = join_on(with_road_name(totals_by_code, roads), indicators, ["var_id"])
    index_cols = ["dor_name", "var_name"]
    dense_totals = unpivot_summary(pivot_sum(enriched, index_cols, "year", "fact"))
    return with_period_running_total(
        dense_totals, "closing_total", "total", index_cols, "year"
    ).drop("total")


def comparison(
    facts: DataFrame,
    roads: DataFrame,
    indicators: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Pivot one year's totals to one row per road, with a labelled column per compared indicator."""
    codes = settings.comparison_codes
    year_facts = facts.filter(in_year("fact_date", settings.comparison_year))
    filtered = select(year_facts, settings.comparison_period, codes)
    enriched = with_road_name(group_sum(filtered, ["dor_id", "var_id"], "fact"), roads)
    pivoted = pivot_sum(
        enriched, ["dor_name"], "var_id", "fact", codes=codes, labels=indicators
    )
    return pivoted.orderBy("dor_name")


def unpivot_comparison(pivoted: DataFrame) -> DataFrame:
    """Unpivot ``comparison`` output to one row per road and indicator."""
    return unpivot(pivoted, "var_id STRING, label STRING", "fact", "DOUBLE")


def aggregate_yearly_partials(
    facts: DataFrame, series_key: Sequence[str] = ()
) -> DataFrame:
    """Compute partial sums and counts per ``series_key``, road ID and year for the yearly reports."""
    return facts.groupBy(*series_key, "dor_id", "year").agg(
        sum_or_zero("fact").alias("fact"), F.count("fact").alias("values")
    )


def build_yearly_report(
    partials: DataFrame, roads: DataFrame, series_key: Sequence[str] = ()
) -> DataFrame:
    """Build the combined cumulative and average report from ``aggregate_yearly_partials`` output."""
    totals_by_name = (
        with_road_name(partials, roads)
        .groupBy(*series_key, "dor_name", "year")
        .agg(F.sum("fact").alias("fact"), F.sum("values").alias("values"))
    )
    year_window = Window.partitionBy(*series_key, "year")
    mean = F.try_divide(
        F.sum("fact").over(year_window), F.sum("values").over(year_window)
    )
    matched = totals_by_name.withColumn("average_fact", mean).dropna(
        subset=["dor_name"]
    )
    report = with_period_running_total(
        matched, "cumulative_sum", "fact", [*series_key, "dor_name"], "year"
    )
    return report.select(
        *series_key, "dor_name", "year", "fact", "cumulative_sum", "average_fact"
    )


def all_indicators(
    facts: DataFrame, roads: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Build the cumulative and average report for every indicator and period type in one pass."""
    series_key = ["var_id", "operiod"]
    partials = aggregate_yearly_partials(
        filter_complete_facts(facts, *series_key, "fact_date"), series_key
    )
    return join_on(
        build_yearly_report(partials, roads, series_key), indicators, ["var_id"]
    ).select(
        *series_key,
        "dor_name",
        "year",
        "var_name",
        "fact",
        "cumulative_sum",
        "average_fact"
    )
