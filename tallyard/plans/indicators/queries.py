"""Indicator jobs that run on a directory of base tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import sum_or_zero
from tallyard.operators.columns import stack_tables
from tallyard.plans.indicators import (
    build,
    crosstabs,
    dictionaries,
    facts,
    reports,
    series,
)
from tallyard.plans.indicators.history import compute_point_in_time_totals
from tallyard.plans.indicators.reports import DEFAULT_SETTINGS
from tallyard.sinks.datasets import write_parquet
from tallyard.sources.tables import read_table, read_tables
from tallyard.workspace import new_output_folder, get_stable_output_folder

_STACKED_COLUMNS = (
    *("year", "dor_name", "var_id", "var_name", "label"),
    *("fact", "cumulative_sum", "formatted_value", "average_fact", "total"),
)


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw indicator facts."""
    return read_table(spark, data_dir, "indicator_facts")


def read_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the road lookup from its base table."""
    return dictionaries.build_road_lookup(read_table(spark, data_dir, "roads"))


def read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator lookup from its base table."""
    return dictionaries.build_indicator_lookup(
        read_table(spark, data_dir, "indicators")
    )


def read_report_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the facts, the road lookup and the indicator lookup."""
    return [
        reader(spark, data_dir) for reader in (read_facts, read_roads, read_indicators)
    ]


def load_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three dictionaries from source files and return one row per code and field."""
    files = read_tables(
        spark, data_dir, "road_files", "indicator_files", "period_files"
    )
    store = dictionaries.load_dictionaries(
        spark, *files, new_output_folder(spark, "dictionaries")
    )
    name_exprs = ("code", "'NAME' AS field", "name AS field_value")
    fields_by_dictionary = {
        "road": store.read("road").selectExpr(*name_exprs),
        "indicator": store.read("indicator").selectExpr(*name_exprs),
        "period": store.read("period").selectExpr(
            "code", "explode(cells) AS (field, field_value)"
        ),
    }
    return stack_tables(fields_by_dictionary, "dictionary")


def enrich_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact with normalized codes, road and indicator names, and its year."""
    return facts.enrich(*read_report_inputs(spark, data_dir))


def publish_partitioned_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish enriched facts by year, overwrite the latest partition, and return yearly totals."""
    enriched = enrich_indicators(spark, data_dir)
    path = new_output_folder(spark, "enriched-facts")
    stored = facts.publish_by_year(enriched, path)
    (latest_year,) = stored.agg(F.max("year")).first()
    if latest_year is not None:
        stored = facts.overwrite_year_partition(enriched, path, latest_year)
    return stored.groupBy("year").agg(
        F.count("*").alias("row_count"),
        F.expr("count(dor_name, var_name) AS named_count"),
        sum_or_zero("fact").alias("fact_total"),
    )


def report_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue per road with its running total."""
    return reports.build_cumulative_report(
        read_facts(spark, data_dir), read_roads(spark, data_dir)
    )


def report_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean revenue per year."""
    return reports.build_average_report(read_facts(spark, data_dir))


def running_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level running totals underlying the summary report."""
    totals = reports.running_totals(
        read_facts(spark, data_dir), read_roads(spark, data_dir)
    )
    return totals.drop("year")


def report_summary_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary pivot table of running totals and return it unpivoted."""
    pivoted = reports.summary(*read_report_inputs(spark, data_dir))
    return reports.unpivot_summary(
        write_parquet(pivoted, new_output_folder(spark, "summary"))
    )


def report_summary_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary report with each year's closing total."""
    return reports.build_closing_summary(*read_report_inputs(spark, data_dir))


def report_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pivot table comparing two indicators per road and return it unpivoted."""
    pivoted = reports.comparison(*read_report_inputs(spark, data_dir))
    return reports.unpivot_comparison(
        write_parquet(pivoted, new_output_folder(spark, "comparison"))
    )


def report_all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals, running totals and averages for every indicator and period type."""
    return reports.all_indicators(*read_report_inputs(spark, data_dir))


def report_as_of_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's yearly totals as of the end of every month in which rows were loaded."""
    return compute_point_in_time_totals(read_facts(spark, data_dir))


def build_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four reports with names from the dictionary files and return their union."""
    sources = read_tables(
        spark, data_dir, "indicator_facts", "road_files", "indicator_files"
    )
    store = build.build_reports(spark, *sources, new_output_folder(spark, "reports"))
    tables = store.read_all(build.REPORT_TABLES)
    tables["report_summary_pivot"] = reports.unpivot_summary(
        tables["report_summary_pivot"]
    )
    tables["report_comparison"] = reports.unpivot_comparison(
        tables["report_comparison"]
    )
    return stack_tables(tables, "report", _STACKED_COLUMNS)


def export_report_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four reports as one workbook per road and return one row per sheet written."""
    all_facts, roads, indicators = read_report_inputs(spark, data_dir)
    tables = build.build_tables(
        build.extract_report_facts(all_facts), roads, indicators
    )
    return build.export_reports(
        tables, get_stable_output_folder(spark, "report-workbooks", data_dir)
    )


def pivot_all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pivot table with one column per indicator and return it unpivoted."""
    pivoted = crosstabs.pivot_yearly_by_indicator(
        read_facts(spark, data_dir),
        read_indicators(spark, data_dir),
        DEFAULT_SETTINGS.summary_period,
    )
    stored = write_parquet(pivoted, new_output_folder(spark, "all-indicators"))
    return crosstabs.unpivot_yearly_indicators(stored)


def pivot_listed_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the standard report indicators into columns, per road, period type and month."""
    codes = [
        DEFAULT_SETTINGS.revenue_code,
        *DEFAULT_SETTINGS.summary_codes,
        *DEFAULT_SETTINGS.comparison_codes,
    ]
    return crosstabs.pivot_monthly_by_indicator(read_facts(spark, data_dir), codes)


def indicator_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly totals per road year over year."""
    return series.compute_year_over_year(read_facts(spark, data_dir))


def indicator_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing months in each reporting unit's time series."""
    return series.find_gaps(read_facts(spark, data_dir))


def indicator_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each time series, such as unit-of-measure errors."""
    return series.find_outliers(read_facts(spark, data_dir))
