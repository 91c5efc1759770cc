"""Build the four standard reports and publish them as tables or export them as workbooks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.dates import in_year
from tallyard.operators.columns import union_by_name
from tallyard.plans.indicators import reports
from tallyard.plans.indicators.dictionaries import read_indicator_names, read_road_names
from tallyard.plans.indicators.facts import matches_report_filter
from tallyard.plans.indicators.reports import DEFAULT_SETTINGS, ReportSettings
from tallyard.sinks.store import TableStore
from tallyard.sinks.workbooks import Sheet, export_workbooks
from tallyard.sources.files import Source
from tallyard.workspace import SaveFn, materialize, run_concurrently, save_temporarily

# Sheet name and sort columns for each report, in tab order, followed by the column headings.
SHEETS = {
    "report_cumulative": ("Списочный отчёт", ["year"]),
    "report_average": ("Стат. отчёт", ["year"]),
    "report_summary_pivot": ("Сводный отчёт", ["var_name"]),
    "report_comparison": ("График (данные)", ["dor_name"]),
}
HEADINGS = {
    "year": "Year",
    "dor_name": "DOR_NAME",
    "var_name": "VAR_NAME",
    "cumulative_sum": "Cumulative_Sum",
    "formatted_value": "Formatted_Value",
    "average_fact": "Average_Fact",
}
REPORT_TABLES = tuple(SHEETS)


def extract_report_facts(
    facts: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Scan the fact table once and materialize only the rows and columns the reports need."""
    report_filter = (
        matches_report_filter(settings.revenue_period, [settings.revenue_code])
        | matches_report_filter(settings.summary_period, settings.summary_codes)
        | matches_report_filter(settings.comparison_period, settings.comparison_codes)
        & in_year("fact_date", settings.comparison_year)
    )
    columns = ["row_no", "fact_date", "dor_id", "var_id", "operiod", "fact"]
    return materialize(facts.filter(report_filter).select(*columns))


def build_tables(
    facts: DataFrame,
    roads: DataFrame,
    indicators: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
    save: SaveFn = save_temporarily,
) -> dict[str, DataFrame]:
    """Compute and save the four reports concurrently, and return them by table name."""
    tables = run_concurrently(
        facts.sparkSession,
        lambda: save(
            "report_cumulative", reports.build_cumulative_report(facts, roads, settings)
        ),
        lambda: save("report_average", reports.build_average_report(facts, settings)),
        lambda: save(
            "report_summary_pivot", reports.summary(facts, roads, indicators, settings)
        ),
        lambda: save(
            "report_comparison", reports.comparison(facts, roads, indicators, settings)
        ),
    )
    return dict(zip(REPORT_TABLES, tables))


def build_reports(
    spark: SparkSession,
    facts: DataFrame,
    road_files: Source,
    indicator_files: Source,
    root: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> TableStore:
    """Enrich facts with names from the dictionary files and publish the reports in a single commit."""
    report_facts, roads, indicators = run_concurrently(
        spark,
        lambda: extract_report_facts(facts, settings),
        lambda: read_road_names(spark, road_files).materialized(),
        lambda: read_indicator_names(spark, indicator_files).materialized(),
    )
    quarantine_tables = {
        "quarantine_roads": roads.rejected,
        "quarantine_indicators": indicators.rejected,
    }
    store = TableStore(spark, root)
    with store.transaction() as txn:
        txn.together(
            lambda: build_tables(
                report_facts, roads.records, indicators.records, settings, txn.replace
            ),
            lambda: txn.replace_all(quarantine_tables),
        )
    return store


def export_reports(tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Write a four-sheet workbook per road and return one row per sheet written."""
    sheet_data = {
        name: df.selectExpr("dor_name AS workbook", "*")
        for name, df in tables.items()
        if name != "report_average"
    }
    roads = union_by_name(
        df.select("workbook") for df in sheet_data.values()
    ).distinct()
    # Averages have one row per year and no road key, so replicate them to every workbook.
    averages = tables["report_average"].agg(F.collect_list(F.struct("*"))).scalar()
    sheet_data["report_average"] = roads.withColumn("averages", averages).selectExpr(
        "workbook", "inline(averages)"
    )
    sheets = [
        Sheet(title, sheet_data[name], order_by, HEADINGS)
        for name, (title, order_by) in SHEETS.items()
    ]
    return export_workbooks(sheets, output_dir).withColumnRenamed(
        "workbook", "dor_name"
    )
