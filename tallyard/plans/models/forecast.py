"""Twelve-month forecasts for every indicator series with sufficient history.

Each series is modeled as a linear trend plus a seasonal offset per calendar month. Both are
estimated with medians for robustness to outliers such as zeros and 100x scaling errors.
Series are first aggregated to one value per month, which bounds the size of each window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.dates import month_index, month_label
from tallyard.functions.numbers import is_finite
from tallyard.plans.indicators.facts import UNIT_SERIES_KEY, filter_complete_facts


def forecast_year(facts: DataFrame, year: int, min_months: int = 24) -> DataFrame:
    """Forecast each month of ``year`` from earlier years only, alongside the ``actual`` value.

    A series is eligible if it has at least ``min_months`` historical values, including the
    preceding December. Each month uses its latest revision.
    """
    series_window = Window.partitionBy(*UNIT_SERIES_KEY)
    season_window = Window.partitionBy(*UNIT_SERIES_KEY, "season")
    # t is the month offset from January of the forecast year, so historical rows have t < 0.
    monthly = (
        filter_complete_facts(
            facts.filter(is_finite("fact")), *UNIT_SERIES_KEY, "fact_date"
        )
        .filter(F.col("year") <= year)
        .groupBy(*UNIT_SERIES_KEY, (month_index("fact_date") - 12 * year).alias("t"))
        .agg(F.max_by("fact", "row_no").alias("value"))
        .selectExpr("*", "pmod(t, 12) AS season", "if(t < 0, value, NULL) AS past")
    )
    eligible = monthly.withColumns(
        {
            "months": F.count("past").over(series_window),
            "recent": F.bool_or(F.expr("t = -1")).over(series_window),
        }
    ).filter(f"recent AND months >= {min_months}")

    # Year-over-year differencing within a calendar month removes seasonality.
    lag_window = season_window.orderBy("t")
    yoy_slope = (F.col("past") - F.lag("past").over(lag_window)) / (
        F.col("t") - F.lag("t").over(lag_window)
    )
    detrended = (
        eligible.withColumn("step", yoy_slope)
        .withColumn(
            "slope", F.coalesce(F.median("step").over(series_window), F.lit(0.0))
        )
        .withColumn("level", F.expr("past - slope * t"))
    )
    seasonal_profiles = (
        detrended.groupBy(*UNIT_SERIES_KEY, "season")
        .agg(
            F.median("level").alias("level"),
            F.first("slope").alias("slope"),
            F.expr("max(if(t >= 0, value, NULL)) AS actual"),
        )
        .groupBy(*UNIT_SERIES_KEY)
        .agg(
            F.expr(
                "map_from_entries(collect_list((season, struct(level, actual)))) AS seasons"
            ),
            F.median("level").alias("usual_level"),
            F.first("slope").alias("slope"),
        )
    )
    return seasonal_profiles.selectExpr("*", "explode(sequence(0, 11)) AS t").select(
        *UNIT_SERIES_KEY,
        month_label(F.col("t") + 12 * year).alias("month"),
        F.expr("seasons[t].actual AS actual"),
        F.expr("coalesce(seasons[t].level, usual_level) + slope * t AS forecast"),
    )
