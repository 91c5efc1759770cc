"""Monthly indicator time series. Collected arrays are bounded by the number of calendar months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.dates import month_index, month_label
from tallyard.functions.numbers import is_finite
from tallyard.operators.aggregates import group_sum, with_period_running_total
from tallyard.operators.medians import with_median
from tallyard.operators.skew import apply_by_group_size
from tallyard.plans.indicators.facts import (
    ROAD_SERIES_KEY,
    UNIT_SERIES_KEY,
    filter_complete_facts,
)
from tallyard.session import group_limit

# Scale factor and conventional threshold for the Iglewicz-Hoaglin modified z-score.
_MAD_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5

# Smaller totals display as 0.00, and dividing by them would give a meaningless ratio.
_MIN_DENOMINATOR = 0.005


def compute_year_over_year(facts: DataFrame) -> DataFrame:
    """Compare each road's monthly and year-to-date totals with the same month a year earlier."""
    dated_facts = filter_complete_facts(
        facts, *ROAD_SERIES_KEY, "fact_date"
    ).withColumn("month", month_index("fact_date"))
    monthly_totals = group_sum(dated_facts, [*ROAD_SERIES_KEY, "year", "month"], "fact")
    # Repartition by series key so both windows share one shuffle.
    ytd_totals = with_period_running_total(
        monthly_totals.repartition(*ROAD_SERIES_KEY),
        "year_to_date",
        "fact",
        [*ROAD_SERIES_KEY, "year"],
        "month",
    )
    prior_year_window = (
        Window.partitionBy(*ROAD_SERIES_KEY).orderBy("month").rangeBetween(-12, -12)
    )
    ratio_expr = f"if(abs(previous_fact) >= {_MIN_DENOMINATOR}D, fact / previous_fact, NULL) AS ratio"
    return ytd_totals.select(
        *ROAD_SERIES_KEY,
        month_label("month").alias("month"),
        "fact",
        "year_to_date",
        F.first("fact").over(prior_year_window).alias("previous_fact"),
        F.first("year_to_date").over(prior_year_window).alias("previous_year_to_date"),
    ).selectExpr("*", ratio_expr)


def find_gaps(facts: DataFrame) -> DataFrame:
    """Return each range of missing months between two months in which a unit reported a value."""
    reported_months = (
        filter_complete_facts(facts, *UNIT_SERIES_KEY, "fact_date", "fact")
        .filter("fact IS NOT NULL")
        .groupBy(*UNIT_SERIES_KEY)
        .agg(F.sort_array(F.collect_set(month_index("fact_date"))).alias("months"))
    )
    return (
        reported_months.selectExpr("*", "posexplode(months) AS (index, month)")
        .selectExpr(*UNIT_SERIES_KEY, "month", "get(months, index - 1) AS previous")
        .filter("month - previous > 1")
        .select(
            *UNIT_SERIES_KEY,
            month_label(F.expr("previous + 1")).alias("first_month"),
            month_label(F.expr("month - 1")).alias("last_month"),
            F.expr("month - previous - 1 AS missing_months"),
        )
    )


def find_outliers(
    facts: DataFrame, min_rows: int = 12, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Find outliers using each series' exact median and median absolute deviation (MAD)."""

    def with_median_and_mad(df: DataFrame, small_groups: bool) -> DataFrame:
        if small_groups:
            group_size = F.count("*").over(Window.partitionBy(*UNIT_SERIES_KEY))
            df = (
                df.withColumn("size", group_size)
                .filter(f"size >= {min_rows}")
                .drop("size")
            )
        median_df = with_median(
            df, "median", F.col("fact"), UNIT_SERIES_KEY, small_groups
        )
        return with_median(
            median_df,
            "mad",
            F.expr("abs(fact - median)"),
            UNIT_SERIES_KEY,
            small_groups,
        )

    valid_facts = filter_complete_facts(
        facts.filter(is_finite("fact")), *UNIT_SERIES_KEY
    )
    group_size_limit = max(group_limit(facts.sparkSession), min_rows)
    facts_with_stats = apply_by_group_size(
        valid_facts.select("row_no", *UNIT_SERIES_KEY, "fact"),
        UNIT_SERIES_KEY,
        with_median_and_mad,
        group_size_limit,
    )
    score = F.expr(f"try_divide({_MAD_SCALE}D * (fact - median), mad)")
    return facts_with_stats.withColumn("score", score).filter(
        F.abs("score") > threshold
    )
