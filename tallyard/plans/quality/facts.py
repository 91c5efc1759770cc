"""Audit indicator facts for unmapped codes, double counting and late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.numbers import sum_or_zero
from tallyard.operators.columns import stack_tables
from tallyard.operators.joins import join_on
from tallyard.plans.indicators.dictionaries import road_code
from tallyard.plans.indicators.facts import VALUE_KEY, filter_complete_facts, normalize


def unmapped_codes(
    facts: DataFrame, roads: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return row counts and fact totals for codes 'absent' or 'unnamed' in the lookup tables."""
    pair_totals = (
        normalize(facts)
        .groupBy("dor_id", "var_id")
        .agg(F.count("*").alias("row_count"), F.sum("fact").alias("fact"))
    )
    code_totals = (
        pair_totals.withColumns({"road": road_code(), "indicator": F.col("var_id")})
        .unpivot(["row_count", "fact"], ["road", "indicator"], "dictionary", "code")
        .dropna(subset=["code"])
        .groupBy("dictionary", "code")
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_or_zero("fact").alias("fact_total"),
        )
    )
    lookups = {
        "road": roads.selectExpr("road_code AS code", "dor_name IS NOT NULL AS named"),
        "indicator": indicators.selectExpr(
            "var_id AS code", "var_name IS NOT NULL AS named"
        ),
    }
    join_keys = ["dictionary", "code"]
    return (
        join_on(code_totals, stack_tables(lookups, "dictionary"), join_keys)
        .filter("named IS NOT TRUE")
        .selectExpr(
            *join_keys,
            "nvl2(named, 'unnamed', 'absent') AS reason",
            "row_count",
            "fact_total"
        )
    )


def compute_revision_impact(facts: DataFrame) -> DataFrame:
    """Compare reported and latest-revision totals per indicator, period type and year.

    Reports sum every row, so each duplicate or revision of a value inflates their totals.
    """
    value_totals = (
        filter_complete_facts(facts, *VALUE_KEY)
        .groupBy(*VALUE_KEY, "year")
        .agg(
            F.count("*").alias("rows"),
            F.sum("fact").alias("reported"),
            F.max_by("fact", "row_no").alias("latest"),
        )
    )
    return value_totals.groupBy("var_id", "operiod", "year").agg(
        F.sum("rows").alias("row_count"),
        F.expr("sum(rows - 1) AS superseded_count"),
        sum_or_zero("reported").alias("reported_total"),
        sum_or_zero("latest").alias("revised_total"),
    )


def compute_reporting_delays(facts: DataFrame, grace_days: int = 15) -> DataFrame:
    """Count late-arriving facts and measure delays from month end, per road ID and year.

    Use this to size the lookback window for report refreshes.
    """
    delay_days = F.datediff("loaded_at", F.last_day("fact_date"))
    return (
        filter_complete_facts(facts, "dor_id", "fact_date", "loaded_at")
        .groupBy("dor_id", "year")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay_days > grace_days).alias("late_count"),
            F.avg(delay_days).alias("average_delay_days"),
            F.max(delay_days).alias("longest_delay_days"),
        )
    )
