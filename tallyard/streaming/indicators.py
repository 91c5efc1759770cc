"""Streaming jobs for indicator facts. Each function returns a writer for tables in ``root``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyard.functions.dates import month_index, month_label
from tallyard.functions.numbers import sum_or_zero
from tallyard.operators.joins import join_on, probe_join
from tallyard.operators.ordered import with_running_total
from tallyard.plans.indicators import reports
from tallyard.plans.indicators.facts import (
    ROAD_SERIES_KEY,
    UNIT_SERIES_KEY,
    filter_complete_facts,
)
from tallyard.plans.indicators.reports import DEFAULT_SETTINGS, ReportSettings
from tallyard.sinks.store import Transaction
from tallyard.streaming.runner import build_transactional_writer
from tallyard.workspace import materialize

MONTHLY_KEY = (*ROAD_SERIES_KEY, "month")


def maintain_revenue_report(
    facts: DataFrame,
    roads: DataFrame,
    root: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Maintain cumulative and average revenue in ``report``, accepting arbitrarily late facts.

    The only state is the ``partials`` table: a sum and a count per road ID and year.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        batch_partials = reports.aggregate_yearly_partials(batch_df)
        merged_partials = (
            txn.read("partials", like=batch_partials)
            .unionByName(batch_partials)
            .groupBy("dor_id", "year")
            .agg(F.sum("fact").alias("fact"), F.sum("values").alias("values"))
        )
        report = reports.build_yearly_report(
            txn.replace("partials", merged_partials), roads
        )
        txn.replace("report", report.select("year", *report.drop("year").columns))

    revenue = reports.filter_revenue_facts(facts, settings).select(
        "dor_id", "year", "fact"
    )
    return build_transactional_writer(revenue, root, process_batch)


def append_running_totals(facts: DataFrame, root: str) -> DataStreamWriter:
    """Append each fact to ``running_totals`` with the running total of its series.

    ``balances`` stores each series' total between micro-batches. Written totals are immutable,
    so the batch fails if a row precedes one already committed for its series.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        amounts = batch_df.selectExpr(
            *ROAD_SERIES_KEY, "fact AS balance", "row_no AS last_row_no"
        )
        balances = txn.read("balances", like=amounts)
        batch_totals = with_running_total(
            batch_df, "in_batch", "fact", "row_no", ROAD_SERIES_KEY
        )
        error_msg = F.format_string(
            "Row %d arrived after later rows of its series", "row_no"
        )
        totals = (
            join_on(batch_totals, balances, ROAD_SERIES_KEY)
            .filter(
                F.assert_true(
                    F.expr("(row_no < last_row_no) IS NOT TRUE"), error_msg
                ).isNull()
            )
            .selectExpr(
                *batch_df.columns, "coalesce(balance, 0) + in_batch AS cumulative_sum"
            )
        )
        updated_balances = (
            balances.unionByName(amounts)
            .groupBy(*ROAD_SERIES_KEY)
            .agg(
                F.sum("balance").alias("balance"),
                F.max("last_row_no").alias("last_row_no"),
            )
        )
        txn.together(
            lambda: txn.append("running_totals", totals),
            lambda: txn.replace("balances", updated_balances),
        )

    valid_facts = filter_complete_facts(facts, *ROAD_SERIES_KEY).select(
        "row_no", *ROAD_SERIES_KEY, "fact"
    )
    return build_transactional_writer(valid_facts, root, process_batch)


def maintain_monthly_totals(facts: DataFrame, root: str) -> DataStreamWriter:
    """Maintain ``monthly_totals`` per series, deduplicating rows within and across batches.

    ``seen_rows`` stores every distinct row, sharded by month and series, so deduplication reads
    only the shards that the batch's rows map to.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        distinct_rows = materialize(batch_df.distinct())
        shard = txn.spread(
            "seen_rows", distinct_rows, UNIT_SERIES_KEY, month_index("fact_date")
        )
        seen_rows = txn.read_shards("seen_rows", distinct_rows, shard)
        new_rows = probe_join(
            distinct_rows, seen_rows, distinct_rows.columns, "left_anti"
        )
        increments = (
            txn.append("seen_rows", new_rows, shard)
            .withColumn("month", month_label(month_index("fact_date")))
            .selectExpr(*MONTHLY_KEY, "1L AS row_count", "fact")
        )
        year = F.expr("int(left(month, length(month) - 3))")
        totals = (
            txn.read_shards("monthly_totals", increments, year)
            .unionByName(increments)
            .groupBy(*MONTHLY_KEY)
            .agg(
                F.sum("row_count").alias("row_count"), sum_or_zero("fact").alias("fact")
            )
        )
        txn.replace_shards("monthly_totals", totals, year)

    valid_facts = filter_complete_facts(facts, *ROAD_SERIES_KEY, "fact_date")
    # Put the highest-cardinality column first so that sorting by all columns is cheap.
    return build_transactional_writer(
        valid_facts.select("fact", "unit_id", "fact_date", *ROAD_SERIES_KEY),
        root,
        process_batch,
    )
