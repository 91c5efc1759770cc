"""Incremental updates to indicator values, dictionaries and yearly totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.dates import month_index
from tallyard.operators.aggregates import (
    group_sum,
    last_per_key,
    with_period_running_total,
)
from tallyard.operators.columns import stack_tables
from tallyard.operators.joins import join_on, probe_join
from tallyard.plans.indicators.dictionaries import read_indicator_names, read_road_names
from tallyard.plans.indicators.facts import (
    ROAD_SERIES_KEY,
    UNIT_SERIES_KEY,
    VALUE_KEY,
    filter_complete_facts,
)
from tallyard.sinks.store import TableStore
from tallyard.sources.files import Source
from tallyard.workspace import materialize, run_concurrently

YEARLY_KEY = (*ROAD_SERIES_KEY, "year")


def merge_revisions(store: TableStore, batch: DataFrame) -> None:
    """Upsert facts into ``latest_values``, keeping the highest ``row_no`` per key.

    This makes the merge idempotent and independent of batch order. The table is sharded by month
    and series, and only shards containing a revised value are rewritten; new values are
    appended. Rows with an incomplete key go to ``quarantine_facts``.
    """
    valid_facts = filter_complete_facts(batch, *VALUE_KEY).select(
        *VALUE_KEY, "row_no", "dor_id", "fact"
    )
    invalid_facts = batch.filter(
        " OR ".join(f"{column} IS NULL" for column in VALUE_KEY)
    )

    with store.transaction() as txn:

        def upsert_values() -> None:
            latest = materialize(last_per_key(valid_facts, VALUE_KEY, ["row_no"]))
            shard = txn.spread(
                "latest_values", latest, UNIT_SERIES_KEY, month_index("fact_date")
            )
            existing = txn.read_shards("latest_values", latest, shard)
            existing_keys = existing.selectExpr(*VALUE_KEY, "row_no AS known")
            joined = probe_join(
                latest.select(*VALUE_KEY, "row_no"), existing_keys, VALUE_KEY, "left"
            )
            # Most values are new, so materialize only the keys that already exist in the table.
            matched = materialize(joined.filter("known IS NOT NULL"))
            revised = matched.filter("row_no > known")
            stale = matched.filter("(row_no > known) IS NOT TRUE").select(*VALUE_KEY)
            upserts = (
                latest
                if stale.isEmpty()
                else join_on(latest, stale, VALUE_KEY, "left_anti")
            )
            txn.delete("latest_values", revised, VALUE_KEY, shard)
            txn.append("latest_values", upserts, shard)

        txn.together(
            upsert_values,
            lambda: txn.append_new("quarantine_facts", invalid_facts, ["row_no"]),
        )


def dictionary_labels(roads: DataFrame, indicators: DataFrame) -> DataFrame:
    """Union the road and indicator lookups into ``dictionary``, ``code`` and ``label`` columns."""
    entries = {
        "road": roads.toDF("code", "label"),
        "indicator": indicators.toDF("code", "label"),
    }
    return stack_tables(entries, "dictionary").filter("code != ''")


def merge_editions(
    store: TableStore, road_files: Source, indicator_files: Source
) -> DataFrame:
    """Upsert incoming editions into ``dictionaries`` and return each code with its merge action.

    An incoming label overwrites the existing one even if it is null. Codes are never deleted.
    """
    roads, indicators = run_concurrently(
        store.spark,
        lambda: read_road_names(store.spark, road_files),
        lambda: read_indicator_names(store.spark, indicator_files),
    )
    keys = ["dictionary", "code"]
    incoming = dictionary_labels(roads.records, indicators.records)
    existing = store.read("dictionaries", like=incoming)
    joined = incoming.selectExpr("*", "true AS delivered").join(
        existing.selectExpr(*keys, "label AS previous_label", "true AS standing"),
        keys,
        "full",
    )
    action = """
        CASE WHEN standing IS NULL THEN 'inserted'
             WHEN delivered IS NULL THEN 'kept'
             WHEN label <=> previous_label THEN 'unchanged'
             ELSE 'updated' END AS action"""
    label = "if(delivered, label, previous_label) AS label"
    with store.transaction() as txn:
        merged = txn.replace(
            "dictionary_merge",
            joined.selectExpr(*keys, label, "previous_label", action),
        )
        txn.together(
            lambda: txn.replace("dictionaries", merged.select(*keys, "label")),
            lambda: txn.append_new("quarantine_roads", roads.rejected),
            lambda: txn.append_new("quarantine_indicators", indicators.rejected),
        )
    return merged


def refresh_yearly_totals(store: TableStore, batch: DataFrame, batch_id: str) -> None:
    """Add a batch of facts to ``yearly_totals``, unless ``batch_id`` has already been applied.

    Earlier facts are not rescanned. A late-arriving fact changes its own year and the running total
    of every later year. Only those rows are upserted; they are also written to ``last_refresh``
    with their previous running total.
    """
    batch_marker = store.spark.range(0, 1, 1, 1).select(
        F.lit(batch_id).alias("batch_id")
    )
    applied_batches = store.read("applied_batches", like=batch_marker)
    if not applied_batches.filter(F.col("batch_id") == batch_id).isEmpty():
        return
    batch_totals = group_sum(
        filter_complete_facts(batch, *ROAD_SERIES_KEY, "fact_date"), YEARLY_KEY, "fact"
    )
    with store.transaction() as txn:
        existing = txn.read(
            "yearly_totals", like=batch_totals.selectExpr("*", "fact AS cumulative_sum")
        )
        refreshed = txn.replace(
            "last_refresh", _recompute_yearly_totals(existing, batch_totals)
        )
        totals = refreshed.drop("previous_cumulative_sum")
        txn.upsert("yearly_totals", totals, YEARLY_KEY, F.col("year"))
        txn.append("applied_batches", batch_marker)


def _recompute_yearly_totals(existing: DataFrame, batch_totals: DataFrame) -> DataFrame:
    affected = join_on(
        existing, batch_totals.select(*ROAD_SERIES_KEY), ROAD_SERIES_KEY, "left_semi"
    )
    yearly = (
        affected.unionByName(
            batch_totals.selectExpr("*", "year AS changed"), allowMissingColumns=True
        )
        .repartition(*ROAD_SERIES_KEY)
        .groupBy(*YEARLY_KEY)
        .agg(
            F.sum("fact").alias("fact"),
            F.max("cumulative_sum").alias("previous_cumulative_sum"),
            F.min("changed").alias("changed"),
        )
        .withColumn(
            "first_changed", F.min("changed").over(Window.partitionBy(*ROAD_SERIES_KEY))
        )
    )
    return (
        with_period_running_total(
            yearly, "cumulative_sum", "fact", ROAD_SERIES_KEY, "year"
        )
        .filter("year >= first_changed")
        .select(*YEARLY_KEY, "fact", "cumulative_sum", "previous_cumulative_sum")
    )
