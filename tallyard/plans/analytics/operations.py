"""Repair operation analytics: repeat repairs, top operations and co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.dates import parse_day
from tallyard.functions.numbers import all_digits_price
from tallyard.operators.aggregates import distinct_with_first_position
from tallyard.operators.joins import join_on
from tallyard.operators.medians import group_median
from tallyard.operators.salting import salted_join_for
from tallyard.operators.skew import apply_by_group_size
from tallyard.plans.landing.clients import PLACEHOLDER_VIN
from tallyard.workspace import materialize

_VISIT_KEY = ("vin", "sheet_name")

# Maximum number of operations per visit to collect into an array.
_MAX_BASKET_SIZE = 64
# Operations of larger visits are hashed into N buckets, giving an N x N grid of self-join tiles.
_TILE_GRID_SIZE = 16


def repeat_repairs(tasks: DataFrame, within_days: int = 30) -> DataFrame:
    """Find repairs where the car had the same operation 1 to ``within_days`` days earlier.

    Tasks are first deduplicated by car, operation and day, which bounds each window partition.
    """
    dated_tasks = _filter_known_car_tasks(tasks).withColumn(
        "day", parse_day("sheet_name")
    )
    repairs = distinct_with_first_position(
        dated_tasks, ["vin", "operation", "day"], "row_no"
    )
    previous_day = F.lag("day").over(
        Window.partitionBy("vin", "operation").orderBy("day")
    )
    return (
        repairs.select(
            "row_no", "vin", "operation", "day", previous_day.alias("previous_day")
        )
        .withColumn("gap_days", F.datediff("day", "previous_day"))
        .filter(F.col("gap_days") <= within_days)
    )


def top_operations(tasks: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each model's most frequent operations, with their share and exact median price."""
    model_keys = ["manufacturer", "model"]
    keys = ["operation", *model_keys]
    valid_tasks = tasks.dropna(subset=keys)
    counts = valid_tasks.groupBy(*keys).agg(F.count("*").alias("task_count"))
    totals = counts.groupBy(*model_keys).agg(F.sum("task_count").alias("model_tasks"))
    # Spark also applies the row_number filter before the shuffle, avoiding a full sort per model.
    rank = F.row_number().over(
        Window.partitionBy(*model_keys).orderBy(F.desc("task_count"), "operation")
    )
    ranked = counts.withColumn("rank", rank).filter(F.col("rank") <= top_n)
    top_ranked = materialize(join_on(ranked, totals, model_keys))
    price = all_digits_price("price_of_repair")
    rank_keys = [*model_keys, "rank"]
    join = salted_join_for(valid_tasks, ["operation"], deal_by=["row_no"])
    medians = apply_by_group_size(
        join(valid_tasks, top_ranked, keys, "inner").select(
            *rank_keys, "price_of_repair"
        ),
        rank_keys,
        lambda df, small_groups: group_median(
            df, "median_price", price, rank_keys, small_groups
        ),
        sizes=top_ranked.selectExpr(*rank_keys, "task_count AS count"),
    )
    share = "task_count / model_tasks AS share"
    return join_on(top_ranked, medians, rank_keys).selectExpr(
        *model_keys, "rank", "operation", "task_count", share, "median_price"
    )


def operation_pairs(tasks: DataFrame) -> DataFrame:
    """Return every pair of operations that co-occur in a visit, with its lift.

    A visit is one car on one sheet. The output requires enumerating all pairs, but they are
    generated once per distinct set of operations rather than once per visit.
    """
    visit_ops = materialize(
        _filter_known_car_tasks(tasks).select(*_VISIT_KEY, "operation").distinct()
    )
    partial_counts = apply_by_group_size(
        visit_ops,
        _VISIT_KEY,
        lambda df, small_groups: (
            _count_pairs_by_basket(df) if small_groups else _count_pairs_by_tile(df)
        ),
        _MAX_BASKET_SIZE,
    )
    pair_keys = ["operation_a", "operation_b"]
    pairs = materialize(
        partial_counts.groupBy(*pair_keys).agg(F.sum("count").alias("visit_count"))
    )
    join = salted_join_for(pairs, pair_keys, deal_by=pair_keys)
    operation_counts = visit_ops.groupBy("operation").count()
    for side in "ab":
        join_key = f"operation_{side}"
        pairs = join(
            pairs, operation_counts.toDF(join_key, f"visits_{side}"), [join_key]
        )
    total_visits = visit_ops.select(*_VISIT_KEY).distinct().groupBy().count().scalar()
    return pairs.withColumn(
        "lift", F.expr("visit_count / visits_a / visits_b") * total_visits
    )


def _filter_known_car_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.filter(F.col("vin") != PLACEHOLDER_VIN).filter("operation IS NOT NULL")


def _count_pairs_by_basket(visit_ops: DataFrame) -> DataFrame:
    return (
        visit_ops.groupBy(*_VISIT_KEY)
        .agg(F.sort_array(F.collect_list("operation")).alias("basket"))
        .filter("size(basket) > 1")
        .groupBy("basket")
        .count()
        .selectExpr("*", "posexplode(basket) AS (index, operation_a)")
        .selectExpr(
            "operation_a",
            "explode(slice(basket, index + 2, size(basket))) AS operation_b",
            "count",
        )
    )


def _count_pairs_by_tile(visit_ops: DataFrame) -> DataFrame:
    """Self-join oversized visits over a grid of tiles; each pair matches in exactly one tile."""
    hash_bucket = f"int(pmod(xxhash64(operation), {_TILE_GRID_SIZE}))"
    all_buckets = f"explode(sequence(0, {_TILE_GRID_SIZE - 1}))"
    left = visit_ops.selectExpr(
        *_VISIT_KEY,
        "operation AS operation_a",
        f"{hash_bucket} AS x",
        f"{all_buckets} AS y",
    )
    right = visit_ops.selectExpr(
        *_VISIT_KEY,
        "operation AS operation_b",
        f"{all_buckets} AS x",
        f"{hash_bucket} AS y",
    )
    return (
        left.join(right.hint("merge"), [*_VISIT_KEY, "x", "y"])
        .filter("operation_a < operation_b")
        .selectExpr("operation_a", "operation_b", "1L AS count")
    )
