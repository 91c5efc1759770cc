"""Equi-joins and lookups. For joins on skewed keys, see also ``salting``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.aggregates import last_per_key
from tallyard.session import group_limit, compute_num_partitions

# Broadcast row limit as a multiple of the group size limit: about a million rows by default.
_BROADCAST_GROUPS = 16


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join on identically named keys, keeping the key columns from ``rows``.

    Spark broadcasts ``other`` if it is small enough, and otherwise shuffles both sides and splits
    the skewed partitions of ``rows``. AQE only splits a join that sits directly on two shuffles,
    which is not the case when ``other`` was just grouped by the same keys. Null-safe equality
    hashes differently from that grouping, so this join stays eligible for skew handling. Two
    consecutive joins on the same keys would share a shuffle, so materialize between them.
    """
    if not match_nulls:
        other = other.dropna(subset=list(keys))
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined_df = rows.join(other.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def merge_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str, row_count: int
) -> DataFrame:
    """Sort-merge join narrow tables, partitioned for at most ``row_count`` rows in total.

    Spark plans by compressed size, which is a poor estimate of the memory narrow rows use. It
    would broadcast millions of them, or sort them in a fixed number of tasks. AQE does not split
    the partitions of this join, so skewed keys need salting.
    """
    num_partitions = compute_num_partitions(rows.sparkSession, row_count)
    left, right = (side.repartition(num_partitions, *keys) for side in (rows, other))
    return left.join(right.hint("merge"), list(keys), how)


def can_broadcast(keys: DataFrame) -> bool:
    """Return whether broadcasts are enabled and ``keys`` is within the broadcast row limit.

    This runs a count, and expects a narrow, materialized table.
    """
    spark = keys.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return keys.count() <= _BROADCAST_GROUPS * group_limit(spark)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``can_broadcast`` allows it; otherwise the join shuffles as usual.

    The extra count pays off when the other side of the join has wide rows, such as full texts.
    """
    return F.broadcast(keys) if can_broadcast(keys) else keys


def probe_join(
    rows: DataFrame, large_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe left or anti join of a batch's distinct keys against a much larger table.

    Spark cannot broadcast the left side of such a join, and would shuffle all of ``large_df``.
    Pre-filtering it to the batch's keys means a small batch needs only one scan. If the keys are
    too large to broadcast, pre-filtering would not avoid the shuffle, so it is skipped.
    """
    batch_keys = rows.select(*keys)
    if _will_broadcast(batch_keys):
        large_df = join_on(large_df, batch_keys, keys, "left_semi", match_nulls=True)
    return join_on(rows, large_df, keys, how, match_nulls=True)


def _will_broadcast(rows: DataFrame) -> bool:
    """Apply the Spark planner's auto-broadcast check, which uses file sizes and reads no rows."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def build_lookup(
    records: DataFrame, key: str, value_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per non-null key with its latest record's values, even if they are null."""
    columns = dict.fromkeys([key, *value_cols, *order_by])
    valid_df = records.select(*columns).dropna(subset=[key])
    return last_per_key(valid_df, [key], order_by).select(key, *value_cols)


def build_record_lookup(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the records with a lazy uniqueness check: evaluation fails on a duplicate key."""
    value_cols = [name for name in records.columns if name not in keys]
    grouped = records.groupBy(*keys).agg(
        F.count("*").alias("_records"),
        *(F.first(name).alias(name) for name in value_cols),
    )
    message = F.concat(F.lit("Lookup key is not unique: "), F.to_json(F.struct(*keys)))
    # Assert inside a filter so that column pruning cannot remove the check.
    return grouped.filter(F.assert_true(F.expr("_records = 1"), message).isNull()).drop(
        "_records"
    )
