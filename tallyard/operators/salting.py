"""Salted joins that distribute hot keys across tasks.

Each hot-key row on the skewed side is assigned one of several *salts*, and the other side is
replicated once per salt. Every pair still matches exactly once, so the result equals a plain
join regardless of which keys are salted. Salts come from an expression rather than an extra join,
which preserves Spark's size estimates: a side that is small enough is still broadcast.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import join_on, can_broadcast
from tallyard.session import group_limit
from tallyard.workspace import materialize, task_count

log = logging.getLogger(__name__)

# A callable with the same signature as ``join_on``.
Join = Callable[..., DataFrame]
# A callable that writes a DataFrame and returns the persisted result, like ``materialize``.
Store = Callable[[DataFrame], DataFrame]

# Cap on the number of salted keys. Any key beyond the cap holds only a few thousandths
# of the rows and is still joined in full, just without salting.
_MAX_SALTED_KEYS = 1_000
# Fraction of rows sampled to detect hot keys.
_SAMPLE_FRACTION = 0.01


def salted_join_for(
    table: DataFrame,
    columns: Sequence[str],
    deal_by: Sequence[str],
    rows_at_most: float = math.inf,
) -> Join:
    """Return a ``hot_key_join``, or ``join_on`` if ``table`` is too small to need salting.

    Salting is skipped if a single task reads the table or it is known to be within the group limit.
    """
    if rows_at_most <= group_limit(table.sparkSession) or task_count(table) < 2:
        return join_on
    return hot_key_join(table, columns, deal_by)


def hot_key_join(
    table: DataFrame,
    columns: Sequence[str],
    deal_by: Sequence[str],
    unsalted: Join = join_on,
) -> Join:
    """Wrap ``unsalted`` to salt hot keys when the first join key is one of ``columns``.

    The left side should derive from ``table``, which should be a plain scan. Hot keys for all
    columns are detected in one pass. Salts are assigned by hashing ``deal_by``, ideally a row
    position.
    """
    salt_counts = {
        name: _salt_counts(name, split_factors)
        for name, split_factors in _find_hot_keys(table, columns).items()
    }

    def salted_join(
        left: DataFrame, right: DataFrame, keys: Sequence[str], *args, **kwargs
    ) -> DataFrame:
        if keys[0] not in salt_counts:
            return unsalted(left, right, keys, *args, **kwargs)
        salted = left.withColumn("_salt", _assign_salt(salt_counts[keys[0]], deal_by))
        replicated = right.withColumn("_salt", _explode_salts(salt_counts[keys[0]]))
        return unsalted(salted, replicated, [*keys, "_salt"], *args, **kwargs).drop(
            "_salt"
        )

    return salted_join


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, deal_by: Sequence[str] = ()
) -> DataFrame:
    """Left-join wide rows to a narrow, persisted lookup, shuffling them only when necessary.

    The lookup is broadcast if its row count allows. Otherwise the join is salted, provided
    ``deal_by`` names the row position columns of a scanned ``df``.
    """
    if can_broadcast(lookup):
        return join_on(df, F.broadcast(lookup), [key])
    join = salted_join_for(df, [key], deal_by) if deal_by else join_on
    return join(df, lookup, [key])


class SkewAwareLookup:
    """The right side of a one-to-many left join, persisted and checked for skew once for reuse.

    Spark never splits the right side of a left join, so keys with high fan-out are salted here.
    Output size is the product of both sides, so the threshold is the group limit's square root.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        match_nulls: bool = False,
        store: Store = materialize,
    ):
        self._key, self._match_nulls = key, match_nulls
        joinable = df if match_nulls else df.dropna(subset=[key])
        # Duplicate rows need unique IDs to spread across salts. Persisting makes the IDs stable.
        self._rows = store(
            joinable.withColumn("_partner", F.monotonically_increasing_id())
        )
        threshold = math.isqrt(group_limit(df.sparkSession))
        max_salts = _get_max_salts(df)
        sizes = self._rows.groupBy(key).count().filter(f"count > {threshold}")
        hot_keys = sizes.orderBy(F.desc("count")).take(_MAX_SALTED_KEYS)
        self._parts = {
            value: min(size / threshold, max_salts) for value, size in hot_keys
        }

    def join_to(self, df: DataFrame, join: Join = join_on) -> DataFrame:
        """Left-join ``df`` to the lookup: one row per match, with nulls for unmatched rows."""
        if not self._parts:
            joined = join(df, self._rows, [self._key], match_nulls=self._match_nulls)
            return joined.drop("_partner")
        num_salts = _salt_counts(self._key, self._parts)
        replicated = df.withColumn("_slice", _explode_salts(num_salts))
        salted = self._rows.withColumn("_slice", _assign_salt(num_salts, ["_partner"]))
        joined = join(
            replicated, salted, [self._key, "_slice"], match_nulls=self._match_nulls
        )
        # A salted key always has matches, so drop the unmatched rows from empty salt buckets.
        return joined.filter("_partner IS NOT NULL OR _slice = 0").drop(
            "_partner", "_slice"
        )


def _find_hot_keys(
    table: DataFrame, columns: Sequence[str]
) -> dict[str, dict[Any, float]]:
    """Map each column's keys above the group limit to their share of ``_get_max_salts``."""
    when_clauses = " ".join(
        f"WHEN grouping({name}) = 0 THEN '{name}'" for name in columns
    )
    # The first row holds the total count of the sample.
    top_counts = (
        table.select(*columns)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupingSets([[], *([name] for name in columns)], *columns)
        .agg(F.expr(f"CASE {when_clauses} END AS _column"), F.count("*").alias("_rows"))
        .filter(F.col("_rows") > group_limit(table.sparkSession) * _SAMPLE_FRACTION)
        .orderBy(F.desc("_rows"), F.asc_nulls_first("_column"))
        .take(1 + _MAX_SALTED_KEYS)
    )
    max_salts = _get_max_salts(table)
    hot_keys = defaultdict(dict)
    for row in top_counts[1:]:
        name, split_factor = (
            row["_column"],
            max_salts * row["_rows"] / top_counts[0]["_rows"],
        )
        if split_factor > 1:
            hot_keys[name][row[name]] = split_factor
    return hot_keys


def _get_max_salts(table: DataFrame) -> int:
    """Return the maximum number of salts per key.

    A few per shuffle partition balance the load; more would needlessly replicate the other side.
    """
    return 4 * int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_counts(key_col: str, split_factors: Mapping[Any, float]) -> Column:
    """Return each hot key's salt count (at least its split factor), or null for other keys."""
    log.info("Salting %d hot values of %s", len(split_factors), key_col)
    # Round up to powers of two so that a few set lookups cover all the keys.
    keys_by_salt_count = defaultdict(list)
    for key, split_factor in split_factors.items():
        keys_by_salt_count[2 ** math.ceil(math.log2(split_factor))].append(key)
    cases = (
        F.when(
            F.nvl2(key_col, F.col(key_col).isin(keys), F.lit(None in keys)), num_salts
        )
        for num_salts, keys in keys_by_salt_count.items()
    )
    return F.coalesce(*cases)


def _assign_salt(num_salts: Column, deal_by: Sequence[str]) -> Column:
    """Hash ``deal_by`` to a salt from 1 to ``num_salts``, or 0 for an unsalted key."""
    return F.coalesce(F.pmod(F.hash(*deal_by), num_salts) + 1, F.lit(0))


def _explode_salts(num_salts: Column) -> Column:
    """Generate one row for each salt that ``_assign_salt`` can assign to the key."""
    return F.explode(F.coalesce(F.sequence(F.lit(1), num_salts), F.array(F.lit(0))))
