"""A Parquet table store with atomic multi-table commits.

Spark writes each new segment of a table to its own directory, ``<root>/<table>/<segment>``. A
small commit file, ``<root>/_commits/<version>.json``, then lists the segments of each table.
Readers use the latest commit, so a job that fails midway leaves the previous snapshot intact and
can simply be rerun. Only one job may write to a root at a time.

A large table can be *sharded* by an integer expression of its key, such as the year, or by one
from ``Transaction.spread``. An update then reads and rewrites only the affected shards.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import partial
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.operators.joins import join_on
from tallyard.session import group_limit
from tallyard.storage import Folder
from tallyard.workspace import run_concurrently

log = logging.getLogger(__name__)

_SHARD_COLUMN = "shard"
# An unsharded table is stored as a single shard with key 0.
_UNSHARDED = "0"
_MAX_SHARDS_PER_UPDATE = 100_000
# Maximum hash shard size, as a multiple of the group limit (about four million rows by default).
_GROUPS_PER_SHARD = 64
_MAX_BUCKETS = 1 << 12
# Once a shard has this many segments of one generation, they are compacted into one of the next.
_PIECES_PER_MERGE = 32


class _ShardAssignment(NamedTuple):
    """Cached shard keys from evaluating the ``shard`` expression on ``rows``."""

    rows: DataFrame
    shard: Column
    keys: Collection[str]


class Snapshot:
    """A view of the tables under a root as of one commit."""

    def __init__(self, spark: SparkSession, root: str, state: dict):
        self.spark = spark
        self.root = root
        self._state = state

    def note(self, key: str, default: Any = None) -> Any:
        """Return a commit metadata value, such as the last batch applied."""
        return self._state["notes"].get(key, default)

    def names(self) -> list[str]:
        """Return the sorted names of all existing tables."""
        return sorted(self._state["tables"])

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet directories, for use by external tools."""
        shards = self._state["tables"][name]["shards"]
        return [
            f"{self.root}/{segment}"
            for segments in shards.values()
            for segment in segments
        ]

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table. A missing table reads as empty with the schema of ``like``, if given."""
        if like is not None and name not in self._state["tables"]:
            return like.limit(0)
        return self._read(name, self._state["tables"][name]["shards"])

    def read_all(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Read the given tables (all by default) into a dict keyed by table name."""
        return {name: self.read(name) for name in names or self.names()}

    def read_shards(self, name: str, df: DataFrame, shard_expr: Column) -> DataFrame:
        """Read only the shards that the rows of ``df`` map to."""
        if name not in self._state["tables"]:
            return df.limit(0)
        return self._read(name, self._touched(name, df, shard_expr))

    def _touched(
        self, name: str, df: DataFrame, shard_expr: Column
    ) -> dict[str, list[str]]:
        shards = self._state["tables"].get(name, {}).get("shards")
        if not shards:
            return {}
        shard_keys = self._shard_keys(name, df, shard_expr)
        if len(shard_keys) > _MAX_SHARDS_PER_UPDATE:
            raise ValueError(f"{name} is sharded too finely")
        return {key: shards[key] for key in shard_keys if key in shards}

    def _shard_keys(
        self, name: str, df: DataFrame, shard_expr: Column
    ) -> Collection[str]:
        key_rows = (
            df.select(shard_expr.cast("string"))
            .distinct()
            .take(_MAX_SHARDS_PER_UPDATE + 1)
        )
        return [key for (key,) in key_rows]

    def _read(self, name: str, shards: Mapping[str, list[str]]) -> DataFrame:
        schema = StructType.fromJson(self._state["tables"][name]["schema"])
        paths = [
            f"{self.root}/{segment}"
            for segments in shards.values()
            for segment in segments
        ]
        return self.spark.read.schema(schema).parquet(*paths)


class Transaction(Snapshot):
    """A set of changes committed atomically. Reads within the transaction see its own writes.

    Writes return the data read back from storage, which truncates lineage for later steps.
    """

    def __init__(self, spark: SparkSession, root: str, state: dict):
        super().__init__(spark, root, state)
        self._placements: dict[str, _ShardAssignment] = {}

    def replace(
        self, name: str, df: DataFrame, shard_expr: Column | None = None
    ) -> DataFrame:
        """Overwrite the whole table with ``df``."""
        new_segments = self._write(name, df, shard_expr)
        self._state["tables"][name] |= {"shards": dict(new_segments), "buckets": 1}
        return self._read(name, new_segments)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        writes = (partial(self.replace, name, df) for name, df in tables.items())
        return dict(zip(tables, self.together(*writes)))

    def together(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run steps concurrently. The steps must write to different tables."""
        return run_concurrently(self.spark, *steps)

    def append(
        self, name: str, df: DataFrame, shard_expr: Column | None = None
    ) -> DataFrame:
        """Append ``df``. Existing data is only rewritten when small segments are compacted."""
        new_segments = self._write(name, df, shard_expr, generation=0)
        for key, segments in new_segments.items():
            self._shards(name)[key] = self._shards(name).get(key, []) + segments
        self._merge_small_pieces(name, shard_expr)
        return self._read(name, new_segments)

    def append_new(
        self, name: str, df: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Append the rows whose ``keys`` (all columns by default) are not already in the table."""
        keys = keys or df.columns
        existing_keys = self.read(name, like=df).select(*keys)
        return self.append(
            name, join_on(df, existing_keys, keys, "left_anti", match_nulls=True)
        )

    def replace_shards(self, name: str, df: DataFrame, shard_expr: Column) -> DataFrame:
        """Overwrite only the shards that the rows of ``df`` map to."""
        new_segments = self._write(name, df, shard_expr)
        self._shards(name).update(new_segments)
        return self._read(name, new_segments)

    def upsert(
        self, name: str, df: DataFrame, keys: Sequence[str], shard_expr: Column
    ) -> None:
        """Upsert ``df``, replacing existing rows that match on ``keys``.

        ``df`` is evaluated more than once, so it should already be written or materialized.
        """
        existing_df = self.read_shards(name, df, shard_expr)
        retained_df = join_on(
            existing_df, df.select(*keys), keys, "left_anti", match_nulls=True
        )
        self.replace_shards(name, retained_df.unionByName(df), shard_expr)

    def delete(
        self, name: str, df: DataFrame, keys: Sequence[str], shard_expr: Column
    ) -> None:
        """Delete the rows that match ``df`` on ``keys``. ``df`` should be materialized."""
        if affected_shards := self._touched(name, df, shard_expr):
            existing_df = self._read(name, affected_shards)
            retained_df = join_on(
                existing_df, df.select(*keys), keys, "left_anti", match_nulls=True
            )
            for key in affected_shards:
                del self._shards(name)[key]
            self.replace_shards(name, retained_df, shard_expr)

    def spread(
        self,
        name: str,
        incoming_df: DataFrame,
        keys: Sequence[str],
        period: Column | None = None,
    ) -> Column:
        """Return the shard expression for writing ``incoming_df``, resharding the table if needed.

        Rows are sharded by ``period`` and a hash of ``keys``. If a shard would exceed its size
        limit, the table is first rewritten with at least twice as many hash buckets. Resharding
        gets rarer as the table grows and keeps the cost of an update independent of table size.
        Always pass the same ``keys`` and ``period`` for a given table.

        The shard keys found while counting ``incoming_df`` are cached, so ``read_shards`` does not
        rescan it when given the same DataFrame and the expression returned here.
        """

        def build_shard_expr(num_buckets: int) -> Column:
            bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
            return (
                bucket
                if period is None or num_buckets == 1
                else period * _MAX_BUCKETS + bucket
            )

        def count_by_shard(df: DataFrame, num_buckets: int) -> Counter[str]:
            return Counter(
                dict(
                    df.groupBy(build_shard_expr(num_buckets).cast("string"))
                    .count()
                    .collect()
                )
            )

        def assign_shards(num_buckets: int, incoming_counts: Counter[str]) -> Column:
            shard_keys = (
                [_UNSHARDED]
                if incoming_counts and num_buckets == 1
                else list(incoming_counts)
            )
            self._placements[name] = _ShardAssignment(
                incoming_df, build_shard_expr(num_buckets), shard_keys
            )
            return self._placements[name].shard

        current_buckets = self._state["tables"].get(name, {}).get("buckets", 1)
        row_limit = _GROUPS_PER_SHARD * group_limit(self.spark)
        # A single-shard table is first split by period, which may be sufficient. One count by
        # period shows both whether a split is needed and whether it is sufficient.
        num_buckets = (
            2 if current_buckets == 1 and period is not None else current_buckets
        )
        incoming_counts = count_by_shard(incoming_df, num_buckets)
        existing_df = self.read_shards(
            name, incoming_df, assign_shards(current_buckets, incoming_counts)
        )
        projected_counts = incoming_counts + count_by_shard(existing_df, num_buckets)
        if current_buckets == 1 and projected_counts.total() <= row_limit:
            num_buckets = 1
        while (
            num_buckets < _MAX_BUCKETS
            and (max_count := max(projected_counts.values(), default=0)) > row_limit
        ):
            num_buckets = min(
                num_buckets << (max_count // row_limit).bit_length(), _MAX_BUCKETS
            )
            incoming_counts = count_by_shard(incoming_df, num_buckets)
            projected_counts = incoming_counts + count_by_shard(
                existing_df, num_buckets
            )
        if num_buckets > current_buckets:
            log.info("Spreading %s over %d buckets", name, num_buckets)
            self.replace(
                name, self.read(name, like=incoming_df), build_shard_expr(num_buckets)
            )
            self._state["tables"][name]["buckets"] = num_buckets
        return assign_shards(num_buckets, incoming_counts)

    def set_note(self, key: str, value: Any) -> None:
        self._state["notes"][key] = value

    def _shards(self, name: str) -> dict[str, list[str]]:
        return self._state["tables"][name]["shards"]

    def _shard_keys(
        self, name: str, df: DataFrame, shard_expr: Column
    ) -> Collection[str]:
        assignment = self._placements.get(name)
        if assignment and assignment.rows is df and assignment.shard is shard_expr:
            return assignment.keys
        return super()._shard_keys(name, df, shard_expr)

    def _merge_small_pieces(self, name: str, shard_expr: Column | None) -> None:
        """Compact small segments, keeping segments per shard and rewrites per row logarithmic."""
        generation = 0
        while True:
            candidates = {
                key: [
                    segment
                    for segment in segments
                    if segment.startswith(f"{name}/added{generation}-")
                ]
                for key, segments in self._shards(name).items()
            }
            to_compact = {
                key: segments
                for key, segments in candidates.items()
                if len(segments) >= _PIECES_PER_MERGE
            }
            if not to_compact:
                return
            generation += 1
            compacted = self._write(
                name,
                self._read(name, to_compact).hint("rebalance"),
                shard_expr,
                generation,
            )
            for key, segments in to_compact.items():
                remaining = [
                    segment
                    for segment in self._shards(name)[key]
                    if segment not in segments
                ]
                self._shards(name)[key] = remaining + compacted[key]

    def _write(
        self,
        name: str,
        df: DataFrame,
        shard_expr: Column | None,
        generation: int | None = None,
    ) -> dict[str, list[str]]:
        prefix = "" if generation is None else f"added{generation}-"
        segment = f"{name}/{prefix}{uuid4().hex[:16]}"
        path = f"{self.root}/{segment}"
        if shard_expr is None:
            df.write.parquet(path)
            new_segments = {_UNSHARDED: [segment]}
        else:
            sharded_df = df.withColumn(_SHARD_COLUMN, shard_expr).hint(
                "rebalance", _SHARD_COLUMN
            )
            sharded_df.write.partitionBy(_SHARD_COLUMN).parquet(path)
            partitions = Folder(self.spark, path).subfolders()
            new_segments = {
                folder.partition("=")[2]: [f"{segment}/{folder}"]
                for folder in partitions
            }
        table_state = self._state["tables"].setdefault(name, {"shards": {}})
        table_state["schema"] = df.schema.jsonValue()
        return new_segments


class TableStore(Snapshot):
    """The latest snapshot of a store. The root directory does not have to exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self._commits = Folder(spark, f"{root}/_commits")
        self.version = self._last_commit()
        state = {"tables": {}, "notes": {}}
        if self.version:
            state = json.loads(self._commits.read_text(_commit_file_name(self.version)))
        super().__init__(spark, root, state)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit unless the block raises."""
        txn = Transaction(self.spark, self.root, deepcopy(self._state))
        yield txn
        self._commits.create_text(
            _commit_file_name(self.version + 1), json.dumps(txn._state)
        )
        self.version += 1
        self._state = txn._state
        log.info("Committed version %d of %s", self.version, self.root)

    def _last_commit(self) -> int:
        """Find the latest version. Versions are contiguous, so galloping search avoids a listing."""
        version, step = 0, 1
        while step:
            if self._commits.exists(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def publish_tables(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame]
) -> TableStore:
    """Overwrite the given tables in a single commit."""
    store = TableStore(spark, root)
    with store.transaction() as txn:
        txn.replace_all(tables)
    return store


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
