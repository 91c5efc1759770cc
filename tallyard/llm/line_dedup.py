"""Remove boilerplate lines shared by many documents, such as menus and footers.

Document frequency is counted by a 128-bit hash of each line's normalized key. Hashes that reach
the threshold are stored in a sharded minimal perfect hash index, which every document then probes.
Individual lines are never shuffled or joined.

The index is broadcast if its measured size is small enough. Otherwise it stays distributed, and
the line hashes are shuffled to its shards.
"""

from collections.abc import Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyard.llm import perfect_hash
from tallyard.llm.batches import (
    alias_passthrough_columns,
    map_slices,
    map_texts,
    texts_of,
    to_utf8_bytes,
    select_text_input,
)
from tallyard.operators.joins import join_on
from tallyard.session import group_limit
from tallyard.workspace import materialize

_RESULTS = {"kept_text": "STRING", "n_lines": "BIGINT", "n_dropped": "BIGINT"}
# Caps the shard list held by every task. Past this limit, shards grow in size instead.
_MAX_SHARDS = 1 << 16
# Probes for indexed lines that one shard replica serves, as a multiple of the group limit.
_GROUPS_PER_REPLICA = 16


class LineIndex(NamedTuple):
    """A materialized index of ``shard_count`` shards, with a row of arrays per non-empty shard."""

    shards: DataFrame
    shard_count: int


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    index: LineIndex | None = None,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove every line whose key appears in at least ``min_documents`` documents.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased; keys shorter than ``min_chars`` characters are always kept. Pass an ``index`` to
    filter by the counts of another corpus, or to try a higher threshold.

    Returns the ``keep`` columns, ``kept_text``, ``n_lines`` and ``n_dropped``. A null or empty text
    counts as one empty line, and long texts are not truncated. A document that loses all its lines
    is returned with empty text. Every row counts as a document, including duplicates and rows with
    nulls; empty input returns no rows. Result columns replace ``keep`` columns of the same name.
    """
    index = index or build_line_index(docs, min_documents, min_chars, text)
    size_expr = "octet_length(pilots) + octet_length(fingerprints) + octet_length(counts) AS size"
    shard_stats = index.shards.selectExpr("shard", "hits", size_expr).collect()
    if sum(shard.size for shard in shard_stats) <= max_broadcast_bytes:
        return _probe_broadcast_index(docs, index, min_documents, text, keep)
    replicas = np.zeros(index.shard_count, np.int64)
    capacity = _GROUPS_PER_REPLICA * group_limit(docs.sparkSession)
    for shard in shard_stats:
        replicas[shard.shard] = 1 + shard.hits // capacity
    shards = index.shards.selectExpr(
        "*", f"explode(sequence(0, hits DIV {capacity})) AS copy"
    )
    return _probe_sharded_index(
        docs, shards.drop("hits"), replicas, min_documents, text, keep
    )


def build_line_index(
    docs: DataFrame, min_documents: int = 1, min_chars: int = 1, text: str = "text"
) -> LineIndex:
    """Build an index of the line keys with a document frequency of at least ``min_documents``."""

    def hash_distinct_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                key
                for body in to_utf8_bytes(texts_of(batch))
                for key in set(_line_keys(body))
            )
            # UTF-8 uses at most 4 bytes per character, so only short keys need decoding.
            keys = [
                k
                for k in distinct
                if len(k) >= 4 * min_chars or len(k.decode()) >= min_chars
            ]
            yield pa.record_batch(_hashes_to_columns(_hash_keys(keys)))

    def build_shard_row(shard: tuple[pa.Scalar], lines: pa.Table) -> pa.Table:
        counts = lines["count"].to_numpy()
        arrays = perfect_hash.build_shard(_hashes_from_columns(lines), counts)
        return pa.Table.from_pylist(
            [{"shard": shard[0].as_py(), "hits": counts.sum(), **arrays}]
        )

    hashes = map_slices(
        select_text_input(docs, text, {}),
        hash_distinct_lines,
        "high BIGINT, low BIGINT",
    )
    lines = materialize(
        hashes.groupBy("high", "low").count().filter(f"count >= {min_documents}")
    )
    shard_count = min(1 + lines.count() // group_limit(docs.sparkSession), _MAX_SHARDS)
    shards = (
        lines.withColumn("shard", F.pmod("high", F.lit(shard_count)))
        .groupBy("shard")
        .applyInArrow(
            build_shard_row, f"shard BIGINT, hits BIGINT, {perfect_hash.SHARD_SCHEMA}"
        )
    )
    return LineIndex(materialize(shards), shard_count)


def _probe_broadcast_index(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int,
    text: str,
    keep: Sequence[str],
) -> DataFrame:
    table = perfect_hash.concat_shards(index.shards.collect(), index.shard_count)
    broadcast_table = docs.sparkSession.sparkContext.broadcast(table)

    def filter_lines(texts: pa.StringArray) -> list:
        bodies = to_utf8_bytes(texts)
        hashes, line_counts = _hash_lines(bodies)
        keep_mask = (
            perfect_hash.lookup_counts(broadcast_table.value, hashes) < min_documents
        )
        offsets = np.cumsum(line_counts) - line_counts
        n_dropped = np.add.reduceat(~keep_mask, offsets, dtype=np.int64)
        for row in np.flatnonzero(n_dropped):
            bodies[row] = b"\n".join(
                compress(bodies[row].split(b"\n"), keep_mask[offsets[row] :])
            )
        return [bodies, line_counts, n_dropped]

    return map_texts(
        docs,
        text,
        keep,
        lambda: filter_lines,
        ", ".join(map(" ".join, _RESULTS.items())),
    )


def _probe_sharded_index(
    docs: DataFrame,
    shards: DataFrame,
    replicas: np.ndarray,
    min_documents: int,
    text: str,
    keep: Sequence[str],
) -> DataFrame:
    """Shuffle line hashes to shard replicas, then join back the line numbers to drop.

    ``replicas`` is the replica count per shard. It scales with hits to spread out hot keys.
    """

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, line_counts = _hash_lines(to_utf8_bytes(texts_of(batch)))
            row_indices = np.repeat(np.arange(len(batch)), line_counts)
            shard_ids = perfect_hash.get_shard_ids(hashes, len(replicas))
            probes = {
                "shard": shard_ids,
                "copy": batch["deal"].to_numpy()[row_indices]
                % np.maximum(replicas[shard_ids], 1),
                "row": batch["row"].take(row_indices),
                "line": np.arange(len(row_indices))
                - np.searchsorted(row_indices, row_indices),
            }
            yield pa.record_batch(probes | _hashes_to_columns(hashes)).filter(
                replicas[shard_ids] > 0
            )

    def find_repeated_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each shard row sorts just before its probes, so only the last carries over between batches.
        loaded = []
        for batch in batches:
            loaded = loaded[-1:] + batch.filter(batch["row"].is_null()).to_pylist()
            table = perfect_hash.concat_shards(
                {s["shard"]: s for s in loaded}.values(), len(replicas)
            )
            probes = batch.filter(batch["row"].is_valid())
            is_repeated = (
                perfect_hash.lookup_counts(table, _hashes_from_columns(probes))
                >= min_documents
            )
            yield probes.select(["row", "line"]).filter(is_repeated)

    passthrough = alias_passthrough_columns(keep, list(_RESULTS))
    source = (
        select_text_input(docs, text, passthrough)
        .withColumn("deal", F.xxhash64(*passthrough.values(), "text"))
        .withColumn("row", F.expr("unhex(md5(concat(deal, ' ', text)))"))
    )
    probe_schema = (
        "shard BIGINT, copy BIGINT, row BINARY, line BIGINT, high BIGINT, low BIGINT"
    )
    probes = map_slices(
        source.select("row", "deal", "text"), build_probes, probe_schema
    )
    dropped_lines = (
        probes.unionByName(shards, allowMissingColumns=True)
        .repartition("shard", "copy")
        .sortWithinPartitions("shard", F.col("row").isNotNull())
        .mapInArrow(find_repeated_lines, "row BINARY, line BIGINT")
        .groupBy("row")
        .agg(F.expr("collect_set(int(line)) AS dropped"))
    )
    kept_indices = "array_except(sequence(0, size(lines) - 1), dropped)"
    return (
        join_on(source, dropped_lines, ["row"])
        .withColumn("lines", F.split("text", "\n"))
        .selectExpr(
            *passthrough.values(),
            rf"nvl2(dropped, array_join(transform({kept_indices}, n -> lines[n]), '\n'), text)",
            "bigint(size(lines))",
            "bigint(nvl2(dropped, size(dropped), 0))",
        )
        .toDF(*passthrough, *_RESULTS)
    )


def _line_keys(body: bytes) -> list[bytes]:
    return [line.strip() for line in body.lower().split(b"\n")]


def _hash_lines(bodies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every line, in order, and the line count of each text."""
    keys = [_line_keys(body) for body in bodies]
    return _hash_keys([key for doc_keys in keys for key in doc_keys]), np.array(
        list(map(len, keys)), np.int64
    )


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def _hashes_to_columns(hashes: np.ndarray) -> dict[str, np.ndarray]:
    return {"high": hashes[:, 0].astype(np.int64), "low": hashes[:, 1].astype(np.int64)}


def _hashes_from_columns(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch["high"].to_numpy(), batch["low"].to_numpy()]).astype(
        np.uint64
    )
