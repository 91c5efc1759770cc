"""Near-duplicate embedding detection using an inverted file index with product quantisation.

Each distinct vector is encoded and assigned to the inverted list of its nearest centroid. It probes
every list whose boundary is within half the distance threshold, so every matching pair becomes a
candidate. Within a list, lookup tables give the distance from a query to each member's PQ code.
Codes are stored with their quantisation error, so the triangle inequality can prune candidates
without false negatives. The remaining candidates are verified by exact cosine similarity.

Each list is processed in tiles of bounded size, regardless of skew. A tile emits a match count and
a component representative per vector instead of the matching pairs.

A dense cluster of near-duplicates is assigned to a single list. Its *core* consists of the members
within half the distance threshold of the centroid. These all match each other, so they are counted
without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.groups import (
    assign_groups,
    deduplicate_by_digest,
    materialize_components,
)
from tallyard.llm.quantizer import Quantizer
from tallyard.llm.sampling import bounded_sample
from tallyard.operators.columns import named
from tallyard.operators.joins import join_on
from tallyard.operators.salting import join_lookup
from tallyard.workspace import materialize

# Allows for rounding error in the single-precision distance tables.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexSettings:
    """Settings for fitting and searching the index.

    Centroids and codewords are fitted on at most ``sample_rows`` vectors; all rows are indexed.
    The index has up to ``lists`` inverted lists (by default the square root of the number of
    distinct vectors), capped at one per eight sampled rows. Each vector probes the nearest
    ``probes`` lists, plus any others that could contain a match. A task holds about ``tile_rows``
    members and as many queries at once. These settings affect performance only, not the result.
    """

    sample_rows: int = 32_768
    lists: int | None = None
    probes: int = 8
    tile_rows: int = 1024


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    settings: IndexSettings = IndexSettings(),
    key: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Group matching vectors into connected components. Two vectors match if they have the same
    dimension and ``within`` value, and a double-precision cosine similarity >= ``threshold``.

    Returns one row per input row with ``key``, ``n_links`` (the number of other rows it matches
    directly), ``component_id`` (the smallest key in its component) and ``kept`` (whether that is
    the row's own key).

    A row has no matches and is kept if its key or ``within`` value is null, or its vector is null,
    empty, zero or has a null or non-finite element. Duplicate rows match each other and each
    appears in the output. Other columns are ignored, and empty input returns no rows.
    """
    hashed_df = _add_vector_digests(embeddings, key, vector_col, within)
    distinct_df = deduplicate_by_digest(hashed_df, ["scope", "vector"])
    quantizer = _fit_quantizer(distinct_df, settings, threshold)
    quantizer_bc = embeddings.sparkSession.sparkContext.broadcast(tuple(quantizer))
    index = _build_index(
        distinct_df, quantizer_bc, settings.probes, _cosine_to_distance(threshold)
    )
    probes_df = _build_list_probes(index, settings.tile_rows, threshold)

    def search_group(tile_key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _search_tile(
            tile, Quantizer(*quantizer_bc.value), tile_key[0].as_py(), threshold
        )

    matches_df = materialize(
        _tiles(probes_df)
        .groupBy("list", "scope", "width", "member_block", "query_block")
        .applyInArrow(search_group, "node BIGINT, links BIGINT, leader BIGINT")
        .union(
            probes_df.filter("in_core").selectExpr(
                "node", "core_copies - copies", "core_leader"
            )
        )
    )
    match_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    node_counts_df = join_on(
        distinct_df.drop("scope", "vector"), match_counts_df, ["node"]
    )
    components_df = materialize_components(
        matches_df.selectExpr("node AS a", "leader AS b")
    )
    return (
        assign_groups(hashed_df.select("id", "digest"), node_counts_df, components_df)
        .selectExpr("id", "nvl(links, 0) + nvl(copies - 1, 0)", "component_id", "kept")
        .toDF(key, "n_links", "component_id", "kept")
    )


def _cosine_to_distance(threshold: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * threshold)


def _add_vector_digests(
    embeddings: DataFrame, key: str, vector_col: str, within: str | None
) -> DataFrame:
    vectors_df = embeddings.select(
        named(key).alias("id"),
        (named(within) if within else F.lit(0)).alias("scope"),
        named(vector_col).alias("vector"),
    )
    is_valid = """
        id IS NOT NULL AND scope IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> abs(x) < double('inf'))"""
    digest = "concat_ws(':', xxhash64(1, scope, vector), xxhash64(2, scope, vector))"
    return materialize(
        vectors_df.withColumn("digest", F.expr(f"if({is_valid}, {digest}, NULL)"))
    )


def _fit_quantizer(
    distinct_df: DataFrame, settings: IndexSettings, threshold: float
) -> Quantizer:
    """Fit the quantizer on the sampled vectors with the most common dimension."""
    row_count = distinct_df.count()
    max_distance = _cosine_to_distance(threshold)
    if not row_count:
        return Quantizer.fit(np.ones((1, 1)), 1, max_distance)
    vectors_df = distinct_df.select("digest", "vector")
    sample_df = bounded_sample(vectors_df, "digest", settings.sample_rows, row_count)
    sample = max(_split_by_dimension(sample_df.toArrow().sort_by("digest")), key=len)
    list_count = min(settings.lists or math.isqrt(row_count), max(1, len(sample) // 8))
    return Quantizer.fit(
        _l2_normalize(_to_scaled_matrix(sample)), list_count, max_distance
    )


def _build_index(
    distinct_df: DataFrame, quantizer_bc: Broadcast, probes: int, max_distance: float
) -> DataFrame:
    """Materialize each node with its ``lists`` to probe, PQ ``codes`` and quantisation ``error``.

    ``radius`` is the node's distance from the centroid of its assigned list.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Quantizer(*quantizer_bc.value)
        for batch in batches:
            for rows in _split_by_dimension(batch):
                unit_vectors = _l2_normalize(_to_scaled_matrix(rows))
                list_ids, codes, errors = model.encode(unit_vectors)
                index_columns = {
                    "lists": list(
                        model.lists_to_search(
                            unit_vectors, list_ids, probes, max_distance
                        )
                    ),
                    "codes": list(map(bytes, codes)),
                    "error": errors,
                    "radius": model.radii(unit_vectors, list_ids),
                }
                yield pa.record_batch(
                    dict(zip(rows.column_names, rows.columns)) | index_columns
                )

    nodes_df = distinct_df.select("node", "copies", "scope", "vector")
    schema = f"{nodes_df.schema.toDDL()}, lists ARRAY<INT>, codes BINARY, error FLOAT, radius DOUBLE"
    return materialize(nodes_df.mapInArrow(encode_batches, schema))


def _build_list_probes(index: DataFrame, tile_rows: int, threshold: float) -> DataFrame:
    """Return one row per node and probed ``list``, with that list's block counts.

    A core gets separate blocks if it does not fit in one tile. On rows that probe another list,
    a node's ``lists`` is truncated to just its assigned list.
    """
    core_radius = _cosine_to_distance(threshold) / 2 - _ROUNDING_TOLERANCE
    probes_df = (
        index.selectExpr(
            "*", "size(vector) AS width", "posexplode(lists) AS (rank, list)"
        )
        .withColumn("lists", F.expr("if(rank = 0, lists, slice(lists, 1, 1))"))
        .withColumn("cell", F.xxhash64("list", "scope", "width"))
        .withColumn("in_core", (F.col("rank") == 0) & (F.col("radius") <= core_radius))
    )
    core_rows = f"if(count_if(in_core) > {tile_rows}, count_if(in_core), 0)"
    cell_stats_df = probes_df.groupBy("cell").agg(
        F.expr(
            f"ceil((count_if(rank = 0) - {core_rows}) / {tile_rows}) AS member_blocks"
        ),
        F.expr(f"ceil((count(*) - {core_rows}) / {tile_rows}) AS query_blocks"),
        F.expr(f"ceil({core_rows} / {tile_rows}) AS core_blocks"),
        F.expr("sum(copies) FILTER (WHERE in_core) AS core_copies"),
        F.expr("min(node) FILTER (WHERE in_core) AS core_leader"),
    )
    joined_df = join_lookup(
        probes_df, materialize(cell_stats_df), "cell", deal_by=["node"]
    )
    return joined_df.withColumn("in_core", F.expr("in_core AND core_blocks > 0"))


def _tiles(visits: DataFrame) -> DataFrame:
    """Hash each list's members and queries into blocks so each member-query pair shares one tile.

    A member also probes its own list, and is shuffled only once to a tile where it has both roles.
    Core blocks have negative IDs and are never paired with each other.
    """

    def hash_to_block(count_col: str, seed: int) -> str:
        return f"pmod(xxhash64({seed}, node), greatest({count_col}, 1))"

    def list_paired_blocks(count_col: str) -> str:
        return f"array_remove(sequence(if(in_core, 0, -core_blocks), {count_col}), {count_col})"

    core_block = f"-1 - {hash_to_block('core_blocks', 0)}"
    query_tiles = f"transform({list_paired_blocks('member_blocks')}, m -> struct(m, own_query AS q))"
    member_tiles = f"transform({list_paired_blocks('query_blocks')}, q -> struct(own_member AS m, q))"
    return (
        visits.selectExpr(
            "*",
            f"if(in_core, {core_block}, {hash_to_block('query_blocks', 1)}) AS own_query",
            f"if(in_core, {core_block}, {hash_to_block('member_blocks', 2)}) AS own_member",
        )
        .selectExpr(
            "*",
            f"inline(if(rank = 0, array_union({query_tiles}, {member_tiles}), {query_tiles}))"
            " AS (member_block, query_block)",
        )
        .selectExpr(
            *("node", "copies", "scope", "vector", "lists", "codes", "error"),
            *("list", "width", "member_block", "query_block"),
            "rank = 0 AND member_block = own_member AS is_member",
            "query_block = own_query AS is_query",
        )
    )


def _search_tile(
    tile: pa.Table, quantizer: Quantizer, list_id: int, threshold: float
) -> pa.Table:
    """Return a tile's matched vectors with their match counts and component representatives."""
    members = tile.filter(tile["is_member"])
    queries = tile.filter(tile["is_query"])
    if not len(members) or not len(queries):
        return pa.table(
            dict.fromkeys(["node", "links", "leader"], np.zeros(0, np.int64))
        )
    member_nodes = members["node"].to_numpy()
    query_nodes = queries["node"].to_numpy()
    member_vectors = _to_scaled_matrix(members)
    query_vectors = _to_scaled_matrix(queries)

    codes = np.frombuffer(b"".join(members["codes"].to_numpy()), np.uint8).reshape(
        len(members), -1
    )
    approx_sq_distances = quantizer.squared_distances(
        _l2_normalize(query_vectors), list_id, codes
    )
    distance_bounds = _cosine_to_distance(threshold) + members["error"].to_numpy()
    match_mask = (
        approx_sq_distances <= distance_bounds[:, None] ** 2 + _ROUNDING_TOLERANCE
    )

    # Pairs that probe each other's lists appear twice; keep the one whose query has the lower ID.
    query_list_ids = pc.list_element(queries["lists"], 0).to_numpy()
    is_mutual = _build_probe_mask(members, len(quantizer.centroids))[:, query_list_ids]
    match_mask &= ~is_mutual | (query_nodes < member_nodes[:, None])

    member_idx = np.flatnonzero(match_mask.any(axis=1))
    query_idx = np.flatnonzero(match_mask.any(axis=0))
    left = member_vectors[member_idx]
    right = query_vectors[query_idx]
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    match_mask = match_mask[np.ix_(member_idx, query_idx)] & (
        left @ right.T / norm_products >= threshold
    )

    member_match_counts = match_mask @ queries["copies"].to_numpy()[query_idx]
    query_match_counts = members["copies"].to_numpy()[member_idx] @ match_mask
    matches = {
        "node": np.concatenate([member_nodes[member_idx], query_nodes[query_idx]]),
        "links": np.concatenate([member_match_counts, query_match_counts]),
        "leader": member_nodes[member_idx][_label_components(match_mask)],
    }
    return pa.table(matches).filter(matches["links"] > 0)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row, then each column, with the lowest row index in its connected component."""
    row_labels = np.full(adjacency.shape[0], -1)
    column_labels = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_labels[root] < 0 else []
        while len(rows):
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_labels < 0))
            row_labels[rows] = column_labels[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_labels < 0))
    return np.concatenate([row_labels, column_labels])


def _split_by_dimension(rows: pa.Table | pa.RecordBatch) -> list:
    dimensions = pc.list_value_length(rows["vector"])
    return [
        rows.filter(pc.equal(dimensions, dimension))
        for dimension in pc.unique(dimensions)
    ]


def _build_probe_mask(rows: pa.Table, list_count: int) -> np.ndarray:
    """Return a boolean matrix indicating which inverted lists each row probes."""
    probed_lists = rows["lists"].combine_chunks()
    probe_mask = np.zeros((len(rows), list_count), bool)
    probe_mask[
        probed_lists.value_parent_indices().to_numpy(),
        probed_lists.flatten().to_numpy(),
    ] = True
    return probe_mask


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert vectors of the same dimension to a float64 matrix.

    Each vector is scaled by a power of two so its squared norm cannot overflow or underflow.
    """
    vectors = (
        pc.list_flatten(rows["vector"]).to_numpy().astype(float).reshape(len(rows), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
