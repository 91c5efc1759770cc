"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding needs separate minhashes for every hash table. Here each document has two small
collections of *half keys*, and each (left, right) pair forms a table key. So 24 + 24 half keys of
three minhashes give 576 tables of six, using 144 minhashes instead of 3,456. Two documents with a
similarity of 0.75 have a four in a million chance of not colliding in any table.

Buckets are never expanded into all pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each bucket member is compared with the bucket's *hub*, the member with the most frequent half
   keys. This alone connects a group of near duplicates of any size.
3. If a bucket still spans several components, most members are pruned by counting the shingles
   they share with other components. This filters out documents that only share a passage or a
   template. Loosely similar variants of one text are pruned using a parity bitmap of their
   shingles. Neither bound produces false negatives, and the few pairs that pass both are
   compared too.

Every edge is verified against the two full sets of 64-bit shingle hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.batches import map_texts, to_utf8_bytes, select_text_input
from tallyard.llm.groups import (
    assign_groups,
    deduplicate_by_digest,
    materialize_components,
)
from tallyard.llm.shingles import (
    PARITY_WORDS,
    TensoredBanding,
    parity_bitmap,
    set_digest,
)
from tallyard.operators.columns import named
from tallyard.operators.joins import broadcast_if_small, join_on
from tallyard.operators.salting import salted_join_for
from tallyard.workspace import materialize


@dataclass(frozen=True)
class _JaccardThreshold:
    """A Jaccard threshold, evaluated in exact integer arithmetic."""

    threshold: Fraction

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes sharing ``overlap`` elements meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (numerator + denominator) * overlap.cast("bigint") >= numerator * (
            size + other_size
        )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    banding: TensoredBanding = TensoredBanding(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    An edge joins documents whose word shingles have a Jaccard similarity of at least ``threshold``.
    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a
    single shingle, and long texts are not truncated. Returns each row's ``key``, ``n_shingles``,
    ``component_id`` (the group's smallest key) and ``kept`` (whether the row has that key).

    Rows with a null key, null text or no words match nothing and are kept. Duplicate rows each get
    a result. Other columns are ignored, and empty input returns no rows.
    """
    jaccard = _JaccardThreshold(Fraction(threshold).limit_denominator(10_000))
    source = select_text_input(docs, text, {key: "id"})
    signature_schema = "size BIGINT, digest STRING, halves ARRAY<BIGINT>"
    signatures = materialize(
        map_texts(
            source, "text", ["id"], lambda: banding.sign, signature_schema
        ).withColumn("digest", F.expr("nvl2(id, digest, NULL)"))
    )
    nodes = deduplicate_by_digest(signatures, ["size", "halves"])
    members = _find_bucket_members(_find_shared_half_keys(nodes), banding)
    shingle_sets = _build_shingle_sets(source, nodes, members, banding)

    hub_pairs = members.filter("node != hub").selectExpr("node AS a", "hub AS b")
    components = materialize_components(_verify_pairs(hub_pairs, shingle_sets, jaccard))
    candidate_pairs = _build_candidate_pairs(
        _find_candidate_members(members, components, shingle_sets, jaccard), jaccard
    )
    if not candidate_pairs.isEmpty():
        edges = _verify_pairs(candidate_pairs, shingle_sets, jaccard)
        components = materialize_components(edges.union(components.toDF("a", "b")))

    grouped = assign_groups(
        signatures.drop("halves"), nodes.drop("size", "halves"), components
    )
    return grouped.select("id", "size", "component_id", "kept").toDF(
        key, "n_shingles", "component_id", "kept"
    )


def keep_one_per_group(
    docs: DataFrame, groups: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the documents that ``groups`` marks as kept, with all their columns.

    Rows with the same key and text are deduplicated. All rows with a null key are retained, as are
    distinct texts that share a kept key.
    """
    key_stats = groups.groupBy(named(key).alias("id")).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected = materialize(
        key_stats.filter("id IS NOT NULL AND (rows > 1 OR NOT kept)")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("id"))
        return docs.join(ids, docs[key] == ids["id"], how)

    unaffected = filter_by_ids(affected, "left_anti")
    duplicate_ids = affected.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected
    return unaffected.union(
        filter_by_ids(duplicate_ids, "left_semi").dropDuplicates([key, text])
    )


def _find_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Return the half keys each node shares with another node, since only those can collide."""
    half_keys = nodes.selectExpr("node", "posexplode(halves) AS (place, half)")
    shared_keys = half_keys.groupBy("half").count().filter("count > 1")
    salted_join = salted_join_for(half_keys, ["half"], deal_by=["node"])
    return salted_join(half_keys, shared_keys, ["half"], "inner")


def _find_bucket_members(half_keys: DataFrame, banding: TensoredBanding) -> DataFrame:
    """Return the distinct (node, hub) pairs of all multi-node buckets, including (hub, hub)."""
    node_keys = materialize(
        half_keys.groupBy("node")
        .agg(
            F.expr(
                f"collect_list(if(place < {banding.half_keys}, half, NULL)) AS lefts"
            ),
            F.expr(
                f"collect_list(if(place < {banding.half_keys}, NULL, half)) AS rights"
            ),
            # The fractional hash term breaks ties consistently across buckets.
            F.expr("sum(count) + xxhash64(node) / 2e19 AS popularity"),
        )
        .filter("size(lefts) > 0 AND size(rights) > 0")
    )
    entries = (
        node_keys.selectExpr(
            "node", "popularity", "rights", "explode(lefts) AS left_half"
        )
        .selectExpr("node", "popularity", "left_half", "explode(rights) AS right_half")
        .selectExpr("node", "popularity", "xxhash64(left_half, right_half) AS bucket")
    )
    hubs = (
        entries.groupBy("bucket")
        .agg(F.expr("max_by(node, popularity) AS hub"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
        .drop("nodes")
    )
    salted_join = salted_join_for(entries, ["bucket"], deal_by=["node"])
    return materialize(
        salted_join(entries, hubs, ["bucket"], "inner").select("node", "hub").distinct()
    )


def _build_shingle_sets(
    source: DataFrame, nodes: DataFrame, members: DataFrame, banding: TensoredBanding
) -> DataFrame:
    """Return each bucket member's ``size``, with ``shingles`` and ``parity`` from its text."""

    def shingle_texts(texts: pa.StringArray) -> list:
        shingle_sets = list(map(banding.shingles, to_utf8_bytes(texts)))
        int64_sets = [shingles.astype(np.int64) for shingles in shingle_sets]
        return [
            list(map(set_digest, shingle_sets)),
            int64_sets,
            list(map(parity_bitmap, shingle_sets)),
        ]

    member_nodes = materialize(
        nodes.join(members, "node", "left_semi").selectExpr(
            "first_id AS id", "node", "size", "xxhash64(digest) AS expected"
        )
    )
    texts = source.join(broadcast_if_small(member_nodes), "id")
    result_schema = "digest STRING, shingles ARRAY<BIGINT>, parity ARRAY<BIGINT>"
    shingle_sets = map_texts(
        texts,
        "text",
        ["node", "size", "expected"],
        lambda: shingle_texts,
        result_schema,
    )
    # Keys may not be unique: select the right text by digest, then drop any duplicate rows.
    matched = materialize(
        shingle_sets.filter("xxhash64(digest) = expected").drop("digest", "expected")
    )
    return (
        materialize(matched.dropDuplicates(["node"]))
        if matched.count() > member_nodes.count()
        else matched
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Filter materialized (a, b) pairs to those whose full shingle sets meet the threshold."""
    salted_join = salted_join_for(pairs, ["a", "b"], deal_by=["a", "b"])
    shingle_sets = shingle_sets.select("node", "size", "shingles")
    for side in ("b", "a"):
        pairs = salted_join(
            pairs,
            shingle_sets.toDF(side, f"{side}_size", f"{side}_set"),
            [side],
            "inner",
        )
    sizes = F.col("a_size"), F.col("b_size")
    passes_size_filter = jaccard.reached(F.least(*sizes), *sizes)
    is_similar = jaccard.reached(F.size(F.array_intersect("a_set", "b_set")), *sizes)
    return pairs.filter(passes_size_filter & is_similar).select("a", "b")


def _find_candidate_members(
    members: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    jaccard: _JaccardThreshold,
) -> DataFrame:
    """Materialize the bucket members with enough shared shingles to match another component."""
    labeled = materialize(
        join_on(members.filter("node != hub"), components, ["node"]).withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    salted_join = salted_join_for(labeled, ["hub"], deal_by=["node"])
    hub_flags = labeled.groupBy("hub").agg(
        F.expr("min(component) < max(component) AS mixed")
    )
    unresolved = salted_join(labeled, hub_flags.filter("mixed"), ["hub"], "left_semi")
    overlaps = _count_cross_component_shingles(
        unresolved.select("node", "component").distinct(), shingle_sets
    )
    # Upper bound: the best possible match consists of exactly the node's cross-component shingles.
    candidates = overlaps.filter(
        jaccard.reached(F.col("foreign"), F.col("size"), F.col("foreign"))
    )
    with_parity = candidates.join(shingle_sets.select("node", "parity"), "node")
    return materialize(labeled.join(with_parity, "node"))


def _build_candidate_pairs(
    candidates: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Materialize the (a, b) pairs that share a hub and could still connect two components."""
    bit_diffs = (
        f"bit_count(get(parity, {n}) ^ get(other.parity, {n}))"
        for n in range(PARITY_WORDS)
    )
    parity_bound = f"(size + other.size - {' - '.join(bit_diffs)}) DIV 2"
    max_overlap = F.least("foreign", "other.foreign", F.expr(parity_bound))
    return materialize(
        _meetings(candidates, jaccard)
        .filter("component != other.component")
        .filter(jaccard.reached(max_overlap, F.col("size"), F.col("other.size")))
        .selectExpr("least(node, other.node) AS a", "greatest(node, other.node) AS b")
        .distinct()
    )


def _meetings(candidates: DataFrame, jaccard: _JaccardThreshold) -> DataFrame:
    """Self-join candidates on hub, pairing each with every ``other`` it must be compared with.

    ``other`` is outside the hub's largest component, whose nodes are already connected, and has
    enough cross-component shingles to match the hub's smallest set. At least one of the two must
    have enough to match a set of its own size, so pages that each add unique text to a shared
    template are never paired.
    """
    salted_join = salted_join_for(candidates, ["hub"], deal_by=["node"])
    overlap, size = F.col("foreign"), F.col("size")
    can_match_same_size = jaccard.reached(overlap, size, size)
    hub_stats = (
        candidates.groupBy("hub", "component")
        .agg(F.count("*").alias("nodes"), F.min(size).alias("smallest"))
        .groupBy("hub")
        .agg(
            F.expr("max_by(component, struct(nodes, component)) AS largest"),
            F.min("smallest").alias("smallest"),
        )
    )
    right = materialize(
        salted_join(candidates, hub_stats, ["hub"], "inner")
        .filter("component != largest")
        .filter(jaccard.reached(overlap, size, F.col("smallest")))
        .select(
            "hub", can_match_same_size.alias("meets_all"), F.struct("*").alias("other")
        )
    )
    join_flags = F.when(can_match_same_size, F.lit([True, False])).otherwise(
        F.lit([True])
    )
    left = candidates.withColumn("meets_all", F.explode(join_flags))
    return salted_join(left, right, ["hub", "meets_all"], "inner")


def _count_cross_component_shingles(
    nodes: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Count each node's shingles that also occur in another component, as ``foreign``."""
    shingles = materialize(shingle_sets.join(nodes, "node")).selectExpr(
        "node", "component", "size", "explode(shingles) AS shingle"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS spread")
    )
    salted_join = salted_join_for(shingles, ["shingle"], deal_by=["node"])
    shared_shingles = salted_join(
        shingles, shingle_flags.filter("spread"), ["shingle"], "left_semi"
    )
    return shared_shingles.groupBy("node", "size").agg(
        F.expr("least(count(*), size) AS foreign")
    )
