"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tallyard.llm import embedding_dedup, queries
from tallyard.llm.embedding_dedup import IndexSettings, find_similar_vectors
from tallyard.llm.tables import SCHEMAS
from tests.llm.corpus import sample_rows, with_conflicting_columns
from tests.support.tables import assert_same_rows, create_dataframe, collect_tuples


def search(spark, rows, settings=IndexSettings()):
    df = with_conflicting_columns(create_dataframe(spark, rows, SCHEMAS["embeddings"]))
    return collect_tuples(find_similar_vectors(df, settings=settings, within="label"))


def brute_force_dedup(rows):
    """Compute the expected groups by comparing all pairs of valid, equal-dimension vectors."""
    keys, vectors, labels = map(np.array, zip(*rows))
    vectors = normalize_vectors(vectors.astype(np.float32).astype(float))
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    groups, (left, right) = keys.copy(), np.nonzero(adjacency)
    while (groups[left] != groups[right]).any():
        np.minimum.at(groups, left, groups[right])
    return list(
        zip(
            *(
                x.tolist()
                for x in (keys, adjacency.sum(axis=1) - 1, groups, groups == keys)
            )
        )
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    direction = rng.normal(size=vectors.shape)
    direction = normalize_vectors(
        direction - (direction * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * direction


def test_sample_matches_brute_force(spark, sample_dir):
    rows = sample_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    assert_same_rows(
        queries.embedding_dedup(spark, sample_dir), brute_force_dedup(rows)
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(1500, 64)))
    vectors = np.concatenate(
        [base, rotate_vectors(base, 0.9301, rng), rotate_vectors(base, 0.9299, rng)]
    )
    rows = [(key, vector.tolist(), 0) for key, vector in enumerate(vectors)]
    actual, expected = (
        np.array(sorted(x))[:, 1]
        for x in (search(spark, rows), brute_force_dedup(rows))
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum()


def test_clusters_duplicates_and_chains_are_exact_across_tiles(spark, as_if_huge):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(60, 10)))
    chain = [[math.cos(step / 4), math.sin(step / 4), *[0] * 8] for step in range(12)]
    cluster = rotate_vectors(np.tile(base[0], (120, 1)), 0.96, rng)
    vectors = np.concatenate(
        [base, chain, cluster, np.tile(cluster[0], (30, 1)), 1e30 * base[:5]]
    )
    rows = [
        (key, vector.tolist(), int(key % 9 == 0)) for key, vector in enumerate(vectors)
    ]
    rows.append(rows[3])
    invalid_vectors = [
        None,
        [],
        [0.0] * 10,
        *([value] + [1.0] * 9 for value in (None, math.nan, math.inf)),
    ]
    singletons = [(-1 - n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (None, rows[1][1], 0),
        (-20, rows[1][1], None),
        (-21, rows[1][1], None),
    ]
    low_dim_rows = [(-30, [1.0, 0.0], 0), (-31, [1.0, 0.1], 0)]
    high_dim_rows = [(-40, [0.0] * 20 + [1.0], 0), (-41, [0.01] * 20 + [1.0], 0)]
    expected = [
        row
        for subset in (rows, low_dim_rows, high_dim_rows)
        for row in brute_force_dedup(subset)
    ]
    expected += [(key, 0, key, True) for key, _, _ in singletons]
    settings = IndexSettings(sample_rows=64, lists=5, probes=4, tile_rows=32)
    assert_same_rows(
        search(spark, rows + singletons + low_dim_rows + high_dim_rows, settings),
        expected,
    )


@pytest.mark.parametrize("cosine", [0.999, 0.966])
def test_finds_all_pairs_in_large_cluster(spark, cosine):
    rng = np.random.default_rng(3)
    vectors = normalize_vectors(rng.normal(size=(2400, 64)))
    vectors[:800] = rotate_vectors(np.tile(vectors[0], (800, 1)), cosine, rng)
    rows = [(key, vector.tolist(), 0) for key, vector in enumerate(vectors)]
    assert_same_rows(
        search(spark, rows, IndexSettings(lists=120)), brute_force_dedup(rows)
    )


def test_finds_all_pairs_in_sparse_cluster_spanning_many_inverted_lists(spark):
    rng = np.random.default_rng(5)
    vectors = normalize_vectors(rng.normal(size=(6000, 64)))
    vectors[:2000] = [
        rotate_vectors(vectors[0], x, rng) for x in np.linspace(0.88, 0.95, 2000)
    ]
    vectors[2000:3000] = rotate_vectors(vectors[:1000], 0.9301, rng)
    rows = [(key, vector.tolist(), 0) for key, vector in enumerate(vectors)]
    assert_same_rows(
        search(spark, rows, IndexSettings(lists=200)), brute_force_dedup(rows)
    )


def test_core_vectors_are_compared_with_border_vectors_but_not_each_other(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    base = normalize_vectors(rng.normal(size=(20, 16)))
    core = rotate_vectors(np.tile(base[0], (1000, 1)), 0.995, rng)
    border = rotate_vectors(np.tile(base[0], (10, 1)), 0.935, rng)
    vectors = np.concatenate([base, core, core[:5], border])
    rows = [(key, vector.tolist(), 0) for key, vector in enumerate(vectors)]
    original_fn, tile_dfs = embedding_dedup._tiles, []
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda x: tile_dfs.append(original_fn(x)) or tile_dfs[0],
    )
    actual = search(spark, rows, IndexSettings(probes=3, tile_rows=32))
    assert_same_rows(actual, brute_force_dedup(rows))
    # Comparing core vectors pairwise would replicate each one to more than 60 tiles.
    assert tile_dfs[0].count() < 6 * len(rows)


def test_empty_input(spark):
    assert search(spark, []) == []
