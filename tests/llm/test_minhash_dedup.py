"""Test MinHash near-duplicate groups against brute-force pairwise Jaccard similarity."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa

from tallyard.llm import minhash_dedup, queries, sql
from tallyard.llm.minhash_dedup import find_near_duplicates, keep_one_per_group
from tallyard.llm.shingles import TensoredBanding
from tests.llm.corpus import EDGE_CASE_ROWS, create_corpus_database, documents, words
from tests.support.tables import assert_matches_sql, assert_same_rows, collect_tuples


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[n : n + 5]) for n in range(max(1, len(tokens) - 4))} - {()}


def brute_force_dedup(rows):
    shingle_sets = {key: shingles(text) for key, text in rows}
    groups = {key: {key} for key in shingle_sets}
    for a, b in combinations(shingle_sets.keys() - {None}, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 4 * overlap >= 3 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (key, len(shingle_sets[key]), min(groups[key]), key == min(groups[key]))
        for key, _ in rows
    ]


def generate_edge_cases():
    """Generate a transitive chain, pairs at the threshold, noisy variants and a common passage."""
    rng = Random(4)
    base = words(1, 150)
    passage = words(2, 70)
    stream = words(3, 400)
    texts = [stream[n : n + 100] for n in range(0, 200, 10)]
    for seed in range(10, 30):
        texts += [words(seed, 104), words(seed, 104)[: 79 - seed % 2]]
    for seed in range(120):
        texts.append([f"v{seed}" if rng.random() < 0.025 else word for word in base])
    texts += [passage + words(seed, seed % 50) for seed in range(105, 220)]
    texts += [
        ["Two", "Words"],
        ["two", "\t", "words"],
        ["words", "two"],
        ["É"],
        ["é"],
    ] * 2
    keys = rng.sample(range(10_000), len(texts))
    return list(zip(keys, map(" ".join, texts)))


def test_sample_matches_sql(spark, sample_dir):
    groups_df = queries.minhash_dedup(spark, sample_dir)
    assert_matches_sql(
        groups_df, create_corpus_database(sample_dir), sql.NEAR_DUPLICATE_GROUPS
    )


def test_groups_and_deduplicates_edge_cases(spark, as_if_huge):
    rows = EDGE_CASE_ROWS + generate_edge_cases()
    docs_df = documents(spark, rows)
    expected = brute_force_dedup(rows)
    groups_df = find_near_duplicates(docs_df)
    assert_same_rows(groups_df, expected)
    deduped_df = keep_one_per_group(docs_df, groups_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id"), {row[:1] for row in expected if row[3]}
    )


def test_finds_all_duplicates_in_single_skewed_bucket(spark):
    class SingleBucketBanding(TensoredBanding):
        def sign(self, texts):
            sizes, digests, _ = TensoredBanding.sign(self, texts)
            return [sizes, digests, [[0, 1]] * len(texts)]

    rows = generate_edge_cases()
    groups_df = find_near_duplicates(
        documents(spark, rows), banding=SingleBucketBanding(half_keys=1)
    )
    assert_same_rows(groups_df, brute_force_dedup(rows))


def test_shared_template_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    template = words(1, 164)
    texts = [template + [f"{page}-{n}" for n in range(36)] for page in range(300)]
    texts += [template + texts[0][-36:-28], template + ["and", "little", "else"]]
    rows = list(enumerate(map(" ".join, texts)))
    original_fn = minhash_dedup._meetings
    candidate_dfs = []
    monkeypatch.setattr(
        minhash_dedup,
        "_meetings",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[-1],
    )
    for subset in (rows[:300], rows):
        assert_same_rows(
            find_near_duplicates(documents(spark, subset)), brute_force_dedup(subset)
        )
        assert candidate_dfs[-1].count() < 10 * len(subset)


def test_empty_input(spark):
    assert collect_tuples(find_near_duplicates(documents(spark, []))) == []


def test_half_key_collision_rate_matches_theoretical_probability():
    pairs = [(words(seed, 104), words(seed, 104)[:79]) for seed in range(500)]
    texts = pa.array([" ".join(tokens) for pair in pairs for tokens in pair])
    half_keys = np.array(TensoredBanding().sign(texts)[2]).reshape(500, 2, 2, 24)
    collisions = half_keys[:, 0] == half_keys[:, 1]
    assert abs(collisions.mean() - 0.75**3) < 0.015
    assert collisions.any(axis=2).all()
