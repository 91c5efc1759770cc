"""Test line deduplication against brute-force counting, and the perfect hash in isolation."""

import string
from collections import Counter

import numpy as np
import pytest

from tallyard.llm import perfect_hash, queries, sql
from tallyard.llm.line_dedup import build_line_index, drop_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_database,
    documents,
    get_executed_plan,
    generate_prose,
)
from tests.support.tables import assert_matches_sql, assert_same_rows, settings

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SHARED_LINES = [
    "Menu",
    " MENU\r",
    "é",
    "É",
    "ok",
    "",
    " menu",
    *(f"footer {n}" for n in range(23)),
]
ROWS = EDGE_CASE_ROWS + [
    (
        n,
        f"{SHARED_LINES[n % 30]}\n{generate_prose(n, 20)}\nmenu\nonly {n}\nonly {n}\nonly {n}",
    )
    for n in range(100)
]


def brute_force_dedup(rows, min_documents, min_chars):
    def normalize(line):
        return line.strip(" \t\n\r\x0b\x0c").translate(ASCII_LOWERCASE_TABLE)

    doc_freq = Counter(
        k for _, text in rows for k in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(normalize(x)) < min_chars or doc_freq[normalize(x)] < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("size", [1, 2, 3, 7, 20_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys, unknown_keys = np.random.default_rng(size).integers(
        0, 2**64, (2, size, 2), np.uint64
    )
    counts = np.arange(1, size + 1)
    shards = perfect_hash.get_shard_ids(keys, 3)
    rows = [
        {
            "shard": shard,
            **perfect_hash.build_shard(keys[shards == shard], counts[shards == shard]),
        }
        for shard in set(shards)
    ]
    table = perfect_hash.concat_shards(rows, 3)
    assert sorted(table["counts"]) == list(counts)
    assert list(perfect_hash.lookup_counts(table, keys)) == list(counts)
    assert not perfect_hash.lookup_counts(table, unknown_keys).any()


def test_sample_matches_sql_without_shuffle(spark, sample_dir):
    cleaned_df = queries.line_dedup(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(cleaned_df)
    assert_matches_sql(
        cleaned_df, create_corpus_database(sample_dir), sql.TEXTS_WITHOUT_REPEATED_LINES
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("max_broadcast_bytes", [-1, 1 << 20])
def test_index_lookup_with_and_without_broadcast(
    spark, as_if_huge, rows, max_broadcast_bytes
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        docs_df = documents(spark, rows)
        cleaned_df = drop_repeated_lines(
            docs_df, 2, 2, max_broadcast_bytes=max_broadcast_bytes
        )
        assert_same_rows(cleaned_df, brute_force_dedup(rows, 2, 2))


def test_index_is_reusable_with_new_documents_and_higher_thresholds(spark):
    index = build_line_index(documents(spark, ROWS))
    new_rows = [(1, "new\nfooter 1\nfooter 22\nMenu")]
    keep_cols = ["doc_id", "n_lines"]
    cleaned_df = drop_repeated_lines(
        documents(spark, new_rows), 4, keep=keep_cols, index=index
    )
    assert_same_rows(cleaned_df, [(1, "new\nfooter 22", 4, 2)])
