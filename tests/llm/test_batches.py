"""Arrow batch memory tests. A slice retains its whole batch, so they measure buffer sizes."""

import pytest

from tallyard.llm import batches, line_dedup, packing, queries
from tests.support.tables import settings, collect_tuples

MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ROWS, WORDS = 1200, 2500


@pytest.fixture
def docs(spark):
    """Reset the Arrow batch size to Spark's default and return 12 MB of text in one partition."""
    spark.conf.unset(MAX_BATCH_BYTES_SETTING)
    ids = spark.range(ROWS, numPartitions=1)
    return ids.selectExpr("id AS doc_id", f"repeat(' the', {WORDS}) AS text")


def measure_batch_memory(docs):
    def measure(texts):
        return [
            list(map(len, texts.to_pylist())),
            [texts.get_total_buffer_size()] * len(texts),
        ]

    sizes = batches.map_texts(
        docs, "text", [], lambda: measure, "chars BIGINT, held BIGINT"
    )
    return sizes.selectExpr("sum(chars)", "max(held)").first()


def enforce_batch_size_limit(monkeypatch, module):
    def get_texts_checked(batch):
        if batch.get_total_buffer_size() > 4 << 20:
            raise MemoryError(f"A batch of {batch.get_total_buffer_size()} bytes")
        return batch["text"]

    monkeypatch.setattr(module, "texts_of", get_texts_checked)


def test_map_texts_memory_is_bounded(docs):
    total_chars, max_buffer_bytes = measure_batch_memory(docs)
    assert total_chars == 4 * WORDS * ROWS
    assert max_buffer_bytes <= 4 << 20


def test_packing_memory_is_bounded(docs, monkeypatch):
    enforce_batch_size_limit(monkeypatch, packing)
    sequences = packing.pack_documents(
        docs, queries.tokenizer_path(queries.PACKING_TOKENIZER), 1
    )
    token_counts = packing.explode_pieces(sequences).groupBy("doc_id").sum("length")
    assert dict(collect_tuples(token_counts)) == dict.fromkeys(range(ROWS), WORDS + 1)


def test_line_index_memory_is_bounded(docs, monkeypatch):
    enforce_batch_size_limit(monkeypatch, line_dedup)
    assert collect_tuples(line_dedup.build_line_index(docs).shards.select("hits")) == [
        (ROWS,)
    ]


def test_text_exceeding_batch_size_is_not_split(docs):
    long_texts = docs.filter("doc_id < 2").selectExpr("repeat(text, 500) AS text")
    total_chars, max_buffer_bytes = measure_batch_memory(long_texts)
    assert total_chars == 2 * 500 * 4 * WORDS
    assert max_buffer_bytes < total_chars


def test_respects_configured_batch_size(spark, docs):
    with settings(spark, {MAX_BATCH_BYTES_SETTING: "100000"}):
        assert measure_batch_memory(docs)[1] < 200_000
        assert spark.conf.get(MAX_BATCH_BYTES_SETTING) == "100000"
