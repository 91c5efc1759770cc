"""Queries that run the corpus operators with production settings on a directory of corpus tables.

Each returns a compact report on the whole table, with digests in place of large outputs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm import pii
from tallyard.llm.archive import ContentArchive
from tallyard.llm.decontamination import find_contamination
from tallyard.llm.embedding_dedup import find_similar_vectors
from tallyard.llm.licenses import scan_licenses
from tallyard.llm.line_dedup import drop_repeated_lines
from tallyard.llm.minhash_dedup import find_near_duplicates
from tallyard.llm.packing import explode_pieces, pack_documents
from tallyard.llm.quality import score_quality, train_quality_model
from tallyard.llm.tables import read_corpus_table
from tallyard.llm.token_counts import count_tokens, read_vocabulary
from tallyard.llm.warc import capture_pages, describe_records
from tallyard.workspace import new_output_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
COUNTING_VOCABULARY = "piece_bpe_32k.model"
# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3
# Placeholder, since the pages table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = "1970-01-01T00:00:00Z"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sequences = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)
    return explode_pieces(sequences).drop("token_ids")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have cosine similarity of at least 0.93."""
    return find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), within="label"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive one WARC record per page, then read the records back and summarise them."""
    archive = ContentArchive(spark, new_output_folder(spark, "archive"))
    archive.store(
        *capture_pages(
            read_corpus_table(spark, data_dir, "pages"), UNKNOWN_CAPTURE_TIME
        )
    )
    return describe_records(archive.records())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in the highest-scoring segmentation of each document."""
    vocabulary = read_vocabulary(tokenizer_path(COUNTING_VOCABULARY))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def pii_sanitization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: entity counts, a digest of the entity spans, and all spans."""

    def filter_spans_sql(kind: str) -> str:
        return f"filter(spans, s -> s.kind = '{kind}')"

    def format_spans_sql(kinds: tuple[str, ...]) -> str:
        ordered_spans_sql = f"concat({', '.join(map(filter_spans_sql, kinds))})"
        formatter_sql = "s -> concat_ws(':', s.kind, s.start, s.end)"
        return f"array_join(transform({ordered_spans_sql}, {formatter_sql}), ',')"

    return pii.sanitize(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size({filter_spans_sql(kind)})) AS n_{kind}"
            for kind in pii.DETECTORS
        ),
        f"sha2({format_spans_sql(tuple(pii.DETECTORS))}, 256) AS base_sha256",
        f"{format_spans_sql(pii.KINDS)} AS spans",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents and report line counts and a text digest."""
    return drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels and where it mentions the three best-known families.

    These *base* mentions are counted even when a more specific detection suppresses them.
    """

    def format_labels_sql(detections_col: str) -> str:
        return f"array_join(sort_array(array_distinct({detections_col}.label)), ',')"

    return (
        scan_licenses(read_corpus_table(spark, data_dir, "documents"))
        .selectExpr(
            "*",
            "filter(detections, d -> d.kind = 'family') AS base",
            "filter(detections, d -> d.kind = 'family' OR NOT d.suppressed) AS reported",
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            f"{format_labels_sql('base')} AS base_labels",
            f"{format_labels_sql('reported')} AS labels",
            "nvl(array_max(reported.confidence), 0) AS score",
        )
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark passages, with item counts and match positions."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    matches_sql = (
        "transform(matches, m -> concat_ws(':', m.item_id, m.start, m.end, m.edits))"
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(array_distinct(matches.item_id))) AS n_items",
        f"array_join({matches_sql}, ',') AS matches",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter(~is_held_out()))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
