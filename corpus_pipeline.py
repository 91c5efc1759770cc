"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory of corpus tables, which provides
labels and benchmark items. Every stage but the last returns documents with the five standard
columns and drops any others. Nulls in any column, duplicate rows and texts of any length are
handled by each stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm import queries
from tallyard.llm.decontamination import find_contamination
from tallyard.llm.line_dedup import drop_repeated_lines
from tallyard.llm.minhash_dedup import find_near_duplicates, keep_one_per_group
from tallyard.llm.packing import explode_pieces, pack_documents
from tallyard.llm.quality import score_quality, train_quality_model
from tallyard.llm.tables import read_corpus_table
from tallyard.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Without labels, all are kept."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~queries.is_held_out())
    scored = score_quality(
        docs, train_quality_model(docs, labels), keep=DOCUMENT_COLUMNS
    )
    return scored.filter(F.col("score") >= queries.QUALITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents, and recompute ``n_chars``.

    Documents that become blank are dropped. Those that were already blank are kept, with null
    text converted to an empty string.
    """
    cleaned = drop_repeated_lines(docs, keep=("doc_id", "lang", "source"))
    updated_cols = {
        "text": F.col("kept_text"),
        "n_chars": F.length("kept_text").cast("bigint"),
    }
    became_blank = (F.col("n_dropped") > 0) & ~F.col("kept_text").rlike(r"\S")
    return (
        cleaned.filter(~became_blank)
        .withColumns(updated_cols)
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate group, and all documents without words."""
    return keep_one_per_group(
        docs.select(*DOCUMENT_COLUMNS), find_near_duplicates(docs)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    flagged = find_contamination(docs, benchmark, keep=DOCUMENT_COLUMNS)
    return flagged.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack into 2,048-token sequences, returning one row per piece with positions and token ids."""
    tokenizer = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    return explode_pieces(pack_documents(docs, tokenizer, queries.END_OF_DOCUMENT))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
