"""An interpretable quality classifier: an additive model over a few text statistics.

Features are computed from the full text only. The model is fitted on a bounded sample of labelled
documents, and scoring takes a few table lookups per document, without a shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.additive_model import AdditiveModel, BoostingParams
from tallyard.llm.batches import map_texts, to_utf8_bytes, select_text_input
from tallyard.llm.sampling import bounded_sample
from tallyard.operators.columns import named
from tallyard.workspace import materialize

_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [np.isin(range(256), list(chars)) for chars in _BYTE_CLASSES.values()], float
)

# Feature names, in the order used to index the model's lookup tables.
FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_pair_share",
    "log_line_words",
    "repeated_line_share",
    "sentence_line_share",
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    boosting_params: BoostingParams = BoostingParams(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> AdditiveModel:
    """Fit the model on at most ``max_training_rows`` labelled keys, sampled by hash.

    Labels other than 0 and 1, null keys and labels without a document are dropped. Duplicate keys
    count once, with their lowest label. Null text is treated as empty. If there are no labels,
    every score is 0.5. Other columns are ignored.
    """
    valid_labels = materialize(
        labels.select(named(key).alias("id"), named(label).cast("int").alias("label"))
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    sample = bounded_sample(valid_labels, "id", max_training_rows, valid_labels.count())
    texts = select_text_input(docs, text, {key: "id"}).join(F.broadcast(sample), "id")

    def featurize_batch(texts: pa.StringArray) -> list:
        return [list(extract_text_features(texts))]

    examples = (
        map_texts(
            texts,
            "text",
            ["id", "label"],
            lambda: featurize_batch,
            "features ARRAY<DOUBLE>",
        )
        .groupBy("id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(features, examples["label"].to_numpy(), boosting_params)


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and a ``score``, the predicted probability of label 1.

    Null text is treated as empty, and long text is not truncated. Every row is scored, including
    duplicates and rows with nulls; empty input produces no rows. A ``keep`` column named
    ``score`` is overwritten, and columns not in ``keep`` are dropped.
    """

    def score_batch(texts: pa.StringArray) -> list:
        return [model.probabilities(extract_text_features(texts))]

    return map_texts(docs, text, keep, lambda: score_batch, "score DOUBLE")


def extract_text_features(texts: pa.StringArray) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    encoded_texts = to_utf8_bytes(texts)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(x, np.uint8), minlength=256) for x in encoded_texts]
    )
    sizes = np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    # Sum the integer counts before dividing, so a text's features never depend on its batch.
    byte_freqs = byte_counts / sizes
    class_freqs = byte_counts @ _BYTE_CLASS_MATRIX.T / sizes
    entropy = -(byte_freqs * np.log2(np.where(byte_counts > 0, byte_freqs, 1))).sum(
        axis=1
    )
    return np.column_stack(
        [
            class_freqs,
            entropy,
            list(map(_extract_word_and_line_features, encoded_texts)),
        ]
    )


def _extract_word_and_line_features(body: bytes) -> tuple[float, ...]:
    words = body.lower().split()
    lines = list(filter(None, map(bytes.strip, body.splitlines())))
    word_freqs = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    return (
        math.log1p(len(words)),
        math.log1p(word_lengths.sum() / word_count),
        np.count_nonzero(word_lengths <= 3) / word_count,
        len(word_freqs) / word_count,
        (max(word_freqs.values(), default=1) - 1) / word_count,
        (word_count - 1 - len(set(pairwise(words)))) / word_count,
        math.log1p(len(words) / line_count),
        (len(lines) - len(set(lines))) / line_count,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / line_count,
    )
