"""Test the quality classifier's accuracy on held-out labels."""

import zlib

import numpy as np

from tallyard.llm import queries
from tallyard.llm.additive_model import AdditiveModel, BoostingParams
from tallyard.llm.quality import score_quality, train_quality_model
from tallyard.llm.sampling import bounded_sample
from tallyard.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_prose,
    sample_rows,
)
from tests.support.tables import create_dataframe, collect_tuples


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scored_df = queries.quality_classifier(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(scored_df)
    report = sorted(collect_tuples(scored_df))
    true_labels = dict(sample_rows(sample_dir, "labels", "doc_id", "quality"))
    for key, held_out, score, predicted in report:
        assert held_out == (zlib.crc32(str(key).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    test_preds = {
        key: predicted
        for key, held_out, _, predicted in report
        if held_out and key in true_labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    test_preds[key] == label
                    for key in test_preds
                    if true_labels[key] == label
                ]
            )
            >= 0.9
        )

    flipped_labels = [
        (key, label ^ (key in test_preds), 0) for key, label in true_labels.items()
    ]
    create_dataframe(spark, flipped_labels, SCHEMAS["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        sorted(collect_tuples(queries.quality_classifier(spark, str(tmp_path))))
        == report
    )


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(3).normal(size=(3000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def accuracy(model):
        return np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:])

    train_data = features[:2000], labels[:2000]
    main_effects_model, pairwise_model = (
        AdditiveModel.fit(*train_data, BoostingParams(pairs=n)) for n in (0, 1)
    )
    assert accuracy(main_effects_model) < 0.6 and accuracy(pairwise_model) > 0.95
    assert [term for term in pairwise_model.tables if len(term) == 2] == [(1, 3)]
    restored_model = AdditiveModel.from_json(pairwise_model.to_json())
    assert list(restored_model.probabilities(features)) == list(
        pairwise_model.probabilities(features)
    )


def test_edge_case_rows_and_labels(spark):
    # Deliberately corrupt every other text to create low-quality examples.
    rows = [
        (n, generate_prose(n) if n % 2 else generate_prose(n).replace(" ", "### "))
        for n in range(120)
    ]
    labels = [(n, n % 2, None) for n in range(100)] * 2
    labels += [(None, 1, 0), (101, None, 0), (999, 0, 0)]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    model = train_quality_model(
        docs_df,
        create_dataframe(spark, labels, SCHEMAS["labels"]),
        max_training_rows=60,
    )
    scores = collect_tuples(score_quality(docs_df, model, keep=["doc_id", "score"]))
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores_by_id = dict(scores)
    assert all(round(scores_by_id[n]) == n % 2 for n in range(120))
    assert scores_by_id[-(2**63)] == scores_by_id[-7]


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    model = train_quality_model(
        empty_df, create_dataframe(spark, [], SCHEMAS["labels"])
    )
    assert collect_tuples(score_quality(empty_df, model)) == []
    assert collect_tuples(score_quality(documents(spark, [(1, "text")]), model)) == [
        (1, 0.5)
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(0, 5000, 1, n), "id", 100, 5000) for n in (1, 7)
    )
    assert (
        collect_tuples(single_partition_df) == collect_tuples(multi_partition_df)
        and single_partition_df.count() == 100
    )
