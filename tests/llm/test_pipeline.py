"""Test the corpus pipeline with documents targeting each stage. Low-quality text is synthetic."""

import pyarrow.parquet as pq

import corpus_pipeline
from tallyard.llm.tables import SCHEMAS, read_corpus_table
from tallyard.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support.tables import create_arrow_table, assert_same_rows, collect_tuples

BENCHMARK_ITEM = " ".join(words(77, 30))


def write_corpus(output_dir, texts=(), **tables):
    tables["documents"] = [(key, text, None, "web", None) for key, text in texts]
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), ddl),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_stages(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir, "documents")
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, with_conflicting_columns(docs_df), data_dir))
        yield collect_tuples(docs_df)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    clean_texts = {n: generate_prose(n) for n in range(60)}
    texts = {n: f"{text}\nShare this page." for n, text in clean_texts.items()}
    texts |= {n: generate_prose(n).upper().replace(" ", "!! ") for n in range(100, 130)}
    texts |= {
        200: clean_texts[1],
        201: clean_texts[2] + " Also.",
        300: f"{generate_prose(300)} {BENCHMARK_ITEM}.",
    }
    texts |= dict.fromkeys(range(400, 410), generate_prose(400))
    labels = [(n, int(n < 100), 0) for n in texts if n < 200]
    data_dir = write_corpus(
        tmp_path, texts.items(), labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )
    quality_filtered, line_deduped, doc_deduped, decontaminated, packed = run_stages(
        spark, data_dir
    )
    assert {row[0] for row in quality_filtered} == {
        *clean_texts,
        200,
        201,
        300,
        *range(400, 410),
    }
    assert {row[0] for row in line_deduped} == {*clean_texts, 200, 201, 300}
    assert {row[0] for row in doc_deduped} == {*clean_texts, 300}
    assert_same_rows(
        decontaminated,
        [(key, text, None, "web", len(text)) for key, text in clean_texts.items()],
    )
    assert {row[0] for row in packed} == clean_texts.keys()


def test_edge_case_rows_pass_through(spark, tmp_path):
    results = list(run_stages(spark, write_corpus(tmp_path, EDGE_CASE_ROWS)))
    row_count = len(EDGE_CASE_ROWS)
    distinct_count = len(set(EDGE_CASE_ROWS))
    assert list(map(len, results[:4])) == [
        row_count,
        row_count,
        distinct_count,
        distinct_count,
    ]
    assert {row[0] for row in results[4]} == dict(EDGE_CASE_ROWS).keys()


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
