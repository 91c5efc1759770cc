"""CLI tests for the corpus queries, using tables with nulls and duplicates."""

import pyarrow.parquet as pq

from tallyard.llm.__main__ import parse, run
from tallyard.llm.sql import TEXTS_WITHOUT_REPEATED_LINES
from tests.llm.corpus import create_corpus_database
from tests.support.tables import assert_same_rows, collect_tuples


def test_writes_report(spark, odd_dir, tmp_path):
    run(
        spark,
        parse(["line_dedup", f"--tables={odd_dir}", f"--output={tmp_path / 'report'}"]),
    )
    expected = (
        create_corpus_database(odd_dir).sql(TEXTS_WITHOUT_REPEATED_LINES).fetchall()
    )
    assert_same_rows(collect_tuples(pq.read_table(tmp_path / "report")), expected)
