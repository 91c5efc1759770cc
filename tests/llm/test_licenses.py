"""Test license scanning against simple word matching, and the precedence of overlapping rules."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyard.llm import queries
from tallyard.llm.license_rules import RULES, Rule
from tallyard.llm.licenses import (
    compile_pattern,
    extract_required_keywords,
    scan_licenses,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sample_rows
from tests.support.tables import assert_same_rows, collect_tuples

LICENSE_PHRASES = {
    b"mit license": "mit",
    b"apache license": "apache",
    b"general public license": "gpl",
}
LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "the GNU Lesser\n * General  Public\n * License": ["lgpl"],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "cc-by-nc",
        "all-rights-reserved",
    ],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Creative Commons Attribution-ShareAlike 3.0 Unported": ["cc-by-sa"],
    "Tous droits réservés": ["all-rights-reserved"],
    "Submit license plates; mit Lizenzen; émit license; MIT licenses": [],
}


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def test_sample_matches_reference(spark, sample_dir):
    expected = []
    for key, text in sample_rows(sample_dir, "documents", "doc_id", "text"):
        tokens = tokenize_words(text)
        ngrams = (
            (n, b" ".join(tokens[n : n + k]))
            for k in (2, 3)
            for n in range(len(tokens) - k + 1)
        )
        matches = {
            n: LICENSE_PHRASES[ngram] for n, ngram in ngrams if ngram in LICENSE_PHRASES
        }
        bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                key,
                len(tokens),
                len(matches),
                *bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    report = collect_tuples(queries.license_scan(spark, sample_dir))
    assert_same_rows([row[:6] for row in report], expected)
    for *_, base_labels, labels, score in report:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 <= score <= 1 and (score > 0) == bool(labels)


def test_most_specific_rule_takes_precedence(spark):
    scanned_df = scan_licenses(
        documents(spark, enumerate(LICENSE_STATEMENTS)), keep=["text"]
    )
    labels_df = scanned_df.selectExpr(
        "text", "filter(detections, d -> NOT d.suppressed).label"
    )
    assert dict(collect_tuples(labels_df)) == LICENSE_STATEMENTS


def test_precedence_and_positions(spark):
    patterns = {
        "a b": 0.5,
        "a b c": 0.5,
        "c d": 0.4,
        "d e": 0.3,
        "d (e|f)": 0.3,
        "x": 1.0,
    }
    rules = [Rule(pattern, pattern, "name", rank) for pattern, rank in patterns.items()]
    (row,) = scan_licenses(documents(spark, [(1, "😀é, A--b c d e")]), rules).collect()
    assert [
        (d.label, d.start, d.end, d.word, d.suppressed) for d in row.detections
    ] == [
        ("a b", 4, 8, 1, True),
        ("a b c", 4, 10, 1, False),
        ("c d", 9, 12, 3, True),
        ("d e", 11, 14, 4, False),
        ("d (e|f)", 11, 14, 4, True),
    ]


def test_keyword_prefilter_has_no_false_negatives():
    alphabet = st.characters(categories=["L", "N"], include_characters=" ")
    fast_settings = settings(
        max_examples=4,
        deadline=None,
        derandomize=True,
        suppress_health_check=list(HealthCheck),
    )
    for rule in RULES:

        @fast_settings
        @given(
            st.from_regex(rule.pattern, fullmatch=True, alphabet=alphabet).map(
                str.encode
            )
        )
        def check_rule(text):
            assert compile_pattern(rule.pattern).search(text)
            assert extract_required_keywords(rule.pattern) <= set(text.split())

        check_rule()


def test_rejects_rule_without_required_keyword():
    with pytest.raises(ValueError, match="No word is certain"):
        extract_required_keywords("free use|open use")


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (1, "MIT license " * 5000)], []], ids=["odd", "none"]
)
def test_edge_cases_and_empty_input(spark, rows):
    scanned_df = scan_licenses(documents(spark, rows))
    counts_df = scanned_df.selectExpr("doc_id", "n_words", "size(detections)")
    assert_same_rows(
        counts_df, [(k, len(tokenize_words(text)), 5000 * (k == 1)) for k, text in rows]
    )
