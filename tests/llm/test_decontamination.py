"""Tests of the q-gram filter against a brute-force edit distance. Typos are intentional."""

import re
from functools import cache
from random import Random

import numpy as np
import pytest

from tallyard.llm import decontamination, queries
from tallyard.llm.decontamination import MatchRule, find_contamination
from tallyard.llm.tables import SCHEMAS
from tallyard.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_prose,
    sample_rows,
    words,
)
from tests.support.tables import assert_same_rows, create_dataframe, collect_tuples

# With this rule, an item under 200 characters matches at most once per document.
LONG_PASSAGE_RULE = MatchRule(passage_chars=100)


def search(spark, rows, items, **options):
    benchmark = create_dataframe(spark, items, SCHEMAS["benchmark"])
    results = collect_tuples(
        find_contamination(documents(spark, rows), benchmark, **options)
    )
    assert all(contaminated == bool(matches) for _, contaminated, matches in results)
    return [
        (doc_id, [tuple(match.values()) for match in matches])
        for doc_id, _, matches in results
    ]


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


@cache
def closest_edits(item, text, passage_chars):
    """Return the edit distance of the best match over all passages of ``item``, or None."""
    min_length = min(passage_chars, len(item))
    candidates = []
    pattern, chars = (np.array(list(map(ord, x))) for x in (item, text))
    offsets = np.arange(len(text) + 1, dtype=np.int16)
    distances = np.zeros((len(item) - min_length + 1, len(offsets)), np.int16)
    for length in range(1, len(item) + 1):
        previous = distances[: len(item) - length + 1]
        mismatches = chars != pattern[length - 1 :][: len(previous), None]
        distances = previous + 1
        distances[:, 1:] = np.minimum(previous[:, :-1] + mismatches, distances[:, 1:])
        distances = np.minimum.accumulate(distances - offsets, axis=1) + offsets
        if (edits := int(distances.min())) > len(item) // 10:
            break
        if length >= min_length and edits <= length // 10:
            candidates.append((10 * edits - length, edits))
    return min(candidates)[1] if candidates else None


def add_typos(text, num_edits, rng):
    """Apply evenly spaced edits to break the most q-grams, often of one type to maximize drift."""
    chars = list(text)
    edit_types = rng.sample([("", 0), ("q", 0), ("q", 1)], rng.randint(1, 2))
    for position in np.linspace(0, len(chars) - 1, num_edits + 2, dtype=int)[1:-1]:
        inserted, keep_original = rng.choice(edit_types)
        chars[position] = inserted + chars[position] * keep_original
    return "".join(chars)


def test_detects_sample_contamination_without_shuffle(spark, sample_dir):
    report = queries.decontamination(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(report)
    items = [
        normalize_text(text) for (text,) in sample_rows(sample_dir, "benchmark", "text")
    ]
    texts = dict(sample_rows(sample_dir, "documents", "doc_id", "text"))
    for doc_id, contaminated, n_items, _ in collect_tuples(report):
        text = normalize_text(texts.pop(doc_id))
        assert n_items >= sum(item in text for item in items)
        substrings = (item[n : n + 40] for item in items for n in range(len(item) - 40))
        assert not contaminated or any(substring in text for substring in substrings)
    assert not texts


@pytest.mark.parametrize("block_chars", [600, 10**6])
def test_matches_agree_with_reference_edit_distance(spark, block_chars):
    rng = Random(7)
    items = [(n, " ".join(words(n, 60))[: 33 + 23 * n].strip()) for n in range(8)]
    rows = []
    for doc_id in range(120):
        item = items[doc_id % 8][1]
        mutated = add_typos(item, len(item) // 10 + rng.choice([-2, 0, 0, 1]), rng)
        prefix = generate_prose(100 + doc_id, doc_id % 3 * 8)
        suffix = generate_prose(300 + doc_id, doc_id % 4 * 5)
        rows.append((doc_id, prefix + mutated.upper() + suffix))
    expected = []
    for doc_id, text in rows:
        distances = (
            (n, closest_edits(item, normalize_text(text), 100)) for n, item in items
        )
        expected_matches = [(n, edits) for n, edits in distances if edits is not None]
        expected.append((doc_id, expected_matches))
    assert 60 < sum(bool(matches) for _, matches in expected) < 120
    actual = search(spark, rows, items, rule=LONG_PASSAGE_RULE, block_chars=block_chars)
    assert_same_rows(
        [(doc_id, [(m[0], m[3]) for m in matches]) for doc_id, matches in actual],
        expected,
    )


def test_handles_edge_cases_partial_matches_and_repetitive_text(spark):
    short_item = " ".join(words(1, 12))
    long_item = " ".join(words(2, 300))
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, "One"),
        (None, "x" * 150),
    ]
    rows = [
        (1, f"😀 -- {short_item.replace(' ', ',  ')}!"),
        (2, long_item[500:800]),
        (3, long_item[500:560]),
    ]
    actual = search(spark, rows + EDGE_CASE_ROWS, items, rule=LONG_PASSAGE_RULE)
    assert len(actual) == len(rows + EDGE_CASE_ROWS)
    matches_by_doc = {doc_id: matches for doc_id, matches in actual if matches}
    assert matches_by_doc.keys() == {-5, 1, 2, 2**63 - 1}
    assert matches_by_doc[-5] == [(5, 2, 5, 0)]
    assert matches_by_doc[1] == [(1, 5, len(rows[0][1]) - 1, 0)]
    assert {match[0] for match in matches_by_doc[2]} == {2}
    assert matches_by_doc[2**63 - 1] == [(None, 0, 150, 0)]


def test_detects_any_110_char_excerpt_of_long_item(spark):
    item = " ".join(words(5, 200))
    rows = [
        (n, f"{generate_prose(50 + n, 9)} {item[n : n + 110]} {generate_prose(999, 9)}")
        for n in range(300)
    ]
    assert all(matches for _, matches in search(spark, rows, [(1, item)]))


def test_detects_excerpt_at_any_offset(spark):
    item = "".join(words(6, 60))[:145]
    spans = [
        (start, size) for size in (44, 50, 125) for start in range(len(item) - size + 1)
    ]
    rows = [
        (n, f"000 {item[start : start + size]} 000")
        for n, (start, size) in enumerate(spans)
    ]
    expected = [
        (n, [(1, 4, 4 + size, 0)] * (size >= 50)) for n, (_, size) in enumerate(spans)
    ]
    rows.append((-1, f"{item[85:]} {'0' * 18} {item[5:60]}"))
    expected.append((-1, [(1, 0, 60, 0), (1, 80, 135, 0)]))
    assert_same_rows(search(spark, rows, [(1, item)]), expected)


def test_excerpts_with_typos_match_iff_passage_is_within_edit_threshold(spark):
    rng = Random(9)
    item = " ".join(words(8, 30))
    rows = []
    for doc_id in range(400):
        size = rng.randint(45, 99)
        chars = list(item[rng.randint(0, len(item) - size) :][:size])
        for position in rng.sample(range(size), size // 10 + rng.randint(0, 4)):
            chars[position] = rng.choice(["", "q", "q" + chars[position]])
        rows.append(
            (
                doc_id,
                generate_prose(doc_id + 50, doc_id % 3)
                + "".join(chars)
                + generate_prose(doc_id + 500, doc_id % 2),
            )
        )
    expected = [
        (doc_id, closest_edits(item, normalize_text(text), 50) is not None)
        for doc_id, text in rows
    ]
    assert 100 < sum(contaminated for _, contaminated in expected) < 300
    actual = search(spark, rows, [(1, item)])
    assert_same_rows([(doc_id, bool(matches)) for doc_id, matches in actual], expected)


def test_short_items_match_only_standalone_occurrences(spark):
    question = "What is the capital of Peru?"
    longest_item = "a" * (MatchRule().min_chars - 1)
    items = [
        (1, question),
        (2, "Lima"),
        (3, "1.5 > 2. True?"),
        (4, "LIMA!"),
        (5, longest_item),
    ]
    cases = {
        f"A quiz. {question} Nobody knew. {question}": [(1, 8, 35, 0)],
        "... 😀 Answer: lima": [(2, 14, 18, 0), (4, 14, 18, 0)],
        "First\n  1.5 > 2. True?\n": [(3, 8, 21, 0)],
        longest_item: [(5, 0, len(longest_item), 0)],
        "We flew to Lima. Lima was grey. Limassol.": [],
        "What is the capital of Perm?": [],
        "?!": [],
    }
    actual = search(spark, list(enumerate(cases)), items)
    assert_same_rows(actual, list(enumerate(cases.values())))


def test_materializes_text_once_across_blocks(spark, as_if_huge, monkeypatch):
    items = [(n, " ".join(words(n, 12))) for n in range(4)] + [(4, "Too short")]
    rows = [(None, ". ".join(text for _, text in items))] * 2 + EDGE_CASE_ROWS
    expected = search(spark, rows, items)
    assert {match[0] for _, matches in expected for match in matches} == dict(
        items
    ).keys()
    saved_columns = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: saved_columns.extend(df.columns) or materialize(df),
    )
    assert_same_rows(search(spark, rows, items, block_chars=100), expected)
    assert saved_columns.count("text") == 1


def test_empty_tables(spark):
    assert search(spark, [], [(1, generate_prose(1))]) == []
    assert search(spark, [(1, generate_prose(1))], []) == [(1, [])]


def test_rejects_rule_that_allows_false_negatives():
    with pytest.raises(ValueError, match="share no q-gram"):
        MatchRule(edit_percent=20)
