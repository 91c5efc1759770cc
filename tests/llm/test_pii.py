"""Test PII sanitization against reference regular expressions. All personal data is synthetic."""

import math
import re
from collections import Counter
from hashlib import sha256
from itertools import product
from random import Random

import pytest

from tallyard.llm import pii, queries
from tallyard.llm.pii import DisclosurePolicy, sanitize
from tallyard.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_prose,
    sample_rows,
)
from tests.support.tables import assert_same_rows, collect_tuples


def digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits(match)))
    )
    return 13 <= len(digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(x) <= 255 for x in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def entities(text):
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_sensitive_terms(texts):
    entity_doc_freq = Counter()
    term_doc_freq = Counter()
    cooccurrences = Counter()
    max_scores = Counter()
    for text in texts:
        doc_entities = {
            (kind, text[start:end].lower()) for start, end, kind in entities(text)
        }
        terms = set(re.findall(r"[^\W_]+", text.lower()))
        entity_doc_freq.update(doc_entities)
        term_doc_freq.update(terms)
        cooccurrences.update(product(doc_entities, terms))
    for (entity, term), count in cooccurrences.items():
        if count >= 2:
            information = math.log(len(texts) / entity_doc_freq[entity])
            max_scores[term] = max(
                max_scores[term],
                1 - math.log(term_doc_freq[term] / count) / information,
            )
    return {
        t: "removed" if x >= 0.95 else "generalised"
        for t, x in max_scores.items()
        if x >= 0.8
    }


def find_term_spans(text, sensitive_terms):
    entity_spans = entities(text)
    term_spans = sorted(
        (sensitive_terms[word[0].lower()], *word.span())
        for word in re.finditer(r"[^\W_]+", text)
        if word[0].lower() in sensitive_terms
        and not any(
            start <= word.start() and word.end() <= end
            for start, end, _ in entity_spans
        )
    )
    return [f"{kind}:{start}:{end}" for kind, start, end in term_spans]


def test_sample_matches_reference(spark, sample_dir):
    expected = []
    texts = dict(sample_rows(sample_dir, "documents", "doc_id", "text"))
    for key, text in texts.items():
        spans = entities(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = (sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (
                key,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    report = sorted(collect_tuples(queries.pii_sanitization(spark, sample_dir)))
    sensitive_terms = find_sensitive_terms(texts.values())
    for row, expected_row in zip(report, sorted(expected), strict=True):
        assert row[:6] == expected_row[:6]
        term_spans = find_term_spans(texts[row[0]], sensitive_terms)
        assert row[6] == ",".join(filter(None, [expected_row[6], *term_spans]))


def test_detects_entities_in_edge_case_and_random_texts_without_python_udfs(
    spark, as_if_huge, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        pii,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    rng = Random(6)
    fragments = [
        *"..  -@+(_a😀\n",
        "1",
        "25",
        "007",
        "256",
        "1.2.3",
        "a@b.c",
        "4111 1111",
        "+49 301",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 25))) for n in range(2000)]
    rows += [(3000, "1 " * 30_000 + "a@b.c_d@e.f"), (3001, "x@y" + ".z" * 20_000)]
    rows += [
        (3002, "4111111111111111 and 9.9.9.9, " * 500),
        *[(None, "a@b.c")] * 2,
        *EDGE_CASE_ROWS,
    ]
    result_df = sanitize(documents(spark, rows))
    actual = [
        (
            key,
            [tuple(span.values()) for span in spans if span["kind"] in REFERENCE_RULES],
        )
        for key, spans, _ in collect_tuples(result_df)
    ]
    assert_same_rows(actual, [(key, sorted(entities(text))) for key, text in rows])
    assert not re.search(
        "Python|Pandas|Arrow", " ".join([*plans, get_executed_plan(result_df)])
    )


def test_masks_sensitive_terms_and_preserves_common_terms(spark):
    rows = [
        (n, f"Ask the {generate_prose(n, 20)} of them at once") for n in range(10, 400)
    ]
    rows += [
        (1, "Ask Zorblatt of Quenby at zq@example.org"),
        (2, "😀 zq@example.org: Quenby, ZORBLATT"),
        (3, "Quenby is a town."),
        (4, "Ask quenby at +1 10.20.30.4000 or 10.20.30.40"),
        (5, "Ask of Mumpfitis (acute) once, +4 111.111.111.111"),
    ]
    policy = DisclosurePolicy(protected_terms=["mumpfitis (ACUTE)"])
    result_df = sanitize(documents(spark, rows), policy)
    sanitized = {key: text for key, _, text in collect_tuples(result_df)}
    assert sanitized == dict(rows) | {
        1: "Ask [REDACTED] of [NAME] at [EMAIL]",
        2: "😀 [EMAIL]: [NAME], [REDACTED]",
        3: "[NAME] is a town.",
        4: "Ask [WORD] at [PHONE] or [IP]",
        5: "Ask of [PROTECTED] once, [PHONE]",
    }


@pytest.mark.parametrize("huge", [False, True])
def test_masks_sensitive_terms_in_documents_without_entities(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rows = [(n, "Nothing to see") for n in range(10, 200)]
    rows += [(n, "Zorblatt: zq@example.org") for n in range(3)]
    rows += [(3, "😀 𝒳İ,  Zorblatt met\nzorblatt")]
    actual = {
        key: rest for key, *rest in collect_tuples(sanitize(documents(spark, rows)))
    }
    assert [(span["start"], span["end"]) for span in actual[3][0]] == [
        (7, 15),
        (20, 28),
    ]
    assert actual[3][1] == "😀 𝒳İ,  [NAME] met\n[WORD]"
    assert actual[10] == [[], "Nothing to see"]


def test_cooccurrence_ignores_distance_between_term_and_entity(spark):
    body = generate_prose(1)
    rows = [(n, f"{body} exp 12/27 Jane") for n in range(10, 100)]
    rows += [(n, f"Quenby\n{body}\nzq@example.org") for n in (1, 2)]
    rows += [(n, "4111 1111 1111 1111 exp 12/27 Jane Zorblatt") for n in (3, 4)]
    sanitized = {
        key: text for key, _, text in collect_tuples(sanitize(documents(spark, rows)))
    }
    expected_email_docs = dict.fromkeys((1, 2), f"[REDACTED]\n{body}\n[EMAIL]")
    expected_card_docs = dict.fromkeys((3, 4), "[CARD] exp 12/27 Jane [REDACTED]")
    assert sanitized == dict(rows) | expected_email_docs | expected_card_docs


def test_long_texts_are_masked_exactly(spark):
    rng = Random(8)
    sizes = [*range(1010, 1030), 5000, *[3] * 20_000]
    gaps = [f" {''.join(rng.choices('😀—\r\n ', k=size))} " for size in sizes]
    rows = [(0, "a@b.c".join(gaps))] + [(n, gaps[n] + "a@b.c") for n in range(1, 21)]
    sanitized = {
        key: text for key, _, text in collect_tuples(sanitize(documents(spark, rows)))
    }
    assert sanitized == {key: text.replace("a@b.c", "[EMAIL]") for key, text in rows}


def test_empty_input(spark):
    result_df = sanitize(documents(spark, []), keep=["spans", "row"])
    assert (result_df.columns, result_df.collect()) == (
        ["row", "spans", "sanitized_text"],
        [],
    )


def test_sanitize_does_not_use_rdd_api(spark, monkeypatch):
    docs_df = documents(
        spark,
        [(n, "Write to Wyn at wyn@example.org") for n in range(2)] + EDGE_CASE_ROWS,
    )
    monkeypatch.setattr(
        type(docs_df), "rdd", property(lambda _: pytest.fail("An RDD was asked for"))
    )
    sanitized = dict(
        collect_tuples(sanitize(docs_df).select("doc_id", "sanitized_text"))
    )
    assert sanitized[0].endswith("[EMAIL]") and "Wyn" not in sanitized[0]
