"""Rule-based detection of license statements.

Each text is normalized and split into words, and a rule's regex runs only if the text contains all
of its required keywords. With this prefilter, hundreds of rules cost about as much as one.

Rules overlap by design: "GNU Lesser General Public License" also contains "General Public License".
Detections are prioritized by confidence, then by length, then by rule order. A detection that
overlaps a retained, higher-priority detection is marked as *suppressed*.
"""

import re
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyard.llm.batches import map_texts, to_utf8_bytes
from tallyard.llm.license_rules import RULES, Rule

_DETECTION_SCHEMA = (
    "label STRING, kind STRING, confidence DOUBLE, start BIGINT, end BIGINT, word BIGINT, "
    "suppressed BOOLEAN"
)
# Lowercases A-Z and replaces each non-alphanumeric ASCII character with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)
_GROUP_PATTERN = re.compile(r"\([^()]*\)")


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``n_words`` and license ``detections`` sorted by position.

    Each detection has its rule's ``label``, ``kind`` and ``confidence``, ``start`` and ``end``
    character offsets (zero-based, end exclusive), the index of its first ``word``, and a
    ``suppressed`` flag. Words are runs of ASCII letters, digits and non-ASCII characters.

    Null or empty texts have no words, and long texts are not truncated. Every row gets a result,
    including duplicates and rows with nulls; empty input returns no rows. Result columns replace
    ``keep`` columns of the same name.
    """
    result_schema = f"n_words BIGINT, detections ARRAY<STRUCT<{_DETECTION_SCHEMA}>>"
    return map_texts(docs, text, keep, lambda: _LicenseScanner(rules), result_schema)


def extract_required_keywords(pattern: str) -> frozenset[bytes]:
    """Return the literal words outside any group, which every match must contain."""
    masked = pattern
    while _GROUP_PATTERN.search(masked):
        # A group with a leading space keeps the word boundary; any other becomes part of a word.
        masked = _GROUP_PATTERN.sub(
            lambda group: " ~" if group[0].startswith("( ") else "~", masked
        )
    keywords = frozenset(word.encode() for word in masked.split() if word.isalnum())
    if "|" in masked or not keywords:
        raise ValueError(f"No word is certain to occur in a match of {pattern!r}")
    return keywords


def compile_pattern(pattern: str) -> re.Pattern[bytes]:
    """Compile a whole-word regex for normalized text, where each space matches a run of spaces."""
    expanded = pattern.replace(" ", " ++")
    return re.compile(rf"(?<![^ ])(?:{expanded})(?![^ ])".encode())


class _LicenseScanner:
    """Per-task kernel that matches license rules against batches of texts."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._needs = [extract_required_keywords(rule.pattern) for rule in rules]
        self._keywords = frozenset().union(*self._needs)
        self._gated = defaultdict(list)
        for rule_id, keywords in enumerate(self._needs):
            self._gated[max(sorted(keywords), key=len)].append(rule_id)
        self._compiled = {}

    def __call__(self, texts: pa.StringArray) -> list:
        word_counts, detections = [], []
        for body in to_utf8_bytes(texts):
            normalized = body.translate(_NORMALIZATION_TABLE)
            words = normalized.split()
            word_counts.append(len(words))
            hits = self._hits(normalized, self._keywords.intersection(words))
            detections.append(self._described(normalized, hits) if hits else [])
        return [word_counts, detections]

    def _hits(
        self, normalized: bytes, keywords: frozenset[bytes]
    ) -> list[tuple[int, int, int]]:
        """Return all matches as sorted (start byte, end byte, rule index) tuples."""
        hits = []
        for rule_id in (
            rule_id for word in keywords for rule_id in self._gated.get(word, ())
        ):
            if self._needs[rule_id] <= keywords:
                if rule_id not in self._compiled:
                    self._compiled[rule_id] = compile_pattern(
                        self._rules[rule_id].pattern
                    )
                matches = self._compiled[rule_id].finditer(normalized)
                hits += [(*match.span(), rule_id) for match in matches]
        return sorted(hits)

    def _survivors(self, hits: list[tuple[int, int, int]]) -> set[tuple[int, int, int]]:
        """Greedily select non-overlapping hits by confidence, then length, then rule order."""
        selected = []
        for hit in sorted(
            hits, key=lambda h: (-self._rules[h[2]].confidence, h[0] - h[1], h[2])
        ):
            position = bisect_left(selected, (hit[1],))
            if not position or selected[position - 1][1] <= hit[0]:
                insort(selected, hit)
        return set(selected)

    def _described(
        self, normalized: bytes, hits: list[tuple[int, int, int]]
    ) -> list[tuple]:
        text_bytes = np.frombuffer(normalized, np.uint8)
        in_word = text_bytes != ord(" ")
        word_starts = np.flatnonzero(in_word & ~np.append(False, in_word[:-1]))
        char_starts = np.flatnonzero(text_bytes & 0xC0 != 0x80)
        byte_spans = np.array(hits)[:, :2]
        char_spans = np.searchsorted(char_starts, byte_spans).tolist()
        word_indices = np.searchsorted(word_starts, byte_spans[:, 0]).tolist()
        selected = self._survivors(hits)
        rules = (self._rules[rule_id] for _, _, rule_id in hits)
        return [
            (
                rule.label,
                rule.kind,
                rule.confidence,
                *char_span,
                word_index,
                hit not in selected,
            )
            for rule, char_span, word_index, hit in zip(
                rules, char_spans, word_indices, hits
            )
        ]
