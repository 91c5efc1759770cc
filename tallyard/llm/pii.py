"""Information-theoretic PII sanitisation using only Spark SQL functions.

Regexes detect the *entities* to protect: e-mail addresses, IP addresses, card and phone numbers.
Masking those is not enough when another word, such as the owner's name, can re-identify them.
Corpus-wide co-occurrence counts measure how much each term ``t`` discloses about each entity ``c``:

    disclosure = PMI(c; t) / IC(c) = log(P(c | t) / P(c)) / -log P(c)

with probabilities over documents. The score is 0 for a term independent of the entity, and 1 for
a term that fully determines it. This is the criterion of Sánchez and Batet, "C-sanitized" (2016).
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.batches import alias_passthrough_columns, select_text_input
from tallyard.operators.joins import can_broadcast
from tallyard.operators.salting import hot_key_join
from tallyard.workspace import materialize

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_SPANS_TYPE = "ARRAY<STRUCT<start BIGINT, end BIGINT, kind STRING>>"
_RESULTS = ("spans", "sanitized_text")
# Spark scans a string from the start to reach a character offset, so texts are chunked for masking.
_CHUNK_CHARS = 1024


class Detector(NamedTuple):
    """Detects leftmost ``pattern`` matches that pass ``valid``, in texts containing ``hint``."""

    pattern: str
    hint: str = ""
    valid: Callable[[Column], Column] = lambda match: F.lit(True)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    octets_in_range = F.forall(
        F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return F.coalesce(octets_in_range, F.lit(False))


def _is_card(match: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, digit).otherwise(doubled).cast("int")

    reversed_digits = F.split(F.reverse(_extract_digits(match)), "")
    luhn_sum = F.aggregate(
        F.transform(reversed_digits, apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(match)).between(13, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and prevent stack overflows on long runs of letters or digits.
DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": Detector(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", ".", _is_ip_address
    ),
    "card": Detector(r"[0-9](?:[ -]?[0-9])++", "", _is_card),
    "phone": Detector(r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone),
}
# All span kinds, in report order.
KINDS = (*DETECTORS, "protected", "generalised", "removed")


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds that determine which terms are revealing and how they are masked.

    To exclude chance matches, a term must co-occur with an entity in at least ``min_documents``
    documents, at any distance. It is replaced by its class when its disclosure reaches
    ``generalise_at``, and redacted when it reaches ``remove_at``. ``protected_terms`` are
    additional entities, such as names or diagnoses, matched case-insensitively.
    """

    min_documents: int = 2
    generalise_at: float = 0.8
    remove_at: float = 0.95
    protected_terms: Sequence[str] = ()

    def detectors(self) -> dict[str, Detector]:
        terms = sorted(filter(None, self.protected_terms), key=len, reverse=True)
        if not terms:
            return DETECTORS
        alternation = "|".join(
            "".join(rf"\x{{{ord(char):X}}}" for char in term) for term in terms
        )
        pattern = f"(?iu)(?<![{_WORD_CHARS}])(?:{alternation})(?![{_WORD_CHARS}])"
        return DETECTORS | {"protected": Detector(pattern)}


def sanitize(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Mask the entities and all occurrences of revealing terms in each document.

    Returns the ``keep`` columns, the ``spans`` (start, end, kind; zero-based character offsets,
    end exclusive, sorted by start) and the ``sanitized_text``. Entities of different kinds may
    overlap, and all are listed. Revealing terms are masked even in documents without entities.

    Null text is treated as empty, and long text is not truncated. Every row counts as a document
    and produces a result, including duplicates and rows with nulls; empty input produces no rows.
    A ``keep`` column with the same name as an output column is overwritten.
    """
    passthrough = alias_passthrough_columns(keep, _RESULTS)
    source = select_text_input(docs, text, passthrough)
    detectors = policy.detectors()
    has_entity = reduce(operator.or_, map(_has_valid_match, detectors.values()))
    row_id = F.monotonically_increasing_id()
    texts = materialize(source.withColumns({"row": row_id, "has_entity": has_entity}))
    entities = materialize(_detect_entities(texts.filter("has_entity"), detectors))
    revealing_terms = materialize(_find_revealing_terms(texts, entities, policy))

    masks = entities.selectExpr("row", "start", "end", "kind", "upper(kind) AS mask")
    masks = masks.unionByName(_build_term_masks(texts, revealing_terms, policy))
    return (
        _apply_masks(texts, masks)
        .select(*passthrough.values(), *_RESULTS)
        .toDF(*passthrough, *_RESULTS)
    )


def _extract_matches(detector: Detector) -> Column:
    matches = F.regexp_extract_all("text", F.lit(detector.pattern), 0)
    return F.when(F.col("text").contains(detector.hint), matches).otherwise(F.array())


def _has_valid_match(detector: Detector) -> Column:
    return F.exists(_extract_matches(detector), detector.valid)


def _explode_terms(text: str) -> Column:
    """Explode a text column into one row per distinct lowercase ``term``."""
    return F.explode(
        F.array_distinct(F.split(F.lower(text), f"[^{_WORD_CHARS}]+"))
    ).alias("term")


def _locate_matches(texts: DataFrame, detectors: dict[str, Detector]) -> DataFrame:
    """Return every detector's matches with their ``start`` and ``end`` offsets.

    A text alternates between gaps and matches, so a running sum of their lengths gives all
    offsets in a single pass.
    """

    def extract_with_gaps(kind: str, detector: Detector) -> Column:
        gaps = F.split("text", detector.pattern).alias("before")
        return F.struct(
            F.lit(kind).alias("kind"), _extract_matches(detector).alias("value"), gaps
        )

    running_window = Window.partitionBy("row", "kind").orderBy("place")
    return (
        texts.select(
            "row",
            F.inline(
                F.array(*(extract_with_gaps(*item) for item in detectors.items()))
            ),
        )
        .selectExpr(
            "row", "kind", "posexplode(arrays_zip(value, before)) AS (place, match)"
        )
        .select("row", "kind", "place", "match.*")
        .filter("value IS NOT NULL")
        .selectExpr(
            "row", "kind", "place", "value", "length(before) + length(value) AS advance"
        )
        .withColumn("end", F.sum("advance").over(running_window))
        .withColumn("start", F.expr("end - length(value)"))
    )


def _detect_entities(
    entity_docs: DataFrame, detectors: dict[str, Detector]
) -> DataFrame:
    kind, value = F.col("kind"), F.col("value")
    checks = (
        F.when(kind == name, detector.valid(value))
        for name, detector in detectors.items()
    )
    return (
        _locate_matches(entity_docs, detectors)
        .filter(F.coalesce(*checks))
        .withColumn("entity", F.xxhash64(kind, F.lower(value)))
        .select("row", "start", "end", "kind", "entity")
    )


def _count_cooccurrences(
    entity_docs: DataFrame, entities: DataFrame, min_documents: int
) -> DataFrame:
    """Count documents per entity (``with_entity``) and per entity-term pair (``together``)."""
    mentions = materialize(entities.select("entity", "row").distinct())
    frequent_entities = (
        mentions.groupBy("entity")
        .agg(F.count("*").alias("with_entity"))
        .filter(F.col("with_entity") >= min_documents)
    )
    skew_join = hot_key_join(mentions, ["entity"], deal_by=["row"])
    entities_by_doc = (
        skew_join(mentions, frequent_entities, ["entity"], "inner")
        .groupBy("row")
        .agg(F.expr("collect_list(struct(entity, with_entity)) AS entities"))
    )
    return (
        entity_docs.join(entities_by_doc, "row")
        .select("entities", _explode_terms("text"))
        .filter("term != ''")
        .select("term", F.inline("entities"))
        .groupBy("entity", "with_entity", "term")
        .agg(F.count("*").alias("together"))
        .filter(F.col("together") >= min_documents)
    )


def _find_revealing_terms(
    source: DataFrame, entities: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``term`` that reaches ``generalise_at``, with its maximum ``disclosure``."""
    pairs = materialize(
        _count_cooccurrences(
            source.filter("has_entity"), entities, policy.min_documents
        )
    )
    doc_frequencies = (
        source.select(_explode_terms("text"))
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    information_content = F.log(F.lit(source.count()) / F.col("with_entity"))
    conditional_information = F.log(F.col("with_term") / F.col("together"))
    skew_join = hot_key_join(pairs, ["term"], deal_by=["entity"])
    return (
        skew_join(pairs, doc_frequencies, ["term"], "inner")
        .groupBy("term")
        .agg(
            F.max(1 - F.try_divide(conditional_information, information_content)).alias(
                "disclosure"
            )
        )
        .filter(F.col("disclosure") >= policy.generalise_at)
    )


def _locate_revealing_words(texts: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Return the ``value``, ``end`` and ``disclosure`` of each occurrence of a revealing term.

    Words are tracked by index, and character offsets are computed only for those that match.
    """
    # Each delimiter is exactly one character, so offsets can be derived from word lengths.
    words = F.split("text", f"[^{_WORD_CHARS}]")
    terms = (
        texts.select("row", F.posexplode(words).alias("place", "word"))
        .filter("word != ''")
        .selectExpr("row", "place + 1 AS place", "lower(word) AS term")
    )
    if can_broadcast(revealing_terms):
        matches = terms.join(F.broadcast(revealing_terms), "term")
    else:
        skew_join = hot_key_join(terms, ["term"], deal_by=["row", "place"])
        matches = skew_join(terms, revealing_terms, ["term"], "inner")
    matches = materialize(matches.drop("term"))
    matches_by_doc = matches.groupBy("row").agg(
        F.expr("sort_array(collect_list(struct(place, disclosure))) AS found")
    )
    prev_pos_sql = "if(n = 0, 0, found[n - 1].place)"
    advance_sql = f"length(array_join(slice(words, {prev_pos_sql} + 1, f.place - {prev_pos_sql}), ' ')) + 1"
    match_sql = f"struct(f.place, f.disclosure, words[f.place - 1] AS value, {advance_sql} AS advance)"
    return (
        texts.join(
            F.broadcast(matches_by_doc) if can_broadcast(matches) else matches_by_doc,
            "row",
        )
        .select("row", "found", words.alias("words"))
        .selectExpr("row", f"inline(transform(found, (f, n) -> {match_sql}))")
        .withColumn(
            "end", F.sum("advance").over(Window.partitionBy("row").orderBy("place")) - 1
        )
    )


def _build_term_masks(
    texts: DataFrame, revealing_terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return a span and mask for each occurrence of a revealing term, across all documents."""
    should_redact = F.col("disclosure") >= policy.remove_at
    value = F.col("value")
    mask = (
        F.when(should_redact, "REDACTED")
        .when(value.rlike(r"^\p{N}+$"), "NUMBER")
        .when(value.rlike(r"^\p{Lu}"), "NAME")
        .otherwise("WORD")
    )
    kind = F.when(should_redact, "removed").otherwise("generalised")
    return (
        _locate_revealing_words(texts, revealing_terms)
        .withColumn("start", F.expr("end - length(value)"))
        .select("row", "start", "end", kind.alias("kind"), mask.alias("mask"))
    )


def _apply_masks(texts: DataFrame, masks: DataFrame) -> DataFrame:
    """Add the ``spans`` and ``sanitized_text`` columns.

    A span nested in another is not masked separately. Nested terms are also omitted from ``spans``.
    """
    is_term = F.col("kind").isin("generalised", "removed")
    span_window = Window.partitionBy("row").orderBy(
        "start", F.desc("end"), is_term, "kind"
    )
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    edits = (
        masks.withColumn("covered", F.coalesce(prev_max_end, F.lit(0)))
        .filter(~is_term | F.expr("end > covered"))
        .groupBy("row")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, end, kind, mask, covered))) AS edits"
            ),
            F.expr("int(max(end)) AS last"),
        )
    )
    gap_sql = _chunk_substring_sql("e.covered", "greatest(e.start, e.covered)")
    masked_sql = f"transform(edits, e -> if(e.end > e.covered, concat({gap_sql}, '[', e.mask, ']'), ''))"
    suffix_sql = _chunk_substring_sql("last", f"size(chunks) * {_CHUNK_CHARS}")
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    spans_sql = "transform(edits, e -> struct(e.start, e.end, e.kind))"
    return (
        texts.join(edits, "row", "left")
        .withColumn("chunks", F.when(F.col("edits").isNotNull(), chunks))
        .selectExpr(
            "*",
            f"coalesce({spans_sql}, CAST(array() AS {_SPANS_TYPE})) AS spans",
            f"if(edits IS NULL, text, concat(array_join({masked_sql}, ''), {suffix_sql})) AS sanitized_text",
        )
    )


def _chunk_substring_sql(start: str, end: str) -> str:
    """Build SQL for the substring ``[start, end)``, reading only the ``chunks`` that contain it."""
    first_chunk, last_chunk = (
        f"int({offset} DIV {_CHUNK_CHARS})" for offset in (start, end)
    )
    joined_chunks = f"array_join(slice(chunks, {first_chunk} + 1, {last_chunk} - {first_chunk} + 1), '')"
    return f"substring({joined_chunks}, int({start} % {_CHUNK_CHARS}) + 1, int({end} - {start}))"
