"""Entity resolution: build one golden record per person from the client lines.

No field is reliable alone: passports are mistyped or blank, licences are renewed and their
six-digit numbers collide, names are abbreviated or misspelt, and cars change owners. Lines are
therefore linked when two independent fields match, and each connected component is one person.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.text import matches, null_if_empty, normalize_text
from tallyard.operators.components import connected_components, link_by_shared_key
from tallyard.operators.joins import join_on
from tallyard.operators.salting import salted_join_for
from tallyard.plans.landing import clients
from tallyard.plans.matching.clients import with_passport_blocking_keys
from tallyard.sources.fixed_width import drop_marker_lines
from tallyard.workspace import materialize

# Lines matching on both fields of any rule belong to the same person. Lines with the same name also
# match if their passports differ by one digit, or if one has no passport and that name has only
# one known passport.
MATCH_RULES = (
    ("passport", "license"),
    ("passport", "surname"),
    ("passport", "given_names"),
    ("license", "name"),
    ("license", "vin"),
    ("name", "vin"),
)

_VARIANT_KEY = ("full_client_name", "passport", "license", "vin")

# Detect extra spaces after the name field, which shift all subsequent fields to the right.
_NAME_END = clients.CLIENT_LAYOUT.fields["full_client_name"][1]
_SHIFTED_LINE_PATTERN = (
    rf"(?s)\A(.{{{_NAME_END}}}) +({clients.PASSPORT_PATTERN}{clients.LICENSE_PATTERN})"
)


class ResolvedIdentities(NamedTuple):
    """Golden records (``people``) and the mapping from line to ``person_id`` (``lines``)."""

    people: DataFrame
    lines: DataFrame


def resolve_identities(lines: DataFrame) -> ResolvedIdentities:
    """Resolve raw client lines to people. ``person_id`` is the person's first ``line_no``.

    Lines with neither a name nor a valid passport are excluded.
    """
    parsed_lines = _parse_valid_fields(lines)
    deduped_lines = parsed_lines.groupBy(*_VARIANT_KEY).agg(
        F.min("line_no").alias("node"),
        F.max("line_no").alias("last_line_no"),
        F.count("*").alias("line_count"),
    )
    variants = materialize(_with_name_keys(deduped_lines)).dropna(
        "all", subset=["name", "passport"]
    )
    components = materialize(connected_components(_build_match_edges(variants)))
    person_ids = components.groupBy("component").agg(F.min("node").alias("person_id"))
    join_by_component = salted_join_for(components, ["component"], deal_by=["node"])
    node_to_person = join_by_component(components, person_ids, ["component"]).drop(
        "component"
    )
    resolved = materialize(
        join_on(variants, node_to_person, ["node"]).withColumn(
            "person_id", F.coalesce("person_id", "node")
        )
    )
    join_by_name = salted_join_for(
        parsed_lines, ["full_client_name"], deal_by=["line_no"]
    )
    resolved_lines = join_by_name(
        parsed_lines, resolved, _VARIANT_KEY, "inner", match_nulls=True
    )
    return ResolvedIdentities(
        _build_golden_records(resolved), resolved_lines.select("line_no", "person_id")
    )


def _parse_valid_fields(lines: DataFrame) -> DataFrame:
    """Realign shifted lines, parse their fields and set invalid values to null."""
    data_lines = lines.filter(~F.col("line_text").contains("VARCHAR"))
    aligned = F.regexp_replace("line_text", _SHIFTED_LINE_PATTERN, "$1$2").alias(
        "aligned"
    )
    parsed_lines = (
        drop_marker_lines(data_lines, clients.CLIENT_LAYOUT.markers)
        .select("line_no", aligned)
        .select("line_no", *clients.CLIENT_LAYOUT.columns("aligned"))
        .withColumn("vin", F.nullif(F.upper("vin"), F.lit(clients.PLACEHOLDER_VIN)))
    )
    patterns = {
        "passport": clients.PASSPORT_PATTERN,
        "license": clients.LICENSE_PATTERN,
        "vin": clients.VIN_PATTERN,
    }
    return parsed_lines.withColumns(
        {
            name: F.when(matches(name, pattern), F.col(name))
            for name, pattern in patterns.items()
        }
    )


def _with_name_keys(variants: DataFrame) -> DataFrame:
    """Add the normalized ``name``, its ``surname`` (first word) and its ``given_names``."""
    cleaned_name = F.regexp_replace("full_client_name", r"(?U)[^\p{L}\s-]+", "")
    # Dropping a combining breve turns 'й' into 'и', so treat the two as the same letter.
    normalized_name = F.trim(
        F.replace(normalize_text(cleaned_name), F.lit("й"), F.lit("и"))
    )
    return variants.withColumn("name", null_if_empty(normalized_name)).withColumns(
        {
            "surname": F.regexp_substr("name", F.lit("[^ -]+")),
            "given_names": F.regexp_substr("name", F.lit("(?<= ).+")),
        }
    )


def _build_match_edges(variants: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"{rule_id}, {a}, {b}" for rule_id, (a, b) in enumerate(MATCH_RULES)
    )
    exact_keys = variants.selectExpr(
        "node", f"stack({len(MATCH_RULES)}, {stack_args})"
    ).dropna()
    fuzzy_keys = with_passport_blocking_keys(
        variants.select("node", "name", "passport").dropna()
    )
    full_name_variants = variants.filter("name LIKE '% % %'")
    unambiguous_names = (
        full_name_variants.groupBy("name")
        .agg(
            F.expr(
                "min(passport) = max(passport) AND count(passport) < count(*) AS completes"
            )
        )
        .filter("completes")
    )
    join_by_name = salted_join_for(full_name_variants, ["name"], deal_by=["node"])
    name_matches = join_by_name(
        full_name_variants, unambiguous_names, ["name"], "left_semi"
    )
    match_keys = exact_keys.union(
        fuzzy_keys.selectExpr("node", "-position", "name", "rest")
    ).union(name_matches.selectExpr("node", str(len(MATCH_RULES)), "name", "''"))
    materialized_keys = materialize(match_keys.toDF("node", "rule", "one", "other"))
    salted_join = salted_join_for(materialized_keys, ["one"], deal_by=["node"])
    return link_by_shared_key(
        materialized_keys, "node", ["one", "other", "rule"], salted_join
    )


def _build_golden_records(resolved: DataFrame) -> DataFrame:
    """Select each person's best-formatted name, most frequent passport and latest licence."""

    def select_best_value(field: str, quality_expr: str) -> DataFrame:
        value_counts = resolved.groupBy("person_id", field).agg(
            F.sum("line_count").alias("lines"), F.min("node").alias("first_line")
        )
        best_value_expr = (
            f"max_by({field}, struct({quality_expr}, lines, -first_line)) AS {field}"
        )
        return value_counts.groupBy("person_id").agg(F.expr(best_value_expr))

    full_name_pattern = r"r'^(\p{Lu}\p{Ll}+)(-\p{Lu}\p{Ll}+)?( \p{Lu}\p{Ll}+){2}$'"
    person_stats = resolved.groupBy("person_id").agg(
        F.expr("max_by(license, nvl2(license, last_line_no, NULL)) AS license"),
        F.count_distinct("vin").alias("car_count"),
        F.sum("line_count").alias("line_count"),
        F.max("last_line_no").alias("last_line_no"),
    )
    names = select_best_value(
        "full_client_name", f"full_client_name RLIKE {full_name_pattern}"
    )
    passports = select_best_value("passport", "passport IS NOT NULL")
    return names.join(passports, "person_id").join(person_stats, "person_id")
