"""Infer a canonical spelling for each name from spelling frequencies.

Values are standardized in up to three steps: normalize case and whitespace, strip any remark after
a separator, and map a rare spelling to a much more frequent one a single edit away. Corrections
are followed transitively until they reach a spelling that is not itself a typo. The most frequent
remaining variant becomes the canonical spelling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.numbers import extract_all_digits
from tallyard.functions.text import normalize_text, remove_char_at
from tallyard.operators.joins import join_on
from tallyard.operators.salting import salted_join_for
from tallyard.workspace import materialize

NAME_COLUMNS = ("operation", "manufacturer", "model")

# Matches a trailing remark. Commas and brackets are not separators, as valid names contain them.
_REMARK_PATTERN = r"(?s) ?(?:[:;]| - | — ).*"
# A spelling counts as a typo only if another is at least this many times as frequent.
_MIN_FREQUENCY_RATIO = 5
# Shorter names often legitimately differ by one letter, so they require a much higher ratio.
_SHORT_NAME_LENGTH = 5
_SHORT_NAME_MIN_FREQUENCY_RATIO = 50


def build_spelling_map(
    tasks: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Map each ``value`` in the columns to its ``standard_value`` and the ``rule`` applied."""
    values = tasks.unpivot([], list(columns), "column_name", "value").dropna()
    value_counts = materialize(
        values.groupBy("column_name", "value")
        .agg(F.count("*").alias("task_count"))
        .withColumn("plain", F.trim(normalize_text("value")))
        .withColumn(
            "stem", F.regexp_replace("plain", f"(?<=[^ ]){_REMARK_PATTERN}", "")
        )
    )
    stems = materialize(
        value_counts.withColumn(
            "written", F.regexp_replace("value", f"(?<=[^ ]){_REMARK_PATTERN}", "")
        )
        .groupBy("column_name", "stem")
        .agg(
            F.sum("task_count").alias("uses"),
            F.expr("min_by(written, struct(-task_count, value)) AS spelling"),
        )
    )
    join_keys = ["stem", "column_name"]
    corrected_stems = join_on(
        stems.drop("uses"), _find_typo_corrections(stems), join_keys
    )
    rule_expr = """
        CASE WHEN correction IS NOT NULL THEN 'typo'
             WHEN stem != plain THEN 'remark'
             WHEN value != spelling THEN 'case_or_spacing'
             ELSE 'standard' END AS rule"""
    standard_value_expr = "coalesce(correction, spelling) AS standard_value"
    salted_join = salted_join_for(value_counts, ["stem"], deal_by=["value"])
    return salted_join(value_counts, corrected_stems, join_keys).selectExpr(
        "column_name", "value", standard_value_expr, rule_expr, "task_count"
    )


def apply_spelling_map(
    tasks: DataFrame, spelling_map: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Standardize the tasks' name columns for the warehouse. Unmapped values are unchanged."""
    salted_join = salted_join_for(tasks, columns, deal_by=tasks.columns)
    for column in columns:
        replacements = spelling_map.filter(F.col("column_name") == column).filter(
            "rule != 'standard'"
        )
        tasks = (
            salted_join(
                tasks,
                replacements.selectExpr(f"value AS {column}", "standard_value"),
                [column],
            )
            .withColumn(column, F.coalesce("standard_value", column))
            .drop("standard_value")
        )
    return tasks


def _find_typo_corrections(stems: DataFrame) -> DataFrame:
    """Find the ``correction`` for each mistyped stem using symmetric delete matching.

    Strings that differ by one substitution, deletion, insertion or transposition become equal after
    deleting at most one character from each. Keeping only the most frequent stem per deletion
    variant avoids pairwise comparison. Digits must match, because they distinguish models and
    sizes, and at least one letter must match too.
    """
    letter_count = F.regexp_count("stem", F.lit(r"\p{L}"))
    min_ratio = F.when(
        letter_count < _SHORT_NAME_LENGTH, _SHORT_NAME_MIN_FREQUENCY_RATIO
    ).otherwise(_MIN_FREQUENCY_RATIO)
    stems_with_id = stems.withColumn("stem_id", F.xxhash64("column_name", "stem"))
    deletion_variants = (
        stems_with_id.withColumns(
            {"digits": extract_all_digits("stem"), "needed": min_ratio * F.col("uses")}
        )
        .selectExpr("*", "explode(sequence(1, length(stem) + 1)) AS position")
        .withColumn("reduced", remove_char_at("stem", "position"))
        .filter(F.col("reduced").rlike(r"\p{L}"))
        .selectExpr(
            "xxhash64(column_name, digits, reduced) AS form",
            "stem_id",
            "uses",
            "needed",
        )
    )
    most_frequent_stems = deletion_variants.groupBy("form").agg(
        F.max(F.struct("uses", "stem_id")).alias("leader")
    )
    corrections = (
        join_on(deletion_variants, most_frequent_stems, ["form"])
        .filter("leader.uses >= needed")
        .groupBy("stem_id")
        .agg(F.max("leader")["stem_id"].alias("leader_id"))
    )
    targets = stems_with_id.selectExpr("stem_id AS leader_id", "spelling AS correction")
    mistyped_stems = join_on(
        stems_with_id,
        _resolve_correction_chains(materialize(corrections)),
        ["stem_id"],
        "inner",
    )
    return join_on(mistyped_stems, targets, ["leader_id"]).select(
        "column_name", "stem", "correction"
    )


def _resolve_correction_chains(corrections: DataFrame) -> DataFrame:
    """Resolve each typo to its final target. Frequency multiplies per hop, so chains are short."""
    while True:
        next_hops = join_on(
            corrections, corrections.toDF("leader_id", "next_id"), ["leader_id"]
        )
        if next_hops.filter("next_id IS NOT NULL").isEmpty():
            return corrections
        corrections = materialize(
            next_hops.selectExpr("stem_id", "nvl(next_id, leader_id) AS leader_id")
        )
