"""Suggest registered VINs for unmatched task VINs using fuzzy matching."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.text import matches, strip, remove_char_at
from tallyard.operators.joins import merge_join
from tallyard.operators.salting import hot_key_join
from tallyard.plans.landing.clients import VIN_LENGTH, VIN_PATTERN
from tallyard.workspace import materialize

_ODD_POSITIONS = range(1, VIN_LENGTH + 1, 2)
_EVEN_POSITIONS = range(2, VIN_LENGTH + 1, 2)


def suggest_vins(tasks: DataFrame, clients: DataFrame) -> DataFrame:
    """Count candidate matches per unregistered task VIN and suggest the match if it is unique.

    A VIN that differs only by padding or lowercase letters has distance 0. Otherwise the
    candidates are the registered VINs at Hamming distance 1.
    """
    valid_clients = clients.filter(matches("vin", VIN_PATTERN))
    registered = materialize(valid_clients.selectExpr("vin AS plain").distinct())
    unregistered = materialize(_find_unregistered_vins(tasks, registered))
    near_matches = _find_near_matches(
        unregistered.filter("exact IS NULL").select("plain"), registered
    )
    return merge_join(
        unregistered, near_matches, ["plain"], "left", 2 * unregistered.count()
    ).selectExpr(
        "vin",
        "task_count",
        "CASE WHEN exact THEN 0 WHEN candidates > 0 THEN 1 END AS distance",
        "if(exact, 1, coalesce(candidates, 0)) AS candidate_count",
        "CASE WHEN exact THEN plain WHEN candidates = 1 THEN candidate END AS suggested_vin",
    )


def _find_unregistered_vins(tasks: DataFrame, registered: DataFrame) -> DataFrame:
    """Return unregistered task VINs, setting ``exact`` if the normalized VIN (``plain``) matches.

    Registered VINs are already normalized, so one join checks both the raw and normalized forms.
    """
    task_vins = (
        tasks.filter("vin IS NOT NULL")
        .groupBy("vin")
        .agg(F.count("*").alias("task_count"))
        .withColumn(
            "plain", F.translate(strip("vin"), ascii_lowercase, ascii_uppercase)
        )
    )
    exact_lookup = registered.withColumn("exact", F.lit(True))
    joined = merge_join(
        task_vins, exact_lookup, ["plain"], "left", tasks.count() + registered.count()
    )
    return joined.filter("exact IS NULL OR vin != plain")


def _find_near_matches(wanted: DataFrame, registered: DataFrame) -> DataFrame:
    """Return the count and minimum of registered VINs at Hamming distance 1 per ``wanted`` VIN.

    A single substitution leaves half of the VIN unchanged, so the halves serve as blocking keys
    to prefilter registered VINs. Candidates are then joined on a deleted position and the remaining
    characters. At most 36 registered VINs share such a key, so that join has no hot keys.
    """
    wanted = wanted.filter(f"length(plain) = {VIN_LENGTH}")
    wanted_halves = _with_half_blocking_keys(wanted.distinct())
    blocking_keys = wanted_halves.select("intact").distinct()
    wanted_count = wanted.count()
    halves = _with_half_blocking_keys(registered)
    join = hot_key_join(halves, ["intact"], deal_by=["plain"], unsalted=merge_join)
    half_count = 2 * (wanted_count + registered.count())
    prefiltered = materialize(
        join(halves, blocking_keys, ["intact"], "inner", half_count).drop("intact")
    )
    key_count = wanted_count * VIN_LENGTH + prefiltered.count() * len(_ODD_POSITIONS)
    candidates = _with_deletion_keys(prefiltered).withColumnRenamed(
        "plain", "candidate"
    )
    return (
        merge_join(
            _with_deletion_keys(wanted_halves),
            candidates,
            ["position", "rest"],
            "inner",
            key_count,
        )
        .groupBy("plain")
        .agg(F.count("*").alias("candidates"), F.min("candidate").alias("candidate"))
    )


def _with_half_blocking_keys(vins: DataFrame) -> DataFrame:
    """Emit two blocking keys (``intact``) per VIN: its odd- and even-position characters.

    ``first`` is the starting position of the other half. The keys differ in length, so they cannot
    collide. A prefix would have low selectivity because all cars of a model share it.
    """
    odd_expr, even_expr = (
        " || ".join(f"substr(plain, {position}, 1)" for position in positions)
        for positions in (_ODD_POSITIONS, _EVEN_POSITIONS)
    )
    return vins.selectExpr(
        "plain", f"stack(2, {odd_expr}, 2, {even_expr}, 1) AS (intact, first)"
    )


def _with_deletion_keys(halves: DataFrame) -> DataFrame:
    positions = halves.selectExpr(
        "plain", f"explode(sequence(first, {VIN_LENGTH}, 2)) AS position"
    )
    return positions.withColumn("rest", remove_char_at("plain", "position"))
