"""Group clients by shared cars and detect likely duplicate clients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.text import matches, normalize_text, remove_char_at
from tallyard.operators.components import connected_components, link_by_shared_key
from tallyard.operators.salting import salted_join_for
from tallyard.plans.landing.clients import PASSPORT_PATTERN, PLACEHOLDER_VIN, VIN_LENGTH
from tallyard.workspace import materialize


def group_households(clients: DataFrame) -> DataFrame:
    """Group passports into households: connected components linked by shared VINs.

    Each household is identified by its lowest passport number.
    """
    valid_vin_expr = f"if(length(vin) = {VIN_LENGTH} AND vin != '{PLACEHOLDER_VIN}', vin, NULL) AS vin"
    ownership = materialize(
        clients.filter(matches("passport", PASSPORT_PATTERN))
        .selectExpr("passport", valid_vin_expr)
        .distinct()
    )
    salted_join = salted_join_for(
        ownership, ownership.columns, deal_by=ownership.columns
    )
    components = connected_components(
        link_by_shared_key(ownership, "passport", ["vin"], salted_join)
    )
    labeled_ownership = materialize(
        salted_join(
            ownership, components.toDF("passport", "component"), ["passport"]
        ).withColumn("component", F.coalesce("component", "passport"))
    )
    members = labeled_ownership.select("passport", "component").distinct()
    households = members.groupBy("component").agg(
        F.min("passport").alias("household"), F.count("*").alias("member_count")
    )
    car_counts = labeled_ownership.groupBy("component").agg(
        F.count_distinct("vin").alias("car_count")
    )
    salted_join = salted_join_for(
        labeled_ownership, ["component"], deal_by=["passport"]
    )
    return salted_join(
        members, households.join(car_counts, "component"), ["component"]
    ).drop("component")


def with_passport_blocking_keys(clients: DataFrame) -> DataFrame:
    """Explode each row by passport digit ``position``, with the remaining digits in ``rest``.

    Rows sharing (name, position, rest) have passports that differ by at most one digit, so a block
    holds at most ten distinct passports. Names with only one passport are filtered out first.
    """
    ambiguous_names = (
        clients.groupBy("name")
        .agg(F.expr("min(bigint(passport)) != max(bigint(passport)) AS several"))
        .filter("several")
    )
    salted_join = salted_join_for(clients, ["name"], deal_by=clients.columns)
    return (
        salted_join(clients, ambiguous_names, ["name"], "left_semi")
        .selectExpr("*", "explode(sequence(1, length(passport))) AS position")
        .withColumn("rest", remove_char_at("passport", "position"))
    )


def find_similar_clients(clients: DataFrame) -> DataFrame:
    """Return pairs of passports that share a client name and differ by exactly one digit."""
    normalized_clients = (
        clients.filter(matches("passport", PASSPORT_PATTERN))
        .filter("full_client_name != ''")
        .select("line_no", normalize_text("full_client_name").alias("name"), "passport")
    )
    return (
        with_passport_blocking_keys(normalized_clients)
        .groupBy("name", "position", "rest")
        .agg(F.collect_set("passport").alias("passports"))
        .filter("size(passports) > 1")
        .selectExpr("*", "explode(passports) AS passport_a")
        .selectExpr("*", "explode(passports) AS passport_b")
        .filter("passport_a < passport_b")
        .groupBy("passport_a", "passport_b")
        .agg(F.min("name").alias("shared_name"), F.min("position").alias("position"))
    )
