"""Apply all corrections suggested by the audit and matching jobs to the tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.numbers import parse_amount
from tallyard.operators.salting import salted_join_for
from tallyard.plans.matching.spellings import apply_spelling_map, build_spelling_map
from tallyard.plans.matching.vins import suggest_vins
from tallyard.plans.quality.tasks import dedupe_tasks
from tallyard.workspace import materialize, run_concurrently


def clean_tasks(tasks: DataFrame, clients: DataFrame) -> DataFrame:
    """Deduplicate tasks, standardize names, apply unambiguous VIN fixes and parse ``amount``.

    The result keeps all raw task columns, so it is valid input for every warehouse job.
    """
    deduped_tasks = materialize(dedupe_tasks(tasks).drop("copies"))
    spelling_map, vin_corrections = run_concurrently(
        tasks.sparkSession,
        lambda: materialize(build_spelling_map(deduped_tasks)),
        lambda: materialize(
            suggest_vins(deduped_tasks, clients).select("vin", "suggested_vin").dropna()
        ),
    )
    salted_join = salted_join_for(deduped_tasks, ["vin"], deal_by=["row_no"])
    tasks_with_suggestions = salted_join(
        apply_spelling_map(deduped_tasks, spelling_map), vin_corrections, ["vin"]
    )
    return tasks_with_suggestions.withColumns(
        {
            "vin": F.coalesce("suggested_vin", "vin"),
            "amount": parse_amount("price_of_repair"),
        }
    ).drop("suggested_vin")
