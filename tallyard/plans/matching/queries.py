"""Entry points that run the matching jobs on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.matching import cleaning, clients, identities, spellings, vins
from tallyard.plans.warehouse.queries import read_clients
from tallyard.sinks.store import publish_tables
from tallyard.sources.tables import read_table
from tallyard.workspace import new_output_folder


def client_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients linked directly or transitively by shared cars."""
    return clients.group_households(read_clients(spark, data_dir))


def similar_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients with the same name whose passports differ by one digit."""
    return clients.find_similar_clients(read_clients(spark, data_dir))


def repair_mistyped_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a registered VIN, where unambiguous, for each task VIN that matches no client."""
    tasks = read_table(spark, data_dir, "task_rows")
    return vins.suggest_vins(tasks, read_clients(spark, data_dir))


def resolve_client_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the golden records and the line-to-person mapping; return the golden records."""
    resolved = identities.resolve_identities(
        read_table(spark, data_dir, "client_lines")
    )
    store = publish_tables(
        spark, new_output_folder(spark, "identities"), resolved._asdict()
    )
    return store.read("people")


def standardize_dimension_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every operation, manufacturer and model in the tasks to its canonical spelling."""
    return spellings.build_spelling_map(read_table(spark, data_dir, "task_rows"))


def clean_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated tasks with standardized names, corrected VINs and parsed amounts."""
    tasks = read_table(spark, data_dir, "task_rows")
    return cleaning.clean_tasks(tasks, read_clients(spark, data_dir))
