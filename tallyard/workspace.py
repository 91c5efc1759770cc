"""Helpers for storing intermediate results and running independent steps concurrently.

All data is written to the shared folder set by ``spark.checkpoint.dir``, so it survives
executor loss.
"""

import getpass
import sys
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, partial
from hashlib import sha256
from typing import Any
from uuid import uuid4

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyard.storage import TemporaryFolder

# A thread-local Spark property, so that threads started by ``run_concurrently`` inherit it.
_SCRATCH_PROPERTY = "tallyard.scratch"

# Writes a named table and returns a DataFrame over the written data, like ``Transaction.replace``.
SaveFn = Callable[[str, DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}/tallyard-{getpass.getuser()}"


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/tallyard-{spark.sparkContext.applicationId}"


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for one run. It is not deleted on application exit."""
    return f"{get_application_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def get_stable_output_folder(spark: SparkSession, prefix: str, source: str) -> str:
    """Return a persistent output path for ``source`` that is the same across applications."""
    return f"{get_shared_folder(spark)}/{prefix}-{sha256(source.encode()).hexdigest()[:12]}"


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block when the block exits, not on application exit."""
    sc = spark.sparkContext
    previous_path = sc.getLocalProperty(_SCRATCH_PROPERTY)
    scratch = TemporaryFolder(spark, get_application_folder(spark))
    sc.setLocalProperty(_SCRATCH_PROPERTY, scratch.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, previous_path)
        scratch.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the scratch folder and read it back, so it is computed once.

    Compared with caching, this truncates the lineage, holds no executor memory, lets later steps
    prune columns, and gives the optimizer an accurate size for choosing join strategies.
    """
    spark = rows.sparkSession
    scratch = spark.sparkContext.getLocalProperty(
        _SCRATCH_PROPERTY
    ) or _get_session_scratch_folder(spark)
    path = f"{scratch}/{uuid4().hex}"
    # Scratch tables have no external readers, so skip the _SUCCESS marker.
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def save_temporarily(name: str, rows: DataFrame) -> DataFrame:
    """Materialize an intermediate table. Implements ``SaveFn`` and ignores ``name``."""
    return materialize(rows)


def task_count(scan: DataFrame) -> int:
    """Return the number of partitions in a scan. Selecting no columns avoids codegen overhead."""
    return scan.select().rdd.getNumPartitions()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so small jobs use the cores large ones leave idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(function: Callable) -> None:
    """Pickle the function's module by value, so executors do not need this package installed."""
    unwrapped = function.func if isinstance(function, partial) else function
    cloudpickle.register_pickle_by_value(sys.modules[unwrapped.__module__])


@lru_cache(maxsize=16)
def _get_session_scratch_folder(spark: SparkSession) -> str:
    return TemporaryFolder(spark, get_application_folder(spark)).path
