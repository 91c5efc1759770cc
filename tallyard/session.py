"""Spark session setup and the settings the jobs are tuned for."""

import math
from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Maximum rows per key that an operator processes as a single group; larger groups are split.
GROUP_LIMIT_SETTING = "spark.tallyard.maxGroupRows"
DEFAULT_GROUP_LIMIT = 65_536
# Narrow rows sorted per task, as a multiple of the group limit (about 500,000 rows by default).
_GROUPS_PER_TASK = 8

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every expression costs more than planning the job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job's distinct stages exceed the default of 100 entries, and streaming reruns them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Allow reading CSV in encodings other than Unicode and Latin-1, such as windows-1251.
    "spark.sql.legacy.javaCharsets": "true",
    # The application is single-tenant, so sessions do not need isolated class loaders.
    "spark.sql.artifact.isolation.enabled": "false",
    # With the Spark UI disabled, there is no need to render the full plan after every stage.
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "tallyard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()


def group_limit(spark: SparkSession) -> int:
    """Return the session's maximum number of rows per group."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def compute_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased if needed to sort ``row_count`` rows."""
    min_partitions = math.ceil(row_count / (_GROUPS_PER_TASK * group_limit(spark)))
    return max(min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
