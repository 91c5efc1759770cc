"""Split groups by size so that a few skewed keys do not dictate the plan for all the others."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyard.operators.joins import join_on
from tallyard.session import group_limit
from tallyard.workspace import materialize

log = logging.getLogger(__name__)


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    limit: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform(df, small_groups)`` to small and large groups and union the results.

    Group sizes are counted exactly unless ``sizes`` supplies each key's ``count``. A group of at
    most ``limit`` rows can be processed in a single task, which is cheapest; for larger groups,
    ``transform`` must use a plan that keeps each group distributed.
    """
    limit = limit or group_limit(df.sparkSession)
    if sizes is None:
        sizes = df.groupBy(*keys).count()
    large_keys = materialize(sizes.filter(f"count > {limit}").select(*keys))
    if large_keys.isEmpty():
        return transform(df, True)
    log.info("Splitting the groups of %s that have over %d rows", list(keys), limit)
    small_df = join_on(df, large_keys, keys, "left_anti", match_nulls=True)
    large_df = materialize(join_on(df, large_keys, keys, "left_semi", match_nulls=True))
    return transform(small_df, True).unionByName(transform(large_df, False))
