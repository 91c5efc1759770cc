"""Bounded, deterministic sampling for fitting small models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 52


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` of ``total_rows`` by hashing ``key``, regardless of partitioning.

    Each task pre-filters its rows, so only about ``2 * max_rows`` reach the final sort and limit.
    """
    if total_rows <= max_rows:
        return df
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_BUCKETS))
    return (
        df.filter(key_hash < 2 * max_rows * _HASH_BUCKETS // total_rows)
        .orderBy(key_hash)
        .limit(max_rows)
    )
