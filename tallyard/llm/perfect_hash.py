"""A sharded minimal perfect hash table from 128-bit hashes to counts, using hash-and-displace.

The ``n`` keys of a shard are hashed into ``n / 2`` buckets. Each bucket has a *pilot*, chosen so
that all keys map to distinct slots in ``0 .. n - 1``. A slot stores its key's count and a 64-bit
fingerprint used to reject unknown keys. The table takes 14 bytes per key.

Keys are rows of two unsigned 64-bit integers. The first determines the shard and the bucket, and
the second is the fingerprint.
"""

from collections.abc import Iterable, Mapping
from itertools import count

import numpy as np

from tallyard.llm.batches import mix64

SHARD_SCHEMA = "pilots BINARY, fingerprints BINARY, counts BINARY"

_ARRAY_DTYPES = {"pilots": "<i4", "fingerprints": "<u8", "counts": "<u4"}
_KEYS_PER_BUCKET = 2


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard id, matching Spark's ``pmod`` on the key's signed first half."""
    return keys[:, 0].astype(np.int64) % num_shards


def build_shard(keys: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Build a shard's serialized arrays from distinct keys. Counts are capped at ``2**32 - 1``."""
    num_keys = len(keys)
    pilots = np.zeros(-(-num_keys // _KEYS_PER_BUCKET), np.int64)
    buckets = _hash_to_bucket(keys, np.uint64(len(pilots)))
    bucket_sizes = np.bincount(buckets)[buckets]
    slot_to_key = np.full(num_keys, -1)
    # Place the largest buckets first, while most slots are still free.
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        key_indices = np.flatnonzero(bucket_sizes == bucket_size)
        pending = key_indices[np.argsort(buckets[key_indices])].reshape(-1, bucket_size)
        for pilot in count():
            if not len(pending):
                break
            slots = _hash_to_slot(keys[pending], np.array([pilot]), np.uint64(num_keys))
            candidates = np.flatnonzero((slot_to_key[slots] < 0).all(axis=1))
            _, inverse, slot_counts = np.unique(
                slots[candidates], return_inverse=True, return_counts=True
            )
            placed = candidates[
                (slot_counts[inverse].reshape(-1, bucket_size) == 1).all(axis=1)
            ]
            slot_to_key[slots[placed]] = pending[placed]
            pilots[buckets[pending[placed, 0]]] = pilot
            pending = np.delete(pending, placed, axis=0)
    # Singleton buckets take any free slot, encoded directly as a negative pilot.
    singletons = np.flatnonzero(bucket_sizes == 1)
    free_slots = np.flatnonzero(slot_to_key < 0)
    slot_to_key[free_slots], pilots[buckets[singletons]] = singletons, ~free_slots
    arrays = (pilots, keys[slot_to_key, 1], np.minimum(counts[slot_to_key], 2**32 - 1))
    return {
        name: array.astype(_ARRAY_DTYPES[name]).tobytes()
        for name, array in zip(_ARRAY_DTYPES, arrays)
    }


def concat_shards(rows: Iterable[Mapping], num_shards: int) -> dict[str, np.ndarray]:
    """Concatenate the arrays of a subset of shards so that a single lookup covers them all."""
    rows = sorted(rows, key=lambda row: row["shard"])
    table = {}
    for name, dtype in _ARRAY_DTYPES.items():
        sizes = np.zeros(num_shards + 1, np.int64)
        sizes[[row["shard"] + 1 for row in rows]] = [len(row[name]) for row in rows]
        table[name] = np.frombuffer(b"".join(row[name] for row in rows), dtype)
        table[f"{name}_bounds"] = np.cumsum(sizes) // np.dtype(dtype).itemsize
    return table


def lookup_counts(table: Mapping[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Look up each key's count in the concatenated shards, returning 0 for missing keys."""
    pilot_bounds = table["pilots_bounds"]
    slot_bounds = table["counts_bounds"]
    shard_ids = get_shard_ids(keys, len(slot_bounds) - 1)
    counts = np.zeros(len(keys), np.int64)
    has_shard = slot_bounds[shard_ids + 1] > slot_bounds[shard_ids]
    keys = keys[has_shard]
    shard_ids = shard_ids[has_shard]
    pilot_offsets = pilot_bounds[shard_ids]
    slot_offsets = slot_bounds[shard_ids]
    buckets = _hash_to_bucket(
        keys, (pilot_bounds[shard_ids + 1] - pilot_offsets).astype(np.uint64)
    )
    pilots = table["pilots"][pilot_offsets + buckets]
    hashed_slots = _hash_to_slot(
        keys, pilots, (slot_bounds[shard_ids + 1] - slot_offsets).astype(np.uint64)
    )
    slots = slot_offsets + np.where(pilots < 0, ~pilots, hashed_slots)
    counts[has_shard] = np.where(
        table["fingerprints"][slots] == keys[:, 1], table["counts"][slots], 0
    )
    return counts


def _hash_to_bucket(keys: np.ndarray, num_buckets: np.ndarray) -> np.ndarray:
    return (mix64(keys[:, 0]) % num_buckets).astype(np.int64)


def _hash_to_slot(
    keys: np.ndarray, pilots: np.ndarray, num_slots: np.ndarray
) -> np.ndarray:
    displacement = mix64(keys[..., 1] + pilots.astype(np.uint64))
    return (mix64(keys[..., 0] ^ displacement) % num_slots).astype(np.int64)
