"""Text shingling, and the signatures, digests and bitmaps used to compare shingle sets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from tallyard.llm.batches import mix64, to_utf8_bytes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of shingles permuted at once, to bound memory use on long documents.
_SHINGLES_PER_BATCH = 2048
# Number of 64-bit words in a parity bitmap.
PARITY_WORDS = 32


@dataclass(frozen=True)
class TensoredBanding:
    """Tensored MinHash LSH banding with two groups of ``half_keys`` keys.

    Each half key combines ``minhashes`` MinHash values over shingles of ``words`` words. Two sets
    with Jaccard similarity ``s`` collide in at least one hash table with probability
    ``(1 - (1 - s ** minhashes) ** half_keys) ** 2``.
    """

    words: int = 5
    half_keys: int = 24
    minhashes: int = 3

    def shingles(self, body: bytes) -> np.ndarray:
        """Return the distinct shingle hashes of a text, in ascending order."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, body.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        shingle_size = min(self.words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
            )
        hashes = np.sort(mix64(hashes))
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def sign(self, texts: pa.StringArray) -> list:
        """Return each text's shingle count, set digest and half keys (left, then right)."""
        seeds = np.arange(1, 2 * self.half_keys * self.minhashes + 1, dtype=np.uint64)
        permutations = (mix64(seeds).astype(np.uint32) | 1)[:, None]
        signatures = np.full((len(texts), len(seeds)), 2**32 - 1, np.uint32)
        sizes, digests = [], []
        for signature, shingles in zip(
            signatures, map(self.shingles, to_utf8_bytes(texts))
        ):
            sizes.append(len(shingles))
            digests.append(set_digest(shingles))
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                batch = shingles[start : start + _SHINGLES_PER_BATCH].astype(np.uint32)
                np.minimum(signature, (permutations * batch).min(axis=1), out=signature)
        # Seed each half key with its position so keys at different positions do not collide.
        half_key_hashes = seeds[: 2 * self.half_keys]
        for minhash in np.split(signatures, self.minhashes, axis=1):
            half_key_hashes = mix64(half_key_hashes * _HASH_MULTIPLIER + minhash)
        return [sizes, digests, list(half_key_hashes.astype(np.int64))]


def set_digest(shingles: np.ndarray) -> str | None:
    """Return a 128-bit hex digest of a shingle set, or None if the set is empty."""
    return xxh3_128_hexdigest(shingles.tobytes()) if len(shingles) else None


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is at most the size of the sets' symmetric difference.
    """
    num_bits = 64 * PARITY_WORDS
    flip_counts = np.bincount((shingles % num_bits).astype(np.intp), minlength=num_bits)
    return np.packbits(flip_counts & 1).view(np.int64)
