"""The quantizer for an IVF-PQ vector index: inverted lists with product-quantised residuals.

Each vector is assigned to the inverted list of its nearest centroid. Its residual is split into
four-dimensional subvectors, each encoded as one of 256 codewords.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_SUBSPACE_WIDTH = 4
_CODEWORDS = 256
# Number of residuals sufficient to train the codebooks.
_CODEBOOK_ROWS = 16 * _CODEWORDS
_KMEANS_STEPS = 6
# Number of point-to-centroid distances held in memory at once.
_DISTANCES_PER_BATCH = 1 << 20
# Tolerance for rounding error in single-precision squared distances.
_ROUNDING_TOLERANCE = 1e-4


class Quantizer(NamedTuple):
    """An IVF-PQ model, with ``centroids`` indexed by list and ``codebooks`` by subspace and code."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, num_lists: int, search_radius: float
    ) -> "Quantizer":
        """Train on a shuffled sample of unit vectors, for searches within ``search_radius``."""
        num_subspaces = -(-unit_vectors.shape[1] // _SUBSPACE_WIDTH)
        points = _pad_or_truncate(unit_vectors, num_subspaces * _SUBSPACE_WIDTH)
        centroids = _merge_close_centroids(
            points, _kmeans(points, num_lists), search_radius
        )
        sample = points[:_CODEBOOK_ROWS]
        residuals = _split_subspaces(
            sample - centroids[_find_nearest_centroids(sample, centroids)]
        )
        return cls(
            centroids,
            np.stack([_kmeans(subvectors, _CODEWORDS) for subvectors in residuals]),
        )

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each vector's list id, PQ codes and reconstruction error."""
        points = _pad_or_truncate(unit_vectors, self.centroids.shape[1])
        list_ids = _find_nearest_centroids(points, self.centroids)
        residuals = _split_subspaces(points - self.centroids[list_ids])
        codes = np.stack(
            [_find_nearest_centroids(*pair) for pair in zip(residuals, self.codebooks)]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return list_ids, codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def lists_to_search(
        self,
        unit_vectors: np.ndarray,
        list_ids: np.ndarray,
        num_probes: int,
        search_radius: float,
    ) -> Iterator[np.ndarray]:
        """Yield the lists to probe for each vector, starting with its assigned list.

        These include the ``num_probes`` nearest lists and any list with a nearby boundary. If two
        vectors in different lists are within ``search_radius``, one is within half that distance
        of the hyperplane bisecting their centroids. It probes the other's list, so no pair is
        missed.
        """
        points = _pad_or_truncate(unit_vectors, self.centroids.shape[1])
        num_probes = min(num_probes, len(self.centroids))
        for batch in _parts(points, self.centroids):
            assigned_lists = list_ids[batch, None]
            margins = _squared_distances(points[batch], self.centroids)
            margins -= np.take_along_axis(margins, assigned_lists, axis=1)
            centroid_sq_dists = _squared_distances(
                self.centroids[list_ids[batch]], self.centroids
            )
            probe_mask = (
                margins
                <= search_radius * np.sqrt(centroid_sq_dists + _ROUNDING_TOLERANCE)
                + _ROUNDING_TOLERANCE
            )
            np.put_along_axis(
                probe_mask,
                margins.argpartition(num_probes - 1)[:, :num_probes],
                True,
                axis=1,
            )
            np.put_along_axis(probe_mask, assigned_lists, False, axis=1)
            for assigned_list, row_mask in zip(assigned_lists, probe_mask):
                yield np.concatenate(
                    [assigned_list, np.flatnonzero(row_mask)], dtype=np.int32
                )

    def radii(self, unit_vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return each untruncated unit vector's distance to its centroid, in double precision."""
        centroids = self.centroids[list_ids].astype(float)
        dim = min(unit_vectors.shape[1], centroids.shape[1])
        dot_products = (unit_vectors[:, :dim] * centroids[:, :dim]).sum(axis=1)
        return np.sqrt(np.maximum(1 - 2 * dot_products + (centroids**2).sum(axis=1), 0))

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances using lookup tables.

        Rows are the encoded vectors of one list, and columns are the unquantised queries.
        """
        points = _pad_or_truncate(queries, self.centroids.shape[1])
        residuals = _split_subspaces(points - self.centroids[list_id])
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for subvectors, codebook, subspace_codes in zip(
            residuals, self.codebooks, codes.T
        ):
            distances += _squared_distances(codebook, subvectors)[subspace_codes]
        return distances


def _pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dim`` dimensions. Neither increases pairwise distances."""
    points = np.zeros((len(vectors), dim), np.float32)
    points[:, : vectors.shape[1]] = vectors[:, :dim]
    return points


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        points.reshape(len(points), -1, _SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    distances = -2 * rows @ columns.T
    distances += (rows**2).sum(axis=1)[:, None]
    distances += (columns**2).sum(axis=1)
    return distances


def _parts(points: np.ndarray, centroids: np.ndarray) -> Iterator[slice]:
    """Return batch slices of ``points`` that bound the size of the distance matrix."""
    batch_size = max(1, _DISTANCES_PER_BATCH // len(centroids))
    return (
        slice(start, start + batch_size) for start in range(0, len(points), batch_size)
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    distances = (
        _squared_distances(points[batch], centroids)
        for batch in _parts(points, centroids)
    )
    return np.concatenate([batch.argmin(axis=1) for batch in distances])


def _kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters]
    for _ in range(_KMEANS_STEPS):
        centroids = _update_centroids(points, centroids)
    return centroids


def _update_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean of its cluster, leaving empty clusters unchanged."""
    assignments = _find_nearest_centroids(points, centroids)
    sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
    sums = np.stack(
        [np.bincount(assignments, coords, len(centroids)) for coords in points.T],
        axis=1,
    )
    return np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids).astype(
        np.float32
    )


def _merge_close_centroids(
    points: np.ndarray, centroids: np.ndarray, search_radius: float
) -> np.ndarray:
    """Merge dense clusters within ``search_radius`` of each other, keeping the largest.

    A cluster is dense if at least half its points are within ``search_radius`` of its centroid.
    K-means allocates centroids to a group of near-duplicates in proportion to its size. Without
    merging, each vector in the group would have to probe all of those lists.
    """
    assignments = _find_nearest_centroids(points, centroids)
    sizes = np.bincount(assignments, minlength=len(centroids))
    radii = np.linalg.norm(points - centroids[assignments], axis=1)
    dense_mask = (
        2 * np.bincount(assignments, radii < search_radius, len(centroids)) >= sizes
    )
    keep_mask = ~dense_mask
    for cluster_id in np.argsort(-sizes, kind="stable"):
        if dense_mask[cluster_id]:
            keep_mask[cluster_id] = True
            dense_mask &= (
                np.linalg.norm(centroids - centroids[cluster_id], axis=1)
                > search_radius
            )
    return _update_centroids(points, centroids[keep_mask])
