"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each unit vector is pseudo-randomly rotated and hashed to the nearest signed coordinate axis.
"""

from math import ceil, log2

import numpy as np

_ROTATION_ROUNDS = 3
_MIN_WIDTH = 16


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    width, num_columns = columns.shape
    for level in range(int(log2(width))):
        upper, lower = columns.reshape(
            width >> (level + 1), 2, num_columns << level
        ).swapaxes(0, 1)
        columns = np.stack((upper + lower, upper - lower), axis=1)
    return columns.reshape(width, num_columns) / np.sqrt(width)


def _k_smallest(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` smallest costs in each row."""
    indices = np.argpartition(costs, min(k, costs.shape[1]) - 1, axis=1)[:, :k]
    return indices, np.take_along_axis(costs, indices, axis=1)


class CrossPolytopeLSH:
    """Independent hash tables with at least ``buckets`` buckets each.

    A cross-polytope has two vertices per axis. Larger tables concatenate several polytope hashes,
    the last of which may use only a subset of its axes. Bucket ids are unique across tables.
    """

    def __init__(self, dimensions: int, tables: int, buckets: float, seed: int):
        self.width = max(1 << ceil(log2(dimensions)), _MIN_WIDTH)
        hash_bits = int(log2(2 * self.width))
        bits = max(ceil(log2(buckets)), hash_bits)
        self.buckets = 1 << bits
        self._axes = [
            1 << (min(bits - offset, hash_bits) - 1)
            for offset in range(0, bits, hash_bits)
        ]
        shape = (tables, len(self._axes), _ROTATION_ROUNDS, self.width, 1)
        self._signs = np.random.default_rng(seed).choice((-1.0, 1.0), shape)

    def nearest_buckets(self, vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the ``num_probes`` most likely buckets per table for each row of ``vectors``.

        Rows must be non-zero and of length ``width``. A vertex's multi-probe cost is the squared
        difference between the vector's projections onto that vertex and onto the nearest one.
        """
        normalized = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        normalized = np.ascontiguousarray(
            (normalized / np.linalg.norm(normalized, axis=1, keepdims=True)).T
        )
        buckets_per_table = []
        for table, rotations in enumerate(self._signs):
            buckets = np.full((len(vectors), 1), table)
            costs = np.zeros((len(vectors), 1))
            for num_axes, rotation in zip(self._axes, rotations):
                rotated = normalized
                for signs in rotation:
                    rotated = hadamard_transform(signs * rotated)
                projections = np.hstack((rotated[:num_axes].T, -rotated[:num_axes].T))
                gaps = projections.max(axis=1, keepdims=True) - projections
                vertices, vertex_costs = _k_smallest(gaps**2, num_probes)
                combined_costs = costs[:, :, None] + vertex_costs[:, None, :]
                pair_idx, costs = _k_smallest(
                    combined_costs.reshape(len(vectors), -1), num_probes
                )
                prefix_idx, vertex_idx = np.divmod(pair_idx, vertices.shape[1])
                buckets = 2 * num_axes * np.take_along_axis(buckets, prefix_idx, axis=1)
                buckets += np.take_along_axis(vertices, vertex_idx, axis=1)
            buckets_per_table.append(buckets)
        return np.hstack(buckets_per_table)
