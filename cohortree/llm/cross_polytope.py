"""Cross-polytope hashing with multiprobe (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cohortree.llm.vectors import normalise_rows

_NUM_TRANSFORMS = 3
"""Rounds of random sign flips plus a Hadamard transform needed to hash as well as a true random rotation."""


class CrossPolytopeHash:
    """LSH tables of `2 ** bits` buckets that hash vectors by their direction from `centre`.

    Each hash rotates the unit vector and selects the nearest signed axis. A table's key concatenates
    enough hashes to fill `bits`, with the last one using fewer axes. Keys are unique across tables.
    """

    def __init__(self, centre: np.ndarray, tables: int, bits: int, seed: int):
        self.centre = centre
        self.tables = tables
        self.bits = bits
        bits_per_hash = (len(centre) - 1).bit_length() + 1
        self._hash_bits = [
            min(bits_per_hash, bits - used_bits)
            for used_bits in range(0, bits, bits_per_hash)
        ]
        shape = len(self._hash_bits), _NUM_TRANSFORMS, 1 << bits_per_hash - 1, tables, 1
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        keys = np.tile(np.arange(self.tables), (len(vectors), 1))
        for scores in self._axis_nearness(vectors):
            keys = keys * scores.shape[2] + scores.argmax(axis=2)
        return keys

    def probes(self, vectors: np.ndarray, count: int) -> Iterator[np.ndarray]:
        """Yield, per vector, the `count` buckets across all tables most likely to hold its neighbours, best first."""
        hash_costs = [
            (scores.max(axis=2, keepdims=True) - scores) ** 2
            for scores in self._axis_nearness(vectors)
        ]
        for i in range(len(vectors)):
            keys = tables = np.arange(self.tables)
            costs = np.zeros(self.tables)
            for axis_costs in hash_costs:
                candidate_costs = (costs[:, None] + axis_costs[i, tables]).ravel()
                best = np.argsort(candidate_costs, kind="stable")[:count]
                parent, axis = np.divmod(best, axis_costs.shape[2])
                keys = keys[parent] * axis_costs.shape[2] + axis
                tables = tables[parent]
                costs = candidate_costs[best]
            yield keys

    def _axis_nearness(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per hash, the dot products of the rotated vectors and signed axes, shaped (vector, table, axis)."""
        unit_vectors = np.zeros((self._signs.shape[2], 1, len(vectors)), np.float32)
        unit_vectors[: len(self.centre), 0] = normalise_rows(
            vectors / 2 - self.centre / 2
        ).T
        for signs, bits in zip(self._signs, self._hash_bits):
            rotated = unit_vectors
            for flips in signs:
                rotated = hadamard_transform(rotated * flips)
            projections = rotated[: 1 << bits - 1].T
            yield np.concatenate([projections, -projections], axis=2)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the fast orthonormal Walsh-Hadamard transform along axis 0, whose length must be a power of two."""
    result, num_blocks = values, 1
    while num_blocks < len(values):
        halves = result.reshape(num_blocks, 2, -1)
        result = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
        num_blocks *= 2
    return result.reshape(values.shape) / len(values) ** 0.5
