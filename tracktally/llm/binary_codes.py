"""Learned binary codes for vectors, with exact Hamming search using multi-index hashing.

See Gong and Lazebnik, "Iterative Quantization", and Norouzi, Punjani and Fleet, "Fast Exact Search
in Hamming Space with Multi-Index Hashing".
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SUBSTRING_BITS = 16

_N_KEYS = 1 << SUBSTRING_BITS
_ROTATION_STEPS = 12


@dataclass(frozen=True)
class Quantiser:
    """Centres vectors, projects them onto a sphere, rotates them and binarises them by sign."""

    centre: np.ndarray
    radius: float
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_bits: int, seed: int) -> "Quantiser":
        """Learn rotations of the principal components that minimise the quantisation error.

        A rotation yields one bit per dimension, so longer codes concatenate several rotations,
        each with a different random initialisation.
        """
        if n_bits % SUBSTRING_BITS:
            raise ValueError(f"n_bits must be a multiple of {SUBSTRING_BITS}")
        sample = np.unique(sample, axis=0)
        centre = np.median(sample, axis=0)
        radius = float(np.median(np.linalg.norm(sample - centre, axis=1))) or 1.0
        projected = _project_to_sphere((sample - centre) / radius)

        n_dims = min(n_bits, projected.shape[1])
        components = np.linalg.eigh(projected.T @ projected).eigenvectors[:, -n_dims:]
        reduced = projected @ components
        rng = np.random.default_rng(seed)
        rotations = []
        for _ in range(math.ceil(n_bits / n_dims)):
            rotation = np.linalg.qr(rng.normal(size=(n_dims, n_dims))).Q
            for _ in range(_ROTATION_STEPS):
                u, _, vt = np.linalg.svd(reduced.T @ np.sign(reduced @ rotation))
                rotation = u @ vt
            rotations.append(components @ rotation)
        return cls(centre, radius, np.hstack(rotations)[:, :n_bits])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 16-bit substrings."""
        signs = (
            _project_to_sphere((vectors - self.centre) / self.radius) @ self.projection
            > 0
        )
        return np.packbits(signs, axis=1).view(np.uint16)


class MultiIndex:
    """A Hamming search index with one hash table per code substring.

    If two codes of m substrings differ in more than r bits of every substring, they differ in at
    least m(r + 1) bits. So probing each table within r bits of the query's substring retrieves
    every code within m(r + 1) - 1 bits of the query.
    """

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        n_tables = codes.shape[1]
        self._tables = np.arange(n_tables)[:, None] * _N_KEYS
        keys = (codes.T + self._tables).ravel()
        self._rows = (np.argsort(keys, kind="stable") % len(codes)).astype(np.int32)
        self._sizes = np.bincount(keys, minlength=n_tables * _N_KEYS).astype(np.int32)
        self._ends = np.cumsum(self._sizes)
        popcounts = np.bitwise_count(np.arange(_N_KEYS))
        self._flips = [
            np.flatnonzero(popcounts == n) for n in range(SUBSTRING_BITS + 1)
        ]

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Return the indices of rows within Hamming distance `radius` of `query`."""
        for searched_radius, distances in self._widening(query):
            if searched_radius >= radius:
                break
        return np.flatnonzero(distances <= radius)

    def nearest(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of the `k` nearest rows plus ties, or all rows if there are fewer."""
        rank = min(k, len(self._codes)) - 1
        for searched_radius, distances in self._widening(query):
            if (radius := np.partition(distances, rank)[rank]) <= searched_radius:
                break
        return np.flatnonzero(distances <= radius)

    def _widening(self, query: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the fully searched radius and the visited rows' distances after each probe round."""
        unvisited = np.iinfo(np.int32).max
        distances = np.full(len(self._codes), unvisited, np.int32)
        for n_flipped, masks in enumerate(self._flips):
            keys = ((query[:, None] + self._tables) ^ masks).ravel()
            keys = keys[self._sizes[keys] > 0]
            sizes = self._sizes[keys]
            entries = np.repeat(self._ends[keys] - np.cumsum(sizes), sizes) + np.arange(
                sizes.sum()
            )
            is_hit = np.zeros(len(distances), bool)
            is_hit[self._rows[entries]] = True
            new_rows = np.flatnonzero(is_hit & (distances == unvisited))
            distances[new_rows] = np.bitwise_count(self._codes[new_rows] ^ query).sum(
                axis=1
            )
            yield len(query) * (n_flipped + 1) - 1, distances


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    """Apply the inverse stereographic projection.

    Sign bits only capture direction, so this encodes each vector's magnitude in its direction.
    """
    scale = 2 / (1 + np.square(vectors).sum(axis=1, keepdims=True))
    return np.hstack([vectors * scale, 1 - scale])
