"""Bitset-based decision tree traversal for a batch of rows, using one bit per row and split.

Each split costs a few operations per 64 rows. Nodes use binary heap indexing: the root is 1,
and node `n` has left child `2n` and right child `2n + 1`.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row's decision path must fit in 16 bits.
MAX_DEPTH = 16

# Once a level has more splits than this, per-row lookups are cheaper from that level down.
_MAX_SPLITS_AS_BITS = 48

# Up to this many thresholds, comparing against all of them beats a binary search per value.
_MAX_COMPARED = 160

# One entry per level, holding each split's parent branch index and split condition id.
# Levels evaluated per row have no parent branches and hold one condition id per decision path.
Route = list[tuple[np.ndarray | None, np.ndarray]]


def build_route(splits: np.ndarray, condition_ids: np.ndarray, depth: int) -> Route:
    """Group a tree's `splits`, given as ascending heap indices, into `depth` levels."""
    route = []
    parents = np.zeros(1, np.int64)
    per_row = False
    for level in range(depth):
        level_mask = splits >> level == 1
        nodes = splits[level_mask]
        per_row |= len(nodes) > _MAX_SPLITS_AS_BITS
        if per_row:
            condition_by_path = np.full(1 << level, -1, np.int32)
            condition_by_path[nodes - len(condition_by_path)] = condition_ids[
                level_mask
            ]
            route.append((None, condition_by_path))
        else:
            route.append(
                (
                    nodes % 2 * len(parents) + parents.searchsorted(nodes // 2),
                    condition_ids[level_mask],
                )
            )
        parents = nodes
    return route


def rows_above(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each of the sorted `thresholds`, return a bitset of rows that exceed it or are NaN."""
    n_words = (len(values) + 63) // 64
    if len(thresholds) <= _MAX_COMPARED:
        goes_left = np.ones((len(thresholds), 64 * n_words), bool)
        np.less_equal(values, thresholds[:, None], out=goes_left[:, : len(values)])
        return ~np.packbits(goes_left, axis=1, bitorder="little").view("<u8")
    row_idx = np.arange(len(values))
    bin_bitsets = np.zeros((len(thresholds) + 1, n_words), "<u8")
    word_idx = thresholds.searchsorted(values) * n_words + (row_idx >> 6)
    np.add.at(bin_bitsets.ravel(), word_idx, (1 << (row_idx & 63)).view(np.uint64))
    return np.bitwise_or.accumulate(bin_bitsets[:0:-1])[::-1]


def build_bin_bitsets(bins: np.ndarray, n_bins: int) -> np.ndarray:
    """For each feature and bin, return a bitset of the rows in any higher bin.

    `bins` has shape (n_features, n_rows).
    """
    bins = np.pad(bins, [(0, 0), (0, -bins.shape[1] % 64)])
    bitsets = np.zeros((len(bins), 1, bins.shape[1] // 64), "<u8")
    for bit in range((n_bins - 1).bit_length()):
        is_set = np.packbits(bins & 1 << bit, axis=1, bitorder="little").view("<u8")[
            :, None
        ]
        bitsets = np.hstack([is_set | bitsets, is_set & bitsets])
    return bitsets[:, :n_bins].reshape(-1, bitsets.shape[2])


def get_bit_positions(n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's byte offset and bit mask within a bitset."""
    row_idx = np.arange(n_rows)
    return row_idx >> 3, (1 << (row_idx & 7)).astype(np.uint8)


def compute_decision_paths(
    route: Route,
    goes_right: np.ndarray,
    byte_offsets: np.ndarray,
    bit_masks: np.ndarray,
) -> np.ndarray:
    """Encode each row's decision path as bits: 1 for right, 0 for left or already at a leaf.

    `goes_right` holds one row bitset per split condition. The last bitset must be all zeros.
    """
    paths = np.zeros(len(bit_masks), np.uint16)
    n_words = goes_right.shape[1]
    parent_bitsets = ~np.zeros((2, n_words), "<u8")
    for parent_branches, condition_ids in route:
        if parent_branches is None:
            offsets = (condition_ids % len(goes_right) * np.int64(8 * n_words)).take(
                paths, mode="wrap"
            )
            offsets += byte_offsets
            decisions = (
                goes_right.view(np.uint8).take(offsets, mode="wrap") & bit_masks != 0
            )
        else:
            branch_bitsets = np.empty((2 * len(condition_ids), n_words), "<u8")
            left = parent_bitsets.take(
                parent_branches,
                axis=0,
                out=branch_bitsets[: len(condition_ids)],
                mode="clip",
            )
            right = goes_right.take(
                condition_ids,
                axis=0,
                out=branch_bitsets[len(condition_ids) :],
                mode="clip",
            )
            right &= left
            left ^= right
            packed = np.bitwise_or.reduce(right).view(np.uint8)
            decisions = np.unpackbits(packed, count=len(paths), bitorder="little")
            parent_bitsets = branch_bitsets
        paths += paths
        paths += decisions
    return paths
