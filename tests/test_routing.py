"""Tests for the bitsets that route rows through a decision tree."""

import numpy as np
import pytest

from tracktally.operators.routing import rows_above


class NoSearchsortedArray(np.ndarray):
    searchsorted = None


@pytest.mark.parametrize(
    ("n_thresholds", "kind"),
    [(0, NoSearchsortedArray), (31, NoSearchsortedArray), (1000, np.ndarray)],
)
def test_direct_comparison_and_binary_search_produce_correct_bitsets(
    n_thresholds, kind
):
    thresholds = np.arange(n_thresholds) / 4
    values = np.append(np.arange(-3, 130) / 8, [np.nan, np.inf, -np.inf, -0.0])
    bitsets = np.ascontiguousarray(rows_above(values, thresholds.view(kind)))
    assert bitsets.shape == (n_thresholds, 3)
    for threshold, bitset in zip(thresholds, bitsets):
        actual = np.flatnonzero(np.unpackbits(bitset.view(np.uint8), bitorder="little"))
        assert actual.tolist() == [
            row for row, value in enumerate(values) if not value <= threshold
        ]
