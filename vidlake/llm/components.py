"""Disjoint sets of array places."""

from __future__ import annotations

import numpy as np


def join_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left[i]`` and ``right[i]`` in ``parents``, where a root is the smallest member."""
    while len(left):
        left, right = _roots(parents, left), _roots(parents, right)
        apart = left != right
        low, high = np.minimum(left, right)[apart], np.maximum(left, right)[apart]
        np.minimum.at(parents, high, low)
        left, right = low, high


def _roots(parents: np.ndarray, items: np.ndarray) -> np.ndarray:
    found = parents[items]
    while not np.array_equal(above := parents[found], found):
        found = above
    return found
