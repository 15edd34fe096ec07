"""NumPy helpers for ragged arrays, stored as consecutive variable-length runs in a flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the total row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within that run, given the run lengths."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return run_indices, np.arange(len(run_indices)) - bounds_of(lengths)[run_indices]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the flat indices of all elements in the runs with the given starts and lengths."""
    offsets = bounds_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_weight(
    weights: np.ndarray, target_weight: int
) -> Iterator[tuple[int, int]]:
    """Split rows into ``(start, stop)`` ranges, each with a total weight of roughly ``target_weight``."""
    return pairwise(run_bounds(bounds_of(weights)[:-1] // target_weight))
