"""NumPy helpers shared by several operators."""

from __future__ import annotations

import numpy as np

from kinrec.functions.arrays import bounds_of, expand, run_bounds

__all__ = [
    "GOLDEN",
    "among",
    "bounds_of",
    "doubling_steps",
    "expand",
    "mix",
    "run_bounds",
    "sliding_min",
]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values + GOLDEN
    mixed ^= mixed >> 30
    mixed *= MIX_A
    mixed ^= mixed >> 27
    mixed *= MIX_B
    mixed ^= mixed >> 31
    return mixed


def among(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` found in ``sorted_array``. Sorted ``values`` give merge-like sequential access."""
    if not len(sorted_array):
        return np.zeros(len(values), bool)
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )


def doubling_steps(window_size: int) -> list[int]:
    """Return the shifts that grow a window from 1 to ``window_size`` by combining it with a shifted copy of itself."""
    return [
        min(2**power, window_size - 2**power)
        for power in range((window_size - 1).bit_length())
    ]


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    for shift in doubling_steps(window_size):
        values = np.minimum(values[:-shift], values[shift:])
    return values
