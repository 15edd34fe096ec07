"""Frequent prefix counting with multikey quicksort (Bentley and Sedgewick, "Fast algorithms for sorting and searching
strings").

Suffix indices are three-way partitioned on one word. The less-than and greater-than partitions are partitioned again
on the same word, and the equal partition on the next. An equal partition holds the suffixes that share a prefix, so
its total weight is the prefix count. Partitions below the minimum support are pruned. Each step is vectorised across
all partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from kinrec.llm.arrays import bounds_of


@dataclass(frozen=True)
class Suffixes:
    """Weighted suffixes: suffix ``n`` is ``words[starts[n]:starts[n] + lengths[n]]`` and occurs ``weights[n]`` times.

    Its prefixes of up to ``divided[n]`` words are split across shards, so their local counts are partial.
    """

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    weights: np.ndarray
    divided: np.ndarray


def frequent_prefixes(
    suffixes: Suffixes, min_count: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(n_words, starts, counts)`` per length for prefixes that reach ``min_count`` or span shards."""
    indices = np.arange(len(suffixes.starts))
    sizes = np.array([len(suffixes.starts)])
    for depth in range(suffixes.lengths.max(initial=0)):
        has_word = suffixes.lengths[indices] > depth
        keys = np.where(
            has_word,
            suffixes.words.take(suffixes.starts[indices] + depth, mode="clip"),
            -1,
        )
        support = np.where(
            suffixes.divided[indices] > depth,
            min_count,
            suffixes.weights[indices] * has_word,
        )
        indices, sizes = map(
            np.concatenate,
            zip(*_partition_by_key(indices, sizes, keys, support, min_count)),
        )
        if not len(sizes):
            return
        offsets = bounds_of(sizes)[:-1]
        yield depth + 1, suffixes.starts[indices[offsets]], np.add.reduceat(
            suffixes.weights[indices], offsets
        )


def _partition_by_key(
    indices: np.ndarray,
    sizes: np.ndarray,
    keys: np.ndarray,
    support: np.ndarray,
    min_count: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Quicksort contiguous partitions of the given sizes by ``keys`` and yield equal-key groups with enough support."""
    rng = np.random.default_rng(0)
    while len(sizes):
        bounds = bounds_of(sizes)
        pivot_samples = keys[bounds[:-1] + rng.integers(sizes, size=(3, len(sizes)))]
        pivots = np.repeat(np.sort(pivot_samples, axis=0)[1], sizes)
        masks = (keys < pivots, keys == pivots, keys > pivots)
        less, equal, greater = (
            _filter_by_support(mask, support, bounds, min_count) for mask in masks
        )
        yield indices[equal[0]], equal[1]
        positions, sizes = map(np.concatenate, zip(less, greater))
        indices, keys, support = indices[positions], keys[positions], support[positions]


def _filter_by_support(
    mask: np.ndarray, support: np.ndarray, bounds: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and sizes of the masked sub-partitions whose support is at least ``min_count``."""
    is_frequent = np.add.reduceat(support * mask, bounds[:-1]) >= min_count
    positions = np.flatnonzero(mask & np.repeat(is_frequent, np.diff(bounds)))
    return positions, np.diff(np.searchsorted(positions, bounds))[is_frequent]
