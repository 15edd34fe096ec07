"""Branch-and-bound search for large inner products, over all coordinates at once.

A *cone* encloses a set of points using the bounding box of their directions and their maximum norm. No inner product
with an enclosed point can exceed the cone's upper bound, so a query visits only cones whose bound reaches its threshold
(based on Ram and Gray, "Maximum inner-product search using cone trees"). Since a single point is also a cone, the same
tree can index either the members of a tile or the tiles of a large group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from kinrec.functions.arrays import expand

LEAF_SIZE = 4
PAIRS_PER_BATCH = 2**14
MIN_COSINE = 1e-3


class Cones(NamedTuple):
    """One cone per row, with its minimum ``id`` and its points' exclusion key ``clan`` if they share one, else 0."""

    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    id: np.ndarray
    clan: np.ndarray

    def take(self, indices: np.ndarray) -> Cones:
        """Return the cones at the given row indices."""
        return Cones(*(column.take(indices, axis=0) for column in self))

    def merged(self, offsets: np.ndarray) -> Cones:
        """Return one enclosing cone for each contiguous range of rows, given the start offsets."""
        min_key, max_key = (
            ufunc.reduceat(self.clan, offsets) for ufunc in (np.minimum, np.maximum)
        )
        reductions = zip((np.minimum, np.maximum, np.maximum, np.minimum), self)
        return Cones(
            *(ufunc.reduceat(column, offsets) for ufunc, column in reductions),
            min_key * (min_key == max_key),
        )

    def bound(
        self, directions: np.ndarray, norms: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the inner product of each query with its cone, tightest at ``thresholds``.

        For unit vectors u and any c > 0, q.u equals q.u - c (u.u - 1) / 2, and the maximum of that over a box is at
        q / c, clipped to the box. A c near 1 gives the distance to the box, and one near 0 its best corner.
        """
        norm_product = norms * self.length
        cosine = np.clip(
            np.divide(
                thresholds,
                norm_product,
                out=np.ones(len(norm_product)),
                where=norm_product > 0,
            ),
            MIN_COSINE,
            1.0,
        )
        maximizer = np.minimum(
            np.maximum(directions / cosine[:, None], self.low), self.high
        )
        relaxed = (
            np.einsum("ij,ij->i", maximizer, directions)
            - cosine * (np.einsum("ij,ij->i", maximizer, maximizer) - 1) / 2
        )
        return norm_product * np.clip(relaxed, 0.0, 1.0)


class ConeTree:
    """A bounding hierarchy over one or more cones. Each node is bisected along its widest dimension, or by norm."""

    def __init__(self, entries: Cones) -> None:
        size = len(entries.id)
        depth = ((size - 1) // LEAF_SIZE).bit_length()
        centres = np.column_stack([(entries.low + entries.high) / 2, -entries.length])
        self._order = np.argsort(entries.id)
        for level in range(depth):
            bounds = _bisection_bounds(size, level)
            sorted_centres = centres[self._order]
            widths = np.maximum.reduceat(
                sorted_centres, bounds[:-1]
            ) - np.minimum.reduceat(sorted_centres, bounds[:-1])
            nodes = np.repeat(np.arange(2**level), np.diff(bounds))
            self._order = self._order[
                np.lexsort(
                    (
                        sorted_centres[np.arange(size), widths.argmax(axis=1)[nodes]],
                        nodes,
                    )
                )
            ]

        self._levels = [entries.take(self._order)]
        self._children = []
        for level in range(depth, -1, -2):
            self._children.insert(0, _bisection_bounds(len(self._levels[0].id), level))
            self._levels.insert(0, self._levels[0].merged(self._children[0][:-1]))

    def search(
        self,
        queries: np.ndarray,
        should_visit: Callable[[np.ndarray, Cones], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of ``(queries, entries)`` for which ``should_visit`` accepts every cone on the path."""
        roots = np.arange(len(self._levels[0].id))
        stack = [(0, np.repeat(queries, len(roots)), np.tile(roots, len(queries)))]
        while stack:
            level, query_idx, nodes = stack.pop()
            if len(query_idx) > PAIRS_PER_BATCH:
                stack.append(
                    (level, query_idx[PAIRS_PER_BATCH:], nodes[PAIRS_PER_BATCH:])
                )
                query_idx = query_idx[:PAIRS_PER_BATCH]
                nodes = nodes[:PAIRS_PER_BATCH]
            visit_mask = should_visit(query_idx, self._levels[level].take(nodes))
            query_idx = query_idx[visit_mask]
            nodes = nodes[visit_mask]
            if len(query_idx) and level == len(self._children):
                yield query_idx, self._order[nodes]
            elif len(query_idx):
                first_child = self._children[level][nodes]
                parents, offsets = expand(
                    self._children[level][nodes + 1] - first_child
                )
                stack.append(
                    (level + 1, query_idx[parents], first_child[parents] + offsets)
                )


def _bisection_bounds(size: int, depth: int) -> np.ndarray:
    """Return the partition boundaries after bisecting ``size`` rows ``depth`` times."""
    return np.arange(2**depth + 1) * size >> depth
