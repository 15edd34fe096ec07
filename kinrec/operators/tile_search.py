"""Per-task neighbour search for ``kinrec.operators.cone_search``, matching queries (``seekers``) against targets.

Cosines are quantised to *levels*: integer multiples of the last decimal place used for ranking. A query's threshold
(``bar``, ``bar_id``) is the level and id of its lowest-ranked neighbour, so even large numbers of exact ties can be
pruned without being scored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kinrec.functions.arrays import bounds_of, expand, split_by_weight, run_bounds
from kinrec.functions.numeric import DECIMALS
from kinrec.operators.cone_tree import Cones, ConeTree

QUANTIZATION_SCALE = 10.0**DECIMALS
# Larger than the rounding error of a bound, but small enough that it rarely pushes a tie up to the next level.
FLOAT_TOLERANCE = 2e-14
ENTRIES_PER_BATCH = 2**17
CELLS_AT_ONCE = 2**19
RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["id_a", "id_b", "n_shared", "rank"], pa.int64())
    | dict.fromkeys(["sq_a", "sq_b", "dot", "level"], pa.float64())
    | {"depth": pa.int32()}
)


class _ScoredPairs(NamedTuple):
    """Scored pairs of row indices. ``owned`` marks the pairs that the current group is responsible for emitting."""

    seeker: np.ndarray
    target: np.ndarray
    n_shared: np.ndarray
    dot: np.ndarray
    level: np.ndarray
    owned: np.ndarray

    def take(self, selection: np.ndarray) -> _ScoredPairs:
        return _ScoredPairs(*(column[selection] for column in self))


def choose_tiles(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each query row once per tile whose cone bound meets its threshold, tagged with that ``tile``."""
    space = _SearchSpace(rows)
    weights = rows["weight"].fill_null(0).to_numpy()
    for queries, entries in ConeTree(space.cones(space.targets)).search(
        space.seekers, space.opens
    ):
        for start, end in split_by_weight(weights[queries], CELLS_AT_ONCE):
            tiles = rows["tile"].take(space.targets[entries[start:end]])
            yield rows.drop_columns(["seeks", "high", "tile"]).take(
                queries[start:end]
            ).append_column("tile", tiles)


def search_tile(
    rows: pa.RecordBatch, top_k: int | None, damping: float
) -> Iterator[pa.RecordBatch]:
    """Yield pairs that meet their query's threshold: its best ``depth`` if ``top_k``, else all with ``id_a < id_b``.

    A top-k search scans the targets in buckets of doubling size, each of which raises the thresholds for the next.
    The first buckets hold the vectors with the largest norms, which most often rank highest, plus a random sample, so
    few vectors in later buckets can beat any threshold. If either vector has no ``cells``, the pair is emitted based
    on its upper bound alone, with a null ``dot``.
    """
    space = _SearchSpace(rows)
    vectors = _SparseVectors(rows, damping)
    buckets = _bucket_by_norm(space, top_k) if top_k else [space.targets]
    trees = [ConeTree(space.cones(bucket)) for bucket in buckets]
    depths = rows["depth"].to_numpy()

    def build_batch(
        seeker: np.ndarray, target: np.ndarray, **columns: np.ndarray
    ) -> pa.RecordBatch:
        columns["depth"] = depths[seeker]
        for suffix, indices in (("a", seeker), ("b", target)):
            columns |= {
                f"{name}_{suffix}": rows[name].take(indices) for name in ("id", "sq")
            }
        return pa.record_batch(
            {
                f.name: columns.get(f.name, pa.nulls(len(seeker), f.type))
                for f in RESULT_SCHEMA
            }
        )

    def build_owned_batch(
        pairs: _ScoredPairs, **extra_columns: np.ndarray
    ) -> pa.RecordBatch:
        return build_batch(
            **{
                name: column[pairs.owned]
                for name, column in (pairs._asdict() | extra_columns).items()
            }
        )

    for start, end in split_by_weight(depths[space.seekers], ENTRIES_PER_BATCH):
        candidates = []
        for bucket, tree in zip(buckets, trees):
            n_unsorted = 0
            for queries, entries in tree.search(space.seekers[start:end], space.opens):
                targets = bucket[entries]
                eligible = (np.not_equal if top_k else np.less)(
                    space.id[queries], space.id[targets]
                )
                has_cells = vectors.listed[queries] & vectors.listed[targets]
                if not has_cells.all():
                    yield build_batch(
                        queries[eligible & ~has_cells], targets[eligible & ~has_cells]
                    )
                for pairs in vectors.score(
                    queries[eligible & has_cells], targets[eligible & has_cells]
                ):
                    pairs = pairs.take(
                        space.admits(pairs.seeker, pairs.level, space.id[pairs.target])
                    )
                    if top_k:
                        candidates.append(pairs)
                        n_unsorted += len(pairs.seeker)
                    else:
                        yield build_owned_batch(pairs)
                if n_unsorted > 2 * ENTRIES_PER_BATCH:
                    candidates = [space.keep_best(candidates, depths)]
                    n_unsorted = 0
            if n_unsorted:
                candidates = [space.keep_best(candidates, depths)]
        for pairs in candidates:
            yield build_owned_batch(
                pairs, rank=expand(np.diff(run_bounds(pairs.seeker)))[1] + 1
            )


def quantize_cosine(cosine: np.ndarray) -> np.ndarray:
    """Cosines as whole numbers, rounded exactly as ``kinrec.functions.numeric.rounded`` does it."""
    return np.rint(cosine * QUANTIZATION_SCALE * (1 + sys.float_info.epsilon))


class _SearchSpace:
    """The points and pruning thresholds of a task's rows. Dimensions that are zero in every row are dropped."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        is_query = rows["seeks"].to_numpy(zero_copy_only=False)
        self.seekers = np.flatnonzero(is_query)
        self.targets = np.flatnonzero(~is_query)
        self.id, self.clan, self.length = (
            rows[name].to_numpy() for name in ("id", "clan", "length")
        )
        self.bar, self.bar_id = (
            rows[name].fill_null(0).to_numpy().copy() for name in ("bar", "bar_id")
        )
        low = rows["direction"].flatten().to_numpy().reshape(len(rows), -1)
        high = low.copy()
        if "high" in rows.column_names:
            high[self.targets] = (
                rows["high"].flatten().to_numpy().reshape(len(self.targets), -1)
            )
        active_dims = low.any(axis=0) | high.any(axis=0)
        self.direction, self.high = (
            np.ascontiguousarray(corner[:, active_dims]) for corner in (low, high)
        )

    def cones(self, indices: np.ndarray) -> Cones:
        return Cones(self.direction, self.high, self.length, self.id, self.clan).take(
            indices
        )

    def opens(self, query: np.ndarray, cones: Cones) -> np.ndarray:
        """Return a mask of the cones that may contain a neighbour of the corresponding query."""
        bound = cones.bound(
            self.direction.take(query, axis=0),
            self.length[query],
            self.bar[query] / QUANTIZATION_SCALE,
        )
        allowed = (cones.clan == 0) | (cones.clan != self.clan[query])
        return allowed & self.admits(
            query, quantize_cosine(bound + FLOAT_TOLERANCE), cones.id
        )

    def admits(
        self, query: np.ndarray, levels: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        thresholds = self.bar[query]
        return (levels > thresholds) | (levels == thresholds) & (
            ids <= self.bar_id[query]
        )

    def keep_best(
        self, batches: list[_ScoredPairs], depths: np.ndarray
    ) -> _ScoredPairs:
        """Keep each query's top ``depth`` pairs and, if it has that many, raise its threshold to the last one."""
        pairs = _ScoredPairs(*map(np.concatenate, zip(*batches)))
        order = np.lexsort((self.id[pairs.target], -pairs.level, pairs.seeker))
        slots_left = (
            depths[pairs.seeker[order]]
            - expand(np.diff(run_bounds(pairs.seeker[order])))[1]
        )
        cutoff = pairs.take(order[slots_left == 1])
        self.bar[cutoff.seeker], self.bar_id[cutoff.seeker] = (
            cutoff.level,
            self.id[cutoff.target],
        )
        return pairs.take(order[slots_left > 0])


class _SparseVectors:
    """Sparse vectors built from the ``cells`` of a task's rows, used to compute exact dot products."""

    def __init__(self, rows: pa.RecordBatch, damping: float) -> None:
        self._damping = damping
        self._sq = rows["sq"].to_numpy()
        self._n_bounded = rows["n_bounded"].to_numpy()
        self._sizes = rows["cells"].value_lengths().fill_null(0).to_numpy()
        self._starts, self.listed = bounds_of(self._sizes), self._sizes > 0
        features, values, scores = rows["cells"].flatten().flatten()
        self._products = CellValues(values, scores).products
        self._codes = features.dictionary_encode().indices.to_numpy()
        keys = expand(self._sizes)[0] * len(self._codes) + self._codes
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def score(self, queries: np.ndarray, targets: np.ndarray) -> Iterator[_ScoredPairs]:
        """Score the given pairs in batches, yielding those that share at least one feature."""
        for start, end in split_by_weight(self._sizes[queries], CELLS_AT_ONCE):
            query = queries[start:end]
            target = targets[start:end]
            pair, offset = expand(self._sizes[query])
            cell = self._starts[query][pair] + offset
            keys = target[pair] * len(self._codes) + self._codes[cell]
            pos = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
            shared = self._keys[pos] == keys
            pair, offset = pair[shared], offset[shared]
            n_shared = np.bincount(pair, minlength=len(query))
            dot = np.bincount(
                pair,
                self._products(cell[shared], self._by_key[pos[shared]]),
                len(query),
            ).astype(float)
            owned = (
                np.bincount(
                    pair[offset >= self._n_bounded[query][pair]], minlength=len(query)
                )
                == 0
            )
            cosine = dot / np.sqrt(self._sq[query] * self._sq[target])
            if self._damping:
                cosine *= n_shared / (n_shared + self._damping)
            yield _ScoredPairs(
                query, target, n_shared, dot, quantize_cosine(cosine), owned
            ).take(n_shared > 0)


class CellValues:
    """The ``value`` and ``scores`` columns of a batch of cells."""

    def __init__(self, values: pa.Array, scores: pa.ListArray) -> None:
        self._values = values.to_numpy()
        self._scores = scores.flatten().to_numpy()
        self.n_scores = scores.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        self._score_starts = bounds_of(self.n_scores)

    def products(self, cells_a: np.ndarray, cells_b: np.ndarray) -> np.ndarray:
        """Compute ``kinrec.operators.vectors.cell_product`` in NumPy, summing each cell pair's distinct products."""
        products = self._values[cells_a] * self._values[cells_b]
        counts = self.n_scores[cells_a] * self.n_scores[cells_b]
        multi_score_pairs = np.flatnonzero(counts)
        for start, end in split_by_weight(counts[multi_score_pairs], CELLS_AT_ONCE):
            batch = multi_score_pairs[start:end]
            pair, offset = expand(counts[batch])
            a, b = cells_a[batch][pair], cells_b[batch][pair]
            offset_a, offset_b = np.divmod(offset, self.n_scores[b])
            terms = (
                self._scores[self._score_starts[a] + offset_a]
                * self._scores[self._score_starts[b] + offset_b]
            )
            terms = terms[np.lexsort((terms, pair))]
            distinct = run_bounds(pair, terms)[:-1]
            products[batch] = np.bincount(pair[distinct], terms[distinct])
        return products


def _bucket_by_norm(space: _SearchSpace, top_k: int) -> list[np.ndarray]:
    by_norm = space.targets[
        np.lexsort((space.id[space.targets], -space.length[space.targets]))
    ]
    ranks = np.minimum(
        np.arange(len(by_norm)), np.random.default_rng(0).permutation(len(by_norm))
    )
    bucket_ids = np.searchsorted(
        (top_k + 1) * 2 ** np.arange(32.0), ranks, side="right"
    )
    return [by_norm[bucket_ids == bucket_id] for bucket_id in np.unique(bucket_ids)]
