"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

The Hamming distance between similar sets has a bound that depends on the size of the smaller set. Set sizes are grouped
into *bands*. For each band, the shingle domain is split into partitions, and each partition into ``CELLS`` cells. A
signature hashes a set's elements in all but one cell of a partition, with one signature per omitted cell. Two sets
share ``CELLS`` signatures for a partition in which they agree, and one for a partition with a single difference.
Each band has enough partitions that similar sets cannot have two differences in all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinrec.llm.arrays import bounds_of, expand, mix
from kinrec.llm.words import Words, hash_ngrams
from kinrec.params import require_count

CELLS = 3
# Exclusive upper bound on the Hamming distance in the lowest band. It doubles with each band.
FIRST_BAND = 8
# The band number is packed into these signature bits to avoid shuffling an extra column.
BAND_MASK = 2**6 - 1
# Half a partition per difference would guarantee one shared signature. The extra partitions guarantee several.
PARTITIONS_PER_DIFFERENCE = 0.55
SPARE_PARTITIONS = 3


@dataclass(frozen=True)
class JaccardParams:
    """Similarity parameters. Documents match if the Jaccard similarity of their shingles is at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        require_count("shingle_words", self.shingle_words, 1)
        require_count("percent", self.percent, 1)
        if self.percent > 100:
            raise ValueError(f"percent must be at most 100, got {self.percent}")

    def links(self, overlap, size_sum):
        """Return whether two sets match, given their overlap and summed sizes. Accepts integer arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * size_sum

    def max_difference(self, size: int) -> int:
        """Return the maximum Hamming distance between a set of this size and a matching set."""
        return size * (100 - self.percent) // self.percent

    def signatures_per_shingle(self) -> float:
        """Estimate the number of signatures per shingle for large sets."""
        return (
            2 * CELLS * PARTITIONS_PER_DIFFERENCE * (100 - self.percent) / self.percent
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct word n-gram hashes of each text, after lowercasing ASCII letters.

    A text with fewer than ``shingle_words`` words has a single shingle, and a text with no words has none.
    """
    words = Words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, shingle_words)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start <= shingle_words:
            yield hash_ngrams(word_hashes[start:end], max(end - start, 1))
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - shingle_words + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]


def bands(size: int, params: JaccardParams) -> Iterator[tuple[int, int, int]]:
    """Yield ``(band, n_partitions, min_shared_signatures)`` for each band in which a set of this size can match.

    A pair is compared in the band of its smaller set.
    """
    min_size = -(-size * params.percent // 100)
    min_band, max_band = (
        (params.max_difference(n) // FIRST_BAND).bit_length() for n in (min_size, size)
    )
    for band in range(min_band, max_band + 1):
        n_partitions = (
            math.ceil((FIRST_BAND << band) * PARTITIONS_PER_DIFFERENCE)
            + SPARE_PARTITIONS
        )
        max_diffs = min(params.max_difference(size), (FIRST_BAND << band) - 1)
        # The first difference in a partition changes all but one of its signatures; a second can change the last one.
        first_diffs = min(max_diffs, n_partitions)
        yield band, n_partitions, CELLS * n_partitions - (CELLS - 1) * first_diffs - (
            max_diffs - first_diffs
        )


def required_signature_counts(
    doc_ids: np.ndarray, sizes: Iterable[int], params: JaccardParams
) -> dict[str, np.ndarray]:
    """Return the columns ``doc_id``, ``band`` and ``needed``, the minimum number of signatures a match must share."""
    doc_idx, band_ids, _, min_shared = _explode_bands(sizes, params)
    return {"doc_id": doc_ids[doc_idx], "band": band_ids, "needed": min_shared}


def signatures(
    doc_ids: np.ndarray, sets: list[np.ndarray], params: JaccardParams
) -> dict[str, np.ndarray]:
    """Compute the signatures of the given sets and return them as ``key`` and ``doc_id`` columns."""
    doc_idx, band_ids, n_partitions, _ = _explode_bands(map(len, sets), params)
    sizes = np.array([len(sets[i]) for i in doc_idx])
    shingles = np.concatenate([sets[i] for i in doc_idx])
    n_cells = CELLS * n_partitions

    # Each cell covers a hash range, and the sum of its hashes serves as a checksum of its contents.
    cells = (shingles >> 33).astype(np.int64) * np.repeat(n_cells, sizes) >> 31
    cell_sums = np.zeros(n_cells.sum(), np.uint64)
    np.add.at(cell_sums, np.repeat(bounds_of(n_cells)[:-1], sizes) + cells, shingles)
    subset_sums = (
        np.repeat(sum(cell_sums[cell::CELLS] for cell in range(CELLS)), CELLS)
        - cell_sums
    )

    row_idx, cell_idx = expand(n_cells)
    hashes = (
        subset_sums + mix((n_partitions[row_idx] << 32 | cell_idx).view(np.uint64))
    ).view(np.int64)
    return {
        "key": hashes & ~BAND_MASK | band_ids[row_idx],
        "doc_id": doc_ids[doc_idx][row_idx],
    }


def _explode_bands(sizes: Iterable[int], params: JaccardParams) -> np.ndarray:
    """Return four columns with one entry per set and band: the set index and the three values from ``bands``."""
    rows = [(i, *band) for i, size in enumerate(sizes) for band in bands(size, params)]
    return np.array(rows, np.int64).reshape(-1, 4).T
