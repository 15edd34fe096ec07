"""Array routines for ``suffix_dedup``: sparse suffix arrays that cover every window of ``width`` bytes.

One position is sampled from each window based only on its bytes (the mod-minimizer of Groot Koerkamp and Pibiri,
2024), so equal windows select the same suffix and adjacent windows usually do too. For 50-byte windows, about one
suffix in sixteen is kept. A suffix is stored by value as a fixed-size *key*: the suffix bytes its windows cover, the
preceding bytes they cover, and the offsets back to the starts of its first and last windows. Keys sort in suffix
order. Suffixes with a window in common share their first ``seed`` bytes and therefore sort together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kinrec.llm.arrays import GOLDEN, among, expand, mix, run_bounds, sliding_min

SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])
MIN_WIDTH, MAX_WIDTH = 8, 255
# Positions within a slab must fit in 16 bits.
WINDOWS_PER_SLAB = 60_000
KEYS_PER_BATCH = 2_000


class SuffixFormat:
    """Key format for one window width.

    An *entry* is a key that occurs ``times`` times in a document, ``step`` bytes apart.
    """

    def __init__(self, width: int) -> None:
        if not MIN_WIDTH <= width <= MAX_WIDTH:
            raise ValueError(
                f"the match length must be from {MIN_WIDTH} to {MAX_WIDTH} bytes, got {width}"
            )
        self.width, self._probe = width, 5 - width % 2
        self._choices = (width + 1 - self._probe) // 2
        self._lead = self._choices - 1
        self.seed = np.dtype(f"S{width - self._lead}")
        self.key = np.dtype(f"S{width + self._lead + 2}")
        self.entry = np.dtype(
            [
                ("key", self.key),
                ("doc_id", "<i8"),
                ("at", "<i4"),
                ("step", "<i4"),
                ("times", "<i4"),
            ]
        )

    def sample(
        self, data: np.ndarray, bounds: np.ndarray, doc_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield entries for the documents delimited by ``bounds`` in ``data``, one slab of windows at a time."""
        for offset in range(0, len(data) - self.width + 1, WINDOWS_PER_SLAB):
            slab = data[offset : offset + WINDOWS_PER_SLAB + self.width - 1]
            padded = np.concatenate(
                [np.zeros(self._lead, np.uint8), slab, np.zeros(self.width, np.uint8)]
            )
            minimizers = self._picks(padded[self._lead :], len(slab))

            # Also split runs where windows start or stop crossing a document boundary.
            slab_bounds = (
                bounds[slice(*np.searchsorted(bounds, [offset, offset + len(slab)]))]
                - offset
            )
            split_points = np.concatenate(
                [slab_bounds, slab_bounds - self.width + 1]
            ).clip(0, len(minimizers))
            is_boundary = np.concatenate(
                [[True], minimizers[1:] != minimizers[:-1], [True]]
            )
            is_boundary[split_points] = True
            runs = np.flatnonzero(is_boundary)
            doc_idx = np.searchsorted(bounds, offset + runs[:-1], side="right") - 1
            within_doc = offset + runs[:-1] + self.width <= bounds[doc_idx + 1]
            first = runs[:-1][within_doc]
            last = runs[1:][within_doc] - 1
            doc_idx = doc_idx[within_doc]

            pos = minimizers[first].astype(np.int64)
            context = sliding_window_view(padded, self._lead + self.width)[pos]
            entries = np.zeros(len(pos), self.entry)
            entries["key"] = self._keys(
                context[:, self._lead :],
                context[:, : self._lead],
                pos - first,
                pos - last,
            )
            entries["doc_id"], entries["at"], entries["times"] = (
                doc_ids[doc_idx],
                offset + pos - bounds[doc_idx],
                1,
            )
            yield entries

    def windows(self, entries: np.ndarray) -> np.ndarray:
        """Explode entries into one entry per window. The resulting keys are equal if and only if the windows are."""
        entry_idx, keys = self._window_keys(entries["key"])
        window_entries = entries.take(entry_idx)
        window_entries["key"] = keys
        return window_entries

    def spans(self, entries: np.ndarray) -> np.ndarray:
        """Return the byte spans covered by the entries' windows."""
        max_offset, min_offset = (
            _as_byte_matrix(entries["key"])[:, -2:].astype(np.int32).T
        )
        start = entries["at"] - max_offset
        end = entries["at"] - min_offset + self.width
        is_contiguous = entries["step"] <= end - start
        end += is_contiguous * entries["step"] * (entries["times"] - 1)
        entry_idx, repeat_idx = expand(np.where(is_contiguous, 1, entries["times"]))
        spans = np.empty(len(entry_idx), SPAN_DTYPE)
        shift = repeat_idx * entries["step"][entry_idx]
        spans["doc_id"] = entries["doc_id"][entry_idx]
        spans["start"], spans["end"] = start[entry_idx] + shift, end[entry_idx] + shift
        return spans

    def merge_scan(
        self, entries: np.ndarray, levels: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan a sorted batch against sorted levels and return the new keys and the duplicate spans.

        A window is a duplicate if it occurs in a level or in a document with a smaller id in the batch. Equal keys
        match all their windows at once. Only suffixes sharing a seed with a different key are compared per window.
        """
        seeds = entries["key"].astype(self.seed)
        candidates = merge(
            [level[among(level.astype(self.seed), seeds)] for level in levels], self.key
        )
        is_duplicate = flag_duplicate_entries(entries) | among(
            entries["key"], candidates
        )
        new_entries, seeds = entries[~is_duplicate], seeds[~is_duplicate]

        seed_counts = np.diff(run_bounds(seeds))
        has_shared_seed = np.repeat(seed_counts > 1, seed_counts) | among(
            seeds, candidates.astype(self.seed)
        )
        candidates = candidates[among(candidates.astype(self.seed), seeds)]
        windows = sort_by_suffix(self.windows(new_entries[has_shared_seed]))
        bounds = run_bounds(windows["key"])
        distinct_keys = windows["key"][bounds[:-1]]
        in_levels = np.zeros(len(bounds) - 1, bool)
        for start in range(0, len(candidates), KEYS_PER_BATCH):
            _, candidate_windows = self._window_keys(
                candidates[start : start + KEYS_PER_BATCH]
            )
            in_levels[
                np.searchsorted(
                    distinct_keys,
                    candidate_windows[among(candidate_windows, distinct_keys)],
                )
            ] = True
        is_duplicate_window = flag_duplicate_entries(windows) | np.repeat(
            in_levels, np.diff(bounds)
        )
        spans = np.concatenate(
            [
                self.spans(entries[is_duplicate]),
                self.spans(windows[is_duplicate_window]),
            ]
        )
        return new_entries["key"][run_bounds(new_entries["key"])[:-1]], spans

    def _picks(self, padded: np.ndarray, length: int) -> np.ndarray:
        """Locate each window's mod-minimizer: the offset of its lowest-ranked n-gram, modulo the number of choices."""
        n_ngrams = length - self._probe + 1
        ngrams = np.ndarray(n_ngrams, "<u8", padded, strides=(1,)) << 8 * (
            8 - self._probe
        )
        ranks = (ngrams * GOLDEN >> 32).astype(np.uint32) & 0xFFFF0000 | np.arange(
            n_ngrams, dtype=np.uint32
        )
        argmin = sliding_min(ranks, 2 * self._choices).astype(np.uint16)
        return argmin - (
            argmin - np.arange(len(argmin), dtype=np.uint16) >= self._choices
        ) * np.uint16(self._choices)

    def _keys(
        self,
        suffix: np.ndarray,
        prefix: np.ndarray,
        max_offset: np.ndarray,
        min_offset: np.ndarray,
    ) -> np.ndarray:
        """Build keys for the windows starting ``min_offset`` to ``max_offset`` bytes before each suffix.

        Bytes outside those windows are zeroed.
        """
        offsets = np.arange(self._choices)[:, None]
        keys = np.empty((len(suffix), self.key.itemsize), np.uint8)
        keys[:, : self.width] = suffix * (
            np.arange(self.width) < self.width - offsets
        ).view(np.uint8).take(min_offset, 0)
        keys[:, self.width : -2] = prefix * (
            np.arange(self._lead) >= self._lead - offsets
        ).view(np.uint8).take(max_offset, 0)
        keys[:, -2], keys[:, -1] = max_offset, min_offset
        return keys.view(self.key).ravel()

    def _window_keys(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key_bytes = _as_byte_matrix(keys)
        key_idx, window_idx = expand(
            key_bytes[:, -2].astype(np.int64) - key_bytes[:, -1] + 1
        )
        key_bytes = key_bytes.take(key_idx, 0)
        offsets = key_bytes[:, -1] + window_idx
        return key_idx, self._keys(
            key_bytes[:, : self.width], key_bytes[:, self.width : -2], offsets, offsets
        )


def sort_by_suffix(entries: np.ndarray) -> np.ndarray:
    """Sort entries by key. The sort is stable and merges runs that are already sorted."""
    return entries.take(np.argsort(entries["key"], kind="stable"))


def merge(arrays: list[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Merge sorted arrays of keys into one."""
    merged = np.concatenate([np.empty(0, dtype), *arrays])
    merged.sort(kind="stable")
    return merged


def flag_duplicate_entries(entries: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted entries whose key also occurs with a smaller document id."""
    bounds = run_bounds(entries["key"])
    return entries["doc_id"] > np.repeat(
        np.minimum.reduceat(entries["doc_id"], bounds[:-1]), np.diff(bounds)
    )


def compress_periodic_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode sorted single-occurrence entries that recur at a fixed step in a document, as in periodic text.

    Returns the start index of each run and the compressed entries.
    """
    gaps = np.diff(entries["at"], prepend=0)
    gaps[run_bounds(entries["key"], entries["doc_id"], entries["times"])[:-1]] = 0
    gaps[entries["times"] > 1] = 0
    prev_gaps = np.roll(gaps, 1)
    run_starts = np.flatnonzero((gaps <= 0) | (prev_gaps > 0) & (gaps != prev_gaps))
    compressed = entries.take(run_starts)
    run_lengths = np.diff(run_starts, append=len(entries))
    compressed["times"] *= run_lengths
    compressed["step"] = np.where(
        run_lengths > 1, gaps.take(run_starts + 1, mode="clip"), compressed["step"]
    )
    return run_starts, compressed


def compute_shard_hashes(strings: np.ndarray) -> np.ndarray:
    """Compute 64-bit hashes of fixed-size strings. They are only used for sharding, so collisions are harmless."""
    words = strings.astype(f"S{-(-strings.itemsize // 8) * 8}")
    words = words.view("<u8").reshape(len(strings), words.itemsize // 8)
    return mix(words @ (mix(np.arange(words.shape[1], dtype=np.uint64)) | 1))


def _as_byte_matrix(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys).view(np.uint8).reshape(len(keys), keys.itemsize)
