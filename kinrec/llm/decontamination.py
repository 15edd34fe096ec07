"""Benchmark contamination detection using SimHash over sliding windows.

Benchmark items are bucketed by length. For each bucket, a proportionally sized window slides over every document and
is fingerprinted with a 64-bit SimHash of its words, weighted by word length (Charikar, 2002). Items are indexed at
every offset, so a copy aligns with a window wherever it starts. Multi-index hashing (Norouzi, Punjani and Fleet, 2012)
finds all indexed fingerprints within the Hamming radius: at least one of the four 16-bit blocks must differ by at most
a quarter of the radius. Spans around each hit are then verified against the full item using weighted shingles.

Window widths and strides guarantee that any contiguous half of an item contains a full window. Verbatim copies are
therefore always detected, regardless of case, punctuation and whitespace, as are sufficiently similar copies that are
truncated or edited in one place. Copies with more edits are detected if a window stays within the radius, which is
likely but not guaranteed. The search requires no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    floor,
    octet_length,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from kinrec.llm.arrays import bounds_of, expand
from kinrec.llm.corpus import deduplicate_by_id, running_total, settle, select_texts
from kinrec.llm.tasks import slice_bounds, make_text_udf
from kinrec.llm.words import Words
from kinrec.params import require_count

BLOCKS, BLOCK_VALUES = 4, 2**16
CLASS_RATIO = 1.5
STRIDES_PER_HALF = 4
# Narrower windows use a small radius, since a single changed word moves their fingerprint beyond any useful radius.
LEAST_FUZZY_WIDTH = 10
# Short words are frequent and carry little signal. A window's total weight must stay below 2**16.
MAX_WORD_WEIGHT, MAX_WINDOW_WORDS = 7, 2**13
WORDS_PER_SLAB = 2**13
# Benchmark bytes to index and broadcast per corpus scan. Larger benchmarks require multiple scans.
BENCHMARK_BYTES_PER_SCAN = 2**22
MATCH = pa.struct(
    {
        "similarity": pa.float64(),
        "item_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
MATCHES = pa.list_(MATCH)

_ASCII_MARKS = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
)
_OTHER_MARKS = re.compile(r"[^\x00-\x7f\w]")
# Unicode blocks for scripts written without spaces: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f"
    "\U00020000-\U0003ffff]"
)


@dataclass(frozen=True)
class LeakParams:
    """Contamination detection settings. A document matches an item if any span reaches ``min_similarity``.

    Similarity is the cosine similarity of ``shingle_words``-word shingles, weighted by byte length. ``radius`` is the
    maximum Hamming distance between fingerprints for a candidate match.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7

    def __post_init__(self) -> None:
        require_count("shingle_words", self.shingle_words, 1)
        require_count("radius", self.radius, 0)
        if not 0 < self.min_similarity <= 1:
            raise ValueError(
                f"min_similarity must be above 0 and at most 1, got {self.min_similarity}"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, params: LeakParams = LeakParams()
) -> DataFrame:
    """Return ``(doc_id, contaminated, matches)`` for each document, given a benchmark of ``(item_id, text)``.

    ``matches`` lists the best span per matched item as ``(similarity, item_id, start, end)``, sorted by similarity and
    then item id, both descending. Equally good copies of an item resolve to the first occurrence. Offsets are in
    words, where a word is an alphanumeric sequence or a single character of a script written without spaces.

    An item shorter than a shingle is treated as one shingle. Items and documents that are null or have no words never
    match. Benchmark items are deduplicated and may have a null id; see ``kinrec.llm`` for other edge cases.
    """
    texts = select_texts(docs)
    scans = [
        settle(texts.select("doc_id", match_col.alias("matches")))
        for match_col in _build_match_columns(benchmark, params)
    ]
    results = reduce(DataFrame.union, scans)
    if len(scans) > 1:
        results = results.groupBy("doc_id").agg(
            flatten(collect_list("matches")).alias("matches")
        )
    matches = sort_array("matches", asc=False).alias("matches")
    return results.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), matches
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, params: LeakParams = LeakParams()
) -> DataFrame:
    """Return the documents with no ``find_leaks`` matches, preserving all columns."""
    clean_docs = deduplicate_by_id(docs)
    for scan_idx, match_col in enumerate(_build_match_columns(benchmark, params)):
        # Materialize between scans so that a large benchmark's indexes are not all loaded at once.
        clean_docs = (settle(clean_docs) if scan_idx else clean_docs).where(
            F.size(match_col) == 0
        )
    return clean_docs


def _build_match_columns(benchmark: DataFrame, params: LeakParams) -> Iterator[Column]:
    """Yield one expression per benchmark chunk that computes the matches for the ``text`` column."""

    def search(index: Broadcast, texts: pa.Array) -> pa.Array:
        slice_results = (
            index.value.search(texts[start:end]) for start, end in slice_bounds(texts)
        )
        return pa.array(
            [matches for result in slice_results for matches in result], MATCHES
        )

    spark = benchmark.sparkSession
    for items in _split_benchmark(benchmark):
        index = spark.sparkContext.broadcast(BenchmarkIndex(items, params))
        yield make_text_udf(spark, partial(search, index), from_arrow_type(MATCHES))(
            "text"
        )


def _split_benchmark(benchmark: DataFrame) -> Iterator[list]:
    """Yield one or more chunks of distinct items, each limited to ``BENCHMARK_BYTES_PER_SCAN`` plus one item."""
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .where("text != ''")
        .distinct()
    )
    with_sizes = items.withColumns(
        {"bytes": octet_length("text"), "hash": xxhash64("text")}
    )
    with_offsets = running_total(with_sizes, ["bytes", "hash"], "bytes", "before")
    chunks = settle(
        with_offsets.select(
            *items.columns,
            floor(col("before") / BENCHMARK_BYTES_PER_SCAN).alias("part"),
        )
    )
    for chunk_id in range((chunks.agg(F.max("part")).first()[0] or 0) + 1):
        yield [
            tuple(row)
            for row in chunks.where(col("part") == chunk_id)
            .select(*items.columns)
            .collect()
        ]


class HammingIndex:
    """Multi-index hash tables for exact Hamming radius search over 64-bit fingerprints."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // BLOCKS
        ).astype(np.uint16)
        for block in fingerprints.view(np.uint16).reshape(-1, BLOCKS).T:
            neighbors = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(neighbors, minlength=BLOCK_VALUES).astype(np.int32)
            members = (np.argsort(neighbors, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append((sizes, bounds_of(sizes).astype(np.int32), members))

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield all ``(query index, fingerprint index)`` pairs within the radius, once per matching block."""
        for block, (sizes, starts, members) in zip(
            queries.view(np.uint16).reshape(-1, BLOCKS).T, self._tables
        ):
            counts = sizes.take(block)
            query_indices = np.flatnonzero(counts > 0)
            parent_indices, offsets = expand(counts[query_indices])
            query_indices = query_indices[parent_indices]
            candidates = members[starts.take(block[query_indices]) + offsets]
            in_radius = (
                np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints[candidates]
                )
                <= self._radius
            )
            yield from zip(
                query_indices[in_radius].tolist(), candidates[in_radius].tolist()
            )


class BenchmarkIndex:
    """Index of benchmark items and their window fingerprints, bucketed by item length."""

    def __init__(self, items: list[tuple[int | None, str]], params: LeakParams) -> None:
        self._params = params
        self._item_ids = [item_id for item_id, _ in items]
        words = extract_normalized_words([text for _, text in items])
        lengths = np.diff(words.bounds)
        self._words = [
            words.values[start:end].to_pylist()
            for start, end in zip(words.bounds, words.bounds[1:])
        ]

        items_by_width, strides = defaultdict(list), {}
        for item_idx in np.flatnonzero(lengths):
            width, stride = window_shape(int(lengths[item_idx]), params.shingle_words)
            items_by_width[width].append(item_idx)
            strides[width] = min(stride, strides.get(width, stride))
        self._windows, starts = {}, {}
        for width, bucket_items in items_by_width.items():
            item_indices, offsets = expand(lengths[bucket_items] - width + 1)
            item_indices = np.array(bucket_items)[item_indices]
            self._windows[width], starts[width] = (
                strides[width],
                item_indices,
                offsets,
            ), words.bounds[item_indices] + offsets
        self._indexes = {
            width: HammingIndex(
                hashes,
                (
                    params.radius
                    if width >= LEAST_FUZZY_WIDTH
                    else min(params.radius, BLOCKS - 1)
                ),
            )
            for width, hashes in simhashes(words, starts).items()
        }

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best ``(similarity, item_id, start, end)`` per matched item for each text."""
        words = extract_normalized_words(texts.to_numpy(zero_copy_only=False))
        best_matches = [{} for _ in range(len(texts))]
        # Hits that start in the same item-length region are verified together.
        regions = {
            (text_idx, item_idx, start // len(self._words[item_idx]))
            for text_idx, item_idx, start in self._candidates(words)
        }
        for text_idx, item_idx, region in sorted(regions):
            best_similarity = best_matches[text_idx].get(item_idx, (0,))[0]
            item_len = len(self._words[item_idx])
            if best_similarity < 1:
                text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
                offset = max((region - 1) * item_len, 0)
                context = words.values[
                    text_start
                    + offset : min(text_start + (region + 3) * item_len, text_end)
                ].to_pylist()
                similarity, start, end = find_best_span(
                    self._words[item_idx], context, self._params.shingle_words
                )
                if (
                    similarity >= self._params.min_similarity
                    and similarity > best_similarity
                ):
                    best_matches[text_idx][item_idx] = (
                        similarity,
                        self._item_ids[item_idx],
                        offset + start,
                        offset + end,
                    )
        return [list(matches.values()) for matches in best_matches]

    def _candidates(self, words: Words) -> set[tuple[int, int, int]]:
        """Return ``(text index, item index, implied start word)`` for each window pair within the radius."""
        lengths = np.diff(words.bounds)
        texts_by_width = {}
        starts = {}
        for width, (stride, _, _) in self._windows.items():
            # Shift the last window back to align with the end of the text.
            text_indices, steps = expand(
                np.where(lengths < width, 0, -((width - lengths) // stride) + 1)
            )
            texts_by_width[width] = text_indices
            starts[width] = np.minimum(
                words.bounds[text_indices] + steps * stride,
                words.bounds[1:][text_indices] - width,
            )
        candidates = set()
        for width, fingerprints in simhashes(words, starts).items():
            _, item_indices, offsets = self._windows[width]
            for window, hit in self._indexes[width].search(fingerprints):
                text_idx = int(texts_by_width[width][window])
                candidates.add(
                    (
                        text_idx,
                        int(item_indices[hit]),
                        int(
                            starts[width][window]
                            - offsets[hit]
                            - words.bounds[text_idx]
                        ),
                    )
                )
        return candidates


def extract_normalized_words(texts) -> Words:
    """Tokenize texts into case-folded alphanumeric words. Scripts without spaces are tokenized per character."""

    def normalize(text: str) -> str:
        return (
            text.lower()
            if text.isascii()
            else _UNSPACED.sub(r" \g<0> ", _OTHER_MARKS.sub(" ", text.casefold()))
        )

    normalized = map(normalize, texts)
    return Words(
        pa.array(
            [text.encode().translate(_ASCII_MARKS) for text in normalized], pa.binary()
        ).view(pa.string())
    )


def window_shape(n_words: int, shingle_words: int) -> tuple[int, int]:
    """Return ``(width, stride)`` so that any half of an item, if at least a shingle long, contains a full window."""
    size = 1
    while math.ceil(size * CLASS_RATIO) <= min(n_words, MAX_WINDOW_WORDS):
        size = math.ceil(size * CLASS_RATIO)
    half = max(size // 2, min(size, shingle_words))
    width = max(half - half // STRIDES_PER_HALF, min(size, shingle_words))
    return width, half - width + 1


def simhashes(words: Words, starts: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Compute SimHash fingerprints for each window width, given start word offsets in ascending order.

    A bit is set if the words whose hashes have that bit make up over half of the window's weight. The 64 per-bit sums
    are computed from prefix sums, packed four per 64-bit integer.
    """
    weights = np.minimum(
        pc.binary_length(words.vocabulary).to_numpy(), MAX_WORD_WEIGHT
    ).astype(np.uint16)
    bits = np.unpackbits(words.vocabulary_hashes.view(np.uint8)).reshape(-1, 64)
    weighted_bits = (bits * weights[:, None]).view(np.uint64)
    cum_weights = bounds_of(weights[words.codes])
    fingerprints = {
        width: np.empty(len(offsets), np.uint64) for width, offsets in starts.items()
    }
    for chunk_start in range(0, len(words.codes) if starts else 0, WORDS_PER_SLAB):
        codes = words.codes[chunk_start : chunk_start + WORDS_PER_SLAB + max(starts)]
        prefix_sums = np.zeros((len(codes) + 1, weighted_bits.shape[1]), np.uint64)
        np.cumsum(weighted_bits.take(codes, 0), axis=0, out=prefix_sums[1:])
        for width, offsets in starts.items():
            chunk = slice(
                *np.searchsorted(offsets, [chunk_start, chunk_start + WORDS_PER_SLAB])
            )
            window_starts = offsets[chunk]
            window_ends = offsets[chunk] + width
            sums = (
                prefix_sums.take(window_ends - chunk_start, 0)
                - prefix_sums.take(window_starts - chunk_start, 0)
            ).view(np.uint16)
            thresholds = (
                (cum_weights[window_ends] - cum_weights[window_starts]) >> 1
            ).astype(np.uint16)
            fingerprints[width][chunk] = np.packbits(sums > thresholds[:, None]).view(
                np.uint64
            )
    return fingerprints


def find_best_span(
    item_words: list[bytes], words: list[bytes], width: int
) -> tuple[float, int, int]:
    """Return ``(similarity, start, end)`` for the span of ``words`` most similar to the item.

    Uses cosine similarity over bags of shingles, weighted by byte length. The best span starts at a matching shingle
    and, unless shingles repeat, at the beginning of a run of matches.
    """
    width = min(width, len(item_words))
    item_counts = Counter(_shingles(item_words, width))
    shingles = _shingles(words, width)
    match_positions = [
        pos for pos, shingle in enumerate(shingles) if shingle in item_counts
    ]
    if not match_positions:
        return 0.0, 0, 0
    starts = [
        pos
        for prev_pos, pos in zip([-2, *match_positions], match_positions)
        if pos > prev_pos + 1
    ]
    if sum(item_counts[shingles[pos]] for pos in match_positions) > len(
        {shingles[pos] for pos in match_positions}
    ):
        starts += sorted(set(match_positions) - set(starts))

    sq_weights = np.array([sum(map(len, shingle)) ** 2 for shingle in shingles], float)
    item_sq_norm = sum(
        (count * sum(map(len, shingle))) ** 2 for shingle, count in item_counts.items()
    )
    vocabulary = {}
    seen = Counter()
    codes = []
    prior_counts = []
    for shingle in shingles:
        codes.append(vocabulary.setdefault(shingle, len(vocabulary)))
        prior_counts.append(seen[shingle])
        seen[shingle] += 1
    codes = np.array(codes)
    prior_counts = np.array(prior_counts)
    dot_terms = sq_weights * [item_counts[shingle] for shingle in shingles]

    best = 0.0, 0, 0
    for start in starts:
        repeats = (
            prior_counts[start:]
            - np.bincount(codes[:start], minlength=len(vocabulary))[codes[start:]]
        )
        cosines = np.cumsum(dot_terms[start:]) / np.sqrt(
            item_sq_norm * np.cumsum(sq_weights[start:] * (2 * repeats + 1))
        )
        if cosines.max() > best[0]:
            best = float(cosines.max()), start, start + int(cosines.argmax()) + width
        if best[0] >= 1:
            break
    return best


def _shingles(words: list[bytes], width: int) -> list[tuple[bytes, ...]]:
    return list(zip(*(words[offset:] for offset in range(width))))
