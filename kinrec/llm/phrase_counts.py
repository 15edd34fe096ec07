"""Exact counts of all frequent phrases in a corpus, per language.

Texts are ASCII-lowercased and split into *segments* at ``.,;:!?`` and line breaks, then into words at spaces and tabs.
Every word starts a suffix that runs to the end of its segment, up to ``max_words``. Identical suffixes are aggregated
on the map side, then partitioned by their leading words into shards of bounded size, so each shard can count its
phrases independently and prune the rare ones (``kinrec.llm.multikey``). Words are compared as bytes; hashes are used
only for partitioning.

A phrase that would fill much of a shard is *hot*. Suffixes that start with it are partitioned on one more word, or
salted if there is none, and its partial counts are summed across shards. Hot phrases are detected by sampling, which
affects only the skew between shards, never the counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit
from xxhash import xxh3_64_intdigest

from kinrec.llm.arrays import among, bounds_of, expand, mix, run_bounds
from kinrec.llm.corpus import deduplicate_by_id, settle
from kinrec.llm.multikey import Suffixes, frequent_prefixes
from kinrec.llm.tasks import (
    Batches,
    binary_column,
    map_batches,
    map_groups,
    text_slices,
    utf8_buffers,
)
from kinrec.params import require_count
from kinrec.sources.scratch import release

UNDETERMINED = "und"
BLANKS, PIECE_ENDS = b" \t", b".,;:!?\n\v\f\r"
SPACE = BLANKS[0]
IN_WORD = ~np.isin(np.arange(256), list(BLANKS + PIECE_ENDS))
ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))

SUFFIXES_PER_SHARD = 2**19
SHARDS_PER_TASK = 4
SAMPLES_PER_SHARD = 512
HOT_SAMPLES = 64
# Caps the broadcast size, at 8 bytes per phrase. Any excluded phrase starts fewer than max_words in this many suffixes.
MAX_HOT_PHRASES = 2**22
BLOCK_TYPES = {"lengths": np.uint8, "divided": np.uint8, "weights": np.int32}


def frequent_phrases(
    docs: DataFrame, max_words: int = 5, min_count: int = 100
) -> DataFrame:
    """Return ``(lang, phrase, n_words, count)`` for phrases of up to ``max_words`` seen at least ``min_count`` times.

    The words of a phrase are joined by single spaces, and overlapping occurrences are all counted. The empty phrase
    holds the total word count of its language. A null ``lang`` defaults to ``und``, and null or empty texts contribute
    nothing. Each text is processed by a single task, regardless of length. Rows are deduplicated by id, keeping the
    greatest text. Rows with a null id and extra columns are ignored. Empty input gives an empty result.
    """
    require_count("min_count", min_count, 1)
    if max_words not in range(1, 256):
        raise ValueError(f"max_words must be from 1 to 255, got {max_words}")
    sc = docs.sparkSession.sparkContext
    filled_cols = coalesce("text", lit("")).alias("text"), coalesce(
        "lang", lit(UNDETERMINED)
    ).alias("lang")
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), *filled_cols))

    hot_hashes, n_shards = _plan_shards(texts, max_words)
    n_tasks = max(math.ceil(n_shards / SHARDS_PER_TASK), sc.defaultParallelism)
    hot_hashes_bc, n_shards = sc.broadcast(hot_hashes), n_tasks * SHARDS_PER_TASK

    def shard_suffixes(batches: Batches) -> Batches:
        for text_batch in _slice_by_language(batches, max_words):
            yield text_batch.blocks(
                hot_hashes_bc.value, n_shards, TaskContext.get().partitionId()
            )

    block_schema = "shard int, lang string, words binary, " + ", ".join(
        f"{name} binary" for name in BLOCK_TYPES
    )
    blocks = map_batches(texts, shard_suffixes, block_schema).repartitionById(
        n_tasks, "shard"
    )
    count_schema = "lang string, phrase string, n_words int, count long"
    partial_counts = map_groups(
        blocks,
        ["shard", "lang"],
        lambda shard: _count_shard(shard, min_count),
        count_schema,
    )
    totals = partial_counts.groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    return settle(totals.filter(col("count") >= min_count))


def _plan_shards(texts: DataFrame, max_words: int) -> tuple[np.ndarray, int]:
    """Sample the suffixes and return the sorted hot phrase hashes and the estimated number of shards needed."""
    rate = min(SAMPLES_PER_SHARD / SUFFIXES_PER_SHARD, 1.0)

    def sample_prefixes(batches: Batches) -> Batches:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for text_batch in _slice_by_language(batches, max_words):
            starts = rng.integers(
                len(text_batch.lengths),
                size=rng.binomial(len(text_batch.lengths), rate),
            )
            hashes = np.repeat(text_batch.root, len(starts))
            for depth in range(max_words):
                has_word = text_batch.lengths[starts] > depth
                starts = starts[has_word]
                hashes = mix(
                    hashes[has_word]
                    + _hash_words(text_batch.words.take(starts + depth))
                )
                yield pa.record_batch(
                    {
                        "hash": hashes.view(np.int64),
                        "depth": np.full(len(starts), depth, np.int32),
                    }
                )

    sample = settle(
        map_batches(texts, sample_prefixes, "hash long, depth int")
        .groupBy("hash", "depth")
        .count()
    )
    hot_phrases = sample.filter(col("count") >= HOT_SAMPLES).orderBy(
        desc("count"), "depth", "hash"
    )
    hashes = (
        hot_phrases.limit(MAX_HOT_PHRASES).select("hash").toArrow()["hash"].to_numpy()
    )
    n_sampled = sample.filter("depth = 0").agg(F.sum("count")).first()[0] or 0
    release(sample)
    return np.sort(hashes.view(np.uint64)), math.ceil(n_sampled / SAMPLES_PER_SHARD)


def _slice_by_language(batches: Batches, max_words: int) -> Iterator[_TextBatch]:
    """Yield single-language batches of documents, skipping batches that contain no words."""
    for batch in batches:
        sorted_batch = batch.sort_by("lang")
        bounds = run_bounds(
            pc.dictionary_encode(sorted_batch["lang"]).indices.to_numpy()
        )
        for start, end in zip(bounds, bounds[1:]):
            for _, texts in text_slices([sorted_batch[start:end]]):
                text_batch = _TextBatch(
                    texts, sorted_batch["lang"][start].as_py(), max_words
                )
                if len(text_batch.words):
                    yield text_batch


class _TextBatch:
    """Texts in one language, stored as space-terminated ``words`` and the ``lengths`` of the suffixes they start."""

    def __init__(self, texts: pa.Array, lang: str, max_words: int) -> None:
        self.lang = lang
        self.root = np.uint64(xxh3_64_intdigest(lang.encode()))
        data, _ = utf8_buffers(
            pc.binary_join_element_wise(pc.ascii_lower(texts), "", "\n")
        )
        in_word = IN_WORD[data]
        word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = word_bounds[::2], word_bounds[1::2]
        delimited = data.copy()
        delimited[ends], in_word[ends] = SPACE, True
        self.words = binary_column(delimited[in_word], bounds_of(ends - starts + 1))
        segment_ends = np.searchsorted(starts, np.flatnonzero(ENDS_PIECE[data]))
        remaining = np.repeat(
            segment_ends, np.diff(segment_ends, prepend=0)
        ) - np.arange(len(starts))
        self.lengths = np.minimum(remaining, max_words)

    def blocks(
        self, hot_hashes: np.ndarray, n_shards: int, salt: int
    ) -> pa.RecordBatch:
        """Pack the distinct suffixes into one row per shard, with concatenated words and the ``BLOCK_TYPES`` arrays.

        ``salt`` must not depend on row order within a task, or a retried task would partition its output differently.
        """
        shard_keys, hot_depths = self._routes(hot_hashes, salt)
        starts = np.arange(len(self.lengths))
        encoded = pc.dictionary_encode(
            _extract_phrases(self.words, starts, self.lengths)
        )
        codes = encoded.indices.to_numpy()
        distinct_starts = np.empty(len(encoded.dictionary), np.int64)
        distinct_starts[codes] = starts
        shards = (shard_keys[distinct_starts] % n_shards).astype(
            np.min_scalar_type(n_shards)
        )
        order = np.argsort(shards, kind="stable")
        bounds = run_bounds(shards[order])
        indices = distinct_starts[order]

        data, offsets = utf8_buffers(encoded.dictionary.take(order))
        cols = {
            "lengths": self.lengths[indices],
            "divided": hot_depths[indices],
            "weights": np.bincount(codes)[order],
        }
        keys = {
            "shard": np.int32(shards[order[bounds[:-1]]]),
            "lang": pa.repeat(self.lang, len(bounds) - 1),
        }
        packed = {
            name: binary_column(cols[name].astype(dtype), bounds)
            for name, dtype in BLOCK_TYPES.items()
        }
        return pa.record_batch(
            keys | {"words": binary_column(data, offsets[bounds])} | packed
        )

    def _routes(
        self, hot_hashes: np.ndarray, salt: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shard key (the hash of its shortest non-hot prefix) and its number of hot prefixes."""
        hashes = _hash_words(self.words)
        shard_keys = mix(self.root + hashes)
        hot_depths = np.zeros(len(hashes), np.int64)
        starts = np.flatnonzero(among(shard_keys, hot_hashes))
        while len(starts):
            hot_depths[starts] += 1
            has_next = self.lengths[starts] > hot_depths[starts]
            next_hashes = np.where(
                has_next,
                hashes.take(starts + hot_depths[starts], mode="clip"),
                np.uint64(salt),
            )
            shard_keys[starts] = mix(shard_keys[starts] + next_hashes)
            starts = starts[has_next & among(shard_keys[starts], hot_hashes)]
        return shard_keys, hot_depths


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = pc.dictionary_encode(words)
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
        encoded.indices.to_numpy()
    ]


def _extract_phrases(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return a binary array in which element ``i`` concatenates ``lengths[i]`` words from ``starts[i]``."""
    phrase_idx, word_offsets = expand(lengths)
    data, offsets = utf8_buffers(words.take(starts[phrase_idx] + word_offsets))
    return binary_column(data, offsets[bounds_of(lengths)])


def _count_shard(blocks: pa.Table, min_count: int) -> pa.Table:
    def concat_column(name: str) -> np.ndarray:
        return utf8_buffers(blocks[name].combine_chunks())[0]

    data = concat_column("words")
    cols = {
        name: concat_column(name).view(dtype) for name, dtype in BLOCK_TYPES.items()
    }
    words = binary_column(
        data, np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    )
    suffixes = Suffixes(
        pc.dictionary_encode(words).indices.to_numpy(),
        bounds_of(cols["lengths"])[:-1],
        **cols,
    )

    def build_table(phrases: pa.Array, n_words: int, counts) -> pa.Table:
        constants = pa.repeat(blocks["lang"][0], len(phrases)), np.full(
            len(phrases), n_words, np.int32
        )
        return pa.table(
            {
                "lang": constants[0],
                "phrase": phrases,
                "n_words": constants[1],
                "count": np.int64(counts),
            }
        )

    tables = [build_table(pa.array([""]), 0, [suffixes.weights.sum()])]
    for n_words, starts, counts in frequent_prefixes(suffixes, min_count):
        untrimmed = _extract_phrases(words, starts, np.full(len(starts), n_words)).cast(
            pa.string()
        )
        tables.append(build_table(pc.ascii_rtrim(untrimmed, " "), n_words, counts))
    return pa.concat_tables(tables)
