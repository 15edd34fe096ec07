"""Partition a batch's suffixes into shards as sorted, compressed blocks."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from kinrec.llm.arrays import among, run_bounds
from kinrec.llm.suffix_arrays import (
    SuffixFormat,
    compress_periodic_entries,
    flag_duplicate_entries,
    compute_shard_hashes,
)
from kinrec.llm.tasks import Batches, map_batches, utf8_buffers

ENTRIES_PER_RUN = 2**17
# Maximum number of blocks per run, so that each block has enough entries to amortize the per-row overhead.
FAN_OUT = 2**13
# A seed is hot at about HOT_SEED_ENTRIES occurrences. The detection sample is sized to contain it HOT_SIGHTINGS times.
HOT_SEED_ENTRIES, HOT_SIGHTINGS = 2**14, 16
MAX_HOT_SEEDS = 2**20
BLOCKS = "shard long, entries binary, spans binary"


def find_hot_seeds(texts: DataFrame, suffixes: SuffixFormat) -> list[int]:
    """Return the hashes of the most frequent seeds in a sample of ``texts``, up to ``MAX_HOT_SEEDS``."""

    def hash_seeds(batches: Batches) -> Batches:
        for entries in _sample_entries(batches, suffixes):
            yield pa.record_batch(
                {
                    "seed": compute_shard_hashes(
                        entries["key"].astype(suffixes.seed)
                    ).view(np.int64)
                }
            )

    sample = texts.sample(min(1.0, HOT_SIGHTINGS / HOT_SEED_ENTRIES), seed=0)
    counts = (
        map_batches(sample, hash_seeds, "seed long")
        .groupBy("seed")
        .count()
        .filter(col("count") >= HOT_SIGHTINGS)
    )
    return [
        row.seed
        for row in counts.orderBy(desc("count"), "seed").limit(MAX_HOT_SEEDS).collect()
    ]


def partition_suffixes(
    texts: DataFrame, suffixes: SuffixFormat, shards: int, hot_seeds: list[int]
) -> DataFrame:
    """Return rows keyed by ``shard``, each with either compressed ``entries`` or compressed ``spans`` of known matches.

    With more than ``FAN_OUT`` shards, entries are first partitioned by shard range, then each range's blocks are
    merged and repartitioned. Every merge deduplicates entries, which limits skew: a text that makes up a third of the
    corpus puts no more load on its shards than one that occurs once per run.
    """
    hot_hashes = np.sort(np.array(hot_seeds, np.int64).view(np.uint64))
    partitioner = _SuffixPartitioner(
        suffixes, shards, texts.sparkSession.sparkContext.broadcast(hot_hashes)
    )
    widths = [1]
    while widths[0] * FAN_OUT < shards:
        widths.insert(0, widths[0] * FAN_OUT)
    blocks = map_batches(texts, partial(partitioner.from_texts, widths[0]), BLOCKS)
    for width in widths[1:]:
        by_range = blocks.hint("rebalance", "shard").sortWithinPartitions("shard")
        blocks = map_batches(by_range, partial(partitioner.from_blocks, width), BLOCKS)
    return blocks


def make_compressor() -> Callable[[np.ndarray], bytes]:
    """Return a function that compresses a record array with Zstandard."""
    compressor = zstandard.ZstdCompressor(level=1)
    return lambda records: compressor.compress(records.view(np.uint8))


def decompress_blocks(blocks: Iterable[pa.BinaryScalar], dtype: np.dtype) -> np.ndarray:
    """Decompress all non-null blocks and concatenate their records."""
    decoder = zstandard.ZstdDecompressor()
    return np.frombuffer(
        b"".join(
            decoder.decompress(block.as_buffer()) for block in blocks if block.is_valid
        ),
        dtype,
    )


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Partitions suffix entries into blocks, each covering a range of ``width`` shards."""

    suffixes: SuffixFormat
    shards: int
    hot_seeds: Broadcast

    def from_texts(self, width: int, batches: Batches) -> Batches:
        return self._runs(_sample_entries(batches, self.suffixes), width)

    def from_blocks(self, width: int, batches: Batches) -> Batches:
        for batch in batches:
            yield from self._runs(
                (
                    decompress_blocks([block], self.suffixes.entry)
                    for block in batch["entries"]
                ),
                width,
            )
            yield batch.filter(batch["spans"].is_valid())

    def _runs(self, parts: Iterable[np.ndarray], width: int) -> Batches:
        """Buffer entries into runs and partition each run by seed hash.

        To avoid skew, the windows of a hot seed (e.g. a line that appears in different contexts in a third of all
        documents) are hashed by their full key instead. Identical windows still go to the same shard.
        """
        buffer, hashes, size = [], [], 0
        for entries in parts:
            seed_hashes = compute_shard_hashes(
                entries["key"].astype(self.suffixes.seed)
            )
            is_hot = among(seed_hashes, self.hot_seeds.value)
            hot_windows = self.suffixes.windows(entries[is_hot])
            buffer += [entries[~is_hot], hot_windows]
            hashes += [seed_hashes[~is_hot], compute_shard_hashes(hot_windows["key"])]
            size += len(entries) + len(hot_windows)
            if size >= ENTRIES_PER_RUN:
                run = (np.concatenate(buffer), np.concatenate(hashes))
                buffer = []
                hashes = []
                size = 0
                yield self._blocks(*run, width)
        if size:
            yield self._blocks(np.concatenate(buffer), np.concatenate(hashes), width)

    def _blocks(
        self, entries: np.ndarray, hashes: np.ndarray, width: int
    ) -> pa.RecordBatch:
        """Sort a run and split it into blocks. Duplicates are matches, so only their spans are sent, to any shard."""
        targets = (hashes % self.shards // width).astype(
            np.min_scalar_type(self.shards // width)
        )
        order = np.argsort(entries["key"], kind="stable")
        order = order[np.argsort(targets[order], kind="stable")]
        entries, targets = entries.take(order), targets[order]
        is_duplicate = flag_duplicate_entries(entries)
        compress = make_compressor()
        spans = compress(self.suffixes.spans(entries[is_duplicate]))
        heads, entries = compress_periodic_entries(entries[~is_duplicate])
        targets = targets[~is_duplicate][heads]

        bounds = run_bounds(targets)
        blocks = [compress(entries[start:end]) for start, end in pairwise(bounds)]
        shards = [*targets[bounds[:-1]].tolist(), zlib.crc32(blocks[0]) % self.shards]
        return pa.record_batch(
            {
                "shard": shards,
                "entries": [*blocks, None],
                "spans": [None] * len(blocks) + [spans],
            }
        )


def _sample_entries(batches: Batches, suffixes: SuffixFormat) -> Iterator[np.ndarray]:
    for batch in batches:
        yield from suffixes.sample(
            *utf8_buffers(batch["text"]), batch["doc_id"].to_numpy()
        )
