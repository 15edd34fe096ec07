"""Exact substring deduplication using suffix arrays and the logarithmic method (Bentley and Saxe, 1980).

A suffix array is built for each batch of documents, merge-scanned against the levels written by earlier batches, and
then stored as a new level. Levels with the same batch count are merged, like carries in a binary counter, so ``n``
batches produce at most ``log2(n) + 1`` levels and each suffix is rewritten at most that many times.

All arrays are sharded identically by the leading bytes of their suffixes, and levels are stored bucketed by shard.
Only the new batch is shuffled, and earlier texts are never reread. Matching compares bytes, not hashes.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    percentile_approx,
    substring,
    zip_with,
)

from kinrec.functions.numeric import fingerprint
from kinrec.llm.corpus import SPANS, attach, frugal, merge_spans, settle, select_texts
from kinrec.llm.suffix_arrays import SPAN_DTYPE, SuffixFormat, sort_by_suffix, merge
from kinrec.llm.suffix_runs import (
    partition_suffixes,
    find_hot_seeds,
    make_compressor,
    decompress_blocks,
)
from kinrec.llm.tasks import list_column
from kinrec.params import require_count
from kinrec.sources.files import Folder, TemporaryFolder
from kinrec.sources.scratch import shared_folder

TEXT_BYTES_PER_SHARD = 2**21
SHARDS_PER_BUCKET = 8
# Spark's default limit for a bucketed table.
MAX_BUCKETS = 100_000
# The arrays are large and already compressed, so write each one as its own plain-encoded Parquet page.
LEVEL_OPTIONS = "compression 'none', 'parquet.enable.dictionary' 'false', 'parquet.page.size.row.check.min' '1'"
SCAN_SCHEMA = "shard long, suffixes binary, matches array<struct<doc_id: long, start: int, end: int>>"


class SuffixIndex:
    """A leveled suffix index in one folder. Supports one writer at a time; a failed batch leaves it unchanged."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open an existing index initialized by ``create``."""
        self._spark = spark
        self._folder = Folder(spark, path)
        versions = [name for name in self._folder.names() if name.startswith("_index-")]
        if not versions:
            raise FileNotFoundError(f"there is no suffix index at {path}")
        self._state = json.loads(self._folder.read_text(versions[-1]))
        self._format = SuffixFormat(self._state["min_bytes"])

    @classmethod
    def create(
        cls,
        docs: DataFrame,
        path: str,
        min_bytes: int = 50,
        capacity_bytes: int | None = None,
    ) -> SuffixIndex:
        """Create an empty index sized for ``capacity_bytes`` of text, by default the total text size of ``docs``.

        ``docs`` is also sampled to detect hot seeds, whose windows must be partitioned individually. The layout only
        affects load balancing: results are exact for any documents added later.
        """
        texts = docs.select(lit(0).alias("doc_id"), "text").dropna()
        suffix_format = SuffixFormat(min_bytes)
        if capacity_bytes is None:
            capacity_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            math.ceil(capacity_bytes / TEXT_BYTES_PER_SHARD),
            parallelism * SHARDS_PER_BUCKET,
        )
        state = {
            "min_bytes": min_bytes,
            "shards": num_shards,
            "buckets": min(num_shards // SHARDS_PER_BUCKET, MAX_BUCKETS),
            "levels": [],
            "batches": {},
            "hot_seeds": find_hot_seeds(texts, suffix_format),
        }
        Folder(docs.sparkSession, path).create_text(
            _version_name(state), json.dumps(state)
        )
        return cls(docs.sparkSession, path)

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [size for _, size in self._state["levels"]]

    def superseded(self) -> list[str]:
        """List obsolete level subfolders, which a retention policy can delete once their spans are saved."""
        active_levels = {f"level={name}" for name, _ in self._state["levels"]}
        return [
            name
            for name in self._folder.names()
            if name.startswith("level=") and name not in active_levels
        ]

    def search(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, spans)`` for documents with duplicate substrings, without adding the batch to the index.

        Spans are the maximal byte ranges covered by substrings of ``min_bytes`` bytes that also occur in the index or
        in a document of the same batch with a smaller id.
        """
        with self._levels() as table:
            return _spans_by_document(self._scan(docs, table, absorbed=None))

    def add(self, docs: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Search a batch as ``search`` does and index it in the same pass, merging levels of equal size.

        Idempotent, so it is safe to retry after a crash: an already indexed batch changes nothing and returns its
        original spans. Batches are identified by ``batch_id``, or else by a hash of ids and texts (one extra scan).
        """
        batch_id = batch_id or "-".join(
            map(str, select_texts(docs).agg(fingerprint("doc_id", "text")).first()[0])
        )
        if batch_id in self._state["batches"]:
            return self._stored_spans(batch_id)
        levels = list(self._state["levels"])
        levels_to_merge = []
        size = 1
        name = uuid.uuid4().hex
        while levels and levels[-1][1] == size:
            levels_to_merge.append(levels.pop()[0])
            size *= 2
        with self._levels() as table, frugal(self._spark):
            self._scan(docs, table, levels_to_merge).withColumn(
                "level", lit(name)
            ).write.insertInto(table)
            spans = _spans_by_document(
                self._spark.table(table).filter(col("level") == name)
            )
        state = self._state | {
            "levels": [*levels, [name, size]],
            "batches": self._state["batches"] | {batch_id: name},
        }
        self._folder.create_text(_version_name(state), json.dumps(state))
        self._state = state
        return spans

    def _stored_spans(self, batch_id: str) -> DataFrame:
        level = f"level={self._state['batches'][batch_id]}"
        if level not in self._folder:
            raise LookupError(
                f"batch {batch_id} is in the index, and its spans were removed with {level}"
            )
        return _spans_by_document(
            self._spark.read.schema(SCAN_SCHEMA).parquet(
                f"{self._folder.location}/{level}"
            )
        )

    @contextmanager
    def _levels(self) -> Iterator[str]:
        """Yield the name of an external table over the levels. Its bucketing lets Spark avoid shuffling them."""
        table = f"suffix_levels_{uuid.uuid4().hex}"
        location = self._folder.location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({SCAN_SCHEMA}, level string) USING parquet OPTIONS ({LEVEL_OPTIONS})"
            f" PARTITIONED BY (level) CLUSTERED BY (shard) INTO {self._state['buckets']} BUCKETS LOCATION '{location}'"
        )
        try:
            for name, _ in self._state["levels"]:
                self._spark.sql(f"ALTER TABLE {table} ADD PARTITION (level = '{name}')")
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _scan(
        self, docs: DataFrame, table: str, absorbed: list[str] | None
    ) -> DataFrame:
        """Return one row per shard with the batch's matches and, unless ``absorbed`` is ``None``, the new level."""
        fmt = self._format

        def scan_shard(runs, stored_levels):
            entries = sort_by_suffix(decompress_blocks(runs["entries"], fmt.entry))
            blocks = zip(stored_levels["level"].to_pylist(), stored_levels["suffixes"])
            arrays = {
                name: decompress_blocks([block], fmt.key) for name, block in blocks
            }
            new_keys, spans = fmt.merge_scan(entries, list(arrays.values()))
            spans = np.concatenate(
                [spans, decompress_blocks(runs["spans"], SPAN_DTYPE)]
            )
            level = None
            if absorbed is not None:
                level = make_compressor()(
                    merge(
                        [
                            *(arrays[name] for name in absorbed if name in arrays),
                            new_keys,
                        ],
                        fmt.key,
                    )
                )
            matches = list_column(
                {field: spans[field] for field in SPAN_DTYPE.names}, [0, len(spans)]
            )
            shard = (runs if len(runs) else stored_levels)["shard"][:1]
            return pa.table(
                {
                    "shard": shard,
                    "suffixes": pa.array([level], pa.binary()),
                    "matches": matches,
                }
            )

        runs = partition_suffixes(
            select_texts(docs), fmt, self._state["shards"], self._state["hot_seeds"]
        )
        stored_levels = self._spark.table(table).select("shard", "level", "suffixes")
        return (
            runs.groupBy("shard")
            .cogroup(stored_levels.groupBy("shard"))
            .applyInArrow(scan_shard, SCAN_SCHEMA)
        )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, batches: int = 4
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns ``(doc_id, n_bytes, spans, kept, text)`` for every document: the removed UTF-8 byte ranges, the remaining
    bytes, and their decoded text, with partial characters replaced by U+FFFD. Repeats within a single document and
    texts shorter than ``min_bytes`` are preserved. See ``kinrec.llm`` for how edge-case rows are handled.

    Documents are processed through a temporary index in ``batches`` id ranges. More batches use less shuffle space
    but require more scans of the levels; the result is the same.
    """
    require_count("batches", batches, 1)
    spark = docs.sparkSession
    texts = select_texts(docs)
    *earlier_batches, last_batch = _id_ranges(texts, batches)
    folder = TemporaryFolder(spark, shared_folder(spark))
    try:
        index = SuffixIndex.create(texts, folder.path, min_bytes)
        span_dfs = []
        for batch_number, batch in enumerate(earlier_batches):
            span_dfs.append(index.add(batch, str(batch_number)))
            for name in index.superseded():
                folder.remove_entry(name)
        span_dfs.append(index.search(last_batch))
    finally:
        folder.remove()
    return cut_bytes(texts, reduce(DataFrame.union, span_dfs))


def cut_bytes(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the ``spans`` found by an index and return ``(doc_id, n_bytes, spans, kept, text)`` for every document."""
    joined = attach(
        select_texts(docs).select("doc_id", col("text").cast("binary").alias("bytes")),
        spans,
        how="left",
    )
    joined = joined.withColumn("spans", coalesce("spans", array().cast(SPANS)))
    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", length("bytes"))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring("bytes", start + 1, end - start).cast("string"),
    )
    retained_bytes = array_join(segments, "").cast("binary").alias("kept")
    deduplicated = joined.select(
        "doc_id", length("bytes").cast("long").alias("n_bytes"), "spans", retained_bytes
    )
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _version_name(state: dict) -> str:
    return f"_index-{sum(size for _, size in state['levels']):09d}.json"


def _id_ranges(texts: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Split documents into up to ``num_ranges`` ascending id ranges with roughly equal row counts."""
    (quantiles,) = texts.agg(
        percentile_approx("doc_id", [(n + 1) / num_ranges for n in range(num_ranges)])
    ).first()
    ranges = []
    for upper_bound in sorted(set(quantiles or []))[:-1]:
        ranges.append(texts.filter(col("doc_id") <= upper_bound))
        texts = texts.filter(col("doc_id") > upper_bound)
    return [*ranges, texts]


def _spans_by_document(scan_results: DataFrame) -> DataFrame:
    return settle(merge_spans(scan_results.select(inline("matches")), ["doc_id"]))
