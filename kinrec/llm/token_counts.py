"""Exact token counting, with large documents encoded in overlapping chunks across executors.

A chunk that starts or ends inside a word or special token is tokenized incorrectly near that edge. Its interior is
correct, because the tokenizer splits text into words from left to right and encodes each word independently.
Adjacent chunks are therefore aligned at a word boundary that both report, with the same token ids on either side,
and whose distance from the chunk edges exceeds the length of the longest added token. The first chunk is correct
before that boundary and the second from it onward. An overlap with no such boundary is widened, and only its two
chunks are re-encoded. Overlaps are capped at the chunk size to keep the boundaries in order: if alignment still
fails at that width, the two chunks are merged.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    every,
    lag,
    lead,
    least,
    length,
    lit,
    map_keys,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)
from tokenizers import Encoding
from xxhash import xxh3_64_intdigest

from kinrec.llm.corpus import attach, settle, select_texts
from kinrec.llm.id_sets import filter_by_ids
from kinrec.llm.tasks import Batches, map_batches, slice_bounds, text_slices
from kinrec.llm.tokenizer import BroadcastTokenizer
from kinrec.operators.skew import task_count
from kinrec.params import require_count
from kinrec.sources.scratch import release

WIDENING = 8
# Pre-tokenization looks ahead only a few characters past the end of a word.
LOOKAHEAD = 4
MARKS = pa.map_(pa.int64(), pa.int32())
# A chunk shares ``overlap`` characters from ``start`` with the previous chunk, and ``next_overlap`` from ``stop`` with
# the next. The last chunk stops at the end of the text and has no trailing overlap.
EXTENT = ["start", "overlap", "stop", "next_overlap"]
CHUNK = ["doc_id", "n_bytes", *EXTENT]
CHUNK_SCHEMA = ", ".join(f"{name} long" for name in CHUNK)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_chars: int = 16_384,
    overlap_chars: int = 192,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, n_chunks)``, with the same token count as encoding each text whole.

    No special tokens are added, and null or empty texts have zero tokens. ``chunk_chars`` is the chunk stride and
    ``overlap_chars`` the initial overlap; neither affects token counts. See ``kinrec.llm`` for edge-case row handling.
    """
    require_count("overlap_chars", overlap_chars, 1)
    require_count("chunk_chars", chunk_chars, overlap_chars)
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    texts = select_texts(docs)
    is_short = length("text") <= chunk_chars + overlap_chars
    counts = _count_single_chunk_docs(texts.filter(is_short), tokenizer)
    long_texts = texts.filter(~is_short)
    chunks = settle(
        _encode_chunks(
            _with_uniform_extents(long_texts, chunk_chars, overlap_chars), tokenizer
        )
    )
    while True:
        contributions = _with_count_contributions(chunks)
        totals = settle(_sum_chunk_counts(contributions))
        counts = counts.unionByName(totals.filter("aligned").drop("aligned"))
        unaligned = totals.filter("NOT aligned")
        if unaligned.isEmpty():
            release(chunks, long_texts)
            return counts
        long_texts = settle(filter_by_ids(long_texts, unaligned), long_texts)
        target_chunks = settle(
            _widen_failed_overlaps(filter_by_ids(contributions, unaligned), chunk_chars)
        )
        missing = target_chunks.join(chunks, CHUNK, "left_anti").groupBy("doc_id")
        missing = attach(
            long_texts, missing.agg(collect_list(struct(*EXTENT)).alias("extents"))
        )
        unchanged = chunks.join(target_chunks, CHUNK, "left_semi")
        chunks = settle(
            unchanged.unionByName(_encode_chunks(missing, tokenizer)),
            chunks,
            target_chunks,
        )


def _count_single_chunk_docs(
    texts: DataFrame, tokenizer: BroadcastTokenizer
) -> DataFrame:
    """Count tokens in documents that fit in a single chunk and need no alignment."""

    def count_batch_tokens(batches: Batches) -> Batches:
        for doc_ids, text_slice in text_slices(batches):
            _, bounds = tokenizer.encoder().encode(text_slice)
            n_bytes = pc.binary_length(text_slice).cast(pa.int64())
            yield pa.record_batch(
                {"doc_id": doc_ids, "n_bytes": n_bytes, "n_tokens": np.diff(bounds)}
            )

    counts = map_batches(
        texts, count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("n_chunks", lit(1).cast("long"))


def _with_uniform_extents(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Add an ``extents`` column of chunk ranges with a fixed ``stride`` and ``overlap``."""

    def build_extent(start: Column) -> Column:
        is_last = start + stride + overlap >= col("n_chars")
        stop = when(is_last, col("n_chars")).otherwise(start + stride)
        next_overlap = when(is_last, 0)
        fields = start, lit(overlap), stop, next_overlap.otherwise(overlap)
        return struct(*(field.alias(name) for field, name in zip(fields, EXTENT)))

    starts = sequence(lit(0), col("n_chars") - overlap - 1, lit(stride))
    return texts.withColumn("n_chars", length("text")).withColumn(
        "extents", transform(starts, build_extent)
    )


def _encode_chunks(texts: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Return one row per chunk in ``extents``, with its token count and the stable boundaries in both overlaps."""
    chunks = map_batches(texts, _split_into_chunks, f"{CHUNK_SCHEMA}, text string")

    def encode_batches(batches: Batches) -> Batches:
        hf_tokenizer = tokenizer.encoder().tokenizer
        added_tokens = hf_tokenizer.get_added_tokens_decoder().values()
        margin = LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )
        for batch in batches:
            counts, heads, tails = [], [], []
            extents = zip(*(batch[name].to_pylist() for name in EXTENT))
            for text, (start, overlap, stop, next_overlap) in zip(
                batch["text"], extents
            ):
                encoding = hf_tokenizer.encode(text.as_py(), add_special_tokens=False)
                counts.append(len(encoding))
                heads.append(_find_overlap_boundaries(encoding, 0, overlap, margin))
                tails.append(
                    _find_overlap_boundaries(
                        encoding, stop - start, next_overlap, margin
                    )
                )
            token_columns = {
                "n_tokens": counts,
                "head": pa.array(heads, MARKS),
                "tail": pa.array(tails, MARKS),
            }
            yield pa.record_batch({name: batch[name] for name in CHUNK} | token_columns)

    schema = f"{CHUNK_SCHEMA}, n_tokens long, head map<long, int>, tail map<long, int>"
    return map_batches(
        chunks.repartition(task_count(texts), "doc_id", "start"), encode_batches, schema
    )


def _split_into_chunks(batches: Batches) -> Batches:
    for docs in (
        batch[start:end]
        for batch in batches
        for start, end in slice_bounds(batch["text"])
    ):
        rows = []
        for doc, n_bytes in zip(
            docs.to_pylist(), pc.binary_length(docs["text"]).to_pylist()
        ):
            for extent in doc["extents"]:
                text = doc["text"][
                    extent["start"] : extent["stop"] + extent["next_overlap"]
                ]
                rows.append(
                    {
                        "doc_id": doc["doc_id"],
                        "n_bytes": n_bytes,
                        **extent,
                        "text": text,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows)


def _find_overlap_boundaries(
    encoding: Encoding, offset: int, overlap: int, margin: int
) -> list[tuple[int, int]]:
    """Return ``(fingerprint, token index)`` for word boundaries at least ``margin`` inside the overlap at ``offset``.

    The fingerprint hashes the boundary's position within the overlap and the token ids of the two adjacent words.
    """
    token_indices = range(len(encoding))
    first = bisect_left(
        token_indices, offset + margin, key=lambda n: encoding.token_to_chars(n)[0]
    )
    last = bisect_left(
        token_indices,
        offset + overlap - margin,
        key=lambda n: encoding.token_to_chars(n)[1],
    )
    word_starts = [
        n
        for n in range(max(first, 1), last)
        if encoding.token_to_word(n) != encoding.token_to_word(n - 1)
    ]
    ids = encoding.ids if word_starts else []
    boundaries = {}
    for prev_start, start, next_start in zip(
        word_starts, word_starts[1:], word_starts[2:]
    ):
        boundary_key = (
            encoding.token_to_chars(start)[0] - offset,
            ids[prev_start:start],
            ids[start:next_start],
        )
        boundaries.setdefault(
            xxh3_64_intdigest(repr(boundary_key).encode()) >> 1, start
        )
    return list(boundaries.items())


def _chunk_window() -> WindowSpec:
    return Window.partitionBy("doc_id").orderBy("start")


def _with_count_contributions(chunks: DataFrame) -> DataFrame:
    """Add ``share``: a chunk's contribution to the token count, or null if it does not align with the next chunk."""
    paired = chunks.withColumn("next_head", lead("head").over(_chunk_window()))
    boundary = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    contribution = try_element_at("tail", boundary) - try_element_at(
        "next_head", boundary
    )
    return paired.withColumn(
        "share",
        when(col("next_head").isNull(), col("n_tokens")).otherwise(contribution),
    )


def _sum_chunk_counts(contributions: DataFrame) -> DataFrame:
    """Sum chunk contributions per document. ``aligned`` is true if all adjacent chunks were aligned."""
    return contributions.groupBy("doc_id", "n_bytes").agg(
        F.sum("share").alias("n_tokens"),
        count("*").alias("n_chunks"),
        every(col("share").isNotNull()).alias("aligned"),
    )


def _widen_failed_overlaps(contributions: DataFrame, max_overlap: int) -> DataFrame:
    """Return the chunks for a retry: widen each failed overlap, or merge its chunks if already at ``max_overlap``."""
    failed = col("failed")
    overlap = col("overlap")
    flagged = contributions.withColumns(
        {
            "failed": lag(col("share").isNull(), default=False).over(_chunk_window()),
            "n_chars": F.max("stop").over(Window.partitionBy("doc_id")),
        }
    )
    new_overlap = when(failed, least(overlap * WIDENING, lit(max_overlap))).otherwise(
        overlap
    )
    chunk_starts = flagged.filter(~failed | (overlap < max_overlap)).withColumn(
        "overlap", new_overlap
    )
    end_columns = {
        "stop": coalesce(lead("start").over(_chunk_window()), "n_chars"),
        "next_overlap": lead("overlap", default=0).over(_chunk_window()),
    }
    return chunk_starts.withColumns(end_columns).select(*CHUNK)
