r"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and licence notices.

Lines are delimited by ``\n``. A line's *key* is the line with ASCII whitespace trimmed and ASCII letters lowercased.
Duplicate detection shuffles no text. Each line is reduced to a 128-bit key hash, a document id and a position. These
rows are range-partitioned by hash and sorted by hash, document and position, so a single scan of each partition sees
a key's first occurrence first. The result is a compressed bitmap per document, which can be stored and applied later.

It takes only ``min_documents`` documents to show that a key is common. Each task therefore shuffles by hash only the
occurrences in that many leading documents, the *candidates*, and marks the rest as dropped on the map side. This
prevents very frequent lines from causing partition skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
)
from xxhash import xxh3_128_digest

from kinrec.llm.arrays import bounds_of, expand, run_bounds
from kinrec.llm.bitmaps import decode_bitmaps, encode_bitmaps
from kinrec.llm.corpus import attach, settle, select_texts
from kinrec.llm.id_sets import filter_by_ids, exclude_ids
from kinrec.llm.tasks import (
    Batches,
    list_column,
    map_batches,
    slice_bounds,
    text_slices,
)
from kinrec.operators.skew import task_count
from kinrec.params import require_choice, require_count

LINES_PER_SORT = 2**20
HASH = ["high", "low"]


@dataclass(frozen=True)
class LineParams:
    """Parameters for line deduplication.

    Attributes:
        min_chars: keys with fewer code points are always kept.
        min_documents: keys that occur in fewer documents are always kept.
        keep: whether a common key is kept in the document with the ``smallest`` or the ``largest`` id.
        keep_repeats: whether to keep every occurrence in that document, or only the first.
    """

    min_chars: int = 40
    min_documents: int = 5
    keep: str = "smallest"
    keep_repeats: bool = True

    def __post_init__(self) -> None:
        require_count("min_chars", self.min_chars, 0)
        require_count("min_documents", self.min_documents, 1)
        require_choice("keep", self.keep, ("smallest", "largest"))

    @property
    def order(self) -> list[tuple[str, str]]:
        """The columns and directions that put the first occurrence of each key before the others."""
        id_order = "ascending" if self.keep == "smallest" else "descending"
        return [
            *((name, "ascending") for name in HASH),
            ("doc_id", id_order),
            ("position", "ascending"),
        ]


def remove_common_lines(
    docs: DataFrame, params: LineParams = LineParams()
) -> DataFrame:
    """Return ``(doc_id, text, n_lines, n_dropped)`` per document, without the lines ``build_keep_bitmaps`` drops.

    Only texts with dropped lines are shuffled for the join with their bitmaps and split into lines.
    """
    texts = select_texts(docs)
    bitmaps = _build_bitmaps(texts, params).filter("n_dropped > 0")
    n_lines = octet_length("text") - octet_length(replace("text", lit("\n"))) + 1
    counts = {"n_lines": n_lines.cast("long"), "n_dropped": lit(0).cast("long")}
    return _apply_bitmaps(filter_by_ids(texts, bitmaps), bitmaps).union(
        exclude_ids(texts, bitmaps).withColumns(counts)
    )


def build_keep_bitmaps(docs: DataFrame, params: LineParams = LineParams()) -> DataFrame:
    """Return ``(doc_id, n_lines, n_dropped, keep_bitmap)`` per document, in the ``kinrec.llm.bitmaps`` format.

    A null or empty text is treated as one empty line. A key repeated within a document counts once towards its
    document frequency. Rows are deduplicated by id, keeping the greatest text. Each text is processed by a single
    task, regardless of length. Rows with a null id and extra columns are ignored. Empty input gives an empty result.
    """
    return _build_bitmaps(select_texts(docs), params)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove common lines using stored ``build_keep_bitmaps`` output, returning only documents that have a bitmap.

    The schema matches ``remove_common_lines``. A text becomes empty if all its lines are dropped. The job fails if a
    bitmap's length does not match the text's line count.
    """
    return _apply_bitmaps(select_texts(docs), bitmaps)


def _build_bitmaps(texts: DataFrame, params: LineParams) -> DataFrame:
    schema = "high long, low long, doc_id long, position int"
    lines = settle(map_batches(texts, partial(_hash_lines, params=params), schema))
    candidates = lines.filter("high IS NOT NULL").repartitionByRange(
        task_count(lines), *HASH
    )
    sort_cols, sort_orders = zip(*params.order)
    candidates = candidates.sortWithinPartitions(
        *sort_cols, ascending=[order == "ascending" for order in sort_orders]
    )
    duplicates = map_batches(
        candidates,
        partial(_find_duplicate_lines, params=params),
        "doc_id long, position int",
    )

    dropped = duplicates.union(
        lines.filter("high IS NULL").select("doc_id", "position")
    )
    dropped = dropped.repartition(task_count(lines), "doc_id").groupBy("doc_id")
    dropped = dropped.agg(
        sort_array(collect_list("position")).alias("gaps"),
        F.max("position").alias("n_lines"),
    )

    def compress(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.drop_columns("gaps").append_column(
                "keep_bitmap", encode_bitmaps(batch["gaps"])
            )

    counted = dropped.withColumn("n_dropped", size("gaps") - 1)
    return settle(
        map_batches(
            counted,
            compress,
            "doc_id long, n_lines int, n_dropped int, keep_bitmap binary",
        ),
        lines,
    )


def _hash_lines(batches: Batches, params: LineParams) -> Batches:
    """Yield a task's hashed candidates, plus null-hash rows for map-side drops and each text's end sentinel."""

    def build_null_hash_batch(doc_ids, positions) -> pa.RecordBatch:
        null_hashes = {name: pa.nulls(len(doc_ids), pa.int64()) for name in HASH}
        return pa.record_batch(null_hashes | {"doc_id": doc_ids, "position": positions})

    def prune_buffer(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(buffer).sort_by(params.order)
        is_candidate, _, _ = _classify_occurrences(rows, params)
        duplicates = rows.filter(~is_candidate)
        yield rows.filter(is_candidate)
        yield build_null_hash_batch(duplicates["doc_id"], duplicates["position"])

    buffer = []
    for doc_ids, texts in text_slices(batches):
        lines = pc.split_pattern(texts, "\n")
        yield build_null_hash_batch(doc_ids, lines.value_lengths())
        doc_idx, line_idx = expand(lines.value_lengths().to_numpy())
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        mask = pc.utf8_length(keys).to_numpy() >= params.min_chars
        digests = b"".join(
            map(
                xxh3_128_digest,
                keys.filter(mask).cast(pa.binary()).to_numpy(zero_copy_only=False),
            )
        )
        cols = dict(zip(HASH, np.frombuffer(digests, np.int64).reshape(-1, 2).T))
        buffer.append(
            pa.record_batch(
                cols
                | {
                    "doc_id": doc_ids[doc_idx[mask]],
                    "position": np.int32(line_idx[mask]),
                }
            )
        )
        if sum(map(len, buffer)) >= LINES_PER_SORT:
            yield from prune_buffer(buffer)
            buffer = []
    if buffer:
        yield from prune_buffer(buffer)


def _find_duplicate_lines(batches: Batches, params: LineParams) -> Batches:
    """Yield the lines to drop from a sorted partition, buffering only the current key's candidates across batches."""
    buffer = []
    for batch in batches:
        rows = pa.concat_batches([*buffer, batch])
        is_candidate, should_drop, bounds = _classify_occurrences(rows, params)
        is_pending = is_candidate & (np.arange(len(rows)) >= bounds[-2])
        buffer = [rows.filter(is_pending)]
        yield rows.filter(should_drop & ~is_pending).drop_columns(HASH)
    for rows in buffer:
        yield rows.filter(_classify_occurrences(rows, params)[1]).drop_columns(HASH)


def _classify_occurrences(
    rows: pa.RecordBatch, params: LineParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate mask, the drop mask (based on these rows alone) and the key boundaries of sorted rows."""
    high, low, doc_ids = (rows[name].to_numpy() for name in (*HASH, "doc_id"))
    key_bounds = run_bounds(high, low)
    doc_bounds = run_bounds(high, low, doc_ids)
    n_documents = np.diff(np.searchsorted(doc_bounds, key_bounds))
    doc_ranks = np.repeat(expand(n_documents)[1], np.diff(doc_bounds))
    key_idx, line_ranks = expand(np.diff(key_bounds))
    is_duplicate = (doc_ranks if params.keep_repeats else line_ranks) > 0
    return (
        doc_ranks < params.min_documents,
        is_duplicate & (n_documents[key_idx] >= params.min_documents),
        key_bounds,
    )


def _apply_bitmaps(texts: DataFrame, bitmaps: DataFrame) -> DataFrame:
    def filter_lines(batches: Batches) -> Batches:
        for rows in (
            batch[start:end]
            for batch in batches
            for start, end in slice_bounds(batch["text"])
        ):
            lines = pc.split_pattern(rows["text"], "\n")
            keep_mask, bounds = decode_bitmaps(rows["keep_bitmap"])
            if not np.array_equal(bounds, lines.offsets):
                raise ValueError(
                    "a bitmap was not made from the text that it is applied to"
                )
            filtered_bounds = bounds_of(keep_mask)[bounds]
            text = pc.binary_join(
                list_column(lines.flatten().filter(keep_mask), filtered_bounds), "\n"
            )
            counts = {
                "n_lines": np.diff(bounds),
                "n_dropped": np.diff(bounds - filtered_bounds),
            }
            yield pa.record_batch({"doc_id": rows["doc_id"], "text": text} | counts)

    inputs = (
        df.repartition(task_count(texts), "doc_id")
        for df in (texts, bitmaps.select("doc_id", "keep_bitmap"))
    )
    return map_batches(
        attach(*inputs),
        filter_lines,
        "doc_id long, text string, n_lines long, n_dropped long",
    )
