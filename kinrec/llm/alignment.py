"""Align two tokenizers on the same texts, for cross-tokenizer distillation or embedding transfer.

The tokens of both decode to the text with a leading space, so every token is a range of the same bytes. An as-of merge
matches each token's start offset to the token from the other tokenizer that covers it. Merging in both directions
gives all *overlaps*. An overlap of two tokens with the same end offset is a *link*, and it ends a *group*: the
shortest run of tokens from each tokenizer that covers the same bytes.

No text is shuffled. Corpus-wide counts are pre-aggregated within each task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, shiftright

from kinrec.llm.arrays import bounds_of, expand
from kinrec.llm.corpus import frugal, settle, select_texts
from kinrec.llm.spelling import TokenizerAdapter, get_adapter_class
from kinrec.llm.tasks import (
    Batches,
    binary_column,
    map_batches,
    slice_bounds,
    text_slices,
    utf8_buffers,
)
from kinrec.llm.tokenizer import default_tokenizer
from kinrec.session import prepare_workers

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
ID_DTYPE = np.dtype("<u4")
A_ENDS, B_ENDS, LINK = 1, 2, 3
PACKED_COLUMNS = ["ids_a", "ids_b", "steps"]
SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame, tokenizer_a: str | None = None, tokenizer_b: str | None = None
) -> DataFrame:
    """Materialize one row ``(doc_id, n_a, n_b, n_overlaps, n_groups, ids_a, ids_b, steps)`` per document.

    The ids are little-endian unsigned 32-bit integers. ``steps`` has one byte per overlap, in order, indicating which
    of its tokens end there: ``A_ENDS``, ``B_ENDS`` or ``LINK`` (both). ``token_overlaps`` unpacks these into rows.

    A tokenizer is a byte-level ``tokenizers`` file or a SentencePiece model; the defaults are one of each. Special
    tokens are neither added nor parsed from the text. A text has no tokens if it is null, empty or does not round-trip
    through both tokenizers (e.g. U+2581 in SentencePiece). Each text is processed whole by a single task, regardless of
    length. For duplicate ids, the lexicographically greatest text is used. Rows with a null id and extra columns are
    ignored, and empty input gives an empty result.
    """
    paths = tokenizer_a or default_tokenizer(), tokenizer_b or default_tokenizer(
        SENTENCEPIECE_MODEL_FILE
    )
    tokenizer_specs = docs.sparkSession.sparkContext.broadcast(
        [(get_adapter_class(path), Path(path).read_bytes()) for path in paths]
    )

    def align_batches(batches: Batches) -> Batches:
        tokenizers = [_load_tokenizer(*spec) for spec in tokenizer_specs.value]
        for doc_ids, texts in text_slices(batches):
            yield pa.record_batch({"doc_id": doc_ids} | _align(texts, tokenizers))

    counts_schema = "doc_id long, n_a long, n_b long, n_overlaps long, n_groups long"
    return settle(
        map_batches(
            select_texts(docs),
            align_batches,
            f"{counts_schema}, ids_a binary, ids_b binary, steps binary",
        )
    )


def token_overlaps(alignments: DataFrame) -> DataFrame:
    """Return ``(doc_id, group, position_a, position_b, id_a, id_b, is_link)`` for each pair of overlapping tokens.

    Groups and positions are zero-based within each document.
    """

    def unpack_batches(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            alignment = _AlignmentBatch.of(batch)
            doc_indices, _ = expand(np.diff(alignment.bounds))
            is_link = alignment.steps == LINK
            batch_positions = [
                bounds_of(is_end)[:-1]
                for is_end in (
                    is_link,
                    alignment.steps != B_ENDS,
                    alignment.steps != A_ENDS,
                )
            ]
            doc_positions = [
                positions - positions[alignment.bounds[doc_indices]]
                for positions in batch_positions
            ]
            ids = np.int64(alignment.ids_a[batch_positions[1]]), np.int64(
                alignment.ids_b[batch_positions[2]]
            )
            yield pa.record_batch(
                [batch["doc_id"].take(doc_indices), *doc_positions, *ids, is_link],
                column_names,
            )

    column_names = [
        "doc_id",
        "group",
        "position_a",
        "position_b",
        "id_a",
        "id_b",
        "is_link",
    ]
    schema = ", ".join(
        f"{name} {'boolean' if name == 'is_link' else 'long'}" for name in column_names
    )
    return map_batches(
        alignments.select("doc_id", *PACKED_COLUMNS), unpack_batches, schema
    )


def link_counts(alignments: DataFrame) -> DataFrame:
    """Count the links between each pair of token ids, returning ``(id_a, id_b, count, is_best)``.

    ``is_best`` marks the most frequent ``id_a`` for each ``id_b``, including ties. In a linked pair, one token is a
    suffix of the other, so the row count is bounded by the total length of both vocabularies, regardless of corpus size.
    """

    def count_links(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            yield pa.record_batch(
                pc.value_counts(_AlignmentBatch.of(batch).linked_ids()[0]).flatten(),
                ["ids", "count"],
            )

    partial_counts = map_batches(
        alignments.select(*PACKED_COLUMNS), count_links, "ids long, count long"
    )
    totals = partial_counts.groupBy("ids").agg(F.sum("count").alias("count"))
    pairs = totals.select(
        shiftright("ids", 32).alias("id_a"), (col("ids") % 2**32).alias("id_b"), "count"
    )
    return pairs.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("id_b"))
    )


def with_link_support(alignments: DataFrame) -> DataFrame:
    """Add per-document link frequency statistics from ``link_counts``: ``n_links``, ``n_best`` and ``count_sum``.

    The link counts are bounded in size, so they are safe to broadcast.
    """
    with frugal(alignments.sparkSession):
        counts = link_counts(alignments).toArrow()
    broadcast_counts = alignments.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in counts.columns]
    )

    def compute_support(path: _AlignmentBatch) -> pa.Array:
        id_a, id_b, count, is_best = broadcast_counts.value
        link_keys, bounds = path.linked_ids()
        indices = pc.index_in(
            link_keys, value_set=pa.array(id_a << 32 | id_b)
        ).to_numpy()
        sums = [
            np.diff(bounds_of(values[indices])[bounds]) for values in (is_best, count)
        ]
        return pa.StructArray.from_arrays(
            [np.diff(bounds), *sums], ["n_links", "n_best", "count_sum"]
        )

    support = _apply_alignment_udf(
        alignments, compute_support, "n_links long, n_best long, count_sum long"
    )
    return alignments.withColumns(
        {name: support[name] for name in ("n_links", "n_best", "count_sum")}
    )


def with_groups(alignments: DataFrame) -> DataFrame:
    """Add ``groups``: each document's token ids formatted as ``a1,a2|b1;a3|b2,b3``, or empty if it has no tokens."""
    return alignments.withColumn(
        "groups", _apply_alignment_udf(alignments, _format_groups, "string")
    )


@lru_cache(maxsize=2)
def _load_tokenizer(
    kind: type[TokenizerAdapter], definition: bytes
) -> TokenizerAdapter:
    return kind(definition)


def _align(texts: pa.Array, tokenizers: list[TokenizerAdapter]) -> dict:
    """Compute the alignment columns for a batch of texts."""
    nonempty_indices = np.flatnonzero(pc.binary_length(texts).to_numpy())
    prefixed_texts = pc.binary_replace_slice(texts.take(nonempty_indices), 0, 0, " ")
    encodings = []
    is_lossless = np.ones(len(nonempty_indices), bool)
    for tokenizer in tokenizers:
        ids, bounds = tokenizer.encode(prefixed_texts)
        decoded_bytes, byte_offsets = utf8_buffers(tokenizer.token_bytes.take(ids))
        is_lossless &= np.asarray(
            pc.equal(
                binary_column(decoded_bytes, byte_offsets[bounds]),
                prefixed_texts.cast(pa.binary()),
            )
        )
        encodings.append((ids, np.diff(byte_offsets), np.diff(bounds)))

    columns, token_spans = {}, []
    for side, (ids, token_lengths, token_counts) in zip("ab", encodings):
        token_mask = np.repeat(is_lossless, token_counts)
        n_tokens = np.zeros(len(texts), np.int64)
        n_tokens[nonempty_indices] = token_counts * is_lossless
        byte_offsets = bounds_of(token_lengths[token_mask])
        doc_indices = np.repeat(np.arange(len(texts)), n_tokens)
        token_spans.append(
            pd.DataFrame(
                {
                    "doc": doc_indices,
                    "start": byte_offsets[:-1],
                    f"end_{side}": byte_offsets[1:],
                },
                dtype=np.int32,
            )
        )
        columns |= {
            f"n_{side}": n_tokens,
            f"ids_{side}": binary_column(
                ids[token_mask].astype(ID_DTYPE), bounds_of(n_tokens)
            ),
        }

    overlaps = _find_overlaps(*token_spans)
    end_a = overlaps["end_a"].to_numpy()
    end_b = overlaps["end_b"].to_numpy()
    steps = np.uint8(A_ENDS) * (end_a <= end_b) + np.uint8(B_ENDS) * (end_b <= end_a)
    bounds = np.searchsorted(
        overlaps["doc"].to_numpy(), np.arange(len(texts) + 1, dtype=np.int32)
    )
    columns |= {
        "n_overlaps": np.diff(bounds),
        "n_groups": np.diff(bounds_of(steps == LINK)[bounds]),
    }
    columns["steps"] = binary_column(steps, bounds)
    return {
        name: columns[name]
        for name in ("n_a", "n_b", "n_overlaps", "n_groups", *PACKED_COLUMNS)
    }


def _find_overlaps(tokens_a: pd.DataFrame, tokens_b: pd.DataFrame) -> pd.DataFrame:
    """Return all overlapping token pairs in order. Pairs with equal start offsets match twice and are deduplicated."""
    directions = ((tokens_a, tokens_b), (tokens_b, tokens_a))
    matches = pd.concat(
        [
            pd.merge_asof(left, right, on="start", by="doc")
            for left, right in directions
        ],
        ignore_index=True,
    )
    return matches.take(np.unique(matches["start"], return_index=True)[1])


@dataclass(frozen=True)
class _AlignmentBatch:
    """Concatenated alignments for a batch of documents. Document ``n`` has ``steps[bounds[n]:bounds[n + 1]]``."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    steps: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _AlignmentBatch:
        return cls(
            utf8_buffers(batch["ids_a"])[0].view(ID_DTYPE),
            utf8_buffers(batch["ids_b"])[0].view(ID_DTYPE),
            *utf8_buffers(batch["steps"]),
        )

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the A and B token positions of each link, and the bounds of each document's links."""
        is_link = self.steps == LINK
        last_a, last_b = (
            np.flatnonzero(is_link[self.steps != excluded_step])
            for excluded_step in (B_ENDS, A_ENDS)
        )
        return last_a, last_b, np.searchsorted(np.flatnonzero(is_link), self.bounds)

    def linked_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each link's id pair packed into one int64, and the bounds of each document's links."""
        last_a, last_b, bounds = self.links()
        return np.int64(self.ids_a[last_a]) << 32 | self.ids_b[last_b], bounds


def _slice_batches(batches: Batches) -> Batches:
    return (
        batch[start:end]
        for batch in batches
        for start, end in slice_bounds(batch["ids_a"])
    )


def _apply_alignment_udf(
    alignments: DataFrame, func: Callable[[_AlignmentBatch], pa.Array], return_type: str
) -> Column:
    prepare_workers(alignments.sparkSession)

    @arrow_udf(return_type)
    def alignment_udf(ids_a: pa.Array, ids_b: pa.Array, steps: pa.Array) -> pa.Array:
        batch = pa.record_batch([ids_a, ids_b, steps], PACKED_COLUMNS)
        return pa.concat_arrays(
            [
                func(_AlignmentBatch.of(batch_slice))
                for batch_slice in _slice_batches([batch])
            ]
        )

    return alignment_udf(*PACKED_COLUMNS)


def _format_groups(path: _AlignmentBatch) -> pa.Array:
    last_a, last_b, bounds = path.links()
    run_lengths = np.column_stack(
        [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)]
    ).ravel()
    is_from_b = np.repeat(np.tile([False, True], len(last_a)), run_lengths)
    run_offsets = bounds_of(run_lengths)
    ids = np.empty(len(is_from_b), ID_DTYPE)
    separator_indices = np.zeros(len(is_from_b), np.uint8)
    ids[~is_from_b], ids[is_from_b] = path.ids_a, path.ids_b
    text_bounds = run_offsets[2 * bounds]
    for separator, ends in (
        ("|", run_offsets[1::2]),
        (";", run_offsets[2::2]),
        ("", text_bounds[text_bounds > 0]),
    ):
        separator_indices[ends - 1] = SEPARATORS.index(separator)
    data, offsets = utf8_buffers(
        _build_id_strings(int(ids.max(initial=0)).bit_length()).take(
            ids * len(SEPARATORS) + separator_indices
        )
    )
    return binary_column(data, offsets[text_bounds]).view(pa.string())


@lru_cache
def _build_id_strings(bits: int) -> pa.Array:
    """Build a string lookup table of every id below ``2**bits`` followed by each of the ``SEPARATORS``."""
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(2**bits)
            for separator in SEPARATORS
        ]
    )
