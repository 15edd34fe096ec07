"""Harmonic bin packing of tokenised documents into training sequences (Lee and Lee, 1985).

A piece is in size class ``k`` if a sequence fits ``k`` but not ``k + 1`` pieces of its length. A class ``k`` sequence
is closed once it has exactly ``k`` pieces. The algorithm is online, so each task packs its own partition in a single
pass, with one open sequence per class and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id, substring

from kinrec.llm.arrays import bounds_of
from kinrec.llm.corpus import select_texts
from kinrec.llm.tasks import (
    Batches,
    binary_column,
    list_column,
    map_batches,
    text_slices,
)
from kinrec.llm.tokenizer import BroadcastTokenizer
from kinrec.params import require_count

PIECES_SCHEMA = "array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
ID_BYTES = 4


@dataclass(frozen=True)
class PackingParams:
    """Parameters for sequence packing.

    A piece more than ``max_waste`` tokens shorter than its class's share of ``capacity`` is split to fit the next size
    class exactly. Pieces too short for the first ``classes`` size classes are concatenated into mixed sequences.
    """

    capacity: int = 1024
    end_id: int = 0
    pad_id: int = 0
    classes: int = 12
    max_waste: int = 16

    def __post_init__(self) -> None:
        require_count("capacity", self.capacity, 1)
        require_count("classes", self.classes, 1)
        require_count("max_waste", self.max_waste, 0)


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        doc_id, start, doc_tokens, ids = self
        return Piece(doc_id, start, doc_tokens, ids[:length]), Piece(
            doc_id, start + length, doc_tokens, ids[length:]
        )


class HarmonicBins:
    """Tracks the open sequences of one task. Its methods yield sequences as they are completed."""

    def __init__(self, params: PackingParams) -> None:
        self._params = params
        self._open: dict[int, list[Piece]] = {}
        self._mixed: list[Piece] = []
        self._room = params.capacity

    def add(self, remainder: Piece) -> Iterator[list[Piece]]:
        """Split a document into pieces that fit their size classes and assign them to bins."""
        capacity = self._params.capacity
        while length := min(len(remainder.ids), capacity):
            size_class = capacity // length
            if (
                size_class <= self._params.classes
                and capacity // size_class - length > self._params.max_waste
            ):
                length = capacity // (size_class + 1)
                size_class = capacity // length
            piece, remainder = remainder.split(length)
            if size_class > self._params.classes:
                yield from self._pour(piece)
                continue
            self._open.setdefault(size_class, []).append(piece)
            if len(self._open[size_class]) == size_class:
                yield self._open.pop(size_class)

    def close(self) -> Iterator[list[Piece]]:
        """Flush the open bins, concatenating their pieces so that each task emits at most one underfilled sequence."""
        for size_class in sorted(self._open):
            for piece in self._open.pop(size_class):
                yield from self._pour(piece)
        if self._mixed:
            yield self._mixed

    def _pour(self, piece: Piece) -> Iterator[list[Piece]]:
        if len(piece.ids) > self._room:
            if self._room > self._params.max_waste:
                head, piece = piece.split(self._room)
                self._mixed.append(head)
            yield self._mixed
            self._mixed, self._room = [], self._params.capacity
        self._mixed.append(piece)
        self._room -= len(piece.ids)


def pack_sequences(
    docs: DataFrame,
    params: PackingParams = PackingParams(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack documents into ``(sequence_id, n_tokens, ids, pieces)`` rows, with every token in exactly one piece.

    ``ids`` holds little-endian unsigned 32-bit integers: ``n_tokens`` token ids, padded to the capacity unless
    ``n_tokens`` is a power of two. ``pieces`` maps each document span to its ``offset`` in the sequence. Each document
    ends with ``end_id``, so a null or empty text produces only that token; other edge cases follow the conventions of
    ``kinrec.llm``. Sequence ids are unique but not consecutive, and the result depends on the input partitioning.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    tokenizer.encoder().require_id("end_id", params.end_id)

    def pack_partition(batches: Batches) -> Batches:
        bins = HarmonicBins(params)
        for doc_ids, texts in text_slices(batches):
            ids, bounds = tokenizer.encoder().encode(texts, params.end_id)
            spans = zip(doc_ids.tolist(), bounds.tolist(), bounds[1:].tolist())
            documents = (
                Piece(doc_id, 0, end - start, ids[start:end])
                for doc_id, start, end in spans
            )
            yield from _to_record_batches(
                [seq for document in documents for seq in bins.add(document)], params
            )
        yield from _to_record_batches(list(bins.close()), params)

    sequences = map_batches(
        select_texts(docs),
        pack_partition,
        f"n_tokens long, ids binary, pieces {PIECES_SCHEMA}",
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one ``(sequence_id, doc_id, start, length, doc_tokens, offset, ids)`` row per piece."""
    pieces = sequences.select("sequence_id", inline("pieces"), "ids")
    return pieces.withColumn(
        "ids", substring("ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES)
    )


def _to_record_batches(sequences: list[list[Piece]], params: PackingParams) -> Batches:
    if not sequences:
        return
    doc_ids, starts, doc_tokens, ids = zip(
        *(piece for sequence in sequences for piece in sequence)
    )
    piece_counts = np.array(list(map(len, sequences)))
    lengths = np.array(list(map(len, ids)))
    piece_bounds = bounds_of(piece_counts)
    token_bounds = bounds_of(lengths)
    n_tokens = np.diff(token_bounds[piece_bounds])
    offsets = token_bounds[:-1] - np.repeat(
        token_bounds[piece_bounds[:-1]], piece_counts
    )

    bounds = bounds_of(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, params.capacity)
    )
    padded = np.full(bounds[-1], params.pad_id, "<u4")
    for position, token_ids in zip(
        (np.repeat(bounds[:-1], piece_counts) + offsets).tolist(), ids
    ):
        padded[position : position + len(token_ids)] = token_ids
    pieces = {
        "doc_id": doc_ids,
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens,
        "offset": offsets,
    }
    columns = {
        "n_tokens": n_tokens,
        "ids": binary_column(padded, bounds),
        "pieces": list_column(pieces, piece_bounds),
    }
    yield pa.record_batch(columns)
