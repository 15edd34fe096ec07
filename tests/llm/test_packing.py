import random
from itertools import batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinrec.llm.packing import (
    HarmonicBins,
    PackingParams,
    Piece,
    pack_sequences,
    unpack_pieces,
)
from tests.llm.brute_force import token_ids
from tests.llm.support import (
    make_documents_df,
    make_dirty_documents_df,
    make_overlapping_texts,
    get_executed_plan,
    random_text,
)


def documents(lengths) -> list[Piece]:
    return [
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(1, 300), max_size=60),
    st.integers(1, 128),
    st.integers(1, 15),
    st.integers(0, 20),
)
def test_packs_each_token_once_without_exceeding_capacity(
    lengths, capacity, classes, max_waste
):
    bins = HarmonicBins(PackingParams(capacity, classes=classes, max_waste=max_waste))
    sequences = [
        *(
            sequence
            for document in documents(lengths)
            for sequence in bins.add(document)
        ),
        *bins.close(),
    ]
    assert all(
        0 < sum(len(piece.ids) for piece in sequence) <= capacity
        for sequence in sequences
    )
    assert all(
        piece.ids[0] == piece.start for sequence in sequences for piece in sequence
    )
    packed_tokens = sorted(
        (piece.doc_id, n)
        for sequence in sequences
        for piece in sequence
        for n in piece.ids
    )
    assert packed_tokens == [
        (doc_id, n) for doc_id, length in enumerate(lengths) for n in range(length)
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 60), max_size=200))
def test_matches_standard_harmonic_bin_packing_without_splits(lengths):
    bins = HarmonicBins(PackingParams(60, classes=60, max_waste=60))
    expected = []
    for count in range(1, 61):
        doc_ids = [
            n
            for n, length in enumerate(lengths)
            if 60 / (count + 1) < length <= 60 / count
        ]
        expected += [
            list(group) for group in batched(doc_ids, count) if len(group) == count
        ]
    closed_bins = [
        [piece.doc_id for piece in sequence]
        for document in documents(lengths)
        for sequence in bins.add(document)
    ]
    assert sorted(closed_bins) == sorted(expected)


def test_closes_bins_at_size_class_count_and_splits_only_above_max_waste():
    bins = HarmonicBins(PackingParams())
    closed_bins = [
        sequence
        for document in documents([500, 340, 335, 700, 341, 2_040])
        for sequence in bins.add(document)
    ]
    assert [
        [len(piece.ids) for piece in sequence]
        for sequence in [*closed_bins, *bins.close()]
    ] == [
        [500, 512],
        [340, 335, 341],
        [1_024],
        [1_016],
        [188],
    ]


def test_packing_round_trips_documents_with_low_padding_overhead(spark):
    texts = make_overlapping_texts(8, 300) | {
        5_000: random_text(random.Random(0), 20_000)
    }
    sequences_df = pack_sequences(
        make_dirty_documents_df(spark, texts), PackingParams(end_id=7, pad_id=9)
    )
    rows = sequences_df.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert sum(row.n_tokens for row in rows) > 0.95 * 1_024 * len(rows)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 1_024
        ) and all(ids[row.n_tokens :] == 9)
        assert [piece.offset for piece in row.pieces] == [
            0,
            *np.cumsum([piece.length for piece in row.pieces]),
        ][:-1]

    restored = {doc_id: [] for doc_id in texts}
    for piece in unpack_pieces(sequences_df).orderBy("start").collect():
        assert piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert restored == {doc_id: [*token_ids(text), 7] for doc_id, text in texts.items()}


def test_power_of_two_length_is_not_padded_and_plan_has_no_shuffle(spark):
    sequences_df = pack_sequences(make_documents_df(spark, {1: "one two three"}))
    assert [(row.n_tokens, len(row.ids)) for row in sequences_df.collect()] == [(4, 16)]
    assert "Exchange" not in get_executed_plan(sequences_df)


def test_handles_empty_input_and_rejects_invalid_params(spark):
    assert pack_sequences(make_documents_df(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="capacity"):
        PackingParams(capacity=0)
