"""Test dot products of candidate pairs and the approximate neighbors they verify."""

from itertools import combinations_with_replacement

import pytest

from kinrec.operators import vectors
from kinrec.params import USERS
from kinrec.sources.scratch import materialize
from tests.support import (
    assert_rows_equal,
    generate_ratings,
    create_ratings_df,
    collect_rows,
)


@pytest.mark.parametrize("limit", [4, 1_000])
def test_only_long_vectors_are_joined_by_cell(spark, monkeypatch, limit):
    cells = materialize(
        vectors.vector_cells(create_ratings_df(spark, generate_ratings(3)), USERS)
    )
    pairs = spark.createDataFrame(
        list(combinations_with_replacement(range(-4, 20), 2)), "id_a long, id_b long"
    )
    calls = []
    original_pair_products = vectors.pair_products
    monkeypatch.setattr(vectors, "MAX_PACKED_CELLS", limit)
    monkeypatch.setattr(
        vectors,
        "pair_products",
        lambda *args: calls.append(args) or original_pair_products(*args),
    )
    assert_rows_equal(
        vectors.balanced_products(pairs, cells),
        collect_rows(original_pair_products(pairs, cells)),
    )
    assert len(calls) == (limit == 4)
