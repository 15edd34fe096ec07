"""Tests that vectors that are equivalent within large groups are deduplicated into a single search."""

import numpy as np

from kinrec import USERS, ModelParams
from kinrec.operators import cone_search, tile_search
from kinrec.operators.neighbors import nearest_neighbors
from kinrec.operators.vectors import vector_cells
from tests.support import assert_rows_equal
from tests.test_crowd_search import (
    as_ratings,
    compute_cosine_similarities,
    get_top_k_neighbors,
)


def test_duplicate_user_vectors_are_searched_once(spark, monkeypatch):
    query_count = spark.sparkContext.accumulator(0)

    def search_tile_spy(rows, **kwargs):
        query_count.add(rows["seeks"].true_count)
        return tile_search.search_tile(rows, **kwargs)

    monkeypatch.setattr(cone_search, "search_tile", search_tile_spy)
    scores = np.random.default_rng(0).integers(1, 6, (1_200, 3)).astype(float)
    model = nearest_neighbors(
        vector_cells(as_ratings(spark, scores), USERS, True),
        USERS,
        ModelParams(top_k=9),
    )
    assert_rows_equal(
        model.select("id", "neighbor_id", "rank"),
        get_top_k_neighbors(compute_cosine_similarities(scores), 9),
    )
    assert 0 < query_count.value <= 5**3
