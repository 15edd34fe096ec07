"""Test that an item's regression moments are computed over its whole neighbor list at once, unless it is too large."""

import numpy as np
import pytest

from kinrec.learning import item_weights
from kinrec.operators import vectors
from tests.support import assert_rows_equal, generate_ratings, create_ratings_df

NEIGHBORS_BY_ITEM = {0: [1, 5], 5: [7, 0, 9], 7: [9, 5, 99, 11], 9: [7]}


@pytest.mark.parametrize(
    ("cells", "matrix", "paired"),
    [(1_000, 2**20, False), (15, 2**20, True), (1_000, 1, True)],
)
def test_only_large_neighbor_lists_use_pairwise_products(
    spark, monkeypatch, cells, matrix, paired
):
    rows = generate_ratings(5)
    scores = np.zeros((100, 50))
    expected = []
    for user, item, score in sorted(rows):
        scores[item, user] = score
    for item, neighbors in NEIGHBORS_BY_ITEM.items():
        neighbor_scores = scores[neighbors]
        weights = np.linalg.solve(
            neighbor_scores @ neighbor_scores.T + 10 * np.eye(len(neighbors)),
            neighbor_scores @ scores[item],
        )
        expected += [(item, *entry) for entry in zip(neighbors, weights.tolist())]
    edges = [
        (item, *entry)
        for item, neighbors in NEIGHBORS_BY_ITEM.items()
        for entry in enumerate(neighbors, 1)
    ]
    model = spark.createDataFrame(edges, "id long, rank int, neighbor_id long")
    calls = []
    original_balanced_products = item_weights.balanced_products
    monkeypatch.setattr(vectors, "MAX_PACKED_CELLS", cells)
    monkeypatch.setattr(item_weights, "MAX_MATRIX_SIZE", matrix)
    monkeypatch.setattr(
        item_weights,
        "balanced_products",
        lambda *args: calls.append(args) or original_balanced_products(*args),
    )
    assert_rows_equal(
        item_weights.learn_item_weights(create_ratings_df(spark, rows), model), expected
    )
    assert bool(calls) == paired
