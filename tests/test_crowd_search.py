"""Test the cost of cone search, including work done inside tasks, and the correctness of its bounds."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kinrec import USERS, ModelParams
from kinrec.operators import cone_search, measures, tile_search
from kinrec.operators.cone_tree import Cones, ConeTree
from kinrec.operators.cosine import normed_groups, similar_pairs
from kinrec.operators.neighbors import nearest_neighbors
from kinrec.operators.ratings import RATING_COLUMNS
from kinrec.operators.vectors import vector_cells
from tests.support import assert_rows_equal


def make_continuous_scores(
    n_users: int, n_popular_items: int, lowest: float = 1.0
) -> np.ndarray:
    """Generate distinct scores for every popular item and, in the last column, for an item unique to each user."""
    return np.random.default_rng(n_users).uniform(
        lowest, 5.0, (n_users, n_popular_items + 1)
    )


def as_ratings(spark, scores: np.ndarray):
    users, col_indices = np.indices(scores.shape)
    items = np.where(col_indices == scores.shape[1] - 1, users, -1 - col_indices)
    return spark.createDataFrame(
        pa.table([users.ravel(), items.ravel(), scores.ravel()], RATING_COLUMNS)
    )


def compute_cosine_similarities(
    scores: np.ndarray, n_queries: int | None = None
) -> np.ndarray:
    shared = (scores / np.linalg.norm(scores, axis=1, keepdims=True))[:, :-1]
    return shared[:n_queries] @ shared.T - 9 * np.eye(
        n_queries or len(scores), len(scores)
    )


def get_top_k_neighbors(similarities: np.ndarray, k: int) -> list[tuple]:
    top_k_ids = np.argsort(-similarities.round(9), axis=1, kind="stable")[
        :, :k
    ].tolist()
    return [
        (a, b, rank)
        for a, neighbors in enumerate(top_k_ids)
        for rank, b in enumerate(neighbors, 1)
        if similarities[a, b] > 0.4
    ]


@pytest.fixture
def work(spark, monkeypatch):
    """Return a function that reads and resets totals across tasks: tile visits, bound checks, pairs scored and reported."""
    accumulators = {
        name: spark.sparkContext.accumulator(0)
        for name in ("visits", "bounds", "scored", "reported")
    }

    def instrumented_search_tile(rows, **kwargs):
        def wrap_with_counter(name, method):
            return lambda self, queries, candidates: accumulators[name].add(
                len(queries)
            ) or method(self, queries, candidates)

        accumulators["visits"].add(rows["seeks"].true_count)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                tile_search._SearchSpace,
                "opens",
                wrap_with_counter("bounds", tile_search._SearchSpace.opens),
            )
            patch.setattr(
                tile_search._SparseVectors,
                "score",
                wrap_with_counter("scored", tile_search._SparseVectors.score),
            )
            for batch in tile_search.search_tile(rows, **kwargs):
                accumulators["reported"].add(len(batch))
                yield batch

    def read_and_reset() -> Counter:
        metrics = Counter(
            {name: accumulator.value for name, accumulator in accumulators.items()}
        )
        for accumulator in accumulators.values():
            accumulator.value = 0
        return metrics

    monkeypatch.setattr(cone_search, "search_tile", instrumented_search_tile)
    return read_and_reset


@pytest.mark.parametrize("bestsellers", [1, 2, 5, 8])
def test_search_cost_scales_near_linearly_with_users_for_distinct_scores(
    spark, work, bestsellers
):
    def measure_search(n_users: int) -> Counter:
        scores = make_continuous_scores(n_users, bestsellers)
        model = nearest_neighbors(
            vector_cells(as_ratings(spark, scores), USERS, True),
            USERS,
            ModelParams(top_k=5),
        )
        assert_rows_equal(
            model.select("id", "neighbor_id", "rank"),
            get_top_k_neighbors(compute_cosine_similarities(scores), 5),
        )
        return work()

    small_run = measure_search(2_000)
    large_run = measure_search(4_000)
    assert large_run["reported"] <= 5 * 4_000
    assert (
        large_run["scored"] < 2.4 * small_run["scored"]
        and large_run["scored"] < 80 * 4_000
    )
    assert large_run["bounds"] < 3 * small_run["bounds"]


@pytest.mark.parametrize(("threshold", "share"), [(0.4, 0.8), (0.9, 0.1)])
def test_threshold_search_with_mixed_signs_scores_only_returned_pairs(
    spark, work, threshold, share
):
    scores = make_continuous_scores(1_500, 5, lowest=-5.0)
    pairs = similar_pairs(
        vector_cells(as_ratings(spark, scores), USERS, True), threshold, strict=True
    ).toArrow()
    expected = np.flatnonzero(
        np.triu(compute_cosine_similarities(scores).round(9) > threshold)
    )
    assert np.array_equal(
        np.sort(pairs["id_a"].to_numpy() * 1_500 + pairs["id_b"].to_numpy()), expected
    )
    metrics = work()
    assert metrics["reported"] <= metrics["scored"] <= 1.01 * len(expected)
    assert metrics["bounds"] < share * 1_500**2


def test_queries_visit_few_of_sixteen_tiles(spark, work, monkeypatch):
    monkeypatch.setattr(cone_search, "NUMBERS_PER_TILE", 14_000)
    scores = make_continuous_scores(32_000, 2)
    model = nearest_neighbors(
        vector_cells(as_ratings(spark, scores), USERS, True),
        USERS,
        ModelParams(top_k=5),
    )
    assert_rows_equal(
        model.filter("id < 300").select("id", "neighbor_id", "rank"),
        get_top_k_neighbors(compute_cosine_similarities(scores, 300), 5),
    )
    assert work()["visits"] < 3 * 32_000


def test_identical_profiles_are_pruned_by_id(spark, work):
    scores = np.tile([5.0, 4.0, 1.0], (3_000, 1))
    model = nearest_neighbors(
        vector_cells(as_ratings(spark, scores), USERS, True),
        USERS,
        ModelParams(top_k=5),
    )
    assert_rows_equal(
        model.select("id", "neighbor_id", "rank"),
        get_top_k_neighbors(compute_cosine_similarities(scores), 5),
    )
    assert work()["scored"] <= 12 * 3_000


def test_pearson_neighbors_use_cone_search_for_five_popular_items(spark, work):
    scores = make_continuous_scores(3_000, 5)
    actual = measures.pearson_neighbors(as_ratings(spark, scores), top_k=5).select(
        "id", "neighbor_id", "rank"
    )
    assert_rows_equal(
        actual, get_top_k_neighbors(np.corrcoef(scores[:, :-1]) - 9 * np.eye(3_000), 5)
    )
    assert 0 < work()["scored"] < 80 * 3_000


@pytest.mark.parametrize("size", [1, 8, 9, 17, 500])
def test_cone_tree_returns_exactly_the_points_meeting_threshold(size):
    rng = np.random.default_rng(size)
    points = rng.normal(size=(size, 4)) * (rng.random((size, 4)) < 0.7) + [
        1e-9,
        0,
        0,
        0,
    ]
    norms = np.linalg.norm(points, axis=1)
    thresholds = rng.uniform(0.01, 3, size)
    unit_vectors = points / norms[:, None]
    tree = ConeTree(
        Cones(unit_vectors, unit_vectors, norms, np.arange(size), np.zeros(size, int))
    )
    results = tree.search(
        np.arange(size),
        lambda idx, cones: cones.bound(unit_vectors[idx], norms[idx], thresholds[idx])
        >= thresholds[idx],
    )
    pairs = sorted(
        pair for queries, matches in results for pair in zip(queries, matches)
    )
    assert pairs == list(zip(*np.nonzero(points @ points.T >= thresholds[:, None])))
