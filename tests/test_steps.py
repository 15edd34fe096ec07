"""Unit tests for individual pipeline steps and their derived outputs, using hand-computed results."""

import math
from datetime import timedelta

import pytest

from kinrec import ITEMS, USERS, ItemRecommender, RecommendParams, UserRecommender
from kinrec.operators import baskets, catalog, changes, graph, neighbors, vectors
from kinrec.operators.recommend import source_ratings, split_preferences
from tests.support import assert_rows_equal, at, create_ratings_df, table

# User 1 has one duplicate and one conflicting score for item 10. Item 40 and user 4 have a norm of zero.
RATINGS = [
    (1, 10, 2),
    (1, 10, 2),
    (1, 10, 1),
    (1, 20, 3),
    (2, 10, 4),
    (2, 20, -4),
    (2, 40, 0),
    (3, 30, 5),
    (4, 10, 0),
]
# (id, neighbor_id, rank, similarity, weight)
MODEL = [
    (1, 2, 1, 0.8, 1.0),
    (1, 3, 2, 0.8, 1.0),
    (2, 1, 1, 0.8, 1.0),
    (2, 4, 2, 0.2, 0.25),
    (3, 4, 1, 0.9, 1.0),
    (4, 3, 1, 0.9, 1.0),
]


@pytest.fixture(scope="module")
def frame(spark):
    def create_df(rows, columns: str):
        dtypes = {
            "rank": "int",
            "score": "double",
            "similarity": "double",
            "weight": "double",
        }
        return spark.createDataFrame(
            rows,
            ", ".join(f"{name} {dtypes.get(name, 'long')}" for name in columns.split()),
        )

    return create_df


@pytest.fixture(scope="module")
def model(frame):
    return frame(MODEL, "id neighbor_id rank similarity weight")


def test_squared_norms_include_every_row(spark):
    item_cells, user_cells = (
        vectors.vector_cells(create_ratings_df(spark, RATINGS), axis)
        for axis in (ITEMS, USERS)
    )
    assert_rows_equal(
        vectors.sq_norms(item_cells), [(10, 25.0), (20, 25.0), (30, 25.0), (40, 0.0)]
    )
    assert_rows_equal(
        vectors.sq_norms(user_cells), [(1, 18.0), (2, 32.0), (3, 25.0), (4, 0.0)]
    )


@pytest.mark.parametrize(
    ("axis", "pairs", "expected"),
    [
        (ITEMS, [(10, 20), (10, 30), (10, 40)], (10, 20, 2, 6.0 + 3 - 16, -7 / 25)),
        (USERS, [(1, 2), (1, 3), (1, 4)], (1, 2, 2, 8.0 + 4 - 12, 0.0)),
    ],
)
def test_cosine_similarity_requires_overlap_and_nonzero_norms(
    spark, frame, axis, pairs, expected
):
    cells = vectors.vector_cells(create_ratings_df(spark, RATINGS), axis)
    dot_products = vectors.dot_products(
        vectors.balanced_products(frame(pairs, "id_a id_b"), cells)
    )
    similarities = vectors.with_cosine_similarity(dot_products, vectors.sq_norms(cells))
    assert_rows_equal(
        similarities.select("id_a", "id_b", "n_shared", "dot", "similarity"), [expected]
    )


def test_source_ratings_exclude_all_rows_of_overflow_items(spark):
    # Items 2 and 3 tie for the last seed. Item 1 is both a seed and an overflow item.
    df = create_ratings_df(
        spark,
        [(1, 1, 5), (1, 1, 1), (1, 3, 4), (1, 3, -1), (1, 2, 4), (1, 4, 0), (1, 5, -1)],
    )
    assert_rows_equal(
        source_ratings(df, split_preferences(df, 2)),
        [(1, 2, 4.0), (1, 4, 0.0), (1, 5, -1.0)],
    )


def test_model_size_and_hubness(model):
    assert_rows_equal(neighbors.model_size(model), [(4, 6)])
    assert_rows_equal(neighbors.model_size(model.limit(0)), [(0, 0)])
    assert_rows_equal(
        neighbors.hubness(model),
        [(1, 2, 1, 1, 1), (2, 2, 1, 1, 1), (3, 1, 2, 1, 1), (4, 1, 2, 1, 1)],
    )


def test_model_drift_for_unchanged_reordered_removed_and_added_lists(model, frame):
    new_model = frame(
        [(1, 3, 1), (1, 2, 2), (2, 1, 1), (2, 5, 2), (3, 4, 1), (5, 2, 1)],
        "id neighbor_id rank",
    )
    expected = [
        (1, 2, 2, 2, 1.0, True),
        (2, 2, 2, 1, 1 / 3, False),
        (3, 1, 1, 1, 1.0, False),
    ]
    assert_rows_equal(
        neighbors.model_drift(model, new_model),
        [*expected, (4, 1, 0, 0, 0.0, True), (5, 0, 1, 0, 0.0, True)],
    )


def test_explanations_break_ties_by_smallest_source_id(spark, model):
    explanations = ItemRecommender(
        create_ratings_df(spark, [(7, 2, 4), (7, 3, 1)]), model, RecommendParams()
    ).explanations()
    assert_rows_equal(
        explanations, [(7, 1, 1, 4.0, 1, 2, 4.0), (7, 4, 2, 2.0, 2, 2, 1.0)]
    )


def test_user_based_recommendations_sum_weighted_neighbor_ratings(spark, model):
    rows = [
        (1, 10, 5),
        (2, 10, 1),
        (2, 11, 3),
        (2, 12, 2),
        (3, 11, -1),
        (3, 13, 0),
        (4, 14, 4),
    ]
    recs = UserRecommender(
        vectors.vector_cells(create_ratings_df(spark, rows), USERS), model
    ).recommendations()
    assert_rows_equal(
        recs.filter("user_id < 3"),
        [(1, 11, 1, 2.0), (1, 12, 2, 2.0), (1, 13, 3, 0.0), (2, 14, 1, 1.0)],
    )


def test_basket_scoring_uses_only_positive_quantities(spark, model):
    entries = table(
        spark,
        "basket_entries",
        [(9, 1, 1), (9, 1, 1), (9, 2, 4), (9, 3, 0), (9, 4, -1), (9, None, 2)],
    )
    assert_rows_equal(
        baskets.score_baskets(entries, model), [(9, 3, 1, 2.0), (9, 4, 2, 1.0)]
    )
    assert_rows_equal(
        baskets.score_baskets(entries, model, max_seeds=1), [(9, 4, 1, 1.0)]
    )


def test_coverage_and_gini_by_category(spark, frame):
    items = table(
        spark,
        "item_catalog",
        [(n, None, category, None, None) for n, category in enumerate([*"aaaa", None])],
    )
    exposures = frame([(1,), (2,), (3,), (3,), (3,), (3,), (99,)], "item_id")
    # For exposures 0, 1, 1 and 4, absolute differences over ordered pairs sum to 24, so Gini = 24 / (2 * 4 * 6) = 0.5.
    assert_rows_equal(
        catalog.coverage(exposures, items),
        [("a", 4, 3, 6, 0.75, 0.5), ("unknown", 1, 0, 0, 0.0, None)],
    )


def test_decay_applies_half_life_and_excludes_events_at_cutoff(spark):
    rows = [
        (1, "rate", 4.0, 0),
        (2, "rate", 4.0, 10),
        (2, "unrate", None, 20),
        (3, "rate", 4.0, 5),
    ]
    rows += [(3, "unrate", None, 5)]
    events = table(
        spark,
        "rating_events",
        [(n, 1, *row[:3], at(row[3]), at(30)) for n, row in enumerate(rows)],
    )
    assert_rows_equal(
        changes.decayed_ratings(events, at(20), timedelta(minutes=10)),
        [(1, 1, 1.0), (1, 2, 2.0)],
    )


def test_pagerank_uses_normalized_edge_weights(model):
    assert_rows_equal(
        graph.pagerank(model, passes=1, damping=0.5),
        [(1, 0.9), (2, 0.75), (3, 1.25), (4, 1.1)],
    )
    assert sum(
        row.centrality for row in graph.pagerank(model, passes=7).collect()
    ) == pytest.approx(4)


def test_labels_propagate_one_hop_per_pass_and_break_ties_by_smallest_label(model):
    assert_rows_equal(
        graph.label_communities(model, passes=1),
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 2, 1)],
    )
    assert_rows_equal(
        graph.label_communities(model, passes=2),
        [(node, 1, 4) for node in (1, 2, 3, 4)],
    )


def test_random_walk_reaches_multi_hop_neighbors(spark, model):
    seeds = create_ratings_df(spark, [(7, 1, 5)])
    # After one step, the probability mass is 0.15 on item 1 and 0.425 on each of items 2 and 3.
    expected = [
        (7, 4, 1, 0.85 * 0.425 * 1.2),
        (7, 2, 2, 0.85 * 0.075),
        (7, 3, 3, 0.85 * 0.075),
    ]
    assert_rows_equal(graph.recommend_by_walk(seeds, seeds, model, steps=2), expected)
