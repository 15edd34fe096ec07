"""Small worked examples with expected results derived from the algorithm definitions."""

import pytest
from pyspark.sql.functions import col, desc

from kinrec import (
    ItemRecommender,
    ModelParams,
    RecommendParams,
    item_neighbors,
    recommend,
    user_neighbors,
)
from kinrec.operators.ranking import merge_top_k, top_k_per_group
from tests.support import assert_rows_equal, create_ratings_df

# Rating matrix of five users (rows) by five items (columns). Zeros are explicit ratings, not missing values.
MATRIX = [
    [1, 2, 3, 0, 1],
    [2, 1, 0, 3, 1],
    [1, 1, 1, 0, 0],
    [0, 0, 1, 1, 1],
    [1, 2, 0, 0, 0],
]
TRIANGLE = [(1, 1, 1), (1, 2, 1), (2, 1, 1), (2, 3, 1), (3, 2, 1), (3, 3, 1)]


@pytest.fixture(scope="module")
def matrix(spark):
    return create_ratings_df(
        spark,
        [(u, i, s) for u, row in enumerate(MATRIX, 1) for i, s in enumerate(row, 1)],
    )


@pytest.fixture(scope="module")
def fitted(matrix):
    return ItemRecommender.fit(matrix)


def assert_ranked_lists(df, expected, only_these=False):
    """Assert that ``df`` matches ``expected``, given as ``{key: {entry_id: value}}`` in rank order.

    Values are compared with the last column. If ``only_these`` is set, keys not in ``expected`` are ignored.
    """
    key_col, entry_col, *_, value_col = df.columns
    df = df.filter(col(key_col).isin(*expected)) if only_these else df
    expected_rows = [
        (key, entry_id, rank, None if value is None else float(value))
        for key, entries in expected.items()
        for rank, (entry_id, value) in enumerate(entries.items(), 1)
    ]
    assert_rows_equal(
        df.select(key_col, entry_col, "rank", value_col), expected_rows, tolerance=1e-6
    )


def test_item_neighbors(fitted):
    expected = {
        1: {2: 1, 4: 0.857143, 5: 0.782461, 3: 0.544836},
        2: {1: 1, 3: 0.797724, 5: 0.654654},
        3: {5: 1, 2: 0.958514, 1: 0.654654},
        4: {5: 1, 1: 0.981981},
        5: {4: 1, 3: 0.953463, 1: 0.896421, 2: 0.75},
    }
    assert_ranked_lists(fitted.model, expected)


def test_user_neighbors(matrix):
    expected = {
        1: {3: 1, 4: 0.666667, 5: 0.645497},
        2: {4: 1, 5: 0.774597, 3: 0.75},
        3: {1: 1, 5: 0.866025, 2: 0.5},
        4: {1: 1, 2: 1},
        5: {3: 1, 1: 0.745356, 2: 0.596285},
    }
    assert_ranked_lists(user_neighbors(matrix, assume_unique=True), expected)


def test_weighted_recommendations(fitted):
    expected = {
        1: {4: 1.857143},
        2: {3: 2.840858},
        3: {5: 2.437114, 4: 0.857143},
        4: {1: 2.533056, 2: 1.708514},
        5: {3: 2.140284, 5: 2.091768, 4: 0.857143},
    }
    assert_ranked_lists(fitted.recommendations(), expected)


def test_boolean_scoring_gives_zero_ratings_full_weight(fitted):
    expected = {
        1: {4: 1.857143},
        2: {3: 2.296022},
        3: {5: 3.437114, 4: 1.857143},
        4: {1: 3.533056, 2: 2.708514},
        5: {5: 3.437114, 3: 2.296022, 4: 1.857143},
    }
    recommender = ItemRecommender(
        fitted.eligible, fitted.model, RecommendParams(scoring="boolean")
    )
    assert_ranked_lists(recommender.recommendations(), expected)


def test_overflow_items_are_excluded_from_sources_but_can_be_recommended(fitted):
    recs = ItemRecommender(
        fitted.eligible, fitted.model, RecommendParams(max_seeds=2)
    ).recommendations()
    assert_ranked_lists(
        recs,
        {1: {5: 4.309307, 1: 3.963961}, 2: {5: 4.564922, 2: 2, 3: 1.089672}},
        only_these=True,
    )


def test_recommendations_include_zero_scores(matrix):
    assert_ranked_lists(
        recommend(matrix, ModelParams(top_k=2)),
        {5: {3: 1.595448, 4: 0.857143, 5: 0}},
        only_these=True,
    )


def test_zero_scores_count_toward_min_item_ratings(matrix, fitted):
    assert (
        item_neighbors(matrix, ModelParams(min_item_ratings=5)).count()
        == fitted.model.count()
    )
    assert_ranked_lists(recommend(matrix, ModelParams(min_item_ratings=6)), {})


def test_user_preference_limits_are_inclusive(matrix):
    recommender = ItemRecommender.fit(
        matrix, ModelParams(min_user_prefs=3, max_user_prefs=3)
    )
    assert_ranked_lists(
        recommender.model, {3: {1: 1, 2: 1, 4: 1, 5: 1}}, only_these=True
    )
    assert_ranked_lists(
        recommender.recommendations(), {3: {4: 1, 5: 1}}, only_these=True
    )


def test_zero_norm_items_are_excluded(matrix):
    assert_ranked_lists(
        item_neighbors(matrix, ModelParams(max_user_prefs=2, min_similarity=-1)),
        {1: {2: 1}, 2: {1: 1}},
    )


def test_item_similarity_threshold_is_inclusive_and_ties_break_by_smallest_id(spark):
    model = item_neighbors(
        create_ratings_df(spark, TRIANGLE), ModelParams(min_similarity=0.5, top_k=1)
    )
    assert_ranked_lists(model, {1: {2: 1}, 2: {1: 1}, 3: {1: 1}})


def test_user_similarity_threshold_is_exclusive(spark):
    assert_ranked_lists(
        user_neighbors(
            create_ratings_df(spark, TRIANGLE), ModelParams(min_similarity=0.5)
        ),
        {},
    )


def test_duplicate_ratings_contribute_to_norms_but_equal_products_are_deduplicated(
    spark,
):
    duplicates = [(1, 1, 1), (1, 1, 1), (1, 2, 1)]
    conflicting = [(2, 3, 1), (2, 3, 2), (2, 4, 1)]
    both_conflicting = [(3, 5, 1), (3, 5, 2), (3, 6, 1), (3, 6, 2)]
    model = item_neighbors(
        create_ratings_df(spark, duplicates + conflicting + both_conflicting)
    ).drop("weight")
    assert_ranked_lists(
        model, {1: {2: 0.707107}, 3: {4: 1.341641}, 5: {6: 7 / 5}}, only_these=True
    )


def test_negative_max_similarity_flips_weight_signs(spark):
    ratings_df = create_ratings_df(
        spark, [(1, 1, 1), (1, 2, -1), (1, 3, -1), (2, 3, 1)]
    )
    model = item_neighbors(ratings_df, ModelParams(min_user_prefs=1, min_similarity=-1))
    assert_ranked_lists(
        model, {1: {3: 1, 2: 1.414214}, 2: {3: 1, 1: -1.414214}, 3: {2: 1, 1: -1}}
    )


def test_zero_max_similarity_yields_null_weight(spark):
    ratings_df = create_ratings_df(spark, [(1, 1, 1), (1, 2, 0), (2, 1, 0), (2, 2, 1)])
    assert_ranked_lists(
        item_neighbors(ratings_df, ModelParams(min_user_prefs=1, min_similarity=0)),
        {1: {2: None}, 2: {1: None}},
    )


def test_merge_top_k_preserves_duplicates(spark):
    order_by = [desc("score")]
    top_k_dfs = [
        top_k_per_group(
            create_ratings_df(spark, [(1, 1, score) for score in scores]),
            "user_id",
            order_by,
            5,
        )
        for scores in ([0, 3, 2, 1, 10, 18, 7, 11, 6], [0, 30, 28, 1, 10, 18])
    ]
    merged_df = merge_top_k(top_k_dfs, "user_id", order_by, 5)
    assert_rows_equal(
        merged_df.select("rank", "score"),
        list(enumerate([30.0, 28.0, 18.0, 18.0, 11.0], 1)),
    )
