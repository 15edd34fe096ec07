import math

import pytest

from kinrec import ITEMS, ModelParams, RecommendParams, as_ratings
from kinrec.operators import profiles, quality, ratings
from tests.support import (
    INVALID_RATINGS,
    assert_rows_equal,
    create_ratings_df,
    collect_rows,
)


@pytest.mark.parametrize(
    ("kind", "bad"),
    [
        (ModelParams, {"top_k": 0}),
        (ModelParams, {"top_k": 2.5}),
        (ModelParams, {"min_user_prefs": -1}),
        (ModelParams, {"min_user_prefs": 5, "max_user_prefs": 4}),
        (ModelParams, {"min_item_ratings": None}),
        (ModelParams, {"min_similarity": math.nan}),
        (ModelParams, {"min_similarity": 40}),
        (RecommendParams, {"top_n": 0}),
        (RecommendParams, {"max_seeds": True}),
        (RecommendParams, {"scoring": "average"}),
        (RecommendParams, {"exclude": "nothing"}),
    ],
)
def test_rejects_invalid_params(kind, bad):
    with pytest.raises(ValueError, match=list(bad)[-1]):
        kind(**bad)


def test_as_ratings_maps_and_validates_columns(spark):
    orders = spark.sql("SELECT 1 AS buyer, 2Y AS part, 2.5 AS amount, 'x' AS note")
    assert collect_rows(as_ratings(orders, "buyer", "part", "amount")) == [(1, 2, 2.5)]
    for columns, expected_error in [
        (("buyer", "sku", "amount"), "no column"),
        (("buyer", "part", "note"), "numeric"),
        (("amount", "part", "buyer"), "whole numbers"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            as_ratings(orders, *columns)


def test_user_without_preferences_is_new_when_minimum_is_zero(spark):
    ratings_df = create_ratings_df(
        spark, [(1, 1, 0), (1, 2, -1), (2, 1, 1), (3, 1, 1), (3, 1, 1)]
    )
    activity = ratings.user_activity(
        ratings_df, ModelParams(min_user_prefs=0, max_user_prefs=1)
    )
    assert_rows_equal(
        activity, [(1, 2, 0, "new"), (2, 1, 1, "eligible"), (3, 2, 2, "overactive")]
    )


def test_quality_report_counts_each_row_in_one_category(spark):
    ratings_df = create_ratings_df(
        spark, INVALID_RATINGS + [(1, 1, 2), (5, 5, 1), (5, 5, 1), (5, 5, 2)]
    )
    expected = [
        ("missing_id", 2, 1, 1),
        ("missing_score", 1, 1, 1),
        ("non_finite_score", 3, 2, 2),
        ("conflicting", 3, 1, 1),
        ("repeated", 0, 0, 0),
        ("clean", 1, 1, 1),
    ]
    assert_rows_equal(quality.quality_report(ratings_df), expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_long_vector_is_split_into_full_blocks_regardless_of_partitioning(
    spark, partitions
):
    rows = (
        [(user % 20, 7, float(user)) for user in range(40)]
        + [(3, 7, 1.0)] * 15
        + [(1, 8, 2.0)]
    )
    blocks = profiles.vector_blocks(
        create_ratings_df(spark, rows).repartition(partitions), ITEMS, block_size=8
    )
    entries = sorted((user, score) for user, item, score in rows if item == 7)
    expected = [(7, block, entries[8 * block : 8 * block + 8]) for block in range(7)]
    assert_rows_equal(
        blocks.select("item_id", "block", "entries"), [*expected, (8, 0, [(1, 2.0)])]
    )
    expected_merged = (7, entries, 55, sum(score**2 for _, score in entries))
    assert_rows_equal(
        profiles.merge_vector_blocks(blocks, ITEMS),
        [expected_merged, (8, [(1, 2.0)], 1, 4.0)],
    )
