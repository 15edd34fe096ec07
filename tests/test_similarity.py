"""Tests for the default and hot-key paths of the similarity search against a brute-force reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, when, xxhash64

from kinrec import USERS, ModelParams, RecommendParams, recommend
from kinrec.operators import crowds, pairing
from kinrec.operators.cone_search import SearchParams
from kinrec.operators.cosine import normed_groups, similar_pairs
from kinrec.operators.neighbors import build_model
from kinrec.operators.vectors import vector_cells
from tests import brute_force
from tests.support import SCORES, assert_rows_equal, generate_ratings, create_ratings_df

MODEL_SCHEMA = "id long, neighbor_id long, rank int, similarity double, weight double"


def make_skewed_ratings(seed):
    """Generate ratings skewed toward items 0 and 1, with many ties and mixed-sign scores on long-tail items."""
    rng = random.Random(seed)
    rows = [(user, 0, rng.choice((4.0, 5.0))) for user in range(60)]
    rows += [(user, 1, rng.choice((-3.0, 3.0))) for user in range(0, 60, 3)]
    return rows + [
        (user, 2 + user // 6, rng.choice((-2.0, -1.0, 1.0, 2.0))) for user in range(60)
    ]


def sliders(seed):
    """Generate ratings with three hot items and distinct, continuous scores.

    Includes negative scores, conflicting duplicates and users who rated only hot items.
    """
    rng = random.Random(seed)
    rows = [
        (user, 0, rng.uniform(-2, 5))
        for user in range(90)
        for _ in range(1 + (user % 11 == 0))
    ]
    rows += [
        (user, item, rng.uniform(-2, 5))
        for user in range(90)
        for item in (1, 2)
        if rng.random() < 0.4
    ]
    return rows + [(user, 3 + user // 5, rng.uniform(-2, 3)) for user in range(70)]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(st.integers(-2, 5), st.integers(-2, 5), st.sampled_from(SCORES)),
        min_size=25,
        max_size=60,
    ),
    scoring=st.sampled_from(("weighted", "boolean")),
    exclude=st.sampled_from(("seeds", "rated")),
)
def test_recommendations_match_brute_force(spark, rows, scoring, exclude):
    model_params = ModelParams(
        max_user_prefs=8, min_item_ratings=3, top_k=3, min_similarity=0.1
    )
    params = RecommendParams(max_seeds=2, top_n=3, scoring=scoring, exclude=exclude)
    expected = brute_force.recommendations(rows, model_params, params)
    assert_rows_equal(
        recommend(create_ratings_df(spark, rows), model_params, params), expected
    )


# In "near ties", similarities differ only beyond the ninth decimal, so the ID tie-break must override their order.
RATING_DATASETS = {
    "messy": generate_ratings(2),
    "ties and setbacks": make_skewed_ratings(3),
    "sliders": sliders(4),
    "near ties": [
        row
        for user in range(20)
        for row in ((user, 0, 4.0), (user, 1 + user, 3 - user * 1e-11))
    ],
}


def test_hot_item_does_not_cause_pair_explosion(spark):
    num_users = 6_000

    def build_user_cells(hot_item_score):
        user = col("user_id")
        is_hot_item = col("place") == 0
        df = spark.range(num_users).select(
            col("id").alias("user_id"), explode(lit([0, 1, 2])).alias("place")
        )
        item = when(is_hot_item, -1).otherwise(
            pmod(xxhash64(user, "place"), lit(num_users))
        )
        score = when(is_hot_item, hot_item_score).otherwise(
            2.0 + pmod(F.hash(user, "place"), lit(3))
        )
        return vector_cells(
            df.select(user, item.alias("item_id"), score.alias("score")), USERS
        )

    low_score_groups = pairing.split_groups(build_user_cells(1.0), sq=F.sum("cell_sq"))
    assert (
        crowds.find_large_group_pairs(
            low_score_groups.crowded, None, 0.4, SearchParams()
        ).count()
        == 0
    )
    # With a hot item score of 5, all 18 million pairs are above the threshold.
    assert similar_pairs(build_user_cells(5.0), 0.4, top_k=5).count() < 10 * num_users
