from itertools import combinations

import pytest

from kinrec import ITEMS
from kinrec.operators import clones
from kinrec.plans import audits
from tests import brute_force
from tests.support import INVALID_RATINGS, assert_rows_equal, create_ratings_df

BASE_ITEMS = set(range(10))
# Users 1-6 form a rating ring (6 is linked only via 4). Users 7 and 8 like too few items; the rest share only one popular item.
LIKED_ITEMS_BY_USER = {
    1: BASE_ITEMS,
    2: BASE_ITEMS,
    3: BASE_ITEMS,
    4: BASE_ITEMS - {0, 1},
    5: BASE_ITEMS | {10},
    6: BASE_ITEMS - {0, 1, 2},
    7: {1, 2},
    8: {1, 2},
}
LIKED_ITEMS_BY_USER |= {
    user: {0, *range(10 * user, 10 * user + 4)} for user in range(10, 40)
}
RATINGS = [
    (user, item, 3.0) for user, items in LIKED_ITEMS_BY_USER.items() for item in items
] + [(1, 0, 5), (2, 77, 0), (4, 0, -1)]


@pytest.fixture(scope="module")
def ratings(spark):
    return create_ratings_df(spark, RATINGS)


def test_duplicate_profiles_are_compared_as_sets(spark):
    original = [(1, 1, 4.0), (1, 2, 0.0)]
    reordered_with_duplicate = [(2, 2, -0.0), (2, 1, 4.0), (2, 1, 4.0)]
    scores_swapped = [(3, 1, 0.0), (3, 2, 4.0)]
    ratings_df = create_ratings_df(
        spark, original + reordered_with_duplicate + scores_swapped
    )
    assert_rows_equal(
        clones.find_duplicate_profiles(ratings_df, min_size=2),
        [(1, 1, 2, 2), (2, 1, 2, 2)],
    )


def test_finds_near_duplicate_users(ratings):
    expected = [
        (a, b, jaccard)
        for a, b in combinations(
            [
                user
                for user in LIKED_ITEMS_BY_USER
                if len(LIKED_ITEMS_BY_USER[user]) >= 5
            ],
            2,
        )
        if (
            jaccard := len(LIKED_ITEMS_BY_USER[a] & LIKED_ITEMS_BY_USER[b])
            / len(LIKED_ITEMS_BY_USER[a] | LIKED_ITEMS_BY_USER[b])
        )
        >= 0.8
    ]
    assert_rows_equal(clones.find_near_duplicate_users(ratings), expected)


def test_rating_ring_includes_transitive_near_duplicates(ratings):
    assert_rows_equal(
        clones.find_rating_rings(ratings), [(user, 1, 6) for user in range(1, 7)]
    )


def test_rating_ring_counts_as_one_user_in_item_model(spark, tmp_path):
    create_ratings_df(spark, RATINGS + INVALID_RATINGS).write.parquet(
        str(tmp_path / "ratings.parquet")
    )
    expected = brute_force.model(
        [row for row in RATINGS if not 2 <= row[0] <= 6], ITEMS
    )
    assert_rows_equal(
        audits.item_neighbors_without_rings(spark, str(tmp_path)), expected
    )
