"""Test alternative similarity measures, the sweep and offer allocation against plain Python implementations."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import permutations
from statistics import mean

import pytest

from kinrec import ITEMS, USERS, ModelParams
from kinrec.operators import catalog, measures
from kinrec.operators.allocation import allocate_offers
from tests import brute_force
from tests.support import assert_rows_equal, generate_ratings, create_ratings_df, table

RATINGS = generate_ratings(21, users=60, items=12)


def get_max_scores(rows) -> dict[tuple[int, int], float]:
    return {(user, item): score for user, item, score in sorted(rows)}


def build_sparse_vectors(scores: dict, axis) -> dict[int, dict]:
    entries = (
        (i, (u, s)) if axis is ITEMS else (u, (i, s)) for (u, i), s in scores.items()
    )
    return {
        key: dict(cells) for key, cells in brute_force.group_by_key(entries).items()
    }


def brute_force_top_k(
    vectors: dict, similarity_fn, top_k: int, decimals: int = 9
) -> list[tuple]:
    """Return top-k ``(id, neighbor_id, rank, n_shared, value)`` rows by ``similarity_fn(a, b, shared_keys)``, skipping None."""
    edges = []
    for a, b in permutations(vectors, 2):
        shared_keys = sorted(vectors[a].keys() & vectors[b].keys())
        if (
            shared_keys
            and (value := similarity_fn(vectors[a], vectors[b], shared_keys))
            is not None
        ):
            edges.append((a, (-round(value, decimals), b, len(shared_keys), value)))
    neighbor_lists = brute_force.group_by_key(edges).items()
    return [
        (a, e[1], rank, *e[2:])
        for a, entries in neighbor_lists
        for rank, e in enumerate(sorted(entries)[:top_k], 1)
    ]


ITEM_VECTORS = build_sparse_vectors(
    {cell: score for cell, score in get_max_scores(RATINGS).items() if score > 0}, ITEMS
)


def test_jaccard(spark):
    def jaccard_similarity(a, b, shared_keys):
        return len(shared_keys) / len(a | b) if len(shared_keys) >= 2 else None

    assert_rows_equal(
        measures.jaccard_neighbors(create_ratings_df(spark, RATINGS), 3),
        brute_force_top_k(ITEM_VECTORS, jaccard_similarity, 3),
    )


def test_log_likelihood(spark):
    n_users = len({row[0] for row in RATINGS})

    def entropy(*counts):
        return -sum(count * math.log(count / n_users) for count in counts if count)

    def log_likelihood_ratio(a, b, shared_keys):
        a, b, n_shared = len(a), len(b), len(shared_keys)
        joint_entropy = entropy(
            n_shared, a - n_shared, b - n_shared, n_users - a - b + n_shared
        )
        llr = 2 * (entropy(a, n_users - a) + entropy(b, n_users - b) - joint_entropy)
        return (
            llr if n_shared >= 2 and n_shared * n_users > a * b and llr >= 0.3 else None
        )

    expected = brute_force_top_k(ITEM_VECTORS, log_likelihood_ratio, 3, decimals=6)
    assert expected
    assert_rows_equal(
        measures.log_likelihood_neighbors(
            create_ratings_df(spark, RATINGS), 3, min_llr=0.3
        ),
        expected,
    )


def test_adjusted_cosine(spark):
    user_means = {
        user: mean(scores.values())
        for user, scores in build_sparse_vectors(get_max_scores(RATINGS), USERS).items()
    }
    centered_vectors = build_sparse_vectors(
        {
            cell: score - user_means[cell[0]]
            for cell, score in get_max_scores(RATINGS).items()
        },
        ITEMS,
    )

    def cosine_with_shrinkage(a, b, shared_keys):
        cosine = (
            sum(a[user] * b[user] for user in shared_keys)
            / math.hypot(*a.values())
            / math.hypot(*b.values())
        )
        return (
            value
            if (value := cosine * len(shared_keys) / (len(shared_keys) + 10)) >= 0.01
            else None
        )

    assert_rows_equal(
        measures.adjusted_cosine_neighbors(create_ratings_df(spark, RATINGS), 3, 0.01),
        brute_force_top_k(centered_vectors, cosine_with_shrinkage, 3),
    )


def test_inverse_frequency(spark):
    rater_counts = Counter(item for _, item in get_max_scores(RATINGS))
    n_users = len({row[0] for row in RATINGS})
    weighted_ratings = [
        (*cell, score * math.log(n_users / rater_counts[cell[1]]))
        for cell, score in get_max_scores(RATINGS).items()
    ]
    params = ModelParams(top_k=3)
    expected = brute_force.rank_pairs(
        brute_force.similar_pairs(weighted_ratings, USERS, 0.4), 3
    )
    assert_rows_equal(
        measures.inverse_frequency_neighbors(create_ratings_df(spark, RATINGS), params),
        expected,
    )


def test_cross_category_neighbors_exclude_same_and_unknown_categories(spark):
    categories = {item: ("a", "a", "b", "c", None)[item % 5] for item in range(11)}
    pairs = [
        pair
        for pair in brute_force.similar_pairs(RATINGS, ITEMS, 0.1)
        if all(map(categories.get, pair[:2]))
    ]
    ranked_pairs = brute_force.rank_pairs(
        [pair for pair in pairs if categories[pair[0]] != categories[pair[1]]], 2
    )
    items = table(
        spark,
        "item_catalog",
        [(item, None, category, None, None) for item, category in categories.items()],
    )
    actual = catalog.cross_category_neighbors(
        create_ratings_df(spark, RATINGS), items, top_k=2
    )
    assert_rows_equal(
        actual,
        [
            (a, b, categories[b], rank, similarity)
            for a, b, rank, similarity, _ in ranked_pairs
        ],
    )


def test_offer_allocation_matches_single_greedy_pass(spark):
    rng = random.Random(3)
    rows = [
        (user, item, float(rng.randint(1, 3)))
        for user in range(14)
        for item in {0, *rng.sample(range(9), 4)}
    ]
    offers_per_user = Counter()
    offers_per_item = Counter()
    expected = []
    for user, item, score in sorted(rows, key=lambda row: (-row[2], *row[:2])):
        if offers_per_user[user] < 2 and offers_per_item[item] < 3:
            offers_per_user[user] += 1
            offers_per_item[item] += 1
            expected.append((user, item, score, offers_per_user[user]))
    assert_rows_equal(
        allocate_offers(create_ratings_df(spark, rows), per_user=2, per_item=3),
        expected,
    )
    assert allocate_offers(create_ratings_df(spark, [])).isEmpty()
