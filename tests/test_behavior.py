"""Test sessions, baskets, tags and diversified recommendations against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from kinrec.operators import baskets, catalog, pairing
from kinrec.operators.diversity import recommend_diverse_items
from kinrec.params import ITEMS, ModelParams
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    generate_ratings,
    generate_visits,
    create_ratings_df,
    table,
)

VISITS = generate_visits(2)


def test_association_rules(spark):
    rng = random.Random(0)
    item_ids = (*range(7), None)
    quantities = (1, 1, 2, 0, -1, None)
    entries = [
        (rng.randrange(30), rng.choice(item_ids), rng.choice(quantities))
        for _ in range(280)
    ]
    items_by_basket = brute_force.group_by_key(
        (basket, item)
        for basket, item, quantity in entries
        if item is not None and (quantity or 0) > 0
    )
    eligible_baskets = [
        sorted(set(items)) for items in items_by_basket.values() if len(set(items)) <= 5
    ]
    support = Counter(
        subset
        for items in eligible_baskets
        for size in (1, 2, 3)
        for subset in combinations(items, size)
    )
    expected = []
    for items, count in support.items():
        for consequent in items if len(items) > 1 and count >= 3 else ():
            antecedent = tuple(item for item in items if item != consequent)
            if (confidence := count / support[antecedent]) >= 0.4:
                lift = confidence * len(eligible_baskets) / support[(consequent,)]
                expected.append((antecedent, consequent, count, confidence, lift))
    assert any(len(rule[0]) == 2 for rule in expected)
    assert_rows_equal(
        baskets.association_rules(table(spark, "basket_entries", entries), 3, 0.4, 5),
        expected,
    )


def test_normalizes_tags_and_ignores_frequent_tags(spark):
    tags = {
        1: [" Édition ", "red", "RED", "", None, "all"],
        2: ["édition", "\tred", "all"],
        3: ["all"],
        4: None,
    }
    items = table(
        spark,
        "item_catalog",
        [(item, None, None, tag_list, None) for item, tag_list in tags.items()],
    )
    ratings = create_ratings_df(
        spark, [(1, 1, 1), (1, 2, 0), (1, 2, 0), (1, 3, 1), (2, 3, 1)]
    )
    assert_rows_equal(
        catalog.cold_item_neighbors(
            ratings, items, min_item_ratings=2, max_tag_items=2
        ),
        [(1, 2, 1, 1 / 3)],
    )


@pytest.mark.parametrize("crowd_size", [1000, 8])
def test_diverse_recommendations_match_greedy_selection(spark, monkeypatch, crowd_size):
    monkeypatch.setattr(pairing, "CROWD_SIZE", crowd_size)
    tied_ratings = [
        (98, 96, 1.0),
        (98, 97, 1.0),
        (98, 98, 1.0),
        (99, 98, 1.0),
        (99, 99, 1.0),
    ]
    rows = generate_ratings(9) + tied_ratings
    params = ModelParams(top_k=3, min_similarity=0.15)
    recommendations = brute_force.recommendations(rows, params)
    similarity_by_pair = {
        pair[:2]: pair[-1] for pair in brute_force.similar_pairs(rows, ITEMS, 0.15)
    }

    def max_similarity(item, selected):
        return max(
            (
                similarity_by_pair.get((min(item, other), max(item, other)), 0)
                for other in selected
            ),
            default=0,
        )

    expected = []
    for user, candidates in brute_force.group_by_key(
        (row[0], row[1:]) for row in recommendations if row[3] > 0
    ).items():
        max_score, selected = max(score for *_, score in candidates), []
        for position in range(1, min(len(candidates), 5) + 1):
            gains = {
                (item, rank): 0.7 * score / max_score
                - 0.3 * max_similarity(item, selected)
                for item, rank, score in candidates
                if item not in selected
            }
            _, item, rank = min(
                (-round(gain, 9), *candidate) for candidate, gain in gains.items()
            )
            selected.append(item)
            expected.append((user, item, position, rank))
    assert any(position != rank for *_, position, rank in expected)
    assert_rows_equal(
        recommend_diverse_items(create_ratings_df(spark, rows), params, picks=5),
        expected,
    )
