"""Test that per-user data is joined to the larger recommendation lists without reshuffling the lists."""

import pytest

from kinrec import ItemRecommender
from kinrec.learning.reranker import build_examples
from kinrec.operators import graph, pairing, skew
from kinrec.operators.recommend import materialize_eligible_ratings
from tests.support import (
    assert_rows_equal,
    at,
    create_ratings_df,
    collect_rows,
    collect_shuffle_metrics,
    table,
)

USERS, ITEMS, NEIGHBORS = 60, 40, 10


@pytest.fixture(scope="module")
def recommender(shuffling):
    """Build a recommender where each user rates three items and an item's neighbors are the next ids, wrapping around."""
    ratings = [
        (user, (user + offset) % ITEMS, 1.0 + offset % 5)
        for user in range(USERS)
        for offset in (0, 8, 21)
    ]
    edges = shuffling.range(ITEMS).selectExpr(
        "id", f"explode(sequence(1, {NEIGHBORS})) AS rank"
    )
    model = edges.selectExpr(
        "id", f"(id + rank) % {ITEMS} AS neighbor_id", "rank", "1D / rank AS weight"
    )
    return ItemRecommender(create_ratings_df(shuffling, ratings), model)


def test_examples_are_shuffled_only_by_item(shuffling, recommender, monkeypatch):
    events = table(
        shuffling,
        "rating_events",
        [(n, n % 2, n, "rate", 4.0, at(0), at(0)) for n in range(20)],
    )
    ratings = recommender.eligible
    explanations = recommender.explanations()
    expected = collect_rows(build_examples(explanations, ratings, events))
    examples = build_examples(explanations, ratings, events, ratings)
    assert_rows_equal(examples, expected)
    assert {row[2] for row in expected} == {0, 1}
    assert (
        sum(
            row_count >= len(expected)
            for row_count in collect_shuffle_metrics(examples)
        )
        == 1
    )
    monkeypatch.setattr(pairing, "CROWD_SIZE", 5)
    assert_rows_equal(build_examples(explanations, ratings, events, ratings), expected)


def test_random_walk_candidates_are_not_shuffled(recommender):
    ratings = recommender.eligible
    recommendations = graph.recommend_by_walk(
        ratings, ratings, recommender.model, steps=1
    )
    assert recommendations.count() == 10 * USERS
    assert max(collect_shuffle_metrics(recommendations)) <= ratings.count()


def test_shuffle_size_is_under_thirty_bytes_per_contribution(recommender):
    contributions = recommender.candidates()
    assert contributions.count() == 3 * USERS * NEIGHBORS
    assert (
        max(collect_shuffle_metrics(contributions, "dataSize"))
        < 30 * contributions.count()
    )


def test_materialized_ratings_are_not_reshuffled_by_user(
    shuffling, recommender, monkeypatch
):
    monkeypatch.setattr(skew, "TINY_INPUT", 0)
    tables_before = shuffling.catalog.listTables()
    materialized = ItemRecommender(
        materialize_eligible_ratings(recommender.eligible), recommender.model
    )
    assert (
        collect_shuffle_metrics(materialized.sources())
        == collect_shuffle_metrics(materialized.excluded())
        == []
    )
    assert_rows_equal(
        materialized.explanations(), collect_rows(recommender.explanations())
    )
    assert shuffling.catalog.listTables() == tables_before
