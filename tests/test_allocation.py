"""Test that offer allocation is independent of how many candidates are finalized per batch."""

from collections import Counter

from kinrec.operators import waves
from kinrec.operators.allocation import allocate_offers
from tests.support import assert_rows_equal, create_ratings_df


def test_batched_allocation_matches_greedy_reference(spark, monkeypatch):
    materialize_calls = []
    original_materialize = waves.materialize_parts
    monkeypatch.setattr(waves, "VALUES_PER_WAVE", 50)
    monkeypatch.setattr(waves, "MAX_WAVES", 2)
    monkeypatch.setattr(
        waves,
        "materialize_parts",
        lambda parts: materialize_calls.append(parts) or original_materialize(parts),
    )
    rows = [
        (user, item, float((user * 5 + item * 3) % 7))
        for user in range(6)
        for item in range(4)
    ]
    user_counts = Counter()
    item_counts = Counter()
    expected = []
    for user, item, score in sorted(rows, key=lambda row: (-row[2], *row)):
        if user_counts[user] < 2 and item_counts[item] < 3:
            user_counts[user] += 1
            item_counts[item] += 1
            expected.append((user, item, score, user_counts[user]))
    assert_rows_equal(
        allocate_offers(create_ratings_df(spark, rows), per_user=2, per_item=3),
        expected,
    )
    assert materialize_calls
