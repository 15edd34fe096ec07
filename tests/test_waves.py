"""Tests that shuffle-heavy steps return the same rows when run in sequential batches (waves)."""

import pytest

from kinrec.operators import measures, neighbors, ratings, recommend, waves
from kinrec.sources.scratch import materialize
from tests.support import (
    assert_rows_equal,
    generate_ratings,
    create_ratings_df,
    collect_rows,
)


@pytest.fixture
def steps_in_waves(spark, monkeypatch):
    """Return a helper that asserts a job's output is the same in one and two batches, and counts the batched steps."""

    def run_and_compare(job) -> int:
        ratings_df = materialize(create_ratings_df(spark, generate_ratings(5)))
        expected = collect_rows(job(ratings_df))
        batched_steps = []
        materialize_parts = waves.materialize_parts
        monkeypatch.setattr(waves, "VALUES_PER_WAVE", 1)
        monkeypatch.setattr(waves, "MAX_WAVES", 2)
        monkeypatch.setattr(
            waves,
            "materialize_parts",
            lambda parts: batched_steps.append(parts) or materialize_parts(parts),
        )
        assert expected
        assert_rows_equal(job(ratings_df), expected)
        return len(batched_steps)

    return run_and_compare


def test_item_neighbors(steps_in_waves, monkeypatch):
    monkeypatch.setattr("kinrec.operators.pairing.CELLS_PER_SHARD", 5)
    assert steps_in_waves(neighbors.item_neighbors) == 1


def test_inverse_frequency_neighbors_with_large_groups(steps_in_waves, monkeypatch):
    monkeypatch.setattr("kinrec.operators.pairing.CROWD_SIZE", 8)
    assert steps_in_waves(measures.inverse_frequency_neighbors) == 1


def test_pearson_neighbors(steps_in_waves):
    assert steps_in_waves(lambda df: measures.pearson_neighbors(df, min_shared=3)) == 1


def test_user_based_recommendations(steps_in_waves):
    assert (
        steps_in_waves(lambda df: recommend.UserRecommender.fit(df).recommendations())
        == 2
    )
