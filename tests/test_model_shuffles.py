"""Test how many times ratings and vector cells are shuffled when building a model."""

import pytest

from kinrec.operators import cosine, pairing, skew, vectors
from kinrec.operators.ratings import filter_ratings
from kinrec.params import ITEMS, USERS
from kinrec.sources.scratch import materialize
from tests.support import (
    assert_rows_equal,
    generate_ratings,
    create_ratings_df,
    collect_rows,
    collect_shuffle_metrics,
)

RATINGS = generate_ratings(2)


@pytest.fixture(scope="module")
def cells(shuffling):
    return materialize(
        vectors.vector_cells(create_ratings_df(shuffling, RATINGS), USERS)
    )


@pytest.mark.parametrize("axis", [ITEMS, USERS])
def test_user_filtering_and_vectorization_share_one_shuffle(shuffling, axis):
    assert collect_shuffle_metrics(
        vectors.vector_cells(
            filter_ratings(create_ratings_df(shuffling, RATINGS)), axis
        )
    ) == [len(RATINGS)]


def test_large_groups_shuffle_only_their_own_cells(cells, monkeypatch):
    monkeypatch.setattr(pairing, "CROWD_SIZE", 15)
    large_group_cells = cosine.normed_groups(cells).crowded
    assert (
        max(collect_shuffle_metrics(large_group_cells))
        == large_group_cells.count()
        < cells.count()
    )


def test_materialized_cells_are_not_rewritten(cells):
    assert set(cells.inputFiles()) <= set(
        cosine.normed_groups(cells).small.inputFiles()
    )


def test_groups_for_query_ids_are_found_without_shuffling_cells(
    shuffling, cells, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        pairing,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    small_group_cells = cosine.normed_groups(cells, shuffling.range(3)).small
    query_user_items = {item for user, item, _ in RATINGS if user in range(3)}
    keys = collect_rows(cells.select("id", "feature"))
    expected = [
        (user, item, user not in range(3))
        for user, item in keys
        if item in query_user_items
    ]
    assert_rows_equal(small_group_cells.select("id", "feature", "passive"), expected)
    assert collect_shuffle_metrics(materialized_dfs[0]) == []


def test_cells_are_packed_in_one_shuffle(cells, monkeypatch):
    monkeypatch.setattr(
        vectors,
        "supersede",
        lambda long_vectors, packed_vectors: collect_shuffle_metrics(packed_vectors),
    )
    assert vectors.pack_vectors(cells) == [cells.count()]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_shuffles_no_more_than_plain_join(shuffling, how):
    df = shuffling.range(50).selectExpr(
        "id AS `row.number`", "nullif(id % 7, 0) AS key"
    )
    lookup_df = shuffling.range(5).selectExpr("-id AS fact", "nullif(id, 0) AS key")
    actual = skew.skew_safe_join(df, lookup_df, "key", how)
    expected = df.join(lookup_df, "key", how)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, collect_rows(expected))
    assert collect_shuffle_metrics(actual, "dataSize") == collect_shuffle_metrics(
        expected, "dataSize"
    )
