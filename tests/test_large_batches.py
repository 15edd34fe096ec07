"""Test that batches affecting much of a stored table shuffle it as few times as possible."""

import pytest

from kinrec.operators import ratings, skew
from kinrec.params import ModelParams
from kinrec.sources import buckets
from kinrec.sources.store import Draft, Store
from tests.support import (
    INVALID_RATINGS,
    assert_rows_equal,
    generate_ratings,
    create_ratings_df,
    collect_rows,
    collect_shuffle_metrics,
)


def test_merge_shuffles_stored_rows_once(shuffling, tmp_path, monkeypatch):
    shuffled_row_counts = []
    original_write_parts = Draft._write_parts
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 500)
    monkeypatch.setattr(
        Draft,
        "_write_parts",
        lambda *args: shuffled_row_counts.extend(collect_shuffle_metrics(args[-1]))
        or original_write_parts(*args),
    )
    with Store(shuffling, tmp_path).update() as draft:
        draft.replace(
            "numbers", shuffling.range(600).selectExpr("id % 300 AS key", "id")
        )
        updates = shuffling.range(20).selectExpr("295 + id % 10 AS key", "id")
        draft.merge(
            "numbers", updates, ["key"], clear=shuffling.range(290, 297).toDF("key")
        )
        expected = [(n % 300, n) for n in range(600) if n % 300 < 290] + collect_rows(
            updates
        )
        assert_rows_equal(draft.read("numbers"), expected)
        assert len(draft.folders("numbers")) > 1 and shuffled_row_counts == [627]


@pytest.mark.parametrize("words", [2, 100])
def test_filter_by_many_ids_avoids_shuffle_when_bitmap_is_small(
    shuffling, monkeypatch, words
):
    monkeypatch.setattr(skew, "MAX_FILTER_IDS", 2)
    monkeypatch.setattr(skew, "MAX_BITMAP_WORDS", words)
    matched_ids = [-(2**63), -65, -1, 0, 63, 63, 64, 2**63 - 1]
    unmatched_ids = [None, -64, -2, 1, 31, 127, 2**32]
    df = shuffling.createDataFrame(
        list(enumerate(matched_ids + unmatched_ids)), "place long, id long"
    )
    ids_df = shuffling.createDataFrame([(n,) for n in [*matched_ids, None]], "id long")
    filtered_df = skew.filter_by_ids(df, ids_df, "id")
    assert_rows_equal(filtered_df, list(enumerate(matched_ids)))
    assert bool(collect_shuffle_metrics(filtered_df)) == (words == 2)
    assert_rows_equal(
        skew.bitmap_filter_join(df, ids_df, "id", "left_anti"),
        list(enumerate(unmatched_ids, len(matched_ids))),
    )


@pytest.mark.parametrize("score", [1.0, -1.0])
def test_hot_user_is_never_shuffled_to_one_partition(shuffling, monkeypatch, score):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 60)
    hot_user_rows = [(99, item, score if item > 2 else 1.0) for item in range(100)]
    other_rows = [*generate_ratings(1), *INVALID_RATINGS, (None, 2, 1.0)]
    ratings_df = create_ratings_df(shuffling, other_rows + hot_user_rows)
    params = ModelParams(max_user_prefs=50)
    eligible_df, n_partitions = ratings.partition_eligible_ratings(ratings_df, params)
    assert_rows_equal(
        eligible_df, collect_rows(ratings.filter_by_eligible_users(ratings_df, params))
    )
    assert (
        collect_shuffle_metrics(eligible_df) == [len(other_rows) - 2]
        if score > 0
        else n_partitions is None
    )
