"""Test that two tables of ranked lists are diffed per list rather than per row."""

from kinrec.operators.changes import diff_ranked_lists
from tests.support import assert_rows_equal, collect_shuffle_metrics


def test_each_list_is_shuffled_as_one_row(shuffling):
    def create_ranked_df(items_by_user: dict):
        rows = [
            (user, item, rank)
            for user, items in items_by_user.items()
            for rank, item in enumerate(items, 1)
        ]
        return shuffling.createDataFrame(
            rows[::-1], "user_id long, item_id long, rank int"
        ).coalesce(1)

    actual = diff_ranked_lists(
        create_ranked_df({1: [5, 6, 7], 2: [5], 4: range(50)}),
        create_ranked_df({1: [5, 7, 8], 3: [6], 4: range(50)}),
    )
    expected = [
        (1, 6, "delete", 2, None),
        (1, 7, "update", 3, 2),
        (1, 8, "insert", None, 3),
    ]
    assert_rows_equal(
        actual, [*expected, (2, 5, "delete", 1, None), (3, 6, "insert", None, 1)]
    )
    assert collect_shuffle_metrics(actual) == [3, 3]
