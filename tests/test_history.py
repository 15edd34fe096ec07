"""Test the stored rating history against a replay of the event feed."""

from itertools import zip_longest

import pytest
from kinrec.jobs import history
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    at,
    generate_rating_events,
    generate_ratings,
    create_ratings_df,
    table,
)

ROWS = generate_ratings(3, users=8, items=8)
EVENTS = generate_rating_events(4, count=150, users=6, items=4)


def replay_events(initial_rows, events) -> list[tuple]:
    change_events = sorted(
        {event for event in events if brute_force.counts_as_change(event)},
        key=lambda e: (e[5], e[0]),
    )
    events_by_key = brute_force.group_by_key(
        (event[1:3], event) for event in change_events
    )
    periods = [
        (
            *row,
            None,
            None,
            events_by_key[row[:2]][0][5] if row[:2] in events_by_key else None,
        )
        for row in initial_rows
    ]
    for key, key_events in events_by_key.items():
        for (event_id, _, _, event_type, score, start, _), end in zip_longest(
            key_events, (event[5] for event in key_events[1:])
        ):
            if event_type == "rate" and start != end:
                periods.append((*key, score, event_id, start, end))
    return periods


def test_skewed_user_item_key_is_split_across_tasks(spark, store):
    rows = [(0, 0, 1.0)] * 300
    events = [
        (n, 0, 0, ("rate", "rate", "unrate")[n % 3], 2.0, at(n * 7 % 150), at(n))
        for n in range(400)
    ]
    history.initialize_history(create_ratings_df(spark, rows), store)
    history.merge_history_events(table(spark, "rating_events", events), store)
    assert_rows_equal(history.read_validity_periods(store), replay_events(rows, events))
