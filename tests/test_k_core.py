"""Test that a k-core iteration that removes few nodes does not shuffle the edges."""

import pytest

from kinrec.operators import graph
from tests.support import assert_rows_equal, create_ratings_df


@pytest.mark.parametrize("limit", [0, 10])
def test_low_degree_nodes_are_broadcast_when_within_limit(
    spark, monkeypatch, capsys, limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_supersede = graph.supersede
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", limit)
    monkeypatch.setattr(
        graph,
        "supersede",
        lambda old, new: new.explain() or original_supersede(old, new),
    )
    core = [(0, 0), (0, 1), (1, 0), (1, 1)]
    tail = [(1, 2), (2, 2), (2, 3)]
    assert_rows_equal(
        graph.k_core(
            create_ratings_df(session, [(*edge, 1) for edge in core + tail]), 2
        ),
        core,
    )
    assert ("SortMergeJoin" in capsys.readouterr().out) == (limit == 0)
