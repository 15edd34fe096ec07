"""Tests that candidates are aggregated, filtered and ranked in the task that explodes the neighbor lists."""

from dataclasses import replace

from kinrec import ItemRecommender
from kinrec.operators import pairing
from tests.support import (
    assert_rows_equal,
    generate_ratings,
    create_ratings_df,
    collect_rows,
)


def test_candidates_are_shuffled_only_when_user_exceeds_task_size_limit(
    spark, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    recommender = ItemRecommender.fit(create_ratings_df(session, generate_ratings(6)))

    def shuffles_candidates(df) -> bool:
        df.explain()
        return "Exchange" in capsys.readouterr().out.partition("Generate inline")[0]

    unshuffled_df = recommender.recommendations()
    assert not shuffles_candidates(unshuffled_df) and not shuffles_candidates(
        recommender.explanations()
    )
    monkeypatch.setattr(pairing, "CROWD_SIZE", 8)
    shuffled_df = replace(recommender).recommendations()
    assert shuffles_candidates(shuffled_df)
    assert_rows_equal(unshuffled_df, collect_rows(shuffled_df))
