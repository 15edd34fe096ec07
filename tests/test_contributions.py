"""Test shuffle behavior when computing score contributions from ratings."""

import pytest

from kinrec import ItemRecommender
from kinrec.plans.recommendations import recommend_unrated_in_stock
from tests.support import (
    assert_rows_equal,
    generate_ratings,
    create_ratings_df,
    collect_rows,
)


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def recommender(session):
    return ItemRecommender.fit(create_ratings_df(session, generate_ratings(6)))


def test_contributions_for_storage_are_not_shuffled_by_user(recommender, capsys):
    contributions = recommender.candidates(by_user=False)
    contributions.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("Join")[0]
    assert_rows_equal(contributions, collect_rows(recommender.candidates()))


def test_stock_join_does_not_shuffle_scores(session, small_shop, capsys):
    recommend_unrated_in_stock(session, small_shop).explain()
    assert "Exchange" not in capsys.readouterr().out.partition("Generate inline")[0]


def test_sources_are_found_without_shuffling_by_item(recommender, capsys):
    recommender.sources().explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert shuffles and not any("item_id" in line for line in shuffles)
