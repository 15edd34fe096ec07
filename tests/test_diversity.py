"""Test that similarities between a user's candidates are looked up in the task that reranks them."""

from kinrec.operators.diversity import diversify
from tests.support import assert_rows_equal


def test_diversify_does_not_join_similar_pairs_per_user(spark, capsys):
    recommendations = [
        (1, 30, 1, 10.0),
        (1, 20, 2, 9.0),
        (1, 10, 3, 8.0),
        (2, 20, 1, 10.0),
        (2, 10, 2, 9.0),
        (2, 50, 3, 8.0),
    ]
    recommendations = spark.createDataFrame(
        recommendations, "user_id long, item_id long, rank int, score double"
    )
    pairs = spark.createDataFrame(
        [(20, 30, 0.9), (10, 40, 1.0)], "id_a long, id_b long, similarity double"
    )
    diversified = diversify(recommendations, pairs, picks=2)
    diversified.explain()
    assert not any(
        "Join" in line and "user_id" in line
        for line in capsys.readouterr().out.splitlines()
    )
    assert_rows_equal(
        diversified, [(1, 30, 1, 1), (1, 10, 2, 3), (2, 20, 1, 1), (2, 10, 2, 2)]
    )
