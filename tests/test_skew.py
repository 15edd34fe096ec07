"""Tests that hot keys are distributed across tasks and core query plans use only scalable operators."""

import pytest
from pyspark.sql.functions import col, count_if, desc, lit, spark_partition_id, when

from kinrec import ItemRecommender, item_neighbors
from kinrec.operators import ranking, skew
from kinrec.plans import shop
from kinrec.sources.scratch import materialize
from tests.support import assert_rows_equal

NUM_ROWS = 30_000


@pytest.fixture
def cluster(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and lowering AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


@pytest.fixture
def lopsided(cluster):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000 + 1)
    return cluster.range(NUM_ROWS, numPartitions=12).withColumn("key", key)


def largest_task_share(df):
    sizes = [
        row[1]
        for row in df.groupBy(spark_partition_id())
        .agg(count_if(col("id") >= 0))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_group_totals_salt_hot_key(cluster, lopsided, monkeypatch):
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 200)
    totals_df = skew.with_group_totals(lopsided, "key", "n")
    assert largest_task_share(totals_df) < 0.12
    assert_rows_equal(
        totals_df.groupBy("n").count(),
        [(NUM_ROWS // 3, NUM_ROWS // 3), (20, 2 * NUM_ROWS // 3)],
    )


def test_group_totals_salt_duplicate_rows(cluster, lopsided, monkeypatch):
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 200)
    assert (
        largest_task_share(
            skew.with_group_totals(lopsided.withColumn("id", col("key")), "key", "n")
        )
        < 0.17
    )


def test_skew_safe_join_splits_hot_key_when_joining_aggregate(lopsided):
    totals_df = lopsided.groupBy("key").count()
    assert largest_task_share(lopsided.join(totals_df, "key")) > 0.33
    assert largest_task_share(skew.skew_safe_join(lopsided, totals_df, "key")) < 0.15


def test_skew_safe_join_matches_int_and_long_keys(spark):
    int_df = spark.sql("SELECT 1 AS key")
    long_df = spark.sql("SELECT explode(array(1L, 5000000000L)) AS key")
    assert (
        skew.skew_safe_join(int_df, long_df, "key").count()
        == skew.skew_safe_join(long_df, int_df, "key").count()
        == 1
    )


def test_filter_by_ids_pushes_down_small_id_sets_and_joins_large_ones(
    spark, lopsided, monkeypatch, capsys
):
    stored_df = materialize(skew.cluster_for_write(lopsided, "key"), spark)
    ids_df = spark.sql(
        "SELECT explode(array(-9223372036854775808L, 2, 2, 3, NULL)) AS key"
    )
    assert "In(key, [" in get_query_plan(
        skew.filter_by_ids(stored_df, ids_df, "key"), capsys
    )
    assert skew.filter_by_ids(stored_df, ids_df, "key").count() == 40
    assert skew.filter_by_ids(stored_df, ids_df.limit(0), "key").count() == 0
    monkeypatch.setattr(skew, "MAX_FILTER_IDS", 2)
    assert skew.filter_by_ids(stored_df, ids_df, "key").count() == 40


def test_tiled_join_returns_each_match_once_and_distributes_hot_key(
    cluster, monkeypatch
):
    cluster.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    cluster.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    monkeypatch.setattr(skew, "TILE_SIDE", 10)
    monkeypatch.setattr(skew, "BYTES_PER_TASK", 10)
    left = cluster.range(100).withColumn("key", lit(0))
    matches = skew.tiled_join(
        left, left.filter("id < 70").withColumnRenamed("id", "other"), "key"
    )
    assert_rows_equal(
        matches.select("id", "other"), [(a, b) for a in range(100) for b in range(70)]
    )
    assert largest_task_share(matches) < 0.2


def test_task_count_scales_beyond_shuffle_partitions(cluster):
    assert skew.task_count(cluster.range(2**37)) == 2**40 // skew.MAX_BYTES_PER_TASK
    assert skew.task_count(cluster.createDataFrame([(1,)], "id long")) == 20


def test_top_k_applies_partial_limit_before_shuffle(lopsided, capsys):
    assert "row_number(), 30, Partial" in get_query_plan(
        ranking.top_k_per_group(lopsided, "key", ["id"], 30), capsys
    )


def test_two_stage_top_k_handles_large_k(lopsided):
    top_k_df = ranking.top_k_per_group(lopsided, "key", ["id"], 1500).filter("key = 0")
    assert_rows_equal(
        top_k_df.select("id", "rank"), [(3 * n, n + 1) for n in range(1500)]
    )


def test_global_row_numbers_are_consecutive_across_partitions(lopsided):
    numbered_df = ranking.with_global_row_number(lopsided, [desc("id")], "place")
    assert_rows_equal(
        numbered_df.groupBy(col("id") + col("place")).count(), [(NUM_ROWS, NUM_ROWS)]
    )


def test_core_plans_use_only_equi_joins_and_builtin_functions(
    spark, small_shop, capsys
):
    ratings_df = shop.ratings(spark, small_shop)
    plan = get_query_plan(
        ItemRecommender(
            shop.eligible(spark, small_shop), item_neighbors(ratings_df)
        ).recommendations(),
        capsys,
    )
    for node in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
        "SinglePartition",
    ):
        assert node not in plan
    assert (
        "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id), IsNotNull(score)"
        in plan
    )
