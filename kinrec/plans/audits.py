"""Audit queries for ratings and models: data quality, rating rings, hubness and workload estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrec.operators import clones, neighbors, quality
from kinrec.params import ITEMS
from kinrec.plans import shop
from kinrec.plans.shop import ELIGIBLE_RATINGS, ITEM_MODEL, VALID_RATINGS
from kinrec.sources.tables import read_table


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating rows that are incomplete, non-finite, conflicting, duplicated or clean."""
    return quality.quality_report(read_table(spark, data_dir, "ratings"))


RATINGS_QUALITY_REPORT_SQL = f"""
    WITH faulty AS (
        SELECT *, CASE WHEN user_id IS NULL OR item_id IS NULL THEN 'missing_id' WHEN score IS NULL THEN 'missing_score'
                       WHEN NOT isfinite(score) THEN 'non_finite_score' END AS fault
        FROM ratings),
    judged AS (
        SELECT *, coalesce(fault, CASE WHEN count(DISTINCT score) OVER cell > 1 THEN 'conflicting'
                                       WHEN count(*) OVER cell > 1 THEN 'repeated' ELSE 'clean' END) AS found
        FROM faulty WINDOW cell AS (PARTITION BY user_id, item_id, fault))
    SELECT verdict, count(found) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
    FROM (SELECT unnest({list(quality.QUALITY_VERDICTS)}) AS verdict) LEFT JOIN judged ON found = verdict GROUP BY verdict"""


def cloned_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts with identical ratings, which can push items into neighbour lists."""
    return clones.find_duplicate_profiles(shop.ratings(spark, data_dir))


CLONED_PROFILES_SQL = f"""
    WITH profile AS (
        SELECT user_id, list((item_id, score) ORDER BY item_id, score) AS entries
        FROM (SELECT DISTINCT * FROM {VALID_RATINGS}) GROUP BY user_id HAVING count(*) >= 5)
    SELECT user_id, min(user_id) OVER same AS group_id, count(*) OVER same AS group_size, len(entries) AS profile_size
    FROM profile WINDOW same AS (PARTITION BY entries) QUALIFY group_size > 1"""


def rating_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked by near-duplicate sets of liked items, returning one row per member."""
    return clones.find_rating_rings(shop.eligible(spark, data_dir))


def item_neighbors_without_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item model with each rating ring deduplicated to a single user."""
    ratings = clones.deduplicate_ring_members(
        shop.ratings(spark, data_dir), rating_rings(spark, data_dir)
    )
    return neighbors.labelled(neighbors.item_neighbors(ratings), ITEMS)


def item_hubness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each item's appearances in neighbour lists, to find hubs and items that can never be recommended."""
    return neighbors.labelled(
        neighbors.hubness(neighbors.item_neighbors(shop.ratings(spark, data_dir))),
        ITEMS,
    )


ITEM_HUBNESS_SQL = f"""
    WITH own AS {ITEM_MODEL}, back AS (SELECT neighbor_id AS id, id AS neighbor_id, rank FROM own)
    SELECT id AS item_id, count(own.rank) AS n_neighbors, count(back.rank) AS n_listed,
           count(*) FILTER (back.rank = 1) AS n_first, count(own.rank + back.rank) AS n_mutual
    FROM own FULL JOIN back USING (id, neighbor_id) GROUP BY id"""


def pairing_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's groups and pairwise products by group size bucket, to estimate the cost of a run."""
    return quality.pairing_workload(shop.eligible(spark, data_dir))


PAIRING_WORKLOAD_SQL = f"""
    SELECT model, (2 ** floor(log2(n + 0.5) + 1) - 1)::BIGINT AS max_size, count(*) AS n_groups,
           sum(n)::BIGINT AS n_cells, sum(n * (n - 1) / 2) AS n_products
    FROM (SELECT 'item' AS model, count(DISTINCT item_id) AS n FROM {ELIGIBLE_RATINGS} GROUP BY user_id
          UNION ALL
          SELECT 'user', count(DISTINCT user_id) FROM {ELIGIBLE_RATINGS} GROUP BY item_id)
    GROUP BY ALL"""
