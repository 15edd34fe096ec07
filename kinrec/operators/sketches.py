"""Distinct counts, quantiles and heavy hitters computed with fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from kinrec.functions.numeric import isin_ids
from kinrec.functions.times import utc_month
from kinrec.operators.skew import skew_safe_join

# 2 ** 14 registers give a standard error of 0.8 % in about 8 kB.
HLL_PRECISION = 14
# The rank error of an approximate quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 20_000


def visitor_sketches(visits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the visitors per category and UTC month, as ``(category, period, sketch)``."""
    valid_visits = visits.dropna(subset=["user_id", "item_id", "visit_ts"])
    categorized_visits = skew_safe_join(
        valid_visits, catalog.select("item_id", "category").dropna(), "item_id"
    )
    grouped = categorized_visits.groupBy(
        "category", utc_month("visit_ts").alias("period")
    )
    return grouped.agg(hll_sketch_agg("user_id", HLL_PRECISION).alias("sketch"))


def category_reach(sketches: DataFrame) -> DataFrame:
    """Estimate ``n_visitors`` per category and month, and across all months as period ``all``."""
    overall = sketches.groupBy("category").agg(
        lit("all").alias("period"), hll_union_agg("sketch").alias("sketch")
    )
    estimate = hll_sketch_estimate("sketch").alias("n_visitors")
    return sketches.unionByName(overall).select("category", "period", estimate)


def activity_quantiles(
    ratings: DataFrame, per_mille: Sequence[int] = (100, 250, 500, 750, 900, 990, 999)
) -> DataFrame:
    """Estimate quantiles of positive ratings per user and ratings per item, as ``(measure, per_mille, estimate)``."""
    n_prefs = count_if(col("score") > 0)
    user_counts = ratings.groupBy("user_id").agg(
        lit("user_prefs").alias("measure"), n_prefs.alias("n")
    )
    item_counts = ratings.groupBy("item_id").agg(
        lit("item_ratings").alias("measure"), count("*").alias("n")
    )
    quantiles = percentile_approx(
        "n", [level / 1000 for level in per_mille], QUANTILE_ACCURACY
    )
    summary = (
        user_counts.union(item_counts)
        .groupBy("measure")
        .agg(quantiles.alias("estimate"))
    )
    return summary.withColumn("per_mille", lit(list(per_mille))).select(
        "measure", inline(arrays_zip("per_mille", "estimate"))
    )


def heavy_hitters(ratings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``(id_kind, id, n_rows)`` for the users and items that account for more than ``min_share`` of all rows.

    A Misra-Gries summary yields at most ``2 / min_share`` candidates per id column, with no false negatives. A second
    scan counts only those candidates, so rows for all other ids are never shuffled.
    """
    id_kinds = ("user", "item")
    candidate_ids = ratings.stat.freqItems(
        [f"{kind}_id" for kind in id_kinds], min_share / 2
    ).first()
    user_counts, item_counts = (
        ratings.filter(isin_ids(f"{kind}_id", ids))
        .groupBy(lit(kind).alias("id_kind"), col(f"{kind}_id").alias("id"))
        .agg(count("*").alias("n_rows"))
        for kind, ids in zip(id_kinds, candidate_ids)
    )
    return user_counts.union(item_counts).filter(
        col("n_rows") > ratings.count() * min_share
    )
