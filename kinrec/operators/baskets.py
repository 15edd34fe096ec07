"""Recommendations and association rule mining for anonymous shopping baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    size,
    sort_array,
    struct,
)

from kinrec.operators import recommend
from kinrec.operators.overlap import overlap_sums
from kinrec.operators.pairing import PAIR, join_shared_cells
from kinrec.operators.ranking import top_k_per_group
from kinrec.operators.ratings import (
    as_ratings,
    positive_ratings,
    summed_scores,
    valid_ratings,
)
from kinrec.operators.skew import skew_safe_join, with_group_totals
from kinrec.operators.vectors import vector_keys
from kinrec.params import ITEMS
from kinrec.sources.scratch import materialize


def baskets_to_ratings(line_items: DataFrame) -> DataFrame:
    """Convert baskets to ratings, with the basket as the user and an item's summed positive quantities as the score."""
    return summed_scores(
        positive_ratings(
            valid_ratings(as_ratings(line_items, "basket_id", "item_id", "quantity"))
        )
    )


def score_baskets(
    line_items: DataFrame, model: DataFrame, max_seeds: int = 30, top_n: int = 10
) -> DataFrame:
    """Return ``(basket_id, item_id, rank, score)`` for each basket's top item neighbours not already in the basket."""
    ratings = materialize(baskets_to_ratings(line_items))
    seeds = top_k_per_group(ratings, "user_id", recommend.score_order(), max_seeds)
    candidates = recommend.expand_candidates(
        recommend.distinct_sources(seeds, "weighted"), model
    )
    scores = recommend.exclude_seen(recommend.candidate_scores(candidates), ratings)
    return recommend.top_n_recommendations(scores, top_n).withColumnRenamed(
        "user_id", "basket_id"
    )


def association_rules(
    line_items: DataFrame,
    min_baskets: int = 3,
    min_confidence: float = 0.25,
    max_basket_items: int = 500,
) -> DataFrame:
    """Return ``(antecedent, consequent_id, n_baskets, confidence, lift)`` for antecedents of one or two items."""
    basket_items = materialize(
        baskets_to_ratings(line_items).select(*vector_keys(ITEMS))
    )
    with_basket_size = with_group_totals(basket_items, "feature", "n_items")
    cells = materialize(
        with_basket_size.filter(col("n_items") <= max_basket_items).drop("n_items")
    )
    total_baskets = cells.select("feature").distinct().count()

    itemsets = materialize(frequent_itemsets(cells, min_baskets))
    rules = (
        itemsets.filter(size("items") > 1)
        .select("items", "n_baskets", explode("items").alias("consequent_id"))
        .withColumn("antecedent", array_remove("items", col("consequent_id")))
    )
    singletons = itemsets.filter(size("items") == 1).select(
        col("items")[0], "n_baskets"
    )
    rules = skew_safe_join(
        rules, itemsets.toDF("antecedent", "n_antecedent"), "antecedent"
    )
    rules = skew_safe_join(
        rules, singletons.toDF("consequent_id", "n_consequent"), "consequent_id"
    )
    confidence = col("n_baskets") / col("n_antecedent")
    lift = confidence * total_baskets / col("n_consequent")
    return rules.filter(confidence >= min_confidence).select(
        "antecedent",
        "consequent_id",
        "n_baskets",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def frequent_itemsets(cells: DataFrame, min_baskets: int) -> DataFrame:
    """Return ``(items, n_baskets)`` for itemsets of up to three items with a support of at least ``min_baskets``.

    In ``cells``, ``id`` is the item and ``feature`` is the basket. As in Eclat, a triple is counted only by
    intersecting the baskets of two frequent pairs that start with its rarest item.
    """
    singletons = (
        cells.groupBy("id")
        .count()
        .filter(col("count") >= min_baskets)
        .select(array("id"), "count")
    )
    pairs = materialize(overlap_sums(cells, min_baskets))
    pair_baskets = join_shared_cells(pairs.select(*PAIR), cells).select(
        struct(*PAIR).alias("id"), struct("id_a", "feature").alias("feature")
    )
    triples = overlap_sums(pair_baskets, min_baskets).select(
        array("id_a.id_a", "id_a.id_b", "id_b.id_b"), "n_shared"
    )
    itemsets = (
        singletons.union(pairs.select(array(*PAIR), "n_shared"))
        .union(triples)
        .toDF("items", "n_baskets")
    )
    return itemsets.withColumn("items", sort_array("items"))
