"""Enrich ratings and models with catalogue data: categories, tags and stock status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lower,
    transform,
    trim,
    try_divide,
    when,
)

from kinrec.operators.cone_search import SearchParams
from kinrec.operators.cosine import normed_groups, pairs_in_groups
from kinrec.operators.neighbors import top_k_edges, symmetrize
from kinrec.operators.pairing import side, join_pair_attributes
from kinrec.operators.ratings import eligible_items, likes
from kinrec.operators.skew import skew_safe_join, task_count, with_group_totals
from kinrec.operators.vectors import vector_cells
from kinrec.params import ITEMS, ModelParams, require_positive
from kinrec.sources.scratch import materialize


def categories(catalog: DataFrame) -> DataFrame:
    """Return ``(item_id, category)`` for items with a non-null category."""
    return catalog.select("item_id", "category").dropna()


def in_stock(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the rows whose item is marked as in stock in the catalogue."""
    return skew_safe_join(
        df, catalog.filter("in_stock").select("item_id"), "item_id", "left_semi"
    )


def category_affinity(eligible_ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(user_id, category, n_liked, share, lift)``, comparing a user's share of likes to the global share."""
    liked = skew_safe_join(likes(eligible_ratings), categories(catalog), "item_id")
    counts = liked.groupBy("user_id", "category").agg(count("*").alias("n_liked"))
    user_total_likes = F.sum("n_liked").over(Window.partitionBy("user_id"))
    shares = materialize(counts.withColumn("share", col("n_liked") / user_total_likes))
    total_likes = shares.agg(F.sum("n_liked")).first()[0] or 0
    lift = col("share") * total_likes / col("category_likes")
    with_category_totals = with_group_totals(
        shares, "category", "n_users", category_likes=F.sum("n_liked")
    )
    return with_category_totals.select(
        "user_id", "category", "n_liked", "share", lift.alias("lift")
    )


def cross_category_neighbors(
    eligible_ratings: DataFrame,
    catalog: DataFrame,
    top_k: int = 10,
    min_similarity: float = 0.1,
) -> DataFrame:
    """Return ``(id, neighbor_id, neighbor_category, rank, similarity)``: each item's top cross-category neighbours."""
    require_positive("min_similarity", min_similarity)
    item_categories = categories(catalog).withColumnRenamed("item_id", "id")
    groups = normed_groups(
        skew_safe_join(vector_cells(eligible_ratings, ITEMS), item_categories, "id")
    )
    pairs = pairs_in_groups(
        groups, min_similarity, search=SearchParams(top_k, apart="category")
    )
    cross_category_pairs = join_pair_attributes(pairs, item_categories).filter(
        col("category_a") != col("category_b")
    )
    ranked = top_k_edges(symmetrize(cross_category_pairs, "similarity"), top_k)
    with_category = skew_safe_join(
        ranked, item_categories.toDF("neighbor_id", "neighbor_category"), "neighbor_id"
    )
    return with_category.select(
        "id", "neighbor_id", "neighbor_category", "rank", "similarity"
    )


def item_tags(catalog: DataFrame) -> DataFrame:
    """Return ``(item_id, tag)`` with each item's tags trimmed, lowercased and deduplicated."""
    normalized_tags = array_distinct(
        transform("tag_list", lambda tag: lower(trim(tag)))
    )
    return catalog.select("item_id", explode(normalized_tags).alias("tag")).filter(
        col("tag") != ""
    )


def cold_item_neighbors(
    ratings: DataFrame,
    catalog: DataFrame,
    min_item_ratings: int = 5,
    max_tag_items: int = 500,
    top_k: int = 30,
) -> DataFrame:
    """Return ``(id, neighbor_id, rank, similarity)`` for each cold-start item's most similar warm items.

    Items are compared by the Jaccard similarity of their tags. Tags on more than ``max_tag_items`` items are dropped
    as uninformative, which also bounds the join fan-out per tag.
    """
    tags = with_group_totals(materialize(item_tags(catalog)), "tag", "n_items").filter(
        col("n_items") <= max_tag_items
    )
    warm_items = eligible_items(ratings, ModelParams(min_item_ratings=min_item_ratings))
    # An item's tags come from a single row, so they fit in one window partition.
    tags = materialize(
        tags.join(warm_items, "item_id", "left").select(
            col("item_id").alias("id"),
            col("tag").alias("feature"),
            col("n_ratings").isNull().alias("cold"),
            count("*").over(Window.partitionBy("item_id")).alias("size"),
        )
    )
    cold_item_tags = tags.filter("cold").repartition(task_count(tags), "feature")
    matches = side(cold_item_tags, "a").join(
        side(tags.filter(~col("cold")), "b"), "feature"
    )
    pairs = matches.groupBy("id_a", "id_b", "size_a", "size_b")
    jaccard = count("*") / (col("size_a") + col("size_b") - count("*"))
    edges = pairs.agg(jaccard.alias("similarity")).withColumnsRenamed(
        {"id_a": "id", "id_b": "neighbor_id"}
    )
    return top_k_edges(edges, top_k, col("similarity")).select(
        "id", "neighbor_id", "rank", "similarity"
    )


def coverage(recommendations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the catalogue coverage of ``recommendations`` and the Gini index of item exposure, per category.

    Items are first aggregated into an exposure histogram, which avoids sorting every item in a large category.
    """
    exposures = recommendations.groupBy("item_id").agg(count("*").alias("exposure"))
    items = catalog.select("item_id", "category").join(exposures, "item_id", "left")
    items = items.fillna({"category": "unknown", "exposure": 0})
    histogram = items.groupBy("category", "exposure").agg(count("*").alias("n"))
    max_rank = F.sum("n").over(Window.partitionBy("category").orderBy("exposure"))
    histogram = histogram.withColumns(
        {
            "mean_place": max_rank - (col("n") - 1) / 2,
            "mass": col("n") * col("exposure"),
        }
    )
    n_items = F.sum("n")
    total_exposure = F.sum("mass")
    n_recommended = F.sum(when(col("exposure") > 0, col("n")).otherwise(0))
    gini_numerator = (
        2 * F.sum(col("mean_place") * col("mass")) - (n_items + 1.0) * total_exposure
    )
    return histogram.groupBy("category").agg(
        n_items.alias("n_items"),
        n_recommended.alias("n_recommended"),
        total_exposure.alias("total_exposure"),
        (n_recommended / n_items).alias("coverage"),
        try_divide(gini_numerator, n_items.cast("double") * total_exposure).alias(
            "gini"
        ),
    )
