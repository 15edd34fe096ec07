"""Per-view recommendations and purchase attribution based on item neighbour lists."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, unix_micros, when

from kinrec.functions.times import micros, time_slot
from kinrec.operators.ranking import top_k_per_group
from kinrec.operators.ratings import RATING_KEY
from kinrec.operators.skew import skew_safe_join, filter_by_ids

ATTRIBUTION_WINDOW = timedelta(minutes=30)


def recommend_for_views(
    views: DataFrame, model: DataFrame, rated_pairs: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return ``(visit_id, item_id, rank, weight)`` for each viewed item's top neighbours the user has not rated."""
    neighbors = model.select(
        "id", col("neighbor_id").alias("item_id"), col("rank").alias("place"), "weight"
    )
    candidates = skew_safe_join(
        views.select("visit_id", "user_id", col("item_id").alias("id")), neighbors, "id"
    )
    already_rated = filter_by_ids(rated_pairs, views, "user_id").join(
        candidates.select(*RATING_KEY).distinct(), RATING_KEY, "left_semi"
    )
    unrated = skew_safe_join(candidates, already_rated, RATING_KEY, "left_anti")
    return top_k_per_group(unrated, "visit_id", ["place"], top_n).select(
        "visit_id", "item_id", "rank", "weight"
    )


def attribute_purchases(
    purchases: DataFrame,
    views: DataFrame,
    model: DataFrame,
    window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Return each purchase's last-touch attribution, if any, as ``(buy_visit_id, view_visit_id, neighbor_rank)``.

    A purchase is attributed to the user's latest prior view within the window whose neighbour list contains the
    purchased item. Joining purchases to views would be quadratic for very active users. Instead, both are unioned
    into one timeline per user, item and time slot, with the previous slot's last view carried forward, and a running
    maximum finds the latest view.
    """
    key = [*RATING_KEY, "slot"]
    slot = time_slot("visit_ts", window).alias("slot")
    visit_micros = unix_micros("visit_ts").alias("instant")
    purchase_events = purchases.select(
        *RATING_KEY, slot, visit_micros, col("visit_id").alias("buy_visit_id")
    )
    lookup_keys = purchase_events.select(
        *RATING_KEY, explode(array("slot", col("slot") - 1)).alias("slot")
    ).distinct()

    view_neighbors = skew_safe_join(
        views.withColumnRenamed("item_id", "id"),
        model.select("id", "neighbor_id", "rank"),
        "id",
    )
    view = struct(visit_micros, "visit_id", "rank").alias("view")
    touchpoints = view_neighbors.select(
        "user_id", col("neighbor_id").alias("item_id"), slot, view
    ).join(lookup_keys, key, "left_semi")
    carried_forward = touchpoints.groupBy(
        *RATING_KEY, (col("slot") + 1).alias("slot")
    ).agg(F.max("view").alias("view"))
    touchpoints = touchpoints.unionByName(carried_forward).withColumn(
        "instant", col("view.instant")
    )

    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("instant")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    timeline = purchase_events.unionByName(
        touchpoints, allowMissingColumns=True
    ).withColumn("view", F.max("view").over(preceding_window))
    attributed_view = when(
        col("instant") - col("view.instant") <= micros(window), col("view")
    )
    return timeline.filter(col("buy_visit_id").isNotNull()).select(
        "buy_visit_id",
        attributed_view.visit_id.alias("view_visit_id"),
        attributed_view["rank"].alias("neighbor_rank"),
    )
