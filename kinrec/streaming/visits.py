"""Streaming jobs for item visits. Stateful deduplication drops redelivered visits before any table is updated."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, unix_micros
from pyspark.sql.streaming import StreamingQuery

from kinrec.functions.times import micros, time_slot, utc_date
from kinrec.jobs.models import load_model
from kinrec.operators.attribution import (
    ATTRIBUTION_WINDOW,
    recommend_for_views,
    attribute_purchases,
)
from kinrec.operators.ranking import top_k_per_group
from kinrec.operators.ratings import RATING_KEY, valid_ratings
from kinrec.operators.sessions import timed_visits
from kinrec.operators.skew import cluster_for_write, skew_safe_join
from kinrec.sources.scratch import materialize
from kinrec.sources.store import Draft, Store
from kinrec.streaming.runner import start_log, start_updates

ANSWERS = "answers"
RATED = "rated"
TRENDING = "trending"
LATE_VISITS = "late_visits"
VISITS = "visits"
CREDITS = "credits"

MAX_DELAY = timedelta(hours=24)


def recommend_for_visits(
    visits: DataFrame,
    model_store: Store,
    raw_ratings: DataFrame,
    output: Store,
    top_n: int = 3,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append up to ``top_n`` similar items per view to ``answers``, excluding those the user rated in ``raw_ratings``.

    The first run stores the rated user-item pairs clustered by user, so each batch reads only those of its users.
    """
    views = visits.filter((col("kind") == "view") & col("item_id").isNotNull())
    with output.update() as initial_draft:
        if RATED not in initial_draft:
            initial_draft.replace(
                RATED,
                cluster_for_write(
                    materialize(
                        valid_ratings(raw_ratings).select(*RATING_KEY).distinct()
                    ),
                    RATING_KEY,
                ),
            )
    model = load_model(model_store)
    rated_pairs = output.read(RATED)

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        draft.append(ANSWERS, recommend_for_views(batch, model, rated_pairs, top_n))

    unique_views = views.select("visit_id", "user_id", "item_id").dropDuplicates(
        ["visit_id"]
    )
    return [start_updates(unique_views, output, process_batch, interval)]


def track_trending(
    visits: DataFrame,
    output: Store,
    top_n: int = 10,
    watermark_delay: str | None = None,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain ``trending``: the most visited items in three-day sliding windows starting at each UTC midnight.

    Visits received more than ``MAX_DELAY`` after their event time go to ``late_visits``. Lateness depends only on
    the row, so processing order does not matter. If the source is read roughly in order, set a ``watermark_delay``
    such as ``"14 days"`` to evict the state of older windows.
    """
    valid_visits = visits.dropna(subset=["item_id", "visit_ts"])
    is_late = unix_micros("received_ts") - unix_micros("visit_ts") > micros(MAX_DELAY)
    on_time_visits = valid_visits.filter(~is_late).select(
        "visit_id", "item_id", "visit_ts"
    )
    if watermark_delay:
        on_time_visits = on_time_visits.withWatermark("visit_ts", watermark_delay)
    counts = (
        on_time_visits.distinct()
        .groupBy(F.window("visit_ts", "3 days", "1 day"), "item_id")
        .count()
        .select(
            utc_date("window.start").alias("window_start"),
            "item_id",
            col("count").alias("n_visits"),
        )
    )

    def process_batch(draft: Draft, candidates: DataFrame) -> None:
        # Counts only increase, so the new top N come from the previous top N and the items visited in this batch.
        if TRENDING in draft:
            windows = candidates.select("window_start").distinct()
            previous_top = draft.read(TRENDING).join(
                windows, "window_start", "left_semi"
            )
            candidates = candidates.unionByName(previous_top.drop("rank")).groupBy(
                "window_start", "item_id"
            )
            candidates = candidates.agg(F.max("n_visits").alias("n_visits"))
        top_items = top_k_per_group(
            candidates, "window_start", [desc("n_visits"), "item_id"], top_n
        )
        draft.merge(
            TRENDING,
            top_items.select("window_start", "item_id", "rank", "n_visits"),
            ["window_start"],
        )

    late_visits = valid_visits.filter(is_late).dropDuplicates(["visit_id"])
    return [
        start_updates(counts, output, process_batch, interval),
        start_log(late_visits, output, LATE_VISITS, interval),
    ]


def track_attribution(
    visits: DataFrame,
    model_store: Store,
    output: Store,
    window: timedelta = ATTRIBUTION_WINDOW,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain ``credits``, attributing each purchase to the earlier view whose neighbour list contained the item.

    A view can arrive arbitrarily long after its purchase, so both are retained in the ``visits`` table. A batch
    recomputes attribution only for purchases in each user's affected time slots and the slots directly after them.
    """
    model = load_model(model_store)
    join_keys = ["user_id", "slot"]

    def expand_slots(df: DataFrame, offset: int) -> DataFrame:
        return df.select(
            "user_id", explode(array("slot", col("slot") + offset)).alias("slot")
        ).distinct()

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        new_visits = draft.append(
            VISITS, batch.withColumn("slot", time_slot("visit_ts", window))
        )
        min_slot = new_visits.agg(F.min("slot") - 1).first()[0]
        history = draft.read(VISITS).filter(col("slot") >= min_slot)
        purchases = materialize(
            skew_safe_join(
                history.filter(col("kind") == "buy"),
                expand_slots(new_visits, 1),
                join_keys,
                "left_semi",
            )
        )
        views = skew_safe_join(
            history.filter(col("kind") == "view"),
            expand_slots(purchases, -1),
            join_keys,
            "left_semi",
        )
        draft.merge(
            CREDITS,
            attribute_purchases(purchases, views, model, window),
            ["buy_visit_id"],
        )

    views_and_purchases = timed_visits(
        visits.filter(col("kind").isin("view", "buy")), "kind"
    )
    return [start_updates(views_and_purchases, output, process_batch, interval)]
