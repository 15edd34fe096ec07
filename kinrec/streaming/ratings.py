"""Streaming jobs for rating lines and change events. Late data is always accepted, so none uses a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from kinrec.jobs.intake import (
    QUARANTINE,
    require_matching_settings,
    build_settings_metadata,
)
from kinrec.jobs.text import RATINGS
from kinrec.jobs.updates import (
    LEDGER,
    REJECTED_EVENTS,
    record_decisions,
    store_ratings,
    stored_ratings,
    update_item_model,
)
from kinrec.operators.changes import (
    get_latest_events,
    filter_newer_events,
    filter_rejected_events,
)
from kinrec.operators.ratings import RATING_KEY, user_activity, user_status
from kinrec.operators.skew import skew_safe_join
from kinrec.params import ModelParams
from kinrec.sources import text
from kinrec.sources.scratch import materialize
from kinrec.sources.store import Draft, Store
from kinrec.streaming.runner import start_log, start_updates

ITEM_COUNTS = "item_counts"
USER_STATUS = "user_status"


def track_item_popularity(
    lines: DataFrame, output: Store, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain ``item_counts`` from text lines, appending valid rows to ``ratings`` and the rest to ``quarantine``."""
    parsed_df = text.parse_lines(lines)
    ratings = text.parsed_ratings(parsed_df)
    counts = ratings.groupBy("item_id").agg(
        count("*").alias("n_ratings"),
        count_if(col("score") > 0).alias("n_positive"),
        F.sum(col("score") * col("score")).alias("sq_sum"),
    )
    return [
        start_updates(
            counts,
            output,
            lambda draft, batch: draft.merge(ITEM_COUNTS, batch, ["item_id"]),
            interval,
        ),
        start_log(ratings, output, RATINGS, interval),
        start_log(text.malformed_lines(parsed_df), output, QUARANTINE, interval),
    ]


def track_current_ratings(
    events: DataFrame, output: Store, interval: str | None = None
) -> list[StreamingQuery]:
    """Apply rating events to a store's ``ledger`` and append invalid ones to ``rejected_events``.

    Stale events are detected against the ledger itself, so it may also contain changes from other sources.
    """
    return [
        start_updates(events, output, record_decisions, interval),
        start_log(filter_rejected_events(events), output, REJECTED_EVENTS, interval),
    ]


def track_user_eligibility(
    raw_ratings: DataFrame,
    events: DataFrame,
    output: Store,
    params: ModelParams = ModelParams(),
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain ``user_status``: each user's positive rating count and status, both in ``raw_ratings`` and currently.

    Each batch adjusts the counts by the delta between the rows it writes and the rows they replace, which avoids
    recounting a user's ratings.
    """

    def with_status(counts: DataFrame) -> DataFrame:
        return counts.withColumns(
            {
                f"{prefix}_status": user_status(f"{prefix}_prefs", params)
                for prefix in ("old", "new")
            }
        )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        ledger = draft.read(LEDGER, near=batch)
        updates = materialize(filter_newer_events(ledger, get_latest_events(batch)))
        positive_flag = when(col("score") > 0, 1).otherwise(0)
        replaced_rows = skew_safe_join(
            ledger, updates.select(*RATING_KEY), RATING_KEY, "left_semi"
        )
        deltas = updates.select("user_id", positive_flag.alias("step")).union(
            replaced_rows.select("user_id", -positive_flag)
        )
        user_deltas = deltas.groupBy("user_id").agg(F.sum("step").alias("step"))
        stored_status = draft.read_by(USER_STATUS, updates)
        users = user_deltas.join(stored_status, "user_id", "left").fillna(0)
        counts = users.select(
            "user_id", "old_prefs", (col("new_prefs") + col("step")).alias("new_prefs")
        )
        draft.merge(USER_STATUS, with_status(counts), ["user_id"])
        draft.merge(LEDGER, updates, RATING_KEY)

    require_matching_settings(output.snapshot(), build_settings_metadata(params))
    store_ratings(raw_ratings, output)
    with output.update() as initial_draft:
        if USER_STATUS not in initial_draft:
            counts = user_activity(stored_ratings(initial_draft)).select(
                "user_id", "n_prefs", "n_prefs"
            )
            initial_draft.replace(
                USER_STATUS,
                with_status(counts.toDF("user_id", "old_prefs", "new_prefs")),
                keys=["user_id"],
            )
            initial_draft.notes["settings"] = build_settings_metadata(params)
    return [
        start_updates(events, output, process_batch, interval),
        start_log(filter_rejected_events(events), output, REJECTED_EVENTS, interval),
    ]


def track_item_model(
    events: DataFrame,
    output: Store,
    params: ModelParams = ModelParams(),
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Publish a complete item model after each batch, starting from the store's existing state, if any."""
    require_matching_settings(output.snapshot(), build_settings_metadata(params))
    return [
        start_updates(
            events,
            output,
            lambda draft, batch: update_item_model(draft, batch, params),
            interval,
        )
    ]
