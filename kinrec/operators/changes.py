"""Rating change feed processing. The latest event per user and item wins, regardless of arrival order or duplicates.

A *ledger* is a ratings table that also stores the ``event_ts`` and ``last_event_id`` of each row's latest event,
both null if no event has been applied to the row. A deleted rating is kept as a tombstone with a null score, so that
a late-arriving older event cannot restore it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    struct,
    unix_micros,
    when,
)

from kinrec.functions.numeric import is_finite
from kinrec.functions.times import micros
from kinrec.operators.ratings import RATING_KEY, RATING_COLUMNS
from kinrec.operators.skew import skew_safe_join


def event_rejection_reason() -> Column:
    """Return a column with the reason an event is rejected, or null if it is valid."""
    change_type = col("change_type")
    return (
        when(col("user_id").isNull() | col("item_id").isNull(), "missing_id")
        .when(col("event_ts").isNull(), "missing_time")
        .when(
            change_type.isNull() | ~change_type.isin("rate", "unrate"), "unknown_change"
        )
        .when((change_type == "rate") & ~is_finite("score"), "bad_score")
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the valid events, which either upsert or delete a rating."""
    return events.filter(event_rejection_reason().isNull())


def filter_rejected_events(events: DataFrame) -> DataFrame:
    """Return the invalid events with their rejection ``reason``."""
    return events.withColumn("reason", event_rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest valid event per user and item as a ledger row.

    Accepts batch or streaming input. Ties go to the larger event id.
    """
    score = when(col("change_type") == "rate", col("score"))
    latest = F.max(
        struct("event_ts", col("event_id").alias("last_event_id"), score.alias("score"))
    )
    latest_events = (
        filter_valid_events(events).groupBy(*RATING_KEY).agg(latest.alias("latest"))
    )
    return latest_events.select(
        *RATING_KEY, "latest.score", "latest.event_ts", "latest.last_event_id"
    )


def initialize_ledger(ratings: DataFrame) -> DataFrame:
    """Create a ledger from ratings, with null ``event_ts`` and ``last_event_id``."""
    return ratings.select(
        *RATING_COLUMNS,
        lit(None).cast("timestamp").alias("event_ts"),
        lit(None).cast("long").alias("last_event_id"),
    )


def current_ratings(ledger: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, score, last_event_id)`` for the ledger's ratings, excluding tombstones."""
    return ledger.filter(col("score").isNotNull()).select(
        *RATING_COLUMNS, "last_event_id"
    )


def filter_newer_events(ledger: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Keep the rows from ``get_latest_events`` that are newer than the ledger row, if any, for their user and item."""
    version = struct("event_ts", "last_event_id")
    existing = ledger.filter(col("last_event_id").isNotNull()).join(
        latest_events.select(*RATING_KEY), RATING_KEY, "left_semi"
    )
    joined = latest_events.join(
        existing.select(*RATING_KEY, version.alias("held")), RATING_KEY, "left"
    )
    return joined.filter(col("held").isNull() | (version > col("held"))).drop("held")


def apply_events(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Apply a full change feed to the ratings. An event replaces or deletes all rows for its user and item."""
    latest_events = get_latest_events(events)
    unchanged = skew_safe_join(
        initialize_ledger(ratings),
        latest_events.select(*RATING_KEY),
        RATING_KEY,
        "left_anti",
    )
    return current_ratings(unchanged.unionByName(latest_events))


def decayed_ratings(
    events: DataFrame, as_of: datetime, half_life: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return the ratings active just before ``as_of``, with scores decayed exponentially using ``half_life``."""
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    active_ratings = get_latest_events(
        events.filter(col("event_ts") < lit(as_of))
    ).filter(col("score").isNotNull())
    n_half_lives = (unix_micros(lit(as_of)) - unix_micros("event_ts")) / micros(
        half_life
    )
    return active_ratings.select(
        *RATING_KEY, (col("score") * F.pow(0.5, n_half_lives)).alias("score")
    )


def diff_ranked_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, change_type, old_rank, new_rank)`` for the changes between two ranking snapshots.

    Each list is short and has no duplicate items, so it is shuffled as a single row and compared after the join.
    """

    def collect_per_user(df: DataFrame, snapshot: str) -> DataFrame:
        entries = collect_list(struct("item_id", "rank"))
        return df.groupBy("user_id").agg(
            entries["item_id"].alias(snapshot),
            entries["rank"].alias(f"{snapshot}_ranks"),
        )

    def get_rank(snapshot: str) -> Column:
        return get(
            f"{snapshot}_ranks",
            array_position(snapshot, col("item_id")).cast("int") - 1,
        ).alias(f"{snapshot}_rank")

    old_rank = col("old_rank")
    new_rank = col("new_rank")
    items = explode_outer(coalesce(array_union("old", "new"), "old", "new"))
    joined = collect_per_user(old, "old").join(
        collect_per_user(new, "new"), "user_id", "full"
    )
    entries = joined.withColumn("item_id", items).select(
        *RATING_KEY, get_rank("old"), get_rank("new")
    )
    change_type = (
        when(old_rank.isNull(), "insert")
        .when(new_rank.isNull(), "delete")
        .otherwise("update")
    )
    return entries.filter(~old_rank.eqNullSafe(new_rank)).select(
        *RATING_KEY, change_type.alias("change_type"), old_rank, new_rank
    )
