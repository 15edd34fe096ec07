"""Rating history with validity intervals (SCD Type 2).

A *timeline* has one row ``(user_id, item_id, score, event_id, valid_from, valid_to)`` per valid event, plus one per
rating that predates the change feed, with null ``event_id`` and ``valid_from``. Intervals are half-open,
``[valid_from, valid_to)``, and end at the next event for the same user and item. Deletions have a null score, and an
event superseded at the same timestamp has a zero-length interval. Both are retained because they may close the
interval of a late-arriving event.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, spark_partition_id, when

from kinrec.operators.changes import filter_valid_events
from kinrec.operators.ratings import RATING_KEY, RATING_COLUMNS
from kinrec.operators.skew import skew_safe_join, repartition_by_range
from kinrec.sources.scratch import materialize

ORDER = ["valid_from", "event_id"]


def init_timeline(ratings: DataFrame) -> DataFrame:
    """Build the initial timeline from a ratings snapshot, before any events are applied."""
    null_columns = {
        "event_id": "long",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    }
    return ratings.select(
        *RATING_COLUMNS,
        *(lit(None).cast(dtype).alias(name) for name, dtype in null_columns.items()),
    )


def update_timeline(timeline: DataFrame, events: DataFrame) -> DataFrame:
    """Return the full recomputed history of each user-item pair that has an event not yet in the timeline."""
    score = when(col("change_type") == "rate", col("score")).alias("score")
    incoming = filter_valid_events(events).select(
        *RATING_KEY, score, "event_id", col("event_ts").alias("valid_from")
    )
    existing = timeline.filter(col("event_id").isNotNull())
    new_events = materialize(
        incoming.dropDuplicates(["event_id"]).join(existing, "event_id", "left_anti")
    )
    affected = skew_safe_join(
        timeline.drop("valid_to"),
        new_events.select(*RATING_KEY).distinct(),
        RATING_KEY,
        "left_semi",
    )
    return _with_valid_to(affected.unionByName(new_events))


def validity_periods(timeline: DataFrame) -> DataFrame:
    """Return the timeline without deletions and zero-length intervals."""
    is_zero_length = coalesce(col("valid_from") == col("valid_to"), lit(False))
    return timeline.filter(col("score").isNotNull() & ~is_zero_length)


def as_of(timeline: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the ratings at ``timestamp``, based on event time."""
    if timestamp.tzinfo is None:
        raise ValueError("the moment needs a time zone")
    has_started = col("valid_from").isNull() | (col("valid_from") <= lit(timestamp))
    not_expired = col("valid_to").isNull() | (col("valid_to") > lit(timestamp))
    return timeline.filter(col("score").isNotNull() & has_started & not_expired).select(
        *RATING_COLUMNS
    )


def _with_valid_to(df: DataFrame) -> DataFrame:
    """Add ``valid_to``, the earliest ``valid_from`` among later rows for the same user and item.

    Keys can be skewed (e.g. a guest account rating a bestseller), so rows are range-partitioned. The look-ahead window
    runs within each range, and only one timestamp per key and range is compared across ranges.
    """
    partitioned = materialize(
        repartition_by_range(materialize(df), [*RATING_KEY, *ORDER]).withColumn(
            "range", spark_partition_id()
        )
    )

    def lookahead_window(keys: list[str], order_by: list[str]) -> WindowSpec:
        return (
            Window.partitionBy(*keys)
            .orderBy(*map(desc, order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    range_key = [*RATING_KEY, "range"]
    range_starts = partitioned.groupBy(*range_key).agg(
        F.min("valid_from").alias("first")
    )
    next_range_starts = range_starts.select(
        *range_key,
        F.min("first").over(lookahead_window(RATING_KEY, ["range"])).alias("beyond"),
    )
    valid_to = coalesce(
        F.min("valid_from").over(lookahead_window(range_key, ORDER)), "beyond"
    )
    return partitioned.join(next_range_starts, range_key).select(
        *df.columns, valid_to.alias("valid_to")
    )
