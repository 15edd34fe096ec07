"""Incremental sessionization of the visit stream.

An arbitrarily late visit can extend a session or merge two, so a watermark cannot close sessions. Instead, each
batch is sessionized together with the stored sessions near it in time, and only those are rewritten. A session's
items are stored under a key that stays stable as the session grows, so a batch inserts only items that are new to
the session. When sessions merge, the one with the most items keeps its key.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from kinrec.operators.sessions import SESSION_GAP, chain_spans, timed_visits, with_slot
from kinrec.operators.skew import skew_safe_join
from kinrec.sources.scratch import materialize
from kinrec.sources.store import Draft, Store
from kinrec.streaming.runner import start_updates

SESSIONS = "sessions"
SESSION_ITEMS = "session_items"
SESSION_KEY = "session_key"
SESSION_ITEM_KEY = [SESSION_KEY, "item_id"]


def track_sessions(
    visits: DataFrame,
    output: Store,
    gap: timedelta = SESSION_GAP,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain ``sessions``, including open ones, and their distinct items in ``session_items``."""
    return [
        start_updates(
            timed_visits(visits), output, partial(_upsert_sessions, gap=gap), interval
        )
    ]


def _upsert_sessions(draft: Draft, batch: DataFrame, gap: timedelta) -> None:
    visits = with_slot(batch, gap)
    spans = _build_batch_spans(visits).withColumns(
        {name: lit(None).cast("long") for name in (SESSION_KEY, "n_items")}
    )
    if SESSIONS in draft:
        spans = spans.unionByName(
            _stored_spans(draft.read(SESSIONS), visits, gap), allowMissingColumns=True
        )
    session_spans = materialize(chain_spans(spans, gap))
    sessions = materialize(_aggregate_sessions(session_spans))
    session_keys = sessions.select("session_id", SESSION_KEY)
    keyed_spans = skew_safe_join(
        session_spans.withColumnRenamed(SESSION_KEY, "old_key"),
        session_keys,
        "session_id",
    )
    key_mapping = keyed_spans.filter(col("old_key") != col(SESSION_KEY)).select(
        "old_key", SESSION_KEY
    )

    items = skew_safe_join(visits, keyed_spans, ["user_id", "slot"]).select(
        *SESSION_ITEM_KEY
    )
    if SESSION_ITEMS in draft:
        stored_items = draft.read(
            SESSION_ITEMS, near=_with_old_session_key(key_mapping)
        )
        rekeyed_items = materialize(
            skew_safe_join(
                stored_items.withColumnRenamed(SESSION_KEY, "old_key"),
                key_mapping,
                "old_key",
            )
        )
        items = materialize(
            items.union(rekeyed_items.select(*SESSION_ITEM_KEY)).distinct()
        )
        stored_items = draft.read(SESSION_ITEMS, near=items)
        new_items = items.join(
            stored_items.join(items, SESSION_ITEM_KEY, "left_semi"),
            SESSION_ITEM_KEY,
            "left_anti",
        )
        inserted_items = draft.merge(
            SESSION_ITEMS,
            new_items,
            SESSION_ITEM_KEY,
            clear=_with_old_session_key(rekeyed_items),
        )
    else:
        inserted_items = draft.replace(
            SESSION_ITEMS, items.distinct(), keys=SESSION_ITEM_KEY
        )

    updates = sessions.join(
        inserted_items.groupBy(SESSION_KEY).count(), SESSION_KEY, "left"
    ).fillna(0, ["n_items", "count"])
    updates = updates.withColumn("n_items", col("n_items") + col("count")).select(
        *sessions.columns
    )
    updates = updates.withColumnRenamed("session_id", "first_visit_id")
    draft.merge(
        SESSIONS, updates, [SESSION_KEY], clear=_with_old_session_key(key_mapping)
    )


def _with_old_session_key(df: DataFrame) -> DataFrame:
    return df.withColumn(SESSION_KEY, col("old_key"))


def _build_batch_spans(visits: DataFrame) -> DataFrame:
    """Aggregate a batch of visits into one span per user and time slot."""
    first = F.min(struct("visit_ts", "visit_id"))
    last = F.max(struct("visit_ts", "visit_id", "item_id"))
    return visits.groupBy("user_id", "slot").agg(
        first.visit_id.alias("span_id"),
        first.visit_ts.alias("start"),
        last.visit_ts.alias("end"),
        count("*").alias("n_visits"),
        last.item_id.alias("last_item_id"),
        last.visit_id.alias("last_visit_id"),
    )


def _stored_spans(sessions: DataFrame, visits: DataFrame, gap: timedelta) -> DataFrame:
    """Return stored sessions within ``gap`` of the time range of their user's new visits, as spans without a slot."""
    time_bounds = visits.groupBy("user_id").agg(
        (F.min("visit_ts") - gap).alias("since"),
        (F.max("visit_ts") + gap).alias("until"),
    )
    # Use a literal lower bound so predicate pushdown can skip the files of older sessions.
    cutoff_micros = visits.agg(unix_micros(F.min("visit_ts") - gap)).first()[0]
    recent_sessions = sessions.filter(
        col("session_end") >= timestamp_micros(lit(cutoff_micros).cast("long"))
    )
    candidates = recent_sessions.join(time_bounds, "user_id").filter(
        "session_end >= since AND session_start <= until"
    )
    spans = candidates.withColumnsRenamed(
        {"first_visit_id": "span_id", "session_start": "start", "session_end": "end"}
    )
    return spans.drop("since", "until")


def _aggregate_sessions(session_spans: DataFrame) -> DataFrame:
    """Aggregate spans into one row per session, taking the key and ``n_items`` from its largest stored span."""
    last = F.max(struct("end", "last_visit_id", "last_item_id"))
    largest = F.max(struct("n_items", SESSION_KEY))
    return session_spans.groupBy("user_id", "session_id").agg(
        F.min("start").alias("session_start"),
        last["end"].alias("session_end"),
        F.sum("n_visits").alias("n_visits"),
        largest["n_items"].alias("n_items"),
        last["last_item_id"].alias("last_item_id"),
        last["last_visit_id"].alias("last_visit_id"),
        coalesce(largest[SESSION_KEY], "session_id").alias(SESSION_KEY),
    )
