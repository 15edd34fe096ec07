"""Track each rating's validity periods (SCD Type 2) for point-in-time model builds and audits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from kinrec.jobs.intake import validate_ratings
from kinrec.jobs.text import RATINGS
from kinrec.jobs.updates import in_batches, record_rejects
from kinrec.operators import history
from kinrec.operators.ratings import RATING_KEY
from kinrec.sources.store import Draft, Snapshot, Store

TIMELINE = "timeline"


def initialize_history(
    raw_ratings: DataFrame, output: Store, strict: bool = False
) -> None:
    """Initialise the history from the ratings that predate the change feed, unless it already exists."""
    with output.update() as draft:
        if TIMELINE not in draft:
            draft.replace(
                TIMELINE,
                history.init_timeline(validate_ratings(draft, raw_ratings, strict)),
                keys=RATING_KEY,
            )


def merge_history_events(
    events: DataFrame, output: Store, boundaries: Sequence[datetime] = ()
) -> int:
    """Merge rating change events into the stored history, batched by arrival time. Return the number of batches.

    A late-arriving event shortens the validity period it falls into. Events that are already recorded have no effect,
    so replaying a batch is idempotent. A restart resumes from the first unfinished batch.
    """

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        record_rejects(draft, batch)
        draft.merge(
            TIMELINE,
            history.update_timeline(draft.read(TIMELINE, near=batch), batch),
            RATING_KEY,
        )

    return in_batches(events, output, boundaries, merge_batch)


def read_validity_periods(source: Store | Snapshot) -> DataFrame:
    """Return ``(user_id, item_id, score, event_id, valid_from, valid_to)``. A null bound is open-ended."""
    return history.validity_periods(source.read(TIMELINE))


def ratings_as_of(source: Store | Snapshot, timestamp: datetime) -> DataFrame:
    """Return the ratings in effect at ``timestamp``, according to the stored history."""
    return history.as_of(source.read(TIMELINE), timestamp)


def publish_ratings_as_of(source: Store, output: Store, timestamp: datetime) -> None:
    """Publish the ratings in effect at ``timestamp`` as a ``ratings`` table that any model job can read."""
    snapshot = source.snapshot()
    with output.update() as draft:
        draft.replace(RATINGS, ratings_as_of(snapshot, timestamp))
        draft.notes.update(
            as_of=timestamp.isoformat(),
            history={"path": source.path, "version": snapshot.version},
        )
