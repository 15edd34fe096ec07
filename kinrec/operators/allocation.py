"""Offer allocation under per-user and per-item capacity limits."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
)

from kinrec.operators.ranking import top_k_per_group
from kinrec.operators.ratings import RATING_KEY
from kinrec.operators.skew import skew_safe_join
from kinrec.operators.waves import WavePredicate, run_in_waves, wave_count
from kinrec.params import require_count
from kinrec.sources.scratch import materialize, release


def allocate_offers(
    candidates: DataFrame, per_user: int = 3, per_item: int = 10
) -> DataFrame:
    """Allocate offers greedily by descending ``score`` and return them with a per-user ``rank``.

    ``candidates`` must have one row per user and item. Ties are broken by ascending user id, then item id.
    Allocation runs in rounds. A pending candidate that ranks within the remaining capacity of both its user and its
    item is granted, regardless of the outcome for higher-ranked candidates. Candidates whose user or item has reached
    capacity are then dropped, in waves while the pending set is large.
    """
    require_count("per_user", per_user, 1)
    require_count("per_item", per_item, 1)
    order = [desc("score"), *RATING_KEY]
    limits = {"user_id": per_user, "item_id": per_item}
    pending = materialize(
        candidates.withColumns(
            {f"{key}_room": lit(limit) for key, limit in limits.items()}
        )
    )
    grants_by_round, n_pending = [], pending.count()
    while not grants_by_round or n_pending:
        top_by_user, top_by_item = (
            top_k_per_group(pending, key, order, limit).filter(f"rank <= {key}_room")
            for key, limit in limits.items()
        )
        grants_by_round.append(
            materialize(
                top_by_user.join(top_by_item, RATING_KEY, "left_semi").select(
                    *candidates.columns
                )
            )
        )
        n_waves = wave_count(n_pending * len(pending.columns))
        remaining = run_in_waves(
            partial(_get_remaining_candidates, pending, grants_by_round[-1]), n_waves
        )
        remaining = materialize(remaining) if n_waves == 1 else remaining
        release(pending)
        pending, n_pending = remaining, remaining.count()
    return top_k_per_group(
        reduce(DataFrame.union, grants_by_round), "user_id", order, per_user
    )


def _get_remaining_candidates(
    waiting: DataFrame, granted: DataFrame, in_wave: WavePredicate
) -> DataFrame:
    """Return the ungranted candidates whose user and item still have capacity, with those capacities updated."""
    remaining = waiting.filter(in_wave("item_id"))
    for key, other_key, grants in (
        "item_id",
        "user_id",
        granted.filter(in_wave("item_id")),
    ), (*RATING_KEY, granted):
        remaining = skew_safe_join(
            remaining,
            grants.groupBy(key).agg(collect_list(other_key).alias("_served")),
            key,
            "left",
        )
        capacity = col(f"{key}_room") - coalesce(array_size("_served"), lit(0))
        is_granted = coalesce(array_contains("_served", col(other_key)), lit(False))
        remaining = (
            remaining.filter((capacity > 0) & ~is_granted)
            .withColumn(f"{key}_room", capacity)
            .drop("_served")
        )
    return remaining
