"""Apply erasure requests to stored ratings and the user model built from them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from kinrec.jobs.intake import build_settings_metadata
from kinrec.jobs.models import load_model, load_params, model_table
from kinrec.operators.cosine import normed_groups
from kinrec.operators.neighbors import (
    build_model,
    collect_neighbor_lists,
    refresh_neighbor_lists,
)
from kinrec.operators.ratings import (
    RATING_KEY,
    RATING_COLUMNS,
    eligible_items,
    filter_ratings,
    valid_ratings,
)
from kinrec.operators.skew import skew_safe_join, repartition_small_input
from kinrec.operators.vectors import vector_cells
from kinrec.params import USERS, ModelParams
from kinrec.sources.files import Folder
from kinrec.sources.scratch import materialize
from kinrec.sources.store import Store

RAW_RATINGS = "raw_ratings"


def store_user_model(
    raw_ratings: DataFrame, output: Store, params: ModelParams = ModelParams()
) -> None:
    """Store a copy of the raw ratings, including invalid rows, together with their user model."""
    with output.update() as draft:
        ratings = valid_ratings(
            draft.replace(
                RAW_RATINGS,
                repartition_small_input(
                    raw_ratings.select(*RATING_COLUMNS), RATING_KEY
                ),
            )
        )
        draft.replace(
            model_table(USERS),
            collect_neighbor_lists(build_model(ratings, USERS, params)),
        )
        draft.notes["settings"] = build_settings_metadata(params)


def erase_users(accounts: DataFrame, output: Store) -> list[str]:
    """Republish the ratings and user model without the users flagged ``erase_requested``.

    Both tables are fully rewritten so that no file in the new version references an erased user. Only the affected
    neighbour lists are recomputed. Folders from older versions still contain the erased rows. They are recorded under
    the ``to_purge`` metadata key and returned, and the erasure is pending until the store's owner deletes them.
    """
    _erase(accounts.filter("erase_requested").select("user_id"), output)
    return list_pending_erasures(output)


def list_pending_erasures(output: Store) -> list[str]:
    """List the folders that still contain erased users' rows. An empty list means all erasures are complete."""
    folder = Folder(output.spark, output.path)
    return [
        f"{output.path}/{name}"
        for name in output.snapshot().notes.get("to_purge", [])
        if name in folder
    ]


def _erase(requests: DataFrame, output: Store) -> None:
    with output.update() as draft:
        params = load_params(draft)
        old_ratings = draft.read(RAW_RATINGS)
        model = load_model(draft, USERS)
        changed_users = materialize(
            old_ratings.select("user_id")
            .distinct()
            .join(requests, "user_id", "left_semi")
        )
        if changed_users.isEmpty():
            return
        purge_prefixes = (f"{RAW_RATINGS}-", f"{model_table(USERS)}-")
        folder_names = Folder(output.spark, output.path).names()
        draft.notes["to_purge"] = [
            name for name in folder_names if name.startswith(purge_prefixes)
        ]
        remaining_ratings = valid_ratings(
            draft.replace(
                RAW_RATINGS,
                skew_safe_join(old_ratings, changed_users, "user_id", "left_anti"),
            )
        )
        if params.min_item_ratings > 1:
            # An item that falls below min_item_ratings is removed from the vector of every user who rated it.
            eligible_before = eligible_items(valid_ratings(old_ratings), params)
            eligible_after = eligible_items(remaining_ratings, params)
            dropped_items = eligible_before.join(eligible_after, "item_id", "left_anti")
            raters = skew_safe_join(
                remaining_ratings, dropped_items, "item_id", "left_semi"
            ).select("user_id")
            changed_users = materialize(changed_users.union(raters).distinct())
        cells = materialize(
            vector_cells(filter_ratings(remaining_ratings, params), USERS)
        )
        stale_ids, refreshed_neighbors = refresh_neighbor_lists(
            model,
            partial(normed_groups, cells),
            changed_users.toDF("id"),
            USERS,
            params,
        )
        unchanged_lists = draft.read(model_table(USERS)).join(
            stale_ids, "id", "left_anti"
        )
        draft.replace(
            model_table(USERS),
            unchanged_lists.unionByName(collect_neighbor_lists(refreshed_neighbors)),
        )
