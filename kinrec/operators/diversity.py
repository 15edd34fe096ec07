"""Diversify recommendations using maximal marginal relevance (MMR; Carbonell and Goldstein)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, struct

from kinrec.functions.numeric import DECIMALS, meets_threshold
from kinrec.operators.cone_search import SearchParams
from kinrec.operators.cosine import MARGIN, normed_groups, pairs_in_groups
from kinrec.operators.crowds import large_group_norm_shares
from kinrec.operators.neighbors import rank_neighbors, symmetrize
from kinrec.operators.pairing import PAIR, side, turn, join_pair_attributes
from kinrec.operators.ratings import filter_by_eligible_items
from kinrec.operators.recommend import ItemRecommender, materialize_eligible_ratings
from kinrec.operators.skew import skew_safe_join, task_count
from kinrec.operators.vectors import (
    balanced_products,
    with_cosine_similarity,
    dot_products,
    sq_norms,
    vector_cells,
)
from kinrec.params import ITEMS, ModelParams, require_positive
from kinrec.sources.scratch import materialize


def recommend_diverse_items(
    ratings: DataFrame, params: ModelParams = ModelParams(), picks: int = 10
) -> DataFrame:
    """Compute item-based recommendations from valid ratings and rerank them with ``diversify``."""
    require_positive("min_similarity", params.min_similarity)
    eligible = materialize_eligible_ratings(ratings, params)
    cells = vector_cells(filter_by_eligible_items(eligible, ratings, params), ITEMS)
    groups = normed_groups(cells)
    pairs = materialize(
        pairs_in_groups(
            groups, params.min_similarity, search=SearchParams(params.top_k)
        )
    )
    recommendations = ItemRecommender(
        eligible, rank_neighbors(symmetrize(pairs, "similarity"), params.top_k)
    ).recommendations()
    if groups.crowded is not None:
        recommendations = materialize(recommendations.filter(col("score") > 0))
        missing_pairs = _large_group_pairs_in_lists(
            recommendations, groups.crowded, params.min_similarity
        ).join(pairs, PAIR, "left_anti")
        backfilled_pairs = with_cosine_similarity(
            dot_products(balanced_products(missing_pairs, cells)), sq_norms(cells)
        )
        pairs = materialize(
            pairs.unionByName(
                backfilled_pairs.filter(
                    meets_threshold("similarity", params.min_similarity)
                )
            )
        )
    return diversify(recommendations, pairs, picks)


def diversify(
    recommendations: DataFrame,
    pairs: DataFrame,
    picks: int = 10,
    relevance_weight: float = 0.7,
) -> DataFrame:
    """Greedily rerank each user's positively scored items, returning ``(user_id, item_id, rank, original_rank)``.

    Each step weighs an item's score, relative to the user's top score, against its highest similarity in ``pairs`` to
    an already selected item. Each row carries its item's neighbors as an array, which is matched against the user's
    list in the selecting task. Selection is inherently sequential and runs over batches of complete lists, so its cost
    is bounded by list length. ``pairs`` should be materialized.
    """
    entries = recommendations.filter(col("score") > 0).select(
        "user_id", col("item_id").alias("id"), "rank", "score"
    )
    edges = collect_list(struct("id_b", "similarity"))
    neighbors = _orient_pairs_by_degree(pairs).groupBy(col("id_a").alias("id"))
    neighbors = neighbors.agg(
        edges["id_b"].alias("partners"), edges["similarity"].alias("similarities")
    )
    with_neighbors = skew_safe_join(materialize(entries), neighbors, "id", "left")
    entry = struct("id", "rank", "score", "partners", "similarities")
    by_user = with_neighbors.repartition(task_count(with_neighbors), "user_id").groupBy(
        "user_id"
    )
    user_lists = by_user.agg(collect_list(entry).alias("entries"))
    return user_lists.mapInArrow(
        _make_mmr_selector(picks, relevance_weight),
        "user_id long, item_id long, rank int, original_rank int",
    )


def _large_group_pairs_in_lists(
    recommendations: DataFrame, large_group_cells: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs within a user's list that could be similar on large groups alone. A model may have omitted them."""
    entries = skew_safe_join(
        recommendations.select("user_id", col("item_id").alias("id")),
        large_group_norm_shares(large_group_cells),
        "id",
    )
    entries = entries.repartition(task_count(recommendations), "user_id")
    pairs = (
        side(entries, "a", ["user_id"])
        .join(side(entries, "b", ["user_id"]), "user_id")
        .filter("id_a < id_b")
    )
    return (
        pairs.filter(col("slack_a") * col("slack_b") >= threshold - MARGIN)
        .select(*PAIR)
        .distinct()
    )


def _orient_pairs_by_degree(pairs: DataFrame) -> DataFrame:
    """Put the lower-degree item first in each pair, so a hub's neighbors are not replicated to every list it is in."""
    degrees = symmetrize(pairs).groupBy("id").agg(count("*").alias("degree"))
    return turn(
        join_pair_attributes(pairs, degrees),
        col("degree_a") <= col("degree_b"),
        ["id"],
        ["similarity"],
    )


def _make_mmr_selector(
    picks: int, relevance_weight: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find_intra_list_edges(
        user_idx: np.ndarray, entries: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both indices and the similarity of each edge within a list. Entries must be sorted by user and id."""
        neighbors, (items, codes) = entries.field("partners"), np.unique(
            entries.field("id"), return_inverse=True
        )
        src = neighbors.value_parent_indices().to_numpy()
        neighbor_codes = (
            pc.index_in(neighbors.flatten(), pa.array(items))
            .fill_null(len(items))
            .to_numpy()
        )
        keys = user_idx * (len(items) + 1) + codes
        lookup_keys = user_idx[src] * (len(items) + 1) + neighbor_codes
        dst = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
        is_match = keys[dst] == lookup_keys
        return (
            src[is_match],
            dst[is_match],
            entries.field("similarities").flatten().to_numpy()[is_match],
        )

    def select_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One matrix row per user, with the items in ascending order so that argmax breaks ties by id.
            user_idx, entries = (
                batch["entries"].value_parent_indices().to_numpy(),
                batch["entries"].flatten(),
            )
            entries = entries.take(
                np.lexsort((entries.field("id").to_numpy(), user_idx))
            )
            item, rank, score = (
                entries.field(name).to_numpy() for name in ("id", "rank", "score")
            )
            offsets = np.searchsorted(user_idx, np.arange(batch.num_rows))
            column = np.arange(len(user_idx)) - offsets[user_idx]
            relevance = np.full((batch.num_rows, column.max() + 1), -np.inf)
            relevance[user_idx, column] = score
            relevance /= relevance.max(axis=1, keepdims=True)
            max_similarity = np.zeros_like(relevance)

            idx_a, idx_b, similarity = find_intra_list_edges(user_idx, entries)
            edge_user = user_idx[idx_a]
            endpoints = (column[idx_a], column[idx_b])

            rows = np.arange(batch.num_rows)
            for new_rank in range(1, picks + 1):
                mmr_score = np.round(
                    relevance_weight * relevance
                    - (1 - relevance_weight) * max_similarity,
                    DECIMALS,
                )
                best = mmr_score.argmax(axis=1)
                has_candidates = np.isfinite(mmr_score[rows, best])
                selected = (offsets + best)[has_candidates]
                new_ranks = np.full(len(selected), new_rank, dtype=np.int32)
                yield pa.record_batch(
                    [
                        batch["user_id"].filter(has_candidates),
                        item[selected],
                        new_ranks,
                        rank[selected],
                    ],
                    names=["user_id", "item_id", "rank", "original_rank"],
                )
                relevance[rows, best] = -np.inf
                for src, dst in (endpoints, endpoints[::-1]):
                    is_selected = src == best[edge_user]
                    np.maximum.at(
                        max_similarity,
                        (edge_user[is_selected], dst[is_selected]),
                        similarity[is_selected],
                    )

    return select_items
