"""Top-k neighbour models for items or users, with schema ``(id, neighbor_id, rank, similarity, weight)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from kinrec.functions.numeric import rounded
from kinrec.operators.cone_search import SearchParams
from kinrec.operators.cosine import normed_groups, find_pairs_by_group_size
from kinrec.operators.pairing import FeatureGroups
from kinrec.operators.ranking import normalize_by_max, top_k_per_group
from kinrec.operators.ratings import filter_ratings
from kinrec.operators.skew import skew_safe_join
from kinrec.operators.vectors import vector_cells
from kinrec.params import ITEMS, USERS, Axis, ModelParams
from kinrec.sources.scratch import materialize

EDGE_COLUMNS = ("id", "neighbor_id", "similarity")


def symmetrize(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each pair ``(id_a, id_b)`` into two directed edges ``(id, neighbor_id)`` in a single scan."""
    forward = struct(col("id_a").alias("id"), col("id_b").alias("neighbor_id"))
    backward = struct(col("id_b").alias("id"), col("id_a").alias("neighbor_id"))
    return pairs.select(inline(array(forward, backward)), *extra_cols)


def to_undirected_pairs(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate edges into undirected pairs with ``id_a < id_b``. ``extra_cols`` must match in both directions."""
    endpoints = least("id", "neighbor_id").alias("id_a"), greatest(
        "id", "neighbor_id"
    ).alias("id_b")
    return edges.select(*endpoints, *extra_cols).dropDuplicates(["id_a", "id_b"])


def top_k_edges(edges: DataFrame, k: int, rank_by: Column | None = None) -> DataFrame:
    """Return the top ``k`` edges per id with their ``rank``, breaking ties by the smaller ``neighbor_id``.

    Edges are ordered by ``rank_by`` descending, which defaults to the rounded ``similarity``.
    """
    rank_by = rounded("similarity") if rank_by is None else rank_by
    return top_k_per_group(edges, "id", [rank_by.desc(), "neighbor_id"], k)


def rank_neighbors(edges: DataFrame, k: int) -> DataFrame:
    """Build a model from the top ``k`` edges per id, normalised so that each id's maximum weight is 1."""
    weighted = normalize_by_max(
        top_k_edges(edges.select(*EDGE_COLUMNS), k), "id", "similarity"
    )
    return weighted.select("id", "neighbor_id", "rank", "similarity", "weight")


def nearest_neighbors(
    cells: DataFrame, axis: Axis, params: ModelParams = ModelParams()
) -> DataFrame:
    """Build a cosine similarity model from vectors in the ``vector_cells`` format."""
    return rank_neighbors(
        _candidate_edges(normed_groups(cells), axis, params), params.top_k
    )


def _candidate_edges(
    groups: FeatureGroups, axis: Axis, params: ModelParams
) -> DataFrame:
    """Return edges that meet the similarity threshold, including at least each id's ``top_k`` such edges."""
    pairs, directed_pairs = find_pairs_by_group_size(
        groups, params.min_similarity, axis.strict, SearchParams(params.top_k)
    )
    edges = symmetrize(pairs, "similarity")
    return (
        edges
        if directed_pairs is None
        else edges.union(directed_pairs.select("id_a", "id_b", "similarity"))
    )


def build_model(
    ratings: DataFrame,
    axis: Axis,
    params: ModelParams = ModelParams(),
    assume_unique: bool = False,
) -> DataFrame:
    """Build a cosine similarity model along ``axis`` from the ratings of eligible users and items."""
    return nearest_neighbors(
        vector_cells(filter_ratings(ratings, params), axis, assume_unique), axis, params
    )


def item_neighbors(
    ratings: DataFrame, params: ModelParams = ModelParams(), assume_unique: bool = False
) -> DataFrame:
    """Return each item's nearest neighbours by the cosine similarity of their ratings."""
    return build_model(ratings, ITEMS, params, assume_unique)


def user_neighbors(
    ratings: DataFrame, params: ModelParams = ModelParams(), assume_unique: bool = False
) -> DataFrame:
    """Return each user's nearest neighbours by the cosine similarity of their ratings."""
    return build_model(ratings, USERS, params, assume_unique)


def labelled(model: DataFrame, axis: Axis) -> DataFrame:
    """Rename the ``id`` column to ``item_id`` or ``user_id``, depending on ``axis``."""
    return model.withColumnRenamed("id", axis.id_col)


def collect_neighbor_lists(model: DataFrame) -> DataFrame:
    """Return ``(id, neighbors)``, with one rank-ordered array of ``(neighbor_id, similarity, weight)`` per id."""
    ranked = sort_array(
        collect_list(struct("rank", "neighbor_id", "similarity", "weight"))
    )
    return model.groupBy("id").agg(
        transform(ranked, lambda entry: entry.dropFields("rank")).alias("neighbors")
    )


def explode_neighbor_lists(neighbor_lists: DataFrame) -> DataFrame:
    """Explode neighbour arrays into one row per edge. The inverse of ``collect_neighbor_lists``."""
    entries = neighbor_lists.select(
        "id", posexplode("neighbors").alias("position", "entry")
    )
    rank = (col("position") + 1).alias("rank")
    return entries.select(
        "id", "entry.neighbor_id", rank, "entry.similarity", "entry.weight"
    )


def model_size(model: DataFrame) -> DataFrame:
    """Return one row with ``n_ids``, the number of ids with neighbours, and ``n_edges``, the total edge count."""
    return model.agg(
        count_if(col("rank") == 1).alias("n_ids"), count("*").alias("n_edges")
    )


def hubness(model: DataFrame) -> DataFrame:
    """Count outgoing, incoming, rank-1 incoming and mutual edges as ``(id, n_neighbors, n_listed, n_first, n_mutual)``.

    A hub's in-degree far exceeds the neighbour list length. An id with no incoming edges can never be recommended.
    """
    outgoing = struct(
        "id", "neighbor_id", col("rank").alias("given"), lit(0).alias("received")
    )
    incoming = struct(
        col("neighbor_id").alias("id"),
        col("id").alias("neighbor_id"),
        lit(0).alias("given"),
        col("rank").alias("received"),
    )
    edges = model.select(inline(array(outgoing, incoming))).groupBy("id", "neighbor_id")
    edges = edges.agg(
        (F.max("given") > 0).alias("lists"), F.max("received").alias("place")
    )
    return edges.groupBy("id").agg(
        count_if("lists").alias("n_neighbors"),
        count_if(col("place") > 0).alias("n_listed"),
        count_if(col("place") == 1).alias("n_first"),
        count_if(col("lists") & (col("place") > 0)).alias("n_mutual"),
    )


def refresh_neighbor_lists(
    model: DataFrame,
    get_groups: Callable[[DataFrame], FeatureGroups],
    changed_ids: DataFrame,
    axis: Axis,
    params: ModelParams,
) -> tuple[DataFrame, DataFrame]:
    """Incrementally refresh a model after the vectors in ``changed_ids`` (column ``id``) were updated or deleted.

    Similarities are recomputed only for changed ids and for ids whose full top-k list contained one, since such a
    list may need backfilling from beyond the previous top k. Every other list already contains all its relevant
    unchanged neighbours. Returns the ids with stale lists and their replacement lists. ``get_groups`` takes the ids to
    recompute and returns the ``normed_groups`` of the current cells, possibly using stored aggregates.
    """
    referencing_ids = (
        skew_safe_join(
            model,
            _as_neighbor_ids(changed_ids).withColumn("changed", lit(True)),
            "neighbor_id",
            "left",
        )
        .groupBy("id")
        .agg(
            F.max("changed").alias("changed"),
            (count("*") >= params.top_k).alias("anew"),
        )
        .filter("changed")
    )
    affected_ids = materialize(
        _merge_recompute_flags(
            changed_ids.select("id", lit(True).alias("anew")), referencing_ids
        )
    )
    recompute_ids = affected_ids.filter("anew").select("id")

    new_edges = materialize(_candidate_edges(get_groups(recompute_ids), axis, params))
    stale_ids = _merge_recompute_flags(
        affected_ids, new_edges.withColumn("anew", lit(False))
    )
    existing_edges = model.join(stale_ids.filter(~col("anew")), "id", "left_semi")
    unchanged_edges = skew_safe_join(
        existing_edges, _as_neighbor_ids(recompute_ids), "neighbor_id", "left_anti"
    )
    return stale_ids.select("id"), rank_neighbors(
        new_edges.unionByName(unchanged_edges.select(*EDGE_COLUMNS)), params.top_k
    )


def _as_neighbor_ids(ids: DataFrame) -> DataFrame:
    return ids.select(col("id").alias("neighbor_id"))


def _merge_recompute_flags(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        left.union(right.select("id", "anew"))
        .groupBy("id")
        .agg(F.max("anew").alias("anew"))
    )


def model_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two models per id: neighbour counts, Jaccard ``overlap`` and whether the top neighbour changed."""
    entries = old.select("id", "neighbor_id", col("rank").alias("old_rank")).join(
        new.select("id", "neighbor_id", col("rank").alias("new_rank")),
        ["id", "neighbor_id"],
        "full",
    )
    n_common = count_if(col("old_rank").isNotNull() & col("new_rank").isNotNull())
    return entries.groupBy("id").agg(
        count("old_rank").alias("n_old"),
        count("new_rank").alias("n_new"),
        n_common.alias("n_common"),
        (n_common / count("*")).alias("overlap"),
        (count_if((col("old_rank") == 1) & (col("new_rank") == 1)) == 0).alias(
            "best_changed"
        ),
    )
