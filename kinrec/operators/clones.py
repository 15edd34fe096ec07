"""Detect accounts with duplicate or near-duplicate ratings. Such rating rings can push items into neighbour lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from kinrec.functions.numeric import fingerprint, rounded
from kinrec.operators.graph import connected_components
from kinrec.operators.pairing import PAIR, side, turn, join_pair_attributes
from kinrec.operators.ratings import RATING_KEY, likes
from kinrec.operators.skew import skew_safe_join, tiled_join, with_group_totals
from kinrec.sources.scratch import materialize

# A pair with Jaccard similarity 0.8 differs in all LSH bands with probability (1 - 0.8 ** 2) ** 8, or 0.03%.
BANDS = 8
HASHES_PER_BAND = 2


def find_duplicate_profiles(ratings: DataFrame, min_size: int = 5) -> DataFrame:
    """Return ``(user_id, group_id, group_size, profile_size)`` for users with identical sets of ratings.

    Profiles are compared by size and by a fingerprint computed with partial aggregation, so a full profile never
    has to fit in one task's memory.
    """
    distinct_ratings = ratings.select(
        *RATING_KEY, (col("score") + 0.0).alias("score")
    ).distinct()
    profiles = distinct_ratings.groupBy("user_id").agg(
        count("*").alias("profile_size"),
        fingerprint("item_id", "score").alias("fingerprint"),
    )
    profiles = materialize(profiles.filter(col("profile_size") >= min_size))
    grouped = with_group_totals(
        profiles,
        ["profile_size", "fingerprint"],
        "group_size",
        group_id=F.min("user_id"),
    )
    return grouped.filter(col("group_size") > 1).select(
        "user_id", "group_id", "group_size", "profile_size"
    )


def find_near_duplicate_users(
    eligible_ratings: DataFrame, min_overlap: float = 0.8, min_likes: int = 5
) -> DataFrame:
    """Return ``(user_a, user_b, overlap)`` for users whose likes have a Jaccard similarity of at least ``min_overlap``.

    Similarities are exact and false negatives are rare. A ring produces one row per pair of members; use
    ``find_rating_rings`` for one row per member.
    """
    members, similar_pairs = _similar_like_sets(
        eligible_ratings, min_overlap, min_likes
    )
    self_pairs = (
        members.filter(col("user") != col("id"))
        .select("id")
        .distinct()
        .select("id", "id", lit(1.0))
    )
    with_user_a = materialize(
        skew_safe_join(side(members, "a"), similar_pairs.union(self_pairs), "id_a")
    )
    is_ordered = col("user_a") < col("user_b")
    user_pairs = tiled_join(with_user_a, side(members, "b"), "id_b").filter(
        (col("id_a") != col("id_b")) | is_ordered
    )
    return turn(user_pairs, is_ordered, ["user"], ["overlap"])


def find_rating_rings(
    eligible_ratings: DataFrame, min_overlap: float = 0.8, min_likes: int = 5
) -> DataFrame:
    """Return ``(user_id, ring_id, ring_size)`` for connected components of near-duplicate users.

    ``ring_id`` is the smallest user id in the component.
    """
    members, similar_pairs = _similar_like_sets(
        eligible_ratings, min_overlap, min_likes
    )
    edges = (
        members.filter(col("user") != col("id"))
        .union(similar_pairs.select(*PAIR))
        .toDF("id", "neighbor_id")
    )
    return connected_components(edges).toDF("user_id", "ring_id", "ring_size")


def deduplicate_ring_members(ratings: DataFrame, rings: DataFrame) -> DataFrame:
    """Drop the ratings of all but one member of each ring."""
    duplicate_users = rings.filter(col("user_id") != col("ring_id")).select("user_id")
    return skew_safe_join(ratings, materialize(duplicate_users), "user_id", "left_anti")


def _similar_like_sets(
    eligible_ratings: DataFrame, min_overlap: float, min_likes: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(id, user)`` for the users of each distinct set of likes and ``(id_a, id_b, overlap)`` for similar sets.

    The eligibility filter bounds the size of each set.
    """
    liked = with_group_totals(materialize(likes(eligible_ratings)), "item_id", "n_fans")
    rarest_first = sort_array(collect_list(struct("n_fans", "item_id"))).item_id
    users = materialize(
        liked.groupBy("user_id")
        .agg(rarest_first.alias("items"))
        .filter(F.size("items") >= min_likes)
    )
    users = materialize(
        with_group_totals(users, "items", "n_holders", id=F.min("user_id"))
    )
    like_sets = users.filter(col("user_id") == col("id")).select("id", "items")

    pairs = join_pair_attributes(
        _generate_candidate_pairs(like_sets, min_overlap), like_sets
    )
    intersection_size = F.size(array_intersect("items_a", "items_b"))
    jaccard = intersection_size / (
        F.size("items_a") + F.size("items_b") - intersection_size
    )
    similar_pairs = pairs.select(*PAIR, jaccard.alias("overlap")).filter(
        col("overlap") >= min_overlap
    )
    return users.select("id", col("user_id").alias("user")), similar_pairs


def _generate_candidate_pairs(like_sets: DataFrame, min_overlap: float) -> DataFrame:
    """Return pairs of sets that share both an item in their rarest-first prefixes and a MinHash LSH band.

    Sufficiently similar sets always pass the prefix filter and almost always share a band. Prefix filtering avoids
    pairing users just because they like the same popular item.
    """

    def hash_band(band_index: int) -> Column:
        seeds = range(band_index * HASHES_PER_BAND, (band_index + 1) * HASHES_PER_BAND)
        return xxhash64(*map(compute_minhash, seeds))

    def compute_minhash(seed: int) -> Column:
        return array_min(transform("items", lambda item: xxhash64(lit(seed), item)))

    size = F.size("items")
    prefix = F.slice(
        "items", 1, (size - ceil(rounded(size * min_overlap)) + 1).cast("int")
    )
    bands = array(*map(hash_band, range(BANDS)))
    postings = materialize(
        like_sets.select(
            "id",
            size.alias("size"),
            prefix.alias("rarest"),
            explode(bands).alias("band"),
        )
        .select("id", "size", "band", explode("rarest").alias("item"))
        .select("id", "size", xxhash64("band", "item").alias("feature"))
    )
    shared_features = postings.groupBy("feature").count().filter(col("count") > 1)
    postings = materialize(
        skew_safe_join(postings, shared_features, "feature", "left_semi")
    )
    candidates = tiled_join(side(postings, "a"), side(postings, "b"), "feature")
    has_similar_size = (
        least("size_a", "size_b") / greatest("size_a", "size_b") >= min_overlap
    )
    return (
        candidates.filter((col("id_a") < col("id_b")) & has_similar_size)
        .select(*PAIR)
        .distinct()
    )
