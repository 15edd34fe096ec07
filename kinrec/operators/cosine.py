"""Exact all-pairs search for vectors whose cosine similarity meets a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from kinrec.functions.numeric import meets_threshold
from kinrec.operators import crowds, pairing
from kinrec.operators.cone_search import SearchParams, get_top_k_thresholds
from kinrec.operators.group_dots import compute_group_dot_products
from kinrec.operators.pairing import PAIR, FeatureGroups
from kinrec.operators.skew import skew_safe_join
from kinrec.operators.vectors import cosine_from_dot, dot_products, pair_products
from kinrec.sources.scratch import materialize, supersede

# Bounds are tested against the threshold minus this margin to allow for rounding error.
MARGIN = 1e-8
KEYS = [*PAIR, "sq_a", "sq_b"]
SUMS = ["n_shared", "dot"]


def similar_pairs(
    cells: DataFrame,
    threshold: float,
    strict: bool = False,
    focus: DataFrame | None = None,
    top_k: int | None = None,
) -> DataFrame:
    """Find all pairs of ``vector_cells`` vectors that share a feature and whose cosine meets the threshold.

    Returns ``(id_a, id_b, sq_a, sq_b, n_shared, dot, similarity)`` with ``id_a < id_b``.

    Args:
        strict: whether to exclude pairs whose cosine equals the threshold.
        focus: a table of distinct ``id``; only pairs that involve one of them are computed.
        top_k: declares that the caller uses only each vector's top k neighbors. Pairs that are provably
            outside the top k of both sides may then be omitted.
    """
    return pairs_in_groups(
        normed_groups(cells, focus), threshold, strict, SearchParams(top_k)
    )


def normed_groups(cells: DataFrame, focus: DataFrame | None = None) -> FeatureGroups:
    """Split ``vector_cells`` by group size and attach each vector's squared norm ``sq``."""
    return pairing.split_groups(cells, focus, sq=F.sum("cell_sq"))


def pairs_in_groups(
    groups: FeatureGroups,
    threshold: float,
    strict: bool = False,
    search: SearchParams = SearchParams(),
) -> DataFrame:
    """Compute ``similar_pairs`` from ``normed_groups`` output. Pairs that ``search`` excludes may be omitted."""

    def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
        return pairing.turn(
            pairs, col("id_a") < col("id_b"), ["id", "sq"], [*SUMS, "similarity"]
        )

    small_group_pairs, large_group_pairs = find_pairs_by_group_size(
        groups, threshold, strict, search
    )
    if large_group_pairs is None:
        return canonicalize_pairs(small_group_pairs)
    large_group_pairs = canonicalize_pairs(large_group_pairs)
    return canonicalize_pairs(small_group_pairs).union(
        large_group_pairs.dropDuplicates(PAIR) if search.top_k else large_group_pairs
    )


def find_pairs_by_group_size(
    groups: FeatureGroups, threshold: float, strict: bool, search: SearchParams
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``pairs_in_groups`` in two parts, with ids in either order: pairs that share a small group, and the rest.

    Large groups are searched separately, and the second part is None if there are none. With ``top_k``, it contains a
    pair once for each ``id_a`` whose top-k list includes it. That search also yields a per-vector threshold, and a
    small-group pair gets its large-group contribution only if it could reach the threshold of either side.
    """

    def sum_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in SUMS))

    def filter_by_similarity(sums: DataFrame) -> DataFrame:
        pairs = sums.select(*KEYS, *SUMS, cosine_from_dot("dot").alias("similarity"))
        return pairs.filter(meets_threshold("similarity", threshold, strict))

    min_score = threshold - MARGIN
    norms = groups.vectors.select("id", "sq")
    if groups.crowded is None:
        return (
            filter_by_similarity(
                sum_partials(
                    pairing.join_pair_attributes(
                        _small_group_dots(groups, min_score), norms
                    )
                )
            ),
            None,
        )

    large_group_cells = materialize(groups.crowded.filter("sq > 0"))
    small_group_pairs = materialize(
        _small_group_dots(
            groups, min_score, crowds.large_group_norm_shares(large_group_cells)
        )
    )
    large_group_pairs = crowds.find_large_group_pairs(
        large_group_cells, small_group_pairs.filter("dot < 0"), min_score, search
    )
    if search.top_k:
        with_thresholds = pairing.join_pair_attributes(
            small_group_pairs,
            materialize(
                norms.join(
                    get_top_k_thresholds(large_group_pairs), "id", "left"
                ).fillna(min_score, ["bar"])
            ),
        )
        candidates = with_thresholds.filter(
            col("best_case") >= least("bar_a", "bar_b") - MARGIN
        )
    else:
        candidates = pairing.join_pair_attributes(small_group_pairs, norms)
    small_group_pairs = supersede(small_group_pairs, candidates.select(*KEYS, *SUMS))
    large_group_dots = dot_products(
        pair_products(small_group_pairs.select(*KEYS).distinct(), large_group_cells)
    )
    symmetric_pairs = small_group_pairs.select(*PAIR).union(
        small_group_pairs.select(*PAIR[::-1])
    )
    return filter_by_similarity(
        sum_partials(small_group_pairs.select(*KEYS, *SUMS).union(large_group_dots))
    ), filter_by_similarity(large_group_pairs).join(symmetric_pairs, PAIR, "left_anti")


def _small_group_dots(
    groups: FeatureGroups, min_score: float, norm_shares: DataFrame | None = None
) -> DataFrame:
    """Compute small-group dot products and the upper bound ``best_case`` for pairs that may still reach ``min_score``.

    ``norm_shares`` gives the share of each vector's norm that lies in large groups. By Cauchy-Schwarz, those groups add
    at most the product of the two shares to a cosine.
    """
    if norm_shares is None:
        members = groups.small.withColumn("slack", lit(0.0))
    else:
        members = skew_safe_join(groups.small, norm_shares, "id", "left").fillna(
            0.0, ["slack"]
        )
    dots = compute_group_dot_products(members, groups.products, min_score)
    if groups.known is None:
        return dots

    precomputed = groups.known
    upper_bound = cosine_from_dot("dot")
    if norm_shares is not None:
        for suffix in "ab":
            precomputed = skew_safe_join(
                precomputed, pairing.side(norm_shares, suffix), f"id_{suffix}", "left"
            ).fillna(0.0, [f"slack_{suffix}"])
        # A negative partial sum must be kept for pairs that would reach the threshold on large groups alone.
        upper_bound = greatest(upper_bound, lit(0.0)) + col("slack_a") * col("slack_b")
    return dots.union(
        precomputed.withColumn("best_case", upper_bound)
        .filter(col("best_case") >= min_score)
        .select(*dots.columns)
    )
