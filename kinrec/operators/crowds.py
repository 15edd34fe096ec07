"""Find pairs that are similar on large feature groups alone, such as users who rated the same few bestsellers.

Features are sorted by descending group size. The first ``AXES`` features share one group, in which a vector's point is
its values for those features divided by its norm. Every other feature has its own group, which covers the pairs whose
last shared feature it is (as in Bayardo, Ma and Srikant, "Scaling up all pairs similarity search"). In those groups the
point also includes the value of that feature and the norms of the features in between, hashed to ``BUCKETS``
coordinates. ``kinrec.operators.cone_search`` runs an exact search within each group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    nullif,
    pmod,
    reverse,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from kinrec.functions.numeric import array_sum, fingerprint
from kinrec.operators import pairing
from kinrec.operators.cone_search import SearchParams, search_members
from kinrec.operators.pairing import PAIR
from kinrec.operators.skew import skew_safe_join, salted_join
from kinrec.operators.vectors import balanced_products, cosine_from_dot, dot_products
from kinrec.sources.scratch import materialize, supersede

AXES = 16
BUCKETS = 16
# A vector's cells are replicated to each of its groups. Vectors with more cells than this are scored by joins instead.
MAX_CARRIED_CELLS = 1_000


def find_large_group_pairs(
    large_group_cells: DataFrame,
    negative_pairs: DataFrame,
    min_score: float,
    search: SearchParams,
) -> DataFrame:
    """Run ``search_members`` on the large-group cells of vectors with a non-zero norm. Sums cover only those cells.

    ``negative_pairs`` are pairs whose score other groups may lower. Each adds one to the search depth of both vectors.

    Duplicate vectors, those with the same norm and large-group cells, have the same top-k list apart from one another.
    Only the representative, the one with the largest id, is queried, for one extra neighbor. The other duplicates copy
    its list, replacing their own id in it with the representative's.
    """

    def score_pairs(pairs: DataFrame) -> DataFrame:
        join_keys = {"least": least(*PAIR), "greatest": greatest(*PAIR)}
        dots = dot_products(
            balanced_products(
                pairs.select(*join_keys.values()).toDF(*PAIR).distinct(),
                large_group_cells,
            )
        )
        scored = (
            pairs.withColumns(join_keys)
            .join(dots.toDF(*join_keys, "n_shared", "dot"), list(join_keys))
            .drop(*join_keys)
        )
        return scored.filter(cosine_from_dot("dot") >= min_score)

    members = build_group_members(large_group_cells, search)
    if not search.top_k:
        return search_members(
            members.withColumn("depth", lit(1)), min_score, search, score_pairs
        )

    assignments = _assign_representatives(large_group_cells, negative_pairs, search)
    results = search_members(
        skew_safe_join(members, assignments.select("id", "depth"), "id"),
        min_score,
        search,
        score_pairs,
    )
    duplicates = assignments.filter("depth = 0").select(
        "id", col("searcher").alias("id_a")
    )
    if duplicates.isEmpty():
        return results
    entry = struct(*(name for name in results.columns if name != "id_a"))
    representative_results = results.join(
        duplicates.select("id_a").distinct(), "id_a", "left_semi"
    )
    neighbor_lists = materialize(
        representative_results.groupBy("id_a").agg(collect_list(entry).alias("entries"))
    )
    neighbor_id = when(col("id_b") == col("id"), col("id_a")).otherwise(col("id_b"))
    copies = skew_safe_join(duplicates, neighbor_lists, "id_a").select(
        "id", "id_a", inline("entries")
    )
    return results.unionByName(
        copies.withColumns({"id_a": col("id"), "id_b": neighbor_id}).drop("id")
    )


def _assign_representatives(
    large_group_cells: DataFrame, negative_pairs: DataFrame, search: SearchParams
) -> DataFrame:
    """Return ``(id, searcher, depth)``: each vector's representative and search depth (0 for non-representatives)."""
    vectors = large_group_cells.groupBy("id", "sq", _exclusion_key(search)).agg(
        fingerprint("feature", "value", "scores").alias("cells")
    )
    dedup_key = struct("sq", "clan", "cells", "depth").alias("twins")
    vectors = materialize(
        with_search_depth(vectors, negative_pairs, search.top_k).select("id", dedup_key)
    )
    representatives = vectors.groupBy("twins").agg(
        count("*").alias("n"), F.max("id").alias("searcher")
    )
    depth = when(
        col("id") == col("searcher"), col("twins.depth") + (col("n") > 1).cast("int")
    ).otherwise(0)
    assignments = salted_join(vectors, representatives, "twins", "n").select(
        "id", "searcher", depth.alias("depth")
    )
    return supersede(vectors, assignments)


def large_group_norm_shares(large_group_cells: DataFrame) -> DataFrame:
    """Return ``(id, slack)``: the share of each vector's norm that lies in large groups.

    Large groups add at most the product of the two vectors' shares to a cosine.
    """
    return (
        large_group_cells.filter("sq > 0")
        .groupBy("id")
        .agg(sqrt(F.sum(_magnitude() ** 2 / col("sq"))).alias("slack"))
    )


def with_search_depth(
    vectors: DataFrame, negative_pairs: DataFrame, top_k: int
) -> DataFrame:
    """Add ``depth``: how many neighbors a vector needs so that ``top_k`` remain if its ``negative_pairs`` drop out."""
    counts = (
        negative_pairs.select(explode(array(*PAIR)).alias("id")).groupBy("id").count()
    )
    depth = (top_k + coalesce("count", lit(0))).cast("int")
    return (
        skew_safe_join(vectors, counts, "id", "left")
        .withColumn("depth", depth)
        .drop("count")
    )


def build_group_members(
    large_group_cells: DataFrame, search: SearchParams
) -> DataFrame:
    """Build the member rows of all groups, using the schema described in ``cone_search`` without ``depth``."""
    top_features = (
        large_group_cells.select("feature", "crowd")
        .distinct()
        .orderBy(desc("crowd"), "feature")
        .take(AXES + 1)
    )
    axes = [row.feature for row in top_features[:AXES]]
    feature = col("feature")
    value = col("value")
    running_window = pairing.largest_group_first_window()
    is_axis = feature.isin(axes)

    point = [F.sum(when(feature == axis, value)).over(running_window) for axis in axes]
    if len(top_features) > AXES:
        bucket = when(~is_axis, pmod(xxhash64(feature), lit(BUCKETS)))
        preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
        point.append(when(~is_axis, value))
        point += [
            sqrt(F.sum(when(bucket == n, _magnitude() ** 2)).over(preceding_window))
            for n in range(BUCKETS)
        ]
    point += [
        sqrt(F.sum(square).over(running_window)) for square in _conflict_squares()
    ]

    n_bounded = count("*").over(running_window)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The shared cell count cannot exceed either vector's cell count, so the points can be damped like the cosine.
    scale = sqrt(n_bounded / (n_bounded + search.damping) / col("sq"))
    cell = when(col("n_cells") <= MAX_CARRIED_CELLS, struct(feature, value, "scores"))
    members = large_group_cells.withColumn(
        "n_cells", count("*").over(full_window)
    ).select(
        when(is_axis, axes[0] if axes else None).otherwise(feature).alias("group"),
        "id",
        "sq",
        _exclusion_key(search),
        array(*(coalesce(coordinate, lit(0.0)) * scale for coordinate in point)).alias(
            "point"
        ),
        nullif(collect_list(cell).over(full_window), array()).alias("cells"),
        n_bounded.alias("n_bounded"),
        (n_bounded >= count_if(is_axis).over(full_window)).alias("closes"),
    )
    query = concat(
        F.slice("point", 1, len(point) - 2), reverse(F.slice("point", -2, 2))
    )
    return members.filter("closes").drop("closes").withColumn("query", query)


def _exclusion_key(search: SearchParams) -> Column:
    return (
        xxhash64(search.apart) if search.apart else col("passive").cast("long")
    ).alias("clan")


def _magnitude() -> Column:
    return coalesce(
        array_sum(transform("scores", lambda score: F.abs(score))), F.abs("value")
    )


def _conflict_squares() -> list[Column]:
    """Return the squares of three extra coordinates for cells with multiple scores. A query swaps the last two.

    Equal products of two such cells are deduplicated, which raises their sum if they are negative. The increase is at
    most the magnitude of the negative products that involve neither cell's lowest score, plus the smaller of the two
    sets of negative products that do.
    """
    positive_sum = array_sum(F.filter("scores", lambda score: score > 0))
    max_negative_magnitude = when(
        col("scores").isNotNull(), greatest(-array_min("scores"), lit(0.0))
    )
    other_negative_sum = array_sum(
        F.filter(
            "scores", lambda score: (score < 0) & (score > -max_negative_magnitude)
        )
    )
    return [
        positive_sum * max_negative_magnitude,
        positive_sum**2,
        other_negative_sum**2,
    ]
