"""User segmentation by k-means clustering on each user's category shares."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
)

from kinrec.operators.ranking import with_global_row_number
from kinrec.operators.skew import skew_safe_join
from kinrec.params import require_count
from kinrec.sources.scratch import materialize

MAX_PASSES = 100
TOLERANCE = 1e-4


def assign_segments(
    shares: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster users with k-means and return ``(user_id, segment_id)``.

    ``shares`` has the columns ``(user_id, category, share)`` and should be materialised.
    """
    require_count("segments", num_segments, 2)
    category_index = with_global_row_number(
        shares.select("category").distinct(), ["category"], "axis"
    )
    num_categories = category_index.count()
    if num_categories == 0:
        return shares.select("user_id", lit(0).alias("segment_id"))
    share_by_index = map_from_entries(collect_list(struct("axis", "share")))
    indices = sequence(lit(1), lit(num_categories).cast("long"))
    dense_shares = transform(
        indices, lambda index: coalesce(share_by_index[index], lit(0.0))
    )
    vectors = (
        skew_safe_join(shares, category_index, "category")
        .groupBy("user_id")
        .agg(dense_shares.alias("dense"))
    )
    vectors = materialize(vectors).select(
        "user_id", array_to_vector(col("dense")).alias("features")
    )
    kmeans = KMeans(
        k=num_segments,
        maxIter=MAX_PASSES,
        tol=TOLERANCE,
        initSteps=4,
        seed=seed,
        predictionCol="segment_id",
    )
    return materialize(
        kmeans.fit(vectors).transform(vectors).select("user_id", "segment_id")
    )


def compute_segment_centroids(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return ``(segment_id, category, centre)``, the mean share of each category across a segment's users."""
    totals = (
        shares.join(assignments, "user_id")
        .groupBy("segment_id", "category")
        .agg(F.sum("share").alias("total"))
    )
    totals_with_counts = totals.join(
        assignments.groupBy("segment_id").count(), "segment_id"
    )
    return totals_with_counts.select(
        "segment_id", "category", (col("total") / col("count")).alias("centre")
    )


def compute_centroid_distances(
    shares: DataFrame, assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute ``(user_id, segment_id, sq_distance)`` from each user's sparse shares and the centroid's squared norm."""
    user_terms = skew_safe_join(
        shares.join(assignments, "user_id"), centroids, ["segment_id", "category"]
    ).groupBy("user_id", "segment_id")
    user_terms = user_terms.agg(
        F.sum(col("share") * (col("share") - 2 * col("centre"))).alias("own")
    )
    sq_norms = centroids.groupBy("segment_id").agg(
        F.sum(col("centre") * col("centre")).alias("length")
    )
    sq_distance = greatest(col("own") + col("length"), lit(0.0))
    return skew_safe_join(user_terms, sq_norms, "segment_id").select(
        "user_id", "segment_id", sq_distance.alias("sq_distance")
    )
