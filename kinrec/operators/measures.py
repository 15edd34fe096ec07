"""Neighbour lists for similarity measures other than plain cosine. All take the ratings of eligible users."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, least, lit, log, sqrt, try_divide, when

from kinrec.functions.numeric import meets_threshold, rounded
from kinrec.operators.cone_search import SearchParams
from kinrec.operators.correlation import MIN_RELATIVE_VARIANCE
from kinrec.operators.cosine import MARGIN, normed_groups, pairs_in_groups
from kinrec.operators.neighbors import top_k_edges, nearest_neighbors, symmetrize
from kinrec.operators.overlap import BestCorrelated, overlap_sums
from kinrec.operators.ratings import max_scores, likes
from kinrec.operators.skew import with_group_totals
from kinrec.operators.vectors import vector_cells, vector_keys
from kinrec.params import ITEMS, USERS, ModelParams, require_positive
from kinrec.sources.scratch import materialize

# The 95th percentile of chi-squared with one degree of freedom.
LLR_SIGNIFICANCE_THRESHOLD = 3.84
# Centred vectors with a smaller squared norm are treated as floating-point noise.
MIN_CENTRED_SQ_NORM = 1e-9


def jaccard_neighbors(
    eligible: DataFrame, top_k: int = 30, min_shared: int = 2
) -> DataFrame:
    """Rank item neighbours by Jaccard similarity: users who like both items divided by users who like either."""
    union_size = col("size_a") + col("size_b") - col("n_shared")
    pairs = _item_cooccurrences(eligible, min_shared).withColumn(
        "similarity", col("n_shared") / union_size
    )
    return _top_k_neighbors(pairs, "similarity", col("similarity"), top_k)


def log_likelihood_neighbors(
    eligible: DataFrame,
    top_k: int = 30,
    min_shared: int = 2,
    min_llr: float = LLR_SIGNIFICANCE_THRESHOLD,
) -> DataFrame:
    """Rank item neighbours that co-occur more often than chance by Dunning's log-likelihood ratio."""
    n_users = lit(float(max(_count_users(eligible), 1)))
    a, b, n_shared = (
        col(name).cast("double") for name in ("size_a", "size_b", "n_shared")
    )

    def llr_term(observed: Column, row_total: Column, column_total: Column) -> Column:
        ratio = try_divide(observed * n_users, row_total * column_total)
        return when(observed > 0, observed * log(ratio)).otherwise(0.0)

    llr = 2 * (
        llr_term(n_shared, a, b)
        + llr_term(a - n_shared, a, n_users - b)
        + llr_term(b - n_shared, n_users - a, b)
        + llr_term(n_users - a - b + n_shared, n_users - a, n_users - b)
    )
    pairs = (
        _item_cooccurrences(eligible, min_shared)
        .filter(n_shared * n_users > a * b)
        .withColumn("llr", llr)
    )
    rounded_llr = rounded("llr", 6)
    return _top_k_neighbors(
        pairs.filter(rounded_llr >= min_llr), "llr", rounded_llr, top_k
    )


def adjusted_cosine_neighbors(
    eligible: DataFrame,
    top_k: int = 30,
    min_similarity: float = 0.1,
    damping: float = 10.0,
) -> DataFrame:
    """Rank item neighbours by the cosine of user-mean-centred ratings, with shrinkage for pairs with few co-raters."""
    require_positive("min_similarity", min_similarity)
    ratings = with_group_totals(
        materialize(max_scores(eligible)), "user_id", "n_items", mean=avg("score")
    )
    centred = vector_cells(
        ratings.withColumn("score", col("score") - col("mean")),
        ITEMS,
        assume_unique=True,
    )
    groups = normed_groups(centred)
    if groups.crowded is not None:
        groups = replace(
            groups, crowded=groups.crowded.filter(col("sq") >= MIN_CENTRED_SQ_NORM)
        )
    # Shrinkage only lowers a positive cosine, so it is safe to prune by the threshold first.
    pairs = (
        pairs_in_groups(groups, min_similarity, search=SearchParams(top_k, damping))
        .filter(least("sq_a", "sq_b") >= MIN_CENTRED_SQ_NORM)
        .withColumn(
            "similarity",
            col("similarity") * (col("n_shared") / (col("n_shared") + damping)),
        )
        .filter(meets_threshold("similarity", min_similarity))
    )
    return _top_k_neighbors(pairs, "similarity", rounded("similarity"), top_k)


def pearson_neighbors(
    eligible: DataFrame,
    top_k: int = 30,
    min_similarity: float = 0.4,
    min_shared: int = 5,
) -> DataFrame:
    """Rank user neighbours by the Pearson correlation of their scores on co-rated items."""
    cells = max_scores(eligible).select(*vector_keys(USERS), "score")

    def scaled_cov(x: str, y: str) -> Column:
        return col("n_shared") * col(x + y) - col(x) * col(y)

    def has_variance(x: str) -> Column:
        return scaled_cov(x, x) > MIN_RELATIVE_VARIANCE * col("n_shared") * col(x + x)

    correlation = try_divide(
        scaled_cov("a", "b"), sqrt(scaled_cov("a", "a") * scaled_cov("b", "b"))
    )
    is_candidate = (
        has_variance("a")
        & has_variance("b")
        & meets_threshold(correlation, min_similarity, USERS.strict)
    )
    a, b = col("score_a"), col("score_b")
    top_k_filter = BestCorrelated(
        top_k,
        when(is_candidate, rounded(correlation)),
        "score",
        min_similarity - MARGIN,
    )
    sums = overlap_sums(
        cells, min_shared, top_k_filter, a=a, b=b, aa=a * a, bb=b * b, ab=a * b
    )
    return _top_k_neighbors(
        sums.filter(is_candidate).withColumn("similarity", correlation),
        "similarity",
        rounded("similarity"),
        top_k,
    )


def inverse_frequency_neighbors(
    eligible: DataFrame, params: ModelParams = ModelParams()
) -> DataFrame:
    """Rank user neighbours by cosine with IDF weights, ``ln(n_users / n_raters)``, so rare items count for more."""
    ratings = materialize(max_scores(eligible))
    idf = log(lit(_count_users(ratings)) / col("n_raters"))
    weighted = with_group_totals(ratings, "item_id", "n_raters").withColumn(
        "score", col("score") * idf
    )
    return nearest_neighbors(
        vector_cells(weighted, USERS, assume_unique=True), USERS, params
    )


def _count_users(ratings: DataFrame) -> int:
    return ratings.select("user_id").distinct().count()


def _item_cooccurrences(eligible: DataFrame, min_shared: int) -> DataFrame:
    return overlap_sums(likes(eligible).select(*vector_keys(ITEMS)), min_shared)


def _top_k_neighbors(
    pairs: DataFrame, measure_col: str, rank_by: Column, top_k: int
) -> DataFrame:
    ranked = top_k_edges(symmetrize(pairs, "n_shared", measure_col), top_k, rank_by)
    return ranked.select("id", "neighbor_id", "rank", "n_shared", measure_col)
