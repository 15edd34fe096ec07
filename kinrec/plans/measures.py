"""Nearest-neighbour queries using alternative similarity measures."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from kinrec.operators import catalog, measures
from kinrec.operators.changes import decayed_ratings
from kinrec.operators.neighbors import item_neighbors, labelled
from kinrec.params import ITEMS, USERS, Axis
from kinrec.plans import shop
from kinrec.plans.shop import ELIGIBLE_RATINGS, MAX_SCORE_RATINGS, LIKES, VALID_RATINGS
from kinrec.sources.scratch import materialize
from kinrec.sources.tables import read_table

END_OF_QUARTER = datetime(2025, 4, 1, tzinfo=timezone.utc)

_ITEM_COOCCURRENCES = f"""(
    WITH liked AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS fans FROM {LIKES})
    SELECT x.item_id AS id_a, y.item_id AS id_b, x.fans AS a, y.fans AS b, count(*) AS n_shared
    FROM liked x JOIN liked y USING (user_id) WHERE x.item_id <> y.item_id GROUP BY ALL HAVING n_shared >= 2)"""


def _top_k_neighbors_sql(
    pairs_sql: str, axis: Axis, columns: str, rank_expr: str, top_k: int = 30
) -> str:
    ranked_sql = shop.top_k_per_group_sql(
        f"({pairs_sql})", "id_a", f"{rank_expr} DESC, id_b", top_k
    )
    return f"SELECT id_a AS {axis.id_col}, id_b AS neighbor_id, {columns} FROM {ranked_sql}"


def item_neighbors_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank item neighbours by Jaccard similarity, for feedback where score magnitude carries little signal."""
    return labelled(measures.jaccard_neighbors(shop.eligible(spark, data_dir)), ITEMS)


ITEM_NEIGHBORS_JACCARD_SQL = _top_k_neighbors_sql(
    f"SELECT *, n_shared / (a + b - n_shared) AS similarity FROM {_ITEM_COOCCURRENCES}",
    ITEMS,
    "rank, n_shared, similarity",
    "similarity",
)


def item_neighbors_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank item neighbours by log-likelihood ratio, which discounts popularity and chance co-occurrence."""
    return labelled(
        measures.log_likelihood_neighbors(shop.eligible(spark, data_dir)), ITEMS
    )


ITEM_NEIGHBORS_LOG_LIKELIHOOD_SQL = _top_k_neighbors_sql(
    f"""
    WITH counts AS (
        SELECT id_a, id_b, n_shared,
               unnest([n_shared, a - n_shared, b - n_shared, n - a - b + n_shared]) AS observed,
               unnest([a * b, a * (n - b), (n - a) * b, (n - a) * (n - b)]) / n AS expected
        FROM (SELECT *, (SELECT count(DISTINCT user_id) FROM {ELIGIBLE_RATINGS}) AS n FROM {_ITEM_COOCCURRENCES})
        WHERE n_shared * n > a * b)
    SELECT id_a, id_b, n_shared, 2 * sum(observed * ln(observed / expected)) AS llr
    FROM counts WHERE observed > 0 GROUP BY ALL HAVING round(llr, 6) >= 3.84""",
    ITEMS,
    "rank, n_shared, llr",
    "round(llr, 6)",
)


def item_neighbors_adjusted_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank item neighbours by cosine similarity of user-mean-centred scores, with shrinkage for low-support pairs."""
    return labelled(
        measures.adjusted_cosine_neighbors(shop.eligible(spark, data_dir)), ITEMS
    )


_CENTRED_RATINGS = f"(SELECT user_id, item_id, score - avg(score) OVER (PARTITION BY user_id) AS score FROM {MAX_SCORE_RATINGS})"
ITEM_NEIGHBORS_ADJUSTED_COSINE_SQL = _top_k_neighbors_sql(
    f"""
    SELECT id_a, id_b, n_shared, similarity * n_shared / (n_shared + 10) AS damped
    FROM {shop.cosines_sql(_CENTRED_RATINGS, ITEMS)} WHERE least(sq_a, sq_b) >= 1e-9 AND round(damped, 9) >= 0.1""",
    ITEMS,
    "rank, n_shared, damped AS similarity",
    "round(damped, 9)",
)


def user_neighbors_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank user neighbours by Pearson correlation over at least five co-rated items."""
    return labelled(measures.pearson_neighbors(shop.eligible(spark, data_dir)), USERS)


USER_NEIGHBORS_PEARSON_SQL = _top_k_neighbors_sql(
    f"""
    SELECT a.user_id AS id_a, b.user_id AS id_b, count(*) AS n_shared, corr(a.score, b.score) AS similarity
    FROM {MAX_SCORE_RATINGS} a JOIN {MAX_SCORE_RATINGS} b USING (item_id) WHERE a.user_id <> b.user_id GROUP BY ALL
    HAVING n_shared >= 5 AND min(a.score) < max(a.score) AND min(b.score) < max(b.score)
       AND round(similarity, 9) > 0.4""",
    USERS,
    "rank, n_shared, similarity",
    "round(similarity, 9)",
)


def user_neighbors_inverse_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank user neighbours by IDF-weighted cosine similarity, so rare items count more than popular ones."""
    return labelled(
        measures.inverse_frequency_neighbors(shop.eligible(spark, data_dir)), USERS
    )


_IDF_WEIGHTED_RATINGS = f"""(
    SELECT user_id, item_id, score * ln(count(DISTINCT user_id) OVER () / count(*) OVER (PARTITION BY item_id)) AS score
    FROM {MAX_SCORE_RATINGS})"""
USER_NEIGHBORS_INVERSE_FREQUENCY_SQL = shop.alias_id_sql(
    shop.model_sql(_IDF_WEIGHTED_RATINGS, USERS), USERS
)


def item_neighbors_time_decayed(
    spark: SparkSession, data_dir: str, as_of: datetime = END_OF_QUARTER
) -> DataFrame:
    """Build the item model from change feed events before ``as_of``, decaying ratings with a 30-day half-life."""
    ratings = materialize(
        decayed_ratings(read_table(spark, data_dir, "rating_events"), as_of)
    )
    return labelled(item_neighbors(ratings, assume_unique=True), ITEMS)


_AS_OF = f"TIMESTAMPTZ '{END_OF_QUARTER}'"
_DECAYED_RATINGS = f"""(
    SELECT user_id, item_id, score * pow(0.5, (epoch_us({_AS_OF}) - epoch_us(event_ts)) / (30 * 86400e6)) AS score
    FROM {shop.latest_events_sql(f"(FROM rating_events WHERE event_ts < {_AS_OF})")} WHERE change_type = 'rate')"""
ITEM_NEIGHBORS_TIME_DECAYED_SQL = shop.alias_id_sql(
    shop.model_sql(shop.eligible_sql(_DECAYED_RATINGS), ITEMS), ITEMS
)


def cross_category_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 10 neighbours from other categories (cosine similarity >= 0.1), for cross-selling."""
    items = read_table(spark, data_dir, "item_catalog")
    return labelled(
        catalog.cross_category_neighbors(shop.eligible(spark, data_dir), items), ITEMS
    )


CROSS_CATEGORY_NEIGHBORS_SQL = _top_k_neighbors_sql(
    f"""
    SELECT id_a, id_b, b.category AS neighbor_category, similarity FROM {shop.similar_pairs_sql(ELIGIBLE_RATINGS, ITEMS, 0.1)}
    JOIN item_catalog a ON a.item_id = id_a JOIN item_catalog b ON b.item_id = id_b WHERE a.category <> b.category""",
    ITEMS,
    "neighbor_category, rank, similarity",
    "round(similarity, 9)",
    top_k=10,
)


def cold_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cold-start items (fewer than five ratings) to established items by tag similarity."""
    items = read_table(spark, data_dir, "item_catalog")
    return labelled(
        catalog.cold_item_neighbors(shop.ratings(spark, data_dir), items), ITEMS
    )


COLD_ITEM_NEIGHBORS_SQL = _top_k_neighbors_sql(
    f"""
    WITH tidy AS (
        SELECT DISTINCT item_id, lower(trim(raw, ' ')) AS tag
        FROM (SELECT item_id, unnest(tag_list) AS raw FROM item_catalog)),
    telling AS (FROM tidy WHERE tag <> '' QUALIFY count(*) OVER (PARTITION BY tag) <= 500),
    tagged AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS n_tags,
               item_id IN (SELECT item_id FROM {VALID_RATINGS} GROUP BY item_id HAVING count(*) >= 5) AS established
        FROM telling)
    SELECT a.item_id AS id_a, b.item_id AS id_b, count(*) / (max(a.n_tags + b.n_tags) - count(*)) AS similarity
    FROM tagged a JOIN tagged b USING (tag) WHERE NOT a.established AND b.established GROUP BY ALL""",
    ITEMS,
    "rank, similarity",
    "similarity",
)
