"""Shared query inputs and their equivalent SQL subqueries.

The SQL favours easy verification over performance: it enumerates all pairs within each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrec.jobs.models import publish_model
from kinrec.operators.changes import apply_events
from kinrec.operators.neighbors import build_model
from kinrec.operators.ratings import (
    RATING_COLUMNS,
    filter_by_eligible_users,
    valid_ratings,
)
from kinrec.operators.recommend import ItemRecommender
from kinrec.params import ITEMS, USERS, Axis, RecommendParams
from kinrec.sources.scratch import materialize
from kinrec.sources.store import Store
from kinrec.sources.tables import read_table


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the rating history."""
    return valid_ratings(read_table(spark, data_dir, "ratings"))


def eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid ratings for users with 2 to 500 positive ratings."""
    return filter_by_eligible_users(ratings(spark, data_dir))


def updated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change feed to the ratings and materialise the result."""
    merged = apply_events(
        ratings(spark, data_dir), read_table(spark, data_dir, "rating_events")
    )
    return materialize(merged.select(*RATING_COLUMNS))


def model(spark: SparkSession, data_dir: str, axis: Axis) -> DataFrame:
    """Build and materialise the item or user model from the rating history."""
    return materialize(build_model(ratings(spark, data_dir), axis))


def published_model(spark: SparkSession, data_dir: str, axis: Axis) -> Store:
    """Publish a model built from the rating history to a temporary store and return the store."""
    store = Store.temporary(spark)
    publish_model(read_table(spark, data_dir, "ratings"), store, axis)
    return store


def build_recommender(
    spark: SparkSession, data_dir: str, params: RecommendParams = RecommendParams()
) -> ItemRecommender:
    """Fit an item-based recommender on the rating history."""
    return ItemRecommender.fit(ratings(spark, data_dir), params=params)


def valid_sql(table: str) -> str:
    """Return SQL for rows with non-null user and item IDs and a finite score."""
    return f"""(
        SELECT * REPLACE (score::DOUBLE AS score) FROM {table}
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(score))"""


def eligible_sql(relation: str) -> str:
    """Return SQL for the ratings of users with 2 to 500 positive ratings."""
    return f"""(
        SELECT * FROM {relation}
        QUALIFY count(*) FILTER (score > 0) OVER (PARTITION BY user_id) BETWEEN 2 AND 500)"""


def cosines_sql(relation: str, axis: Axis) -> str:
    """Return SQL for the cosine similarity of all pairs that share a feature, in both directions.

    Output columns: ``(id_a, id_b, n_shared, dot, sq_a, sq_b, similarity)``.
    """
    return f"""(
        WITH cell AS (SELECT {axis.id_col} AS id, {axis.feature_col} AS feature, score FROM {relation}),
        norm AS (SELECT id, sum(score * score) AS sq FROM cell GROUP BY id HAVING sq > 0),
        product AS (
            SELECT DISTINCT a.id AS id_a, b.id AS id_b, feature, a.score * b.score AS product
            FROM cell a JOIN cell b USING (feature) WHERE a.id <> b.id),
        pair AS (
            SELECT id_a, id_b, count(DISTINCT feature) AS n_shared, sum(product) AS dot FROM product GROUP BY ALL)
        SELECT pair.*, a.sq AS sq_a, b.sq AS sq_b, dot / sqrt(a.sq * b.sq) AS similarity
        FROM pair JOIN norm a ON a.id = id_a JOIN norm b ON b.id = id_b)"""


def similar_pairs_sql(relation: str, axis: Axis, threshold: float = 0.4) -> str:
    """Return SQL that filters ``cosines_sql`` by the similarity threshold."""
    comparison = ">" if axis.strict else ">="
    return f"(SELECT * FROM {cosines_sql(relation, axis)} WHERE round(similarity, 9) {comparison} {threshold})"


def top_k_per_group_sql(relation: str, partition_by: str, order_by: str, k: int) -> str:
    """Return SQL for the top ``k`` rows per group, with a ``rank`` column."""
    return f"""(
        FROM (SELECT *, (row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT AS rank FROM {relation})
        WHERE rank <= {k})"""


def model_sql(
    relation: str, axis: Axis, threshold: float = 0.4, top_k: int = 30
) -> str:
    """Return SQL for the model ``(id, neighbor_id, rank, similarity, weight)``, given pre-filtered ratings."""
    ranked_sql = top_k_per_group_sql(
        similar_pairs_sql(relation, axis, threshold),
        "id_a",
        "round(similarity, 9) DESC, id_b",
        top_k,
    )
    return f"""(
        SELECT id_a AS id, id_b AS neighbor_id, rank, similarity,
               similarity / max(similarity) OVER (PARTITION BY id_a) AS weight
        FROM {ranked_sql})"""


def alias_id_sql(relation: str, axis: Axis) -> str:
    """Return a complete SELECT statement that aliases ``id`` to the axis's ID column."""
    return f"SELECT id AS {axis.id_col}, * EXCLUDE (id) FROM {relation}"


def preferences_sql(relation: str) -> str:
    """Return SQL for positive ratings with ``pref_rank`` and ``is_seed`` columns."""
    return f"""(
        SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INT AS pref_rank,
               item_id, score, pref_rank <= 30 AS is_seed
        FROM {relation} WHERE score > 0)"""


def sources_sql(relation: str) -> str:
    """Return SQL that excludes each user's overflow items (those ranked beyond the seed limit)."""
    return f"(FROM {relation} ANTI JOIN (FROM {preferences_sql(relation)} WHERE NOT is_seed) USING (user_id, item_id))"


def contributions_sql(relation: str, item_model: str, scoring: str = "weighted") -> str:
    """Return SQL for ``(user_id, source_item_id, item_id, weight, contribution)``, before excluding seed items."""
    factor = "score" if scoring == "weighted" else "1"
    return f"""(
        SELECT user_id, id AS source_item_id, neighbor_id AS item_id, weight, sum(weight * factor) AS contribution
        FROM (SELECT DISTINCT user_id, item_id AS id, {factor} AS factor FROM {sources_sql(relation)})
        JOIN {item_model} USING (id) GROUP BY ALL)"""


def unseen_sql(candidates: str, relation: str) -> str:
    """Return SQL that excludes each user's seed items from the candidates."""
    return f"(FROM {candidates} ANTI JOIN (FROM {preferences_sql(relation)} WHERE is_seed) USING (user_id, item_id))"


def scores_sql(relation: str, item_model: str, scoring: str = "weighted") -> str:
    """Return SQL for candidate scores ``(user_id, item_id, score)``, before top-N selection."""
    unseen = unseen_sql(contributions_sql(relation, item_model, scoring), relation)
    return f"(SELECT user_id, item_id, round(sum(contribution), 9) + 0 AS score FROM {unseen} GROUP BY ALL)"


def top_n_recommendations_sql(scores: str, top_n: int = 100) -> str:
    """Return SQL for each user's ``top_n`` items by score, with a ``rank`` column."""
    ranked_sql = top_k_per_group_sql(scores, "user_id", "score DESC, item_id", top_n)
    return f"(SELECT user_id, item_id, rank, * EXCLUDE (user_id, item_id, rank) FROM {ranked_sql})"


def recommendations_sql(valid_relation: str, scoring: str = "weighted") -> str:
    """Return SQL that builds the item model and its recommendations from valid ratings."""
    eligible_relation = eligible_sql(valid_relation)
    return top_n_recommendations_sql(
        scores_sql(eligible_relation, model_sql(eligible_relation, ITEMS), scoring)
    )


def latest_events_sql(events: str = "rating_events") -> str:
    """Return SQL for the latest valid event per user and item."""
    return f"""(
        SELECT * REPLACE (score::DOUBLE AS score) FROM {events}
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_ts IS NOT NULL
          AND (change_type = 'unrate' OR change_type = 'rate' AND isfinite(score))
        QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_ts DESC, event_id DESC) = 1)"""


VALID_RATINGS = valid_sql("ratings")
ELIGIBLE_RATINGS = eligible_sql(VALID_RATINGS)
LIKES = f"(SELECT DISTINCT user_id, item_id FROM {ELIGIBLE_RATINGS} WHERE score > 0)"
MAX_SCORE_RATINGS = f"(SELECT user_id, item_id, max(score) AS score FROM {ELIGIBLE_RATINGS} GROUP BY ALL)"
ITEM_MODEL = model_sql(ELIGIBLE_RATINGS, ITEMS)
USER_MODEL = model_sql(ELIGIBLE_RATINGS, USERS)
SCORES = scores_sql(ELIGIBLE_RATINGS, ITEM_MODEL)
RECOMMENDED = top_n_recommendations_sql(SCORES)
UPDATED_RATINGS = f"""(
    SELECT user_id, item_id, score, NULL::BIGINT AS last_event_id
    FROM {VALID_RATINGS} ANTI JOIN {latest_events_sql()} USING (user_id, item_id)
    UNION ALL
    SELECT user_id, item_id, score, event_id FROM {latest_events_sql()} WHERE change_type = 'rate')"""
