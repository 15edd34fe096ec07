"""Queries for recommendations, their intermediate stages and derived lists."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kinrec.jobs import models
from kinrec.operators import (
    allocation,
    catalog,
    diversity,
    neighbors,
    recommend,
    serving,
)
from kinrec.operators.ratings import likes
from kinrec.params import USERS, RecommendParams
from kinrec.plans import shop
from kinrec.plans.shop import (
    ELIGIBLE_RATINGS,
    ITEM_MODEL,
    RECOMMENDED,
    SCORES,
    USER_MODEL,
    VALID_RATINGS,
)
from kinrec.sources.scratch import materialize
from kinrec.sources.store import Store
from kinrec.sources.tables import read_table

ONLY_UNRATED = RecommendParams(exclude="rated")

_UNRATED_SCORES = f"(FROM {SCORES} ANTI JOIN {VALID_RATINGS} USING (user_id, item_id))"
_CONTRIBUTIONS = shop.contributions_sql(ELIGIBLE_RATINGS, ITEM_MODEL)


def _published_recommendations(
    spark: SparkSession, data_dir: str, params: RecommendParams
) -> DataFrame:
    store = Store.temporary(spark)
    models.publish_recommendations(
        read_table(spark, data_dir, "ratings"), store, params=params
    )
    return store.read(models.RECOMMENDATIONS)


def recommend_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back each user's top 100 items, scored by the sum of neighbour weight times rating."""
    return _published_recommendations(
        spark, data_dir, RecommendParams(scoring="weighted")
    )


def recommend_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back each user's top 100 items, scored by the sum of neighbour weights only."""
    return _published_recommendations(
        spark, data_dir, RecommendParams(scoring="boolean")
    )


RECOMMEND_WEIGHTED_SQL = f"FROM {RECOMMENDED}"
RECOMMEND_BOOLEAN_SQL = f"FROM {shop.recommendations_sql(VALID_RATINGS, 'boolean')}"


def source_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings used for candidate generation: eligible users' ratings, excluding their overflow items."""
    eligible = shop.eligible(spark, data_dir)
    return recommend.source_ratings(
        eligible, recommend.split_preferences(eligible, RecommendParams().max_seeds)
    )


SOURCE_RATINGS_SQL = f"FROM {shop.sources_sql(ELIGIBLE_RATINGS)}"


def distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one row per user and source item, summing distinct scores into ``factor``."""
    return recommend.distinct_sources(source_ratings(spark, data_dir), "weighted")


DISTINCT_SOURCES_SQL = f"""
    SELECT user_id, item_id, sum(DISTINCT score) AS factor, max(score) > 0 AS liked
    FROM {shop.sources_sql(ELIGIBLE_RATINGS)} GROUP BY ALL"""


def contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source item's score contribution to each of its neighbours, per user."""
    return shop.build_recommender(spark, data_dir).candidates(by_user=False)


CONTRIBUTIONS_SQL = f"FROM {_CONTRIBUTIONS}"


def unseen_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score contributions, excluding those to the user's own seed items."""
    recommender = shop.build_recommender(spark, data_dir)
    candidates = recommender.candidates()
    return recommend.exclude_seen(
        candidates, recommender.excluded(), recommender.tasks
    ).select(*candidates.columns)


UNSEEN_CONTRIBUTIONS_SQL = f"FROM {shop.unseen_sql(_CONTRIBUTIONS, ELIGIBLE_RATINGS)}"


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate item for each user."""
    return shop.build_recommender(spark, data_dir).scores()


CANDIDATE_SCORES_SQL = f"FROM {SCORES}"


def top_unrated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 items among those they have never rated."""
    return recommend.top_n_recommendations(
        shop.build_recommender(spark, data_dir, ONLY_UNRATED).scores(), 10
    )


TOP_UNRATED_ITEMS_SQL = f"FROM {shop.top_n_recommendations_sql(_UNRATED_SCORES, 10)}"


def recommend_unrated_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 100 in-stock items among those they have never rated."""
    recommender = shop.build_recommender(spark, data_dir, ONLY_UNRATED)
    # Candidates are scored independently, so the stock filter can be pushed down from the scores to the model.
    item_model = recommender.model.withColumnRenamed("neighbor_id", "item_id")
    item_model = catalog.in_stock(
        item_model, read_table(spark, data_dir, "item_catalog")
    )
    scores = replace(
        recommender, model=item_model.withColumnRenamed("item_id", "neighbor_id")
    ).scores()
    return recommend.top_n_recommendations(scores, 100)


RECOMMEND_UNRATED_IN_STOCK_SQL = "FROM " + shop.top_n_recommendations_sql(
    f"(FROM {_UNRATED_SCORES} SEMI JOIN (FROM item_catalog WHERE in_stock) USING (item_id))"
)


def offer_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate offers by score from unrated, in-stock recommendations, capped at three per user and ten per item."""
    candidates = recommend_unrated_in_stock(spark, data_dir).withColumnRenamed(
        "rank", "original_rank"
    )
    allocated_offers = allocation.allocate_offers(candidates.filter("score > 0"))
    return allocated_offers.select(
        "user_id", "item_id", "rank", "score", "original_rank"
    )


def recommend_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weighted recommendation with its top contributing source item ("because you rated")."""
    return shop.build_recommender(spark, data_dir).explanations()


RECOMMEND_EXPLANATIONS_SQL = f"""
    WITH shown AS {RECOMMENDED}, part AS {_CONTRIBUTIONS}
    SELECT user_id, item_id, rank, score, count(*) AS n_sources,
           first(source_item_id ORDER BY round(contribution, 9) DESC, source_item_id) AS because_item_id,
           max(round(contribution, 9)) AS because_score
    FROM shown JOIN part USING (user_id, item_id) GROUP BY ALL"""


def recommend_user_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 100 unrated items using user-based collaborative filtering."""
    return recommend.UserRecommender.fit(
        shop.ratings(spark, data_dir)
    ).recommendations()


_USER_BASED = shop.top_n_recommendations_sql(f"""(
    FROM (SELECT id AS user_id, item_id, round(sum(weight * score), 9) + 0 AS score
          FROM {USER_MODEL} JOIN (SELECT DISTINCT * FROM {VALID_RATINGS}) rated ON rated.user_id = neighbor_id GROUP BY 1, 2)
    ANTI JOIN {VALID_RATINGS} USING (user_id, item_id))""")
RECOMMEND_USER_BASED_SQL = f"FROM {_USER_BASED}"


def recommend_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine item-based and user-based recommendations using reciprocal rank fusion."""
    item_based = materialize(
        shop.build_recommender(spark, data_dir).recommendations().drop("score")
    )
    return serving.fuse_ranks(item_based, recommend_user_based(spark, data_dir))


RECOMMEND_HYBRID_SQL = "FROM " + shop.top_n_recommendations_sql(f"""(
    WITH i AS {RECOMMENDED}, u AS {_USER_BASED}
    SELECT user_id, item_id, round(coalesce(1 / (60 + i.rank), 0) + coalesce(1 / (60 + u.rank), 0), 9) AS score,
           i.rank AS item_based_rank, u.rank AS user_based_rank
    FROM i FULL JOIN u USING (user_id, item_id))""")


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unrated items per account, falling back to the 100 most liked when the model returns too few."""
    ratings = shop.ratings(spark, data_dir)
    accounts = read_table(spark, data_dir, "user_accounts")
    popular = serving.most_liked(likes(ratings), 100)
    recommender = recommend.ItemRecommender.fit(ratings)
    recs = recommender.recommendations()
    return serving.fill_with_popular(
        accounts, ratings, popular, recommendations=recs, served=recommender.eligible
    )


RECOMMEND_WITH_FALLBACK_SQL = f"""
    WITH fans AS (SELECT item_id, count(DISTINCT user_id) AS n FROM {VALID_RATINGS} WHERE score > 0 GROUP BY item_id),
    offer AS (
        SELECT user_id, item_id, rank AS place FROM {RECOMMENDED} JOIN user_accounts USING (user_id) WHERE score > 0
        UNION ALL
        SELECT user_id, unnest(popular), 100 + generate_subscripts(popular, 1)
        FROM (SELECT user_id, (SELECT list(item_id ORDER BY n DESC, item_id)[:100] FROM fans) AS popular
              FROM user_accounts)),
    line AS (
        SELECT user_id, item_id, min(place) AS place
        FROM offer ANTI JOIN {VALID_RATINGS} USING (user_id, item_id) GROUP BY ALL)
    SELECT user_id, item_id, rank, if(place <= 100, 'model', 'popular') AS origin
    FROM {shop.top_k_per_group_sql("line", "user_id", "place", 10)}"""


def recommend_diversified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 10 diverse recommendations per user, trading off relevance against similarity to items already chosen."""
    return diversity.recommend_diverse_items(shop.ratings(spark, data_dir))


def item_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each item's campaign audience: the 100 highest-scoring users who have not rated it."""
    return serving.item_audiences(
        shop.build_recommender(spark, data_dir, ONLY_UNRATED).scores()
    )


ITEM_AUDIENCES_SQL = f"""
    SELECT item_id, user_id, rank, score
    FROM {shop.top_k_per_group_sql(f"(FROM {_UNRATED_SCORES} WHERE score > 0)", "item_id", "score DESC, user_id", 100)}"""


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank non-subscribers by their total similarity to neighbours who are subscribers."""
    model = neighbors.build_model(shop.ratings(spark, data_dir), USERS)
    return serving.lookalike_audience(
        model, read_table(spark, data_dir, "user_accounts")
    )


LOOKALIKE_AUDIENCE_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY score DESC, user_id) AS rank FROM (
        SELECT own.user_id, count(*) AS n_neighbors, count(*) FILTER (other.subscriber) AS n_subscribers,
               round(sum(similarity) FILTER (other.subscriber), 9) AS score
        FROM {USER_MODEL} JOIN user_accounts own ON own.user_id = id AND NOT own.subscriber
        LEFT JOIN user_accounts other ON other.user_id = neighbor_id GROUP BY ALL HAVING n_subscribers > 0)"""
