"""Queries that ingest, validate and filter ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrec.jobs import summaries, text
from kinrec.operators import catalog, profiles, ratings, recommend
from kinrec.params import ITEMS, USERS, Axis, ModelParams, RecommendParams
from kinrec.plans import shop
from kinrec.plans.shop import ELIGIBLE_RATINGS, VALID_RATINGS
from kinrec.sources.store import Store
from kinrec.sources.tables import read_table

WITHOUT_COLD_ITEMS = ModelParams(min_item_ratings=5)


def order_line_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert order lines to ratings, mapping customer to user, part to item and quantity to score."""
    return ratings.order_lines(
        read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem")
    )


ORDER_LINE_RATINGS_SQL = "FROM " + shop.valid_sql("""(
    SELECT o_custkey AS user_id, l_partkey AS item_id, l_quantity AS score
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey)""")


def ratings_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines and read back each line's status and values from the ratings and quarantine tables."""
    store = Store.temporary(spark)
    text.ingest_lines(read_table(spark, data_dir, "rating_lines"), store)
    return text.build_ingest_audit(store).select(
        "line_id", "status", *ratings.RATING_COLUMNS
    )


RATINGS_TEXT_INGEST_SQL = r"""
    WITH split AS (SELECT line_id, string_split(raw_line, ' ') AS field FROM rating_lines),
    parsed AS (
        SELECT line_id, len(field) AS n_fields,
            CASE WHEN regexp_full_match(field[1], '[+-]?[0-9]+') THEN TRY_CAST(field[1] AS BIGINT) END AS u,
            CASE WHEN regexp_full_match(field[2], '[+-]?[0-9]+') THEN TRY_CAST(field[2] AS BIGINT) END AS i,
            CASE WHEN regexp_full_match(field[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(field[3] AS DOUBLE) END AS s
        FROM split)
    SELECT line_id,
        CASE WHEN n_fields < 3 THEN 'too_few_fields' WHEN u IS NULL THEN 'bad_user_id' WHEN i IS NULL THEN 'bad_item_id'
             WHEN s IS NULL OR abs(s) > 3.4e38 THEN 'bad_score' ELSE 'ok' END AS status,
        if(status = 'ok', u, NULL) AS user_id, if(status = 'ok', i, NULL) AS item_id,
        if(status = 'ok', s, NULL) AS score
    FROM parsed"""


def positive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings with a positive score."""
    return ratings.positive_ratings(shop.ratings(spark, data_dir))


POSITIVE_RATINGS_SQL = f"FROM {VALID_RATINGS} WHERE score > 0"


def user_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating counts and eligibility status: new, eligible or overactive."""
    return ratings.user_activity(shop.ratings(spark, data_dir))


USER_ELIGIBILITY_SQL = f"""
    SELECT user_id, count(*) AS n_ratings, count(*) FILTER (score > 0) AS n_prefs,
           CASE WHEN n_prefs < 2 THEN 'new' WHEN n_prefs > 500 THEN 'overactive' ELSE 'eligible' END AS status
    FROM {VALID_RATINGS} GROUP BY user_id"""


def eligible_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose ratings are used to build the models."""
    return ratings.eligible_users(shop.ratings(spark, data_dir))


ELIGIBLE_USERS_SQL = f"SELECT user_id, n_ratings, n_prefs FROM ({USER_ELIGIBILITY_SQL}) WHERE status = 'eligible'"


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and distinct raters per item, flagging items with fewer than five ratings as cold."""
    return ratings.item_popularity(shop.ratings(spark, data_dir), WITHOUT_COLD_ITEMS)


ITEM_POPULARITY_SQL = f"""
    SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters, n_ratings < 5 AS is_cold
    FROM {VALID_RATINGS} GROUP BY item_id"""


def eligible_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with at least five ratings."""
    return ratings.eligible_items(shop.ratings(spark, data_dir), WITHOUT_COLD_ITEMS)


ELIGIBLE_ITEMS_SQL = (
    f"SELECT item_id, n_ratings FROM ({ITEM_POPULARITY_SQL}) WHERE NOT is_cold"
)


def filter_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back ratings, excluding new users, overactive users and items with fewer than five ratings."""
    store = Store.temporary(spark)
    summaries.publish_filtered_ratings(
        read_table(spark, data_dir, "ratings"), store, WITHOUT_COLD_ITEMS
    )
    return store.read(summaries.FILTERED)


FILTER_RATINGS_SQL = f"SELECT user_id, item_id, score FROM {ELIGIBLE_RATINGS} JOIN ({ELIGIBLE_ITEMS_SQL}) USING (item_id)"


def split_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each eligible user's positive ratings by score, marking the top 30 as seeds and the rest as overflow."""
    return recommend.split_preferences(
        shop.eligible(spark, data_dir), RecommendParams().max_seeds
    )


SPLIT_PREFERENCES_SQL = f"FROM {shop.preferences_sql(ELIGIBLE_RATINGS)}"


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible user's ratings as a sorted sparse vector with its squared L2 norm."""
    return profiles.merge_vector_blocks(
        profiles.vector_blocks(shop.eligible(spark, data_dir), USERS), USERS
    )


def item_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index: each item's eligible raters as a sorted sparse vector with its squared L2 norm."""
    vectors = profiles.merge_vector_blocks(
        profiles.vector_blocks(shop.eligible(spark, data_dir), ITEMS), ITEMS
    )
    return vectors.withColumnRenamed("entries", "raters")


def item_rater_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index in ordered blocks of 500 raters, for items with too many raters to fit in one row."""
    return profiles.vector_blocks(
        shop.eligible(spark, data_dir), ITEMS, 500
    ).withColumnRenamed("entries", "raters")


ITEM_RATER_BLOCKS_SQL = f"""
    SELECT item_id, block, list(struct_pack(user_id, score) ORDER BY user_id, score) AS raters,
           count(*) AS n_ratings, sum(score * score) AS sq_norm
    FROM (SELECT *, (row_number() OVER (PARTITION BY item_id ORDER BY user_id, score) - 1) // 500 AS block
          FROM {ELIGIBLE_RATINGS})
    GROUP BY ALL"""


def _vectors_sql(axis: Axis, vector_col: str) -> str:
    feature = axis.feature_col
    return f"""
        SELECT {axis.id_col}, list(struct_pack({feature}, score) ORDER BY {feature}, score) AS {vector_col},
               count(*) AS n_ratings, sum(score * score) AS sq_norm
        FROM {ELIGIBLE_RATINGS} GROUP BY ALL"""


USER_PROFILES_SQL = _vectors_sql(USERS, "entries")
ITEM_RATERS_SQL = _vectors_sql(ITEMS, "raters")


def user_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each eligible user's share of likes per category and its lift over the global share."""
    return catalog.category_affinity(
        shop.eligible(spark, data_dir), read_table(spark, data_dir, "item_catalog")
    )


USER_CATEGORY_AFFINITY_SQL = f"""
    SELECT *, n_liked / sum(n_liked) OVER (PARTITION BY user_id) AS share,
           share * sum(n_liked) OVER () / sum(n_liked) OVER (PARTITION BY category) AS lift
    FROM (SELECT user_id, category, count(*) AS n_liked FROM {shop.LIKES} JOIN item_catalog USING (item_id)
          WHERE category IS NOT NULL GROUP BY ALL)"""
