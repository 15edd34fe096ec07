"""Recommendations from implicit feedback: visits, sessions and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrec.jobs import models
from kinrec.operators import baskets, sessions
from kinrec.operators.neighbors import labelled
from kinrec.operators.recommend import recommend
from kinrec.params import ITEMS, RecommendParams
from kinrec.plans import shop
from kinrec.sources.scratch import materialize
from kinrec.sources.store import Store
from kinrec.sources.tables import read_table

TIMESTAMPED_VISITS = """(
    SELECT DISTINCT * FROM item_visits WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND visit_ts IS NOT NULL)"""
SESSION_VISITS = f"""(
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY user_id ORDER BY visit_ts, visit_id) AS session
    FROM (SELECT *, epoch_us(visit_ts) - lag(epoch_us(visit_ts)) OVER (PARTITION BY user_id ORDER BY visit_ts, visit_id)
                    AS pause
          FROM {TIMESTAMPED_VISITS}))"""
_BASKET_CONTENTS = """(
    SELECT basket_id, item_id, sum(quantity) AS quantity FROM basket_entries
    WHERE item_id IS NOT NULL AND quantity > 0 GROUP BY ALL)"""


def recommend_from_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate boolean recommendations from the visit log alone, rating views, carts and purchases as 1, 2 and 3."""
    ratings = materialize(
        sessions.visit_ratings(read_table(spark, data_dir, "item_visits"))
    )
    return recommend(ratings, params=RecommendParams(scoring="boolean"))


_VISIT_RATINGS = shop.valid_sql("""(
    SELECT user_id, item_id, max(CASE kind WHEN 'view' THEN 1 WHEN 'cart' THEN 2 WHEN 'buy' THEN 3 END) AS score
    FROM item_visits GROUP BY ALL)""")
RECOMMEND_FROM_VISITS_SQL = (
    f"FROM {shop.recommendations_sql(_VISIT_RATINGS, 'boolean')}"
)


def session_covisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items most often visited in the same session as each item."""
    return labelled(
        sessions.covisits(
            sessions.timed_visits(read_table(spark, data_dir, "item_visits"))
        ),
        ITEMS,
    )


SESSION_COVISITS_SQL = f"""
    WITH seen AS (
        FROM (SELECT DISTINCT user_id, session, item_id FROM {SESSION_VISITS})
        QUALIFY count(*) OVER (PARTITION BY user_id, session) <= 500),
    together AS (
        SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS n_sessions
        FROM seen a JOIN seen b USING (user_id, session) WHERE a.item_id <> b.item_id
        GROUP BY ALL HAVING n_sessions >= 2)
    SELECT item_id, neighbor_id, rank, n_sessions
    FROM {shop.top_k_per_group_sql("together", "item_id", "n_sessions DESC, neighbor_id", 30)}"""


def next_item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items most often visited directly after each item, with their transition probabilities."""
    return sessions.transitions(
        sessions.timed_visits(read_table(spark, data_dir, "item_visits"))
    )


NEXT_ITEM_TRANSITIONS_SQL = f"""
    WITH step AS (
        SELECT item_id, lead(item_id) OVER (PARTITION BY user_id, session ORDER BY visit_ts, visit_id) AS next_item_id
        FROM {SESSION_VISITS}),
    counted AS (
        SELECT item_id, next_item_id, count(*) AS n_moves,
               count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS probability
        FROM step WHERE item_id <> next_item_id GROUP BY item_id, next_item_id)
    SELECT item_id, next_item_id, rank, n_moves, probability
    FROM {shop.top_k_per_group_sql("counted", "item_id", "n_moves DESC, next_item_id", 30)}"""


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten additional items per basket, scored against the published item model."""
    model = shop.published_model(spark, data_dir, ITEMS)
    output_store = Store.temporary(spark)
    models.publish_basket_offers(
        read_table(spark, data_dir, "basket_entries"), model, output_store
    )
    return output_store.read(models.RECOMMENDATIONS)


BASKET_RECOMMENDATIONS_SQL = f"""
    WITH seed AS (
        SELECT basket_id, item_id AS id, quantity
        FROM {shop.top_k_per_group_sql(_BASKET_CONTENTS, "basket_id", "quantity DESC, item_id", 30)}),
    scored AS (
        FROM (SELECT basket_id, neighbor_id AS item_id, round(sum(weight * quantity), 9) AS score
              FROM seed JOIN {shop.ITEM_MODEL} USING (id) GROUP BY ALL)
        ANTI JOIN {_BASKET_CONTENTS} USING (basket_id, item_id))
    SELECT basket_id, item_id, rank, score FROM {shop.top_k_per_group_sql("scored", "basket_id", "score DESC, item_id", 10)}"""


def basket_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with one or two antecedent items, support >= 3 baskets and confidence >= 0.25."""
    return baskets.association_rules(read_table(spark, data_dir, "basket_entries"))


BASKET_ASSOCIATION_RULES_SQL = f"""
    WITH held AS (SELECT basket_id, item_id FROM {_BASKET_CONTENTS} QUALIFY count(*) OVER (PARTITION BY basket_id) <= 500),
    premise AS (
        SELECT *, count(*) OVER (PARTITION BY antecedent) AS n_antecedent FROM (
            SELECT basket_id, [item_id] AS antecedent FROM held
            UNION ALL
            SELECT basket_id, [a.item_id, b.item_id]
            FROM held a JOIN held b USING (basket_id) WHERE a.item_id < b.item_id)
        QUALIFY n_antecedent >= 3),
    outcome AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n_consequent FROM held QUALIFY n_consequent >= 3)
    SELECT antecedent, item_id AS consequent_id, count(*) AS n_baskets, n_baskets / max(n_antecedent) AS confidence,
           confidence * (SELECT count(DISTINCT basket_id) FROM held) / max(n_consequent) AS lift
    FROM premise JOIN outcome USING (basket_id) WHERE NOT list_contains(antecedent, item_id)
    GROUP BY antecedent, item_id HAVING n_baskets >= 3 AND confidence >= 0.25"""
