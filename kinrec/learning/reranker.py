"""Train a reranker on subsequent user feedback to predict which recommendations convert."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    least,
    lit,
    log,
    log1p,
    signum,
    try_divide,
    xxhash64,
)

from kinrec.operators.ranking import with_global_row_number
from kinrec.operators.ratings import RATING_KEY, likes, valid_ratings
from kinrec.operators.recommend import exclude_seen, user_partition_count
from kinrec.operators.skew import skew_safe_join
from kinrec.sources.scratch import materialize

FEATURES = (
    "strength",
    "relative",
    "position",
    "breadth",
    "best_source",
    "item_volume",
    "item_appeal",
    "user_volume",
)


def build_examples(
    explained_recs: DataFrame,
    ratings: DataFrame,
    events: DataFrame,
    eligible_user_ratings: DataFrame | None = None,
) -> DataFrame:
    """Build ``(user_id, item_id, label, base_score, *FEATURES)`` from explained recommendations of unrated items.

    The label is 1 if the user later rated the item positively. Features never use ``events``, to avoid label leakage.
    ``eligible_user_ratings`` holds all ratings of the users eligible for recommendations. Passing it lets user
    features be co-partitioned with the recommendations.
    """

    def signed_log1p(name: str) -> Column:
        return signum(name) * log1p(F.abs(name))

    item_features = ratings.groupBy("item_id").agg(
        log(count("*")).alias("item_volume"),
        avg(least("score", lit(5.0))).alias("item_appeal"),
    )
    user_ratings, num_partitions = (
        (ratings, None)
        if eligible_user_ratings is None
        else (eligible_user_ratings, user_partition_count(eligible_user_ratings))
    )
    user_features = user_ratings.groupBy("user_id").agg(
        log(count("*")).alias("user_volume")
    )
    positives = likes(valid_ratings(events.filter(col("change_type") == "rate")))
    max_abs_score = F.max(F.abs("score")).over(Window.partitionBy("user_id"))
    relative_score = coalesce(try_divide("score", max_abs_score), lit(0.0))
    examples = exclude_seen(
        explained_recs.withColumn("relative", relative_score),
        user_ratings,
        num_partitions,
    )
    examples = skew_safe_join(
        _join_user_features_and_labels(
            examples, user_features, positives, num_partitions
        ),
        item_features.hint("shuffle_hash"),
        "item_id",
    ).withColumns(
        {
            "label": coalesce("label", lit(0)),
            "strength": signed_log1p("score"),
            "position": log("rank"),
            "breadth": log("n_sources"),
            "best_source": signed_log1p("because_score"),
        }
    )
    return examples.select(
        *RATING_KEY, "label", col("score").alias("base_score"), *FEATURES
    )


def _join_user_features_and_labels(
    examples: DataFrame,
    user_features: DataFrame,
    positives: DataFrame,
    num_partitions: int | None,
) -> DataFrame:
    """Join user features and set ``label`` to 1 for positives, preserving partitioning by user where possible."""
    if num_partitions:
        positives = materialize(
            skew_safe_join(positives, user_features, "user_id", "left_semi")
        )
    if not (num_partitions and user_partition_count(positives)):
        return examples.join(user_features, "user_id").join(
            positives.withColumn("label", lit(1)), RATING_KEY, "left"
        )
    positives_by_user = (
        positives.repartition(num_partitions, "user_id")
        .groupBy("user_id")
        .agg(collect_list("item_id").alias("taken"))
    )
    user_features = user_features.repartition(num_partitions, "user_id").join(
        positives_by_user, "user_id", "left"
    )
    label = array_contains("taken", col("item_id")).cast("int")
    return (
        examples.join(user_features.hint("shuffle_hash"), "user_id")
        .withColumn("label", label)
        .drop("taken")
    )


@dataclass(frozen=True)
class Reranker:
    """Logistic regression model of conversion, small enough to store as JSON and applied as a column expression."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, penalty: float = 1e-5) -> Reranker:
        """Fit on materialised examples. Return a model with all-zero coefficients if either class is missing."""
        if examples.select("label").distinct().count() < 2:
            return cls(0.0, dict.fromkeys(FEATURES, 0.0))
        training_data = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(examples)
        model = LogisticRegression(regParam=penalty, maxIter=30, tol=1e-5).fit(
            training_data
        )
        return cls(
            model.intercept, dict(zip(FEATURES, model.coefficients.toArray().tolist()))
        )

    def probability(self) -> Column:
        """Return the conversion probability predicted from the ``FEATURES`` columns."""
        margin = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-margin))


def area_under_roc(examples: DataFrame, score_column: str) -> float | None:
    """Compute ROC AUC from the rank sum of positives, counting ties as half. Return None if either class is missing."""
    ranked = with_global_row_number(
        examples.select(score_column, "label", xxhash64(*RATING_KEY).alias("tie")),
        [score_column, "tie"],
        "place",
    )
    score_groups = ranked.groupBy(score_column).agg(
        F.sum("label").alias("taken"),
        count("*").alias("n"),
        avg("place").alias("place"),
    )
    num_positives, total, rank_sum = score_groups.agg(
        F.sum("taken"), F.sum("n"), F.sum(col("taken") * col("place"))
    ).first()
    if not num_positives or num_positives == total:
        return None
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (total - num_positives)
    )
