"""Validation and user and item eligibility filters for ``(user_id, item_id, score)`` ratings.

Ratings are not deduplicated: a user may have several rows for an item, and each of them counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnan, when
from pyspark.sql.types import DecimalType, IntegralType, NumericType

from kinrec.functions.numeric import is_finite
from kinrec.operators.skew import (
    hot_key_predicate,
    skew_safe_join,
    salted_join,
    task_count,
)
from kinrec.params import ModelParams

RATING_COLUMNS = ("user_id", "item_id", "score")
RATING_KEY = ["user_id", "item_id"]


def as_ratings(
    df: DataFrame, user_col: str, item_col: str, score_col: str
) -> DataFrame:
    """Select three columns and cast them to the ratings schema. The columns are validated before any data is read."""
    column_types = {field.name: field.dataType for field in df.schema}
    for name in (user_col, item_col, score_col):
        if name not in column_types:
            raise ValueError(f"there is no column {name!r} among {df.columns}")
        if not isinstance(column_types[name], NumericType):
            raise ValueError(
                f"column {name!r} must be numeric, not {column_types[name].simpleString()}"
            )
    for name in (user_col, item_col):
        dtype = column_types[name]
        if not (
            isinstance(dtype, IntegralType)
            or isinstance(dtype, DecimalType)
            and dtype.scale == 0
        ):
            raise ValueError(
                f"id column {name!r} must hold whole numbers, not {dtype.simpleString()}"
            )
    return df.select(
        df[user_col].cast("long").alias("user_id"),
        df[item_col].cast("long").alias("item_id"),
        df[score_col].cast("double").alias("score"),
    )


def is_valid() -> Column:
    """Return a predicate that is true for ratings with non-null ids and a finite score."""
    return col("user_id").isNotNull() & col("item_id").isNotNull() & is_finite("score")


def fault() -> Column:
    """Return the reason a rating fails validation, or null if it is valid."""
    return (
        when(col("user_id").isNull() | col("item_id").isNull(), "missing_id")
        .when(col("score").isNull(), "missing_score")
        .when(~is_finite("score"), "non_finite_score")
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with non-null ids and a finite score. The other operators expect only valid rows."""
    return ratings.filter(is_valid())


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows rejected by ``valid_ratings``, with a ``reason`` column."""
    return ratings.filter(~is_valid()).withColumn("reason", fault())


def positive_ratings(ratings: DataFrame) -> DataFrame:
    """Return the preferences, i.e. the rows with a score above zero."""
    return ratings.filter((col("score") > 0) & ~isnan("score"))


def likes(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, item_id)`` pairs with a positive score."""
    return positive_ratings(ratings).select(*RATING_KEY).distinct()


def max_scores(ratings: DataFrame) -> DataFrame:
    """Return the maximum score per user and item."""
    return ratings.groupBy(*RATING_KEY).agg(F.max("score").alias("score"))


def mean_scores(ratings: DataFrame) -> DataFrame:
    """Return the mean score per user and item."""
    return ratings.groupBy(*RATING_KEY).agg(avg("score").alias("score"))


def summed_scores(ratings: DataFrame) -> DataFrame:
    """Return the sum of scores per user and item."""
    return ratings.groupBy(*RATING_KEY).agg(F.sum("score").alias("score"))


def order_lines(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Convert order lines to ratings, with the customer as user, the part as item and the quantity as score."""
    lines = skew_safe_join(
        lineitem, orders.withColumnRenamed("o_orderkey", "l_orderkey"), "l_orderkey"
    )
    return valid_ratings(as_ratings(lines, "o_custkey", "l_partkey", "l_quantity"))


def user_status(n_prefs_col: str, params: ModelParams) -> Column:
    """Classify users as ``new``, ``eligible`` or ``overactive``. Users with no preferences are always new."""
    return (
        when(col(n_prefs_col) < max(params.min_user_prefs, 1), "new")
        .when(col(n_prefs_col) > params.max_user_prefs, "overactive")
        .otherwise("eligible")
    )


def user_activity(ratings: DataFrame, params: ModelParams = ModelParams()) -> DataFrame:
    """Return each user's row count, positive row count and status as ``(user_id, n_ratings, n_prefs, status)``."""
    counts = ratings.groupBy("user_id").agg(
        count("*").alias("n_ratings"), count_if(col("score") > 0).alias("n_prefs")
    )
    return counts.withColumn("status", user_status("n_prefs", params))


def eligible_users(
    ratings: DataFrame, params: ModelParams = ModelParams()
) -> DataFrame:
    """Return ``(user_id, n_ratings, n_prefs)`` for users who are neither new nor overactive."""
    return (
        user_activity(ratings, params)
        .filter(col("status") == "eligible")
        .drop("status")
    )


def item_popularity(
    ratings: DataFrame, params: ModelParams = ModelParams()
) -> DataFrame:
    """Return ``(item_id, n_ratings, n_raters, is_cold)``, counting all rows regardless of score or user."""
    rater_counts = ratings.groupBy(*RATING_KEY).count()
    item_counts = rater_counts.groupBy("item_id").agg(
        F.sum("count").alias("n_ratings"), count("*").alias("n_raters")
    )
    return item_counts.withColumn("is_cold", col("n_ratings") < params.min_item_ratings)


def eligible_items(
    ratings: DataFrame, params: ModelParams = ModelParams()
) -> DataFrame:
    """Return ``(item_id, n_ratings)`` for items that are not cold, i.e. have at least ``min_item_ratings`` rows."""
    counts = ratings.groupBy("item_id").agg(count("*").alias("n_ratings"))
    return counts.filter(col("n_ratings") >= params.min_item_ratings)


def filter_by_eligible_users(
    ratings: DataFrame, params: ModelParams = ModelParams()
) -> DataFrame:
    """Return all ratings from eligible users, including zero and negative scores."""
    return salted_join(
        ratings, eligible_users(ratings, params), "user_id", "n_ratings"
    ).select(*ratings.columns)


def partition_eligible_ratings(
    ratings: DataFrame, params: ModelParams = ModelParams()
) -> tuple[DataFrame, int | None]:
    """Return eligible users' ratings partitioned by user, and the partition count. Per-user sums then need no shuffle.

    Hot users are checked first and dropped if all are ineligible. If any is eligible, the result of
    ``filter_by_eligible_users`` is returned without partitioning by user, and the count is None.
    """
    is_hot_user = hot_key_predicate(ratings, "user_id")
    if is_hot_user is not None:
        if not eligible_users(ratings.filter(is_hot_user), params).isEmpty():
            return filter_by_eligible_users(ratings, params), None
        ratings = ratings.filter(~is_hot_user)
    num_partitions = task_count(ratings)
    n_prefs = count_if(col("score") > 0).over(Window.partitionBy("user_id"))
    partitioned = (
        ratings.filter(col("user_id").isNotNull())
        .repartition(num_partitions, "user_id")
        .sortWithinPartitions(*RATING_KEY)
    )
    partitioned = partitioned.withColumn("_prefs", n_prefs).filter(
        user_status("_prefs", params) == "eligible"
    )
    return partitioned.drop("_prefs"), num_partitions


def filter_by_eligible_items(
    df: DataFrame, ratings: DataFrame, params: ModelParams = ModelParams()
) -> DataFrame:
    """Return the rows of ``df`` whose item is not cold in ``ratings``."""
    if params.min_item_ratings <= 1:
        return df
    return salted_join(
        df, eligible_items(ratings, params), "item_id", "n_ratings"
    ).select(*df.columns)


def filter_ratings(
    ratings: DataFrame, params: ModelParams = ModelParams()
) -> DataFrame:
    """Return the rows whose user and item are both eligible. Each check runs once, against the unfiltered ratings."""
    return filter_by_eligible_items(
        partition_eligible_ratings(ratings, params)[0], ratings, params
    )
