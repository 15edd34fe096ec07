"""Data quality checks to run on raw ratings before building a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)

from kinrec.operators.ratings import RATING_KEY, fault
from kinrec.params import ITEMS, USERS

QUALITY_VERDICTS = (
    "missing_id",
    "missing_score",
    "non_finite_score",
    "conflicting",
    "repeated",
    "clean",
)


def quality_report(raw_ratings: DataFrame) -> DataFrame:
    """Return ``(verdict, n_rows, n_users, n_items)`` for each of ``QUALITY_VERDICTS``. Each row gets its first match."""
    key_stats = raw_ratings.groupBy(*RATING_KEY, fault().alias("fault")).agg(
        count("*").alias("n_rows"), (F.min("score") != F.max("score")).alias("differ")
    )
    valid_row_verdict = (
        when(col("differ"), "conflicting")
        .when(col("n_rows") > 1, "repeated")
        .otherwise("clean")
    )
    counts = key_stats.groupBy(
        coalesce("fault", valid_row_verdict).alias("verdict")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
    )
    verdicts = raw_ratings.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(QUALITY_VERDICTS))).alias("verdict")
    )
    return verdicts.join(counts, "verdict", "left").fillna(0)


def pairing_workload(filtered_ratings: DataFrame) -> DataFrame:
    """Estimate each model's workload before running it, as ``(model, max_size, n_groups, n_cells, n_products)``.

    Groups (users for the item model, items for the user model) are binned by size in powers of two. ``n_products``
    is the cost of generating all pairs in each group, so the bins of large groups show what the activity limits save.
    """
    group_keys = (
        struct(lit(axis.name).alias("model"), col(axis.feature_col).alias("id"))
        for axis in (ITEMS, USERS)
    )
    group_sizes = (
        filtered_ratings.select(*RATING_KEY)
        .distinct()
        .select(inline(array(*group_keys)))
        .groupBy("model", "id")
        .count()
    )
    size = col("count")
    max_size = (F.pow(2, length(F.bin(size))) - 1).cast("long")
    return group_sizes.groupBy("model", max_size.alias("max_size")).agg(
        count("*").alias("n_groups"),
        F.sum(size).alias("n_cells"),
        F.sum(size / 2 * (size - 1)).alias("n_products"),
    )
