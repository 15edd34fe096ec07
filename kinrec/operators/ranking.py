"""Per-group and global ranking that avoids sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    try_divide,
)

from kinrec.operators.skew import Keys, as_key_list, salt_hash, task_count
from kinrec.params import require_count
from kinrec.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Number of low bits in which monotonically_increasing_id stores the row's position within its partition.
POSITION_BITS = 33


def top_k_per_group(
    df: DataFrame, keys: Keys, order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group in the given order, with a 1-based ``rank`` column.

    Spark limits each input partition to ``k`` rows per group before the shuffle (a partial ``WindowGroupLimit``), which
    keeps hot groups small. It only does so up to a configured ``k``; above that, a salted first pass does the same.
    """
    require_count("k", k, 1)
    keys = as_key_list(keys)

    def filter_top_k(input_df: DataFrame, *salt_cols: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*keys, *salt_cols).orderBy(*order_by)
        )
        return input_df.withColumn("rank", rank).filter(col("rank") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(salt_hash(df), lit(task_count(df)))
        df = filter_top_k(df.withColumn("_salt", salt), "_salt").drop("_salt")
    return filter_top_k(df)


def merge_top_k(
    ranked_dfs: Sequence[DataFrame], keys: Keys, order_by: SortOrder, k: int
) -> DataFrame:
    """Union per-group top-k tables and keep the overall top ``k``. Rows are not deduplicated or aggregated."""
    return top_k_per_group(
        reduce(DataFrame.unionByName, (df.drop("rank") for df in ranked_dfs)),
        keys,
        order_by,
        k,
    )


def normalize_by_max(top_k_df: DataFrame, keys: Keys, value_col: str) -> DataFrame:
    """Add ``weight``: ``value_col`` divided by the maximum in its top-k list, or null if that maximum is zero."""
    return top_k_df.withColumn(
        "weight",
        try_divide(
            value_col, F.max(value_col).over(Window.partitionBy(*as_key_list(keys)))
        ),
    )


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number across the whole DataFrame.

    The data is range-sorted and materialized with each row's position in its partition. Only one count per partition
    is collected to the driver, to convert these positions into global row numbers.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", POSITION_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((counts.get(i, 0) for i in range(max(counts, default=0))), initial=1)
    )
    offset = get(lit(offsets).cast("array<long>"), partition_id)
    return sorted_df.withColumn(
        output_col, offset + col("_place") % (1 << POSITION_BITS)
    ).drop("_place")
