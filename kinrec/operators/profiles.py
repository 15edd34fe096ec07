"""Sparse vector representations of the rating matrix: user profiles and the inverted index of item raters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    floor,
    sort_array,
    spark_partition_id,
    struct,
)

from kinrec.operators.ranking import with_global_row_number
from kinrec.operators.skew import with_group_totals
from kinrec.params import Axis, require_count


def vector_blocks(
    ratings: DataFrame, axis: Axis, block_size: int = 10_000
) -> DataFrame:
    """Split each vector into rows ``(id, block, entries, n_ratings, sq_norm)`` of up to ``block_size`` sorted entries.

    Blocks are numbered from 0 and all but the last are full. Block numbers come from a distributed sort, so no task
    holds a whole vector. Use this format to export vectors that may not fit in one row.
    """
    require_count("block_size", block_size, 1)
    # Use the input partition id as the last sort key so that even duplicate rows are spread across tasks.
    entries = ratings.select(
        axis.id_col, axis.feature_col, "score", spark_partition_id().alias("origin")
    )
    numbered = with_group_totals(
        with_global_row_number(entries, entries.columns, "place"),
        axis.id_col,
        "size",
        first=F.min("place"),
    )
    return numbered.groupBy(
        axis.id_col, floor((col("place") - col("first")) / block_size).alias("block")
    ).agg(
        sort_array(collect_list(struct(axis.feature_col, "score"))).alias("entries"),
        count("*").alias("n_ratings"),
        F.sum(col("score") * col("score")).alias("sq_norm"),
    )


def merge_vector_blocks(blocks: DataFrame, axis: Axis) -> DataFrame:
    """Concatenate the output of ``vector_blocks``, in block order, into one row per vector.

    A task with 1.8 GB of heap handles 8 million entries but not 16 million. A Spark row holds about 60 million at most.
    """
    sorted_blocks = sort_array(collect_list(struct("block", "entries")))
    return blocks.groupBy(axis.id_col).agg(
        flatten(sorted_blocks.entries).alias("entries"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("sq_norm").alias("sq_norm"),
    )
