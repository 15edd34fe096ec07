"""Skew-resistant joins and shuffles for tables dominated by a hot key, such as a guest account or a bestseller."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from kinrec.functions.numeric import isin_ids
from kinrec.sources.files import UNKNOWN_BYTES, input_bytes
from kinrec.sources.scratch import materialize, release

ROWS_PER_SALT = 100_000
# Row limit for the broadcast table of hot keys. Any key left out holds under 1/MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 10_000
SAMPLED_PER_SALT = 100
MAX_FILTER_IDS = 2_000
# A broadcast bitmap of this size fits any subset of 67 million consecutive ids, or a million sparse ids.
MAX_BITMAP_WORDS = 2**20
TILE = "_tile"
TILE_SIDE = 1_000
BYTES_PER_TASK = 2**20
MAX_BYTES_PER_TASK = 2**27
# Input below TINY_INPUT is not worth repartitioning. From SPLIT_BYTES per core, Spark parallelises the scan itself.
TINY_INPUT = 2**19
SPLIT_BYTES = 2**21

Keys = str | Sequence[str]


def as_key_list(keys: Keys) -> list[str]:
    """Normalise one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def task_count(df: DataFrame) -> int:
    """Return the partition count for a shuffle whose output fans out downstream.

    Adaptive query execution (AQE) sizes tasks by input bytes, so it would coalesce such partitions too aggressively.
    This uses at least one task per core, adds small tasks up to ``spark.sql.shuffle.partitions``, and goes beyond
    that as needed to keep the input per task within ``MAX_BYTES_PER_TASK``.
    """
    spark, size = df.sparkSession, input_bytes(df)
    preferred_tasks = min(
        size // BYTES_PER_TASK, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    min_tasks = math.ceil(size / MAX_BYTES_PER_TASK) if size < UNKNOWN_BYTES else 0
    return max(preferred_tasks, min_tasks, spark.sparkContext.defaultParallelism)


def repartition_small_input(rows: DataFrame, on: Keys) -> DataFrame:
    """Repartition ``rows`` if its input files are too small for Spark to scan with all cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *as_key_list(on))
        if TINY_INPUT < input_bytes(rows) < cores * SPLIT_BYTES
        else rows
    )


def repartition_by_range(rows: DataFrame, sort_cols: Keys) -> DataFrame:
    """Range-partition rows evenly, breaking ties by input partition id so that duplicate rows can be split too."""
    tagged_df = rows.withColumn("_origin", spark_partition_id())
    return tagged_df.repartitionByRange(
        task_count(rows), *as_key_list(sort_cols), "_origin"
    ).drop("_origin")


def cluster_for_write(rows: DataFrame, sort_cols: Keys) -> DataFrame:
    """Range-partition and sort rows for writing, so that filters on the first sort column can skip most files."""
    return repartition_by_range(rows, sort_cols).sortWithinPartitions(
        *as_key_list(sort_cols)
    )


def salt_hash(rows: DataFrame) -> Column:
    """Return a row hash that differs for duplicates in different partitions and is stable across task retries."""
    return xxhash64(spark_partition_id(), *rows.columns)


def salted_join(rows: DataFrame, totals: DataFrame, on: Keys, size: str) -> DataFrame:
    """Inner join ``rows`` to ``totals``, salting the hot keys.

    ``totals`` has one row per key, and its ``size`` column holds that key's row count in ``rows``. A hot key gets one
    salt per ``ROWS_PER_SALT`` rows, and its totals row is replicated for each salt. All other keys have a single
    salt, so ``totals`` barely grows.
    """
    keys = as_key_list(on)
    totals = totals.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    n_salts = greatest(ceil(col(size) / ROWS_PER_SALT), lit(1))
    # Order by every column so that both uses of the totals have the same plan, which Spark then runs only once.
    top_totals = (
        totals.filter(col(size) > ROWS_PER_SALT)
        .orderBy(desc(size), *totals.columns)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = top_totals.select(*keys, n_salts.alias("_salts"))
    salt = when(col("_salts").isNull(), 0).otherwise(pmod(salt_hash(rows), "_salts"))
    salted_rows = rows.join(broadcast(hot_keys), keys, "left").select(
        *rows.columns, salt.alias("_salt")
    )
    replicated_totals = totals.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_totals, [*keys, "_salt"]).drop("_salt")


def hot_key_predicate(rows: DataFrame, key: str) -> Column | None:
    """Return a predicate for keys estimated by sampling to exceed ``ROWS_PER_SALT`` rows, or None if none do."""
    threshold = min(SAMPLED_PER_SALT, ROWS_PER_SALT)
    hash_expr = f"xxhash64({key})"
    counts = (
        rows.selectExpr(f"{hash_expr} AS hash")
        .sample(threshold / ROWS_PER_SALT, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys = (
        counts.filter(col("count") > threshold)
        .orderBy(desc("count"), "hash")
        .take(MAX_HOT_KEYS)
    )
    return isin_ids(hash_expr, [row.hash for row in hot_keys]) if hot_keys else None


def with_group_totals(
    rows: DataFrame, on: Keys, size: str, **aggregates: Column
) -> DataFrame:
    """Add the group's row count, as column ``size``, and any other ``aggregates`` to each row.

    This replaces a window aggregate, which would move a whole group into one task. ``rows`` is read more than once,
    so it should be cheap to compute.
    """
    agg_exprs = [
        count("*").alias(size),
        *(column.alias(name) for name, column in aggregates.items()),
    ]
    return salted_join(rows, rows.groupBy(*as_key_list(on)).agg(*agg_exprs), on, size)


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose hot keys are unknown, to a lookup table with few rows per key.

    AQE splits a skewed join partition only if both sides were shuffled for that join and nothing downstream relies
    on its partitioning. An adjacent aggregate on the same key silently breaks one of these conditions. Adding a hash
    of the join key to the condition forces dedicated shuffles. The hash appears only in the condition, so it is not
    shuffled with the rows. The join keys come first in the result and are taken from ``rows``, so ``how`` must be
    inner or one of the left join types.
    """
    keys = as_key_list(on)
    right_keys = [f"_their_{key}" for key in keys]
    dtypes = [rows.schema[key].dataType.simpleString() for key in keys]
    left_hash, right_hash = (
        F.hash(*(col(name).try_cast(dtype) for name, dtype in zip(names, dtypes)))
        for names in (keys, right_keys)
    )
    conditions = [
        *(col(left) == col(right) for left, right in zip(keys, right_keys)),
        left_hash == right_hash,
    ]
    rows = rows.select(
        *keys, *(col(f"`{name}`") for name in rows.columns if name not in keys)
    )
    return rows.join(
        lookup_df.withColumnsRenamed(dict(zip(keys, right_keys))), conditions, how
    ).drop(*right_keys)


def filter_by_ids(rows: DataFrame, ids_df: DataFrame, id_col: str) -> DataFrame:
    """Return the rows whose id occurs in ``ids_df``.

    Up to ``MAX_FILTER_IDS`` ids are pushed down as a filter, so that a small batch scans only the relevant part of a
    table written with ``cluster_for_write``. Larger id sets fall back to ``bitmap_filter_join``.
    """
    distinct_ids = ids_df.select(id_col).dropna().distinct()
    ids = [row[0] for row in distinct_ids.take(MAX_FILTER_IDS + 1)]
    return (
        rows.filter(isin_ids(id_col, ids))
        if len(ids) <= MAX_FILTER_IDS
        else bitmap_filter_join(rows, ids_df, id_col)
    )


def bitmap_filter_join(
    rows: DataFrame, ids_df: DataFrame, id_col: str, how: str = "left_semi"
) -> DataFrame:
    """Semi or anti join on ``id_col``. Integer ids that fit in ``MAX_BITMAP_WORDS`` avoid a shuffle of ``rows``."""
    ids = ids_df.select(id_col).filter(col(id_col).isNotNull())
    if all(isinstance(df.schema[id_col].dataType, IntegralType) for df in (rows, ids)):
        word = expr(f"shiftright(bigint({id_col}), 6)")
        bit = expr(f"shiftleft(1L, int({id_col} & 63))")
        bitmap = materialize(
            ids.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
        )
        if bitmap.count() <= MAX_BITMAP_WORDS:
            return rows.join(
                broadcast(bitmap),
                (word == col("_word")) & (bit.bitwiseAND(col("_bits")) != 0),
                how,
            )
        release(bitmap)
    return skew_safe_join(rows, ids.distinct(), id_col, how).select(*rows.columns)


def assign_tiles(
    left: DataFrame, right: DataFrame, on: Keys, shape: Sequence[int] = ()
) -> tuple[DataFrame, DataFrame]:
    """Add a ``TILE`` column to both sides of a many-to-many join, to be used as the join key instead of ``on``.

    Each key's cross product is split into tiles of ``shape`` (left rows, right rows), by default ``TILE_SIDE`` each.
    Every record is replicated across one row or column of the tile grid, and both sides are repartitioned by tile.
    Both inputs are read more than once.
    """
    keys = as_key_list(on)

    def count_blocks(df: DataFrame, count_col: str, block_size: int) -> DataFrame:
        return df.groupBy(*keys).agg(ceil(count("*") / block_size).alias(count_col))

    height, width = shape or (TILE_SIDE, TILE_SIDE)
    grid = count_blocks(left, "_down", height).join(
        count_blocks(right, "_across", width), keys
    )
    # Use one string column: the optimiser rewrites constant or nested join keys, which would cause another shuffle.
    tile = struct(*keys, "_down", "_across").cast("string").alias(TILE)

    def replicate_to_tiles(
        df: DataFrame, block_col: str, replica_col: str
    ) -> DataFrame:
        return (
            skew_safe_join(df, grid, keys)
            .withColumn(block_col, pmod(xxhash64(*df.columns), block_col))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            .select(*df.columns, tile)
            .repartition(task_count(df), TILE)
        )

    return replicate_to_tiles(left, "_down", "_across"), replicate_to_tiles(
        right, "_across", "_down"
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Run a many-to-many inner join using ``assign_tiles``. The sides must share no columns except the join keys."""
    left, right = assign_tiles(left, right, on)
    return left.join(right.drop(*as_key_list(on)), TILE).drop(TILE)
