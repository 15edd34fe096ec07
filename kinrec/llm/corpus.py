"""Helpers for reading document tables, deduplicating them by id and keeping intermediate results small."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
)

from kinrec.operators.ranking import POSITION_BITS
from kinrec.operators.skew import Keys, cluster_for_write, as_key_list, task_count
from kinrec.sources.scratch import materialize, release

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}
LOW_RESOURCE_SETTINGS = {
    # Delete shuffle files as soon as the write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: several copies of each batch of texts are held off-heap and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}
SPANS = "array<struct<start: int, end: int>>"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet``, a file or directory, from ``data_dir``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text for each non-null ``doc_id``, preserving all columns.

    The ids are checked for duplicates first, to avoid shuffling the texts when ids are already unique.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.select("doc_id").groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rows = docs.select(struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", col("row").cast("string")))
    return rows.groupBy("row.doc_id").agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` with one row per non-null id, replacing null texts with empty strings."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"))
    )


def attach(
    texts: DataFrame, facts: DataFrame, on: Keys = "doc_id", how: str = "inner"
) -> DataFrame:
    """Join ``texts`` to ``facts``, a narrow table with at most one row per text.

    ``facts`` grows with the corpus and compresses so well that file sizes understate it, so it is never broadcast.
    A shuffle hash join avoids sorting the texts. Its hash tables cannot spill, so both sides are repartitioned if
    either is too large for the session's number of shuffle partitions.
    """
    n_partitions = max(task_count(texts), task_count(facts))
    if n_partitions > int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        texts, facts = (
            df.repartition(n_partitions, *as_key_list(on)) for df in (texts, facts)
        )
    return texts.join(facts.hint("shuffle_hash"), on, how)


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Apply ``LOW_RESOURCE_SETTINGS`` within the block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key) for key in LOW_RESOURCE_SETTINGS}
    try:
        for key, value in LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)


def settle(df: DataFrame, *to_release: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory, then free its shuffle files and the ``to_release`` tables."""
    with frugal(df.sparkSession):
        materialized_df = materialize(df, compression="zstd")
    release(*to_release)
    return materialized_df


def running_total(
    df: DataFrame,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the exclusive prefix sum of ``value_col`` over rows with the same ``keys``.

    Rows are range-partitioned to support groups of any size. Sums are computed within each partition, and only one
    total per partition is combined across the group.
    """
    partitioned_df = settle(
        cluster_for_write(df, [*keys, *order_cols]).withColumn(
            "_place", monotonically_increasing_id()
        )
    )
    partitioned_df = partitioned_df.withColumn(
        "_range", shiftright("_place", POSITION_BITS)
    )
    partition_totals = partitioned_df.groupBy(*keys, "_range").agg(
        F.sum(value_col).alias("_total")
    )
    cumulative_total = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_range"))
    partition_offsets = partition_totals.withColumn(
        "_base", cumulative_total - col("_total")
    )
    local_prefix_sum = F.sum(value_col).over(
        Window.partitionBy(*keys, "_range").orderBy("_place")
    ) - col(value_col)
    return partitioned_df.join(partition_offsets, [*keys, "_range"]).select(
        *df.columns, (col("_base") + local_prefix_sum).alias(output_col)
    )


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent half-open ``(start, end)`` intervals into one sorted ``spans`` array per key."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_with_max_end = spans.withColumn("reach", F.max("end").over(preceding_window))
    starts_new_span = col("reach").isNull() | (col("start") > col("reach"))
    starts = sort_array(collect_list(when(starts_new_span, col("start"))))
    ends = array_append(
        sort_array(collect_list(when(starts_new_span, col("reach")))), F.max("end")
    )
    return spans_with_max_end.groupBy(*keys).agg(
        arrays_zip(starts, ends).cast(SPANS).alias("spans")
    )
