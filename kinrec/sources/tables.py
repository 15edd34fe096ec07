"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kinrec.operators.ratings import as_ratings

SCHEMAS = {
    "ratings": "user_id long, item_id long, score double",
    "launch_ratings": "user_id long, item_id long, score double",
    "rating_lines": "line_id long, file_name string, raw_line string",
    "rating_events": (
        "event_id long, user_id long, item_id long, change_type string, score double,"
        " event_ts timestamp, received_ts timestamp"
    ),
    "item_visits": "visit_id long, user_id long, item_id long, kind string, visit_ts timestamp, received_ts timestamp",
    "basket_entries": "basket_id long, item_id long, quantity int",
    "scored_candidates": "user_id long, item_id long, score double, origin string",
    "item_catalog": "item_id long, title string, category string, tag_list array<string>, in_stock boolean",
    "user_accounts": "user_id long, market string, subscriber boolean, erase_requested boolean",
    "market_settings": (
        "market string, min_user_prefs int, max_user_prefs int, min_item_ratings int, top_k int, min_similarity double"
    ),
    "orders": "o_orderkey long, o_custkey long",
    "lineitem": "l_orderkey long, l_partkey long, l_quantity double",
}


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files with the schema ``SCHEMAS[table]``, widening narrower numeric types such as float scores."""
    return spark.read.schema(SCHEMAS[table]).parquet(str(path))


def read_ratings(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read ratings from Parquet. For other schemas, ``columns`` names the user, item and score columns."""
    return (
        as_ratings(spark.read.parquet(str(path)), *columns)
        if columns
        else read_parquet(spark, path, "ratings")
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``<table>.parquet`` file or folder in ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{table}.parquet", table)


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder with the schema ``SCHEMAS[table]``."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(str(path), recursiveFileLookup=True)
