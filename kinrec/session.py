"""SparkSession setup and recommended configuration for kinrec jobs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide hot keys from AQE skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterative jobs and micro-batches rerun the same few hundred stages, rebuilding their query plans each time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep one state row per rating or visit, which is too much state for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "kinrec") -> SparkSession:
    """Start or join a session. Master, sizes and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()


def prepare_workers(spark: SparkSession) -> None:
    """Add the package root to the Python workers' ``PYTHONPATH`` so imports work from a source checkout.

    Also disables tokenizer parallelism by default, so each worker uses a single core.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
    environment.setdefault("TOKENIZERS_PARALLELISM", "false")
