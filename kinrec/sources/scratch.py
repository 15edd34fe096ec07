"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table outlives any executor, ends the lineage behind it and tells the optimiser its true size, so it is
used wherever a result is read more than once or feeds the next pass of a loop.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from kinrec.sources.files import TemporaryFolder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_application_folders: dict[str, TemporaryFolder] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)
_bucket_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _scratch_folder(spark: SparkSession) -> TemporaryFolder:
    folder = _current_scope.get()
    if folder is None:
        app_id = spark.sparkContext.applicationId
        if app_id not in _application_folders:
            _application_folders[app_id] = TemporaryFolder(spark, shared_folder(spark))
        folder = _application_folders[app_id]
    return folder


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path, valid until the enclosing ``scratch_scope`` (or else the application) ends."""
    return f"{_scratch_folder(spark).path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in the block on exit. Publish results before leaving the block."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in the block instead of waiting for garbage collection."""
    original_value = spark.conf.get(SHUFFLE_CLEANUP)
    if original_value == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, original_value)


def materialize(
    frame: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, using the ``spark`` session if one is given."""
    return materialize_parts([frame], spark, compression)


def materialize_parts(
    parts: Iterable[DataFrame],
    spark: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Materialize the union of one or more DataFrames with the same schema, writing them sequentially."""
    name = uuid.uuid4().hex
    for part_df in parts:
        spark = spark or part_df.sparkSession
        folder = _scratch_folder(spark)
        writer = part_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        with freeing_shuffles(part_df.sparkSession):
            writer.parquet(
                f"{folder.path}/{name}", mode="append", compression=compression
            )
    materialized_df = spark.read.schema(part_df.schema).parquet(f"{folder.path}/{name}")
    _materialized_paths[materialized_df] = folder, name
    return materialized_df


def materialize_by(frame: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize a DataFrame already partitioned by ``key`` as a bucketed table, so reads keep the partitioning.

    Spark only supports bucketed writes through the catalog. The entry is dropped immediately, but the files remain.
    """
    spark = frame.sparkSession
    name = f"kinrec_{uuid.uuid4().hex}"
    folder = _scratch_folder(spark)
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).bucketBy(num_buckets, key)
    try:
        with freeing_shuffles(spark):
            writer.saveAsTable(
                name, "parquet", path=f"{folder.full_path()}/{name}", compression="zstd"
            )
        bucketed_df = spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    _materialized_paths[bucketed_df], _bucket_counts[bucketed_df] = (
        folder,
        name,
    ), num_buckets
    return bucketed_df


def bucket_count(df: DataFrame) -> int | None:
    """Return the bucket count of a DataFrame returned by ``materialize_by``, or None for any other DataFrame."""
    return _bucket_counts.get(df)


def is_materialized(frame: DataFrame) -> bool:
    """Return whether this DataFrame instance was returned by ``materialize``."""
    return frame in _materialized_paths


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames, which must no longer be in use. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_paths:
            folder, name = _materialized_paths.pop(df)
            folder.remove_entry(name)


def supersede(previous: DataFrame, frame: DataFrame) -> DataFrame:
    """Materialize the result of a loop iteration and release the previous one."""
    materialized_df = materialize(frame)
    release(previous)
    return materialized_df
