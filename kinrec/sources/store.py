"""Versioned tables stored as plain Parquet or text folders, with atomic multi-table commits.

Every write goes to a new folder. A numbered JSON manifest, written last, lists the folders of each table, so a failed
job leaves the previous version current. Any reader can load a table directly from its folders. A keyed table has one
folder per hash bucket, and an upsert rewrites the affected buckets. A store supports only one writer at a time.
Nothing is deleted: ``Store.superseded`` lists the folders that a retention policy may remove.
"""

from __future__ import annotations

import copy
import json
import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from kinrec.operators.skew import filter_by_ids, task_count
from kinrec.sources import buckets
from kinrec.sources.buckets import BucketSpec
from kinrec.sources.files import Folder
from kinrec.sources.scratch import (
    freeing_shuffles,
    materialize,
    scratch_path,
    scratch_scope,
)

MANIFEST_DIR = "_versions"
STAGING_DIR = "_staging"
WRITE_DIR_PATTERN = re.compile(r".+-(?P<written>\d{8}T\d{12})-[0-9a-f]{8}")
PARTITION_COLUMN = "kinrec_part"


class Snapshot:
    """All tables of a store as of one version, and the ``notes`` (settings, progress, metrics) saved with them."""

    def __init__(self, spark: SparkSession, path: str, manifest: dict) -> None:
        self.spark = spark
        self.version: int = manifest["version"]
        self.notes: dict = manifest["notes"]
        self.tables: dict[str, dict] = manifest["tables"]
        self._path = path

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders. A table last overwritten without keys has exactly one."""
        return [
            f"{self._path}/{folder}"
            for folder in self._table(name)["folders"]
            if folder
        ]

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally pruning to the buckets matching ``near``, which has all key columns or the first."""
        table = self._table(name)
        if near is None or not table["buckets"]:
            return self._scan(name, table["folders"])
        spec = BucketSpec(**table["buckets"])
        schema = StructType.fromJson(table["schema"])
        keys_df = near.select(
            *(
                near[key].cast(schema[key].dataType)
                for key in spec.keys
                if key in near.columns
            )
        )
        return self._scan(name, [table["folders"][n] for n in spec.touched_by(keys_df)])

    def read_by(self, name: str, ids_df: DataFrame) -> DataFrame:
        """Read the rows of a keyed table whose first key, an id, appears in the same-named column of ``ids_df``."""
        id_col = self._table(name)["buckets"]["keys"][0]
        return filter_by_ids(self.read(name, ids_df.select(id_col)), ids_df, id_col)

    def _table(self, name: str) -> dict:
        if name not in self.tables:
            raise LookupError(f"{self._path} has no published table {name!r}")
        return self.tables[name]

    def _scan(self, name: str, folders: list[str | None]) -> DataFrame:
        table = self.tables[name]
        reader = self.spark.read.format(table["format"]).schema(
            StructType.fromJson(table["schema"])
        )
        return reader.load([f"{self._path}/{folder}" for folder in folders if folder])


class Draft(Snapshot):
    """The uncommitted next version of a store. Its writes are visible only to itself until it is published."""

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        keys: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table with ``df``, bucketed by ``keys`` if given, and return the written rows."""
        self._define(name, df, [self._write(name, df, file_format)], file_format)
        if keys:
            self._divide(name, list(keys))
        return self.read(name)

    def replace_each(
        self, names: Sequence[str], df: DataFrame, table_index: Column
    ) -> None:
        """Overwrite several tables in one job, routing each row by its zero-based ``table_index`` into ``names``."""
        partition_dirs = self._write_parts(
            "tables", df.withColumn(PARTITION_COLUMN, table_index)
        )
        for index, name in enumerate(names):
            self._define(name, df, [partition_dirs.get(index)])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to an unkeyed table and return the new rows. A small last folder is compacted with them."""
        if name not in self:
            return self.replace(name, df)
        table = self._fitting(name, df, None)
        new_df, row_count = _materialize_with_count(df)
        if row_count:
            to_compact = (
                table["folders"][-1:]
                if self._size(table["folders"][-1:]) < buckets.BUCKET_BYTES
                else []
            )
            combined_df = (
                self._scan(name, to_compact)
                .unionByName(new_df)
                .coalesce(task_count(new_df))
            )
            table["folders"][len(table["folders"]) - len(to_compact) :] = [
                self._write(name, combined_df, table["format"])
            ]
        return new_df

    def merge(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        clear: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all stored rows with matching keys, and return the upserted rows.

        Stored rows with keys in ``clear`` are deleted even if ``df`` has no replacement. Keys must not be null, and
        a table must always be merged on the same columns. Only the affected buckets are read and rewritten.
        """
        keys = list(keys)
        if name not in self:
            return self.replace(name, df, keys=keys)
        is_bucketed = bool(self.tables[name]["buckets"])
        table = self._fitting(name, df, keys if is_bucketed else None)
        changes_df = df.withColumn("_given", lit(True))
        if clear is not None:
            changes_df = changes_df.unionByName(
                clear.select(*keys), allowMissingColumns=True
            )
        changes_df, row_count = _materialize_with_count(changes_df)
        upserts_df = changes_df.filter("_given").drop("_given")
        if not is_bucketed and self._divide(name, keys, changes_df):
            return upserts_df
        if row_count:
            spec = BucketSpec(**table["buckets"])
            bucket_ids = spec.touched_by(changes_df)
            self._rewrite(
                name,
                self._scan(name, [table["folders"][n] for n in bucket_ids]),
                bucket_ids,
                changes_df,
            )
            # Estimate the table size from the affected buckets, so a small update need not measure every bucket.
            if spec.outgrown_by(
                self._size([table["folders"][n] for n in bucket_ids])
                * spec.count
                / len(bucket_ids)
            ):
                self._divide(name, keys)
        return upserts_df

    def _define(
        self,
        name: str,
        df: DataFrame,
        folders: list[str | None],
        file_format: str = "parquet",
    ) -> None:
        self.tables[name] = dict(
            format=file_format,
            schema=df.schema.jsonValue(),
            folders=folders,
            buckets={},
        )

    def _fitting(self, name: str, df: DataFrame, keys: list[str] | None) -> dict:
        table = self.tables[name]
        stored_schema = StructType.fromJson(table["schema"])
        if {field.simpleString() for field in stored_schema} != {
            field.simpleString() for field in df.schema
        }:
            raise ValueError(
                f"{name} has the columns {stored_schema.simpleString()}, not {df.schema.simpleString()}"
            )
        if table["buckets"].get("keys") != keys:
            raise ValueError(
                f"{name} is merged on {table['buckets']['keys']}, not on {keys}"
            )
        return table

    def _divide(
        self, name: str, keys: list[str], changes_df: DataFrame | None = None
    ) -> bool:
        """Bucket or rebucket a table as needed. Return True if it was rewritten, with any ``changes_df`` applied."""
        table, df = self.tables[name], self.read(name)
        table["buckets"] = table["buckets"] or asdict(BucketSpec(keys))
        spec = BucketSpec(**table["buckets"])
        size_bytes = self._size(table["folders"])
        if not spec.outgrown_by(size_bytes) and spec.count == len(table["folders"]):
            return False
        spec = BucketSpec.fit(df, keys, size_bytes)
        table.update(buckets=asdict(spec), folders=[None] * spec.count)
        self._rewrite(name, df, range(spec.count), changes_df)
        return True

    def _rewrite(
        self,
        name: str,
        df: DataFrame,
        bucket_ids: Sequence[int],
        changes_df: DataFrame | None,
    ) -> None:
        """Overwrite the given buckets with ``df``, sorted by key. Several tasks may write to the same bucket.

        The same shuffle and sort co-locate any rows of ``changes_df`` with the rows they replace.
        """
        if changes_df is not None:
            df = df.unionByName(
                changes_df.withColumn("_change", lit(True)), allowMissingColumns=True
            )
        table = self.tables[name]
        num_tasks = task_count(df)
        spec = BucketSpec(**table["buckets"])
        salt = pmod(
            xxhash64(lit(1), *spec.keys), lit(math.ceil(num_tasks / len(bucket_ids)))
        )
        task_id = pmod(F.hash(PARTITION_COLUMN) + salt, lit(num_tasks)).cast("int")
        shuffled_df = (
            df.withColumn(PARTITION_COLUMN, spec.of_row())
            .withColumn("_task", task_id)
            .repartitionById(num_tasks, "_task")
        )
        if changes_df is not None:
            has_change = F.max("_change").over(
                Window.partitionBy(PARTITION_COLUMN, *spec.keys, "_task")
            )
            shuffled_df = (
                shuffled_df.withColumn("_change", has_change)
                .filter("_given OR _change IS NULL")
                .drop("_given", "_change")
            )
        partition_dirs = self._write_parts(
            name,
            shuffled_df.drop("_task").sortWithinPartitions(
                PARTITION_COLUMN, *spec.keys
            ),
        )
        for bucket_id in bucket_ids:
            table["folders"][bucket_id] = partition_dirs.get(bucket_id)

    def _write(
        self, name: str, df: DataFrame, file_format: str, *partition_cols: str
    ) -> str:
        folder = f"{name}-{_utc_timestamp()}-{uuid.uuid4().hex[:8]}"
        with freeing_shuffles(df.sparkSession):
            df.write.save(
                f"{self._path}/{folder}",
                file_format,
                partitionBy=list(partition_cols) or None,
            )
        return folder

    def _write_parts(self, name: str, df: DataFrame) -> dict[int, str]:
        """Write ``df`` partitioned by ``PARTITION_COLUMN`` and return the subfolder for each partition value."""
        folder = self._write(name, df, "parquet", PARTITION_COLUMN)
        return {
            int(subdir.rpartition("=")[2]): subdir
            for subdir in _list_partitions(self.spark, self._path, folder)
        }

    def _size(self, folders: list[str | None]) -> int:
        return sum(
            Folder(self.spark, f"{self._path}/{folder}").size()
            for folder in folders
            if folder
        )


class Store:
    """A folder of tables that are published together atomically."""

    def __init__(
        self, spark: SparkSession, path: str, manifest_dir: str = MANIFEST_DIR
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._manifests = Folder(spark, f"{self.path}/{manifest_dir}")
        self._version = 0

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store in scratch storage."""
        return cls(spark, scratch_path(spark))

    def staging(self, run_id: str) -> Store:
        """Return a store in this folder with separate manifests. Its tables can be published here without copying."""
        return Store(self.spark, self.path, f"{STAGING_DIR}/{quote(run_id, safe='')}")

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Read related tables from the same snapshot for a consistent view."""
        return Snapshot(self.spark, self.path, self._latest())

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Commit all writes in the block atomically, or none if it raises. The block runs in a ``scratch_scope``."""
        latest = self._latest()
        manifest = copy.deepcopy(latest) | {"version": latest["version"] + 1}
        with scratch_scope(self.spark):
            yield Draft(self.spark, self.path, manifest)
        if any(manifest[section] != latest[section] for section in ("notes", "tables")):
            content = json.dumps(manifest | {"published": _utc_timestamp()}, indent=1)
            self._manifests.create_text(_manifest_name(manifest["version"]), content)

    def superseded(self) -> list[str]:
        """List the table folders that predate the latest version and are not referenced by it."""
        latest = self._latest()
        referenced = {
            folder
            for table in latest["tables"].values()
            for folder in table["folders"]
            if folder
        }
        referenced_roots, candidates = {
            folder.partition("/")[0] for folder in referenced
        }, []
        for name in Folder(self.spark, self.path).names():
            if (match := WRITE_DIR_PATTERN.fullmatch(name)) and match[
                "written"
            ] < latest["published"]:
                candidates += (
                    _list_partitions(self.spark, self.path, name)
                    if name in referenced_roots
                    else [name]
                )
        return [
            f"{self.path}/{folder}" for folder in candidates if folder not in referenced
        ]

    def _latest(self) -> dict:
        """Load the latest manifest. The folder is listed only once, because a stream adds a manifest per batch."""
        version = self._version
        if not version:
            stems = (name.removesuffix(".json") for name in self._manifests.names())
            version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        while _manifest_name(version + 1) in self._manifests:
            version += 1
        self._version = version
        if not version:
            return {"version": 0, "published": "", "notes": {}, "tables": {}}
        return json.loads(self._manifests.read_text(_manifest_name(version)))


def _list_partitions(spark: SparkSession, path: str, folder: str) -> list[str]:
    return [
        f"{folder}/{name}"
        for name in Folder(spark, f"{path}/{folder}").names()
        if name.startswith(f"{PARTITION_COLUMN}=")
    ]


def _materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    return materialize(
        df.observe(observation, count("*").alias("rows"))
    ), observation.get.get("rows", 0)


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _utc_timestamp() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
