"""Store token ids in raw binary shards, with a minimal perfect hash index from document id to shard and offset.

A store is a directory with the following files (all binary data is little-endian):

- ``shards/<shard>.bin``: raw token ids, 16-bit if the vocabulary fits and 32-bit otherwise. Documents are sorted by
  id across the shards in file name order, and a document never spans shards.
- ``index/<part>.mph``: the key count (64 bits), the ``perfect_hash`` pilots, and one ``SLOT_DTYPE`` record per key.
  A key's index partition is its signed XXH64 hash (seed 42) modulo the number of partitions.
- ``store.json``: the token dtype and the totals. It is written last, so it also marks the store as complete.

A document lookup takes three small reads from one index file and one read from one shard, regardless of store size.
Tasks open the files through ``pyarrow.fs``, so the directory must be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64
from xxhash import xxh64_digest

from kinrec.llm.arrays import bounds_of, run_bounds
from kinrec.llm.corpus import running_total, settle, select_texts
from kinrec.llm.perfect_hash import (
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_fingerprints,
    compute_slots,
)
from kinrec.llm.tasks import (
    Batches,
    binary_column,
    map_batches,
    map_groups,
    text_slices,
)
from kinrec.llm.tokenizer import BroadcastTokenizer
from kinrec.operators.skew import task_count
from kinrec.params import require_count
from kinrec.sources.files import Folder
from kinrec.sources.scratch import release

METADATA_FILE = "store.json"
HEADER_BYTES = 8
PILOT_DTYPE = np.dtype("<i4")
# Positions are measured in tokens: "offset" is relative to the shard and "start" is relative to the whole store.
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<i8"),
        ("offset", "<i8"),
        ("start", "<i8"),
        ("n_tokens", "<i8"),
    ]
)
LOCATION_COLUMNS = list(SLOT_DTYPE.names[1:])
SPARK_HASH_SEED = 42
SHARDS_PER_TASK = 10**6
IDS_PER_READ = 2**21


@dataclass(frozen=True)
class TokenStore:
    """A handle to a fully written token store. Create one with ``write`` or load an existing one with ``open``."""

    uri: str
    dtype: str
    n_documents: int
    n_tokens: int
    index_parts: int

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        end_id: int,
        tokenizer_path: str | None = None,
        ids_per_shard: int = 2**25,
        keys_per_part: int = 2**16,
    ) -> TokenStore:
        """Tokenize all documents, append ``end_id`` to each, and write them to a new or empty directory.

        A null or empty text is stored as just ``end_id``; see ``kinrec.llm`` for how other edge cases are handled.
        A shard is closed after the document that brings its size to at least ``ids_per_shard`` tokens.
        """
        require_count("ids_per_shard", ids_per_shard, 1)
        require_count("keys_per_part", keys_per_part, 1)
        folder = Folder(docs.sparkSession, path)
        tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
        tokenizer.encoder().require_id("end_id", end_id)
        if folder.names():
            raise FileExistsError(f"{path} is not empty")

        locations = settle(
            _write_shards(
                select_texts(docs), folder.uri, tokenizer, end_id, ids_per_shard
            )
        )
        n_documents, n_tokens = locations.agg(F.count("*"), F.sum("n_tokens")).first()
        n_partitions = max(1, math.ceil(n_documents / keys_per_part))
        store = cls(
            folder.uri,
            tokenizer.encoder().dtype.str,
            n_documents,
            n_tokens or 0,
            n_partitions,
        )
        store._write_index(locations)
        release(locations)
        metadata = {
            name: value for name, value in asdict(store).items() if name != "uri"
        }
        folder.create_text(METADATA_FILE, json.dumps(metadata))
        return store

    @classmethod
    def open(cls, path: str, spark: SparkSession | None = None) -> TokenStore:
        """Open a store. Without a Spark session (e.g. in a data loader), ``path`` must be absolute or a URI."""
        uri = Folder(spark, path).uri if spark else str(path)
        with _open(uri, METADATA_FILE) as file:
            return cls(uri, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if it is not found. Runs in constant time without Spark."""
        digest = xxh64_digest(
            int(doc_id).to_bytes(8, "little", signed=True), SPARK_HASH_SEED
        )
        fingerprint = compute_fingerprints([doc_id])
        with _open(
            self.uri,
            _index_name(int.from_bytes(digest, signed=True) % self.index_parts),
        ) as file:
            n_keys = int.from_bytes(file.read(HEADER_BYTES), "little")
            if not n_keys:
                return None
            pilot = _read(
                file,
                PILOT_DTYPE,
                compute_buckets(fingerprint, n_keys)[0],
                1,
                HEADER_BYTES,
            )
            (slot,) = _read(
                file,
                SLOT_DTYPE,
                compute_slots(fingerprint, pilot, n_keys)[0],
                1,
                _slots_offset(n_keys),
            )
        if slot["fingerprint"] != fingerprint[0]:
            return None
        with _open(self.uri, _shard_name(slot["shard"])) as file:
            return _read(file, np.dtype(self.dtype), slot["offset"], slot["n_tokens"])

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return ``(doc_id, shard, offset, start, n_tokens)`` for each distinct stored ``doc_id`` in ``keys``."""

        def probe_index(batches: Batches) -> Batches:
            load_index = lru_cache(maxsize=1)(self._load_index)
            for batch in _runs(batches, "part"):
                pilots, slots = load_index(batch["part"][0].as_py())
                if not len(slots):
                    continue
                fingerprints = compute_fingerprints(batch["doc_id"])
                entries = slots[
                    compute_slots(
                        fingerprints,
                        pilots[compute_buckets(fingerprints, len(slots))],
                        len(slots),
                    )
                ]
                result = pa.record_batch(
                    {"doc_id": batch["doc_id"]}
                    | {name: entries[name] for name in LOCATION_COLUMNS}
                )
                yield result.filter(entries["fingerprint"] == fingerprints)

        lookup_keys = (
            keys.select(col("doc_id").cast("long"))
            .dropna()
            .distinct()
            .withColumn("part", self._part())
        )
        partitioned_keys = lookup_keys.repartition("part").sortWithinPartitions("part")
        return map_batches(
            partitioned_keys,
            probe_index,
            ", ".join(f"{name} long" for name in ["doc_id", *LOCATION_COLUMNS]),
        )

    def read(self, keys: DataFrame) -> DataFrame:
        """Return the output of ``locate`` plus ``ids``, the token ids as little-endian unsigned 32-bit integers."""

        def read_tokens(batches: Batches) -> Batches:
            for batch in _runs(batches, "shard", "zone"):
                offsets, bounds = batch["offset"].to_numpy(), bounds_of(
                    batch["n_tokens"].to_numpy()
                )
                contiguous_runs = pairwise(run_bounds(offsets - bounds[:-1]))
                with _open(self.uri, _shard_name(batch["shard"][0].as_py())) as file:
                    ids = [
                        _read(
                            file,
                            np.dtype(self.dtype),
                            offsets[a],
                            bounds[b] - bounds[a],
                        )
                        for a, b in contiguous_runs
                    ]
                payload = binary_column(np.concatenate(ids, dtype="<u4"), bounds)
                yield batch.drop_columns("zone").append_column("ids", payload)

        locations = self.locate(keys)
        with_zone = locations.withColumn("zone", floor(col("offset") / IDS_PER_READ))
        sorted_locations = with_zone.repartition(
            task_count(keys), "shard", "zone"
        ).sortWithinPartitions("shard", "offset")
        return map_batches(
            sorted_locations, read_tokens, f"{locations.schema.toDDL()}, ids binary"
        )

    def _part(self) -> Column:
        return pmod(xxhash64("doc_id"), lit(self.index_parts))

    def _write_index(self, locations: DataFrame) -> None:
        """Build each index partition in a task. Null-key placeholder rows ensure empty partitions are written too."""

        def write_index_partition(rows: pa.Table) -> pa.Table:
            partition_id = rows["part"][0].as_py()
            rows = rows.drop_null()
            fingerprints = compute_fingerprints(rows["doc_id"])
            n_keys = len(rows)
            pilots = find_pilots(fingerprints)
            slots = np.zeros(n_keys, SLOT_DTYPE)
            slot_indices = compute_slots(
                fingerprints, pilots[compute_buckets(fingerprints, n_keys)], n_keys
            )
            slots["fingerprint"][slot_indices] = fingerprints
            for name in LOCATION_COLUMNS:
                slots[name][slot_indices] = rows[name].to_numpy()
            _write_atomically(
                self.uri,
                _index_name(partition_id),
                [n_keys.to_bytes(HEADER_BYTES, "little"), pilots, slots.tobytes()],
            )
            return pa.table({"n_keys": [n_keys]})

        shards = running_total(
            locations.groupBy("shard").agg(F.sum("n_tokens").alias("size")),
            ["shard"],
            "size",
            "base",
        )
        start = (col("base") + col("offset")).alias("start")
        entries = locations.join(shards, "shard").select(
            *locations.columns, start, self._part().alias("part")
        )
        placeholders = locations.sparkSession.range(self.index_parts).toDF("part")
        entries = entries.unionByName(placeholders, allowMissingColumns=True)
        (n_indexed,) = (
            map_groups(entries, ["part"], write_index_partition, "n_keys long")
            .agg(F.sum("n_keys"))
            .first()
        )
        if n_indexed != self.n_documents:
            raise RuntimeError(f"indexed {n_indexed} of {self.n_documents} documents")

    def _load_index(self, partition_id: int) -> tuple[np.ndarray, np.ndarray]:
        with _open(self.uri, _index_name(partition_id)) as file:
            n_keys = int.from_bytes(file.read(HEADER_BYTES), "little")
            pilots = _read(file, PILOT_DTYPE, 0, bucket_count(n_keys), HEADER_BYTES)
            return pilots, _read(file, SLOT_DTYPE, 0, n_keys, _slots_offset(n_keys))


def _write_shards(
    texts: DataFrame,
    uri: str,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    ids_per_shard: int,
) -> DataFrame:
    """Lazily write shards range-partitioned by ``doc_id`` and return ``(doc_id, shard, offset, n_tokens)``."""

    def write_partition(batches: Batches) -> Batches:
        shard_numbers = count(TaskContext.get().partitionId() * SHARDS_PER_TASK)
        shard = next(shard_numbers)
        buffers = []
        shard_size = 0
        for doc_ids, text_batch in text_slices(batches):
            ids, bounds = tokenizer.encoder().encode(text_batch, end_id)
            start = 0
            while start < len(doc_ids):
                end = min(
                    np.searchsorted(bounds, bounds[start] + ids_per_shard - shard_size),
                    len(doc_ids),
                )
                chunk_bounds = bounds[start : end + 1]
                location = {
                    "shard": np.full(end - start, shard),
                    "offset": chunk_bounds[:-1] - chunk_bounds[0] + shard_size,
                }
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        **location,
                        "n_tokens": np.diff(chunk_bounds),
                    }
                )
                buffers.append(ids[chunk_bounds[0] : chunk_bounds[-1]])
                start = end
                shard_size = shard_size + len(buffers[-1])
                if shard_size >= ids_per_shard:
                    _write_atomically(uri, _shard_name(shard), buffers)
                    shard = next(shard_numbers)
                    buffers = []
                    shard_size = 0
        if buffers:
            _write_atomically(uri, _shard_name(shard), buffers)

    sorted_texts = texts.repartitionByRange(
        task_count(texts), "doc_id"
    ).sortWithinPartitions("doc_id")
    return map_batches(
        sorted_texts,
        write_partition,
        "doc_id long, shard long, offset long, n_tokens long",
    )


def _shard_name(shard: int) -> str:
    return f"shards/{shard:014d}.bin"


def _index_name(partition_id: int) -> str:
    return f"index/{partition_id:08d}.mph"


def _slots_offset(n_keys: int) -> int:
    return HEADER_BYTES + bucket_count(n_keys) * PILOT_DTYPE.itemsize


def _runs(batches: Batches, *columns: str) -> Iterator[pa.RecordBatch]:
    """Split sorted batches into runs of rows with equal values in ``columns``."""
    for batch in batches:
        for start, end in pairwise(
            run_bounds(*(batch[name].to_numpy() for name in columns))
        ):
            yield batch[start:end]


@lru_cache(maxsize=8)
def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(uri: str, name: str) -> pa.NativeFile:
    filesystem, root = _file_system(uri)
    return filesystem.open_input_file(f"{root}/{name}")


def _read(
    file: pa.NativeFile, dtype: np.dtype, start: int, length: int, skip_bytes: int = 0
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(
            int(length) * dtype.itemsize, skip_bytes + int(start) * dtype.itemsize
        ),
        dtype,
    )


def _write_atomically(uri: str, name: str, buffers: Iterable) -> None:
    """Write a temporary file and move it into place. Task retries write identical bytes, so overwriting is safe."""
    filesystem, root = _file_system(uri)
    parent_dir = f"{root}/{name.rpartition('/')[0]}"
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        for buffer in buffers:
            stream.write(buffer)
    filesystem.move(temp_path, f"{root}/{name}")
