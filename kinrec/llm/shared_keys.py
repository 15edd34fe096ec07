"""Find rare duplicates among a large number of 64-bit keys without creating a Spark row per key."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kinrec.llm.arrays import among, expand, mix, run_bounds
from kinrec.llm.tasks import Batches, list_column, map_batches

KEYS_PER_SHARD = 2**19
SHARDS_PER_TASK = 4

Columns = dict[str, np.ndarray]


def filter_duplicate_keys(
    df: DataFrame,
    extract: Callable[[Batches], Iterable[Columns]],
    types: dict[str, str],
    expected_rows: int,
) -> DataFrame:
    """Apply ``extract`` to ``df`` and return exactly the rows whose ``key`` occurs more than once.

    ``extract`` yields columns of the given ``types``, including ``key`` and ``doc_id``, with about ``expected_rows``
    rows in total. The rows are shuffled as arrays into shards of about ``KEYS_PER_SHARD`` rows.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        math.ceil(expected_rows / KEYS_PER_SHARD / SHARDS_PER_TASK), parallelism
    )
    n_shards = n_tasks * SHARDS_PER_TASK

    def pack_by_shard(batches: Batches) -> Batches:
        for columns in extract(batches):
            shard_ids = (_routes(columns["key"], columns["doc_id"]) % n_shards).astype(
                np.min_scalar_type(n_shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            bounds = run_bounds(shard_ids[order])
            packed_columns = {
                name: list_column(columns[name][order], bounds) for name in types
            }
            yield pa.record_batch(
                {"shard": shard_ids[order[bounds[:-1]]].astype(np.int64)}
                | packed_columns
            )

    def filter_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _filter_shard_duplicates(
            pa.table({name: pc.list_flatten(batch[name]) for name in types})
            for batch in batches
        )

    packed = map_batches(
        df,
        pack_by_shard,
        "shard long, " + ", ".join(f"{n} array<{t}>" for n, t in types.items()),
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
    return (
        packed.repartition(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(filter_shard, schema)
    )


def _filter_shard_duplicates(
    chunks: Iterable[pa.Table], at_once: int = 2 * KEYS_PER_SHARD
) -> Batches:
    """Yield the rows of a shard that have a duplicate key.

    Only rows whose key is still unique stay buffered after a flush, so hot keys do not accumulate in memory.
    """
    duplicate_keys = np.zeros(0, np.int64)
    buffer = []
    n_new_rows = 0
    for chunk, next_chunk in pairwise(chain(chunks, [None])):
        buffer.append(chunk)
        n_new_rows += len(chunk)
        if n_new_rows >= at_once or next_chunk is None:
            rows = pa.concat_tables(buffer)
            keys = rows["key"].to_numpy()
            order, counts = _sort_and_count_keys(keys)
            is_dup = among(keys, duplicate_keys)
            is_dup[order[np.repeat(counts > 1, counts)]] = True
            yield from rows.filter(is_dup).combine_chunks().to_batches()
            if next_chunk is not None:
                duplicate_keys = np.union1d(duplicate_keys, keys[is_dup])
                buffer = [rows.filter(~is_dup)]
                n_new_rows = 0


def _sort_and_count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and the count of each distinct key."""
    order = np.argsort(keys)
    return order, np.diff(run_bounds(keys[order]))


def _routes(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Compute the hash that assigns each row to a shard, salting hot keys.

    Two rows are enough to detect a duplicate in the key's unsalted shard. If there are at least two more, they can be
    detected together in any shard, so they all get the same salt. This spreads a hot key across the cluster.
    """
    shard_hashes = mix(keys.view(np.uint64))
    order, counts = _sort_and_count_keys(keys)
    hot_groups = np.flatnonzero(counts >= 4)
    group_idx, offsets = expand(counts[hot_groups] - 2)
    rows_to_salt = order[np.cumsum(counts)[hot_groups][group_idx] - 1 - offsets]
    shard_hashes[rows_to_salt] = mix(
        shard_hashes[rows_to_salt] ^ doc_ids[:1].view(np.uint64)
    )
    return shard_hashes
