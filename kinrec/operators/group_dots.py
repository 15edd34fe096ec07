"""Compute dot products over small feature groups, shuffling only a few bytes per product.

Cells are partitioned by feature. Each group member (the *owner*) then sends its partner list to the *block* its vector
hashes to, and a task aggregates the pairs of one block. All lists sent from a batch of groups to a block are packed
into one compressed row. Each list dictionary-encodes its products and quantises its partners' norms. Approximate norms
are enough to prune pairs that cannot reach the threshold, and the sums of all remaining pairs are exact. Short vectors
are ordered by id, and ids are delta-encoded: a list stores the difference between each id and the next, with the
owner's id last.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, least, lit, log2, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType

from kinrec.functions.arrays import (
    bounds_of,
    expand,
    split_by_weight,
    run_bounds,
    spans,
)
from kinrec.operators import pairing
from kinrec.operators.ranking import with_global_row_number
from kinrec.operators.skew import skew_safe_join, task_count
from kinrec.operators.tile_search import CellValues
from kinrec.operators.waves import run_numbered_waves, wave_count
from kinrec.session import prepare_workers
from kinrec.sources.scratch import materialize, release

PRODUCTS_PER_BLOCK = 2**21
CELLS_AT_ONCE, PRODUCTS_AT_ONCE = 2**19, 2**17
# Quantisation steps per doubling. Squared norms are shuffled as grade = floor(log2(sq) * GRADES).
GRADES = 4

VECTOR = {"id": np.int64, "grade": np.int16, "slack": np.float16}
PARTS = {
    "owners": VECTOR
    | {"shard": np.int32, "n_partners": np.int32, "n_products": np.int32},
    "partners": VECTOR | {"kind": np.uint16},
    "products": {"product": np.float64},
}
PARCEL = pa.schema({"block": pa.int32()} | dict.fromkeys(PARTS, pa.binary()))
SUMS = pa.schema(
    dict.fromkeys(["id_a", "id_b", "n_shared"], pa.int64())
    | dict.fromkeys(["dot", "best_case"], pa.float64())
)


def compute_group_dot_products(
    members: DataFrame, products: float, threshold: float
) -> DataFrame:
    """Return ``(id_a, id_b, n_shared, dot, best_case)``, owner first, for pairs whose cosine may reach ``threshold``.

    ``members`` holds the cells of small groups with their vectors' ``sq`` and ``slack``, and ``products`` estimates
    how many products they generate. ``best_case`` is an upper bound on ``max(cosine, 0) + slack_a * slack_b``, with the
    cosine computed from these sums. A sharded vector has one row per pair and shard, with an infinite ``best_case``.
    """
    if members.schema["id"].dataType != LongType():
        members = members.withColumnRenamed("id", "name")
        id_mapping = with_global_row_number(
            members.select("name").distinct(), ["name"], "id"
        )
        sums = pairing.join_pair_attributes(
            compute_group_dot_products(
                skew_safe_join(members, id_mapping, "name"), products, threshold
            ),
            id_mapping,
        )
        return sums.select("name_a", "name_b", *SUMS.names[2:]).toDF(*SUMS.names)

    spark = members.sparkSession
    waves = wave_count(products)
    prepare_workers(spark)
    n_blocks = max(
        math.ceil(products / waves / PRODUCTS_PER_BLOCK),
        spark.sparkContext.defaultParallelism,
    )
    feature = col("feature").cast(
        "long" if members.schema["feature"].dataType == LongType() else "string"
    )
    quantized_norm = (
        floor(least(log2("sq"), lit(np.finfo(float).maxexp)) * GRADES)
        .cast("short")
        .alias("grade")
    )
    size = when(
        col("size") > min(pairing.CROWD_SIZE, pairing.CELLS_PER_SHARD), col("size")
    ).otherwise(0)
    cell_columns = ["id", "passive", size.alias("size"), "slack", "value", "scores"]
    groups = (
        members.where("sq > 0")
        .select(
            feature.alias("feature"),
            quantized_norm,
            pairing.shard_column("size"),
            *cell_columns,
        )
        .repartition(task_count(members), "feature")
        .sortWithinPartitions("feature")
        .mapInArrow(_iter_complete_groups, "cells binary")
    )
    groups = materialize(groups) if waves > 1 else groups

    def aggregate_block(payloads: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _aggregate_block_products(payloads, threshold), SUMS
        )

    def compute_wave_sums(wave: int) -> DataFrame:
        payloads = groups.mapInArrow(
            partial(_emit_block_payloads, n_blocks, waves, wave),
            from_arrow_schema(PARCEL),
        )
        return (
            payloads.repartitionById(n_blocks, "block")
            .groupBy("block")
            .applyInArrow(aggregate_block, from_arrow_schema(SUMS))
        )

    sums = run_numbered_waves(compute_wave_sums, waves)
    release(groups)
    return sums


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialise feature-sorted cells into rows of complete groups. ``n_partners`` counts earlier cells in the group."""

    def get_group_ids(cells: pa.RecordBatch) -> np.ndarray:
        return cells["feature"].dictionary_encode().indices.to_numpy()

    def serialize_groups(cells: pa.RecordBatch) -> pa.RecordBatch:
        group_ids = get_group_ids(cells)
        sort_keys = (
            cells[name].to_numpy(zero_copy_only=False)
            for name in pairing.PRECEDENCE[::-1]
        )
        order = np.lexsort((*sort_keys, group_ids))[::-1]
        sink = pa.BufferOutputStream()
        positions = pa.array(
            expand(np.diff(run_bounds(group_ids[order])))[1], pa.int32()
        )
        cells = (
            cells.drop_columns("feature")
            .take(order)
            .append_column("n_partners", positions)
        )
        with pa.ipc.new_stream(
            sink, cells.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(cells)
        return pa.record_batch({"cells": [sink.getvalue().to_pybytes()]})

    pending = []
    for batch in filter(len, batches):
        cells = pa.concat_batches([*pending, batch])
        last_group_start = int(run_bounds(get_group_ids(cells))[-2])
        if last_group_start:
            yield serialize_groups(cells[:last_group_start])
        pending = [cells[last_group_start:]]
    yield from map(serialize_groups, pending)


def _emit_block_payloads(
    n_blocks: int, waves: int, wave: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for row in (row for batch in batches for row in batch["cells"]):
        buffered.append(pa.ipc.open_stream(row.as_buffer()).read_next_batch())
        if sum(map(len, buffered)) >= CELLS_AT_ONCE:
            yield from _build_block_payloads(
                pa.concat_batches(buffered), n_blocks, waves, wave
            )
            buffered = []
    if buffered:
        yield from _build_block_payloads(
            pa.concat_batches(buffered), n_blocks, waves, wave
        )


def _build_block_payloads(
    cells: pa.RecordBatch, n_blocks: int, waves: int, wave: int
) -> Iterator[pa.RecordBatch]:
    """Encode one wave's partner lists. ``kind`` is the zero-based dictionary index of a cell's value in its group."""
    ids, quantized_norms, slack, n_partners = (
        cells[name].to_numpy() for name in (*VECTOR, "n_partners")
    )
    shards = cells["shard"].fill_null(-1).to_numpy()
    positions = np.arange(len(cells))
    group_starts = positions - n_partners
    values = CellValues(cells["value"], cells["scores"])
    value_codes = np.where(
        values.n_scores > 0,
        len(cells) + positions,
        cells["value"].dictionary_encode().indices.to_numpy(),
    )
    _, first_idx, inverse_idx = np.unique(
        group_starts * 2 * len(cells) + value_codes,
        return_index=True,
        return_inverse=True,
    )
    distinct_idx = np.sort(first_idx)
    dict_offsets = bounds_of(np.bincount(first_idx, minlength=len(cells)))
    dict_starts = dict_offsets[group_starts]
    n_products = dict_offsets[:-1] - dict_offsets[group_starts]
    columns = {
        "id": ids,
        "grade": quantized_norms,
        "slack": np.nextafter(slack.astype(np.float16), np.float16(np.inf)),
    }
    columns |= {"shard": shards, "n_partners": n_partners, "n_products": n_products}
    columns["kind"] = dict_offsets[first_idx[inverse_idx]] - dict_starts
    id_deltas = {"id": ids - np.roll(ids, -1)}
    owner_planes = _to_byte_planes(columns, "owners")
    partner_planes = _to_byte_planes(columns | id_deltas, "partners")

    blocks, wave_ids = np.divmod(_hash_int64(_hash_int64(ids) + shards), waves)
    owners = np.flatnonzero((wave_ids == wave) & (n_partners > 0))
    blocks = blocks % n_blocks
    owners = owners[~cells["passive"].to_numpy(zero_copy_only=False)[owners]]
    owners = owners[np.argsort(blocks[owners], kind="stable")]
    for start, end in split_by_weight(n_partners[owners], PRODUCTS_AT_ONCE):
        chunk_owners = owners[start:end]
        cuts = run_bounds(blocks[chunk_owners])
        lengths = n_partners[chunk_owners]
        counts = n_products[chunk_owners]
        products = values.products(
            np.repeat(chunk_owners, counts),
            distinct_idx[spans(dict_starts[chunk_owners], counts)],
        )
        parts = (
            _compress_planes(owner_planes.take(chunk_owners, axis=1), cuts),
            _compress_planes(
                partner_planes.take(spans(group_starts[chunk_owners], lengths), axis=1),
                bounds_of(lengths)[cuts],
            ),
            _compress_planes(
                _to_byte_planes({"product": products}, "products"),
                bounds_of(counts)[cuts],
            ),
        )
        yield pa.record_batch([blocks[chunk_owners[cuts[:-1]]], *parts], schema=PARCEL)


def _aggregate_block_products(
    payloads: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    owners, partners, products = (_decompress_columns(payloads, part) for part in PARTS)
    lengths = owners["n_partners"]
    order = np.lexsort((owners["shard"], owners["id"]))
    partner_starts = bounds_of(lengths)
    product_starts = bounds_of(owners["n_products"])
    # Decode the delta-encoded ids. Integer overflow in the deltas and their prefix sums cancels out.
    prefix_sums = bounds_of(partners["id"])
    partners["id"] = (
        np.repeat(owners["id"] + prefix_sums[partner_starts[1:]], lengths)
        - prefix_sums[:-1]
    )
    owner_bounds = run_bounds(owners["id"][order], owners["shard"][order])
    owner_codes = expand(np.diff(owner_bounds))[0]
    for start, end in split_by_weight(
        np.diff(bounds_of(lengths[order])[owner_bounds]), PRODUCTS_AT_ONCE
    ):
        chunk = slice(owner_bounds[start], owner_bounds[end])
        list_idx = order[chunk]
        a = np.repeat(list_idx, lengths[list_idx])
        b = spans(partner_starts[list_idx], lengths[list_idx])
        terms = products["product"][product_starts[a] + partners["kind"][b]]
        partner_codes = (
            pa.array(partners["id"][b]).dictionary_encode().indices.to_numpy()
        )
        pair_keys = (
            np.repeat(owner_codes[chunk] * len(b), lengths[list_idx]) + partner_codes
        )
        pair_order = np.argsort(pair_keys)
        pair_bounds = run_bounds(pair_keys[pair_order])
        a = a[pair_order[pair_bounds[:-1]]]
        b = b[pair_order[pair_bounds[:-1]]]
        dots = np.add.reduceat(terms[pair_order], pair_bounds[:-1]) + 0.0
        upper_bound = np.maximum(dots, 0.0) / np.exp2(
            (owners["grade"][a] + partners["grade"][b]) / (2 * GRADES)
        )
        upper_bound += owners["slack"][a].astype(float) * partners["slack"][b]
        upper_bound[owners["shard"][a] >= 0] = np.inf
        candidates = np.flatnonzero(~(upper_bound < threshold))
        columns = [
            owners["id"][a[candidates]],
            partners["id"][b[candidates]],
            np.diff(pair_bounds)[candidates],
            dots[candidates],
            upper_bound[candidates],
        ]
        yield pa.record_batch(columns, schema=SUMS)


def _hash_int64(values: np.ndarray) -> np.ndarray:
    mixed = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> 32).view(np.int64)


def _to_byte_planes(columns: dict[str, np.ndarray], part: str) -> np.ndarray:
    """Split each column into one row per byte position, so near-constant bytes are contiguous and compress well."""
    arrays = (
        np.ascontiguousarray(columns[name], dtype)
        for name, dtype in PARTS[part].items()
    )
    return np.array(
        [
            plane
            for column in arrays
            for plane in column.view(np.uint8).reshape(-1, column.itemsize).T
        ]
    )


def _compress_planes(planes: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    codec = pa.Codec("zstd")
    chunks = (planes[:, start:end].tobytes() for start, end in pairwise(cuts))
    return [
        len(chunk).to_bytes(4) + codec.compress(chunk, asbytes=True) for chunk in chunks
    ]


def _decompress_columns(payloads: pa.Table, part: str) -> dict[str, np.ndarray]:
    codec = pa.Codec("zstd")
    offsets = bounds_of([np.dtype(dtype).itemsize for dtype in PARTS[part].values()])
    chunks = (
        codec.decompress(row[4:], int.from_bytes(row[:4]))
        for row in payloads[part].to_pylist()
    )
    planes = np.hstack(
        [np.frombuffer(chunk, np.uint8).reshape(offsets[-1], -1) for chunk in chunks]
    )
    return {
        name: np.ascontiguousarray(np.stack(planes[start:end], axis=1))
        .view(dtype)
        .ravel()
        for (name, dtype), (start, end) in zip(PARTS[part].items(), pairwise(offsets))
    }
