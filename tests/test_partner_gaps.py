"""Test delta encoding of the ids in partner lists."""

from itertools import combinations

import numpy as np
import pyarrow as pa

from kinrec.operators import group_dots
from tests.support import assert_rows_equal


def build_single_group_messages(ids: np.ndarray, sizes: np.ndarray) -> pa.Table:
    zeros = np.zeros(len(ids), np.int16)
    cells = {
        "feature": zeros,
        "grade": zeros,
        "shard": pa.nulls(len(ids), pa.int64()),
        "id": ids,
        "passive": zeros > 0,
    }
    cells |= {"size": sizes, "slack": np.zeros(len(ids)), "value": np.ones(len(ids))}
    cells["scores"] = pa.nulls(len(ids), pa.list_(pa.float64()))
    return pa.Table.from_batches(
        group_dots._emit_block_payloads(
            10**6, 1, 0, group_dots._iter_complete_groups([pa.record_batch(cells)])
        )
    )


def test_delta_encoding_uses_fewer_bits_than_raw_ids():
    ids = np.random.default_rng(0).choice(2**16, 1_000, replace=False)
    payloads = build_single_group_messages(ids, np.zeros_like(ids))
    assert 8 * payloads["partners"].nbytes < 12 * len(ids) * (len(ids) - 1) / 2


def test_delta_encoding_round_trips_unsorted_and_extreme_ids():
    ids = [2**63 - 1, -(2**63), 0, 2**62, -1, 7]
    dot_products = pa.Table.from_batches(
        group_dots._aggregate_block_products(
            build_single_group_messages(np.array(ids), np.arange(len(ids))), 0.0
        )
    )
    assert_rows_equal(
        dot_products.select(["id_a", "id_b"]).to_pylist(), list(combinations(ids, 2))
    )
