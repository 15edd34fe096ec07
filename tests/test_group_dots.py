"""Test that dot products within small groups are exact and that their shuffle payloads are compact."""

import numpy as np
import pyarrow as pa
import pytest

from kinrec.operators import group_dots
from tests.support import assert_rows_equal


def build_block_messages(matrix: np.ndarray, waves: int = 1) -> list[pa.Table]:
    """Build the payloads sent to each of three blocks in each wave, treating matrix rows as vectors."""
    features, ids = np.nonzero(matrix.T)
    cells = {
        "feature": features,
        "grade": np.floor(
            np.log2((matrix**2).sum(axis=1)[ids]) * group_dots.GRADES
        ).astype(np.int16),
        "shard": pa.nulls(len(ids), pa.int64()),
        "id": ids - 2**40,
        "passive": np.zeros(len(ids), bool),
        "size": np.count_nonzero(matrix, axis=1)[ids],
        "slack": np.zeros(len(ids)),
        "value": matrix[ids, features],
        "scores": pa.nulls(len(ids), pa.list_(pa.float64())),
    }
    groups = list(group_dots._iter_complete_groups(pa.table(cells).to_batches(70)))
    wave_payloads = (
        pa.Table.from_batches(group_dots._emit_block_payloads(3, waves, wave, groups))
        for wave in range(waves)
    )
    return [
        payloads.filter(payloads["block"].to_numpy() == block)
        for payloads in wave_payloads
        for block in range(3)
    ]


def make_weighted_ratings(
    n_vectors: int, n_features: int, density: float
) -> np.ndarray:
    rng = np.random.default_rng(0)
    ratings = rng.choice([-1.0, 1.0, 2.0, 3.0, 4.0, 5.0], (n_vectors, n_features))
    return (
        ratings
        * (rng.random(ratings.shape) < density)
        * rng.uniform(0.5, 2, n_features)
    )


@pytest.mark.parametrize("floor", [-1.0, 0.4])
def test_each_pair_meeting_threshold_is_aggregated_once(monkeypatch, floor):
    monkeypatch.setattr(group_dots, "CELLS_AT_ONCE", 300)
    monkeypatch.setattr(group_dots, "PRODUCTS_AT_ONCE", 500)
    matrix = make_weighted_ratings(200, 40, 0.2)
    dot_products = matrix @ matrix.T
    n_shared = (matrix != 0).astype(int) @ (matrix != 0).T
    cosines = dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )
    batches = (
        batch
        for block in build_block_messages(matrix, waves=2)
        for batch in group_dots._aggregate_block_products(block, floor)
    )
    actual = []
    for row in pa.Table.from_batches(batches).to_pylist():
        a, b = sorted(row[name] + 2**40 for name in ("id_a", "id_b"))
        assert cosines[a, b] <= row["best_case"] <= 1.2 * max(cosines[a, b], 0) + 1e-9
        if cosines[a, b] >= floor:
            actual.append((a, b, row["n_shared"], row["dot"]))
    expected_pairs = np.argwhere(
        np.triu((n_shared > 0) & (cosines >= floor), 1)
    ).tolist()
    assert_rows_equal(
        actual,
        [
            (a, b, int(n_shared[a, b]), float(dot_products[a, b]))
            for a, b in expected_pairs
        ],
    )


def test_weighted_ratings_payload_is_under_five_bytes_per_product():
    matrix = make_weighted_ratings(5_000, 200, 0.02)
    group_sizes = np.count_nonzero(matrix, axis=0)
    assert (
        sum(block.nbytes for block in build_block_messages(matrix))
        < 5 * (group_sizes * (group_sizes - 1) / 2).sum()
    )
