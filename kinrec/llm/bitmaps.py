"""Run-length encoded bitmaps that mark which elements of a sequence to keep.

A bitmap is a series of run-length pairs: the number of elements kept, then the number dropped. Each length is an
unsigned LEB128 varint, so a sequence with nothing dropped takes only a few bytes, regardless of its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kinrec.llm.arrays import bounds_of, expand
from kinrec.llm.tasks import binary_column, utf8_buffers

DIGIT_BITS = 7
CONTINUATION_BIT = 1 << DIGIT_BITS


def encode_bitmaps(drop_lists: pa.Array) -> pa.Array:
    """Encode one bitmap per list. Each list holds the positions to drop in ascending order, then the sequence length."""
    positions = drop_lists.flatten().to_numpy().astype(np.int64)
    last_indices = np.cumsum(drop_lists.value_lengths().to_numpy()) - 1
    is_run_end = np.diff(positions, append=0) != 1
    is_run_end[last_indices] = True
    run_offsets = np.column_stack(
        [positions[np.roll(is_run_end, 1)], positions[is_run_end] + 1]
    ).ravel()
    bounds = np.concatenate([[0], 2 * np.cumsum(is_run_end)[last_indices]])
    run_offsets[bounds[1:] - 1] -= 1
    run_lengths = np.diff(run_offsets, prepend=0)
    run_lengths[bounds[:-1]] = run_offsets[bounds[:-1]]

    varint_sizes = 1 + np.searchsorted(
        CONTINUATION_BIT ** np.arange(1, 5), run_lengths, side="right"
    )
    run_indices, byte_indices = expand(varint_sizes)
    varint_bytes = (
        run_lengths[run_indices] >> DIGIT_BITS * byte_indices
    ) % CONTINUATION_BIT + CONTINUATION_BIT * (
        byte_indices < varint_sizes[run_indices] - 1
    )
    return binary_column(varint_bytes.astype(np.uint8), bounds_of(varint_sizes)[bounds])


def decode_bitmaps(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode bitmaps into one concatenated keep mask and the bounds of each sequence within it."""
    varint_bytes, bounds = utf8_buffers(bitmaps)
    varint_offsets = np.concatenate(
        [[0], np.flatnonzero(varint_bytes < CONTINUATION_BIT) + 1]
    )
    _, byte_indices = expand(np.diff(varint_offsets))
    prefix_sums = bounds_of(
        (varint_bytes % CONTINUATION_BIT).astype(np.int64) << DIGIT_BITS * byte_indices
    )
    run_lengths = np.diff(prefix_sums[varint_offsets])
    return (
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths),
        prefix_sums[bounds],
    )
