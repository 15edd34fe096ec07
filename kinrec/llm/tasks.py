"""Helpers for running NumPy code on Arrow batches in Spark tasks, processing text in bounded slices."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from kinrec.llm.arrays import run_bounds
from kinrec.session import prepare_workers

SLICE_BYTES = 2**21

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow`` after preparing the workers to use this package."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(partial(_run_and_release_memory, function), schema)


def _run_and_release_memory(
    function: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Run a task, then return freed memory to the OS. A reused worker's allocators would retain it across stages."""
    yield from function(batches)
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_groups(
    df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table], schema
) -> DataFrame:
    """Apply ``function`` with ``applyInArrow`` after preparing the workers. Group sizes must be bounded."""
    prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: function(group), schema)


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], result_type
) -> Callable[..., Column]:
    """Create an Arrow text UDF for use without a join. It treats null as empty and is evaluated once per row."""
    prepare_workers(spark)

    @arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return function(texts.fill_null(""))

    return text_udf.asNondeterministic()


def slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return row ranges that each cover about ``SLICE_BYTES`` or one long text. Texts are never split."""
    lengths = pc.binary_length(texts).to_numpy()
    return pairwise(run_bounds((np.cumsum(lengths) - lengths) // SLICE_BYTES))


def text_slices(batches: Batches) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the document ids and texts for each range from ``slice_bounds``."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"]):
            yield batch["doc_id"][start:end].to_numpy(), batch["text"][start:end]


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the raw bytes of ``values`` between consecutive ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def list_column(values, bounds) -> pa.Array:
    """Build a list array from ``values`` between consecutive ``bounds``. A dict of arrays produces lists of structs."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(
            [pa.array(field) for field in values.values()], list(values)
        )
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
