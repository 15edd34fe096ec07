"""Numeric column expressions, including helpers for reproducible thresholds and rankings."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    col,
    expr,
    isnan,
    lit,
    rint,
    struct,
    xxhash64,
    zip_with,
)

DECIMALS = 9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``. An existing ``Column`` is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and both infinities. Spark orders NaN above infinity, so two comparisons suffice."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def isin_ids(column_name: str, ids: Sequence[int]) -> Column:
    """``isin`` for many whole numbers. Sent as one expression, since ``isin`` makes a JVM call per value."""
    return (
        expr(f"{column_name} IN ({', '.join(f'{value:d}L' for value in ids)})")
        if ids
        else lit(False)
    )


def rounded(value: Column | str, decimals: int = DECIMALS) -> Column:
    """Round half away from zero, so that floating-point summation order cannot affect tie-breaking.

    ``F.round`` converts every row to ``BigDecimal``; this uses only double arithmetic. ``rint`` rounds half to even,
    so the magnitude is first increased by one unit in the last place (ULP). Adding zero normalises -0.0 to 0.0.
    """
    scale = 10.0**decimals
    return rint(as_column(value) * scale * (1 + sys.float_info.epsilon)) / scale + 0.0


def meets_threshold(
    value: Column | str, threshold: Column | float, strict: bool = False
) -> Column:
    """Check whether the rounded value is at least the threshold, or above it if ``strict``. False for NaN."""
    rounded_value = rounded(value)
    return (
        rounded_value > threshold if strict else rounded_value >= threshold
    ) & ~isnan(value)


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two dense vectors stored as arrays."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def fingerprint(*columns: Column | str) -> Column:
    """Aggregate a set of distinct rows into a 192-bit hash that is independent of row order and partitioning."""
    return struct(
        *(
            bit_xor(xxhash64(lit(seed), *columns)).alias(f"word{seed}")
            for seed in range(3)
        )
    )
