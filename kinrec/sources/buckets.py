"""Hash bucketing, so a small batch reads and rewrites only the affected buckets of a large table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, when, xxhash64

from kinrec.functions.numeric import isin_ids

BUCKET_BYTES = 2**25
# Limit manifest size and the data collected to the driver. Once MAX_BUCKETS is reached, buckets grow in size instead.
MAX_BUCKETS, MAX_HOT_VALUES = 2**16, 1_000


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` hash buckets on the first of ``keys``, which co-locates related rows (e.g. one user's).

    ``hot`` holds the hashes of skewed values that would overflow a bucket. Their rows are hashed on all keys instead.
    """

    keys: Sequence[str]
    count: int = 1
    hot: Sequence[int] = ()

    @classmethod
    def fit(cls, rows: DataFrame, keys: Sequence[str], size: int) -> BucketSpec:
        """Choose the bucket count and detect hot keys for a table with a stored size of ``size`` bytes."""
        n_buckets = min(math.ceil(size / BUCKET_BYTES), MAX_BUCKETS)
        if n_buckets == 1 or len(keys) == 1:
            return cls(keys, n_buckets)
        hot_keys = (
            rows.groupBy(xxhash64(keys[0]).alias("hash"))
            .count()
            .filter(col("count") > rows.count() / n_buckets)
        )
        return cls(
            keys,
            n_buckets,
            [
                row.hash
                for row in hot_keys.orderBy(desc("count"), "hash").take(MAX_HOT_VALUES)
            ],
        )

    def outgrown_by(self, size: float) -> bool:
        """Return whether a table of ``size`` bytes should be rebucketed into at least twice as many buckets."""
        return size > 2 * BUCKET_BYTES * self.count and 2 * self.count <= MAX_BUCKETS

    def of_row(self) -> Column:
        """Return the bucket ID expression. Requires all key columns."""
        return self._of(
            when(self._is_hot(), xxhash64(*self.keys)).otherwise(xxhash64(self.keys[0]))
        )

    def touched_by(self, rows: DataFrame) -> list[int]:
        """Return the buckets that may contain the keys in ``rows``, which has all key columns or only the first."""
        if self.count == 1:
            return [0]
        bucket_expr = self.of_row()
        if not set(self.keys) <= set(rows.columns):
            bucket_expr = when(~self._is_hot(), self._of(xxhash64(self.keys[0])))
        bucket_ids = [row[0] for row in rows.select(bucket_expr).distinct().collect()]
        return list(range(self.count)) if None in bucket_ids else sorted(bucket_ids)

    def _is_hot(self) -> Column:
        return isin_ids(f"xxhash64({self.keys[0]})", self.hot)

    def _of(self, key_hash: Column) -> Column:
        return pmod(key_hash, lit(self.count))
