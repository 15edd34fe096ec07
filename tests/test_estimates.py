"""Test that approximate aggregations stay within their documented error bounds."""

import numpy as np
from pyspark.sql.functions import col, explode, lit, when
from kinrec.jobs import summaries
from kinrec.operators import sketches
from tests.support import assert_rows_equal, at, collect_rows, table


def test_reach_counts_distinct_users_across_overlapping_loads(spark, store):
    catalog = table(
        spark,
        "item_catalog",
        [(1, None, "toys", None, None), (2, None, None, None, None)],
    )
    for start_id, end_id, minute in (
        (0, 30_000, 0),
        (20_000, 40_000, 31 * 1440 - 1),
        (35_000, 50_000, 31 * 1440),
    ):
        visits = spark.range(start_id, end_id).select(
            col("id").alias("user_id"),
            explode(lit([1, 2, 3])).alias("item_id"),
            lit(at(minute)).alias("visit_ts"),
        )
        summaries.publish_category_reach(visits, catalog, store)
    reach = {
        period: count for _, period, count in collect_rows(store.read(summaries.REACH))
    }
    expected = {"2025-01": 40_000, "2025-02": 15_000, "all": 50_000}
    assert reach.keys() == expected.keys() and all(
        abs(reach[period] / expected[period] - 1) < 0.05 for period in expected
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    user_id = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 600 == 1, -2)
        .when(row_id % 1500 == 2, -3)
        .otherwise(row_id)
    )
    ratings = spark.range(60_000, numPartitions=5).select(
        user_id.alias("user_id"), row_id.alias("item_id")
    )
    assert_rows_equal(
        sketches.heavy_hitters(ratings), [("user", -1, 20_000), ("user", -2, 100)]
    )
