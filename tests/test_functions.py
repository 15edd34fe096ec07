import math

from kinrec.functions import numeric
from tests.support import collect_rows


def test_rounds_half_away_from_zero_and_handles_large_values(spark):
    df = spark.createDataFrame(
        [(1 / 1024,), (-1 / 1024,), (0.1 + 0.2,), (-1e-12,), (3e38,)], "x double"
    )
    positive_tie, negative_tie, inexact_sum, tiny, huge = (
        value for (value,) in collect_rows(df.select(numeric.rounded("x")))
    )
    assert (positive_tie, negative_tie, inexact_sum) == (0.000976563, -0.000976563, 0.3)
    assert math.copysign(1, tiny) == 1 and math.isclose(huge, 3e38)


def test_nan_never_meets_threshold(spark):
    df = spark.createDataFrame([(math.nan,), (0.4 - 1e-12,), (0.5,)], "x double")
    actual = df.select(
        numeric.meets_threshold("x", 0.4).alias("loose"),
        numeric.meets_threshold("x", 0.4, strict=True),
    )
    assert collect_rows(actual) == [(False, False), (True, False), (True, True)]
