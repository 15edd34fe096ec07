"""Test fitted models against closed-form solutions and check their accuracy on held-out data."""

import numpy as np
import pyarrow as pa
import pytest
from kinrec.learning import reranker
from kinrec.plans.ratings import user_category_affinity
from kinrec.sources.tables import read_table


def create_vectors_df(spark, matrix: np.ndarray, id_col: str = "id"):
    return spark.createDataFrame(
        pa.table({id_col: np.arange(len(matrix)), "vector": list(matrix)})
    )


def test_auc_counts_ties_as_half(spark):
    rows = [
        (1, item, *example)
        for item, example in enumerate(
            [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), (0, 0.95)]
        )
    ]
    examples = spark.createDataFrame(
        rows, "user_id long, item_id long, label int, score double"
    )
    assert reranker.area_under_roc(examples, "score") == pytest.approx(3.5 / 6)
    assert reranker.area_under_roc(examples.filter("label = 0"), "score") is None
