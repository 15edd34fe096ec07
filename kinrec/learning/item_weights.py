"""Learn neighbour weights by regression instead of using cosine similarity (SLIM with feature selection)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    flatten,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
)

from kinrec.functions.numeric import rounded
from kinrec.learning.ridge import solve_ridge
from kinrec.operators import vectors
from kinrec.operators.pairing import PAIR, side, turn
from kinrec.operators.ratings import max_scores
from kinrec.operators.skew import skew_safe_join
from kinrec.operators.vectors import (
    balanced_products,
    dot_products,
    pack_vectors,
    vector_cells,
)
from kinrec.params import ITEMS
from kinrec.sources.scratch import materialize

MAX_MATRIX_SIZE = 2**20


def learn_item_weights(
    kept: DataFrame, model: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Fit a ridge regression of each item's scores on its neighbours' and return ``(id, neighbor_id, learned_weight)``.

    Each regression needs only the Gram matrix of the item and its bounded neighbour list. Short vectors are joined to
    every list that references them and multiplied locally. Lists containing a long vector use pairwise dot products
    instead, so a popular item's ratings are never collected in a single task.
    """
    cells = materialize(vector_cells(max_scores(kept), ITEMS, assume_unique=True))
    targets = model.where(col("rank") == 1).select("id", lit(0), "id")
    variables = (
        model.select("id", "rank", "neighbor_id")
        .union(targets)
        .toDF("owner", "rank", "id")
    )

    packed_vectors = pack_vectors(cells)
    is_large = (F.max("size") > vectors.MAX_PACKED_CELLS) | (
        count("*") * F.sum("size") > MAX_MATRIX_SIZE
    )
    size_flags = (
        skew_safe_join(variables, packed_vectors.select("id", "size"), "id")
        .groupBy("owner")
        .agg(is_large.alias("large"))
    )
    large_lists = materialize(size_flags.where("large").select("owner"))
    moments = _moments_by_list(
        variables.join(large_lists, "owner", "left_anti"), packed_vectors
    )
    if not large_lists.isEmpty():
        moments = moments.union(
            _moments_by_pair(
                variables.join(large_lists, "owner", "left_semi"), cells, packed_vectors
            )
        )

    solution = solve_ridge(col("moments"), lit(penalty))
    weights = moments.select("id", posexplode(solution).alias("place", "fitted"))
    fitted_model = model.join(
        weights.withColumn("rank", col("place") + 1), ["id", "rank"]
    )
    return fitted_model.select(
        "id", "neighbor_id", rounded("fitted").alias("learned_weight")
    )


def _moments_by_list(variables: DataFrame, packed_vectors: DataFrame) -> DataFrame:
    def compute_gram_triangle(
        sizes: np.ndarray, features: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        user_ids, column_indices = np.unique(features, return_inverse=True)
        matrix = np.zeros((len(sizes), len(user_ids)))
        matrix[np.repeat(np.arange(len(sizes)), sizes), column_indices] = values
        return (matrix @ matrix.T)[np.tri(len(sizes), dtype=bool)]

    @pandas_udf("array<double>")
    def compute_moments(
        sizes: pd.Series, features: pd.Series, values: pd.Series
    ) -> pd.Series:
        return pd.Series(
            list(map(compute_gram_triangle, sizes, features, values)), dtype=object
        )

    member_vectors = skew_safe_join(
        variables, packed_vectors.drop("scores"), "id", "left"
    ).fillna(0, ["size"])
    sorted_members = sort_array(
        collect_list(struct("rank", "size", "features", "values"))
    )
    vector_lists = member_vectors.groupBy(col("owner").alias("id")).agg(
        sorted_members.alias("members")
    )
    flat_arrays = (
        flatten(array_compact(f"members.{name}")) for name in ("features", "values")
    )
    return vector_lists.select(
        "id", compute_moments("members.size", *flat_arrays).alias("moments")
    )


def _moments_by_pair(
    variables: DataFrame, cells: DataFrame, packed_vectors: DataFrame
) -> DataFrame:
    all_pairs = side(variables, "a", ["owner"]).join(
        side(variables, "b", ["owner"]), "owner"
    )
    lower_triangle = all_pairs.where(col("rank_a") >= col("rank_b"))
    lower_triangle = materialize(
        turn(
            lower_triangle,
            col("id_a") <= col("id_b"),
            ["id"],
            ["owner", "rank_a", "rank_b"],
        )
    )
    pair_products = dot_products(
        balanced_products(
            lower_triangle.select(*PAIR).distinct(), cells, packed_vectors
        )
    )
    gram_entries = skew_safe_join(lower_triangle, pair_products, PAIR, "left").fillna(
        0.0, ["dot"]
    )

    packed_gram = sort_array(collect_list(struct("rank_a", "rank_b", "dot")))["dot"]
    return gram_entries.groupBy(col("owner").alias("id")).agg(
        packed_gram.alias("moments")
    )
