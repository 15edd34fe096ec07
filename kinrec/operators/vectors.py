"""Sparse vectors built from the rows or columns of the rating matrix, and cosine similarity for given pairs.

Repeated ratings of an item by the same user are aggregated into one cell. All of them contribute to the squared norm,
but a pair of cells contributes each *distinct* product of their scores to the dot product only once. With conflicting
scores, a cosine can therefore exceed 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    flatten,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from kinrec.functions.numeric import array_sum
from kinrec.operators.pairing import PAIR, join_shared_cells, turn, join_pair_attributes
from kinrec.operators.skew import (
    bitmap_filter_join,
    repartition_small_input,
    task_count,
)
from kinrec.params import Axis
from kinrec.sources.scratch import materialize, supersede

MAX_PACKED_CELLS = 1_000


def vector_keys(axis: Axis) -> list[Column]:
    """Return the two id columns of a rating, aliased as ``id`` and ``feature``."""
    return [col(axis.id_col).alias("id"), col(axis.feature_col).alias("feature")]


def vector_cells(
    ratings: DataFrame, axis: Axis, assume_unique: bool = False
) -> DataFrame:
    """Aggregate ratings into one ``(id, feature, value, scores, cell_sq)`` row per user and item.

    ``value`` is the sum of the cell's distinct scores, ``scores`` lists them if there are several, and ``cell_sq``
    sums the squared scores of all its rows. Set ``assume_unique`` to skip the shuffle if (user, item) is a unique key.
    """
    score = col("score")
    rows = ratings.select(*vector_keys(axis), score)
    if assume_unique:
        cells = rows.select(
            "id", "feature", score, lit(None).cast("array<double>"), score * score
        )
    else:
        grouped = repartition_small_input(rows, ["id", "feature"]).groupBy(
            "id", "feature"
        )
        scores = sort_array(collect_set(score + 0.0))
        cells = grouped.agg(
            array_sum(scores), when(F.size(scores) > 1, scores), F.sum(score * score)
        )
    return cells.toDF("id", "feature", "value", "scores", "cell_sq")


def sq_norms(cells: DataFrame) -> DataFrame:
    """Return the squared norm of each vector as ``(id, sq)``."""
    return cells.groupBy("id").agg(F.sum("cell_sq").alias("sq"))


def distinct_products(scores_a: Column, scores_b: Column) -> Column:
    """Return the distinct pairwise products of two score arrays."""
    return array_distinct(
        flatten(
            transform(scores_a, lambda a: transform(scores_b, lambda b: a * b + 0.0))
        )
    )


def cell_product(
    value_a: Column, scores_a: Column, value_b: Column, scores_b: Column
) -> Column:
    """Return the dot product term for two cells. Products need deduplicating only if both have multiple scores."""
    both_multi_score = scores_a.isNotNull() & scores_b.isNotNull()
    return when(
        both_multi_score, array_sum(distinct_products(scores_a, scores_b))
    ).otherwise(value_a * value_b)


def pair_products(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Expand distinct ``(id_a, id_b)`` pairs to one row per shared ``feature``, with its ``product`` term.

    The cost per pair is proportional to the number of cells in vector a.
    """
    product = cell_product(
        col("value_a"), col("scores_a"), col("value_b"), col("scores_b")
    )
    shared = join_shared_cells(pairs, cells.select("id", "feature", "value", "scores"))
    return shared.select(*pairs.columns, "feature", product.alias("product"))


def pack_vectors(cells: DataFrame) -> DataFrame:
    """Pack each vector into one ``(id, size, features, values, scores)`` row and materialise the result.

    The arrays are null for vectors with more than ``MAX_PACKED_CELLS`` cells.
    """
    size = count("*").alias("size")
    oversized = materialize(
        cells.groupBy("id").agg(size).filter(col("size") > MAX_PACKED_CELLS)
    )
    entries = collect_list(struct("feature", "value", "scores"))
    arrays = (
        entries["feature"].alias("features"),
        entries["value"].alias("values"),
        entries["scores"].alias("scores"),
    )
    # Repartition first: plain rows are cheaper to shuffle than the partial aggregate's mostly single-element lists.
    packable_cells = bitmap_filter_join(
        cells, oversized, "id", "left_anti"
    ).repartition(task_count(cells), "id")
    packs = packable_cells.groupBy("id").agg(size, *arrays)
    return supersede(oversized, packs.unionByName(oversized, allowMissingColumns=True))


def balanced_products(
    pairs: DataFrame, cells: DataFrame, packs: DataFrame | None = None
) -> DataFrame:
    """Compute ``pair_products`` for pairs with ``id_a <= id_b``, driving each join from the shorter vector.

    Short vectors are joined as packed arrays, with one row per pair, and long ones are joined by cell. Pass the
    output of ``pack_vectors`` as ``packs`` to reuse it across calls.
    """
    packs = pack_vectors(cells) if packs is None else packs
    both_packed = greatest("size_a", "size_b") <= MAX_PACKED_CELLS
    pairs_with_sizes = join_pair_attributes(
        pairs, packs.select("id", "size")
    ).withColumn("fit", both_packed)
    shorter_first = turn(
        pairs_with_sizes, col("size_a") <= col("size_b"), ["id"], ["fit"]
    )
    if packs.filter(col("size") > MAX_PACKED_CELLS).isEmpty():
        products = _packed_products(shorter_first, packs)
    else:
        shorter_first = materialize(shorter_first)
        oversized_pairs = (
            shorter_first.filter("NOT fit")
            .select(*PAIR)
            .repartition(task_count(cells), *PAIR)
        )
        products = _packed_products(shorter_first.filter("fit"), packs).union(
            pair_products(oversized_pairs, cells)
        )
    return turn(products, col("id_a") <= col("id_b"), ["id"], ["feature", "product"])


def _packed_products(pairs: DataFrame, packs: DataFrame) -> DataFrame:
    joined = join_pair_attributes(pairs.select(*PAIR), packs.drop("size"))
    shared = joined.withColumn(
        "feature", explode_outer(array_intersect("features_b", "features_a"))
    )
    positions = {
        f"place_{suffix}": array_position(f"features_{suffix}", col("feature")) - 1
        for suffix in "ab"
    }
    operands = (
        col(f"{name}_{suffix}")[col(f"place_{suffix}")]
        for suffix in "ab"
        for name in ("values", "scores")
    )
    shared = shared.filter(col("feature").isNotNull()).withColumns(positions)
    return shared.select(*PAIR, "feature", cell_product(*operands).alias("product"))


def dot_products(products: DataFrame) -> DataFrame:
    """Aggregate ``pair_products`` to one row per pair, with ``n_shared`` and ``dot``."""
    keys = [name for name in products.columns if name not in ("feature", "product")]
    return products.groupBy(*keys).agg(
        count("*").alias("n_shared"), F.sum("product").alias("dot")
    )


def cosine_from_dot(dot: Column | str) -> Column:
    """Return the cosine from a dot product and the squared norms ``sq_a`` and ``sq_b``, or null if either is zero."""
    return try_divide(dot, sqrt(col("sq_a") * col("sq_b")))


def with_cosine_similarity(dots: DataFrame, norms: DataFrame) -> DataFrame:
    """Add ``sq_a``, ``sq_b`` and ``similarity`` to dot products. Pairs with a zero norm are dropped."""
    return join_pair_attributes(dots, norms.filter(col("sq") > 0)).withColumn(
        "similarity", cosine_from_dot("dot")
    )
