"""Distributed exact similarity search within groups of any size.

A *member* is one row per vector and group, with these columns:

==================  ===================================================================================================
``group, id, sq``   the group key, the vector id and the vector's squared norm
``point, query``    dense arrays of equal length and norm, such that ``query_a . point_b`` is an upper bound on the
                    cosine of any two members that share no cell beyond their first ``n_bounded``; such a pair is
                    reported by this group
``cells``           ``(feature, value, scores)`` in an order common to all vectors, or null if too many to store inline
``clan``            exclusion key: two members with the same non-zero value are never paired
``depth``           the number of neighbors the vector needs in a top-k search; 0 means it is only a target
==================  ===================================================================================================

Each member acts as both a query and a target. A small group forms a single *tile* of targets. A large group is
partitioned into tiles of similar norm and direction, and a query is routed only to tiles whose cone bound reaches its
threshold (``bar``). Each task prunes by cone bounds again (``kinrec.operators.tile_search``) and emits only pairs that
actually reach the threshold.

A top-k search processes a large group in rounds: a random sample the size of one tile, then ``ROUND_GROWTH`` times as
many targets, and so on. Each round sets the thresholds for the next, which on average only ``ROUND_GROWTH`` times k
targets exceed, regardless of the data. The number of rounds and the total number of tiles a query visits therefore
grow logarithmically with group size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    bit_get,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    percentile_approx,
    pmod,
    rint,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    spark_partition_id,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructType

from kinrec.functions.numeric import dot, rounded
from kinrec.operators.pairing import PAIR, join_pair_attributes
from kinrec.operators.ranking import with_global_row_number
from kinrec.operators.skew import (
    skew_safe_join,
    repartition_by_range,
    salted_join,
    task_count,
    with_group_totals,
)
from kinrec.operators.tile_search import (
    RESULT_SCHEMA,
    QUANTIZATION_SCALE,
    choose_tiles,
    search_tile,
)
from kinrec.operators.vectors import cosine_from_dot
from kinrec.session import prepare_workers
from kinrec.sources.scratch import materialize, release, supersede

# Per-task budget of coordinates and cells for the targets, and the upper limit for the queries.
NUMBERS_PER_TILE = 2**21
MIN_NUMBERS_PER_STRIP = 2**14
ROUND_GROWTH = 16
LENGTH_BANDS, CURVE_BITS = 7, 12


@dataclass(frozen=True)
class SearchParams:
    """Options that control which pairs a search returns.

    Attributes:
        top_k: keep only pairs in the top k of either side, ranked by rounded score, then smaller id. None keeps all.
        damping: a pair's score is its cosine times ``n_shared / (n_shared + damping)``. Requires a positive minimum
            score.
        apart: a column of the cells that is constant per vector. Pairs with the same value in it may be skipped.
    """

    top_k: int | None = None
    damping: float = 0.0
    apart: str | None = None


def search_members(
    members: DataFrame,
    min_score: float,
    search: SearchParams,
    score_pairs: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``(id_a, id_b, sq_a, sq_b, n_shared, dot, level, depth)`` for member pairs scoring at least ``min_score``.

    Without ``top_k``, each pair appears once. With it, each ``id_a`` gets its top ``depth`` neighbors with a ``rank``.
    ``score_pairs`` adds ``n_shared`` and ``dot`` to distinct pairs, and is needed only if some members have null cells.
    """
    if members.schema["id"].dataType != LongType():
        return _search_with_surrogate_ids(members, min_score, search, score_pairs)
    members, dimensions, all_have_cells = _prepare_members(members, min_score)
    loads = _estimate_query_loads(members, "group")
    n_groups, max_load = loads.agg(count("*"), F.max("load")).first()
    if (max_load or 0) > NUMBERS_PER_TILE:
        members = materialize(
            _with_rounds(
                salted_join(members, loads.drop("strips"), "group", "n"), search.top_k
            )
        )
        last_round = members.agg(F.max("round")).first()[0]
        loads = _estimate_query_loads(members.where("depth > 0"), "group")
    else:
        members = members.withColumns({"round": lit(0), "last_round": lit(0)})
        last_round = 0

    search_fn = partial(search_tile, top_k=search.top_k, damping=search.damping)
    schema = from_arrow_schema(RESULT_SCHEMA)
    results = None
    for round_index in range(last_round + 1):
        queries = members.where((col("last_round") >= round_index) & (col("depth") > 0))
        queries = _with_thresholds(
            queries, results if search.top_k else None, min_score
        )
        queries = queries.drop("point", "round", "last_round").withColumnRenamed(
            "query", "direction"
        )
        targets = members.where(col("round") == round_index)
        targets = targets.drop("query", "round", "last_round").withColumnRenamed(
            "point", "direction"
        )
        if round_index == 0:
            matches = _apply_to_cogroups(
                queries, targets, "group", search_fn, schema, loads
            )
            to_release = []
        else:
            tiles = _assign_tiles(targets)
            routed_schema = queries.withColumn("tile", col("id")).schema
            routed = _apply_to_cogroups(
                queries,
                _tile_cones(tiles, dimensions),
                "group",
                choose_tiles,
                routed_schema,
                loads,
            )
            routed = materialize(routed)
            matches = _apply_to_cogroups(
                routed,
                tiles,
                "tile",
                search_fn,
                schema,
                _estimate_query_loads(routed, "tile"),
            )
            to_release = [tiles, routed, results]
        matches = (
            matches
            if all_have_cells
            else _score_deferred_pairs(
                materialize(matches), score_pairs, search.damping
            )
        )
        results = matches if results is None else matches.unionByName(results)
        results = results if all_have_cells else results.dropDuplicates(PAIR)
        if search.top_k:
            already_ranked = round_index == 0 and n_groups == 1 and all_have_cells
            results = materialize(
                results if already_ranked else _merge_top_k_lists(results)
            )
            release(*to_release)
    return results


def get_top_k_thresholds(results: DataFrame) -> DataFrame:
    """Return ``(id, bar)``: the score of the last neighbor in each full top-k list from ``search_members``."""
    return results.where("rank = depth").select(
        col("id_a").alias("id"), (col("level") / QUANTIZATION_SCALE).alias("bar")
    )


def _search_with_surrogate_ids(
    members: DataFrame,
    min_score: float,
    search: SearchParams,
    score_pairs: Callable[[DataFrame], DataFrame] | None,
) -> DataFrame:
    """Run ``search_members`` on ids of any other orderable type by mapping them to order-preserving surrogate ids."""
    members = materialize(members.withColumnRenamed("id", "name"))
    surrogate_cols = ["number_a", "number_b"]
    id_mapping = with_global_row_number(
        members.select("name").distinct(), ["name"], "id"
    )

    def restore_ids(pairs: DataFrame) -> DataFrame:
        return join_pair_attributes(pairs, id_mapping).withColumnsRenamed(
            dict(zip([*PAIR, "name_a", "name_b"], [*surrogate_cols, *PAIR]))
        )

    def score_surrogate_pairs(pairs: DataFrame) -> DataFrame:
        return (
            score_pairs(restore_ids(pairs))
            .drop(*PAIR)
            .withColumnsRenamed(dict(zip(surrogate_cols, PAIR)))
        )

    return restore_ids(
        search_members(
            skew_safe_join(members, id_mapping, "name").drop("name"),
            min_score,
            search,
            score_surrogate_pairs,
        )
    ).drop(*surrogate_cols)


def _prepare_members(
    members: DataFrame, min_score: float
) -> tuple[DataFrame, int, bool]:
    """Normalize ``point`` and ``query``, and drop members that cannot reach ``min_score``.

    Returns the remaining members, the number of dimensions, and whether all members have their cells inline.
    """

    def normalize(name: str) -> Column:
        return transform(
            name, lambda value: coalesce(try_divide(value, col("length")), lit(0.0))
        )

    weight = size("point") + coalesce(array_size("cells"), lit(0))
    members = members.withColumns(
        {"length": sqrt(dot("point", "point")), "weight": weight}
    )
    members = materialize(
        members.withColumns({name: normalize(name) for name in ("point", "query")})
    )
    stats = (
        F.max("length"),
        F.max(size("point")),
        count_if(col("weight") == size("point")),
    )
    max_norm, dimensions, n_without_cells = (
        value or 0 for value in members.agg(*stats).first()
    )
    return (
        members.where(col("length") * max_norm >= min_score),
        dimensions,
        not n_without_cells,
    )


def _estimate_query_loads(queries: DataFrame, on: str) -> DataFrame:
    """Return, per key, the query count ``n``, the total ``load`` and the number of query shards, ``strips``."""
    loads = materialize(
        queries.groupBy(on).agg(count("*").alias("n"), F.sum("weight").alias("load"))
    )
    load_per_core = (
        loads.agg(F.sum("load")).first()[0] or 0
    ) / queries.sparkSession.sparkContext.defaultParallelism
    shard_size = min(
        max(math.ceil(load_per_core), MIN_NUMBERS_PER_STRIP), NUMBERS_PER_TILE
    )
    return loads.withColumn("strips", ceil(col("load") / shard_size))


def _merge_top_k_lists(results: DataFrame) -> DataFrame:
    rank = row_number().over(Window.partitionBy("id_a").orderBy(desc("level"), "id_b"))
    return results.withColumn("rank", rank).where("rank <= depth")


def _with_rounds(members: DataFrame, top_k: int | None) -> DataFrame:
    """Add the ``round`` in which a member is a target and the ``last_round`` of its group. Round 0 is a single tile."""

    def get_round(fraction: Column) -> Column:
        n_tiles = greatest(fraction * col("load") / NUMBERS_PER_TILE, lit(1.0))
        return (
            ceil(log(float(ROUND_GROWTH), n_tiles))
            if top_k
            else (n_tiles > 1).cast("long")
        )

    sample_position = (
        shiftrightunsigned(xxhash64("id"), 11) / 2.0**53 if top_k else lit(1.0)
    )
    return members.withColumns(
        {"round": get_round(sample_position), "last_round": get_round(lit(1.0))}
    ).drop("n", "load")


def _with_thresholds(
    queries: DataFrame, results: DataFrame | None, min_score: float
) -> DataFrame:
    defaults = {"bar": min_score * QUANTIZATION_SCALE, "bar_id": 2**63 - 1}
    if results is None:
        return queries.withColumns(
            {name: lit(value) for name, value in defaults.items()}
        )
    thresholds = (
        results.where("rank = depth")
        .select("id_a", "level", "id_b")
        .toDF("id", *defaults)
    )
    return skew_safe_join(queries, thresholds, "id", "left").fillna(defaults)


def _assign_tiles(targets: DataFrame) -> DataFrame:
    """Add ``tile``: sort each group by norm band, Z-order of direction, norm and id, then split by cumulative weight.

    The bands are the top quarter of the points by norm, the top quarter of those, and so on. They concentrate the few
    points that most often rank highest in a small number of tiles.
    """
    percentiles = percentile_approx(
        "length", [1 - 0.25**power for power in range(1, LENGTH_BANDS)]
    )
    band = size(F.filter("cuts", lambda boundary: boundary > col("length")))
    quantized = transform(
        "direction", lambda value: floor((value + 1) * (2 ** (CURVE_BITS - 1) - 0.5))
    )

    def pack_bit_plane(bit: Column) -> Column:
        return aggregate(
            "curve", lit(0).cast("long"), lambda acc, x: acc * 2 + bit_get(x, bit)
        )

    z_order = transform(sequence(lit(CURVE_BITS - 1), lit(0)), pack_bit_plane)
    sort_cols = ["group", "band", "curve", "shortness", "id"]
    keyed = with_group_totals(targets, "group", "n", cuts=percentiles).withColumn(
        "curve", quantized
    )
    keyed = materialize(
        keyed.withColumns(
            {"band": band, "curve": z_order, "shortness": -col("length")}
        ).drop("cuts")
    )
    partitioned = repartition_by_range(keyed, sort_cols).withColumn(
        "range", spark_partition_id()
    )
    cumulative_weight = (
        F.sum("weight").over(Window.partitionBy("range", "group").orderBy(*sort_cols))
        - 1
    )
    tile = xxhash64("group", "range", floor(cumulative_weight / NUMBERS_PER_TILE))
    return supersede(keyed, partitioned.select(*targets.columns, tile.alias("tile")))


def _tile_cones(tiles: DataFrame, dimensions: int) -> DataFrame:
    """Aggregate each tile into one target: its ``Cones`` row, with the lower corner stored as ``direction``."""

    def build_corner(agg_fn: Callable[[Column], Column]) -> Column:
        return array(*(agg_fn(col("direction")[n]) for n in range(dimensions)))

    return tiles.groupBy("group", "tile").agg(
        build_corner(F.min).alias("direction"),
        build_corner(F.max).alias("high"),
        F.max("length").alias("length"),
        F.min("id").alias("id"),
        when(F.min("clan") == F.max("clan"), F.min("clan")).otherwise(0).alias("clan"),
    )


def _apply_to_cogroups(
    queries: DataFrame,
    targets: DataFrame,
    on: str,
    function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: StructType,
    loads: DataFrame,
) -> DataFrame:
    """Apply ``function`` to each shard of a key's queries together with all its targets, which must fit in a task."""
    prepare_workers(queries.sparkSession)
    n_tasks = task_count(queries)
    n_shards = col("strips")
    query_rows = salted_join(queries, loads, on, "n").withColumn(
        "strip", pmod(F.hash("id"), n_shards)
    )
    target_rows = salted_join(targets, loads, on, "n").repartition(n_tasks, on, "id")
    target_rows = target_rows.withColumn(
        "strip", explode(sequence(lit(0), n_shards - 1))
    )
    rows = query_rows.withColumn("seeks", lit(True)).unionByName(
        target_rows.withColumn("seeks", lit(False)), True
    )
    task = pmod(F.hash(on) + col("strip"), lit(n_tasks)).cast("int")

    def process_cogroup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cogroup = pa.concat_batches(list(batches)).drop_columns(["task", "strip"])
        if 0 < cogroup["seeks"].true_count < len(cogroup):
            yield from function(cogroup)

    partitioned = (
        rows.drop("n", "load", "strips")
        .withColumn("task", task)
        .repartitionById(n_tasks, "task")
    )
    return partitioned.groupBy("task", on, "strip").applyInArrow(
        process_cogroup, schema
    )


def _score_deferred_pairs(
    matches: DataFrame, score_pairs: Callable[[DataFrame], DataFrame], damping: float
) -> DataFrame:
    """Compute exact scores for the pairs that tasks emitted based only on their upper bounds."""
    scored = score_pairs(
        matches.where("dot IS NULL").drop("n_shared", "dot", "level").distinct()
    )
    score = cosine_from_dot("dot") * (col("n_shared") / (col("n_shared") + damping))
    return matches.where("dot IS NOT NULL").unionByName(
        scored.withColumn("level", rint(rounded(score) * QUANTIZATION_SCALE))
    )
