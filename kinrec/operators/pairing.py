"""Pairwise aggregation over the features that two sparse vectors share, used by all similarity measures.

A vector is a set of cells ``(id, feature, ...)``, one per feature. The vectors that contain a feature form its group:
for the item model, the items that one user rated; for the user model, the raters of one item.

* A **small group** has at most ``CROWD_SIZE`` members, so generating all its pairs has a bounded cost per cell. Each
  member receives its partners as arrays and aggregates its own pairs locally. Individual pairs are shuffled only
  after weak pairs have been filtered out. Large workloads run in waves (sequential batches) to limit disk usage.
* A **large group** (``crowded``) is never collected or expanded into all pairs. Each measure uses its own threshold
  to prune losslessly to a few candidate pairs, and ``join_shared_cells`` fetches the cells for those pairs only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kinrec.operators.skew import (
    skew_safe_join,
    salted_join,
    bitmap_filter_join,
    task_count,
)
from kinrec.operators.waves import WavePredicate, run_in_waves, wave_count
from kinrec.sources.scratch import is_materialized, materialize, release

CROWD_SIZE = 1_000
CELLS_PER_SHARD = 10_000
PRODUCTS_PER_TASK = 250_000
# Cap on tasks beyond what the input needs. Once it is reached, tasks grow instead, up to MAX_PRODUCTS_PER_TASK.
MAX_EXTRA_TASKS = 1_000
MAX_PRODUCTS_PER_TASK = 20_000_000

PAIR = ["id_a", "id_b"]
# The vector that sorts first by these columns owns the pair and is its side a, so long vectors own very few pairs.
PRECEDENCE = ("passive", "size", "id")


@dataclass(frozen=True)
class FeatureGroups:
    """Cells split by group size. Each cell includes its vector's ``size``, ``passive`` flag and totals.

    Attributes:
        small: the cells of small groups.
        crowded: the cells of large groups with the group size as ``crowd``, or None if there are no large groups.
        vectors: one row per ``id`` with its totals.
        products: the estimated number of cell pairs in the small groups.
        known: precomputed small-group sums for vectors whose cells are therefore omitted from ``small``.
    """

    small: DataFrame
    crowded: DataFrame | None
    vectors: DataFrame
    products: float
    known: DataFrame | None = None

    @property
    def tasks(self) -> int:
        """The number of tasks to use for aggregating the small-group pairs."""
        num_tasks = min(
            int(self.products / PRODUCTS_PER_TASK),
            task_count(self.small) + MAX_EXTRA_TASKS,
        )
        parallelism = self.small.sparkSession.sparkContext.defaultParallelism
        return max(num_tasks, int(self.products / MAX_PRODUCTS_PER_TASK), parallelism)


def split_groups(
    cells: DataFrame, active_ids: DataFrame | None = None, **vector_aggs: Column
) -> FeatureGroups:
    """Split cells into small and large feature groups. ``vector_aggs`` are computed over each whole vector.

    If ``active_ids``, a table of distinct ``id`` values, is given, all other vectors are passive: two passive vectors
    are never paired, and groups with only passive members are dropped.
    """
    if active_ids is None:
        cells = cells if is_materialized(cells) else materialize(cells)
        flagged_cells = cells.withColumn("passive", lit(False))
    else:
        group_cells = bitmap_filter_join(
            cells, bitmap_filter_join(cells, active_ids, "id"), "feature"
        )
        active_cells = bitmap_filter_join(group_cells, active_ids, "id").withColumn(
            "passive", lit(False)
        )
        flagged_cells = materialize(
            active_cells.union(
                bitmap_filter_join(
                    group_cells, active_ids, "id", "left_anti"
                ).withColumn("passive", lit(True))
            )
        )

    group_sizes, num_products, max_group_size = compute_group_stats(flagged_cells)

    # These totals later become grouping keys for pairs. Materialize them so that a floating-point sum cannot change
    # when another plan or a task retry adds the values in a different order.
    vectors = materialize(
        cells.groupBy("id").agg(count("*").alias("size"), *alias_columns(vector_aggs))
    )
    enriched_cells = salted_join(flagged_cells, vectors, "id", "size")
    if max_group_size <= CROWD_SIZE:
        return FeatureGroups(enriched_cells, None, vectors, num_products)
    large_groups = materialize(group_sizes.filter(col("crowd") > CROWD_SIZE))
    small_group_cells = skew_safe_join(
        enriched_cells, large_groups, "feature", "left_anti"
    )
    large_group_cells = salted_join(
        bitmap_filter_join(flagged_cells, large_groups, "feature"),
        vectors,
        "id",
        "size",
    )
    return FeatureGroups(
        small_group_cells,
        salted_join(large_group_cells, large_groups, "feature", "crowd"),
        vectors,
        num_products,
    )


def compute_group_stats(cells: DataFrame) -> tuple[DataFrame, float, int]:
    """Return group sizes as ``(feature, crowd)``, the estimated cell pairs in small groups, and the largest size."""
    group_sizes = cells.groupBy("feature").agg(
        count("*").alias("crowd"), count_if(~col("passive")).alias("active")
    )
    pair_count = when(
        col("crowd") <= CROWD_SIZE, col("active") * (col("crowd") - col("active") / 2)
    )
    num_products, max_group_size = (
        value or 0
        for value in group_sizes.agg(F.sum(pair_count), F.max("crowd")).first()
    )
    return group_sizes.drop("active"), num_products, max_group_size


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column in a mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def side(
    df: DataFrame, suffix: str, shared_cols: Sequence[str] = ("feature",)
) -> DataFrame:
    """Prepare one side of a pair by adding the suffix ``_a`` or ``_b`` to all columns except ``shared_cols``."""
    return df.toDF(
        *(name if name in shared_cols else f"{name}_{suffix}" for name in df.columns)
    )


def join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join both ids of each pair to a lookup table with one row per ``id``."""
    return skew_safe_join(
        skew_safe_join(pairs, side(attributes, "a"), "id_a"),
        side(attributes, "b"),
        "id_b",
    )


def orient_pairs_by_owner(
    pairs: DataFrame, value_cols: Sequence[str], shared_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop pairs of two passive vectors and put the owner on side a, keeping both sides' ``id`` and ``value_cols``."""
    key_a, key_b = (
        struct(*(col(f"{name}_{suffix}").alias(name) for name in PRECEDENCE))
        for suffix in "ab"
    )
    return turn(
        pairs.filter(~(col("passive_a") & col("passive_b"))),
        key_a < key_b,
        ["id", *value_cols],
        shared_cols,
    )


def turn(
    pairs: DataFrame,
    is_ordered: Column,
    swap_cols: Sequence[str],
    shared_cols: Sequence[str] = (),
) -> DataFrame:
    """Swap the ``_a`` and ``_b`` values of ``swap_cols`` in rows where ``is_ordered`` is false."""
    columns = [
        when(is_ordered, col(f"{name}_{suffix}"))
        .otherwise(col(f"{name}_{other_suffix}"))
        .alias(f"{name}_{suffix}")
        for name in swap_cols
        for suffix, other_suffix in ("ab", "ba")
    ]
    return pairs.select(*columns, *shared_cols)


def largest_group_first_window() -> WindowSpec:
    """Return a cumulative window over each vector's large-group cells, ordered the same way for all vectors.

    Each of these cells belongs to a group larger than ``CROWD_SIZE``, so no vector holds more than a tiny share of them.
    """
    window = Window.partitionBy("id").orderBy(desc("crowd"), "feature")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def shard_column(size: str) -> Column:
    """Return a cell's ``shard`` within a vector of ``size`` cells, or null if the vector is not sharded."""
    num_shards = ceil(col(size) / CELLS_PER_SHARD)
    return when(num_shards > 1, pmod(xxhash64("feature"), num_shards)).alias("shard")


def small_group_sums(
    small_group_cells: DataFrame,
    value_cols: Sequence[str],
    tasks: int,
    aggregate_fn: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Apply ``aggregate_fn`` to all partner lists. Each call receives complete shards and its share of ``tasks``."""
    member = struct(*dict.fromkeys([*PRECEDENCE, *value_cols]))
    field_arrays = [
        col("members")[name].alias(name)
        for name in dict.fromkeys(["id", *value_cols, "size"])
    ]
    group_arrays = (
        small_group_cells.repartition(task_count(small_group_cells), "feature")
        .groupBy("feature")
        .agg(
            sort_array(collect_list(member)).alias("members"),
            count_if(~col("passive")).alias("active"),
        )
        .select("feature", "active", *field_arrays)
    )
    num_waves = wave_count(tasks * PRODUCTS_PER_TASK)
    if num_waves > 1:
        group_arrays = materialize(group_arrays)
        tasks = max(
            tasks // num_waves,
            small_group_cells.sparkSession.sparkContext.defaultParallelism,
        )

    def aggregate_wave(in_wave: WavePredicate) -> DataFrame:
        return aggregate_fn(
            build_partner_lists(group_arrays, value_cols).filter(
                in_wave("id_a", "shard")
            ),
            tasks,
        )

    sums = run_in_waves(aggregate_wave, num_waves)
    release(group_arrays)
    return sums


def build_partner_lists(groups: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Explode collected groups to one row per owner cell: its values as ``*_a`` and its partners' as arrays ``*_b``.

    Vectors with more than ``CELLS_PER_SHARD`` cells are sharded by feature. The others have a null
    ``shard``, which means that sums over their lists are complete.
    """
    names = ["id", *value_cols]
    owner_sizes = F.slice("size", 1, least(col("active").cast("int"), F.size("id") - 1))
    position = col("position")
    return groups.select(
        "feature", *names, posexplode(owner_sizes).alias("position", "owner_size")
    ).select(
        shard_column("owner_size"),
        *(col(name)[position].alias(f"{name}_a") for name in names),
        *(
            F.slice(name, position + 2, F.size(name)).alias(f"{name}_b")
            for name in names
        ),
    )


def sum_by_pair(
    partner_lists: DataFrame,
    tasks: int,
    vector_cols: Sequence[str],
    terms: dict[str, Column],
) -> DataFrame:
    """Sum ``terms`` per pair and shard of ``build_partner_lists`` output, keeping the per-vector ``vector_cols``.

    The lists are repartitioned by owner before they are exploded, so the aggregation needs no additional shuffle.
    """
    array_cols = [
        name for name in partner_lists.columns if name.endswith("_b") and name != "id_b"
    ]
    passthrough_cols = [name for name in partner_lists.columns if name != "id_b"]
    pairs = (
        partner_lists.repartition(tasks, "id_a", "shard")
        .select(*passthrough_cols, posexplode("id_b").alias("position", "id_b"))
        .withColumns({name: col(name)[col("position")] for name in array_cols})
    )
    sum_exprs = [F.sum(term).alias(name) for name, term in terms.items()]
    return pairs.groupBy(*PAIR, "shard", *pair_column_names(vector_cols)).agg(
        *sum_exprs
    )


def pair_column_names(names: Sequence[str]) -> list[str]:
    """Return ``x_a`` and ``x_b`` for each name ``x``."""
    return [f"{name}_{suffix}" for name in names for suffix in "ab"]


def join_shared_cells(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per pair and shared feature, with the two cells as ``*_a`` and ``*_b``.

    The cost per pair is proportional to the length of side a, so put the shorter vector there.
    """
    return skew_safe_join(
        skew_safe_join(pairs, side(cells, "a"), "id_a"),
        side(cells, "b"),
        ["id_b", "feature"],
    )
