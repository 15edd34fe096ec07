"""Iterative graph algorithms on the rating graph and on neighbour graphs.

Each iteration is a join and an aggregation, so high-degree nodes benefit from map-side combining. Lineage is truncated
by checkpointing the state to shared storage, which also allows recovery after an executor is lost. Models are read
repeatedly, so callers should materialise them first.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from kinrec.functions.numeric import rounded
from kinrec.operators.neighbors import symmetrize
from kinrec.operators.ranking import top_k_per_group
from kinrec.operators.ratings import RATING_KEY
from kinrec.operators.recommend import (
    distinct_sources,
    exclude_seen,
    expand_candidates,
    user_partition_count,
)
from kinrec.operators.skew import skew_safe_join, with_group_totals
from kinrec.sources.scratch import materialize, supersede

PASSES_PER_WRITE = 5
MAX_BROADCAST_NODES = 1_000_000


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], passes: int
) -> DataFrame:
    """Apply ``step`` a fixed number of times and materialise the result. ``step`` must read its input only once."""
    checkpoint = state.select("*")
    for iteration in range(1, passes + 1):
        state = step(state)
        if iteration % PASSES_PER_WRITE == 0 and iteration < passes:
            state = checkpoint = supersede(checkpoint, state)
    return supersede(checkpoint, state)


def k_core(cells: DataFrame, k: int = 10) -> DataFrame:
    """Return the largest subset of distinct ``(user_id, item_id)`` edges in which every node has degree >= ``k``.

    The cells are materialised once. Each iteration rewrites only the degrees: it prunes nodes with degree below ``k``
    and decrements their neighbours' degrees. Pruned nodes are broadcast when there are at most
    ``MAX_BROADCAST_NODES``, so the long tail of small iterations scans the cells without shuffling them.
    """
    cells = materialize(cells.select(*RATING_KEY))
    user_edges = cells.select(
        lit(True).alias("is_user"),
        col("user_id").alias("id"),
        col("item_id").alias("other"),
    )
    edges = user_edges.union(cells.select(lit(False), "item_id", "user_id"))
    node_key = ["is_user", "id"]
    is_below_k = col("degree") < k

    degrees = materialize(edges.groupBy(*node_key).agg(F.count("*").alias("degree")))
    while n_pruned := degrees.filter(is_below_k).count():
        pruned = degrees.filter(is_below_k).select(*node_key)
        pruned = broadcast(pruned) if n_pruned <= MAX_BROADCAST_NODES else pruned
        decrements = skew_safe_join(edges, pruned, node_key, "left_semi").select(
            ~col("is_user"), "other", lit(-1)
        )
        remaining = (
            degrees.filter(~is_below_k)
            .union(decrements)
            .groupBy(*node_key)
            .agg(F.sum("degree").alias("degree"))
        )
        degrees = supersede(degrees, remaining.filter(col("degree") > 0))

    users = degrees.filter(col("is_user")).select(col("id").alias("user_id"))
    items = degrees.filter(~col("is_user")).select(col("id").alias("item_id"))
    return skew_safe_join(
        skew_safe_join(cells, items, "item_id", "left_semi"),
        users,
        "user_id",
        "left_semi",
    )


def connected_components(model: DataFrame) -> DataFrame:
    """Return ``(id, component_id, size)``, labelling each component with its smallest id. Edge direction is ignored.

    Alternating large-star and small-star steps (Kiveris et al., "Connected components in MapReduce and beyond")
    reduce each component to a star in a logarithmic number of iterations, regardless of its diameter.
    """
    endpoints = greatest("id", "neighbor_id").alias("high"), least(
        "id", "neighbor_id"
    ).alias("low")
    edges = materialize(model.select(*endpoints).distinct())
    while not _is_star_forest(edges):
        edges = supersede(edges, _large_star(edges))
        edges = supersede(edges, _small_star(edges))
    members = edges.union(edges.select("low", "low").distinct()).toDF(
        "id", "component_id"
    )
    return with_group_totals(members, "component_id", "size").select(
        "id", "component_id", "size"
    )


def _min_neighbor(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among the node and its neighbours."""
    edges_with_min = skew_safe_join(
        edges, _min_neighbor(edges).toDF("low", "lowest"), "low", "left"
    )
    return edges_with_min.select(
        "high", coalesce("lowest", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    edges_with_min = skew_safe_join(edges, _min_neighbor(edges), "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges_with_min.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.select(
        posexplode(array("low", "high")).alias("is_high", "id")
    ).groupBy("id")
    return (
        nodes.agg(((F.max("is_high") == 1) & (F.count("*") > 1)).alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def normalize_edge_weights(model: DataFrame) -> DataFrame:
    """Return ``(id, neighbor_id, share)``, with each node's outgoing weights normalised to sum to 1."""
    share = col("weight") / F.sum("weight").over(Window.partitionBy("id"))
    return model.select("id", "neighbor_id", share.alias("share"))


def pagerank(model: DataFrame, passes: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank as ``(id, centrality)``. The scores have a mean of 1."""
    nodes = model.filter(col("rank") == 1).select("id")
    # Zero-weight self-loops keep nodes without incoming edges in the aggregation.
    edges = materialize(
        normalize_edge_weights(model).union(nodes.select("id", "id", lit(0.0)))
    )

    def step(scores: DataFrame) -> DataFrame:
        incoming_score = F.sum(col("share") * col("centrality"))
        by_target = edges.join(scores, "id").groupBy(col("neighbor_id").alias("id"))
        return by_target.agg(
            (1 - damping + damping * incoming_score).alias("centrality")
        )

    return iterate(nodes.withColumn("centrality", lit(1.0)), step, passes)


def label_communities(model: DataFrame, passes: int = 10) -> DataFrame:
    """Return ``(id, community_id, community_size)`` by synchronous label propagation; ties go to the smallest label."""
    edges = symmetrize(model.select("id", "neighbor_id").toDF("id_a", "id_b"))
    adjacency = materialize(edges.union(edges.select("id", "id")).distinct())

    def step(labels: DataFrame) -> DataFrame:
        votes = (
            skew_safe_join(adjacency, labels, "id")
            .groupBy(col("neighbor_id").alias("id"), "community_id")
            .count()
        )
        top_label = F.min(
            struct((-col("count")).alias("fewer"), "community_id")
        ).community_id
        return votes.groupBy("id").agg(top_label.alias("community_id"))

    labels = iterate(
        adjacency.filter(col("id") == col("neighbor_id")).toDF("id", "community_id"),
        step,
        passes,
    )
    return with_group_totals(labels, "community_id", "community_size").select(
        "id", "community_id", "community_size"
    )


def propagate_categories(model: DataFrame, catalog: DataFrame) -> DataFrame:
    """Infer ``(item_id, category, from_item_id, round_number)`` for each catalog item with a null category.

    In each iteration, an unlabelled item takes the category of its best-ranked labelled neighbour. Only the frontier
    (items labelled in the previous iteration) can contribute new labels, so only those items are joined.
    """
    uncategorized = catalog.filter(col("category").isNull()).select("item_id")
    edges = model.select(
        col("id").alias("item_id"), col("neighbor_id").alias("from_item_id"), "rank"
    )
    edges = materialize(edges.join(uncategorized, "item_id"))
    frontier = catalog.select("item_id", "category").dropna()
    labelled = None
    for round_number in count(1):
        pending_edges = (
            edges if labelled is None else edges.join(labelled, "item_id", "left_anti")
        )
        candidates = skew_safe_join(
            pending_edges, frontier.toDF("from_item_id", "category"), "from_item_id"
        )
        new_labels = candidates.groupBy("item_id").agg(
            min_by("category", "rank").alias("category"),
            min_by("from_item_id", "rank").alias("from_item_id"),
            lit(round_number).alias("round_number"),
        )
        labelled = (
            materialize(new_labels)
            if labelled is None
            else supersede(labelled, labelled.union(new_labels))
        )
        frontier = labelled.filter(col("round_number") == round_number).select(
            "item_id", "category"
        )
        if frontier.isEmpty():
            return uncategorized.join(labelled, "item_id", "left")


def walk_weights(
    model: DataFrame, steps: int = 3, restart_prob: float = 0.15
) -> DataFrame:
    """Return ``(id, neighbor_id, weight)``: each item's random walk with restart distribution after ``steps`` steps."""
    transitions = materialize(
        normalize_edge_weights(model).toDF("via", "neighbor_id", "share")
    )
    initial = model.filter(col("rank") == 1).select(
        "id", col("id").alias("neighbor_id"), lit(1.0).alias("weight")
    )

    def step(distribution: DataFrame) -> DataFrame:
        propagated = skew_safe_join(
            distribution.toDF("id", "via", "weight"), transitions, "via"
        )
        propagated = propagated.select(
            "id",
            "neighbor_id",
            ((1 - restart_prob) * col("weight") * col("share")).alias("weight"),
        )
        contributions = propagated.union(
            initial.withColumn("weight", lit(restart_prob))
        )
        return contributions.groupBy("id", "neighbor_id").agg(
            F.sum("weight").alias("weight")
        )

    return iterate(initial, step, steps)


def recommend_by_walk(
    seeds: DataFrame,
    rated: DataFrame,
    model: DataFrame,
    top_n: int = 10,
    steps: int = 3,
) -> DataFrame:
    """Return each user's top unrated items, scored by a random walk that starts uniformly over their seeds.

    The walk is linear in its initial distribution, so it is computed once per item and then aggregated per user.
    """
    n_seeds = F.count("*").over(Window.partitionBy("user_id"))
    seed_weights = distinct_sources(seeds, "boolean").withColumn(
        "factor", 1.0 / n_seeds
    )
    n_partitions = user_partition_count(rated)
    contributions = expand_candidates(
        seed_weights, walk_weights(model, steps), tasks=n_partitions
    )
    scores = contributions.groupBy(*RATING_KEY).agg(
        F.sum("contribution").alias("score")
    )
    candidates = exclude_seen(scores.filter(col("score") > 0), rated, n_partitions)
    # Scores often fall exactly on a rounding midpoint. Remove floating-point noise first so ties round the same way.
    rounded_score = rounded(rounded("score", sys.float_info.dig))
    top_items = top_k_per_group(
        candidates, "user_id", [rounded_score.desc(), "item_id"], top_n
    )
    return top_items.select(*RATING_KEY, "rank", "score")
