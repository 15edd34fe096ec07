"""Split hot signatures shared by many non-matching sets, such as pages generated from the same template.

Within these sets, shingles that always co-occur (e.g. the template itself, or those around one filled slot) collapse
into one weighted *feature*. Features are ordered by ascending document frequency for prefix filtering: two matching
sets each have bounded unmatched weight, so their first common feature is among the first few of both, their second
among the next few, and so on. A group is split by enumerating these candidates, and subgroups are split again while
they are oversized and splitting is cost-effective. Signatures thus grow longer in dense regions, and no match is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from kinrec.llm.corpus import settle
from kinrec.llm.partenum import JaccardParams
from kinrec.operators.skew import salted_join, with_group_totals

# Maximum group size for pairwise comparison.
SMALL_GROUP = 8
# A group is not split further if any of its sets would be replicated to more than this many subgroups.
MAX_CHOICES = 32
FINISHED = -1


def split_hot_signatures(
    postings: DataFrame, sets: DataFrame, params: JaccardParams
) -> tuple[DataFrame, DataFrame]:
    """Return edges ``(id, neighbor_id)`` and refined postings that together preserve the connectivity of ``postings``.

    Postings are ``(key, doc_id, component_id)``. The returned postings cover the groups that remain oversized.
    """
    sized = settle(
        postings.select("key", "doc_id", "component_id").join(
            sets.select("doc_id", "size"), "doc_id"
        )
    )
    rows = with_group_totals(sized, "key", "members", smallest=F.min("size")).groupBy(
        "doc_id", "component_id", "size"
    )
    initial_state = {
        name: lit(0).cast("long") for name in ("key", "position", "matched")
    }
    rows = settle(
        rows.agg(F.min("smallest").alias("smallest")).withColumns(initial_state), sized
    )
    profiles = _build_profiles(sets.join(rows, "doc_id", "left_semi"))

    rows = _summarize_subgroups(
        _explode_prefix_features(rows, profiles, params, size("features"))
    )
    leaf_dfs = []
    while True:
        is_leaf = (col("members") <= SMALL_GROUP) | (col("position") == FINISHED)
        leaf_dfs.append(rows.filter(is_leaf))
        oversized = rows.filter(~is_leaf)
        if oversized.isEmpty():
            break
        subgroups = _explode_prefix_features(
            oversized, profiles, params, lit(MAX_CHOICES + 1)
        )
        rows = _summarize_subgroups(subgroups)
        split_decisions = settle(_evaluate_splits(oversized, subgroups, rows))
        unsplit_keys = split_decisions.filter("NOT pays").select(
            col("parent").alias("key"), "n"
        )
        leaf_dfs.append(salted_join(oversized, unsplit_keys, "key", "n"))
        rows = settle(
            salted_join(rows, split_decisions.filter("pays"), "parent", "n").select(
                *rows.columns
            )
        )

    groups = settle(
        reduce(
            DataFrame.union,
            (df.select("key", "doc_id", "component_id", "members") for df in leaf_dfs),
        )
    )
    is_small = col("members") <= SMALL_GROUP
    return _verify_candidate_pairs(
        _pairs(groups.filter(is_small)), profiles, params
    ), groups.filter(~is_small).drop("members")


def _build_profiles(sets: DataFrame) -> DataFrame:
    """Return ``(doc_id, size, features)``, with each feature's ``weight`` and the cumulative weight ``before`` it."""
    shingles = sets.select("doc_id", "size", explode("shingles").alias("shingle"))
    with_feature_ids = with_group_totals(
        shingles, "shingle", "holders", feature=bit_xor(xxhash64("doc_id"))
    )
    weighted = with_feature_ids.groupBy("doc_id", "size", "holders", "feature").agg(
        count("*").alias("weight")
    )
    preceding_weight = expr(
        "sum(weight) OVER (PARTITION BY doc_id ORDER BY holders, feature) - weight"
    )
    shared_features = weighted.withColumn("before", preceding_weight).filter(
        "holders > 1"
    )
    features = sort_array(collect_list(struct("before", "feature", "weight")))
    return settle(
        shared_features.groupBy("doc_id", "size").agg(features.alias("features"))
    )


def _explode_prefix_features(
    rows: DataFrame, profiles: DataFrame, params: JaccardParams, limit: Column
) -> DataFrame:
    """Explode each row over up to ``limit`` features that could be the next one it shares with a matching set.

    ``matched`` is the weight matched among the features before ``position``. If it already meets the similarity
    threshold, there may be no further common feature, so an extra row marked ``FINISHED`` is emitted.
    """
    matched = col("matched")
    size_sum = col("size") + col("smallest")

    def build_step(feature: Column, index: Column) -> Column:
        return struct(
            feature["feature"], col("position") + index + 1, matched + feature["weight"]
        )

    remaining = F.slice("features", col("position").cast("int") + 1, limit)
    prefix = F.filter(
        remaining,
        lambda feature: params.links(
            matched + col("size") - feature["before"], size_sum
        ),
    )
    steps_type = "array<struct<feature: long, position: long, matched: long>>"
    terminal = F.filter(
        array(struct(lit(0), lit(FINISHED), matched)),
        lambda _: params.links(matched, size_sum),
    )
    steps = concat(
        transform(prefix, build_step).cast(steps_type), terminal.cast(steps_type)
    )
    expanded = rows.drop("choice").join(profiles.drop("size"), "doc_id")
    expanded = expanded.select("*", posexplode(steps).alias("choice", "step"))
    keys = col("key").alias("parent"), xxhash64("key", "step.feature").alias("key")
    return settle(
        expanded.select(
            *keys,
            "choice",
            "doc_id",
            "component_id",
            "size",
            "step.position",
            "step.matched",
        )
    )


def _summarize_subgroups(parts: DataFrame) -> DataFrame:
    """Keep subgroups that span multiple components, adding their ``members`` count and ``smallest`` set size."""
    is_mixed = F.min("component_id") < F.max("component_id")
    return settle(
        with_group_totals(
            parts, "key", "members", smallest=F.min("size"), divided=is_mixed
        ).filter("divided")
    )


def _evaluate_splits(
    crowded: DataFrame, parts: DataFrame, summarized: DataFrame
) -> DataFrame:
    """Return ``(parent, n, pays)``, where ``pays`` means the split is complete and at least halves the pair count."""
    n_peers = (col("members") - 1).cast("double")
    zero = lit(0)
    costs = crowded.select(
        col("key").alias("parent"), (-n_peers / 2).alias("excess"), zero.alias("choice")
    )
    costs = costs.union(summarized.select("parent", n_peers, zero)).union(
        parts.select("parent", zero, "choice")
    )
    should_split = (F.sum("excess") <= 0) & (F.max("choice") < MAX_CHOICES)
    return costs.groupBy("parent").agg(
        count("*").alias("n"), should_split.alias("pays")
    )


def _pairs(small: DataFrame) -> DataFrame:
    """Return distinct cross-component candidate pairs within groups of at most ``SMALL_GROUP`` members."""
    left, right = (
        small.select("key", "doc_id", "component_id").toDF("key", side, f"of_{side}")
        for side in "ab"
    )
    return left.join(right, "key").filter("of_a < of_b").select("a", "b").distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, profiles: DataFrame, params: JaccardParams
) -> DataFrame:
    pruned = profiles.withColumn(
        "features", transform("features", lambda feature: feature.dropFields("before"))
    )
    for side in "ab":
        pairs = pairs.join(pruned.toDF(side, f"size_{side}", f"features_{side}"), side)
    common_features = array_intersect("features_a", "features_b")
    overlap = aggregate(
        common_features,
        lit(0).cast("long"),
        lambda acc, feature: acc + feature["weight"],
    )
    matches = pairs.filter(params.links(overlap, col("size_a") + col("size_b")))
    return matches.select("a", "b").toDF("id", "neighbor_id")
