"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering.

Identical shingle sets are deduplicated first. Candidate pairs are generated from PartEnum signatures and verified
against the full sets of 64-bit shingle hashes.

A near-duplicate cluster has a quadratic number of edges, but only a few are needed to connect it. Sets that share a
signature are therefore compared with a single *pivot* first, and only those still disconnected are compared with the
rest. If many remain, as with pages generated from one template, the signature is split (``kinrec.llm.templates``).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    some,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from kinrec.llm.arrays import among, bounds_of
from kinrec.llm.corpus import attach, settle, select_texts
from kinrec.llm.id_sets import filter_by_ids
from kinrec.llm.partenum import (
    BAND_MASK,
    CELLS,
    FIRST_BAND,
    JaccardParams,
    required_signature_counts,
    shingle_sets,
    signatures,
)
from kinrec.llm.shared_keys import filter_duplicate_keys
from kinrec.llm.tasks import Batches, list_column, map_batches, map_groups, text_slices
from kinrec.llm.templates import split_hot_signatures
from kinrec.operators.graph import connected_components
from kinrec.operators.skew import salted_join, tiled_join, with_group_totals
from kinrec.sources.scratch import release

# Blocks of sets are compared as matrices. The minimum weight per set bounds the number of rows in a block.
BLOCK_WEIGHT, LEAST_WEIGHT = 2**15, 2**7
SETS_AT_ONCE = 1_000
# A signature is hot if over MAX_OUTSIDERS sets lie outside its largest component. Splitting takes about 20 jobs,
# so up to MAX_UNDIVIDED such sets in total go straight to block comparison, at a bounded cost per member.
MAX_OUTSIDERS, MAX_UNDIVIDED = 64, 1_000


def near_duplicate_groups(
    docs: DataFrame, params: JaccardParams = JaccardParams()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, labelling each connected component with its smallest id.

    A-Z are lowercased. A text shorter than a shingle is treated as one shingle. A text that is null or has no words
    has no shingles and never matches; see ``kinrec.llm`` for other edge cases.
    """
    members, postings, sets = _candidates(select_texts(docs), params)
    components = _components(_pivot_links(postings, sets, params))

    non_pivots = postings.filter("doc_id != pivot").join(components, "doc_id", "left")
    unresolved = _filter_cross_component_postings(
        non_pivots.select(
            "key", "doc_id", coalesce("component_id", "doc_id").alias("component_id")
        )
    )
    if not unresolved.isEmpty():
        sets = settle(filter_by_ids(sets, unresolved), sets)
        unresolved = _filter_cross_component_postings(
            _prune_unlinkable_sets(unresolved, sets, params)
        )
    if not unresolved.isEmpty():
        components = _components(
            _find_missing_links(unresolved, sets, params).union(
                components.filter("doc_id != component_id")
            )
        )
    release(postings, sets, unresolved)

    set_components = (
        members.groupBy("set_id")
        .count()
        .join(components.withColumnRenamed("doc_id", "set_id"), "set_id", "left")
    )
    labelled = salted_join(members, set_components, "set_id", "count")
    return labelled.select(
        "doc_id", "n_shingles", coalesce("component_id", "set_id").alias("component_id")
    )


def similar_pairs(
    docs: DataFrame, params: JaccardParams = JaccardParams()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, along with the document-to-set mapping.

    Returns ``(set_a, set_b, jaccard)`` with ``set_a < set_b``, and ``(doc_id, n_shingles, set_id)``, where ``set_id``
    is the smallest document id with that set. The number of pairs is quadratic in the near-duplicate cluster size.
    """
    members, postings, sets = _candidates(select_texts(docs), params)
    tiles = _tiles(postings.withColumn("outsider", lit(True)), sets)
    pairs = map_groups(
        tiles,
        ["left", "right"],
        partial(_all_links, params),
        "set_a long, set_b long, jaccard double",
    )
    return pairs.distinct(), members


def _candidates(
    texts: DataFrame, params: JaccardParams
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document-to-set mapping, the candidate signature postings and the shingle sets they reference."""

    def compute_shingles(batches: Batches) -> Batches:
        for doc_ids, chunk in text_slices(batches):
            sets = list(shingle_sets(chunk, params.shingle_words))
            sizes = np.array(list(map(len, sets)))
            shingles = list_column(
                np.concatenate(sets).view(np.int64), bounds_of(sizes)
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "size": sizes, "shingles": shingles}
            )

    members = _group_identical_sets(texts, params)
    postings = _postings(
        texts, members.filter("doc_id = set_id AND n_shingles > 0"), params
    )
    candidates = filter_by_ids(texts, postings)
    return (
        members,
        postings,
        settle(
            map_batches(
                candidates,
                compute_shingles,
                "doc_id long, size long, shingles array<long>",
            )
        ),
    )


def _group_identical_sets(texts: DataFrame, params: JaccardParams) -> DataFrame:
    """Return ``(doc_id, n_shingles, set_id)``, grouping sets by a 128-bit hash. Empty sets are never grouped."""

    def compute_digests(batches: Batches) -> Batches:
        for doc_ids, chunk in text_slices(batches):
            sizes, digests = zip(
                *(
                    (len(s), xxh3_128_digest(s))
                    for s in shingle_sets(chunk, params.shingle_words)
                )
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "n_shingles": sizes, "digest": digests}
            )

    digests = settle(
        map_batches(
            texts, compute_digests, "doc_id long, n_shingles long, digest binary"
        )
    )
    grouped = with_group_totals(digests, "digest", "copies", first=F.min("doc_id"))
    set_id = (
        when(col("n_shingles") > 0, col("first"))
        .otherwise(col("doc_id"))
        .alias("set_id")
    )
    return settle(grouped.select("doc_id", "n_shingles", set_id), digests)


def _postings(
    texts: DataFrame, distinct: DataFrame, params: JaccardParams
) -> DataFrame:
    """Build ``(key, doc_id, members, pivot)`` postings in which any two similar sets share a signature.

    Similar sets share at least ``needed`` signatures, so a set that shares fewer with all other sets combined is
    pruned. Prefix filtering then drops each set's ``needed - 1`` most frequent signatures, which come from boilerplate
    and empty cells; a similar pair always retains its rarest shared signature. A signature's pivot is the set with
    the most shared signatures.
    """

    def compute_signatures(batches: Batches):
        for doc_ids, chunk in text_slices(batches):
            yield signatures(
                doc_ids, list(shingle_sets(chunk, params.shingle_words)), params
            )

    def compute_required_counts(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                required_signature_counts(
                    batch["doc_id"].to_numpy(), batch["n_shingles"].to_pylist(), params
                )
            )

    n_sets, n_shingles = distinct.agg(count("*"), F.sum("n_shingles")).first()
    estimated_rows = n_sets * CELLS * FIRST_BAND + int(
        (n_shingles or 0) * params.signatures_per_shingle()
    )
    types = {"key": "long", "doc_id": "long"}
    shared = settle(
        filter_duplicate_keys(
            filter_by_ids(texts, distinct), compute_signatures, types, estimated_rows
        )
    )

    banded = shared.withColumn("band", col("key").bitwiseAND(BAND_MASK))
    group_keys = ["doc_id", "band"]
    required_counts = map_batches(
        distinct, compute_required_counts, "doc_id long, band long, needed long"
    )
    totals = attach(
        banded.groupBy(group_keys).agg(count("*").alias("shared")),
        required_counts,
        group_keys,
    ).filter("shared >= needed")
    eligible = settle(attach(banded, totals, group_keys), shared)
    frequency_window = Window.partitionBy(group_keys).orderBy(desc("holders"), "key")
    ranked = with_group_totals(eligible, "key", "holders").withColumn(
        "rank", row_number().over(frequency_window)
    )
    prefixes = settle(
        ranked.filter("rank >= needed AND holders > 1").select(
            "key", "doc_id", "shared"
        ),
        eligible,
    )
    groups = with_group_totals(
        prefixes,
        "key",
        "members",
        pivot=F.min(struct(-col("shared"), "doc_id"))["doc_id"],
    )
    return settle(groups.filter("members > 1").drop("shared"), prefixes)


def _pivot_links(
    postings: DataFrame, sets: DataFrame, params: JaccardParams
) -> DataFrame:
    """Return the edges between sets and their signatures' pivots that meet the similarity threshold."""
    pairs = settle(
        postings.filter("doc_id != pivot").select("doc_id", "pivot").distinct()
    )
    pivots = settle(
        attach(
            sets.toDF("pivot", "pivot_size", "pivot_shingles"),
            pairs.groupBy("pivot").count(),
            "pivot",
        )
    )
    joined = salted_join(
        pairs.hint("merge").join(sets, "doc_id"), pivots, "pivot", "count"
    )
    overlap = size(array_intersect("shingles", "pivot_shingles")).cast("long")
    return joined.filter(params.links(overlap, col("size") + col("pivot_size"))).select(
        "doc_id", "pivot"
    )


def _components(edges: DataFrame) -> DataFrame:
    components = connected_components(edges.toDF("id", "neighbor_id"))
    return settle(components.select(col("id").alias("doc_id"), "component_id"))


def _filter_cross_component_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of signatures that span multiple components."""
    postings = settle(postings.select("key", "doc_id", "component_id"))
    groups = with_group_totals(
        postings,
        "key",
        "members",
        divided=F.min("component_id") < F.max("component_id"),
    )
    return settle(groups.filter("divided").drop("divided"), postings)


def _prune_unlinkable_sets(
    postings: DataFrame, sets: DataFrame, params: JaccardParams
) -> DataFrame:
    """Drop sets with too many unshared shingles to reach the threshold even against a signature's smallest set."""

    def explode_shingles(batches: Batches):
        for batch in batches:
            for start in range(0, len(batch), SETS_AT_ONCE):
                chunk = batch.slice(start, SETS_AT_ONCE)
                doc_ids = np.repeat(
                    chunk["doc_id"].to_numpy(), chunk["size"].to_numpy()
                )
                yield {"key": chunk["shingles"].flatten().to_numpy(), "doc_id": doc_ids}

    shared = filter_duplicate_keys(
        sets,
        explode_shingles,
        {"key": "long", "doc_id": "long"},
        sets.agg(F.sum("size")).first()[0],
    )
    bounds = (
        shared.groupBy("doc_id")
        .agg(count("*").alias("common"))
        .join(sets.drop("shingles"), "doc_id")
    )
    candidates = settle(
        postings.join(
            bounds.filter(100 * col("common") >= params.percent * col("size")), "doc_id"
        )
    )
    groups = with_group_totals(
        candidates.drop("members"), "key", "members", smallest=F.min("size")
    )
    return groups.filter(params.links(col("common"), col("size") + col("smallest")))


def _find_missing_links(
    apart: DataFrame, sets: DataFrame, params: JaccardParams
) -> DataFrame:
    """Return edges that merge all components that can be connected through the postings in ``apart``."""

    def compare_blocks(postings: DataFrame) -> DataFrame:
        schema = "id long, neighbor_id long"
        if postings.isEmpty():
            return postings.sparkSession.createDataFrame([], schema)
        return map_groups(
            _tiles(postings, sets),
            ["left", "right"],
            partial(_spanning_links, params),
            schema,
        )

    flagged = _flag_outside_largest_component(apart)
    hot_docs = flagged.filter(col("outsider") & (col("outsiders") > MAX_OUTSIDERS))
    hot_docs = hot_docs.select("doc_id", lit(True).alias("in_crowd")).distinct()
    if hot_docs.count() <= MAX_UNDIVIDED:
        return compare_blocks(flagged)
    # Also split these sets' low-frequency signatures, which would otherwise pair up all the same blocks again.
    flagged = settle(
        with_group_totals(
            flagged.join(hot_docs, "doc_id", "left"),
            "key",
            "n",
            touched=count("in_crowd") > 0,
        )
    )
    edges, unsplit = split_hot_signatures(flagged.filter("touched"), sets, params)
    unsplit = _flag_outside_largest_component(unsplit)
    return edges.union(
        compare_blocks(
            flagged.filter("NOT touched").select(*unsplit.columns).union(unsplit)
        )
    )


def _flag_outside_largest_component(postings: DataFrame) -> DataFrame:
    """Flag and count the sets outside each signature's largest component. Every missing edge has such an endpoint."""
    sizes = postings.groupBy("key", "component_id").count()
    largest = F.max(struct("count", "component_id"))
    totals = sizes.groupBy("key").agg(
        F.sum("count").alias("members"), largest.alias("largest")
    )
    joined = salted_join(
        postings.select("key", "doc_id", "component_id"), totals, "key", "members"
    )
    is_outside = col("component_id") != col("largest.component_id")
    n_outside = expr("members - largest.count")
    return settle(
        joined.withColumns({"outsider": is_outside, "outsiders": n_outside}).drop(
            "largest"
        )
    )


def _tiles(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the sets of each block pair ``(left, right)`` that shares a signature through an ``outsider`` posting.

    Sets are grouped by their most frequent signature into blocks of bounded weight. A pair that shares many
    signatures is therefore compared only once, and each set is replicated per block rather than per candidate pair.
    """
    blocking_keys = postings.groupBy("doc_id").agg(
        F.max(struct("members", "key", "outsider")).alias("home")
    )
    blocking_keys = settle(
        sets.join(
            blocking_keys.select("doc_id", xxhash64("home").alias("home")), "doc_id"
        )
    )
    weighted = with_group_totals(
        blocking_keys, "home", "sets", weight=F.sum(greatest("size", lit(LEAST_WEIGHT)))
    )
    block_id = xxhash64(
        "home", pmod(xxhash64("doc_id"), ceil(col("weight") / BLOCK_WEIGHT))
    )
    blocks = settle(
        weighted.select(*sets.columns, block_id.alias("block")), blocking_keys
    )

    block_postings = postings.join(blocks.select("doc_id", "block"), "doc_id").groupBy(
        "key", "block"
    )
    block_postings = settle(block_postings.agg(some("outsider").alias("outsider")))
    left = block_postings.filter("outsider").select("key", col("block").alias("left"))
    joined = tiled_join(
        left, block_postings.select("key", col("block").alias("right")), "key"
    )
    pairs = joined.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    ).distinct()
    sides = settle(
        pairs.select("*", posexplode(array("left", "right")).alias("side", "block"))
    )
    return tiled_join(sides, blocks, "block")


def _compute_tile_overlaps(
    tile: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the document ids in a tile's two blocks, with their pairwise intersection sizes and set size sums."""
    sides = [tile.filter(pc.equal(tile["side"], side)) for side in (0, 1)]
    shingles = [pc.list_flatten(side["shingles"]).to_numpy() for side in sides]
    sizes = [side["size"].to_numpy() for side in sides]
    common = np.intersect1d(*shingles)
    matrices = []
    for values, lengths in zip(shingles, sizes):
        matrix = np.zeros((len(lengths), len(common)))
        is_common = among(values, common)
        matrix[
            np.repeat(np.arange(len(lengths)), lengths)[is_common],
            np.searchsorted(common, values[is_common]),
        ] = 1
        matrices.append(matrix)
    overlap = (matrices[0] @ matrices[1].T).astype(np.int64)
    return (
        sides[0]["doc_id"].to_numpy(),
        sides[1]["doc_id"].to_numpy(),
        overlap,
        np.add.outer(*sizes),
    )


def _all_links(params: JaccardParams, tile: pa.Table) -> pa.Table:
    left, right, overlap, size_sum = _compute_tile_overlaps(tile)
    is_match = params.links(overlap, size_sum) & np.not_equal.outer(left, right)
    pairs = {
        "set_a": np.minimum.outer(left, right)[is_match],
        "set_b": np.maximum.outer(left, right)[is_match],
    }
    return pa.table(pairs | {"jaccard": (overlap / (size_sum - overlap))[is_match]})


def _spanning_links(params: JaccardParams, tile: pa.Table) -> pa.Table:
    """Return an edge from each set to the smallest id in its connected component within the tile."""
    left, right, overlap, size_sum = _compute_tile_overlaps(tile)
    rows, columns = np.nonzero(params.links(overlap, size_sum))
    ids = np.concatenate([left, right])
    labels, columns = ids.copy(), columns + len(left)
    while np.any(labels[rows] != labels[columns]):
        np.minimum.at(labels, rows, labels[columns])
        np.minimum.at(labels, columns, labels[rows])
    return pa.table({"id": ids[labels != ids], "neighbor_id": labels[labels != ids]})
