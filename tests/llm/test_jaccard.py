import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from kinrec.llm import jaccard, templates
from kinrec.llm.jaccard import near_duplicate_groups, similar_pairs
from kinrec.llm.partenum import (
    BAND_MASK,
    JaccardParams,
    required_signature_counts,
    signatures,
)
from kinrec.llm.shared_keys import _filter_shard_duplicates, filter_duplicate_keys
from kinrec.operators import skew
from tests.llm.brute_force import connected_components, jaccard_pairs, shingles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_documents_df,
    make_dirty_documents_df,
    random_text,
)

NONEXISTENT_DOC_ID = 2**40


def make_near_duplicates(seed: int) -> dict:
    """Generate variants of one text, a chain of successive edits, texts sharing a passage, and borderline pairs."""
    rng = random.Random(seed)
    base, passage, current, numbers = (
        random_text(rng, 150),
        random_text(rng, 60),
        random_text(rng, 120),
        list(map(str, range(30))),
    )
    variants = [apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(50)]
    edit_chain = [current := apply_random_edits(rng, current, 2) for _ in range(15)]
    texts = [
        *variants,
        *(apply_random_edits(rng, text, 1) for text in variants[::3]),
        *edit_chain,
        variants[0].upper(),
        variants[1],
        variants[1],
    ]
    texts += [f"{random_text(rng, rng.randrange(30))} {passage}" for _ in range(30)]
    texts += [
        " ".join(numbers[:8]),
        " ".join(numbers[:9]),
        " ".join(numbers[10:17]),
        " ".join(numbers[10:18]),
    ]
    texts += [
        "a b c",
        "A  b\nc",
        "a b b c",
        "a b",
        "É",
        "é",
        "so " * 9,
        "so " * 5,
        "so " * 4,
    ]
    return EDGE_CASE_TEXTS | dict(zip(rng.sample(range(10_000), len(texts)), texts))


def expected_components(texts: dict) -> dict:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    labels = connected_components(sets, jaccard_pairs(sets))
    return {
        doc_id: {"n_shingles": len(sets[doc_id]), "component_id": labels[doc_id]}
        for doc_id in texts
    }


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([30, 50, 80, 95, 100]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_required_signature_count(
    n_shared, split_ratio, percent, seed
):
    params = JaccardParams(percent=percent)
    n_unshared = n_shared * 100 // percent - n_shared
    elements = np.random.default_rng(seed).integers(
        0, 2**64, n_shared + n_unshared, np.uint64
    )
    n_left_only = int(n_unshared * split_ratio)
    doc_ids = np.array([0, 1])
    sets = [elements[: n_left_only + n_shared], elements[n_left_only:]]
    actual = signatures(doc_ids, sets, params)
    required = required_signature_counts(doc_ids, map(len, sets), params)
    left_keys, right_keys = (
        actual["key"][actual["doc_id"] == doc_id] for doc_id in doc_ids
    )
    shared = Counter(left_keys[np.isin(left_keys, right_keys)] & BAND_MASK)
    assert any(
        count >= required["needed"][required["band"] == band].max() > 0
        for band, count in shared.items()
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    long_text = random_text(rng, 60_000)
    texts = make_near_duplicates(1) | {
        20_001: long_text,
        20_002: apply_random_edits(rng, long_text, 1_000),
        20_003: apply_random_edits(rng, long_text, 2_500),
    }
    assert collect_by_id(
        near_duplicate_groups(make_dirty_documents_df(spark, texts))
    ) == expected_components(texts)


def test_block_comparison_finds_all_groups_without_pivots_under_skew(
    spark, monkeypatch
):
    original_postings = jaccard._postings
    monkeypatch.setattr(
        jaccard,
        "_postings",
        lambda *args: original_postings(*args).withColumn(
            "pivot", lit(NONEXISTENT_DOC_ID)
        ),
    )
    monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", 600)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 8)
    monkeypatch.setattr(skew, "TILE_SIDE", 8)
    texts = make_near_duplicates(2)
    assert collect_by_id(
        near_duplicate_groups(make_documents_df(spark, texts))
    ) == expected_components(texts)


def test_splitting_every_signature_group_preserves_components(spark, monkeypatch):
    original_postings = jaccard._postings
    monkeypatch.setattr(
        jaccard,
        "_postings",
        lambda *args: original_postings(*args).withColumn(
            "pivot", lit(NONEXISTENT_DOC_ID)
        ),
    )
    monkeypatch.setattr(jaccard, "MAX_OUTSIDERS", 0)
    monkeypatch.setattr(jaccard, "MAX_UNDIVIDED", 0)
    monkeypatch.setattr(templates, "SMALL_GROUP", 2)
    texts = make_near_duplicates(4) | {
        20_000 + n: page for n, page in enumerate(make_product_pages(150, values=5)[0])
    }
    assert collect_by_id(
        near_duplicate_groups(make_documents_df(spark, texts))
    ) == expected_components(texts)


def make_product_pages(n_pages: int, values: int = 20) -> tuple[list[str], np.ndarray]:
    """Return pages from a 200-word, ten-slot template and their slot values. Near-duplicates share six or more."""
    slot_values = np.random.default_rng(n_pages).integers(values, size=(n_pages, 10))
    slot_by_pos = {10 + 20 * slot: slot for slot in range(10)}
    pages = [
        [
            f"v{i}x{row[slot_by_pos[i]]}" if i in slot_by_pos else f"w{i}"
            for i in range(200)
        ]
        for row in slot_values
    ]
    return list(map(" ".join, pages)), slot_values


def test_comparison_count_scales_subquadratically_for_templated_pages(
    spark, monkeypatch
):
    comparison_counts = []
    original_pairs = templates._pairs
    original_tiles = jaccard._tiles

    def spy_tiles(*args):
        tile_counts_df = (
            original_tiles(*args)
            .groupBy("left", "right")
            .agg(count_if(col("side") == 0) * F.sum("side"))
        )
        comparison_counts.extend(row[2] for row in tile_counts_df.collect())
        return original_tiles(*args)

    monkeypatch.setattr(
        templates,
        "_pairs",
        lambda df: comparison_counts.append(original_pairs(df).count())
        or original_pairs(df),
    )
    monkeypatch.setattr(jaccard, "_tiles", spy_tiles)

    def count_comparisons(n_pages: int) -> int:
        comparison_counts.clear()
        pages, slot_values = make_product_pages(n_pages)
        edges = np.argwhere(
            np.triu(
                sum(
                    np.equal.outer(slot, slot).astype(np.int8) for slot in slot_values.T
                )
                >= 6,
                1,
            )
        )
        actual = collect_by_id(
            near_duplicate_groups(make_documents_df(spark, enumerate(pages)))
        )
        assert len(edges) and {
            doc_id: row["component_id"] for doc_id, row in actual.items()
        } == connected_components(actual, edges.tolist())
        return sum(comparison_counts)

    baseline_count = count_comparisons(2_000)
    scaled_count = count_comparisons(4_000)
    assert scaled_count < 2.5 * baseline_count and scaled_count < 40 * 4_000


def test_pairs_match_brute_force_with_custom_params(spark):
    texts = make_near_duplicates(3)
    pairs_df, members_df = similar_pairs(
        make_documents_df(spark, texts), JaccardParams(shingle_words=3, percent=70)
    )
    sets = {doc_id: shingles(text, 3) for doc_id, text in texts.items()}
    set_ids = {
        n: min(m for m in sets if sets[m] == sets[n]) if sets[n] else n for n in sets
    }
    assert {
        doc_id: row["set_id"] for doc_id, row in collect_by_id(members_df).items()
    } == set_ids
    expected = jaccard_pairs({set_id: sets[set_id] for set_id in set_ids.values()}, 70)
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_filter_duplicate_keys_finds_rare_and_hot_keys(spark):
    def extract_keys(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield {"key": np.where(ids % 3 == 0, -1, ids % 700), "doc_id": ids}

    keys = {n: -1 if n % 3 == 0 else n % 700 for n in range(1_000)}
    counts = Counter(keys.values())
    result_df = filter_duplicate_keys(
        spark.range(0, 1_000, 1, 5),
        extract_keys,
        {"key": "long", "doc_id": "long"},
        1_000,
    )
    assert sorted(row.doc_id for row in result_df.collect()) == [
        n for n, key in keys.items() if counts[key] > 1
    ]


def test_shard_filter_finds_duplicates_across_batches():
    batches = [
        pa.table({"key": keys}) for keys in ([1, 2], [3, 3], [4, 1], [3], [5, 6, 2])
    ]
    actual = [
        key
        for batch in _filter_shard_duplicates(batches, at_once=2)
        for key in batch["key"].to_pylist()
    ]
    assert sorted(actual) == [1, 1, 2, 2, 3, 3, 3]


def test_handles_empty_input_and_rejects_invalid_params(spark):
    assert near_duplicate_groups(make_documents_df(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="percent"):
        JaccardParams(percent=101)
