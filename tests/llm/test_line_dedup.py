import random
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from kinrec.llm import line_dedup
from kinrec.llm.bitmaps import decode_bitmaps, encode_bitmaps
from kinrec.llm.line_dedup import (
    LineParams,
    apply_bitmaps,
    build_keep_bitmaps,
    remove_common_lines,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_dirty_documents_df,
    random_text,
)


def make_pages(seed: int, count: int = 80) -> dict[int, str]:
    """Generate texts whose lines vary in frequency, case and padding, with keys above and below 40 code points."""
    rng = random.Random(seed)
    shared_lines = [random_text(rng, 12) for _ in range(30)] + [
        "é" * 39,
        "É" * 40,
        "é" * 40,
        "🙂" * 39,
        "",
        "menu",
    ]

    def generate_line() -> str:
        text = (
            random_text(rng, 10)
            if rng.random() < 0.3
            else shared_lines[-int(rng.paretovariate(0.5)) % len(shared_lines)]
        )
        return (
            rng.choice(("", "", " \t", "\xa0"))
            + rng.choice((text, text.replace("a", "A")))
            + rng.choice(("", "\r"))
        )

    return EDGE_CASE_TEXTS | {
        n: "\n".join(generate_line() for _ in range(rng.randint(1, 14)))
        for n in rng.sample(range(999), count)
    }


def expected_rows(texts: dict, params: LineParams) -> dict[int, dict]:
    return {
        doc_id: {
            "text": "\n".join(compress((texts[doc_id] or "").split("\n"), keep_mask)),
            "n_lines": len(keep_mask),
            "n_dropped": keep_mask.count(False),
        }
        for doc_id, keep_mask in brute_force.line_keep_masks(texts, params).items()
    }


@pytest.mark.parametrize(
    "params",
    [
        LineParams(keep="largest"),
        LineParams(0, 2),
        LineParams(4, 1, keep_repeats=False),
    ],
    ids=["long and common", "blank lines too", "first occurrence"],
)
def test_line_dedup_matches_brute_force_on_dirty_input(spark, params):
    texts = make_pages(1)
    expected = expected_rows(texts, params)
    assert 20 < sum(row["n_dropped"] for row in expected.values())
    assert (
        collect_by_id(
            remove_common_lines(make_dirty_documents_df(spark, texts), params)
        )
        == expected
    )


def test_deduplicates_lines_shared_by_five_documents_but_not_four(spark):
    rare, common = "r" * 40, "c" * 40
    texts = {n: f"{rare}\n{rare}\n{common}" for n in range(4)} | {
        -1: common,
        9: f"{common}\n{common.upper()}\n",
    }
    actual = collect_by_id(
        remove_common_lines(make_documents_df(spark, texts), LineParams(keep="largest"))
    )
    assert [row["text"] for _, row in sorted(actual.items())] == [
        "",
        *[f"{rare}\n{rare}"] * 4,
        texts[9],
    ]


def test_only_documents_with_dropped_lines_are_joined_to_bitmaps(spark, monkeypatch):
    joined_ids = []
    original_attach = line_dedup.attach
    monkeypatch.setattr(
        line_dedup,
        "attach",
        lambda texts_df, bitmaps_df: joined_ids.extend(collect_by_id(texts_df))
        or original_attach(texts_df, bitmaps_df),
    )
    texts = {n: f"page {n}\n\n" + "c" * 40 * (n < 5) for n in range(50)}
    assert collect_by_id(
        remove_common_lines(make_documents_df(spark, texts))
    ) == expected_rows(texts, LineParams())
    assert sorted(joined_ids) == [1, 2, 3, 4]


def test_long_text_bitmap_is_compact_and_can_be_applied_separately(spark):
    footer = "all rights reserved by the makers of this page"
    texts = {n: footer for n in range(5)} | {
        7: "\n".join([*map(str, range(200_000)), *[footer] * 30_000, "end"])
    }
    docs_df = make_documents_df(spark, texts)
    bitmaps_df = build_keep_bitmaps(docs_df)
    assert len(collect_by_id(bitmaps_df)[7]["keep_bitmap"]) == 8
    assert collect_by_id(apply_bitmaps(docs_df, bitmaps_df)) == expected_rows(
        texts, LineParams()
    )
    with pytest.raises(PySparkException, match="was not made from"):
        apply_bitmaps(docs_df.withColumn("text", lit("a\nb")), bitmaps_df).collect()


@pytest.mark.parametrize("batch_size", [1, 3, 50])
@pytest.mark.parametrize(
    "params", [LineParams(keep="largest"), LineParams(0, 3, keep_repeats=False)]
)
def test_result_is_independent_of_batch_boundaries(monkeypatch, params, batch_size):
    monkeypatch.setattr(line_dedup, "LINES_PER_SORT", 10 * batch_size)
    texts = {doc_id: text or "" for doc_id, text in make_pages(2).items()}
    docs = pa.table({"doc_id": list(texts), "text": list(texts.values())})
    lines = pa.Table.from_batches(
        line_dedup._hash_lines(docs.to_batches(batch_size), params)
    )
    candidates = lines.drop_null().sort_by(params.order).combine_chunks()
    duplicates = pa.Table.from_batches(
        line_dedup._find_duplicate_lines(candidates.to_batches(batch_size), params)
    )
    gaps = duplicates.to_pylist() + lines.filter(lines["high"].is_null()).to_pylist()
    keep_masks = brute_force.line_keep_masks(texts, params)
    expected = [
        (n, position)
        for n, mask in keep_masks.items()
        for position, keep in enumerate([*mask, False])
        if not keep
    ]
    assert sorted((row["doc_id"], row["position"]) for row in gaps) == sorted(expected)


def test_task_emits_only_five_candidates_for_line_in_every_document():
    docs = pa.table({"doc_id": np.arange(10_000), "text": ["x" * 40] * 10_000})
    lines = pa.Table.from_batches(
        line_dedup._hash_lines(docs.to_batches(1_000), LineParams(keep="largest"))
    )
    assert lines.drop_null()["doc_id"].to_pylist() == [
        9_999,
        9_998,
        9_997,
        9_996,
        9_995,
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.booleans(), st.sampled_from((1, 2, 127, 128, 16_384))),
            max_size=4,
        ),
        min_size=1,
    )
)
def test_bitmaps_round_trip(runs_per_doc):
    masks = [
        np.repeat([bit for bit, _ in runs], [size for _, size in runs]).astype(bool)
        for runs in runs_per_doc
    ]
    gaps = pa.array([np.append(np.flatnonzero(~mask), len(mask)) for mask in masks])
    decoded, offsets = decode_bitmaps(encode_bitmaps(gaps))
    assert np.array_equal(decoded, np.concatenate(masks)) and list(
        np.diff(offsets)
    ) == list(map(len, masks))


def test_handles_empty_input_and_rejects_invalid_params(spark):
    assert remove_common_lines(make_documents_df(spark, {})).isEmpty()
    for invalid_kwargs in ({"keep": "first"}, {"min_documents": 0}, {"min_chars": -1}):
        with pytest.raises(ValueError, match=next(iter(invalid_kwargs))):
            LineParams(**invalid_kwargs)
