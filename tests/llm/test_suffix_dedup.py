import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinrec.llm import suffix_runs
from kinrec.llm.suffix_arrays import (
    SuffixFormat,
    compress_periodic_entries,
    sort_by_suffix,
)
from kinrec.llm.suffix_dedup import SuffixIndex, remove_repeated_bytes
from kinrec.llm.tasks import utf8_buffers
from tests.llm.brute_force import remove_spans, repeated_spans
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_dirty_documents_df,
    make_overlapping_texts,
    random_text,
    span_pairs,
)

TEXT_FRAGMENTS = ["a", "b", "\0", "abab", "aaaaaaa"]


def encode_texts(texts: dict) -> dict[int, bytes]:
    return {doc_id: (text or "").encode() for doc_id, text in texts.items()}


def build_suffix_entries(suffix_format: SuffixFormat, texts: dict) -> np.ndarray:
    entry_chunks = suffix_format.sample(
        *utf8_buffers(pa.array(texts.values(), pa.binary())),
        np.array(list(texts), np.int64),
    )
    return compress_periodic_entries(
        sort_by_suffix(
            np.concatenate([np.empty(0, suffix_format.entry), *entry_chunks])
        )
    )[1]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25), max_size=6),
    st.integers(8, 13),
)
def test_merge_scan_of_batch_against_level_matches_brute_force(fragments, min_bytes):
    texts = encode_texts(dict(enumerate(map("".join, fragments))))
    suffix_format = SuffixFormat(min_bytes)
    level, first_spans = suffix_format.merge_scan(
        build_suffix_entries(suffix_format, {n: t for n, t in texts.items() if n < 2}),
        [],
    )
    _, second_spans = suffix_format.merge_scan(
        build_suffix_entries(suffix_format, {n: t for n, t in texts.items() if n >= 2}),
        [level],
    )
    actual = {
        (doc_id, offset)
        for doc_id, start, end in [*first_spans.tolist(), *second_spans.tolist()]
        for offset in range(start, end)
    }
    expected = repeated_spans(texts, min_bytes)
    assert actual == {
        (doc_id, offset)
        for doc_id, spans in expected.items()
        for span in spans
        for offset in range(*span)
    }


def test_suffix_array_is_sparse_and_compresses_periodic_text():
    suffix_format = SuffixFormat(50)
    text = random_text(random.Random(0), 30_000).encode()
    assert len(build_suffix_entries(suffix_format, {1: text})) < len(text) / 14
    periodic = build_suffix_entries(suffix_format, {1: b"spam " * 100_000})
    assert (
        len(periodic) < 100
        and compress_periodic_entries(periodic)[1]["times"].sum()
        == periodic["times"].sum()
        > 99_000
    )


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_dedup_matches_brute_force(spark, monkeypatch, as_if_huge):
    if as_if_huge:
        monkeypatch.setattr(suffix_runs, "HOT_SEED_ENTRIES", 3)
        monkeypatch.setattr(suffix_runs, "HOT_SIGHTINGS", 3)
        monkeypatch.setattr(suffix_runs, "FAN_OUT", 3)
    long_text = random_text(random.Random(5), 25_000)
    texts = dict(
        sorted(
            (
                make_overlapping_texts(1)
                | {2000: long_text, 2001: f"{long_text[9_000:150_000]} end"}
            ).items()
        )
    )
    actual = collect_by_id(
        remove_repeated_bytes(
            make_dirty_documents_df(spark, texts), batches=2 if as_if_huge else 4
        )
    )
    expected = repeated_spans(encode_texts(texts), 50)
    assert {doc_id: span_pairs(row) for doc_id, row in actual.items()} == expected
    for doc_id, data in encode_texts(texts).items():
        assert (actual[doc_id]["n_bytes"], actual[doc_id]["kept"]) == (
            len(data),
            remove_spans(data, expected[doc_id]),
        )


def test_removes_minimum_length_match_even_if_it_splits_a_utf8_character(spark):
    # The two accented letters share their first UTF-8 byte.
    actual = collect_by_id(
        remove_repeated_bytes(
            make_documents_df(spark, {1: "1234567é", 2: "-1234567è", 3: "1234567"}),
            8,
            batches=1,
        )
    )
    assert [actual[doc_id]["text"] for doc_id in (1, 2, 3)] == [
        "1234567é",
        "-�",
        "1234567",
    ]


def test_equal_size_levels_merge_and_persist_across_reopens(spark, tmp_path):
    texts = list(make_overlapping_texts(2, 20).items())
    path = str(tmp_path / "it's an index")
    # Earlier batches take precedence regardless of document IDs.
    batches = [dict(texts[start::4]) for start in range(4)]
    SuffixIndex.create(make_documents_df(spark, texts), path, min_bytes=21)
    actual, level_sizes = {}, []
    for batch in batches:
        index = SuffixIndex(spark, path)
        actual |= collect_by_id(index.add(make_documents_df(spark, batch)))
        level_sizes.append(index.level_sizes)
    expected = repeated_spans(
        encode_texts(
            {doc_id: text for batch in batches for doc_id, text in batch.items()}
        ),
        21,
    )
    assert {doc_id: span_pairs(row) for doc_id, row in actual.items()} == {
        n: s for n, s in expected.items() if s
    }
    assert level_sizes == [[1], [2], [2, 1], [4]] and len(index.superseded()) == 3

    (match,) = collect_by_id(
        index.search(
            make_documents_df(
                spark, {-99: batches[1][max(set(batches[1]) - {2**63 - 1})]}
            )
        )
    ).values()
    assert match["spans"][0]["start"] == 0 and SuffixIndex(spark, path).level_sizes == [
        4
    ]


def test_adding_a_batch_is_idempotent(spark, tmp_path):
    rng = random.Random(6)
    path = str(tmp_path / "index")
    texts = {n: random_text(rng, 40) for n in range(20)}
    texts[20] = f"{random_text(rng, 5)} {texts[3]}"
    first_result = collect_by_id(
        SuffixIndex.create(make_documents_df(spark, texts), path).add(
            make_documents_df(spark, texts)
        )
    )
    recovered_index = SuffixIndex(spark, path)
    assert (
        first_result.keys() == {20}
        and collect_by_id(recovered_index.add(make_dirty_documents_df(spark, texts)))
        == first_result
    )
    assert recovered_index.level_sizes == SuffixIndex(spark, path).level_sizes == [1]


def test_handles_empty_input_and_rejects_invalid_params(spark, tmp_path):
    assert remove_repeated_bytes(make_documents_df(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="match length"):
        remove_repeated_bytes(make_documents_df(spark, {}), min_bytes=3)
    with pytest.raises(FileNotFoundError):
        SuffixIndex(spark, str(tmp_path))
