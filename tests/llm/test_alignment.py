import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinrec.llm.alignment import (
    SENTENCEPIECE_MODEL_FILE,
    align_tokens,
    link_counts,
    token_overlaps,
    with_groups,
    with_link_support,
)
from kinrec.llm.spelling import SentencePieceAdapter
from kinrec.llm.tokenizer import default_tokenizer
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_dirty_documents_df,
    random_text,
)
from tests.support import assert_rows_equal, collect_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "the",
    "ing",
    "é",
    "ā",
    "🙂",
    "漢",
    "12",
    ";",
    "'s",
    "</s>",
    "<0x41>",
    "▁",
]
SUMMARY_COLUMNS = [
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "groups",
    "n_links",
    "n_best",
    "count_sum",
]


def make_mixed_texts(seed: int) -> dict[int, str]:
    rng = random.Random(seed)
    texts = [" ", "a ", "a  ", " a", "<unk> <s>", "one ▁ mark", " " * 70]
    texts += [random_text(rng, 20) for _ in range(20)] + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=9)) for _ in range(60)
    ]
    return EDGE_CASE_TEXTS | dict(enumerate(texts + texts[8:12]))


def summarize_alignments(alignments_df) -> dict[int, dict]:
    return collect_by_id(
        with_groups(with_link_support(alignments_df)).select(*SUMMARY_COLUMNS)
    )


def test_alignments_match_brute_force_on_dirty_rows_and_long_texts(spark):
    texts = make_mixed_texts(1) | {
        500: random_text(random.Random(1), 60_000),
        501: "x" * 20_000,
    }
    actual = summarize_alignments(align_tokens(make_dirty_documents_df(spark, texts)))
    assert actual == brute_force.alignments(texts)
    assert all(
        actual[doc_id] == dict.fromkeys(SUMMARY_COLUMNS[1:], 0) | {"groups": ""}
        for doc_id in (-5, -4, 5)
    )


def test_token_overlaps_returns_all_pairs_with_overlapping_byte_ranges(spark):
    texts, expected = make_mixed_texts(2), []
    for doc_id, text in texts.items():
        tokens_a, tokens_b = brute_force.token_ranges(text)
        boundaries = {token[2] for token in tokens_a} & {token[2] for token in tokens_b}
        expected += [
            (
                doc_id,
                sum(boundary <= a[1] for boundary in boundaries),
                pos_a,
                pos_b,
                a[0],
                b[0],
                a[2] == b[2],
            )
            for pos_a, a in enumerate(tokens_a)
            for pos_b, b in enumerate(tokens_b)
            if a[1] < b[2] and b[1] < a[2]
        ]
    alignments_df = align_tokens(make_documents_df(spark, texts))
    assert_rows_equal(token_overlaps(alignments_df), expected)
    assert sum(
        row["n_overlaps"] for row in collect_by_id(alignments_df).values()
    ) == len(expected)


def test_link_counts_mark_ties_as_best_and_are_symmetric(spark):
    docs_df = make_documents_df(spark, {1: "12", 2: "22", 3: "33", 4: "33", 5: "13"})
    counts = collect_rows(link_counts(align_tokens(docs_df)))
    assert sorted(row[2:] for row in counts) == [
        (1, False),
        (1, True),
        (1, True),
        (2, True),
    ]
    swapped_df = link_counts(
        align_tokens(
            docs_df, default_tokenizer(SENTENCEPIECE_MODEL_FILE), default_tokenizer()
        )
    )
    assert_rows_equal(
        swapped_df.select("id_b", "id_a", "count"), [row[:3] for row in counts]
    )


@pytest.fixture(scope="module")
def piece_speller() -> SentencePieceAdapter:
    return SentencePieceAdapter(
        brute_force.plain_tokenizers()[1].serialized_model_proto()
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), min_size=1
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(piece_speller, texts):
    ids, offsets = piece_speller.encode(pa.array([f" {text}" for text in texts]))
    expected = brute_force.plain_tokenizers()[1].encode(texts)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_handles_input_without_tokens_and_rejects_unknown_tokenizer_format(spark):
    assert summarize_alignments(align_tokens(make_documents_df(spark, {}))) == {}
    no_tokens_df = align_tokens(make_documents_df(spark, {1: None, 2: "▁"}))
    assert (
        summarize_alignments(no_tokens_df) == brute_force.alignments({1: None, 2: None})
        and token_overlaps(no_tokens_df).isEmpty()
    )
    with pytest.raises(ValueError, match="must end in"):
        align_tokens(make_documents_df(spark, {}), "ranks.txt")
