import random

from kinrec.llm.substring_dedup import find_repeats, remove_repeated_passages
from kinrec.operators import skew
from tests.llm.brute_force import remove_spans, repeated_spans, split_words
from tests.llm.support import (
    collect_by_id,
    apply_random_edits,
    make_documents_df,
    make_dirty_documents_df,
    make_overlapping_texts,
    random_text,
    span_pairs,
)


def assert_equals_brute_force(docs_df, texts: dict, min_words: int) -> dict:
    words_by_doc = {doc_id: split_words(text) for doc_id, text in sorted(texts.items())}
    actual = collect_by_id(remove_repeated_passages(docs_df, min_words))
    expected = repeated_spans(words_by_doc, min_words)
    assert {doc_id: span_pairs(row) for doc_id, row in actual.items()} == expected
    for doc_id, words in words_by_doc.items():
        assert actual[doc_id]["n_words"] == len(words)
        assert split_words(actual[doc_id]["text"]) == remove_spans(
            words, expected[doc_id]
        )
    return actual


def test_dedup_matches_brute_force_with_skewed_anchors(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
    texts = make_overlapping_texts(3)
    actual = assert_equals_brute_force(make_dirty_documents_df(spark, texts), texts, 12)
    assert all(
        row["text"] == (texts[doc_id] or "")
        for doc_id, row in actual.items()
        if not row["spans"]
    )


def test_handles_long_documents_and_false_positive_first_anchor_match(spark):
    rng = random.Random(4)
    long_text = random_text(rng, 40_000)
    passage = random_text(rng, 50).split()
    texts = {
        1: long_text,
        2: apply_random_edits(rng, long_text, 300),
        3: f"{random_text(rng, 7)} {long_text[100_000:130_000]}",
    }
    # Every anchor of the passage first occurs in document 4, but only 5 and 6 contain the full 50-word passage.
    texts |= {4: " ".join(["own", *passage[:49], "own", *passage[1:], "own"])}
    texts |= {
        5: " ".join(passage),
        6: "keep\tthis " + "\n".join(passage) + "  and this",
    }
    actual = assert_equals_brute_force(make_documents_df(spark, texts), texts, 50)
    assert not actual[5]["spans"] and actual[6]["text"] == "keep\tthis and this"


def test_find_repeats_returns_maximal_span_across_segments_with_source(spark):
    rng = random.Random(6)
    shared_text = random_text(rng, 3_000)
    repeats_df = find_repeats(
        make_documents_df(
            spark, {7: f"a b c {shared_text} d", 9: f"e {shared_text} f g"}
        )
    )
    assert [tuple(row) for row in repeats_df.collect()] == [(9, 1, 3001, 7, 3)]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, {})).isEmpty()
