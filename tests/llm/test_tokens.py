"""Test the bulk encoder, token counts and token store against the tokenizer library's output on full texts."""

import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinrec.llm import token_counts, tokenizer
from kinrec.llm.perfect_hash import (
    compute_buckets,
    find_pilots,
    compute_fingerprints,
    compute_slots,
)
from kinrec.llm.token_counts import count_tokens
from kinrec.llm.token_store import TokenStore
from tests.llm.brute_force import token_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_dirty_documents_df,
    make_overlapping_texts,
    random_text,
)

EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
        "\u2028",
        "\u3000",
    ),
    *(
        "a",
        "the",
        "'",
        "'ll",
        "'s",
        "1",
        "2024",
        "!",
        "...",
        "é",
        "Ж",
        "नि",
        "한",
        "漢",
        "🙂",
        "\0",
    ),
    *("<|endoftext|>", "<|"),
]


def word_bpe_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoder():
    return tokenizer.Encoder(Tokenizer.from_file(tokenizer.default_tokenizer()))


def encode(encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
        | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode(encoder, texts) == list(map(token_ids, texts))


def test_encoding_is_correct_after_cache_eviction(encoder, monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMO_BYTES", 2_000)
    for seed in range(5):
        text = random_text(random.Random(seed), 500)
        assert encode(encoder, [text]) == [token_ids(text)]


@pytest.mark.parametrize("word_level", [False, True])
def test_chunked_token_counts_match_full_text_counts(spark, word_level):
    rng = random.Random(1)
    path = word_bpe_tokenizer_path() if word_level else None
    texts = EDGE_CASE_TEXTS | {
        n: "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(900)))
        for n in range(60)
    }
    # These texts have no split point in their first chunk overlaps; the last text has none in any overlap.
    texts |= {
        100: f"{random_text(rng, 40)} {'x' * 200} {random_text(rng, 900)}",
        101: "a" + " " * 700 + "b",
        102: "z" * 3_000,
    }
    texts |= {103: " ".join("abcdefg" * 3_000)}
    actual = collect_by_id(
        count_tokens(
            make_dirty_documents_df(spark, texts),
            path,
            chunk_chars=100,
            overlap_chars=70,
        )
    )
    expected = {
        n: (len((text or "").encode()), len(token_ids(text, path)))
        for n, text in texts.items()
    }
    assert {
        doc_id: (row["n_bytes"], row["n_tokens"]) for doc_id, row in actual.items()
    } == expected
    assert actual[103]["n_chunks"] == 420 and actual[102]["n_chunks"] == 1
    # Only the chunk boundaries at the 200-letter run are dropped.
    assert 1 <= len(range(0, len(texts[100]) - 70, 100)) - actual[100]["n_chunks"] <= 3


def test_failed_chunk_boundary_reencodes_only_adjacent_chunks(spark, monkeypatch):
    rng = random.Random(2)
    extents_per_call = []
    encode_chunks = token_counts._encode_chunks

    def spy_encode_chunks(texts_df, shared_tokenizer):
        extents_per_call.append(
            sorted(
                tuple(extent) for row in texts_df.collect() for extent in row.extents
            )
        )
        return encode_chunks(texts_df, shared_tokenizer)

    monkeypatch.setattr(token_counts, "_encode_chunks", spy_encode_chunks)
    text = f"{random_text(rng, 2_000)[:5_900]} {'x' * 400} {random_text(rng, 4_000)}"[
        :20_000
    ]
    (row,) = count_tokens(
        make_documents_df(spark, {1: text}), chunk_chars=2_000, overlap_chars=150
    ).collect()
    assert (row.n_tokens, row.n_chunks) == (len(token_ids(text)), 10)
    assert len(extents_per_call[0]) == 10 and extents_per_call[1:] == [
        [(4_000, 150, 6_000, 1_200), (6_000, 1_200, 8_000, 150)]
    ]


def test_count_tokens_handles_empty_input_and_rejects_invalid_params(spark):
    assert count_tokens(make_documents_df(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="chunk_chars"):
        count_tokens(make_documents_df(spark, {}), chunk_chars=10, overlap_chars=20)


@pytest.mark.parametrize("n_keys", [*range(12), 1_000, 70_000])
def test_perfect_hash_uses_every_slot_once(n_keys):
    fingerprints = compute_fingerprints(np.arange(n_keys) * 2**20 - 5)
    slots = compute_slots(
        fingerprints,
        find_pilots(fingerprints)[compute_buckets(fingerprints, n_keys)],
        n_keys,
    )
    assert sorted(slots) == list(range(n_keys))


def test_token_store_round_trips_via_bulk_read_key_lookup_and_raw_files(
    spark, tmp_path
):
    texts = dict(
        sorted(
            (
                make_overlapping_texts(7)
                | {2_000: random_text(random.Random(7), 100_000)}
            ).items()
        )
    )
    path = str(tmp_path / "token store")
    expected = {doc_id: [*token_ids(text), 2] for doc_id, text in texts.items()}
    TokenStore.write(
        make_dirty_documents_df(spark, texts),
        path,
        end_id=2,
        ids_per_shard=900,
        keys_per_part=2,
    )
    store = TokenStore.open(path)

    shards = sorted(Path(path, "shards").iterdir())
    raw_tokens = np.concatenate([np.fromfile(shard, store.dtype) for shard in shards])
    assert len(shards) > 5 and raw_tokens.tolist() == [
        token for ids in expected.values() for token in ids
    ]
    assert (store.n_documents, store.n_tokens) == (len(texts), len(raw_tokens))
    assert {doc_id: store.get(doc_id).tolist() for doc_id in texts} == expected
    assert all(store.get(missing_key) is None for missing_key in range(5_000, 5_200))

    lookup_keys = [*list(texts)[:20], *list(texts)[20::2]]
    actual = collect_by_id(
        store.read(
            make_documents_df(
                spark,
                [
                    (key, None)
                    for key in [*lookup_keys, *lookup_keys, None, *range(5_000, 5_200)]
                ],
            )
        )
    )
    starts = dict(zip(expected, accumulate(map(len, expected.values()), initial=0)))
    assert {
        n: (row["start"], np.frombuffer(row["ids"], "<u4").tolist())
        for n, row in actual.items()
    } == {n: (starts[n], expected[n]) for n in lookup_keys}


def test_token_store_handles_empty_input_and_rejects_invalid_params(spark, tmp_path):
    store = TokenStore.write(make_documents_df(spark, {}), str(tmp_path), end_id=2)
    assert (
        store.get(1) is None
        and store.read(make_documents_df(spark, {1: "a"})).isEmpty()
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(make_documents_df(spark, {}), str(tmp_path), end_id=2)
    with pytest.raises(ValueError, match="end_id"):
        TokenStore.write(
            make_documents_df(spark, {}), str(tmp_path / "other"), end_id=70_000
        )
