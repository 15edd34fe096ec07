"""Test the corpus queries and pipeline on the sample tables against SQL or brute-force references."""

import hashlib
import random
import re
import zlib
from itertools import accumulate, compress

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit, when

import corpus_pipeline
from kinrec.llm import queries
from kinrec.llm.collocations import PhraseParams
from kinrec.llm.corpus import read_table
from kinrec.llm.language import LanguageModel
from kinrec.llm.line_dedup import LineParams
from tests.brute_force import group_by_key
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_documents_df,
    make_dirty_documents_df,
    random_text,
)
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def documents(spark, small_shop) -> dict[int, dict]:
    return dict(
        sorted(collect_by_id(read_table(spark, small_shop, "documents")).items())
    )


@pytest.fixture(scope="module")
def ids(documents) -> dict[int, list[int]]:
    return {
        doc_id: brute_force.token_ids(row["text"]) for doc_id, row in documents.items()
    }


@pytest.fixture(scope="module")
def leaking(spark, small_shop, documents) -> set[int]:
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} "

    benchmark_texts = [
        normalize(row.text)
        for row in read_table(spark, small_shop, "benchmark").collect()
    ]
    texts = {doc_id: normalize(row["text"]) for doc_id, row in documents.items()}
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_texts)
    }


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def token_ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    "name",
    [
        "exact_copies",
        "repeated_passages",
        "near_duplicates",
        "common_lines",
        "top_collocations",
    ],
)
def test_query_matches_reference_sql(spark, small_shop, name):
    assert_matches_sql(
        getattr(queries, name)(spark, small_shop),
        getattr(queries, f"{name.upper()}_SQL"),
        small_shop,
    )


def test_repeated_bytes(spark, small_shop, documents):
    texts = {doc_id: row["text"].encode() for doc_id, row in documents.items()}
    expected = []
    for doc_id, spans in brute_force.repeated_spans(texts, 50).items():
        n_bytes = len(texts[doc_id])
        deduped = brute_force.remove_spans(texts[doc_id], spans)
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert_rows_equal(queries.repeated_bytes(spark, small_shop), expected)


def test_stored_token_ids(spark, small_shop, ids):
    starts = accumulate((len(tokens) + 1 for tokens in ids.values()), initial=0)
    expected = [
        (doc_id, start, len(tokens) + 1, token_ids_crc32([*tokens, 2]))
        for (doc_id, tokens), start in zip(ids.items(), starts)
    ]
    assert_rows_equal(queries.stored_token_ids(spark, small_shop), expected)


def test_token_counts(spark, small_shop, documents, ids):
    expected = [
        (n, len(row["text"].encode()), len(ids[n]), len(ids[n]) > 1024)
        for n, row in documents.items()
    ]
    assert_rows_equal(
        queries.token_counts(spark, small_shop).drop("n_chunks"), expected
    )


def test_exact_copies(spark, small_shop, documents):
    groups = group_by_key(
        (brute_force.lower_ascii(row["text"]), doc_id)
        for doc_id, row in documents.items()
    )
    expected = [
        (n, max(doc_ids), len(doc_ids), n == max(doc_ids), digest(text))
        for text, doc_ids in groups.items()
        for n in doc_ids
    ]
    assert_rows_equal(queries.exact_copies(spark, small_shop), expected)


def test_repeated_passages(spark, small_shop, documents):
    texts = {
        doc_id: brute_force.split_words(row["text"])
        for doc_id, row in documents.items()
    }
    expected = []
    for doc_id, spans in brute_force.repeated_spans(texts, 50).items():
        n_words = len(texts[doc_id])
        deduped = brute_force.remove_spans(texts[doc_id], spans)
        expected.append(
            (doc_id, n_words, n_words - len(deduped), digest(" ".join(deduped)))
        )
    assert_rows_equal(queries.repeated_passages(spark, small_shop), expected)


def test_near_duplicates(spark, small_shop, documents):
    shingles = {
        doc_id: brute_force.shingles(row["text"]) for doc_id, row in documents.items()
    }
    labels = brute_force.connected_components(
        shingles, brute_force.jaccard_pairs(shingles)
    )
    assert_rows_equal(
        queries.near_duplicates(spark, small_shop),
        [(n, len(shingles[n]), labels[n]) for n in shingles],
    )


def test_packed_pieces(spark, small_shop, ids):
    pieces = queries.packed_pieces(spark, small_shop).collect()
    assert all(
        piece.ids_crc32
        == token_ids_crc32([*ids[piece.doc_id], 0][piece.start :][: piece.length])
        for piece in pieces
    )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(len(tokens) + 1 for tokens in ids.values())
    assert total_tokens > 0.98 * 1024 * len({piece.sequence_id for piece in pieces})


def test_benchmark_leaks(spark, small_shop, leaking):
    actual = collect_by_id(queries.benchmark_leaks(spark, small_shop))
    assert (
        leaking
        and {doc_id for doc_id, row in actual.items() if row["contaminated"]} == leaking
    )


def test_language_accuracy_on_held_out_documents(spark, small_shop, documents):
    predictions = collect_by_id(queries.languages(spark, small_shop))
    held_out = [
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert (
        sorted(doc_id for doc_id, row in predictions.items() if row["held_out"])
        == held_out
    )
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == documents[doc_id]["lang"]
                for doc_id in held_out
            ]
        )
        >= 0.97
    )


def test_chat_formatting_round_trips(spark, small_shop):
    # Add a synthetic conversation made up of chat template control strings.
    extra_turns = [
        (-1, turn, role, "</s>[INST] ok [/INST]")
        for turn, role in enumerate(("user", "assistant"))
    ]
    conversations_df = read_table(spark, small_shop, "conversations")
    turns_df = conversations_df.union(
        spark.createDataFrame(extra_turns, conversations_df.schema)
    )
    expected = []
    for conv_id, messages in group_by_key(
        (row[0], row[2:]) for row in sorted(collect_rows(turns_df))
    ).items():
        loss_text = "".join(text for role, text in messages if role == "assistant")
        expected.append(
            (
                conv_id,
                len(messages),
                digest("".join(f"{r}\n{t}\n" for r, t in messages)),
                len(loss_text),
                digest(loss_text),
            )
        )
    assert_rows_equal(
        queries.chat_digests(turns_df).drop("formatted_chars", "n_windows"), expected
    )


def test_common_lines(spark, medium_shop):
    texts = {
        n: row["text"]
        for n, row in collect_by_id(read_table(spark, medium_shop, "documents")).items()
    }
    expected = []
    for doc_id, keep_mask in brute_force.line_keep_masks(
        texts, LineParams(keep="largest")
    ).items():
        deduped = "\n".join(compress(texts[doc_id].split("\n"), keep_mask))
        expected.append(
            (doc_id, len(keep_mask), keep_mask.count(False), digest(deduped))
        )
    assert any(row[2] for row in expected)
    assert_rows_equal(queries.common_lines(spark, medium_shop), expected)


def test_aligned_tokens(spark, small_shop, documents):
    expected = brute_force.alignments(
        {doc_id: row["text"] for doc_id, row in documents.items()}
    )
    for row in expected.values():
        groups = row.pop("groups")
        row["groups_sha256"] = groups and digest(groups)
    assert (
        collect_by_id(queries.aligned_tokens(spark, small_shop).drop("n_overlaps"))
        == expected
    )


def test_top_collocations(spark, medium_shop):
    rows = read_table(spark, medium_shop, "documents").select("lang", "text").collect()
    expected = brute_force.collocations(rows, PhraseParams())
    assert expected
    assert_rows_equal(queries.top_collocations(spark, medium_shop), expected)


def test_pipeline_packs_exactly_the_clean_documents(
    spark, small_shop, documents, ids, leaking
):
    shingles = {
        doc_id: brute_force.shingles(row["text"]) for doc_id, row in documents.items()
    }
    clean_doc_ids = (
        set(
            brute_force.connected_components(
                shingles, brute_force.jaccard_pairs(shingles)
            ).values()
        )
        - leaking
    )
    sequences = corpus_pipeline.run(spark, small_shop).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == clean_doc_ids
    assert sum(row.n_tokens for row in sequences) == sum(
        len(ids[doc_id]) + 1 for doc_id in clean_doc_ids
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", {1, 2, 3}),
        ("exact_dedup", {2, 5}),
        ("near_dedup", {5, 6}),
        ("decontamination", {7}),
    ],
)
def test_filter_stage_drops_expected_documents_from_dirty_input(
    spark, small_shop, name, dropped
):
    rng = random.Random(0)
    stage = dict(corpus_pipeline.STAGES)[name]
    text = random_text(rng, 200)
    benchmark_text = read_table(spark, small_shop, "benchmark").first().text
    texts = {
        1: None,
        2: "",
        3: "12 34",
        4: text,
        5: text.replace("ka", "KA"),
        6: apply_random_edits(rng, text, 1),
    }
    texts |= {
        7: f"{random_text(rng, 30)} {benchmark_text}",
        8: random_text(rng, 50_000),
    }
    extra_columns = {
        "lang": when(col("doc_id") != 4, "xx"),
        "tags": create_map(lit("a"), lit(1)),
    }
    docs_df = make_dirty_documents_df(spark, texts).withColumns(extra_columns)
    filtered_df = stage(spark, docs_df, small_shop)
    assert filtered_df.dtypes == docs_df.dtypes
    assert {n: row["text"] for n, row in collect_by_id(filtered_df).items()} == {
        n: texts[n] for n in texts.keys() - dropped
    }


def test_language_filter_retains_unlabelled_corpus(spark, small_shop, documents):
    texts = {doc_id: row["text"] for doc_id, row in list(documents.items())[:20]}
    docs_df = make_documents_df(
        spark, texts | {-1: None, -2: "12 34", -3: "漢字と仮名"}
    ).withColumn("lang", lit(None).cast("string"))
    with pytest.warns(UserWarning, match="no document has a language"):
        assert collect_by_id(
            corpus_pipeline.keep_known_languages(spark, docs_df, small_shop)
        ).keys() == {*texts, -3}
    model = LanguageModel.fit(read_table(spark, small_shop, "documents"))
    assert (
        collect_by_id(
            corpus_pipeline.keep_known_languages(spark, docs_df, small_shop, model)
        ).keys()
        == texts.keys()
    )


def test_packing_stage_preserves_all_tokens_from_dirty_input(spark, small_shop):
    texts = EDGE_CASE_TEXTS | {8: random_text(random.Random(0), 50_000)}
    sequences = corpus_pipeline.pack(
        spark, make_dirty_documents_df(spark, texts), small_shop
    ).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == texts.keys()
    assert sum(row.n_tokens for row in sequences) == sum(
        len(brute_force.token_ids(t)) + 1 for t in texts.values()
    )


def test_all_stages_handle_empty_input(spark, small_shop):
    empty_df = make_documents_df(spark, {}).withColumn("lang", lit("xx"))
    assert all(
        stage(spark, empty_df, small_shop).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
