import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinrec.llm import decontamination
from kinrec.llm.decontamination import (
    HammingIndex,
    LeakParams,
    find_best_span,
    find_leaks,
    extract_normalized_words,
    simhashes,
)
from tests.llm.brute_force import max_span_cosine, shingle_cosine
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_documents_df,
    make_dirty_documents_df,
    random_text,
    words,
)

SHORT_WORD_LISTS = st.lists(
    st.sampled_from([b"a", b"bb", b"c", b"dddd"]), min_size=1, max_size=16
)


def benchmark(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def collect_matched_item_ids(leaks_df) -> dict[int, list]:
    rows = collect_by_id(leaks_df)
    assert all(row["contaminated"] == bool(row["matches"]) for row in rows.values())
    return {
        doc_id: [match["item_id"] for match in row["matches"]]
        for doc_id, row in rows.items()
    }


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    queries = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(13)))
        for value in fingerprints * 5
    ]
    actual = set(
        HammingIndex(np.array(fingerprints, np.uint64), radius).search(
            np.array(queries, np.uint64)
        )
    )
    distances = {
        (i, j): (a ^ b).bit_count()
        for i, a in enumerate(queries)
        for j, b in enumerate(fingerprints)
    }
    assert actual == {
        pair for pair, distance in distances.items() if distance <= radius
    }


def test_prefix_sum_simhashes_match_per_window_computation():
    text = random_text(random.Random(0), 20_000)
    words = extract_normalized_words([text])
    starts = np.arange(0, 19_970, 331)
    weights = np.array(
        [
            min(len(word), decontamination.MAX_WORD_WEIGHT)
            for word in words.values.to_pylist()
        ]
    )
    signs = (
        np.unpackbits(words.hashes().view(np.uint8)).reshape(-1, 64).astype(int) * 2 - 1
    )
    expected = [
        np.packbits(weights[i : i + 30] @ signs[i : i + 30] > 0).view(np.uint64)[0]
        for i in starts
    ]
    assert simhashes(words, {30: starts})[30].tolist() == expected


def test_shingles_are_weighted_by_byte_length():
    # The shared shingle has 3 bytes, and the other two have 4 each.
    assert shingle_cosine(
        [b"a", b"bb", b"cc"], [b"a", b"bb", b"dd"], 2
    ) == pytest.approx(9 / 25)
    assert find_best_span([b"a", b"bb", b"cc"], [b"a", b"bb", b"dd"], 2) == (
        3 / 5,
        0,
        2,
    )
    assert find_best_span([b"a", b"b"], [b"a"], 5)[0] == 0


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(SHORT_WORD_LISTS, SHORT_WORD_LISTS, st.integers(1, 3))
def test_best_span_matches_brute_force_with_repeated_shingles(item, text, width):
    similarity, start, end = find_best_span(item, text, width)
    assert (
        similarity
        == pytest.approx(max_span_cosine(item, text, width))
        == shingle_cosine(item, text[start:end], width)
    )


def perturb_item(rng: random.Random, item: list[str], kind: str) -> list[str]:
    """Truncate an item at one end, or apply edits of one kind up to roughly what a 0.8 similarity threshold allows."""
    if kind == "cut off":
        size = round(len(item) * rng.uniform(0.7, 0.95))
        return rng.choice((item[:size], item[-size:]))
    edited = list(item)
    for _ in range(rng.randint(1, 1 + len(item) // 25)):
        pos = rng.randrange(len(edited))
        edited[pos : pos + (kind != "inserted")] = words(rng, kind != "deleted")
    return edited


@pytest.mark.parametrize("kind", ["changed", "inserted", "deleted", "cut off"])
@pytest.mark.parametrize(
    "sizes", [(8, 11), (12, 17), (18, 26), (27, 40), (41, 61), (62, 139)]
)
def test_recall_against_brute_force_per_size_class(sizes, kind):
    rng = random.Random(sizes[0])
    items = [words(rng, rng.randint(*sizes)) for _ in range(6_000 // sizes[1])]
    texts = [
        " ".join(
            [
                *words(rng, rng.randrange(9)),
                *perturb_item(rng, item, kind),
                *words(rng, 3),
            ]
        )
        for item in items
    ]
    items = list(map(" ".join, items))
    actual = decontamination.BenchmarkIndex(
        list(enumerate(items)), LeakParams()
    ).search(pa.array(texts))
    expected = [
        max_span_cosine(
            *(extract_normalized_words([text]).values.to_pylist() for text in pair), 5
        )
        for pair in zip(items, texts)
    ]
    for item_id, (matches, similarity) in enumerate(zip(actual, expected)):
        assert [match[:2] for match in matches] in (
            [],
            [(pytest.approx(similarity), item_id)],
        )
    n_leaks = sum(similarity >= 0.8 for similarity in expected)
    assert n_leaks >= 20 and sum(map(len, actual)) >= 0.9 * n_leaks


def test_finds_exact_matches_in_unsegmented_scripts_and_reports_ties(spark):
    items = {
        1: "地球绕太阳公转一周需要多少天",
        2: "日本で一番高い山はどこにありますか",
        3: "เมืองหลวงของประเทศไทยคืออะไร",
    }
    texts = {
        1: f"老师问我们{items[1]}我不知道",
        2: f"先生が{items[2]}と聞いた",
        3: f"ครูถามว่า{items[3]}นักเรียนตอบ",
    }
    texts[4] = "太阳和地球之间的距离是多少"
    actual = collect_matched_item_ids(
        find_leaks(
            make_documents_df(spark, texts), benchmark(spark, items | {9: items[1]})
        )
    )
    assert actual == {1: [9, 1], 2: [2], 3: [3], 4: []}


@pytest.mark.parametrize("bytes_per_scan", [2**22, 6_000])
def test_finds_benchmark_items_at_any_offset(spark, monkeypatch, bytes_per_scan):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_SCAN", bytes_per_scan)
    rng = random.Random(1)
    items = {
        n: " ".join(f"q{n}w{k}" for k in range(n))
        for n in (1, 2, 4, 5, 7, 11, 13, 17, 26, 40, 61, 900)
    }
    texts, expected = dict(EDGE_CASE_TEXTS), {doc_id: [] for doc_id in EDGE_CASE_TEXTS}
    for item_id, item in items.items():
        for offset in range(12):
            variant = item.upper().replace(" ", "!!\n“") if offset % 2 else item
            texts[100 * item_id + offset] = (
                f"{random_text(rng, offset)} {variant} {random_text(rng, offset % 3)}"
            )
            expected[100 * item_id + offset] = [item_id]
    shuffled = " ".join(rng.sample(items[40].split(), 40))
    texts |= {
        1: f"{random_text(rng, 150_000)} {items[26]}",
        2: shuffled,
        3: items[61][:200] + random_text(rng, 50),
    }
    expected |= {1: [26], 2: [], 3: []}
    rows = [*items.items(), (7, items[7]), (50, None), (51, ""), (52, "?!")]
    assert (
        collect_matched_item_ids(
            find_leaks(make_dirty_documents_df(spark, texts), benchmark(spark, rows))
        )
        == expected
    )
    clean_df = decontamination.drop_leaks(
        make_dirty_documents_df(spark, texts), benchmark(spark, rows)
    )
    assert collect_by_id(clean_df).keys() == {
        doc_id for doc_id, item_ids in expected.items() if not item_ids
    }


def test_detects_and_locates_most_lightly_edited_items(spark):
    rng = random.Random(2)
    items = {n: random_text(rng, 60) for n in range(100)}
    texts = {
        n: f"{random_text(rng, 20)} {apply_random_edits(rng, item, 1)} {random_text(rng, 20)}"
        for n, item in items.items()
    }
    rows = collect_by_id(
        find_leaks(make_documents_df(spark, texts), benchmark(spark, items))
    )
    contaminated = [
        (doc_id, row["matches"]) for doc_id, row in rows.items() if row["contaminated"]
    ]
    assert len(contaminated) >= 95
    for doc_id, (match,) in contaminated:
        item, text = (
            extract_normalized_words([source[doc_id]]).values.to_pylist()
            for source in (items, texts)
        )
        assert match["item_id"] == doc_id and 20 <= match["start"] < match["end"] <= 80
        assert match["similarity"] == pytest.approx(max_span_cosine(item, text, 5))
        assert (
            match["similarity"]
            == shingle_cosine(item, text[match["start"] : match["end"]], 5)
            >= 0.8
        )


def test_handles_empty_inputs_and_null_item_id_and_rejects_invalid_params(spark):
    docs_df = make_documents_df(spark, {1: "Die Straße ist lang", 2: "other"})
    assert collect_matched_item_ids(find_leaks(docs_df, benchmark(spark, {}))) == {
        1: [],
        2: [],
    }
    assert collect_matched_item_ids(
        find_leaks(docs_df, benchmark(spark, [(None, "STRASSE IST")]))
    ) == {1: [None], 2: []}
    assert find_leaks(
        make_documents_df(spark, {}), benchmark(spark, {1: "a b"})
    ).isEmpty()
    with pytest.raises(ValueError, match="min_similarity"):
        LeakParams(min_similarity=0)
