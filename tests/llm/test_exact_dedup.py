import hashlib

import pytest

from kinrec.llm import corpus, exact_dedup
from kinrec.llm.exact_dedup import exact_duplicates
from kinrec.operators import skew
from tests.llm.brute_force import lower_ascii
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_dirty_documents_df,
    get_executed_plan,
)

TEXTS = EDGE_CASE_TEXTS | {
    1: "Été à Nice",
    2: "ÉTé à NICE",
    3: "été à nice",
    4: "plain",
    5: "PLAIN",
    6: "plain ",
}
TEXTS |= {7: "long " * 300_000, 8: "LONG " * 300_000, 9: "İ", 10: "i"} | {
    100 + n: "a hot text" for n in range(30)
}


def expected(normalize, select_keep_id) -> dict:
    result = {}
    for doc_id, text in TEXTS.items():
        group = [
            other_id
            for other_id in TEXTS
            if normalize(TEXTS[other_id]) == normalize(text)
        ]
        digest = hashlib.sha256(normalize(text).encode()).hexdigest()
        keep_id = select_keep_id(group)
        result[doc_id] = {
            "keep_id": keep_id,
            "group_size": len(group),
            "kept": keep_id == doc_id,
            "text_sha256": digest,
        }
    return result


def test_keeps_smallest_id_per_duplicate_group(spark):
    assert collect_by_id(
        exact_duplicates(make_dirty_documents_df(spark, TEXTS))
    ) == expected(lambda text: text or "", min)


def test_hash_collisions_and_salting_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HASH_HEX_DIGITS", 0)
    monkeypatch.setattr(exact_dedup, "COPIES_PER_SALT", 7)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    result_df = exact_duplicates(
        make_dirty_documents_df(spark, TEXTS), keep="largest", ignore_case=True
    )
    assert collect_by_id(result_df) == expected(lower_ascii, max)


def test_uses_no_python_udfs_and_handles_empty_input(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        exact_dedup,
        "settle",
        lambda df, *args: plans.append(get_executed_plan(df)) or corpus.settle(df),
    )
    plans.append(
        get_executed_plan(exact_duplicates(make_documents_df(spark, {1: "a", 2: "a"})))
    )
    assert not any(
        node in plan for plan in plans for node in ("Python", "Arrow", "Pandas")
    )
    assert exact_duplicates(make_documents_df(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="keep"):
        exact_duplicates(make_documents_df(spark, {}), keep="newest")
