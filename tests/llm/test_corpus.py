import math
import re

from pyspark.sql.functions import lit

from kinrec.llm.corpus import attach, settle
from kinrec.operators import skew
from kinrec.sources.files import input_bytes
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_overlapping_texts,
    get_executed_plan,
)


def test_hash_join_partition_count_scales_with_corpus_size(spark, monkeypatch):
    texts = make_overlapping_texts(0)
    docs_df = settle(make_documents_df(spark, texts))
    monkeypatch.setattr(skew, "MAX_BYTES_PER_TASK", math.ceil(input_bytes(docs_df) / 9))
    joined_df = attach(docs_df, docs_df.select("doc_id", lit(1).alias("fact")))
    assert re.findall(
        r"hashpartitioning\(doc_id#\d+L, (\d+)\)", get_executed_plan(joined_df)
    ) == ["9", "9"]
    assert collect_by_id(joined_df) == {
        doc_id: {"text": text, "fact": 1} for doc_id, text in texts.items()
    }
