"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the output of the previous stage. Every stage except the last
filters ``docs`` and preserves all its columns, regardless of their names. Rows with a null id are dropped, and rows
are deduplicated by id, keeping the greatest text in sort order. Empty input produces empty output.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col

from kinrec.llm.corpus import deduplicate_by_id, read_table, settle
from kinrec.llm.decontamination import drop_leaks
from kinrec.llm.exact_dedup import exact_duplicates
from kinrec.llm.id_sets import exclude_ids
from kinrec.llm.jaccard import near_duplicate_groups
from kinrec.llm.language import LanguageModel
from kinrec.llm.packing import pack_sequences

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Keep documents confidently identified as a known language. Null and empty texts are dropped.

    If no ``model`` is given, one is fitted on the ``lang`` column. Unlabelled documents can still pass the filter.
    If there are no labels to fit on, warn and keep every document that contains a letter.
    """
    model = model or LanguageModel.fit(docs)
    unique_docs = deduplicate_by_id(docs)
    if not model.families:
        if not unique_docs.isEmpty():
            warnings.warn(
                "no document has a language and no model was given, so every text with a letter stays"
            )
        return unique_docs.filter(col("text").rlike(r"\p{L}"))
    return unique_docs.filter(
        model.language_of(spark, "text")["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the smallest id. Null text is treated as empty."""
    return exclude_ids(
        deduplicate_by_id(docs),
        exact_duplicates(docs, ignore_case=True).filter("NOT kept"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Documents with no words are all kept.
    """
    return exclude_ids(
        deduplicate_by_id(docs),
        near_duplicate_groups(docs).filter("doc_id != component_id"),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``. Those with no words are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 1,024 token ids, listing the documents and pieces in each.

    A null text is encoded as a single end-of-document token.
    """
    return pack_sequences(docs).withColumn("doc_ids", array_distinct("pieces.doc_id"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), docs)
    return docs
