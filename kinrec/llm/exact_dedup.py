"""Exact deduplication with built-in functions only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    sha2,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from kinrec.llm.corpus import attach, settle, select_texts
from kinrec.llm.id_sets import filter_by_ids
from kinrec.operators.skew import with_group_totals
from kinrec.params import require_choice

KEEPERS = {"smallest": F.min, "largest": F.max}
HASH_HEX_DIGITS = 32
COPIES_PER_SALT = 1_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else. On pure ASCII the much faster ``lower`` does just that."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def exact_duplicates(
    docs: DataFrame, keep: str = "smallest", ignore_case: bool = False
) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every document.

    Of equal texts the ``smallest`` or ``largest`` id is kept. ``ignore_case`` lower-cases A to Z first. Null and
    empty texts are equal to each other, and other odd rows follow the rules of ``kinrec.llm``.

    Documents are grouped by the first 128 bits of their SHA-256. Those that share a hash are then compared byte by
    byte, so that not even a collision merges different texts. Their texts are picked out before any is shuffled.
    """
    require_choice("keep", keep, tuple(KEEPERS))
    texts = select_texts(docs)
    content = lower_ascii(col("text")) if ignore_case else col("text")

    digests = settle(texts.select("doc_id", sha2(content, 256).alias("text_sha256")))
    hashed = digests.withColumn(
        "hash", unhex(substring("text_sha256", 1, HASH_HEX_DIGITS))
    )
    sized = settle(with_group_totals(hashed, "hash", "sharing"), digests)

    alone = sized.filter("sharing = 1").withColumns(
        {"keep_id": col("doc_id"), "group_size": col("sharing")}
    )
    shared = sized.filter("sharing > 1")
    suspects = attach(filter_by_ids(texts, shared), shared).withColumn("text", content)
    kept = (col("doc_id") == col("keep_id")).alias("kept")
    columns = ["doc_id", "keep_id", "group_size", kept, "text_sha256"]
    return alone.select(columns).union(
        _group_by_exact_text(settle(suspects), keep).select(columns)
    )


def _group_by_exact_text(suspects: DataFrame, keep: str) -> DataFrame:
    """Give each document the keeper and the size of the group with its very bytes.

    Every task reduces its copies of a text to one row before the shuffle. That row then goes to one salt per
    ``COPIES_PER_SALT`` copies, so a huge group is compared in many tasks.
    """
    salts = ceil(col("sharing") / COPIES_PER_SALT)
    groups = (
        suspects.groupBy("hash", "sharing", "text")
        .agg(KEEPERS[keep]("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .withColumn("salt", explode(sequence(lit(0), salts - 1)))
    )
    return suspects.withColumn("salt", pmod(xxhash64("doc_id"), salts)).join(
        groups, ["hash", "salt", "text"]
    )
