"""Filter documents by id without shuffling their text.

Ids are packed into an exact bitmap with one row per nonzero 64-bit word. The bitmap is broadcast if its row count is
at most ``MAX_BROADCAST_WORDS``, which covers any subset of 67 million consecutive ids, or a million sparse ids. Larger
sets fall back to a shuffle join with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
)

from kinrec.llm.corpus import attach, settle
from kinrec.sources.scratch import release

MAX_BROADCAST_WORDS = 2**20
WORD_SHIFT = 6


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose integer ``doc_id`` is in ``ids``, preserving all columns. Null ids never match."""
    return _join_on_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows that ``filter_by_ids`` would drop."""
    return _join_on_ids(docs, ids, "left_anti")


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    doc_id = col("doc_id").cast("long").alias("doc_id")
    rows = docs.select(doc_id, struct("*").alias("row"))
    ids = ids.select(doc_id).dropna()
    word_idx, bit_mask = _place(col("doc_id"))
    bitmap = settle(
        ids.groupBy(word_idx.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    if bitmap.count() > MAX_BROADCAST_WORDS:
        release(bitmap)
        return attach(rows, ids.distinct(), how=how).select("row.*")
    word_idx, bit_mask = _place(docs["doc_id"].cast("long"))
    return docs.join(
        broadcast(bitmap),
        (word_idx == bitmap["word"]) & (bit_mask.bitwiseAND(bitmap["bits"]) != 0),
        how,
    )


def _place(doc_id: Column) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for an id."""
    offset = pmod(doc_id, lit(2**WORD_SHIFT)).cast("int")
    return shiftright(doc_id, WORD_SHIFT), call_function(
        "shiftleft", lit(1).cast("long"), offset
    )
