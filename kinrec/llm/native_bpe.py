"""Exact byte-level BPE token counts as a column expression, for jobs that must run without Python workers.

A regular expression splits the text into words. Each word starts as a sequence of bytes, and its lowest-ranked pair is
merged until no merge applies. Spark map lookups are linear scans, so the merge table is a literal array with one slot
per pair (Tarjan and Yao, "Storing a sparse table"). A second array caches the token counts of frequent words, so most
words skip the merge loop.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache, reduce
from operator import or_
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    decode,
    explode,
    get,
    least,
    lit,
    max_by,
    nullif,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kinrec.llm.spelling import BYTE_CHARACTERS
from kinrec.llm.tokenizer import default_tokenizer
from kinrec.params import require_count
from kinrec.sources.files import input_bytes

# Pre-tokenization pattern used by byte-level BPE tokenizers.
WORD = r"(?U)'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bit width of each field in a merge table entry: the pair's left symbol, its rank and the merged symbol.
SYMBOL_BITS = 20
NO_MERGE = 1 << 2 * SYMBOL_BITS
# A cache entry packs a word's hash into the high bits and its token count into the low bits.
COUNT_BITS = 8
MEMO_SLOTS, MEMO_SAMPLE_BYTES = 2**18, 2**23


class TokenCounter:
    """Token counter that matches the ``tokenizers`` library when special tokens are treated as ordinary text.

    Merging is quadratic in word length, so words longer than ``max_word_bytes`` fall back to one token per byte. This
    can overestimate a count but never underestimates it.
    """

    def __init__(
        self, tokenizer: str | None = None, max_word_bytes: int = 1024
    ) -> None:
        require_count("max_word_bytes", max_word_bytes, 1)
        self._max_word_bytes = max_word_bytes
        self._memo = _array_literal([0])
        self._n_slots = 1
        self._offsets, self._slots = map(
            _array_literal, _build_merge_table(tokenizer or default_tokenizer())
        )

    def remember(self, texts: DataFrame) -> TokenCounter:
        """Warm the cache from about ``MEMO_SAMPLE_BYTES`` of a single-column DataFrame. Affects only performance."""
        n_bytes = max(input_bytes(texts), 1)
        n_slots = min(n_bytes // 16 + 1, MEMO_SLOTS)
        word = col("word")
        sample = texts.toDF("text").sample(
            min(MEMO_SAMPLE_BYTES / n_bytes, 1.0), seed=0
        )
        freqs = (
            sample.select(explode(_words(col("text"))).alias("word"))
            .groupBy(word)
            .count()
            .filter("count > 1")
        )
        top_words = freqs.groupBy(_hash_slot(word, n_slots).alias("slot")).agg(
            max_by(word, "count").alias("word")
        )
        entries_df = top_words.filter(octet_length(word) < 2**COUNT_BITS).select(
            "slot", _word_fingerprint(word) + self._merged(word)
        )
        entries = dict(zip(*entries_df.toArrow().to_pydict().values()))
        self._memo, self._n_slots = (
            _array_literal([entries.get(slot, 0) for slot in range(n_slots)]),
            n_slots,
        )
        return self

    def count(self, text: Column) -> Column:
        """Return the token count of ``text``, or null if it is null."""

        def add_word_tokens(total: Column, word: Column) -> Column:
            residual = get(self._memo, _hash_slot(word, self._n_slots)).bitwiseXOR(
                _word_fingerprint(word)
            )
            cache_miss = lit(2**COUNT_BITS)
            cached_count = nullif(
                least(residual.bitwiseAND(2**63 - 1), cache_miss), cache_miss
            )
            return total + coalesce(cached_count, self._merged(word))

        return aggregate(_words(text), lit(0).cast("long"), add_word_tokens)

    def _merged(self, word: Column) -> Column:
        def lookup_merge(left: Column, right: Column) -> Column:
            """Return a value that is below ``NO_MERGE`` if and only if the pair merges. Such values sort by rank."""
            entry = get(
                self._slots, (get(self._offsets, left.cast("int")) + right).cast("int")
            )
            return entry.bitwiseXOR(shiftleft(left, 2 * SYMBOL_BITS))

        def merge_once(symbols: Column, step: Column) -> Column:
            def apply_merge(merges: Column) -> Column:
                best = array_min(merges)
                position = array_position(merges, best).cast("int")
                merged = F.array(best % 2**SYMBOL_BITS)
                parts = (
                    F.slice(symbols, 1, position - 1),
                    merged,
                    F.slice(symbols, position + 2, size(symbols)),
                )
                return when(best < NO_MERGE, concat(*parts)).otherwise(symbols)

            merges = zip_with(symbols, F.slice(symbols, 2, size(symbols)), lookup_merge)
            return when(size(symbols) > step, symbols).otherwise(
                transform(F.array(merges), apply_merge)[0]
            )

        n_bytes = octet_length(word)
        byte_chars = decode(word.cast("binary"), "ISO-8859-1")
        symbols = transform(
            split(byte_chars, ""), lambda char: F.ascii(char).cast("long")
        )
        n_tokens = size(aggregate(sequence(n_bytes, lit(1)), symbols, merge_once))
        return when(n_bytes <= self._max_word_bytes, n_tokens).otherwise(n_bytes)


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def _hash_slot(word: Column, n_slots: int) -> Column:
    return pmod(F.hash(word), lit(n_slots))


def _word_fingerprint(word: Column) -> Column:
    return shiftleft(xxhash64(word), COUNT_BITS)


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal backed by one buffer. ``F.lit`` would inline every element in each plan and task."""
    gateway = SparkSession.active().sparkContext._gateway
    array = gateway.new_array(gateway.jvm.long, len(values))
    sql = gateway.jvm.org.apache.spark.sql
    gateway.jvm.java.nio.ByteBuffer.wrap(
        np.array(values, ">i8").tobytes()
    ).asLongBuffer().get(array)
    array_data = sql.catalyst.expressions.UnsafeArrayData.fromPrimitiveArray(array)
    literal = sql.catalyst.expressions.Literal(
        array_data, sql.types.DataType.fromDDL("array<long>")
    )
    return Column(sql.classic.ExpressionUtils.column(literal))


@lru_cache(maxsize=1)
def _build_merge_table(path: str) -> tuple[list[int], list[int]]:
    """Return ``(offsets, slots)``, with each pair's merge at ``offsets[left] + right``. Symbols 0-255 are bytes."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and "merges" in model
    )
    if (
        not supported
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or model.get("ignore_merges")
    ):
        raise ValueError(
            f"{path} is not a plain byte-level BPE; count its tokens beforehand"
        )

    symbols = {char: byte for byte, char in enumerate(BYTE_CHARACTERS)}
    rows = defaultdict(dict)
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    for rank, pair in enumerate(merges):
        left, right, merged = (
            symbols.setdefault(token, len(symbols)) for token in (*pair, "".join(pair))
        )
        rows[left][right] = (left << SYMBOL_BITS | rank) << SYMBOL_BITS | merged

    offsets, slots, occupied = [0] * len(symbols), {}, 0
    for left, row in sorted(rows.items(), key=lambda entry: -len(entry[1])):
        collisions = reduce(or_, (occupied >> right for right in row))
        offsets[left] = (~collisions & (collisions + 1)).bit_length() - 1
        occupied |= sum(1 << right for right in row) << offsets[left]
        slots |= {offsets[left] + right: value for right, value in row.items()}
    return offsets, [
        slots.get(index, len(symbols) * NO_MERGE)
        for index in range(max(offsets) + len(symbols))
    ]
