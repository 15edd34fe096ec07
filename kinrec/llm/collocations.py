"""Find collocations: phrases that occur far more often than their parts predict, such as names and boilerplate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    desc,
    explode,
    inline,
    lit,
    sequence,
    split,
    struct,
)

from kinrec.llm.corpus import settle
from kinrec.llm.phrase_counts import frequent_phrases
from kinrec.operators.ranking import top_k_per_group
from kinrec.operators.skew import salted_join, with_group_totals
from kinrec.params import require_count

SCORE_SCALE = 1000


@dataclass(frozen=True)
class PhraseParams:
    """Phrase selection settings.

    Attributes:
        max_words: maximum number of words in a candidate phrase; the minimum is two.
        min_count: minimum number of occurrences of a candidate.
        absorb_percent: drop a candidate if a longer one contains it and has at least this percentage of its count.
        top_k: maximum number of phrases returned per language.
    """

    max_words: int = 5
    min_count: int = 100
    absorb_percent: int = 100
    top_k: int = 2000

    def __post_init__(self) -> None:
        for name, minimum in (
            ("max_words", 2),
            ("min_count", 1),
            ("absorb_percent", 1),
            ("top_k", 1),
        ):
            require_count(name, getattr(self, name), minimum)


def collocations(docs: DataFrame, params: PhraseParams = PhraseParams()) -> DataFrame:
    """Return the top-k phrases per language from ``score_phrases``, with a one-based ``rank``.

    Phrases are ordered by score, then count, both descending, and then by their bytes. See ``frequent_phrases`` for
    the definition of a phrase and the handling of null, empty, long and duplicate texts. A language with no candidates
    produces no rows.
    """
    scored = score_phrases(
        frequent_phrases(docs, params.max_words, params.min_count), params
    )
    top_phrases = top_k_per_group(
        scored, "lang", [desc("score"), desc("count"), "phrase"], params.top_k
    )
    return top_phrases.select("lang", "rank", *scored.columns[1:])


def score_phrases(
    phrases: DataFrame, params: PhraseParams = PhraseParams()
) -> DataFrame:
    """Return ``(lang, phrase, count, left_count, right_count, total, score)`` for candidates that are not subsumed.

    ``phrases`` is the output of ``frequent_phrases`` with the same parameters, and ``total`` is the language's word
    count. A split into left and right parts scores ``floor(1000 * count * total / (left_count * right_count))``, in
    exact arithmetic. The lowest-scoring split is used, with ties going to the leftmost.
    """
    words = split("phrase", " ")
    split_position = col("cut")
    parts = {
        "left": F.slice(words, 1, split_position),
        "right": F.slice(words, split_position + 1, col("n_words")),
    }
    candidates = with_group_totals(
        phrases, "lang", "n_phrases", total=F.max("count")
    ).filter("n_words > 1")
    splits = candidates.withColumn("cut", explode(sequence(lit(1), col("n_words") - 1)))
    # Same-length candidates that share a part divide its occurrences among them, which bounds the rows per join key.
    max_fanout = (
        col("count") / params.min_count * (params.max_words - col("n_words"))
    ).alias("askers")
    for side, part in parts.items():
        part_counts = phrases.filter(col("n_words").between(1, params.max_words - 1))
        part_counts = part_counts.select(
            "lang",
            col("phrase").alias(side),
            col("count").alias(f"{side}_count"),
            max_fanout,
        )
        splits = splits.withColumn(side, array_join(part, " "))
        splits = salted_join(
            splits, part_counts.hint("merge"), ["lang", side], "askers"
        ).drop("askers")
    splits = settle(splits)

    observed = _as_decimal("count") * _as_decimal("total") * SCORE_SCALE
    expected = _as_decimal("left_count") * _as_decimal("right_count")
    score = call_function("div", observed, expected).alias("score")
    scored = splits.groupBy("lang", "phrase").agg(
        *(F.max(name).alias(name) for name in ("count", "total")),
        F.min(struct(score, split_position, "left_count", "right_count")).alias("cut"),
    )
    unsubsumed = scored.join(
        _find_subsumed_phrases(splits, params.absorb_percent).hint("merge"),
        ["lang", "phrase"],
        "left_anti",
    )
    return unsubsumed.select(
        "lang",
        "phrase",
        "count",
        "cut.left_count",
        "cut.right_count",
        "total",
        "cut.score",
    )


def _find_subsumed_phrases(splits: DataFrame, min_percent: int) -> DataFrame:
    """Return the phrases contained in a longer candidate that has at least ``min_percent`` percent of their count.

    Checking the split parts is sufficient: if any candidate subsumes a phrase, so does one that is one word longer.
    """
    part_structs = (
        struct(col(side).alias("phrase"), col(f"{side}_count").alias("own"))
        for side in ("left", "right")
    )
    parts = splits.select("lang", "count", inline(array(*part_structs)))
    return parts.filter(
        _as_decimal("count") * 100 >= _as_decimal("own") * min_percent
    ).select("lang", "phrase")


def _as_decimal(col_name: str) -> Column:
    """Cast a count column to decimal so that products can hold up to 38 digits without overflow."""
    return col(col_name).cast("decimal(19, 0)")
