"""Two-stage language identification: predict the family, then the language within it.

One-vs-rest linear SVMs select the family. One-vs-one SVMs then vote on the language within that family, which lets
each classifier focus on the features that distinguish its two languages. Features are hashed character n-grams
(n = 1 to 4) of the full text.
"""

from __future__ import annotations

import math
import sys
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from kinrec.llm.arrays import bounds_of
from kinrec.llm.corpus import deduplicate_by_id, select_texts
from kinrec.llm.tasks import (
    Batches,
    list_column,
    map_batches,
    map_groups,
    make_text_udf,
)
from kinrec.operators.ranking import top_k_per_group
from kinrec.params import require_count

UNDETERMINED = "und"
# Groups of closely related languages by their ISO 639-1 codes. Any other label forms its own family.
FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Finnic": "et fi",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Indo-Aryan": "as bn gu hi mr ne pa ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv ms su tl",
    "Romance": "ca es fr gl it oc pt ro",
    "Semitic": "am ar he mt ti",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tk tr tt uz",
}
FEATURE_BITS, LONGEST_RUN = 15, 4
BIAS, BIAS_VALUE = 2**FEATURE_BITS, 0.1
RUN_MULTIPLIER = np.uint32(0x9E3779B1)
CHARS_AT_ONCE = 2**20
# Augment the training data with excerpts of these word counts so that the classifiers also handle short texts.
EXCERPT_WORDS = (2, 4, 8, 16)
EPOCHS, PENALTY = 8, 2.0
# Steepness of the sigmoid that maps margin to confidence: 0.5 at the decision boundary and 0.98 at a margin of one.
STEEPNESS = 4.0
PREDICTION = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one weight vector per family and one per language pair within each family."""

    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_per_language: int = 1_000,
        families: Mapping[str, str] = FAMILIES,
        max_languages: int = 256,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns, using at most ``sample_per_language`` documents per language.

        Documents are sampled by id hash. Rows labelled null or ``und`` are ignored, and a model with no training data
        always predicts ``und``. Each SVM is trained in its own task.

        Raises ``ValueError`` if there are more than ``max_languages`` distinct labels. The default limits the
        broadcast model to about 70 MB.
        """
        require_count("sample_per_language", sample_per_language, 1)
        labelled = deduplicate_by_id(docs.select("doc_id", "text", "lang")).where(
            col("lang") != UNDETERMINED
        )
        languages = dict(labelled.groupBy("lang").count().take(max_languages + 1))
        if len(languages) > max_languages:
            raise ValueError(f"lang has more than {max_languages} values")

        groups = _group_languages(languages, families)
        one_vs_rest = [
            (group, [other for other in languages if other not in group])
            for group in groups
        ]
        one_vs_one = [
            [([first], [second]) for first, second in combinations(group, 2)]
            for group in groups
        ]
        problems = one_vs_rest + [pair for family in one_vs_one for pair in family]
        weights = _fit_svms(
            _sample_per_language(labelled, languages, sample_per_language),
            problems,
            sample_per_language,
        )
        family_weights, *pair_weights = np.split(
            weights, np.cumsum([len(one_vs_rest), *map(len, one_vs_one)])[:-1]
        )
        return cls(groups, family_weights, pair_weights)

    def identify(self, text: str | None) -> tuple[str, float]:
        """Return the predicted language and a confidence score between 0 and 1.

        The language with the most one-vs-one votes is selected, with ties broken by total margin and then list order.
        The score is the family confidence multiplied by that language's lowest pairwise confidence.
        """
        if not (self.families and has_letters(text)):
            return UNDETERMINED, 0.0
        indices, values = features(text)
        margins = self.family_weights.take(indices, 1) @ values
        family_idx = int(margins.argmax())
        score = _confidence(margins[family_idx]) if len(self.families) > 1 else 1.0

        lang_margins = {language: [] for language in self.families[family_idx]}
        pair_margins = (
            self.pair_weights[family_idx].take(indices, 1) @ values
        ).tolist()
        for (first, second), margin in zip(combinations(lang_margins, 2), pair_margins):
            lang_margins[first].append(margin)
            lang_margins[second].append(-margin)
        prediction = max(
            lang_margins,
            key=lambda language: (
                sum(m > 0 for m in lang_margins[language]),
                sum(lang_margins[language]),
            ),
        )
        return prediction, score * _confidence(
            min(lang_margins[prediction], default=math.inf)
        )

    def language_of(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a ``(lang_pred, score)`` column. Null texts and texts without letters get ``und`` with score 0."""
        model = spark.sparkContext.broadcast(self)

        def identify(texts: pa.Array) -> pa.Array:
            return pa.array(
                [model.value.identify(text.as_py()) for text in texts], PREDICTION
            )

        return make_text_udf(spark, identify, from_arrow_type(PREDICTION))(text)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, lang_pred, score)`` for each document. See ``kinrec.llm`` for edge cases."""
        prediction = self.language_of(docs.sparkSession, "text").alias("found")
        return (
            select_texts(docs).select("doc_id", prediction).select("doc_id", "found.*")
        )


def has_letters(text: str | None) -> bool:
    """Return whether the text contains a letter in any script."""
    return any(map(str.isalpha, text or ""))


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse ``(indices, values)``: square roots of relative character n-gram frequencies, plus a bias term."""
    counts = np.zeros(BIAS + 1, np.int64)
    normalized = f" {text.casefold()} "
    overlap = np.zeros(0, np.uint32)
    for start in range(0, len(normalized), CHARS_AT_ONCE):
        code_points = np.frombuffer(
            normalized[start : start + CHARS_AT_ONCE].encode("utf-32-le"), np.uint32
        )
        code_points = np.concatenate(
            [overlap, code_points * _word_characters().take(code_points)]
        )
        code_points = code_points[
            np.concatenate([[True], (code_points[1:] | code_points[:-1]) > 0])
        ]
        hashes = np.ones(len(code_points) + 1, np.uint32)
        ngram_hashes = []
        for length in range(1, LONGEST_RUN + 1):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[length - 1 :]
            ) * RUN_MULTIPLIER
            ngram_hashes.append(hashes[max(len(overlap) - length + 1, 0) :])
        np.add.at(
            counts,
            (np.concatenate(ngram_hashes) >> 32 - FEATURE_BITS).astype(np.intp),
            1,
        )
        overlap = code_points[1 - LONGEST_RUN :]
    counts[BIAS] = 1
    indices = np.flatnonzero(counts > 0)
    values = np.sqrt(counts[indices] / (counts[indices].sum() - 1), dtype=np.float32)
    values[-1] = BIAS_VALUE
    return indices, values


def fit_svm(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int]
) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss, using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(BIAS + 1, np.float32)
    alphas = [0.0] * len(labels)
    ridge = 0.5 / PENALTY
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(labels)).tolist():
            indices, values = examples[i]
            gradient = (
                labels[i] * float(weights.take(indices) @ values)
                - 1
                + ridge * alphas[i]
            )
            step = max(-gradient / (1 + BIAS_VALUE**2 + ridge), -alphas[i])
            if step:
                alphas[i] += step
                weights[indices] += step * labels[i] * values
    return weights


@cache
def _word_characters() -> np.ndarray:
    """Return a mask of the code points that are letters or combining marks. All others are word separators."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(sys.maxunicode + 1)
        ]
    )


def _confidence(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(STEEPNESS * margin / 2)


def _group_languages(
    languages: list[str], families: Mapping[str, str]
) -> list[list[str]]:
    family_by_language = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    groups = defaultdict(list)
    for language in sorted(languages):
        groups[family_by_language.get(language, (language,))].append(language)
    return list(groups.values())


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], size: int
) -> DataFrame:
    """Return ``(lang, rank, text)`` for the ``size`` documents with the lowest id hashes in each language.

    Rows are prefiltered with a loose hash threshold so that each language is small before it is ranked in one task.
    """
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    fractions = [(2 * size + 50) / count for count in counts.values()]
    threshold = map_from_arrays(
        lit(list(counts)).cast("array<string>"), lit(fractions).cast("array<double>")
    )[col("lang")]
    sample = top_k_per_group(
        labelled.where(sample_key < threshold), "lang", [sample_key, "doc_id"], size
    )
    return sample.select("lang", "rank", "text").repartition(
        labelled.sparkSession.sparkContext.defaultParallelism
    )


def _excerpts(text: str) -> Iterator[str]:
    yield text
    words = text.split()
    for i, length in enumerate(EXCERPT_WORDS, 1):
        if length < len(words):
            start = (len(words) - length) * i // (len(EXCERPT_WORDS) + 1)
            yield " ".join(words[start : start + length])


def _fit_svms(
    sample: DataFrame, problems: list[tuple[list[str], list[str]]], docs_per_class: int
) -> np.ndarray:
    """Fit one weight vector per binary problem, splitting ``docs_per_class`` evenly across each class's languages."""

    def extract_features(batches: Batches) -> Batches:
        for batch in batches:
            augmented = [
                (idx, excerpt)
                for idx, text in enumerate(batch["text"])
                for excerpt in _excerpts(text.as_py() or "")
            ]
            augmented = [
                (idx, *features(excerpt))
                for idx, excerpt in augmented
                if has_letters(excerpt)
            ]
            if augmented:
                row_indices, indices, values = zip(*augmented)
                bounds = bounds_of(list(map(len, indices)))
                indices = np.concatenate(indices, dtype=np.int32)
                examples = batch.select(["lang", "rank"]).take(list(row_indices))
                examples = examples.append_column(
                    "indices", list_column(indices, bounds)
                )
                yield examples.append_column(
                    "values", list_column(np.concatenate(values), bounds)
                )

    def fit_classifier(rows: pa.Table) -> pa.Table:
        vectors = [
            (i.values.to_numpy(), v.values.to_numpy())
            for i, v in zip(rows["indices"], rows["values"])
        ]
        # Input row order is nondeterministic, so sort the examples to keep the weights reproducible.
        labels = rows["sign"].to_pylist()
        order = sorted(
            range(len(rows)),
            key=lambda idx: (*map(zlib.crc32, vectors[idx]), labels[idx]),
        )
        weights = fit_svm(
            [vectors[idx] for idx in order], [labels[idx] for idx in order]
        )
        return pa.table(
            {"machine": rows["machine"][:1], "weights": [weights.tobytes()]}
        )

    weights = np.zeros((len(problems), BIAS + 1), np.float32)
    assignments = [
        {
            "machine": svm_id,
            "lang": language,
            "sign": label,
            "quota": math.ceil(docs_per_class / len(class_languages)),
        }
        for svm_id, classes in enumerate(problems)
        for label, class_languages in zip((1, -1), classes)
        for language in class_languages
    ]
    if assignments:
        examples = map_batches(
            sample,
            extract_features,
            "lang string, rank int, indices array<int>, values array<float>",
        )
        assignments = broadcast(
            sample.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
        )
        training_data = (
            examples.join(assignments, "lang")
            .where("rank <= quota")
            .repartition(4 * len(problems), "machine")
        )
        for svm_id, weight_bytes in map_groups(
            training_data, ["machine"], fit_classifier, "machine long, weights binary"
        ).collect():
            weights[svm_id] = np.frombuffer(weight_bytes, np.float32)
    return weights
