import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from kinrec.llm import language
from kinrec.llm.language import LanguageModel, features
from tests.llm.support import collect_by_id, make_documents_df, make_dirty_documents_df

# Synthetic languages keyed by real language codes. Languages in the same family share most of their syllables.
SYLLABLES = {
    "es": "la ra co mi to ne ción ñu",
    "pt": "la ra co mi to ne ção nh",
    "it": "la ra co mi to ne zione gli",
    "de": "ge ver en ste be sch ü",
    "nl": "ge ver en ste be ij oo",
    "el": "κα λο μη τα",
}


def generate_text(lang: str, rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(lang, rng, 40), lang)
        for n, lang in enumerate(list(SYLLABLES) * 60)
    ]
    rows += [
        rows[0],
        (900, None, "es"),
        (901, "123", "de"),
        (902, "la la", None),
        (903, "ge", "und"),
    ]
    rows += [(None, "a text without an id", "fr")]
    return labelled(spark, rows).withColumns({"rank": lit(0), "sign": lit(0)})


@pytest.fixture(scope="module")
def model(training):
    return LanguageModel.fit(training, sample_per_language=40)


def test_fit_trains_one_classifier_per_family_and_intra_family_pair(model):
    assert model.families == [["de", "nl"], ["el"], ["es", "it", "pt"]]
    assert len(model.family_weights) == 3 and list(map(len, model.pair_weights)) == [
        1,
        0,
        3,
    ]


def test_predict_distinguishes_similar_languages_on_unseen_texts(spark, model):
    rng = random.Random(1)
    labels = dict(enumerate(list(SYLLABLES) * 40))
    predictions = collect_by_id(
        model.predict(
            make_dirty_documents_df(
                spark, {n: generate_text(lang, rng, 20) for n, lang in labels.items()}
            )
        )
    )
    assert (
        np.mean([predictions[n]["lang_pred"] == lang for n, lang in labels.items()])
        >= 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_predict_returns_undetermined_without_letters_and_uses_full_text(spark, model):
    rng = random.Random(2)
    texts = {
        1: None,
        2: "",
        3: "12 + 3 = ½ 🙂",
        4: generate_text("es", rng, 2_000) + " " + generate_text("el", rng, 250_000),
    }
    predictions = collect_by_id(
        model.predict(
            make_documents_df(
                spark,
                texts | {5: "漢字と仮名", 6: generate_text("de", rng, 30).upper()},
            )
        )
    )
    assert [predictions[n] for n in (1, 2, 3)] == [
        {"lang_pred": "und", "score": 0.0}
    ] * 3
    assert (predictions[4]["lang_pred"], predictions[6]["lang_pred"]) == ("el", "de")
    assert predictions[5]["lang_pred"] in SYLLABLES and predictions[5]["score"] < 0.5


def test_fit_is_independent_of_partitioning(training, model):
    refitted_model = LanguageModel.fit(training.repartition(5), sample_per_language=40)
    assert np.array_equal(refitted_model.family_weights, model.family_weights)


def test_features_are_independent_of_chunk_size(monkeypatch):
    text = generate_text("pt", random.Random(3), 200).replace(" ", " ,  ")
    expected = features(text)
    monkeypatch.setattr(language, "CHARS_AT_ONCE", 7)
    assert all(map(np.array_equal, features(text), expected))


def test_fit_accepts_zero_or_one_language_and_rejects_too_many(spark, training):
    assert LanguageModel.fit(labelled(spark, [(1, "la ra", "es")])).identify("co") == (
        "es",
        1.0,
    )
    empty_model = LanguageModel.fit(labelled(spark, []))
    assert (
        empty_model.identify("la ra") == ("und", 0.0)
        and empty_model.predict(make_documents_df(spark, {})).isEmpty()
    )
    with pytest.raises(ValueError, match="more than 3"):
        LanguageModel.fit(training, max_languages=3)


def test_ties_resolve_to_first_language_of_first_family():
    zero_weights = np.zeros((1, language.BIAS + 1))
    model = LanguageModel(
        [["de", "en"], ["es", "fr"]],
        zero_weights.repeat(2, axis=0),
        [zero_weights, zero_weights],
    )
    assert model.identify("anything") == ("de", 0.25)
