from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.llm.language import (
    LanguageModel,
    LanguageSettings,
    fit_languages,
    identify_language,
)
from shelfcast.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df

LETTERS = {"aa": "abcdefg", "bb": "hijklmn", "cc": "opqrstü"}
LABELLED = [
    (generate_text(seed, 80, alphabet), lang)
    for lang, alphabet in LETTERS.items()
    for seed in range(12)
]


def make_labelled_texts(spark, rows):
    return make_df(spark, "text string, lang string", rows)


def predict_languages(spark, model, texts):
    return [
        row[0]
        for row in make_documents(spark, texts)
        .select(identify_language(model, "text"))
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        with_conflicting_columns(
            make_labelled_texts(
                spark, [*LABELLED, (None, "dd"), ("123", "ee"), ("abc", None)]
            )
        )
    )


def test_classifies_unseen_texts_case_insensitively(spark, model):
    texts = [
        convert_case(generate_text(99, 40, alphabet))
        for convert_case in (str.lower, str.upper)
        for alphabet in LETTERS.values()
    ]
    predictions = predict_languages(spark, model, texts)
    assert [pred.language for pred in predictions] == [*LETTERS] * 2
    assert all(0.5 < pred.score <= 1 for pred in predictions)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 500, LETTERS['aa'], 50)} {generate_text(2, 30_000, LETTERS['bb'])}"
    assert predict_languages(spark, model, [text])[0].closest == "bb"


def test_handles_edge_case_texts(spark, model):
    predictions = predict_languages(spark, model, EDGE_CASE_TEXTS)
    assert [pred.closest == "und" for pred in predictions] == [
        True,
        True,
        True,
        False,
        True,
        False,
        False,
        False,
    ]
    assert all(0 <= pred.score <= 1 for pred in predictions) and set(
        model.dictionaries
    ) == set(LETTERS)


def test_tie_is_undetermined_with_more_frequent_language_as_closest(spark):
    tied_model = LanguageModel(
        {"zz": b"one two three", "aa": b"one two three"}, LanguageSettings()
    )
    assert tuple(predict_languages(spark, tied_model, ["one two three"])[0]) == (
        "und",
        "zz",
        0.0,
        0.0,
    )


def test_fit_ignores_row_order_and_duplicates(spark, model):
    assert (
        fit_languages(make_labelled_texts(spark, LABELLED[::-1] * 2).repartition(3))
        == model
    )


def test_handles_empty_inputs(spark, model):
    assert (
        predict_languages(
            spark, fit_languages(make_labelled_texts(spark, [])), ["abc"]
        )[0].closest
        == "und"
    )
    assert predict_languages(spark, model, []) == []


def test_enforces_model_size_limits(spark):
    small_model = fit_languages(
        make_labelled_texts(spark, LABELLED), LanguageSettings(dictionary_bytes=600)
    )
    assert {len(dictionary) for dictionary in small_model.dictionaries.values()} == {
        600
    }
    with pytest.raises(InputError):
        fit_languages(
            make_labelled_texts(spark, LABELLED), LanguageSettings(max_languages=2)
        )


def test_held_out_accuracy(spark):
    predictions = document_languages(spark, data_dir("sf0.01")).join(
        load_sample_table(spark, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.96
    )
