"""Tests for language identification: training, scoring and filtering."""

import pytest

from martwright.llm.language_id import (
    UNDETERMINED_LANGUAGE,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import documents, edge_case_rows
from tests.support import collect_sorted

TRAINING_ROWS = [
    (1, "the quick brown fox is with the other things that they think", "en"),
    (2, "der schnelle Fuchs und die übrigen Mädchen sind nicht schön", "de"),
    (3, "быстрая лиса и другие вещи", "ru"),
    (4, "this one has no label", None),
    (5, "123 !!!", "no letters"),
    (None, None, "no text"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS, "lang string"))


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    texts = [
        "THE OTHER THING",
        "und die Mädchen",
        "другая лиса",
        "12 ?!",
        "the thing " * 900 + "die schönen " * 9000,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]

    predictions = identify_languages(documents(spark, rows), model).collect()

    language_by_id = {row.doc_id: row.lang_pred for row in predictions}
    assert model.languages == ["de", "en", "ru"] and len(predictions) == len(rows)
    assert [language_by_id[doc_id] for doc_id in range(-3, 5)] == [
        *[UNDETERMINED_LANGUAGE] * 3,
        "en",
        "de",
        "ru",
        UNDETERMINED_LANGUAGE,
        "de",
    ]
    assert all(
        (
            row.score == 0
            if row.lang_pred == UNDETERMINED_LANGUAGE
            else 1 / 3 <= row.score <= 1
        )
        for row in predictions
    )


def test_unknown_script_gets_tied_scores_and_is_filtered_out(spark, model):
    docs = documents(
        spark,
        [*[(1, "the other things")] * 2, (2, "漢字"), (3, None), (4, "die Mädchen")],
    )

    filtered = filter_by_language(docs, model)

    assert collect_sorted(identify_languages(docs.filter("doc_id = 2"), model)) == [
        (2, "de", pytest.approx(1 / 3))
    ]
    assert filtered.columns == docs.columns and collect_sorted(
        filtered.select("doc_id")
    ) == [(1,), (1,), (4,)]
    assert collect_sorted(
        filter_by_language(docs, model, languages=["de"]).select("doc_id")
    ) == [(4,)]


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = documents(spark, [(1, "some words", None)], "lang string")

    assert collect_sorted(identify_languages(docs, train_language_model(docs))) == [
        (1, UNDETERMINED_LANGUAGE, 0.0)
    ]
