import numpy as np
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    SYLLABLES,
    frame,
    generate_text,
    generate_words,
    get_physical_plan,
)
from tests.support import collect_rows
from tickweave.llm import language
from tickweave.llm.language import (
    fit_svm,
    identify_languages,
    keep_languages,
    extract_ngram_features,
    train_language_model,
)

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 50, lang), lang)
        for lang in SYLLABLES
        for doc_id in range(400 if lang == "en" else 25)
    ]
    invalid_rows = [
        (1, None, "en"),
        (2, "12 34", "zz"),
        (3, "abc", None),
        (4, "abc", "und"),
    ]
    return train_language_model(
        frame(spark, rows + invalid_rows, LABELLED_DOCS_SCHEMA), sample_size=60
    )


def test_pairwise_classifiers_are_trained_only_within_families(model):
    assert model.families == [("de", "en", "nl"), ("es", "fr"), ("xx",)]
    assert [len(weights) for weights in model.duel_weights] == [3, 1, 0]


@pytest.mark.parametrize(("words", "accuracy"), [(2, 0.9), (100, 1.0)])
def test_identifies_language_of_unseen_texts(model, words, accuracy):
    is_correct = [
        model.identify(generate_text(-n, words, lang))[0] == lang
        for lang in SYLLABLES
        for n in range(1, 40)
    ]
    assert np.mean(is_correct) >= accuracy


def test_handles_edge_case_rows_and_long_text_with_foreign_prefix(spark, model):
    long_text = f"{generate_text(0, 5000, 'en')} {generate_text(0, 100_000, 'fr')}"
    german_row = (None, generate_text("new", 30, "de").upper())
    docs = frame(
        spark,
        [(1, None), (2, ""), (3, "12 ½ _ 🙂"), (4, long_text), german_row, german_row],
        f"{DOCS_SCHEMA}, score string",
    )
    actual = collect_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in actual] == ["de", "de", "und", "und", "und", "fr"]
    assert all(
        score == 0 if lang == "und" else 0.7 < score <= 1 for _, lang, score in actual
    )
    assert collect_rows(keep_languages(docs, model)) == [
        (*german_row, None),
        (*german_row, None),
        (4, long_text, None),
    ]
    french_df = keep_languages(docs, model, wanted={"fr"})
    assert collect_rows(french_df, "doc_id") == [(4,)]
    assert get_physical_plan(french_df).count("apply(") == 1


def test_unknown_script_has_low_score(model):
    assert model.identify("αβγ δεζ ηθι")[1] < 0.5


def test_ngram_features_are_independent_of_chunk_size(monkeypatch):
    expected = extract_ngram_features(generate_words(1, 300))
    monkeypatch.setattr(language, "_LETTERS_AT_ONCE", 7)
    assert np.array_equal(extract_ngram_features(generate_words(1, 300)), expected)


def test_svm_finds_maximum_margin():
    points = np.array([[1.0, 5], [1, -5], [9, 0], [-1, 5], [-1, -5], [-9, 3]])
    weights = fit_svm(
        [(np.arange(2), point) for point in points], np.array([1, 1, 1, -1, -1, -1]), 2
    )
    assert weights == pytest.approx([1, 0], abs=0.05)


def test_handles_single_language_and_empty_training_data(spark):
    docs = frame(spark, [(1, "abc", "pt"), (2, "123", "pt")], LABELLED_DOCS_SCHEMA)
    assert train_language_model(docs).identify("xyz") == ("pt", 1.0)
    empty_model = train_language_model(frame(spark, [], LABELLED_DOCS_SCHEMA))
    assert (
        collect_rows(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_rows(keep_languages(docs, empty_model), "doc_id") == [(1,)]
    assert collect_rows(identify_languages(frame(spark, []), empty_model)) == []
