import numpy as np
import pytest

from tests.llm.support import DOCS_SCHEMA, frame, generate_text
from tests.support import collect_rows
from tickweave.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_non_negative_risk,
    score_toxicity,
    extract_terms,
    train_toxicity,
    train_toxicity_on_labels,
)

# Synthetic insults: one standalone word and several inflections of the same stem.
INSULTS = ("blorp", "zunkish", "zunked", "zunkest", "zunko")


def generate_toxic_text(seed):
    return f"{generate_text(seed, 40)} {INSULTS[seed % len(INSULTS)]}."


@pytest.fixture(scope="module")
def model(spark):
    positives = [(n, generate_toxic_text(n)) for n in range(80)] + [(80, None)]
    unlabelled = [
        (n, generate_toxic_text(n) if n % 7 == 0 else generate_text(n, 40))
        for n in range(100, 1100)
    ]
    return train_toxicity(
        frame(spark, positives),
        frame(spark, unlabelled + [unlabelled[0]] * 500),
        prior=1 / 7,
    )


def test_detects_toxic_text_when_most_positives_are_unlabelled(model):
    assert all(
        model.probability(generate_toxic_text(n)) >= 0.7 for n in range(5000, 5100)
    )
    assert all(model.probability(generate_text(n, 40)) < 0.3 for n in range(5000, 5100))


def test_unseen_inflection_of_known_stem_is_toxic(model):
    assert model.probability("ZUNKABLE!") >= 0.7


def test_word_sharing_only_a_prefix_with_an_insult_is_not_toxic(model):
    assert model.probability("blorp") >= 0.7
    assert model.probability("blossom blorange") == model.probability("")


def test_repeated_term_feature_requires_two_occurrences_and_minimum_frequency():
    assert {
        term for term in extract_terms("a zunked A zunko") if term.endswith("+")
    } == {"a +", "zun+", "zunk+"}
    assert "zunk+" in extract_terms("zunked zunko" + " a" * 298)
    assert "zunk+" not in extract_terms("zunked zunko" + " a" * 299)


def test_prefix_filter_does_not_drop_features():
    text = f"a a of of 語語 {generate_text(1, 30)}"
    for term in extract_terms(text):
        assert ToxicityModel(0.0, {term: 1.0}).cues_in(text) == {term}


def test_co_occurring_features_are_individually_predictive():
    is_toxic = np.arange(440) < 40
    toxic_indices = np.arange(80)
    bias, weights = fit_non_negative_risk(
        toxic_indices.repeat(2), np.tile([0, 1], 80), is_toxic, 2, prior=0.11
    )
    assert 1 / (1 + np.exp(-bias - weights.min())) >= 0.7


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(spark, model):
    long_text = generate_text("long", 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} blorp"),
        (None, "blorp"),
        (None, "blorp"),
    ]
    docs_df = frame(spark, rows, f"{DOCS_SCHEMA}, score string, predicted string")
    scored = collect_rows(
        score_toxicity(docs_df, model), "doc_id", "predicted", "score"
    )
    assert [row[:2] for row in scored] == [
        (None, 1),
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
    ]
    assert scored[0] == scored[1]
    assert 0 < scored[2][2] == scored[3][2] < 0.3
    assert collect_rows(drop_toxic(docs_df, model)) == [
        (*row, None, None) for row in rows[:3]
    ]


def test_negative_class_risk_is_not_driven_below_zero():
    # Each toxic example has a unique feature, so memorising them all would give a risk of -prior.
    is_toxic = np.arange(220) < 20
    toxic_indices = np.arange(20)
    bias, weights = fit_non_negative_risk(
        toxic_indices, toxic_indices, is_toxic, 20, prior=0.3
    )
    negative_class_risk = 1 / (1 + np.exp(-bias)) - 0.3 * np.mean(
        1 / (1 + np.exp(-bias - weights))
    )
    assert negative_class_risk > -0.05


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, None), (None, 1)]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs_df = frame(spark, [(1, "blorp"), (2, "blorp blorp")])
    model = train_toxicity_on_labels(
        docs_df, frame(spark, labels, "doc_id long, toxic int")
    )
    assert collect_rows(score_toxicity(docs_df, model), "predicted") == [(0,), (0,)]


def test_model_trained_on_empty_input_predicts_prior(spark):
    model = train_toxicity(frame(spark, []), frame(spark, []), prior=0.2)
    assert model.probability("blorp") == pytest.approx(0.2)
    assert collect_rows(score_toxicity(frame(spark, []), model)) == []
