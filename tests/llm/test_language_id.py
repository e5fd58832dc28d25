import random

import numpy as np
import pytest

from depotlake.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from depotlake.llm.language_id import fit_language_identifier, identify_language
from tests.llm.corpus import make_documents, make_edge_case_rows, prose

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages with overlapping syllable sets.
SYLLABLES = {
    "aa": "ta re on mi sch ung",
    "bb": "ta re on mi eau ér",
    "cc": "ta re on mi ción ño",
}


def make_labelled_rows(count: int, seed: int, words: int = 40) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [20, 5, 1], k=count)
    return [
        (doc_id, prose(rng, words, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(900, "No language", None), (901, None, "dd"), (902, "123", "ee")]
    return fit_language_identifier(
        make_documents(
            spark, make_labelled_rows(600, seed=1) + invalid_rows, LABELLED_SCHEMA
        ),
        max_examples=150,
    )


def collect_predictions(spark, model, rows: list[tuple]) -> list[tuple]:
    predictions_df = make_documents(spark, rows, LABELLED_SCHEMA).select(
        "text", "lang", identify_language(model)
    )
    return [
        (text, lang, *prediction) for text, lang, prediction in predictions_df.collect()
    ]


def test_l1_zeroes_uninformative_weights_and_l2_shrinks_the_rest():
    rng = np.random.default_rng(2)
    examples = [
        Example(np.array([n % 3, 3 + rng.integers(300)]), np.float32([1, 0.2]), n % 3)
        for n in range(600)
    ]
    weights = Ftrl(l1=0.5).fit(examples, 303, 3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()
    assert Ftrl(l1=0).fit(examples, 303, 3)[3:].any()
    assert (
        np.abs(Ftrl(l1=0.5, l2=50).fit(examples, 303, 3)).max() < np.abs(weights).max()
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(size=(4000, 3)) * 2
    labels = (softmax(logits).cumsum(axis=1) < rng.random((4000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_held_out_accuracy_including_rare_language(spark, model):
    predictions = collect_predictions(spark, model, make_labelled_rows(400, seed=4))
    assert (
        model.languages
        == list(SYLLABLES)
        == sorted({lang for _, lang, _, _ in predictions})
    )
    assert all(lang == predicted for _, lang, predicted, _ in predictions)


def test_misclassified_texts_have_lower_confidence(spark, model):
    predictions = collect_predictions(
        spark, model, make_labelled_rows(400, seed=5, words=1)
    )
    correct_scores, incorrect_scores = (
        [
            score
            for _, lang, predicted, score in predictions
            if (lang == predicted) == is_correct
        ]
        for is_correct in (True, False)
    )
    assert np.mean(incorrect_scores) < 0.75 < np.mean(correct_scores)


def test_idf_is_independent_of_training_sample_size(spark, model):
    small_sample_model = fit_language_identifier(
        make_documents(spark, make_labelled_rows(600, seed=1), LABELLED_SCHEMA),
        max_examples=3,
    )
    assert np.array_equal(small_sample_model.idf, model.idf)


def test_edge_case_rows_are_classified_by_full_text(spark, model):
    rng = random.Random(6)
    mixed_language_text = prose(rng, 2000, SYLLABLES["aa"]) + prose(
        rng, 60_000, "eau ér mi ta"
    )
    rows = [
        (doc_id, text, None)
        for doc_id, text in [
            *make_edge_case_rows(),
            (1, "12 + 3 😀"),
            (2, mixed_language_text),
        ]
    ]
    predictions = collect_predictions(spark, model, rows)
    assert len(predictions) == len(rows) and len(set(predictions)) == len(rows) - 1
    for text, _, predicted, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert (
                predicted in SYLLABLES
                and 0 < score <= 1
                and (predicted == "bb" or text != mixed_language_text)
            )
        else:
            assert (predicted, score) == ("und", 0)


def test_empty_training_set_and_empty_input(spark):
    untrained_model = fit_language_identifier(
        make_documents(spark, [], LABELLED_SCHEMA)
    )
    assert collect_predictions(spark, untrained_model, [(1, "words", None)]) == [
        ("words", None, "und", 0)
    ]
    assert collect_predictions(spark, untrained_model, []) == []
