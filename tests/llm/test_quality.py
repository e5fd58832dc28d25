import random
from itertools import pairwise, product

import numpy as np
import pytest

from depotlake.llm.crf import ChainCrf
from depotlake.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import make_documents, junk, make_edge_case_rows, prose

LABELLED_SCHEMA = "doc_id long, text string, quality int"


def make_labelled_rows(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for doc_id in range(count):
        generate_text = prose if doc_id % 4 else junk
        lines = [
            generate_text(rng, rng.randint(8, 60)) for _ in range(rng.randint(1, 6))
        ]
        rows.append((doc_id, "\n".join(lines), int(generate_text is prose)))
    return rows


@pytest.fixture(scope="module")
def model(spark) -> ChainCrf:
    edge_case_rows = [
        (900, "No label.", None),
        (901, "Another label.", 7),
        (902, None, 0),
        (903, "Line.\n" * 500, 1),
    ]
    return fit_quality_model(
        make_documents(
            spark, make_labelled_rows(300, seed=1) + edge_case_rows, LABELLED_SCHEMA
        ),
        max_examples=250,
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 1, 5])
    features = rng.normal(size=(9, 2))
    labels = rng.integers(2, size=9)
    parameters = rng.normal(size=6)

    def make_crf(values: np.ndarray) -> ChainCrf:
        return ChainCrf(values[:2], values[2:].reshape(2, 2))

    def compute_weight(labelling: np.ndarray) -> float:
        label_pairs = [
            pair for chain in np.split(labelling, [3, 4]) for pair in pairwise(chain)
        ]
        return np.exp(
            features @ parameters[:2] @ labelling
            + sum(make_crf(parameters).transitions[pair] for pair in label_pairs)
        )

    labellings = np.array(list(product([0, 1], repeat=9)))
    weights = np.array([compute_weight(labelling) for labelling in labellings])
    emission_scores = make_crf(parameters).evidence(features)
    assert make_crf(parameters).marginals(emission_scores, lengths) == pytest.approx(
        weights @ labellings / weights.sum()
    )
    loss, gradient = make_crf(parameters).loss(features, lengths, labels)
    assert loss == pytest.approx(-np.log(compute_weight(labels) / weights.sum()))
    numerical_gradient = [
        (
            make_crf(parameters + 1e-6 * direction).loss(features, lengths, labels)[0]
            - loss
        )
        / 1e-6
        for direction in np.eye(6)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_held_out_accuracy(spark, model):
    scored_rows = (
        make_documents(spark, make_labelled_rows(200, seed=3), LABELLED_SCHEMA)
        .select("quality", score_quality(model)["score"])
        .collect()
    )
    assert np.mean([label == (score >= 0.3) for label, score in scored_rows]) >= 0.98


def test_lines_are_scored_and_weighted_by_length(spark, model):
    rng = random.Random(4)
    lines = [
        generate_text(rng, 50) for generate_text in (prose, prose, junk, junk, prose)
    ] + [prose(rng, 9)]
    (result,) = (
        make_documents(spark, [(1, "\n".join(lines))])
        .select(score_quality(model))
        .first()
    )
    assert [round(score) for score in result.line_scores] == [1, 1, 0, 0, 1, 1]
    assert result.score == pytest.approx(
        np.average(result.line_scores, weights=[len(line) + 1 for line in lines])
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [*make_edge_case_rows(), (1, "\n" * 5000)]
    scored_rows = (
        make_documents(spark, rows)
        .select("text", score_quality(model)["score"])
        .collect()
    )
    scores_by_text = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert all(
        score == pytest.approx(scores_by_text[text or ""])
        for text, score in scored_rows
    )


def test_untrained_model_returns_neutral_score(spark):
    untrained_model = fit_quality_model(make_documents(spark, [], LABELLED_SCHEMA))
    assert make_documents(spark, [(1, "Any text.")]).select(
        score_quality(untrained_model)["score"]
    ).first()[0] == pytest.approx(0.5)
    assert make_documents(spark, []).select(score_quality(untrained_model)).isEmpty()
