import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from depotlake.llm.language_model import score_texts
from depotlake.llm.seating import EXACT_CUSTOMERS, PitmanYor
from tests.llm.corpus import make_documents, make_edge_case_rows

END_TOKEN = b""


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def seating_weights(customers: int, discount: float) -> Counter:
    """Enumerate all Chinese restaurant process seatings and sum their weights by table count."""
    seatings = [((1,), 1.0)]
    for _ in range(customers - 1):
        new_table_seatings = [((*sizes, 1), weight) for sizes, weight in seatings]
        seatings = new_table_seatings + [
            ((*sizes[:n], size + 1, *sizes[n + 1 :]), weight * (size - discount))
            for sizes, weight in seatings
            for n, size in enumerate(sizes)
        ]
    totals = Counter()
    for sizes, weight in seatings:
        totals[len(sizes)] += weight
    return totals


def test_sampled_table_counts_match_exact_posterior():
    level = PitmanYor(0.6, 2)
    customers = np.array([4, 3, 1])
    parent_probs = np.array([0.5, 0.2, 0.1])
    weights = [seating_weights(count, level.discount) for count in customers]
    posterior_weights = {
        tables: math.prod(
            level.strength + n * level.discount for n in range(sum(tables))
        )
        * math.prod(
            weight[t] * p**t for weight, t, p in zip(weights, tables, parent_probs)
        )
        for tables in product(*weights)
    }
    rng, num_chains = np.random.default_rng(0), 20_000
    tables = np.ones((num_chains, 3), int)
    for _ in range(15):
        new_table_weights = np.outer(
            level.draw_openness(tables.sum(axis=1), rng), parent_probs
        )
        tables = level.draw_tables(
            np.tile(customers, num_chains), new_table_weights.ravel(), rng
        ).reshape(num_chains, 3)
    sample_counts = Counter(map(tuple, tables.tolist()))
    for seating, weight in posterior_weights.items():
        assert sample_counts[seating] / num_chains == pytest.approx(
            weight / sum(posterior_weights.values()), abs=0.01
        )


@pytest.mark.parametrize("pull", [0.01, 3, 100, 5000])
def test_approximate_sampler_matches_exact_sampler_at_threshold(pull):
    level = PitmanYor(0.75, 1)
    rng = np.random.default_rng(1)
    sizes = EXACT_CUSTOMERS, EXACT_CUSTOMERS + 1
    exact, approximate = (
        level.draw_tables(np.full(3000, size), np.full(3000, pull), rng)
        for size in sizes
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.03)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.25, abs=0.05)
    assert 1 <= level.draw_tables(np.array([10**12]), np.array([pull]), rng)[0] < 10**5


def generate_markov_texts(count: int) -> list[str]:
    rng = random.Random(9)
    texts = []
    for _ in range(count):
        words = [rng.randrange(40)]
        for _ in range(rng.randint(5, 60)):
            words.append(
                (3 * words[-1] + rng.randrange(3)) % 40
                if rng.random() < 0.8
                else rng.randrange(400)
            )
        texts.append(" ".join(f"W{word}" for word in words))
    return texts


def fit_reference_model(
    texts: list[str | None], bigram_level: PitmanYor, unigram_level: PitmanYor
):
    """Return a function that runs a standard per-customer Gibbs sampler and averages its bigram probabilities."""
    rng = random.Random(0)
    bigrams = [
        bigram for text in texts for bigram in pairwise([END_TOKEN, *tokens(text)])
    ]
    uniform_prob = 1 / (len({word for _, word in bigrams}) + 1)
    table_sizes = {}
    customers = Counter()
    tables = Counter()

    def predict(context, word) -> float:
        level, parent_prob = (
            (unigram_level, uniform_prob)
            if context is None
            else (bigram_level, predict(None, word))
        )
        sizes = table_sizes.get((context, word), [])
        return level.predict(
            sum(sizes), len(sizes), customers[context], tables[context], parent_prob
        )

    def update_counts(context, word, delta: int) -> None:
        level, parent_prob = (
            (unigram_level, uniform_prob)
            if context is None
            else (bigram_level, predict(None, word))
        )
        sizes = table_sizes.setdefault((context, word), [])
        new_table_weight = (
            level.strength + level.discount * tables[context]
        ) * parent_prob
        weights = (
            [*(size - level.discount for size in sizes), new_table_weight]
            if delta > 0
            else [*sizes, 0]
        )
        tables_before = len(sizes)
        sizes.append(0)
        sizes[rng.choices(range(len(sizes)), weights)[0]] += delta
        sizes[:] = filter(None, sizes)
        customers[context] += delta
        tables[context] += len(sizes) - tables_before
        if len(sizes) != tables_before and context is not None:
            update_counts(None, word, delta)

    def average_predictions(query_bigrams: set[tuple[bytes, bytes]]) -> Counter:
        for bigram in bigrams:
            update_counts(*bigram, 1)
        mean_probs = Counter()
        for sweep in range(8):
            for bigram in bigrams:
                update_counts(*bigram, -1)
                update_counts(*bigram, 1)
            mean_probs.update(
                {bigram: predict(*bigram) / 5 for bigram in query_bigrams if sweep >= 3}
            )
        return mean_probs

    return average_predictions


def test_sharded_scores_match_reference_sampler_and_beat_baseline(spark, short_hops):
    texts = generate_markov_texts(200)
    levels = PitmanYor(0.5, 3), PitmanYor(0.7, 100)
    docs_df = make_documents(spark, list(enumerate(texts)))
    results = score_texts(
        docs_df,
        col("doc_id") >= 40,
        *levels,
        2,
        2,
        block_bytes=8000,
        rows_per_shard=1000,
    ).collect()

    bigrams_by_doc = [list(pairwise([END_TOKEN, *tokens(text)])) for text in texts]
    expected = fit_reference_model(texts[40:], *levels)(
        {bigram for bigrams in bigrams_by_doc for bigram in bigrams}
    )
    assert len(results) == len(texts)
    for row in results:
        assert row.score == pytest.approx(
            sum(math.log10(expected[bigram]) for bigram in bigrams_by_doc[row.doc_id]),
            rel=0.05,
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    held_out = [row for row in results if row.doc_id < 40]
    assert sum(row.score for row in held_out) > 0.85 * sum(
        row.base_score for row in held_out
    )


def test_counts_and_baseline_are_exact_for_edge_case_rows(spark):
    rows = [
        (0, "W1 unseen"),
        *enumerate(generate_markov_texts(20), 1),
        *make_edge_case_rows(),
    ]
    results = score_texts(
        make_documents(spark, rows), col("doc_id") > 0, burn_in=0, samples=1
    ).collect()

    counts = Counter(token for doc_id, text in rows if doc_id for token in tokens(text))
    total = counts.total()

    def baseline_score(text: str | None) -> float:
        return sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens(text)
        )

    expected = [
        (
            n,
            len(tokens(t)),
            sum(w in counts for w in tokens(t)),
            total,
            round(baseline_score(t), 4),
        )
        for n, t in rows
    ]
    actual = [
        (
            row.doc_id,
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            round(row.base_score, 4),
        )
        for row in results
    ]
    assert Counter(actual) == Counter(expected)
    assert all(-math.inf < row.score < 0 for row in results)


def test_empty_training_set_and_empty_input(spark):
    (row,) = score_texts(
        make_documents(spark, [(1, "some words")]), lit(False), burn_in=0, samples=1
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (
        3,
        0,
        0,
        0,
        0,
    )
    assert score_texts(
        make_documents(spark, []), lit(True), burn_in=0, samples=1
    ).isEmpty()
