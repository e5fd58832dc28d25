"""Scores document quality with a conditional random field (CRF) that labels each line good or bad.

A document's score is the length-weighted mean of its lines' forward-backward marginals: the expected
fraction of its text that is good.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from depotlake.llm.batches import (
    to_list_array,
    rebatch_by_size,
    list_lengths,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from depotlake.llm.crf import ChainCrf
from depotlake.llm.documents import hash_sample, store, text_or_empty
from depotlake.llm.line_features import (
    NUM_METRICS,
    build_line_features,
    compute_line_metrics,
)

TEXT_BYTES_PER_BATCH = 2**20
LINES_PER_EXAMPLE = 64


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each text's line metrics and split them into examples of at most ``LINES_PER_EXAMPLE`` lines."""
    for batch in rebatch_by_size(batches, TEXT_BYTES_PER_BATCH):
        metrics, _, line_counts = compute_line_metrics(batch["text"])
        text_indices = lengths_to_parent_indices(line_counts)
        starts = np.flatnonzero(
            (
                np.arange(len(text_indices))
                - lengths_to_offsets(line_counts)[text_indices]
            )
            % LINES_PER_EXAMPLE
            == 0
        )
        examples = to_list_array(
            metrics.ravel(), np.diff(starts, append=len(text_indices)) * NUM_METRICS
        )
        yield pa.record_batch(
            {"good": batch["good"].take(text_indices[starts]), "measures": examples}
        )


def fit_quality_model(
    labelled_docs: DataFrame,
    label_column: str = "quality",
    max_examples: int = 8000,
    seed: int = 0,
) -> ChainCrf:
    """Fit a CRF on rows with a ``text`` and a ``label_column`` of 1 (good) or 0. Other labels and nulls are ignored.

    Training uses a random sample of at most ``max_examples`` distinct texts, from which at most as many examples
    of up to 64 lines are sampled. Every line inherits its document's label. Examples are concatenated in pairs, so
    that the model also sees quality transitions within a text. Without any labels, every text scores 0.5.
    """
    training_docs = labelled_docs.filter(col(label_column).cast("double").isin(0, 1))
    training_docs = training_docs.select(
        text_or_empty(), (col(label_column).cast("double") == 1).alias("good")
    )
    training_docs = training_docs.withColumn("key", xxhash64("text", "good"))
    sampled_keys = broadcast(
        store(hash_sample(training_docs.select("key").distinct(), max_examples, seed))
    )
    examples = training_docs.join(sampled_keys, "key", "semi").mapInArrow(
        _build_examples, "good boolean, measures array<float>"
    )
    sample = hash_sample(examples.distinct(), max_examples, seed).toArrow()

    metrics = sample["measures"].combine_chunks()
    line_counts = list_lengths(metrics) // NUM_METRICS
    labels = np.repeat(sample["good"].to_numpy(), line_counts).astype(int)
    sequence_lengths = np.add.reduceat(line_counts, np.arange(0, len(line_counts), 2))
    features = np.vstack(
        list(
            build_line_features(
                metrics.flatten().to_numpy().reshape(-1, NUM_METRICS), sequence_lengths
            )
        )
    )
    return ChainCrf.fit(features, sequence_lengths, labels)


def _score_batch(texts: pa.StringArray, model: ChainCrf) -> pa.StructArray:
    metrics, char_counts, line_counts = compute_line_metrics(texts)
    emission_scores = np.concatenate(
        [model.evidence(block) for block in build_line_features(metrics, line_counts)]
    )
    line_scores = model.marginals(emission_scores, line_counts)
    text_indices = lengths_to_parent_indices(line_counts)
    weights = char_counts + 1
    scores = np.minimum(
        np.bincount(text_indices, line_scores * weights)
        / np.bincount(text_indices, weights),
        1,
    )
    return pa.StructArray.from_arrays(
        [scores, to_list_array(line_scores.astype(np.float32), line_counts)],
        ["score", "line_scores"],
    )


def score_quality(model: ChainCrf, column: str = "text") -> Column:
    """Return a struct of the text's ``score`` in [0, 1] and ``line_scores``, each line's probability of being good.

    Texts are never truncated, and each line is weighted by its length plus one. A null or empty text is scored as
    one empty line. The score depends only on the text, so duplicate rows score the same and other columns are ignored.
    """

    @arrow_udf("struct<score: double, line_scores: array<float>>")
    def score_udf(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size(
            [pa.record_batch({"text": texts})], TEXT_BYTES_PER_BATCH
        )
        return pa.concat_arrays(
            [_score_batch(batch["text"], model) for batch in batches]
        )

    return score_udf(text_or_empty(column))
