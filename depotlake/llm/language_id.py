"""Language identification using sparse, calibrated logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    substring,
    xxhash64,
)

from depotlake.llm.batches import (
    to_list_array,
    rebatch_by_size,
    to_code_points,
    lengths_to_parent_indices,
)
from depotlake.llm.documents import store, text_or_empty
from depotlake.llm.ftrl import Example, Ftrl, fit_temperature, softmax

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3
# N-grams are hashed to this many bits. The remaining bits of a 32-bit key hold the text's index within its batch.
FEATURE_BITS = 18
TEXT_BYTES_PER_BATCH = 2**17
# Every Nth sampled text is held out for probability calibration.
CALIBRATE_EVERY = 5
# Each sampled text also yields an excerpt of 8 to 63 characters, so training and calibration cover short texts.
EXCERPT_CHARS = range(8, 64)

_NUM_FEATURES = 2**FEATURE_BITS


class _Grams(NamedTuple):
    """A sparse matrix of hashed n-gram counts per text, in COO format and sorted by row."""

    text: np.ndarray
    feature: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "_Grams":
        code_points, lengths = to_code_points(
            pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
        )
        # Treat line breaks and other control characters as spaces.
        code_points = np.maximum(code_points, ord(" "))
        row_bits = lengths_to_parent_indices(lengths).astype(np.uint32) << FEATURE_BITS
        hashes = np.zeros(len(code_points), np.uint32)
        keys = []
        for offset in range(MAX_NGRAM_SIZE):
            num_ngrams = len(code_points) - offset
            hashes = (
                hashes[:num_ngrams] ^ (hashes[:num_ngrams] >> 15) ^ code_points[offset:]
            ) * np.uint32(0x9E3779B1)
            keys.append(
                (row_bits[offset:] | hashes >> (32 - FEATURE_BITS))[
                    row_bits[:num_ngrams] == row_bits[offset:]
                ]
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return cls(
            (keys >> FEATURE_BITS).astype(int),
            (keys % _NUM_FEATURES).astype(np.int32),
            counts,
        )

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return sublinear term frequencies multiplied by ``idf``, L2-normalized per text."""
        values = (1 + np.log(self.count)) * idf[self.feature]
        return (
            values / np.sqrt(np.bincount(self.text, values**2))[self.text]
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. ``weights`` has a column per language. ``row_of`` maps a feature to its row, or to a zero row."""

    languages: list[str]
    idf: np.ndarray
    row_of: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.StringArray) -> pa.StructArray:
        ngrams = _Grams.of(texts)
        terms = (
            ngrams.tf_idf(self.idf)[:, None] * self.weights[self.row_of[ngrams.feature]]
        )
        logits = np.add.reduceat(
            terms, np.searchsorted(ngrams.text, np.arange(len(texts))), dtype=float
        )
        probabilities = softmax(logits / self.temperature)
        language = pa.array(self.languages).take(probabilities.argmax(axis=1))
        language = pc.if_else(
            pc.match_substring_regex(texts, r"\pL"), language, UNDETERMINED
        )
        score = pc.if_else(
            pc.equal(language, UNDETERMINED), 0.0, probabilities.max(axis=1)
        )
        return pa.StructArray.from_arrays([language, score], ["language", "score"])


def _compute_idf(docs: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(_NUM_FEATURES, np.int64)
        for batch in rebatch_by_size(batches, TEXT_BYTES_PER_BATCH):
            np.add.at(doc_freq, _Grams.of(batch["text"]).feature, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freq), "texts": doc_freq[doc_freq > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "feature long, texts long"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freq = np.bincount(
        total_counts["feature"].to_numpy(),
        total_counts["texts"].to_numpy(),
        _NUM_FEATURES,
    )
    return (1 + np.log((1 + num_docs) / (1 + doc_freq))).astype(np.float32)


def _sample_per_language(
    docs: DataFrame, keys: DataFrame, max_per_language: int
) -> DataFrame:
    """Return each language's ``max_per_language`` texts with the lowest keys, each with its ``rank`` and an excerpt."""
    # Keys are uniformly distributed, so the lowest fall well within this fraction.
    # Pre-filtering avoids shuffling an entire language into one task.
    fractions = keys.groupBy("lang").agg(
        ((2 * max_per_language + 50) / F.count("*")).alias("share")
    )
    candidates = keys.join(broadcast(fractions), "lang").filter(
        col("key") / 2.0**64 + 0.5 <= col("share")
    )
    ranked = candidates.select(
        "lang",
        "key",
        row_number().over(Window.partitionBy("lang").orderBy("key")).alias("rank"),
    )
    sampled_keys = store(ranked.filter(col("rank") <= max_per_language))
    size = pmod("key", lit(len(EXCERPT_CHARS))) + EXCERPT_CHARS.start
    start = pmod(xxhash64("key"), greatest(length("text") - size, lit(1))) + 1
    versions = posexplode(
        array("text", substring("text", start.cast("int"), size.cast("int")))
    )
    return docs.join(broadcast(sampled_keys), ["lang", "key"]).select(
        "lang", "rank", versions.alias("version", "text")
    )


def _compute_tfidf_vectors(sample: DataFrame, idf: np.ndarray) -> pa.Table:
    """Collect the sample's TF-IDF vectors, sorted so that their order is independent of partitioning."""
    key_cols = ["lang", "rank", "version"]

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, TEXT_BYTES_PER_BATCH):
            ngrams = _Grams.of(batch["text"])
            sizes = np.bincount(ngrams.text)
            vectors = {
                "features": to_list_array(ngrams.feature, sizes),
                "values": to_list_array(ngrams.tf_idf(idf), sizes),
            }
            yield pa.record_batch({name: batch[name] for name in key_cols} | vectors)

    schema = (
        "lang string, rank int, version int, features array<int>, values array<float>"
    )
    return (
        sample.distinct()
        .mapInArrow(vectorize, schema)
        .toArrow()
        .sort_by([(name, "ascending") for name in key_cols])
    )


def fit_language_identifier(
    labelled_docs: DataFrame,
    label_col: str = "lang",
    max_examples: int = 4000,
    optimizer: Ftrl = Ftrl(),
    seed: int = 0,
) -> LanguageIdentifier:
    """Fit a language identifier on rows with a non-null ``label_col`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. The weights are fitted on a stratified random sample of at
    most ``max_examples`` distinct texts, with an equal quota per language; a fifth is held out for temperature scaling.
    If no rows qualify, the model predicts every text as undetermined.
    """
    docs = labelled_docs.select(
        col(label_col).cast("string").alias("lang"), text_or_empty()
    )
    docs = docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    docs = docs.withColumn("key", xxhash64(lit(seed), "text"))
    keys = store(docs.groupBy("lang", "key").count())
    doc_counts = dict(keys.groupBy("lang").sum("count").take(max_examples + 1))
    if len(doc_counts) > max_examples:
        raise ValueError(
            f"max_examples must be at least the number of languages in {label_col}"
        )
    languages = sorted(doc_counts) or [UNDETERMINED]
    idf = _compute_idf(docs, sum(doc_counts.values()))
    sample = _compute_tfidf_vectors(
        _sample_per_language(docs, keys, max_examples // len(languages)), idf
    )

    seen_features = np.unique(pc.list_flatten(sample["features"]).to_numpy())
    feature_to_row = np.zeros(_NUM_FEATURES, np.int32)
    feature_to_row[seen_features] = np.arange(1, len(seen_features) + 1)
    train_set, holdout_set = [], []
    for lang, rank, _, features, values in zip(*sample.columns):
        example = Example(
            feature_to_row[features.values.to_numpy()],
            values.values.to_numpy(),
            languages.index(lang.as_py()),
        )
        (train_set if rank.as_py() % CALIBRATE_EVERY else holdout_set).append(example)

    weights = optimizer.fit(train_set, len(seen_features) + 1, len(languages), seed)
    logits = np.array(
        [example.values @ weights[example.features] for example in holdout_set], float
    )
    temperature = fit_temperature(
        logits, np.array([example.label for example in holdout_set])
    )
    nonzero = weights.any(axis=1)
    return LanguageIdentifier(
        languages,
        idf,
        (nonzero.cumsum() * nonzero)[feature_to_row],
        np.vstack([weights[:1], weights[nonzero]]),
        temperature,
    )


def identify_language(model: LanguageIdentifier, text_col: str = "text") -> Column:
    """Return a struct column with the full text's predicted ``language`` and its calibrated probability ``score``.

    Null texts and texts without letters yield ``und`` with score 0. Ties are broken alphabetically by language.
    Predictions depend only on the text, so duplicate rows get the same result and other columns are ignored.
    Each task receives a copy of the model, which has at most 2 ** 18 weights per language.
    """

    @arrow_udf("struct<language: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size(
            [pa.record_batch({"text": texts})], TEXT_BYTES_PER_BATCH
        )
        return pa.concat_arrays([model.predict(batch["text"]) for batch in batches])

    return identify(text_or_empty(text_col))
