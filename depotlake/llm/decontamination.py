"""Detect benchmark items in documents, either verbatim or with substituted numbers, names and units.

Both sides are normalized to templates with typed slots, split into n-gram windows and joined on the window
hash. Windows that match at the same offset form a passage. Its slots must be consistent: where the item repeats
a value, the passage must repeat its substitute. Case changes hide names, so verbatim windows are joined as well.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from depotlake.llm.batches import rebatch_by_size
from depotlake.llm.documents import document_key, key_by_document, store, text_or_empty
from depotlake.llm.templates import Lexicon, Words
from depotlake.operators.joins import broadcast_if_small, lookup_join

TEXT_BYTES_PER_BATCH = 2**17
# The Bloom filter grows with the benchmark up to 32 MiB. Beyond that, more false positives simply reach the join.
FILTER_BITS_PER_WINDOW = 256
MAX_FILTER_BITS = 2**28

_WINDOWS_SCHEMA = """hash long, verbatim boolean, size long, start long, text_length long,
    first_word long, last_word long, slots array<long>"""


@dataclass(frozen=True)
class MatchRules:
    """Criteria for matching a passage to a benchmark item. Case, punctuation and whitespace are ignored.

    Any ``window`` consecutive verbatim words are a match. With substituted slot values, the passage must cover
    ``min_coverage`` of the item, and ``min_consistency`` of the (original, substitute) pairs must be one-to-one.
    Items shorter than the window must match in full; those below ``min_words`` are skipped as too common.
    """

    window: int = 10
    min_words: int = 6
    min_coverage: float = 0.5
    min_consistency: float = 0.9
    lexicon: Lexicon = field(default_factory=Lexicon.of)

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.window:
            raise ValueError("min_words must be from 1 to window")


class _BloomFilter:
    """A Bloom filter over a DataFrame's window hashes that sets two bits per hash."""

    def __init__(self, windows_df: DataFrame) -> None:
        self._bits = min(
            2 ** ((windows_df.count() + 1) * FILTER_BITS_PER_WINDOW).bit_length(),
            MAX_FILTER_BITS,
        )
        hash_halves = array(col("hash"), shiftright("hash", 32))
        bits_df = windows_df.select(explode(hash_halves).alias("half")).select(
            pmod("half", lit(self._bits)).alias("bit")
        )
        bitmasks = (
            bits_df.groupBy(expr("bit div 64"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .toArrow()
        )
        self._cells = np.zeros(self._bits // 64, np.int64)
        self._cells[bitmasks.column(0).to_numpy()] = bitmasks.column(1).to_numpy()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        for shift in (0, 32):
            bit = (hashes[indices] >> shift) & (self._bits - 1)
            indices = indices[(self._cells[bit >> 6] >> (bit & 63)) & 1 == 1]
        return indices


def _hash_batch_windows(
    batch: pa.RecordBatch,
    rules: MatchRules,
    sizes: Sequence[int],
    bloom_filter: _BloomFilter | None,
) -> Iterator[pa.RecordBatch]:
    tokenized = Words.read(batch["text"].to_pylist())
    for is_verbatim, words in (
        (True, tokenized.verbatim()),
        (False, tokenized.template(rules.lexicon)),
    ):
        offsets = np.searchsorted(words.text, np.arange(len(batch) + 1))
        for size in sizes:
            starts, hashes = words.windows(size)
            candidate_idx = (
                bloom_filter.may_hold(hashes.view(np.int64))
                if bloom_filter
                else slice(None)
            )
            starts = starts[candidate_idx]
            hashes = hashes[candidate_idx].view(np.int64)
            if len(starts):
                text_idx = words.text[starts]
                columns = {
                    "owner": batch["owner"].take(text_idx),
                    "hash": hashes,
                    "verbatim": np.full(len(starts), is_verbatim),
                    "size": np.full(len(starts), size),
                    "start": starts - offsets[text_idx],
                    "text_length": np.diff(offsets)[text_idx],
                    "first_word": words.position[starts],
                    "last_word": words.position[starts + size - 1],
                    "slots": words.slot_values(starts, size),
                }
                yield pa.record_batch(columns)


def _extract_windows(
    df: DataFrame,
    owner_key: Column,
    rules: MatchRules,
    sizes: Sequence[int],
    bloom_filter: _BloomFilter | None = None,
) -> DataFrame:
    """Extract each text's verbatim and template windows of the given sizes, applying the Bloom filter if provided."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, TEXT_BYTES_PER_BATCH):
            yield from _hash_batch_windows(batch, rules, sizes, bloom_filter)

    df = df.select(owner_key.alias("owner"), text_or_empty())
    return df.mapInArrow(
        hash_windows,
        StructType([df.schema["owner"], *StructType.fromDDL(_WINDOWS_SCHEMA)]),
    )


def _slot_consistency(pairs: Column) -> Column:
    """Return the fraction of distinct (item, passage) slot value pairs that map one-to-one, or 1 without slots."""
    n_item_values, n_passage_values = (
        F.size(array_distinct(pairs[side])) for side in ("item_slots", "slots")
    )
    return coalesce(
        try_divide(least(n_item_values, n_passage_values), F.size(pairs)), lit(1.0)
    )


def _item_key() -> Column:
    return xxhash64("text").alias("item")


def _match_passages(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules | None
) -> DataFrame:
    """Find the passages matching each ``item``. Items are deduplicated by text to avoid join fan-out."""
    rules = rules or MatchRules()
    item_windows_df = _extract_windows(
        benchmark.select("text").distinct(),
        _item_key(),
        rules,
        range(rules.min_words, rules.window + 1),
    )
    item_windows_df = store(
        item_windows_df.filter(col("size") == least("text_length", lit(rules.window)))
    )
    sizes = [row.size for row in item_windows_df.select("size").distinct().collect()]
    doc_windows_df = _extract_windows(
        docs, document_key(), rules, sizes, _BloomFilter(item_windows_df)
    ).withColumnRenamed("owner", "document")

    join_keys = ["hash", "verbatim", "size"]
    renames = {
        "owner": "item",
        "start": "item_start",
        "text_length": "item_length",
        "slots": "item_slots",
    }
    matches_df = doc_windows_df.join(
        broadcast_if_small(
            item_windows_df.select(*join_keys, *renames).withColumnsRenamed(renames)
        ),
        join_keys,
    )
    offset = (col("start") - col("item_start")).alias("offset")
    passages_df = matches_df.groupBy(
        "document", "item", "item_length", "verbatim", "size", offset
    ).agg(
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        collect_set("start").alias("starts"),
        array_distinct(flatten(collect_set(arrays_zip("item_slots", "slots")))).alias(
            "pairs"
        ),
    )
    covered_positions = flatten(
        transform("starts", lambda start: sequence(start, start + col("size") - 1))
    )
    coverage = F.size(array_distinct(covered_positions)) / col("item_length")
    scored_df = passages_df.withColumns(
        {"coverage": coverage, "consistency": _slot_consistency(col("pairs"))}
    )
    meets_thresholds = (col("coverage") >= rules.min_coverage) & (
        col("consistency") >= rules.min_consistency
    )
    return scored_df.filter(col("verbatim") | meets_thresholds)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules | None = None
) -> DataFrame:
    """Return one row per passage that matches a ``benchmark`` item (``item_id``, ``text``).

    Columns are ``document``, ``item_id``, the zero-based ``first_word`` and ``last_word``, ``verbatim`` (false
    for a template match), item ``coverage`` and slot ``consistency``. An exact copy matches both verbatim and
    as a template. The benchmark may have any size, since only its Bloom filter has to be broadcast.
    """
    item_ids_df = store(benchmark.select(_item_key(), "item_id").distinct())
    passages_df = lookup_join(
        _match_passages(docs, benchmark, rules),
        broadcast_if_small(item_ids_df),
        ["item"],
    )
    return passages_df.select(
        "document",
        "item_id",
        "first_word",
        "last_word",
        "verbatim",
        "coverage",
        "consistency",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules | None = None
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the sorted matching ``item_ids`` for each input row.

    ``verbatim`` is true if any passage matches verbatim, and ``coverage`` is the highest item coverage of any
    passage. Texts are searched in full. Null or empty text on either side never matches, and an empty benchmark
    flags nothing. An item with a null id still flags the document but is omitted from ``item_ids``. Duplicate
    rows and rows with null or duplicate ids are each evaluated on their own text. Other columns are ignored.
    """
    contamination_df = (
        find_benchmark_passages(docs, benchmark, rules)
        .groupBy("document")
        .agg(
            array_sort(collect_set("item_id")).alias("item_ids"),
            F.max("verbatim").alias("verbatim"),
            F.max("coverage").alias("coverage"),
        )
    )
    joined_df = docs.select(document_key()).join(
        broadcast_if_small(store(contamination_df)), "document", "left"
    )
    return joined_df.select(
        "document.doc_id",
        isnotnull("item_ids").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("verbatim", lit(False)).alias("verbatim"),
        zeroifnull("coverage").alias("coverage"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules | None = None
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all input columns."""
    contaminated_df = store(
        _match_passages(docs, benchmark, rules).select("document").distinct()
    )
    return (
        key_by_document(docs)
        .join(broadcast_if_small(contaminated_df), "document", "anti")
        .select("row.*")
    )
