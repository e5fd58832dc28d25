"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing"
(2012). Fingerprints are split into segments, each with its own hash table. Two close fingerprints must be within
a smaller radius in some segment, so each one probes a small Hamming ball around each of its segments, and the
candidates are verified on all 64 bits. There are no false negatives. Only distinct fingerprints are searched,
so exact duplicates add no search cost.
"""

from collections.abc import Sequence
from itertools import combinations, repeat
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from depotlake.llm.documents import document_key, key_by_document, store
from depotlake.operators.components import connected_components
from depotlake.operators.joins import broadcast_if_small, lookup_join

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Number of hashes unpacked into bits per batch.
HASHES_PER_BATCH = 2**15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash of a text as a signed long.

    A bit is set if it is set in the XXH64 hashes of more than half the shingles. Words are split on ASCII
    whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle. Nulls and texts without words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


class _Segment(NamedTuple):
    bits: range
    radius: int


def _build_segments(count: int, max_distance: int) -> list[_Segment]:
    """Build segments with the smallest radii such that exceeding all of them implies exceeding ``max_distance``."""
    radius, remainder = divmod(max_distance, count)
    segments = [
        _Segment(
            range(n * FINGERPRINT_BITS // count, (n + 1) * FINGERPRINT_BITS // count),
            radius - (n > remainder),
        )
        for n in range(count)
    ]
    return [segment for segment in segments if segment.radius >= 0]


def _bit_mask(bits: Sequence[int]) -> int:
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _hamming_ball(bits: Sequence[int], radius: int) -> Column:
    """Return an array of all XOR masks that flip up to ``radius`` of the given bits."""
    return lit(
        np.array(
            [
                _bit_mask(flips)
                for n in range(radius + 1)
                for flips in combinations(bits, n)
            ],
            np.int64,
        )
    )


def _split_skewed_buckets(
    index_df: DataFrame,
    probes: DataFrame,
    segments: Sequence[_Segment],
    max_distance: int,
    crowded: int,
) -> tuple[DataFrame, DataFrame]:
    """Add the join key ``whole`` to both sides: the full fingerprint to match in skewed buckets, otherwise zero.

    Instead of scanning a skewed bucket, a probe enumerates the Hamming ball of its remaining distance over the
    bits outside the segment and looks up each result. Its cost is bounded by the ball size, not the bucket size.
    """
    outside_bits = [
        [bit for bit in range(FINGERPRINT_BITS) if bit not in segment.bits]
        for segment in segments
    ]
    ball_size = sum(
        comb(max(map(len, outside_bits)), flips) for flips in range(max_distance + 1)
    )
    skewed_buckets = store(
        index_df.groupBy("segment", "key")
        .count()
        .filter(col("count") > min(max(crowded, ball_size), 2**62))
    )
    if skewed_buckets.isEmpty():
        return index_df.withColumn("whole", lit(0)), probes.withColumn("whole", lit(0))
    skewed_buckets = broadcast_if_small(skewed_buckets)
    index_df, probes = (
        lookup_join(side, skewed_buckets, ["segment", "key"], "left")
        for side in (index_df, probes)
    )
    is_skewed = isnotnull("count")
    flipped_probe = col("probe").bitwiseXOR(col("flips"))
    hamming_balls = array(*[_hamming_ball(bits, max_distance) for bits in outside_bits])
    remaining_distance = max_distance - bit_count("flips")
    valid_masks = F.filter(
        hamming_balls[col("segment")],
        lambda mask: bit_count(mask) <= remaining_distance,
    )
    lookup_keys = when(
        is_skewed, transform(valid_masks, lambda mask: flipped_probe.bitwiseXOR(mask))
    ).otherwise(lit([0]))
    index_df = index_df.withColumn(
        "whole", when(is_skewed, col("fingerprint")).otherwise(0)
    )
    return index_df.drop("count"), probes.withColumn(
        "whole", explode(lookup_keys)
    ).drop("count")


def find_close_fingerprint_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    segment_count: int | None = None,
    crowded: int = 4096,
) -> DataFrame:
    """Find pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``. Pairs may repeat.

    ``segment_count`` defaults to the fewest segments that keep each radius at most one. ``crowded`` is the bucket
    size threshold for using exact lookups instead of a scan. Neither affects which pairs are found.
    """
    segment_count = segment_count or max(2, max_distance // 2 + 1)
    if (
        not 0 <= max_distance < FINGERPRINT_BITS
        or not 1 <= segment_count <= FINGERPRINT_BITS
    ):
        raise ValueError(
            "max_distance must be from 0 to 63, and segment_count from 1 to 64"
        )
    segments = _build_segments(segment_count, max_distance)
    keys = array(
        *[
            col("fingerprint").bitwiseAND(_bit_mask(segment.bits))
            for segment in segments
        ]
    )
    index_df = fingerprints.select(
        "fingerprint", posexplode(keys).alias("segment", "key")
    )

    hamming_balls = array(*[_hamming_ball(*segment) for segment in segments])
    probe_key = col("key").bitwiseXOR(col("flips"))
    # Hamming distance is symmetric, so only the larger key of each pair needs to probe.
    probes = index_df.withColumn(
        "flips", explode(hamming_balls[col("segment")])
    ).filter(probe_key <= col("key"))
    probes = probes.select(
        col("fingerprint").alias("probe"), "segment", probe_key.alias("key"), "flips"
    )
    index_df, probes = _split_skewed_buckets(
        index_df, probes, segments, max_distance, crowded
    )

    is_close = bit_count(col("probe").bitwiseXOR(col("fingerprint"))) <= max_distance
    is_canonical_pair = (col("flips") != 0) | (col("fingerprint") < col("probe"))
    return (
        probes.join(index_df, ["segment", "key", "whole"])
        .filter(is_close & is_canonical_pair)
        .select("probe", "fingerprint")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document``, ``fingerprint`` and the ``root`` fingerprint of its connected component."""
    fingerprints = store(
        docs.select(
            document_key(), fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    edges = find_close_fingerprint_pairs(
        store(fingerprints.select("fingerprint").distinct()), max_distance
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return lookup_join(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the component's smallest id) for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, regardless of text
    length. Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows and ids
    are preserved. A null id is assigned to a component but is never chosen as its id. Other columns are
    ignored, and empty input gives empty output.
    """
    members = _assign_components(docs, shingle_words, max_distance).withColumn(
        "doc_id", col("document.doc_id")
    )
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(members, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``group_near_duplicates``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    sort_key = struct(isnull("document.doc_id"), "document")
    members = store(_assign_components(docs, shingle_words, max_distance))
    groups = members.groupBy("root").agg(
        min_by("document", sort_key).alias("keeper"), F.count("*").alias("size")
    )
    duplicate_members = lookup_join(members, groups.filter(col("size") > 1), ["root"])
    keep_flags = duplicate_members.groupBy(
        "document", (col("document") == col("keeper")).alias("keeps")
    ).count()
    # Join the texts only against documents to drop and retained documents that have duplicate rows.
    affected_docs = store(keep_flags.filter(~col("keeps") | (col("count") > 1)))
    keyed_docs = key_by_document(docs)
    retained_duplicates = affected_docs.filter("keeps")
    deduplicated = keyed_docs.join(
        broadcast_if_small(affected_docs), "document", "anti"
    )
    if not retained_duplicates.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(
                broadcast_if_small(retained_duplicates), "document", "semi"
            ).dropDuplicates(["document"])
        )
    return deduplicated.select("row.*")
