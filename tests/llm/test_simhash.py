import random
import re
from itertools import combinations

import pytest
import xxhash

from depotlake.llm.simhash import (
    find_close_fingerprint_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from depotlake.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, make_edge_case_rows, prose
from tests.llm.graphs import min_reachable_ids


def signed(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_corpus() -> list[tuple]:
    rng = random.Random(2)
    texts = ["Two  words", "two\tWORDS", "É a b", "é a b", "a b c d"]
    for _ in range(12):
        words = prose(rng, 500).split()
        for _ in range(5):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    rng.shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_rows()


def test_groups_match_brute_force(spark):
    ids, texts = zip(*make_corpus())
    fingerprints = [reference_simhash(text) for text in texts]
    groups = min_reachable_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    )
    assert len(set(groups)) < len(set(fingerprints))
    assert_same_rows(
        group_near_duplicates(make_documents(spark, make_corpus())),
        zip(ids, map(signed, fingerprints), groups),
    )


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, None), (1, 1), (2, None), (3, 4), (5, None), (5, 2)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance, segments):
    rng = random.Random(distance)
    centres = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(320)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    assert_close_pairs(spark, fingerprints, distance, segment_count=segments)


def test_probing_skewed_bucket_finds_all_pairs(spark):
    rng = random.Random(3)
    skewed_fingerprints = {rng.getrandbits(13) << 51 for _ in range(700)}
    perturbed_fingerprints = {
        bits ^ 1 << rng.randrange(32) ^ 1 << rng.randrange(64)
        for bits in list(skewed_fingerprints)[:80]
    }
    assert_close_pairs(
        spark, skewed_fingerprints | perturbed_fingerprints, 2, crowded=1
    )


def assert_close_pairs(
    spark, fingerprints: set[int], max_distance: int, **options
) -> None:
    fingerprints_df = create_small_dataframe(
        spark, [(signed(bits),) for bits in fingerprints], "fingerprint long"
    )
    actual = {
        frozenset(pair)
        for pair in find_close_fingerprint_pairs(
            fingerprints_df, max_distance, **options
        ).collect()
    }
    pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= max_distance
    ]
    expected = {frozenset(map(signed, pair)) for pair in pairs}
    assert actual == expected and bool(expected) == (max_distance > 0)


def test_keeps_one_complete_row_per_group(spark):
    rng = random.Random(4)
    text_a, text_b, text_c = (prose(rng, 40) for _ in range(3))
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
        (8, None),
        (9, " "),
    ]
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows))
    assert_same_rows(
        deduplicated_df,
        make_documents(
            spark, [(3, text_a.upper()), (7, text_b), (7, text_c), (8, None)]
        ),
    )


def test_empty_input(spark):
    assert group_near_duplicates(make_documents(spark, [])).isEmpty()
