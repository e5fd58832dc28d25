import random
import struct
import sys
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from depotlake.llm import byte_bpe
from depotlake.llm.byte_bpe import (
    Vocabulary,
    decode,
    encode,
    encode_and_decode,
    merge_bytes,
)
from depotlake.llm.pretokens import SPLIT_PATTERN, make_splitter
from depotlake.llm.queries import VOCABULARY_FILE
from depotlake.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, make_edge_case_rows, prose


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def split():
    return make_splitter()


@settings(deadline=None)
@given(text=st.text() | st.text("aAsté'  \n\t\x1c\x85  😀1½."))
def test_pretokenization_and_merges_match_tiktoken(vocabulary, library, split, text):
    words = split(pa.array([text]))[0].as_py()
    assert [
        n for word in words for n in merge_bytes(word.encode(), vocabulary.ranks)
    ] == library.encode_ordinary(text)


@pytest.mark.parametrize("before", ["a", "1"])
def test_word_boundaries_match_tiktoken_for_all_non_ascii_characters(split, before):
    # In this synthetic vocabulary, ``before`` merges with any following byte, so token IDs reveal the word boundary.
    tokens = [
        prefix + bytes([byte])
        for prefix in (b"", before.encode())
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    code_points = [*range(128, 0xD800), *range(0xE000, sys.maxunicode + 1)]
    text = "".join(f"{before}{chr(code_point)}\n" for code_point in code_points)
    expected = [
        n >= 256
        for n in reference_encoding.encode_ordinary(text)
        if tokens[n].startswith(before.encode())
    ]
    actual = [
        word != before
        for word in split(pa.array([text]))[0].as_py()
        if word.startswith(before)
    ]
    assert not [
        code_point
        for code_point, actual_flag, expected_flag in zip(
            code_points, actual, expected, strict=True
        )
        if actual_flag != expected_flag
    ]


def test_multi_block_encoding_matches_tiktoken_and_round_trips(
    spark, short_hops, vocabulary, library
):
    rng = random.Random(8)
    rows = (
        [(n, prose(rng, 40)) for n in range(300)]
        + [(300, "I'll  say <|endoftext|>\n\n 12,5 ")]
        + make_edge_case_rows()
    )
    rows.append((301, "A recent letter \U000323b0's and digit \U00011de0's ids"))
    encoded = encode(
        make_documents(spark, rows), vocabulary, block_bytes=8000, words_per_shard=1000
    )
    actual = encoded.withColumn("decoded", decode(col("ids"), vocabulary))
    assert_same_rows(
        actual,
        [
            (n, library.encode_ordinary(text or ""), (text or "").encode())
            for n, text in rows
        ],
    )


def test_single_pass_packed_ids_match_tiktoken_with_small_batches(
    spark, monkeypatch, vocabulary, library
):
    monkeypatch.setattr(byte_bpe, "WORDS_PER_STEP", 7)
    monkeypatch.setattr(byte_bpe, "DOCUMENTS_PER_STEP", 3)
    rng = random.Random(9)
    rows = [(n, prose(rng, 20)) for n in range(40)] + make_edge_case_rows()
    encoded = [
        (n, library.encode_ordinary(text or ""), (text or "").encode())
        for n, text in rows
    ]
    expected = [
        (n, struct.pack(f"<{len(ids)}I", *ids), text) for n, ids, text in encoded
    ]
    assert_same_rows(
        encode_and_decode(make_documents(spark, rows), vocabulary), expected
    )
    assert encode_and_decode(make_documents(spark, []), vocabulary).isEmpty()


def test_each_distinct_word_is_encoded_once(spark, monkeypatch, vocabulary):
    # Stub the BPE merge with random IDs, so a word that is encoded twice gets two different IDs.
    monkeypatch.setattr(
        byte_bpe,
        "merge_bytes",
        lambda word, ranks: [random.SystemRandom().getrandbits(31)],
    )
    docs = make_documents(spark, [(n, "one two three two") for n in range(60)])
    id_counts = Counter(
        n
        for row in encode(
            docs, vocabulary, block_bytes=500, words_per_shard=8
        ).collect()
        for n in row.ids
    )
    assert sorted(id_counts.values()) == [60, 60, 120]


def test_decode_returns_null_for_invalid_token_ids(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    df = create_small_dataframe(
        spark,
        [([token_id],), ([],), (None,), ([token_id, None],), ([-1],), ([10**6],)],
        "ids array<int>",
    )
    assert [row[0] for row in df.select(decode(col("ids"), vocabulary)).collect()] == [
        b"a",
        b"",
        *[None] * 4,
    ]


def test_encode_handles_empty_text_and_empty_input(spark, vocabulary):
    assert_same_rows(
        encode(make_documents(spark, [(1, None), (2, "")]), vocabulary),
        [(1, []), (2, [])],
    )
    assert encode(make_documents(spark, []), vocabulary).isEmpty()
