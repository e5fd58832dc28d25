"""Test full-table queries against expected results computed in plain Python."""

import hashlib
import html
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from depotlake.llm import queries
from depotlake.llm.byte_bpe import Vocabulary
from tests.compare import assert_same_rows
from tests.llm.graphs import min_reachable_ids
from tests.llm.test_simhash import reference_simhash


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }


def test_shuffled_shards(spark, data_dir, texts):
    result_df = queries.shuffled_shards(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    digests = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result_df.drop("shard", "slot"), digests)
    shard_sizes = Counter(row.shard for row in result_df.collect())
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_simhash_groups(spark, data_dir, texts):
    fingerprints = [reference_simhash(text) for text in texts.values()]
    groups = min_reachable_ids(
        list(texts), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    )
    assert_same_rows(
        queries.simhash_groups(spark, data_dir),
        zip(texts, map("{:016x}".format, fingerprints), groups),
    )


def test_benchmark_contamination(spark, data_dir, texts):
    items = [
        row["text"].upper() for row in read_rows(data_dir, "benchmark") if row["text"]
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text.upper() for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, data_dir).collect()
        if row.contaminated
    }
    assert (
        contaminated_ids
        and contaminated_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(contaminated_ids)
    )


def test_deduplicated_lines(spark, data_dir, texts):
    counts_before = Counter(
        line for text in texts.values() for line in text.split("\n") if line
    )
    results = queries.deduplicated_lines(spark, data_dir).collect()
    counts_after = Counter(
        line for row in results for line in (row.text or "").split("\n") if line
    )
    assert (
        len(results) == len(texts)
        and counts_after.keys() == counts_before.keys()
        and counts_after.total() < counts_before.total()
    )
    assert all(count == 1 for line, count in counts_after.items() if len(line) >= 49)


def test_quality_scores(spark, data_dir, texts):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_rows(data_dir, "labels")
        if row["quality"] is not None
    }
    results = queries.quality_scores(spark, data_dir).collect()
    assert_same_rows(
        [(row.doc_id, row.held_out) for row in results],
        [(doc_id, assign_fold(doc_id, 5) == 0) for doc_id in texts],
    )
    assert all(row.predicted == (row.score >= 0.3) for row in results)
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in results
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.9


def test_language_model_scores(spark, data_dir, texts):
    results = queries.language_model_scores(spark, data_dir).collect()
    token_counts = {
        doc_id: len(text.encode().split()) + 1 for doc_id, text in texts.items()
    }
    train_tokens = sum(
        count for doc_id, count in token_counts.items() if assign_fold(doc_id, 10)
    )
    expected = [
        (doc_id, assign_fold(doc_id, 10) == 0, count, train_tokens)
        for doc_id, count in token_counts.items()
    ]
    assert_same_rows(
        [(row.doc_id, row.held_out, row.n_tokens, row.train_tokens) for row in results],
        expected,
    )
    assert (
        np.mean([row.score > row.base_score for row in results if row.held_out]) > 0.9
    )


def test_embedding_groups(spark, data_dir):
    rows = read_rows(data_dir, "embeddings")
    embedding_dim = max(len(row["embedding"] or []) for row in rows)
    vectors = np.array([row["embedding"] or [np.nan] * embedding_dim for row in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    ids = [row["vec_id"] for row in rows]
    groups = min_reachable_ids(ids, lambda i, j: adjacency[i, j])
    expected = [
        (vec_id, int(edges.sum()), group, vec_id == group)
        for vec_id, edges, group in zip(ids, adjacency, groups)
    ]
    assert_same_rows(queries.embedding_groups(spark, data_dir), expected)


def test_predicted_languages(spark, data_dir, texts):
    languages = {
        row["doc_id"]: row["lang"]
        for row in read_rows(data_dir, "documents")
        if row["lang"] and row["text"]
    }
    results = queries.predicted_languages(spark, data_dir).collect()
    assert_same_rows(
        [(row.doc_id, row.held_out) for row in results],
        [(doc_id, assign_fold(doc_id, 3) == 1) for doc_id in texts],
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id]
        for row in results
        if row.held_out and row.doc_id in languages
    ]
    assert np.mean(is_correct) > 0.95


def test_page_texts(spark, data_dir):
    def extract_article_text(page: str | None) -> str:
        markup = "".join(re.findall("<article>(.*)</article>", page or "", re.DOTALL))
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_rows(data_dir, "pages")
    ]
    assert_same_rows(
        queries.page_texts(spark, data_dir), [(*page, len(page[2])) for page in pages]
    )


def test_token_digests(spark, data_dir, texts):
    vocabulary = Vocabulary.load(queries.VOCABULARY_FILE)
    reference_tokenizer = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(reference_tokenizer.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(token_ids),
                hashlib.sha256(token_ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(queries.token_digests(spark, data_dir), expected)
