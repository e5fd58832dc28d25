"""Tests for the corpus pipeline. The documents and the benchmark item are synthetic."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, raise_error, when

import corpus_pipeline
from depotlake.llm.byte_bpe import Vocabulary
from depotlake.llm.documents import store
from depotlake.llm.queries import VOCABULARY_FILE, read_table
from depotlake.sources import storage
from depotlake.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, junk, make_edge_case_rows, prose

RNG = random.Random(12)
CLEAN_TEXTS = {doc_id: f"{prose(RNG, 40)}\n{prose(RNG, 60)}" for doc_id in range(80)}
JUNK_TEXTS = {doc_id: junk(RNG, 60) for doc_id in range(100, 140)}
ITEM, OWN_LINE = prose(RNG, 20), prose(RNG, 30)
QUOTE, COPY, NEAR_COPY, LEAK = range(200, 204)
INJECTED_TEXTS = {
    QUOTE: f"{OWN_LINE}\n{CLEAN_TEXTS[0].splitlines()[1]}",
    COPY: CLEAN_TEXTS[1],
    NEAR_COPY: CLEAN_TEXTS[2].replace("\n", " "),
    LEAK: f"{prose(RNG, 30)} {ITEM} {prose(RNG, 30)}",
}
TEXTS = CLEAN_TEXTS | JUNK_TEXTS | INJECTED_TEXTS
SCHEMA = "doc_id long, text string, lang string, n_chars long"


def as_documents(spark, rows):
    return make_documents(
        spark,
        [(doc_id, text, None, text and len(text) or None) for doc_id, text in rows],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS)) for doc_id in CLEAN_TEXTS | JUNK_TEXTS
    ] + [(None, 1), (LEAK, None), (3, 1)]
    as_documents(spark, TEXTS.items()).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    create_small_dataframe(
        spark, [(1, ITEM)], "item_id long, text string"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tables):
    docs_df, remaining_ids = read_table(spark, tables, "documents"), set(TEXTS)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [set(JUNK_TEXTS), {COPY}, {NEAR_COPY}, {LEAK}]
    ):
        result_df = store(stage(spark, docs_df, tables))
        remaining_ids -= removed_ids
        assert result_df.dtypes == docs_df.dtypes
        assert_same_rows(
            result_df.select("doc_id", length("text") == col("n_chars")),
            [(doc_id, True) for doc_id in remaining_ids],
        )
        docs_df = result_df


def test_tokens_decode_to_cleaned_texts(spark, tables):
    tokens = Vocabulary.load(VOCABULARY_FILE).token_table().to_pylist()
    cleaned_texts = CLEAN_TEXTS | {QUOTE: OWN_LINE}
    results = corpus_pipeline.run(spark, tables).collect()
    assert sorted(row.doc_id for row in results) == sorted(cleaned_texts)
    for row in results:
        text = cleaned_texts[row.doc_id].encode()
        assert (
            b"".join(
                tokens[token_id] for token_id in np.frombuffer(row.packed_ids, "<u4")
            )
            == text
        )
        assert row.decoded_sha256 == hashlib.sha256(text).hexdigest()


def test_failed_run_resumes_after_last_completed_stage(
    spark, tables, tmp_path, monkeypatch
):
    calls, intermediate_files = [], []

    def first_stage(spark, docs_df, sf_dir):
        calls.append("first")
        filtered_df = store(docs_df.filter("doc_id < 3"))
        intermediate_files.extend(filtered_df.inputFiles())
        return filtered_df

    def second_stage(spark, docs_df, sf_dir):
        calls.append("second")
        should_fail = lit(calls.count("second") == 1) & (col("doc_id") == 2)
        return docs_df.select(
            when(should_fail, raise_error("stopped on purpose"))
            .otherwise(col("doc_id"))
            .alias("id")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    work_dir = str(tmp_path / "work [1]")
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.run(spark, tables, work_dir)
    for _ in range(2):
        assert_same_rows(
            corpus_pipeline.run(spark, tables, work_dir), [(0,), (1,), (2,)]
        )
    assert calls == ["first", "second", "second"]
    assert intermediate_files and not any(
        storage.exists(spark, file) for file in intermediate_files
    )


@pytest.mark.parametrize(
    ("number", "kept"), [(0, range(5, 12)), (1, [11]), (2, [8]), (3, [11]), (4, [11])]
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, tables, number, kept):
    _, stage = corpus_pipeline.STAGES[number]
    assert (
        stage(spark, as_documents(spark, make_edge_case_rows()), tables).count() in kept
    )
    assert stage(spark, as_documents(spark, []), tables).isEmpty()
