"""Corpus pipeline: quality filtering, line deduplication, near-duplicate removal, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, including nulls
and extra columns. All stages return an empty DataFrame for empty input.
"""

import posixpath
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from depotlake import build_session
from depotlake.llm.decontamination import drop_contaminated
from depotlake.llm.documents import store
from depotlake.llm.line_dedup import delete_repeated_runs
from depotlake.llm.quality import score_quality
from depotlake.llm.queries import (
    MIN_QUALITY,
    train_quality_model,
    read_table,
    tokenize_documents,
)
from depotlake.llm.simhash import drop_near_duplicates
from depotlake.sources import storage
from depotlake.sources.workspace import unique_shared_path, tidy_step


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null text is scored as empty; with no labels, all documents are kept."""
    return docs.filter(
        score_quality(train_quality_model(spark, docs, sf_dir))["score"] >= MIN_QUALITY
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated line sequences, keeping the first occurrence, and update ``n_chars``.

    Documents reduced to whitespace are dropped. Documents with no deleted lines pass through unchanged, even if
    their text is null or empty. Rows with the same ID and text get the same result.
    """
    deduped_df = delete_repeated_runs(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    is_unchanged = col("deleted_lines") == 0
    columns = {name: col("original")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            text_length
        )
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.select(*[column.alias(name) for name, column in columns.items()])


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact duplicates share a cluster, as do all texts with no words."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is contaminated by a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``packed_ids`` and digests of the token IDs and decoded text. Null text has no tokens."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet under ``work_dir``.

    ``work_dir`` defaults to a new shared directory. Reusing one resumes the run after its last completed stage,
    so use a different directory for different input. Intermediate tables are cleaned up after each stage.
    """
    work_dir = work_dir or unique_shared_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = storage.join(work_dir, name)
        if success_markers := storage.find(spark, stage_dir, "*/_SUCCESS"):
            docs = spark.read.parquet(
                storage.escape_glob(posixpath.dirname(success_markers[0]))
            )
        else:
            with tidy_step(spark):
                docs = store(stage(spark, docs, sf_dir), stage_dir)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    parser.add_argument(
        "--work-dir",
        help="a shared folder for the stages' results; name it again to resume a run",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.work_dir).write.parquet(
        arguments.output
    )
