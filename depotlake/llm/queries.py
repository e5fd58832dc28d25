"""Queries that run each corpus operator on its full input table in a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    to_json,
)

from depotlake.llm.byte_bpe import Vocabulary, encode_and_decode
from depotlake.llm.crf import ChainCrf
from depotlake.llm.decontamination import flag_contaminated
from depotlake.llm.embedding_dedup import group_similar_vectors
from depotlake.llm.html_text import extract_main_text
from depotlake.llm.language_id import fit_language_identifier, identify_language
from depotlake.llm.language_model import score_texts
from depotlake.llm.line_dedup import delete_repeated_runs
from depotlake.llm.quality import fit_quality_model, score_quality
from depotlake.llm.sharding import write_shards
from depotlake.llm.simhash import group_near_duplicates
from depotlake.operators.joins import prepare_lookup_table
from depotlake.sources import storage
from depotlake.sources.workspace import unique_shared_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Favor recall: dropping a good document is worse than keeping a bad one.
MIN_QUALITY = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. A null id gets a null fold and is neither trained on nor held out."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ChainCrf:
    """Fit the quality model on the documents listed in ``labels``, holding out the first of five folds."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(assign_fold(5) != 0)
        .select("doc_id", "quality")
        .distinct()
    )
    return fit_quality_model(
        docs.select("doc_id", "text").join(prepare_lookup_table(labels), "doc_id")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as eight shuffled shards of equal row count and return a manifest of the written rows."""
    sharded_docs = write_shards(
        read_table(spark, data_dir, "documents"),
        unique_shared_path(spark, "shards"),
        shards=8,
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_docs.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group (Hamming distance up to 2)."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with repeated runs of lines removed, along with the deleted line ranges."""
    deduplicated = delete_repeated_runs(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", "deleted_lines", to_json("deleted_runs").alias("deleted_runs")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at a cosine similarity threshold of 0.9, its group, and whether it is kept."""
    groups = group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, whether it meets ``MIN_QUALITY``, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    score = score_quality(train_quality_model(spark, docs, data_dir))["score"]
    scored = docs.select(
        "doc_id", assign_fold(5).eqNullSafe(0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out the second of three folds from training."""
    docs = read_table(spark, data_dir, "documents")
    prediction = identify_language(
        fit_language_identifier(docs.filter(assign_fold(3) != 1))
    )
    classified = docs.select(
        "doc_id",
        assign_fold(3).eqNullSafe(1).alias("held_out"),
        prediction.alias("guess"),
    )
    return classified.select(
        "doc_id", "held_out", col("guess.language").alias("lang_pred"), "guess.score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity, holding out the first of ten folds from training."""
    scored = score_texts(
        read_table(spark, data_dir, "documents"), learn_from=assign_fold(10) != 0
    )
    metric_columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scored.select(
        "doc_id", assign_fold(10).eqNullSafe(0).alias("held_out"), *metric_columns
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``packed_ids``, token count, and SHA-256 digests of the ids and the decoded bytes."""
    return encode_and_decode(docs, Vocabulary.load(VOCABULARY_FILE)).select(
        "doc_id",
        (length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return tokenize_documents(read_table(spark, data_dir, "documents")).drop(
        "packed_ids"
    )
