"""Column expressions, sampling and materialization helpers shared by the corpus operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from depotlake.session import temporary_settings
from depotlake.sources.tables import read_parquet_or_empty
from depotlake.sources.workspace import unique_shared_path


def text_or_empty(column: str = "text") -> Column:
    """Make text safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Sorts by ``doc_id``, nulls first."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash")).alias("document")


def key_by_document(docs: DataFrame) -> DataFrame:
    """Return the ``document`` key and the input ``row``, nested in a struct to avoid column name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def hash_sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows, ordered by a seeded hash of their content and independent of partitioning."""
    return rows.orderBy(xxhash64(lit(seed), *rows.columns)).limit(size)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes delete their shuffle files on completion instead of at garbage collection."""
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def store(
    rows: DataFrame,
    parent: str | None = None,
    compression: str = "zstd",
    **options: str
) -> DataFrame:
    """Eagerly materialize a DataFrame as Parquet in shared storage so that it survives executor loss."""
    spark = rows.sparkSession
    path = unique_shared_path(spark, "corpus", parent)
    with eager_shuffle_cleanup(spark):
        rows.write.options(**options).parquet(path, compression=compression)
    return read_parquet_or_empty(spark, path, rows.schema)
