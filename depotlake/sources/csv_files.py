"""List, read and write CSV files in the landing store, exposing paths, headers and records as DataFrames."""

import math
import posixpath
import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    spark_partition_id,
    url_encode,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from depotlake.operators.joins import prepare_lookup_table
from depotlake.sources import storage
from depotlake.sources.landing import (
    CODECS,
    PARTS_SUFFIX,
    READ_ERRORS,
    FilePart,
    FileSystemPool,
)
from depotlake.sources.tables import create_small_dataframe
from depotlake.sources.workspace import unique_shared_path

PATHS_SCHEMA = "source_file string"

# Approximate maximum input size per task, and minimum size of a file split.
MAX_TASK_BYTES = 128 * 2**20
MIN_SPLIT_BYTES = 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 2**16

# Maximum number of paths held in memory at once by the driver or a task.
PATHS_PER_STEP = 20_000
LINES_PER_BATCH = 10_000
MAX_LINES_PER_TASK = 250_000

# Error message prefix for a task that fails to read a file's records after its header was read.
READ_FAILURE_PREFIX = "Could not read the records of"

_FILE_PART_TYPE = pa.struct(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "version": pa.string(),
        "skip": pa.int64(),
    }
)
_HEADERS_ARROW_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "header_text": pa.binary(),
        "pieces": pa.list_(_FILE_PART_TYPE),
        "missing": pa.bool_(),
        "read_error": pa.string(),
    }
)


def list_files(
    spark: SparkSession, paths: str | Sequence[str], ignore: Sequence[str] = ()
) -> DataFrame:
    """Recursively list the given files and folders, returning one ``source_file`` row per file.

    Paths are literal, not globs, and a missing path raises an error. Only files whose names match an ``ignore``
    pattern, such as ``*.tmp``, are skipped. Large listings are written to Parquet in batches.
    """
    fs_pool = FileSystemPool()
    roots = dict.fromkeys(
        storage.qualify_path(spark, path)
        for path in ([paths] if isinstance(paths, str) else paths)
    )
    files = (file for root in roots for file in fs_pool.files_below(root))
    path_rows = (
        (file,)
        for file in files
        if not any(fnmatchcase(posixpath.basename(file), glob) for glob in ignore)
    )
    if len(batch := list(islice(path_rows, PATHS_PER_STEP))) < PATHS_PER_STEP:
        return create_small_dataframe(spark, batch, PATHS_SCHEMA)
    listing_path = unique_shared_path(spark, "listing")
    while batch:
        create_small_dataframe(spark, batch, PATHS_SCHEMA).write.parquet(
            listing_path, mode="append"
        )
        batch = list(islice(path_rows, PATHS_PER_STEP))
    return spark.read.schema(PATHS_SCHEMA).parquet(listing_path)


def read_headers(files: DataFrame, verify: bool = False) -> DataFrame:
    """Return one row per ``source_file`` with its ``header_text``, file parts (``pieces``) and a ``file_no``.

    A ``missing`` or corrupt file has a ``read_error`` instead. With ``verify``, every file is read in full to
    detect errors. Materialize the result before using it, because ``file_no`` is nondeterministic.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_pool = FileSystemPool()
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                try:
                    row["header_text"], row["pieces"] = fs_pool.header(
                        row["source_file"], verify
                    )
                except READ_ERRORS as error:
                    row["missing"], row["read_error"] = isinstance(
                        error, FileNotFoundError
                    ), repr(error)
            yield pa.RecordBatch.from_pylist(rows, _HEADERS_ARROW_SCHEMA)

    headers = files.select("source_file").mapInArrow(
        read_partition, from_arrow_schema(_HEADERS_ARROW_SCHEMA)
    )
    header_text = col("header_text").cast("string")
    return headers.withColumns(
        {"header_text": header_text, "file_no": monotonically_increasing_id()}
    )


def estimate_read_cost() -> Column:
    """Return an aggregate expression over ``read_headers`` output that estimates the total read cost in bytes."""
    zero = lit(0).cast("bigint")
    return zeroifnull(
        F.sum(
            aggregate(
                "pieces.size", zero, lambda acc, size: acc + size + OPEN_COST_BYTES
            )
        )
    )


def read_records(headers: DataFrame, cost_bytes: int) -> DataFrame:
    """Return ``file_no`` and ``line_text`` for every data line of the files in the materialized ``headers``.

    Large uncompressed files are read in splits. A task fails if its file has changed since the header was read,
    because fields could otherwise be mapped to the wrong columns.
    """
    cores = headers.sparkSession.sparkContext.defaultParallelism
    # Use full waves of tasks with several splits each, so that all cores finish at about the same time.
    num_tasks = max(
        min(
            cores * math.ceil(cost_bytes / cores / MAX_TASK_BYTES),
            cost_bytes // MIN_SPLIT_BYTES,
        ),
        1,
    )
    split_bytes = max(cost_bytes // (8 * num_tasks), MIN_SPLIT_BYTES)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_pool = FileSystemPool()
        buffer = []
        line_count = 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            part = FilePart(**split["piece"])
            try:
                for lines in fs_pool.records(
                    part, split["start"], split["start"] + split_bytes
                ):
                    if line_count >= LINES_PER_BATCH:
                        yield pa.concat_batches(buffer)
                        buffer, line_count = [], 0
                    buffer.append(
                        pa.record_batch(
                            [pa.repeat(split["file_no"], len(lines)), lines],
                            ["file_no", "line"],
                        )
                    )
                    line_count += len(lines)
            except READ_ERRORS as error:
                raise OSError(f"{READ_FAILURE_PREFIX} {part.path}: {error}") from error
        if buffer:
            yield pa.concat_batches(buffer)

    is_compressed = col("piece.path").rlike(f"({'|'.join(map(re.escape, CODECS))})\\z")
    offsets = sequence(
        lit(0), when(is_compressed, 0).otherwise(col("piece.size")), lit(split_bytes)
    )
    splits = headers.select("file_no", explode("pieces").alias("piece")).withColumn(
        "start", explode(offsets)
    )
    lines = splits.repartition(num_tasks).mapInArrow(
        read_partition, "file_no bigint, line binary"
    )
    return lines.select("file_no", col("line").cast("string").alias("line_text"))


def stored_name(object_uri: Column) -> Column:
    """Reversibly encode an object's bucket and key as a relative path that is valid on any file system.

    The bucket and key are form-encoded. Long names are split into folders whose names end in ``=``.
    """
    encoded = url_encode(regexp_replace(object_uri, "^[a-z0-9]+://", ""))
    return regexp_replace(encoded, "(.{200})", "$1=/")


def write_csv_files(
    lines: DataFrame, files: DataFrame, max_lines: int = MAX_LINES_PER_TASK
) -> None:
    """Restore each archived upload (``upload_id, line_no, line_text``) to its ``path`` in ``files``.

    An upload without lines becomes an empty file. An upload exceeding ``max_lines`` is range-partitioned by line
    number and written as part files, which are listed, loaded and reported as a single file at its path.
    """

    def split_by_upload(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["upload_id"]).run_ends.to_pylist()
            yield from (
                batch.slice(start, end - start)
                for start, end in zip([0, *run_ends], run_ends)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_pool = FileSystemPool()
        for path, file_batches in groupby(
            split_by_upload(batches), lambda batch: batch["path"][0].as_py()
        ):
            with fs_pool.create(path) as file:
                for batch in file_batches:
                    file.write(b"".join(batch["line"].drop_null().to_pylist()))
        return iter(())

    line_counts = files.select("upload_id", "path").join(
        lines.groupBy("upload_id").count(), "upload_id", "left"
    )
    targets = prepare_lookup_table(
        line_counts.withColumn("in_pieces", col("count") > max_lines)
    )
    records = lines.join(targets, "upload_id").unionByName(
        targets.where(isnull("count")), allowMissingColumns=True
    )
    # Each task sorts its lines, so derive the task count from the line count rather than the shuffle partition setting.
    total_lines = targets.agg(F.sum("count")).first()[0] or 0
    num_tasks = max(
        math.ceil(total_lines / max_lines),
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = records.repartitionByRange(
        num_tasks, "upload_id", when(col("in_pieces"), col("line_no"))
    )
    part_suffix = when(
        col("in_pieces"), format_string(f"{PARTS_SUFFIX}/%010d", spark_partition_id())
    )
    sorted_lines = partitioned.sortWithinPartitions("upload_id", "line_no").select(
        "upload_id",
        concat_ws("", "path", part_suffix).alias("path"),
        concat("line_text", lit("\n")).cast("binary").alias("line"),
    )
    sorted_lines.mapInArrow(write_partition, PATHS_SCHEMA).write.format("noop").mode(
        "append"
    ).save()
