"""Writes training shards using a two-pass external shuffle.

The first pass partitions the records by a seeded hash into buckets that fit in memory. The second applies
a Fisher-Yates shuffle to each bucket and writes it. Concatenated, the buckets form a uniformly random
permutation of all records, which is split into shards of equal row count.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from depotlake.llm.batches import ROW_BYTES
from depotlake.llm.documents import eager_shuffle_cleanup, store
from depotlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prepare_lookup_table,
)
from depotlake.operators.ordered import with_row_numbers, with_ordered_window_columns
from depotlake.sources.tables import read_parquet_or_empty


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    permutation = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _shuffle_bucket(bucket: pa.Table, seed: int, shard_starts: np.ndarray) -> pa.Table:
    # Records arrive in arbitrary order. Sort them first so that task retries are deterministic.
    sorted_indices = np.lexsort([bucket["copy"].to_numpy(), bucket["key"].to_numpy()])
    rng = np.random.default_rng([seed % 2**64, bucket["bucket"][0].as_py()])
    global_positions = bucket["start"][0].as_py() + np.arange(len(bucket))
    shard_ids = np.searchsorted(shard_starts, global_positions, side="right") - 1
    rows = bucket["row"].take(sorted_indices[fisher_yates(len(bucket), rng)])
    return pa.table(
        {
            "row": rows,
            "shard": shard_ids.astype(np.int32),
            "slot": global_positions - shard_starts[shard_ids],
        }
    )


def _number_duplicates(
    records: DataFrame, key_stats: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign distinct ``copy`` numbers to duplicate records so that they spread across buckets.

    Returns the numbered records and a DataFrame of just their ``key`` and ``copy`` columns.
    """
    first_copy = lit(1).cast("long").alias("copy")
    unique_keys = key_stats.filter(col("copies") == 1).select("key", first_copy)
    duplicate_keys = key_stats.filter(col("copies") > 1).select("key")
    if duplicate_keys.isEmpty():
        return records.select("*", first_copy), unique_keys
    duplicate_keys = broadcast_if_small(duplicate_keys)
    duplicates = store(
        lookup_join(records, duplicate_keys, ["key"], "semi").withColumn(
            "tie", monotonically_increasing_id()
        )
    )
    duplicates = with_row_numbers(duplicates, ["key"], ["tie"], "copy").drop("tie")
    unique_records = lookup_join(records, duplicate_keys, ["key"], "anti").select(
        "*", first_copy
    )
    return unique_records.unionByName(duplicates), unique_keys.union(
        duplicates.select("key", "copy")
    )


def _compute_bucket_offsets(keys: DataFrame, bucket: Column) -> DataFrame:
    """Return each bucket's ``start`` offset: the number of records in all preceding buckets."""
    end_offsets = with_ordered_window_columns(
        keys.groupBy(bucket.alias("bucket")).count(),
        [],
        ["bucket"],
        running={"end": "count"},
    )
    return prepare_lookup_table(
        end_offsets.select("bucket", (col("end") - col("count")).alias("start"))
    )


def write_shards(
    df: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = 16 * 2**20
) -> DataFrame:
    """Shuffle rows of any schema into Parquet partitions ``shard=N`` under a new ``path`` and return the written data.

    Every row is kept, including duplicates and regardless of nulls or text content, and gets ``shard`` and
    ``slot``, its zero-based position in the shard. Existing columns of those names are replaced. Shard row counts
    differ by at most one. The order depends on the rows, the seed and ``bucket_bytes``, but not on input partitioning.
    Each file is sorted by slot. A task holds one bucket of about ``bucket_bytes`` in memory at a time.
    Empty shards have no partition directory, so an empty input produces none.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    row_string = col("row").cast("string")
    records = df.select(struct("*").alias("row")).withColumn(
        "key", xxhash64(lit(seed), row_string)
    )
    size_aggs = F.count("*").alias("copies"), F.sum(
        octet_length(row_string) + ROW_BYTES
    ).alias("bytes")
    key_stats = store(records.groupBy("key").agg(*size_aggs))
    total_rows, total_bytes = key_stats.agg(
        zeroifnull(F.sum("copies")), zeroifnull(F.sum("bytes"))
    ).first()

    records, keys = _number_duplicates(records, key_stats)
    bucket = pmod(xxhash64("key", "copy"), lit(total_bytes // bucket_bytes + 1))
    bucketed = records.withColumn("bucket", bucket).join(
        _compute_bucket_offsets(keys, bucket), "bucket"
    )
    shuffle = partial(
        _shuffle_bucket,
        seed=seed,
        shard_starts=-(-np.arange(shards) * total_rows // shards),
    )
    schema = (
        StructType([records.schema["row"]]).add("shard", "integer").add("slot", "long")
    )
    shuffled = bucketed.groupBy("bucket").applyInArrow(
        lambda table: shuffle(table), schema
    )

    input_columns = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    sharded = shuffled.select(*input_columns, "slot", "shard")
    with eager_shuffle_cleanup(df.sparkSession):
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path, compression="zstd")
    return read_parquet_or_empty(df.sparkSession, path, sharded.schema)
