"""Skew-resistant joins and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from depotlake.sources.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

# Approximate maximum number of matches per row and salt bucket in a many-to-many join.
MATCHES_PER_SALT = 64


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. That fails for a regular join
    next to an aggregation on the same keys. A null-safe join hashes different expressions from those
    keys, so it gets its own shuffles and skew handling always applies.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def fits_broadcast(table: DataFrame) -> Column:
    """Return an aggregate expression that checks a conservative size estimate against ``MAX_BROADCAST_BYTES``."""
    row_bytes = octet_length(struct(*table.columns).cast("string")) * 2 + 16 * (
        len(table.columns) + 2
    )
    return zeroifnull(F.sum(row_bytes)) <= MAX_BROADCAST_BYTES


def is_small(table: DataFrame) -> bool:
    """Scan a stored or cached table and return whether it is small enough to broadcast."""
    return table.agg(fits_broadcast(table)).first()[0]


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or cached table if it fits; otherwise leave it for a shuffle join."""
    return broadcast(table) if is_small(table) else table


def broadcast_or_merge(table: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, but fall back to a sort-merge join so that neither side is broadcast.

    Without a hint, Spark uses its own size estimate, which is far too low for compressed files and exploded arrays.
    """
    return table.hint("broadcast" if is_small(table) else "merge")


def broadcast_or_shuffle_hash(table: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, but fall back to a shuffle hash join with ``table`` as the build side.

    This avoids sorting the other side. The hash table cannot spill, so join within ``scaled_shuffle_partitions``.
    """
    return table.hint("broadcast" if is_small(table) else "shuffle_hash")


def prepare_lookup_table(table: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it fits.

    AQE would also detect a small side, but only after shuffling the large one.
    """
    return broadcast_if_small(materialize(table))


def join_many_to_many(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to a materialized table of distinct rows, salting keys that may be skewed on both sides.

    AQE balances a join's input but not its output, so one task would produce every match for a hot key.
    That key's rows in ``table`` are therefore hashed into salt buckets, and its ``rows`` are replicated
    per bucket and repartitioned across tasks. Without a hot key, there is no extra shuffle.
    """
    salt_counts = table.groupBy(key).agg(
        ceil(count("*") / MATCHES_PER_SALT).alias("_lanes")
    )
    if salt_counts.filter(col("_lanes") > 1).isEmpty():
        return lookup_join(rows, broadcast_if_small(table), [key])
    salt_counts = prepare_lookup_table(salt_counts)
    salted = lookup_join(table, salt_counts, [key]).withColumn(
        "_lane", pmod(xxhash64(*table.columns), "_lanes")
    )
    replicated = lookup_join(rows, salt_counts, [key]).withColumn(
        "_lane", explode(sequence(lit(0), col("_lanes") - 1))
    )
    repartitioned = replicated.repartition(
        2 * rows.sparkSession.sparkContext.defaultParallelism
    )
    return lookup_join(
        repartitioned, prepare_lookup_table(salted.drop("_lanes")), [key, "_lane"]
    ).drop("_lanes", "_lane")
