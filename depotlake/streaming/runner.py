"""Helpers for starting streaming queries and writing their micro-batches to a table exactly once."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from depotlake.session import temporary_default_settings, temporary_settings
from depotlake.sources.partitioned import PartitionedTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

_ROCKSDB_SETTINGS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Keep join state in one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if unset, processes all available data and stops.

    The checkpoint permanently fixes the state store provider and ``state_partitions``, so size the latter for
    future state growth. It defaults to the session's shuffle partition count. Unless the session configures a
    provider, state is stored in RocksDB, which is not limited by the JVM heap.
    """
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    state_store_settings = (
        _ROCKSDB_SETTINGS if spark.conf.get(_STATE_STORE, None) is None else {}
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with temporary_default_settings(spark, state_store_settings), temporary_settings(
        spark, shuffle_settings
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_batch_sink(
    stream: DataFrame,
    table: PartitionedTable,
    write_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and a name for its commit to ``table``.

    After a restart, Spark may replay the last batch. Its name stays the same and acts as an idempotency key, so
    a committed batch is not written twice. Superseded files are purged to keep them from accumulating.
    """
    query_id = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"{query_id.result()}-{batch_id}"
        if table.is_applied(batch_name):
            # A stateful query commits its state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        # Stateful queries disable adaptive query execution, which the batch's own joins and writes need.
        with temporary_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_batch(batch_df, batch_name)
        table.purge_superseded()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    query = start(stream.sparkSession, writer, checkpoint, interval, state_partitions)
    query_id.set_result(query.id)
    return query


def upsert_changes(
    aggregates: DataFrame,
    table: PartitionedTable,
    merge_keys: list[str],
    checkpoint: str,
    interval: str | None,
    state_partitions: int | None,
) -> StreamingQuery:
    """Start a query that upserts the changed groups of a streaming aggregation into a table."""

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.merge(batch_df, merge_keys, name=batch_name)

    return start_batch_sink(
        aggregates,
        table,
        upsert_batch,
        checkpoint,
        interval,
        "update",
        state_partitions,
    )
