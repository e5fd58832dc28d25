"""Mark uploads as complete or timed out based on a stream of size readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from depotlake.functions.dates import month_number
from depotlake.operators.joins import lookup_join
from depotlake.operators.settling import TIMEOUT_SECONDS, WAIT_KEYS, resolve_wait_states
from depotlake.sources.partitioned import PartitionedTable
from depotlake.sources.workspace import materialize
from depotlake.streaming.runner import start_batch_sink

_WAITS_SCHEMA = """
    wait_id bigint, object_uri string, wait_state string, decided_at timestamp_ntz, size_bytes bigint,
    started_at timestamp_ntz,
    last_sized struct<observed_at: timestamp_ntz, reading_id: bigint, size_bytes: bigint>,
    start_month int"""


def waits_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of ``resolve_wait_states`` results, with one row per wait, partitioned by start month."""
    return PartitionedTable(spark, path, _WAITS_SCHEMA, ["start_month"])


def _open_waits_to_readings(open_waits: DataFrame) -> DataFrame:
    """Convert each open wait to readings that summarize its history: its start and its last known size, if any."""
    start_readings = open_waits.select(
        *WAIT_KEYS, col("started_at").alias("observed_at")
    )
    last_size_readings = open_waits.dropna(subset="last_sized").select(
        *WAIT_KEYS, "last_sized.*"
    )
    return last_size_readings.unionByName(start_readings, allowMissingColumns=True)


def _update_wait_states(
    existing: DataFrame, readings: DataFrame, timeout_seconds: float
) -> DataFrame:
    """Return the updated states of the waits in ``readings``, given their ``existing`` rows."""
    existing = materialize(existing)
    is_open = col("wait_state") == "open"
    unresolved_readings = lookup_join(
        readings, existing.filter(~is_open), WAIT_KEYS, "left_anti"
    )
    states = resolve_wait_states(
        _open_waits_to_readings(existing.filter(is_open)).unionByName(
            unresolved_readings
        ),
        timeout_seconds,
    )
    states = states.drop("readings").withColumn(
        "start_month", month_number(col("started_at"))
    )
    return existing.filter(~is_open).unionByName(states)


def stream_settled_objects(
    readings: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> StreamingQuery:
    """Upsert each wait's state into ``waits_table``. Batches must arrive in time order; resolved states are final.

    The table also holds the job's state: open waits resume from their stored row using the same operator as
    the batch job, so even a single wait with very many readings is distributed across tasks.
    """
    table = waits_table(readings.sparkSession, path)

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.merge(
            batch_df,
            WAIT_KEYS,
            lambda existing: _update_wait_states(existing, batch_df, timeout_seconds),
            batch_name,
        )

    return start_batch_sink(readings, table, upsert_batch, checkpoint, interval)
