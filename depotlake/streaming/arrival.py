"""Load sales files as they arrive in a landing directory.

A CSV stream would require the same header in every file, and Spark's file listing skips some names. New paths
are therefore recorded in a journal, which is the stream's source. The batch loader then reads each file using
its own header.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from threading import Thread
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from depotlake.jobs.load import load_listed_files
from depotlake.schema import STANDARD_CSV, CsvFormat
from depotlake.sources import storage
from depotlake.sources.csv_files import PATHS_SCHEMA, list_files
from depotlake.sources.lake import SalesLake
from depotlake.sources.tables import MAX_FILE_AGE, append_rows
from depotlake.streaming.runner import start_batch_sink

log = logging.getLogger(__name__)


def _record_arrivals(
    spark: SparkSession, landing: str, journal: str, ignore: Sequence[str]
) -> None:
    append_rows(list_files(spark, landing, ignore), journal, skip_stored=True)


def _poll_while_active(
    query: StreamingQuery, seconds: float, look: Callable[[], None]
) -> None:
    sleep(seconds)
    while query.isActive:
        try:
            look()
        except Exception:
            log.exception(
                "Could not list the landing folder; trying again in %g seconds", seconds
            )
        sleep(seconds)


def ingest_on_arrival(
    lake: SalesLake,
    landing: str,
    checkpoint: str,
    interval: str | None = None,
    csv_format: CsvFormat = STANDARD_CSV,
    ignore: Sequence[str] = (),
) -> StreamingQuery:
    """Watch a directory and load each new file exactly once, regardless of its name and across restarts.

    A failed file is reported in ``file_outcomes`` and does not block other files. Files must appear atomically:
    upload under a name that matches an ``ignore`` pattern, then rename. A file overwritten in place is not
    reloaded. Every poll lists the whole directory, so prefer ``ingest_on_notification`` for a large store.
    """
    spark = lake.spark
    journal = storage.join(checkpoint, "arrivals")
    storage.create_directory(spark, journal)
    poll = partial(_record_arrivals, spark, landing, journal, ignore)
    poll()

    def load_batch(batch_df: DataFrame, batch_name: str) -> None:
        load_listed_files(
            lake,
            batch_df.repartition(spark.sparkContext.defaultParallelism),
            csv_format,
            batch_name,
        )

    reader = spark.readStream.schema(PATHS_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    arrivals = reader.parquet(storage.escape_glob(journal))
    query = start_batch_sink(arrivals, lake, load_batch, checkpoint, interval)
    if interval:
        poll_interval = spark.range(1).select(expr(f"INTERVAL '{interval}'")).first()[0]
        Thread(
            target=_poll_while_active,
            args=(query, poll_interval.total_seconds(), poll),
            daemon=True,
        ).start()
    return query
