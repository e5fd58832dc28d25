"""Replay stored tables through a streaming job in time order, for backfills or testing."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from depotlake.sources import storage
from depotlake.sources.tables import stream_table

# The arrival timestamp column of each table.
ARRIVAL_COLUMNS = {
    "raw_order_lines": "received_at",
    "upload_notifications": "received_at",
    "size_readings": "observed_at",
    "uploads": "uploaded_at",
    "load_runs": "started_at",
}


def split_into_batches(
    df: DataFrame, column: str, num_batches: int
) -> Callable[[str], Column]:
    """Split a column's range into similarly sized batches using approximate quantiles.

    Return a function that maps any column name to an expression for its zero-based batch index.
    """
    quantiles = [batch_index / num_batches for batch_index in range(1, num_batches)]
    # Collect the boundaries as strings to keep them exact and avoid time zone conversion.
    boundary_strings = (
        df.agg(percentile_approx(column, quantiles).cast("array<string>")).first()[0]
        or []
    )
    upper_bounds = [
        lit(boundary).cast(df.schema[column].dataType) for boundary in boundary_strings
    ]
    return lambda name: sum(
        ((col(name) > bound).cast("int") for bound in upper_bounds), lit(0)
    )


def replay(
    tables: Mapping[str, DataFrame],
    input_dir: str,
    start_job: Callable[..., StreamingQuery],
    num_batches: int = 3,
    assign_batch: Callable[[str], Column] | None = None,
) -> None:
    """Replay all rows of the tables in batches, running the job to completion for each batch.

    ``start_job`` receives one stream per table. Unless ``assign_batch`` is given, batch boundaries are computed
    from the first table. Each table is staged once, and its files are moved into ``input_dir`` batch by batch.
    """
    first_table = next(iter(tables))
    spark = tables[first_table].sparkSession
    assign_batch = assign_batch or split_into_batches(
        tables[first_table], ARRIVAL_COLUMNS[first_table], num_batches
    )
    with storage.staging_folder(spark, input_dir) as staging_dir:
        for name, df in tables.items():
            batched_df = df.withColumn("wave", assign_batch(ARRIVAL_COLUMNS[name]))
            batched_df.write.partitionBy("wave").parquet(
                storage.join(staging_dir, name)
            )
            storage.create_directory(spark, storage.join(input_dir, name))
        for batch_index in range(num_batches):
            for name in tables:
                files = storage.find(
                    spark, staging_dir, f"{name}/wave={batch_index}/part-*"
                )
                targets = {
                    file: storage.join(input_dir, name, f"{uuid.uuid4().hex}.parquet")
                    for file in files
                }
                storage.move_files(spark, targets)
            start_job(
                *[
                    stream_table(spark, storage.join(input_dir, name), name)
                    for name in tables
                ]
            ).awaitTermination()
