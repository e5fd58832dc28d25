"""Test that operators return the same rows when shuffle output is lost and recomputed."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from depotlake.llm import queries
from tests.compare import assert_same_rows

JOBS_PER_FAILURE = 3


@contextmanager
def losing_machines(spark: SparkSession) -> Iterator[set[int]]:
    """Every few jobs, simulate losing the worker that holds all shuffle files. Yield the affected job IDs."""
    spark_context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    affected_jobs = set()
    host = spark_context.env().blockManager().blockManagerId().host()

    def inject_failures() -> None:
        while not stop_event.wait(0.01):
            active_jobs = spark.sparkContext.statusTracker().getActiveJobsIds()
            if (
                target_jobs := {
                    job_id for job_id in active_jobs if job_id % JOBS_PER_FAILURE == 0
                }
                - affected_jobs
            ):
                affected_jobs.update(target_jobs)
                spark_context.dagScheduler().workerRemoved(
                    "worker", host, "lost on purpose"
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
            future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.shuffled_shards,
        queries.simhash_groups,
        queries.benchmark_contamination,
        queries.deduplicated_lines,
        queries.language_model_scores,
        queries.embedding_groups,
        queries.token_digests,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, data_dir, many_tasks, query
):
    expected = query(spark, data_dir).collect()
    with losing_machines(spark) as affected_jobs:
        actual = query(spark, data_dir).collect()
    assert affected_jobs and expected
    assert_same_rows(actual, expected)
