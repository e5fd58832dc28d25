"""Storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from depotlake.sources import storage
from depotlake.sources.tables import save_table

_STEP_DIR: ContextVar[str | None] = ContextVar("step_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``. Only local mode may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="depotlake-"))
    return sc.getCheckpointDir()


def unique_shared_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique path on shared storage."""
    return storage.join(
        parent or _STEP_DIR.get() or shared_root(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def temp_directory(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a shared temporary directory for tables read only within the context. It is deleted on success."""
    return storage.staging_folder(spark, shared_root(spark))


@contextmanager
def tidy_step(spark: SparkSession) -> Iterator[None]:
    """On success, delete the intermediate tables created within the context without an explicit parent.

    The step must write its output elsewhere, since a DataFrame may still depend on those tables.
    """
    with temp_directory(spark) as step_dir:
        token = _STEP_DIR.set(step_dir)
        try:
            yield
        finally:
            _STEP_DIR.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate the lineage with a reliable checkpoint."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_table(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Like ``materialize``, but write a table. Use for results that feed the next iteration of a loop.

    A checkpoint inherits the optimizer's size estimate. Every self-join squares that estimate, until just
    computing it stalls the driver. Writing a table resets the estimate to the actual size.
    """
    return save_table(rows, unique_shared_path(rows.sparkSession, "pass", parent))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions within the context. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        rows.unpersist()
