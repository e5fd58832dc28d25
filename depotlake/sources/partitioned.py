"""A partitioned Parquet table whose appends and rewrites can be retried after a failure.

Spark can neither overwrite files it is reading nor tell whether an append has already run. Every change is
therefore written to a staging directory, recorded in a manifest, and only then moved into place.
Next to the table, ``<path>_changes`` contains:

``staged``
    new files that have not been committed yet;
``pending`` and ``done``
    one manifest per change, listing its files;
``superseded``
    files removed from the table by rewrites, retained until they are purged.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    concat_ws,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from depotlake.operators.joins import fits_broadcast, lookup_join
from depotlake.operators.routing import (
    cluster_by_partition,
    has_partition_keys,
    route_counts,
)
from depotlake.session import (
    batched_listing,
    temporary_default_settings,
    concurrent_output_writers,
)
from depotlake.sources import storage
from depotlake.sources.marks import RowBitmap, find_matching_positions
from depotlake.sources.tables import empty_dataframe
from depotlake.sources.workspace import cached

log = logging.getLogger(__name__)

Partition = tuple[int, ...]

# Sentinel partition for rows with a null partition key.
NULL_KEY_PARTITION: Partition = ()

# Bounds on shuffle bytes per write task when splitting a large partition. The maximum yields files of about 150 MB.
MIN_TASK_BYTES = 32 * 2**20
MAX_TASK_BYTES = 768 * 2**20

_ADVISORY_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_WRITE_SETTINGS = {
    _ADVISORY_SIZE_KEY: str(MAX_TASK_BYTES),
    # The JVM does not JIT-compile larger methods. Above this limit, Spark falls back to per-operator codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# A merge compacts rewritten files below this size, so that streaming writes do not accumulate small files.
SMALL_FILE_BYTES = 2**19

# Row position columns added by ``locate``.
POSITION_COLUMNS = ("file", "file_bytes", "row_no")

# Spark's directory name for a null partition value.
_NULL_PARTITION_MARKER = "=__HIVE_DEFAULT_PARTITION__/"


@dataclass(frozen=True)
class Change:
    """The result of a write: added files, partitions with added or removed files, and written row counts."""

    added: list[str]
    partitions: list[Partition]
    keyed_rows: int = 0
    keyless_rows: int = 0


def collect_file_sizes(positions: DataFrame) -> dict[str, int]:
    """Return the size in bytes of each file referenced by rows from ``PartitionedTable.locate``."""
    return {
        unquote(file): size
        for file, size in positions.select("file", "file_bytes").distinct().collect()
    }


def sized_write_tasks(spark: SparkSession, size: int) -> AbstractContextManager[None]:
    """Temporarily tune the task size so that a write of about ``size`` shuffle bytes uses all cores."""
    task_bytes = size // (2 * spark.sparkContext.defaultParallelism)
    return temporary_default_settings(
        spark,
        {_ADVISORY_SIZE_KEY: str(min(max(task_bytes, MIN_TASK_BYTES), MAX_TASK_BYTES))},
    )


class PartitionedTable:
    """Snappy Parquet in ``key=value`` directories with integer keys; rows with a null key are stored separately.

    Any Parquet reader can read the directories. Appends may run concurrently, but a merge or rewrite requires
    exclusive access. A write with a ``name`` is idempotent: it is applied once, however often it is called.
    Row data stays on the executors; the driver only holds file listings, as it does for any scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        keyless_path: str | None = None,
    ):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = tuple(keys)
        self.keyless_path = storage.qualify_path(
            spark, keyless_path or f"{self.path}_keyless"
        )
        self.changes_path = f"{self.path}_changes"
        self._own_files: set[str] = set()
        self._own_superseded: set[str] = set()

    def folder(self, partition: Partition) -> str:
        """Return the directory path of a partition."""
        if partition == NULL_KEY_PARTITION:
            return self.keyless_path
        return storage.join(self.path, *self._folder_names(partition))

    def within(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate for rows in any of the ``partitions``. On a table scan it enables partition pruning."""
        name = when(
            has_partition_keys(self.keys), concat_ws("/", *self.keys)
        ).otherwise("")
        return name.isin(["/".join(map(str, partition)) for partition in partitions])

    def files(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, list[str]]:
        """List the data files of the given ``partitions`` (all by default), omitting empty partitions."""
        if partitions is None:
            paths = storage.find(
                self.spark,
                self.path,
                "".join(f"{key}=*/" for key in self.keys) + "[!_.]*",
            )
            paths += storage.find(self.spark, self.keyless_path, "[!_.]*")
        else:
            paths = [
                file
                for partition in partitions
                for file in storage.find(self.spark, self.folder(partition), "[!_.]*")
            ]
        files_by_partition = {}
        for file in paths:
            files_by_partition.setdefault(self._partition_of(file), []).append(file)
        return files_by_partition

    def read(self, files: Collection[str] | None = None) -> DataFrame:
        """Read the given files (the whole table by default) as of the time of the call."""
        return self.locate(files).drop(*POSITION_COLUMNS)

    def read_keyed(self) -> DataFrame:
        """Read the partition directories, ignoring any other directories under the table path."""
        return self._scan(self._top_folders(), self.path).drop(*POSITION_COLUMNS)

    def read_keyless(self) -> DataFrame:
        """Read the rows with a null partition key."""
        return self._scan(self._keyless_folders(), self.keyless_path).drop(
            *POSITION_COLUMNS
        )

    def locate(self, files: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but include each row's position: ``file``, ``file_bytes`` and ``row_no`` within the file."""
        if files is None:
            keyed_paths = self._top_folders()
            null_key_paths = self._keyless_folders()
        else:
            null_key_paths = {
                file for file in files if self._partition_of(file) == NULL_KEY_PARTITION
            }
            keyed_paths = set(files) - null_key_paths
        rows = self._scan(keyed_paths, self.path)
        return (
            rows.union(self._scan(null_key_paths, self.keyless_path))
            if null_key_paths
            else rows
        )

    def append(self, rows: DataFrame, name: str | None = None) -> Change:
        """Append rows in few files per partition, leaving existing files unchanged. ``rows`` is evaluated once."""
        return self.rewrite([], self._as_added(rows), name)

    def merge(
        self,
        updates: DataFrame,
        on: Sequence[Column | str],
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        name: str | None = None,
    ) -> Change:
        """Upsert ``updates``, replacing existing rows in any partition that match on the merge keys ``on``.

        Matched rows are replaced by ``updates``, or by the result of applying ``merge_fn`` to them. Only files
        containing a match are rewritten. Finding them reads just the ``on`` columns, skips row groups whose range
        of the first key does not overlap that of the updates, and, if ``on`` includes partition keys, prunes
        partitions absent from the updates. If there are too many keys to broadcast, the key columns are
        shuffled once and matched rows are tracked by position from then on.
        """
        if merge_fn is None:
            with cached(updates):
                return self.merge(updates, on, lambda matched_rows: updates, name)
        self.recover()
        if self.is_applied(name):
            return Change([], [])
        if not self._top_folders() and not self._keyless_folders():
            return self.append(merge_fn(self.read([])), name)
        key_exprs = {
            f"_on_{i}": col(column) if isinstance(column, str) else column
            for i, column in enumerate(on)
        }
        with cached(
            updates.withColumns(key_exprs).select(*key_exprs).distinct()
        ) as keys:
            partition_cols = [
                key
                for key, column in zip(key_exprs, on)
                if isinstance(column, str) and column in self.keys
            ]
            can_broadcast, scan_filter = _plan_key_lookup(keys, partition_cols)
            candidates = self.locate().withColumns(key_exprs).filter(scan_filter)
            if can_broadcast:
                bitmap = None
                matched_files = collect_file_sizes(
                    lookup_join(candidates, broadcast(keys), [*key_exprs], "left_semi")
                )
            else:
                bitmap = RowBitmap(
                    find_matching_positions(candidates, keys, [*key_exprs])
                )
                matched_files, can_broadcast = (
                    collect_file_sizes(bitmap.blocks),
                    bitmap.broadcast,
                )

            def read_existing(files: Collection[str], matched: bool) -> DataFrame:
                if bitmap:
                    return bitmap.pick(self.locate(files), marked=matched).drop(
                        *POSITION_COLUMNS
                    )
                how = "left_semi" if matched else "left_anti"
                return lookup_join(
                    self.read(files).withColumns(key_exprs),
                    broadcast(keys),
                    [*key_exprs],
                    how,
                ).drop(*key_exprs)

            rows = self._as_added(merge_fn(read_existing(matched_files, matched=True)))
            # After a broadcast join, each file's unmatched rows are still co-located and need no shuffle.
            in_place_files = {
                file
                for file, size in matched_files.items()
                if can_broadcast and size >= SMALL_FILE_BYTES
            }
            if files_to_shuffle := matched_files.keys() - in_place_files:
                rows = read_existing(files_to_shuffle, matched=False).unionByName(
                    rows, allowMissingColumns=True
                )
            rows = cluster_by_partition(rows, self.keys)
            if in_place_files:
                rows = read_existing(in_place_files, matched=False).unionByName(
                    rows, allowMissingColumns=True
                )
            return self.rewrite(matched_files, rows, name, clustered=True)

    def update(
        self,
        prepare_fn: Callable[[DataFrame], DataFrame],
        where: Column,
        values: Mapping[str, Column],
        in_place: bool = False,
    ) -> Change:
        """Set ``values`` on the rows matching ``where``, moving any whose partition keys change.

        ``prepare_fn`` adds the columns that ``where`` and ``values`` need, and must not add or drop rows.
        Only files containing a matching row are rewritten. If no partition key changes and ``prepare_fn`` does
        not shuffle, set ``in_place`` to rewrite file by file without a shuffle.
        """
        self.recover()
        files = collect_file_sizes(prepare_fn(self.locate()).filter(where))
        if not files:
            return Change([], [])
        assignments = {
            name: when(where, value).otherwise(col(name))
            for name, value in values.items()
        }
        updated = (
            prepare_fn(self.read(files))
            .withColumns(assignments)
            .select(*self.schema.names)
        )
        return self.rewrite(files, updated, clustered=in_place)

    def rewrite(
        self,
        files: Collection[str],
        rows: DataFrame,
        name: str | None = None,
        clustered: bool = False,
    ) -> Change:
        """Replace ``files`` with ``rows``, which may be derived from those same files.

        The rows are shuffled by partition, unless the caller has already ``clustered`` them for the write.
        """
        if self.is_applied(name):
            return Change([], [])
        name = name or uuid.uuid4().hex
        # Count rows after the shuffle, where task retries are not double-counted.
        write_metrics = Observation()
        rows = (rows if clustered else cluster_by_partition(rows, self.keys)).observe(
            write_metrics, *route_counts(self.keys)
        )
        with storage.staging_folder(
            self.spark, storage.join(self.changes_path, "staged")
        ) as staging_dir:
            staged_files = self._stage(rows, staging_dir)
            moves = {
                "in": {
                    file: storage.rebase_path(
                        self.folder(self._partition_of(file)), file
                    )
                    for file in staged_files
                },
                "out": {file: self._superseded_path(file, name) for file in files},
            }
            storage.write_text_atomic(
                self.spark, self._note("pending", name), json.dumps(moves)
            )
            self._own_superseded.update(
                moves["out"][file] for file in self._own_files.intersection(files)
            )
            self._own_files.difference_update(files)
            self._own_files.update(moves["in"].values())
            self._carry_out(self._note("pending", name))
        log.info(
            "Change %s added %d files to %s and took out %d",
            name,
            len(staged_files),
            self.path,
            len(files),
        )
        return self._change(
            moves, *(write_metrics.get.values() if staged_files else ())
        )

    def purge_superseded(self) -> None:
        """Delete the files that this instance wrote and later superseded.

        Files from earlier runs are never deleted. They remain under ``superseded`` for storage lifecycle rules.
        """
        if self._own_superseded:
            self.recover()
            storage.remove_own_files(self.spark, self._own_superseded)
            self._own_superseded.clear()

    def recover(self) -> None:
        """Complete all interrupted commits. Call this before reading the table for a rewrite."""
        for manifest_path in storage.find(
            self.spark, self.changes_path, "pending/*.json"
        ):
            log.warning("Finishing the interrupted change %s", manifest_path)
            self._carry_out(manifest_path)

    def is_applied(self, name: str | None) -> bool:
        """Return whether the named change has been committed, completing it first if it was interrupted."""
        if name is None:
            return False
        if storage.exists(self.spark, self._note("pending", name)):
            self._carry_out(self._note("pending", name))
        return storage.exists(self.spark, self._note("done", name))

    def _carry_out(self, note: str) -> None:
        """Apply the file moves in the pending manifest at ``note`` and mark it done. Every step is idempotent."""
        moves = json.loads(storage.read_text(self.spark, note))
        storage.move_files(self.spark, moves["in"])
        storage.move_files(self.spark, moves["out"])
        self._on_change(self._change(moves))
        storage.move_files(
            self.spark,
            {note: storage.rebase_path(storage.join(self.changes_path, "done"), note)},
        )

    def _stage(self, rows: DataFrame, staging_dir: str) -> list[str]:
        """Write rows to the staging directory in a single pass and return the file paths.

        Rows with a null partition key are then read back and rewritten, because their directory has no
        ``key=value`` path segments to preserve their non-null keys.
        """
        table_columns = {
            (field.name, field.dataType.simpleString()) for field in self.schema
        }
        if mismatched_columns := [
            column for column in rows.dtypes if column not in table_columns
        ]:
            raise ValueError(
                f"Columns that do not fit the table at {self.path}: {mismatched_columns}"
            )
        keyed_dir = storage.join(staging_dir, "keyed")
        null_key_dir = storage.join(staging_dir, "keyless")
        with temporary_default_settings(
            rows.sparkSession, _WRITE_SETTINGS
        ), concurrent_output_writers(rows.sparkSession):
            rows.write.partitionBy(*self.keys).parquet(keyed_dir, compression="snappy")
        files = storage.find(self.spark, keyed_dir, "*/" * len(self.keys) + "part-*")
        if null_key_files := [file for file in files if _NULL_PARTITION_MARKER in file]:
            self._scan(null_key_files, keyed_dir).select(*rows.columns).write.parquet(
                null_key_dir, compression="snappy"
            )
        return [
            file for file in files if _NULL_PARTITION_MARKER not in file
        ] + storage.find(self.spark, null_key_dir, "part-*")

    def _scan(self, paths: Collection[str], base_path: str) -> DataFrame:
        if not paths:
            return empty_dataframe(
                self.spark,
                f"{self.schema.toDDL()}, file string, file_bytes bigint, row_no bigint",
            )
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        with batched_listing(self.spark):
            rows = reader.parquet(*map(storage.escape_glob, sorted(paths)))
        position_exprs = [
            "_metadata.file_path AS file",
            "_metadata.file_size AS file_bytes",
            "_metadata.row_index AS row_no",
        ]
        return rows.selectExpr(*self.schema.names, *position_exprs)

    def _top_folders(self) -> list[str]:
        return storage.find(self.spark, self.path, f"{self.keys[0]}=*")

    def _keyless_folders(self) -> list[str]:
        return (
            [self.keyless_path] if storage.exists(self.spark, self.keyless_path) else []
        )

    def _folder_names(self, partition: Partition) -> list[str]:
        return [f"{key}={value}" for key, value in zip(self.keys, partition)]

    def _partition_of(self, file: str) -> Partition:
        segments = [
            name.partition("=") for name in file.split("/")[-len(self.keys) - 1 : -1]
        ]
        if tuple(key for key, _, _ in segments) != self.keys:
            return NULL_KEY_PARTITION
        return tuple(int(value) for _, _, value in segments)

    def _superseded_path(self, file: str, name: str) -> str:
        folder = storage.join(
            self.changes_path,
            "superseded",
            name,
            *self._folder_names(self._partition_of(file)),
        )
        return storage.rebase_path(folder, file)

    def _note(self, state: str, name: str) -> str:
        if not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"The name of a change may hold letters, digits, '-' and '_' only: {name!r}"
            )
        return storage.join(self.changes_path, state, f"{name}.json")

    def _change(self, moves: dict[str, dict[str, str]], *row_counts: int) -> Change:
        added = list(moves["in"].values())
        return Change(
            added,
            sorted({self._partition_of(file) for file in [*added, *moves["out"]]}),
            *row_counts,
        )

    def _as_added(self, rows: DataFrame) -> DataFrame:
        """Hook for transforming new rows before they are written."""
        return rows

    def _on_change(self, change: Change) -> None:
        """Hook called once a change's files are in place. Runs again if the job stops before it is marked done."""


def _plan_key_lookup(
    keys: DataFrame, partition_cols: Sequence[str]
) -> tuple[bool, Column]:
    """Return whether ``keys`` can be broadcast, and a scan filter on the first key's range and the partition values."""
    first_key = keys.schema[0]
    # Pass the bounds as strings to preserve precision and avoid time zone conversion.
    bounds = [agg_fn(first_key.name).cast("string") for agg_fn in (F.min, F.max)]
    agg_exprs = (
        fits_broadcast(keys),
        bool_or(isnull(first_key.name)),
        *bounds,
        *map(collect_set, partition_cols),
    )
    can_broadcast, has_null, lower, upper, *partition_values = keys.agg(
        *agg_exprs
    ).first()
    scan_filter = col(first_key.name).between(
        *[lit(bound).cast(first_key.dataType) for bound in (lower, upper)]
    )
    if has_null:
        scan_filter |= isnull(first_key.name)
    for name, values in zip(partition_cols, partition_values):
        scan_filter &= col(name).isin(values) | isnull(name)
    return can_broadcast, scan_filter
