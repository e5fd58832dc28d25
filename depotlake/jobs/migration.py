"""Migrate a lake written by a legacy job."""

import posixpath
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, substring_index

from depotlake.jobs.repair import repair_catalog
from depotlake.operators.routing import filter_dated
from depotlake.schema import PARTITION_KEYS, UNDATED_FOLDER
from depotlake.sources import storage
from depotlake.sources.lake import SalesLake

# File name prefix for files moved out of a zero-padded partition folder; followed by that folder's year and month.
MOVED_PREFIX = "moved-from-"

_PARTITION_FILE_PATTERN = re.compile(r"/year=(-?[0-9]+)/month=(-?[0-9]+)/([^/]+)$")


def migrate_legacy_lake(lake: SalesLake) -> DataFrame:
    """Migrate a legacy table to the current layout and return the ``recovered_lines`` count per month.

    A legacy table has its undated folder inside the table root, which breaks path-based reads in Spark, and
    zero-padded partitions like ``month=05``, which SQL queries miss. Their files are moved to the lake's undated
    folder and to ``month=5``, and the catalog is repaired. No rows are rewritten. Each file is always in exactly
    one location, so an interrupted job is safe to rerun. The empty folders are left in place; readers ignore them.
    """
    legacy_undated_files = storage.find(
        lake.spark, lake.path, f"{UNDATED_FOLDER}/[!_.]*"
    )
    target_paths = {
        file: storage.rebase_path(lake.keyless_path, file)
        for file in legacy_undated_files
    }
    for file in storage.find(lake.spark, lake.path, "year=*/month=*/[!_.]*"):
        if not (path_match := _PARTITION_FILE_PATTERN.search(file)):
            raise ValueError(f"The folder of {file} names no year and month")
        year, month, file_name = path_match.groups()
        partition_path = lake.folder((int(year), int(month)))
        if partition_path != posixpath.dirname(file):
            # A task uses the same file name in every partition folder, so add a prefix to avoid collisions.
            target_paths[file] = storage.join(
                partition_path, f"{MOVED_PREFIX}{year}-{month}-{file_name}"
            )
    storage.move_files(lake.spark, target_paths)
    if lake.database:
        repair_catalog(lake)
    was_moved = substring_index("file", "/", -1).startswith(MOVED_PREFIX)
    return (
        filter_dated(lake.locate())
        .groupBy(*PARTITION_KEYS)
        .agg(count_if(was_moved).alias("recovered_lines"))
    )
