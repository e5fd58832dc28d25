"""The sales lake: monthly partitions, a folder for undated rows and the catalog table."""

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from depotlake.schema import (
    PARTITION_KEYS,
    STORED_SCHEMA,
    TABLE_FOLDER,
    TABLE_NAME,
    UNDATED_FOLDER,
)
from depotlake.sources import storage
from depotlake.sources.catalog import CatalogTable, YearMonth
from depotlake.sources.partitioned import NULL_KEY_PARTITION, Change, PartitionedTable
from depotlake.sources.tables import save_table

PUBLISHED_FOLDER = "published"


class SalesLake(PartitionedTable):
    """Sales data stored under ``<root>/processed/year=Y/month=M``, with undated rows under ``<root>/no_date``.

    If a database is given, every write registers its partitions and refreshes the table, so new rows are
    immediately queryable. Otherwise, only the files are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        table: str = TABLE_NAME,
        table_folder: str = TABLE_FOLDER,
        undated_folder: str = UNDATED_FOLDER,
    ):
        self.root = storage.qualify_path(spark, root)
        self.database = database
        self.table = table
        path = storage.join(self.root, table_folder)
        undated_path = storage.join(self.root, undated_folder)
        super().__init__(spark, path, STORED_SCHEMA, PARTITION_KEYS, undated_path)

    @property
    def catalog(self) -> CatalogTable:
        if not self.database:
            raise ValueError(f"The lake at {self.root} was opened without a database")
        return CatalogTable(self.spark, self.database, self.table, self.path)

    def side_folder(self, name: str) -> str:
        """Return a path under the lake root for auxiliary output, such as reports and quarantined rows."""
        return storage.join(self.root, name)

    def register(self, months: Iterable[YearMonth]) -> None:
        """Register monthly partitions in the catalog, creating the table if needed. Idempotent."""
        if self.database:
            self.catalog.create()
            self.catalog.add_partitions(
                {
                    month: self.folder(month)
                    for month in months
                    if month != NULL_KEY_PARTITION
                }
            )
            self.catalog.refresh()

    def scan_month(self, year: int, month: int) -> DataFrame:
        """Read one month's order lines from the catalog table, using partition pruning."""
        return self.catalog.read().filter(
            (col("year") == year) & (col("month") == month)
        )

    def query(self, sql: str, **parameters) -> DataFrame:
        """Run SQL in the lake's database, binding ``:name`` markers to ``parameters``."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.catalog.database)
        try:
            return self.spark.sql(sql, args=parameters or None)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Save a DataFrame as a dashboard table in the lake's database and return that table.

        Each version is written to a new folder, so readers see the previous version until the write completes.
        """
        version_path = storage.join(
            self.side_folder(PUBLISHED_FOLDER), table, uuid.uuid4().hex
        )
        return self.catalog.point_neighbour(
            table, save_table(df, version_path).schema, version_path
        )

    def _as_added(self, df: DataFrame) -> DataFrame:
        """Add ``loaded_at`` with the current UTC time if the column is missing, to distinguish between loads."""
        if "loaded_at" in df.columns:
            return df
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        return df.withColumn("loaded_at", lit(now.isoformat()).cast("timestamp_ntz"))

    def _on_change(self, change: Change) -> None:
        self.register(change.partitions)
