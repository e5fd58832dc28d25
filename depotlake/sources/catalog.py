"""SQL catalog operations for the sales table and its partitions."""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from depotlake.schema import SALES_SCHEMA
from depotlake.sources import storage

YearMonth = tuple[int, int]

# Metastores limit the number of partitions per request.
PARTITIONS_PER_STATEMENT = 100


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def _partition_spec(month: YearMonth) -> str:
    return f"PARTITION (year={month[0]:d}, month={month[1]:d})"


def _batch_partitions(months: Iterable[YearMonth]) -> Iterator[list[YearMonth]]:
    sorted_months = sorted(months)
    for start in range(0, len(sorted_months), PARTITIONS_PER_STATEMENT):
        yield sorted_months[start : start + PARTITIONS_PER_STATEMENT]


@dataclass(frozen=True)
class CatalogTable:
    """An external table partitioned by year and month. Operations are metadata-only and raise on failure."""

    spark: SparkSession
    database: str
    table: str
    location: str

    @property
    def name(self) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.table)}"

    def create(self) -> None:
        """Create the database (at ``<location>.db``) and the table if they do not exist."""
        db_location = _quote_literal(f"{self.location}.db")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {db_location}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({SALES_SCHEMA.toDDL()}) USING PARQUET "
            f"PARTITIONED BY (year, month) LOCATION {_quote_literal(self.location)}"
        )

    def add_partitions(self, locations: Mapping[YearMonth, str]) -> None:
        """Register partitions in batches. Existing partitions keep their location."""
        # Spark's in-memory catalog would overwrite an existing partition's location despite IF NOT EXISTS.
        for batch in _batch_partitions(locations.keys() - self.months()):
            clauses = " ".join(
                f"{_partition_spec(m)} LOCATION {_quote_literal(locations[m])}"
                for m in batch
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")

    def move_partitions(self, locations: Mapping[YearMonth, str]) -> None:
        """Update the locations of existing partitions."""
        for month, location in locations.items():
            self.spark.sql(
                f"ALTER TABLE {self.name} {_partition_spec(month)} SET LOCATION {_quote_literal(location)}"
            )

    def drop_partitions(self, months: Iterable[YearMonth]) -> None:
        """Drop partitions from the catalog. Raises for a managed table, where Spark would also delete the files."""
        for batch in _batch_partitions(months):
            if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
                raise ValueError(f"{self.name} is not an external table")
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(_partition_spec, batch))}"
            )

    def months(self) -> list[YearMonth]:
        """Return the registered partitions as sorted ``(year, month)`` tuples."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(
            tuple(map(int, re.findall(r"=(-?\d+)", row.partition)))
            for row in partitions
        )

    def locations(
        self, path_aliases: Mapping[YearMonth, str] | None = None
    ) -> dict[YearMonth, str]:
        """Return each partition's qualified location, or its ``path_aliases`` entry if that is the same path."""
        qualified = {
            month: storage.qualify_path(self.spark, self._location_of(month))
            for month in self.months()
        }
        aliases = (path_aliases or {}).items()
        return qualified | {
            m: path
            for m, path in aliases
            if storage.qualify_path(self.spark, path) == qualified.get(m)
        }

    def refresh(self) -> None:
        """Refresh cached table metadata so that queries pick up newly written files."""
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """Read the table through the catalog. Only registered partitions are included."""
        return self.spark.table(self.name)

    def point_neighbour(
        self, table: str, schema: StructType, location: str
    ) -> DataFrame:
        """Set the location of an unpartitioned table in the same database, creating it if needed, and return it."""
        if table.lower() == self.table.lower():
            raise ValueError(f"{table} is the name of the sales table")
        self.create()
        name = f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"
        quoted_path = _quote_literal(location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING PARQUET LOCATION {quoted_path}"
        )
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted_path}")
        return self.spark.table(name)

    def _location_of(self, month: YearMonth) -> str:
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} {_partition_spec(month)}"
        ).collect()
        return next(row.data_type for row in details if row.col_name == "Location")
