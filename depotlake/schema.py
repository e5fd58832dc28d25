"""Sales table schemas and CSV input format settings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One row per order line. Column order matches the catalog table, and all columns are nullable.
SALES_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("customer_type", StringType()),
        StructField("product", StringType()),
        StructField("category", StringType()),
        StructField("unit_price", DoubleType()),
        StructField("quantity", IntegerType()),
        StructField("discount", DoubleType()),
        StructField("totalprice", DoubleType()),
        StructField("region", StringType()),
        StructField("order_date", DateType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
    ]
)

# Row lineage, populated by each job where available. Not exposed in the catalog table, but preserved by rewrites.
LINEAGE_SCHEMA = StructType(
    [
        StructField("loaded_at", TimestampNTZType()),
        StructField("source_file", StringType()),
        StructField("upload_id", LongType()),
        StructField("bucket_name", StringType()),
        StructField("object_key", StringType()),
        StructField("message_id", LongType()),
        StructField("record_no", IntegerType()),
        StructField("delivery_id", LongType()),
        StructField("line_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("origin", StringType()),
        StructField("raw_order_date", StringType()),
        StructField("reason", StringType()),
    ]
)

STORED_SCHEMA = StructType(SALES_SCHEMA.fields + LINEAGE_SCHEMA.fields)

SALES_COLUMNS = tuple(SALES_SCHEMA.names)
TEXT_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_type",
    "product",
    "category",
    "region",
)
NUMBER_COLUMNS = ("unit_price", "quantity", "discount", "totalprice")
PARTITION_KEYS = ("year", "month")

# Alternative header names, used only when a file lacks the canonical column name.
HEADER_ALIASES = {"total_price": "totalprice", "unitprice": "unit_price"}

# Date formats to try during ingestion, in priority order.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy")

# Field separators that can be auto-detected.
SEPARATORS = (",", ";", "\t", "|")

# Default names of the catalog table, its folder and the folder of undated rows.
TABLE_NAME = "processed_sales"
TABLE_FOLDER = "processed"
UNDATED_FOLDER = "no_date"


@dataclass(frozen=True)
class CsvFormat:
    """Parsing options for input CSV files.

    With ``detect``, the separator, date order and decimal mark are inferred from each file's content.
    The other two settings are then used only as fallbacks when inference is inconclusive.
    """

    separator: str = ","
    date_formats: Sequence[str] = DATE_FORMATS
    detect: bool = False

    def __post_init__(self):
        if (
            len(self.separator) != 1
            or self.separator.isalnum()
            or self.separator in '"\\\r\n'
        ):
            raise ValueError(f"{self.separator!r} cannot separate fields")


STANDARD_CSV = CsvFormat()
