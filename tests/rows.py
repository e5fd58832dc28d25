"""Builders for small input tables. All IDs, names and amounts in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from depotlake.sources.tables import SCHEMAS, create_small_dataframe

NAN = float("nan")
INF = float("inf")
NOON = datetime(2025, 7, 1, 12)

HEADER = "Order_ID,Customer_ID,Customer_Type,Product,Category,Unit_Price,Quantity,Discount,Total_Price,Region,Order_Date"

_RAW_LINE_DEFAULTS = {
    "order_id": "ORD1",
    "customer_id": "CUS1",
    "customer_type": "B2B",
    "product": "Cola",
    "category": "Soft",
    "region": "North",
}


def timestamp_at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    """Build the named input table from tuples or dicts. Columns missing from a dict are null."""
    column_names = StructType.fromDDL(SCHEMAS[name]).names
    values = [
        row if isinstance(row, tuple) else tuple(map(row.get, column_names))
        for row in rows
    ]
    return create_small_dataframe(spark, values, SCHEMAS[name])


def make_sale(day: date | None = date(2025, 5, 7), **overrides) -> dict:
    """Build a ``sales_history`` row from default values and overrides."""
    date_fields = {
        "order_date": day,
        "year": day and day.year,
        "month": day and day.month,
    }
    numeric_fields = {
        "unit_price": 2.0,
        "quantity": 5,
        "discount": 0.0,
        "totalprice": 10.0,
    }
    return {
        **_RAW_LINE_DEFAULTS,
        **numeric_fields,
        **date_fields,
        "loaded_at": NOON,
        **overrides,
    }


def make_sales_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, "sales_history", rows)


def make_raw_lines(
    spark: SparkSession, *overrides: Mapping, first_id: int = 1
) -> DataFrame:
    """Build ``raw_order_lines`` with sequential line IDs, one row per mapping of overrides to the defaults."""
    numeric_fields = {
        "unit_price": "2",
        "quantity": "5",
        "discount": "0",
        "total_price": "10",
    }
    defaults = {
        **_RAW_LINE_DEFAULTS,
        **numeric_fields,
        "order_date": "2025-05-07",
        "delivery_id": 1,
        "received_at": NOON,
    }
    return table(
        spark,
        "raw_order_lines",
        [
            {**defaults, "line_id": i, **override}
            for i, override in enumerate(overrides, first_id)
        ],
    )


def upload_lines(spark: SparkSession, files: Mapping[int, Iterable[str]]) -> DataFrame:
    """Build ``upload_lines`` in reverse order with gaps in the line numbers. Neither should affect results."""
    rows = [
        (upload_id, 10 * i + 3, line)
        for upload_id, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return table(spark, "upload_lines", reversed(rows))


def record(
    key: object,
    bucket: object = "landing",
    sequencer: object = None,
    member: str = "s3",
) -> dict:
    """Build an S3-style event notification record."""
    return {
        member: {
            "bucket": {"name": bucket},
            "object": {"key": key, "sequencer": sequencer},
        }
    }


def make_payload(*records: object) -> str:
    return json.dumps({"Records": records})


def messages(spark: SparkSession, *payloads: str | None) -> DataFrame:
    return table(
        spark,
        "upload_notifications",
        [(i, NOON, payload) for i, payload in enumerate(payloads, 1)],
    )


def write_file(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def apply_column_function(
    spark: SparkSession, function, values: Iterable, value_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_small_dataframe(
        spark, list(enumerate(values)), f"position int, value {value_type}"
    )
    result: Column = function(col("value"))
    return [
        value
        for _, value in sorted(df.repartition(2).select("position", result).collect())
    ]
