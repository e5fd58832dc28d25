"""Tests for per-file CSV dialect detection: delimiter, date order and decimal separator."""

from datetime import date

import pytest

from depotlake import CsvFormat, load_files
from depotlake.jobs.load import detect_dialects, parse_lines
from tests.compare import assert_same_rows
from tests.rows import HEADER, upload_lines, write_file

AUTO_DETECT_FORMAT = CsvFormat(detect=True)


def test_different_dialects_parse_to_same_rows(lake, tmp_path):
    files = {
        "standard": [
            "Product,Unit_Price,Order_Date",
            '"A; b, c",1250.5,2025-03-07',
            "D,2.25,27/03/2025",
        ],
        "month_first": [
            "Product,Unit_Price,Order_Date",
            '"A; b, c","1,250.50",3/7/2025',
            "D,2.25,3/27/2025",
        ],
        "semicolons": [
            "Product;Unit Price;Order Date",
            '"A; b, c";1.250,5;7.3.2025',
            "D;2,25;27.03.2025",
        ],
        "tabs": [
            "Order_Date\tProduct\tUnitPrice",
            "7/3/2025 10:00\tA; b, c\t1250,50",
            "27/3/2025\tD\t2,25",
        ],
    }
    for name, lines in files.items():
        write_file(tmp_path / "landing" / f"{name}.csv", *lines)
    load_files(lake, str(tmp_path / "landing"), AUTO_DETECT_FORMAT)
    expected = [("A; b, c", 1250.5, date(2025, 3, 7)), ("D", 2.25, date(2025, 3, 27))]
    assert_same_rows(
        lake.catalog.read().select("product", "unit_price", "order_date"),
        expected * len(files),
    )


def test_dialect_detection_requires_majority_vote(spark):
    files = {
        1: [
            "Order_Date|Total_Price",
            "3/27/2025|1,5",
            "3/28/2025|2,50",
            "27/3/2025|1.5",
        ],
        2: [
            "Order_Date,Total_Price",
            '3/27/2025,"1,5"',
            "27/3/2025,1.5",
            '3/7/2025,"1,500"',
        ],
        3: ["Dear team; thanks", "See you"],
        4: ["Region;REGION", "North;South"],
        5: [HEADER],
    }
    assert_same_rows(
        detect_dialects(upload_lines(spark, files), "upload_id"),
        [
            (1, "|", 3, "month_first", True),
            (2, ",", 3, None, False),
            (3, ",", 1, None, False),
        ],
    )


@pytest.mark.parametrize(
    "csv_format, padded, unpadded",
    [
        (AUTO_DETECT_FORMAT, date(2025, 7, 3), None),
        (CsvFormat(",", ["M/d/yyyy"], True), date(2025, 3, 7), date(2025, 3, 7)),
    ],
    ids=["standard formats", "month first"],
)
def test_ambiguous_date_order_falls_back_to_configured_formats(
    spark, csv_format, padded, unpadded
):
    lines_df = upload_lines(
        spark,
        {
            1: [
                "Order_ID,Order_Date",
                "A,03/07/2025",
                "B,3/7/2025",
                "C,5/5/2025",
                "D,31/2/2025",
            ]
        },
    )
    assert_same_rows(
        parse_lines(lines_df, "upload_id", csv_format).rows.select(
            "order_id", "order_date"
        ),
        [("A", padded), ("B", unpadded), ("C", date(2025, 5, 5)), ("D", None)],
    )


def test_detection_matches_default_parsing_for_standard_file(spark):
    lines_df = upload_lines(
        spark,
        {
            1: [
                HEADER,
                'O,C,B2B,Cola,Soft,"1,250",2,10,,North,07/03/2024',
                ",,,,,x,,,NaN,,soon",
            ]
        },
    )
    assert_same_rows(
        parse_lines(lines_df, "upload_id", AUTO_DETECT_FORMAT).rows,
        parse_lines(lines_df, "upload_id").rows,
    )


@pytest.mark.parametrize("separator", ["", ";;", "t", '"', "\n"])
def test_rejects_invalid_separators(separator):
    with pytest.raises(ValueError, match="cannot separate"):
        CsvFormat(separator)
