"""Tests for header resolution, record parsing and cleaning, on named columns and on raw lines from multiple files."""

import re
from datetime import date

import pytest

from depotlake import clean_sales
from depotlake.jobs.load import parse_lines
from depotlake.operators import headers, records, routing
from depotlake.schema import SALES_COLUMNS, SALES_SCHEMA
from depotlake.session import temporary_settings
from depotlake.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows, physical_plan
from tests.rows import make_raw_lines, make_sale, make_sales_df, upload_lines

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Each case is (header, record, expected non-null sales columns after cleaning).
LAYOUTS = {
    "spacing and case": (
        " Order ID ,REGION,Unit  Price",
        "ORD1, North ,2",
        {"order_id": "ORD1", "region": " North "},
    ),
    "aliases": ("UnitPrice,Total Price", "2,3", {"unit_price": 2.0, "totalprice": 3.0}),
    "own name beats alias even if empty": ("TotalPrice,Total_Price", ",3", {}),
    "total imputed and rounded": (
        "Unit_Price,Quantity,Discount,Total_Price",
        "10,5,12.345,n/a",
        {"unit_price": 10.0, "quantity": 5, "discount": 0.1235, "totalprice": 43.83},
    ),
    "supplied total trusted": (
        "Unit_Price,Quantity,Discount,Total_Price",
        "1,1,0,999.005",
        {"unit_price": 1.0, "quantity": 1, "discount": 0.0, "totalprice": 999.01},
    ),
    "null factor": (
        "Unit_Price,Quantity,Discount,Total_Price",
        "3,5,,",
        {"unit_price": 3.0, "quantity": 5},
    ),
    "no discount column": (
        "Unit_Price,Quantity,Total_Price",
        ",,1.005",
        {"totalprice": 1.005},
    ),
    "no total column": (
        "Unit_Price,Quantity,Discount",
        "2,3,0",
        {"unit_price": 2.0, "quantity": 3, "discount": 0.0},
    ),
    "date overrides keys": (
        "Year,Month,Order_Date",
        "1999,1,07/03/2024",
        {"order_date": date(2024, 3, 7), "year": 2024, "month": 3},
    ),
    "unreadable date overrides keys": ("Year,Month,Order_Date", "1999,1,soon", {}),
    "own keys": ("Year,Month", " 2024,05", {"year": 2024, "month": 5}),
    "own keys must be whole": ("Year,Month", "2024.0,13", {"month": 13}),
    "unnamed columns": (",Region,", "a,North,b", {"region": "North"}),
}


def filled(row) -> dict:
    return {name: row[name] for name in SALES_COLUMNS if row[name] is not None}


@pytest.mark.parametrize("header, line, expected", LAYOUTS.values(), ids=LAYOUTS)
def test_clean_sales_applies_rules_for_available_columns(spark, header, line, expected):
    values = tuple(value or None for value in line.split(","))
    raw_df = create_small_dataframe(
        spark, [values], ", ".join(f"c{i} string" for i in range(len(values)))
    )
    cleaned_df = clean_sales(raw_df.toDF(*header.split(",")))
    assert cleaned_df.schema == SALES_SCHEMA
    assert filled(cleaned_df.first()) == expected


def test_each_file_is_cleaned_using_its_own_header(spark):
    lines_df = upload_lines(
        spark, {i: case[:2] for i, case in enumerate(LAYOUTS.values())}
    )
    rows = parse_lines(lines_df, "upload_id").rows.orderBy("upload_id").collect()
    assert list(map(filled, rows)) == [expected for _, _, expected in LAYOUTS.values()]


def test_error_lists_conflicting_column_names(spark):
    with pytest.raises(ValueError, match="'Region', 'region '"):
        headers.normalize_headers(
            create_small_dataframe(spark, [], "a string, b string").toDF(
                "Region", "region "
            )
        )


def test_cleaning_plan_has_no_shuffle_or_python_udf(spark, tmp_path):
    make_raw_lines(spark, {}).write.parquet(str(tmp_path / "raw"))
    plan = physical_plan(clean_sales(spark.read.parquet(str(tmp_path / "raw"))))
    assert "Exchange" not in plan and "Python" not in plan


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark):
    parsed_df = parse_lines(
        upload_lines(spark, {1: ["Order_ID", "ORD1"]}), "upload_id"
    ).rows
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_bytes = re.findall(
            r"maxMethodCodeSize:(\d+)", physical_plan(parsed_df, "codegen")
        )
    assert max(map(int, method_bytes)) < 8000


def test_csv_scan_pads_and_truncates_records_and_skips_blank_lines(spark):
    files = {
        1: [BOM, "  ", "a,b", "1", "", '1,"2,3",4', "a,b", '"",'],
        2: [f"{BOM}c", "\t"],
        3: ["", f"{BOM}d"],
        4: [" "],
    }
    assert_same_rows(
        records.csv_scan(upload_lines(spark, files), "upload_id").drop("line_no"),
        [
            (1, True, ["a", "b"]),
            (1, False, ["1", None]),
            (1, False, ["1", "2,3"]),
            (1, False, ["a", "b"]),
            (1, False, [None, None]),
            (2, True, ["c"]),
            (2, False, ["\t"]),
            (3, True, [f"{BOM}d"]),
        ],
    )


def test_header_fields_resolve_to_target_columns(spark):
    lines_df = upload_lines(
        spark, {1: ['Total Price,Year,"Order Date",,'], 2: ["Region,Quantity,region "]}
    )
    fields_df = headers.resolve_headers(
        headers.infer_file_layouts(records.extract_file_headers(lines_df, "upload_id")),
        "upload_id",
    )
    assert_same_rows(
        fields_df,
        [
            (1, 1, "Total Price", "total_price", "totalprice", False),
            (1, 2, "Year", "year", None, False),
            (1, 3, "Order Date", "order_date", "order_date", False),
            (1, 4, "", "", None, False),
            (1, 5, "", "", None, False),
            (2, 1, "Region", "region", None, True),
            (2, 2, "Quantity", "quantity", None, True),
            (2, 3, "region ", "region", None, True),
        ],
    )


def test_very_long_first_line_is_parsed_as_header(spark):
    extra_columns = ",".join(f"c{i}" for i in range(50_000)) + " " * 100_000 + "x"
    lines_df = upload_lines(
        spark,
        {1: [f"Order_ID,{extra_columns}", "ORD1"], 2: [f"C7,{extra_columns}", "1"]},
    )
    parsed = parse_lines(lines_df, "upload_id")
    assert_same_rows(
        parsed.layouts.select("upload_id", "clashing_names"), [(1, []), (2, ["c7"])]
    )
    assert_same_rows(parsed.rows.select("order_id"), [("ORD1",)])


def test_dated_rows_require_both_partition_keys(spark):
    sales_df = make_sales_df(
        spark,
        make_sale(),
        make_sale(order_date=None, month=13),
        make_sale(month=None),
        make_sale(year=None),
        make_sale(None),
    )
    assert (
        routing.filter_dated(sales_df).count(),
        routing.filter_undated(sales_df).count(),
    ) == (2, 3)
    assert tuple(
        sales_df.agg(*routing.route_counts(), routing.has_undated()).first()
    ) == (2, 3, True)
    assert_same_rows(
        routing.partition_manifest(sales_df, "100%//").select("lines", "location_path"),
        [(1, "100%/year=2025/month=5/"), (1, "100%/year=2025/month=13/")],
    )
