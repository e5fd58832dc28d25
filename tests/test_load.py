"""Tests for the batch load, from source files to SQL queries."""

import bz2
import gzip
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from urllib.parse import unquote_plus

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from depotlake import CsvFormat, SalesLake, clean_sales, load_files, load_sales
from depotlake.jobs import load
from depotlake.jobs.load import file_outcomes, ingest_files, parse_lines
from depotlake.operators import joins
from depotlake.operators.records import get_header_bounds
from depotlake.schema import SALES_COLUMNS, SALES_SCHEMA
from depotlake.session import temporary_settings
from depotlake.sources import csv_files
from depotlake.sources.csv_files import list_files, stored_name, write_csv_files
from depotlake.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows, physical_plan
from tests.rows import HEADER, apply_column_function, table, upload_lines, write_file
from tests.stops import stop_at_move

LINE = 'ORD1,CUS1,B2B,"Cola, 1 l",Soft,"1,250.00",2,10,,North,07/03/2024'


def test_loads_files_with_different_headers_into_one_table(lake, tmp_path):
    landing = tmp_path / "landing"
    write_file(
        landing / "plain.csv",
        f"\N{ZERO WIDTH NO-BREAK SPACE}{HEADER}",
        LINE,
        "",
        "ORD2,CUS2",
    )
    write_file(
        landing / "depot=south" / "other.csv",
        "  ",
        "Order Date,Order ID",
        "2024-04-01,ORD3,extra",
    )
    write_file(landing / "clash.csv", "Region,region ", "North,South")
    write_file(landing / "header_only.csv", HEADER)
    write_file(landing / "empty.csv")

    report = load_files(lake, str(landing))

    assert (report.dated_rows, report.undated_rows, report.months) == (
        2,
        1,
        [(2024, 3), (2024, 4)],
    )
    [rejected] = report.failed_files.collect()
    assert rejected.source_file.endswith("clash.csv") and rejected.clashing_names == [
        "region"
    ]
    sales_df = lake.query("SELECT * FROM processed_sales")
    assert sales_df.schema == SALES_SCHEMA
    assert_same_rows(
        sales_df,
        [
            (
                "ORD1",
                "CUS1",
                "B2B",
                "Cola, 1 l",
                "Soft",
                1250.0,
                2,
                0.1,
                2250.0,
                "North",
                date(2024, 3, 7),
                2024,
                3,
            ),
            ("ORD3", *[None] * 9, date(2024, 4, 1), 2024, 4),
        ],
    )
    assert_same_rows(
        lake.read_keyless().select("order_id", "reason"), [("ORD2", "missing")]
    )


def test_writes_plain_snappy_parquet(spark, tmp_path):
    source = write_file(
        tmp_path / "a.csv",
        "Order_ID,Year,Month",
        "ORD1,2024,05",
        "ORD2,2024,05",
        "ORD3,2024,",
    )
    databases = spark.catalog.listDatabases()
    load_sales(spark, source, str(tmp_path / "lake"))

    [parquet_file] = (tmp_path / "lake/processed/year=2024/month=5").glob("*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "SNAPPY"
    assert spark.read.parquet(str(tmp_path / "lake/processed")).count() == 2
    undated_df = spark.read.parquet(str(tmp_path / "lake/no_date"))
    assert_same_rows(
        undated_df.select("order_id", "year", "month"), [("ORD3", 2024, None)]
    )
    assert spark.catalog.listDatabases() == databases


def test_skips_no_date_output_when_all_rows_are_dated(lake, tmp_path):
    load_files(lake, write_file(tmp_path / "a.csv", HEADER, LINE))
    assert not (tmp_path / "lake/no_date").exists()
    assert_same_rows(
        file_outcomes(lake).select("outcome", "error_text"), [("loaded", None)]
    )


def test_header_only_load_creates_empty_table(lake, tmp_path):
    report = load_files(lake, write_file(tmp_path / "a.csv", HEADER))
    assert (report.dated_rows, report.undated_rows, report.months) == (0, 0, [])
    assert lake.catalog.read().isEmpty()


def test_reload_duplicates_rows_unless_load_is_named(lake, tmp_path):
    source = write_file(tmp_path / "a.csv", HEADER, LINE)
    counts = []
    for name in (None, None, "monday", "monday"):
        load_files(lake, source, name=name)
        counts.append(lake.catalog.read().count())
    assert counts == [1, 2, 3, 3]


def test_replace_overwrites_only_rows_of_successfully_reloaded_files(lake, tmp_path):
    landing = tmp_path / "landing"
    for name in ("corrected", "broken", "other"):
        write_file(landing / f"{name}.csv", "Order_ID", name)
    load_files(lake, str(landing))
    corrected_path = write_file(
        landing / "corrected.csv", "Order_ID,Order_Date", "new,2025-05-07"
    )
    invalid_path = write_file(landing / "broken.csv", "Order_ID,order id", "a,b")
    report = load_files(lake, [corrected_path, invalid_path], replace=True)
    assert (report.dated_rows, report.undated_rows) == (1, 0)
    assert_same_rows(
        lake.read().select("order_id", "month"),
        [("new", 5), ("broken", None), ("other", None)],
    )


def test_replace_with_new_file_does_not_scan_lake(lake, tmp_path):
    load_files(lake, write_file(tmp_path / "a.csv", HEADER, LINE))
    [parquet_file] = (tmp_path / "lake/processed").rglob("*.parquet")
    parquet_file.write_text("made unreadable for the test")
    assert (
        load_files(
            lake, write_file(tmp_path / "b.csv", HEADER, LINE), replace=True
        ).dated_rows
        == 1
    )


@pytest.mark.parametrize("move", [0, 1, 3], ids=["listed", "noted", "stored"])
def test_replace_can_be_retried_after_interruption(lake, tmp_path, move):
    source = write_file(tmp_path / "a.csv", HEADER, LINE, "undated")
    with stop_at_move(move):
        load_files(lake, source, replace=True)
    load_files(lake, source, replace=True)
    assert_same_rows(lake.read().select("order_id"), [("ORD1",), ("undated",)])


def test_supports_concurrent_loads(lake, tmp_path):
    lake.catalog.create()
    sources = [
        write_file(tmp_path / f"{i}.csv", HEADER, LINE, "undated") for i in range(4)
    ]
    with ThreadPoolExecutor() as pool:
        reports = list(pool.map(lambda source: load_files(lake, source), sources))
    assert {(report.dated_rows, report.undated_rows) for report in reports} == {(1, 1)}
    assert (lake.catalog.read().count(), lake.read_keyless().count()) == (4, 4)


def test_handles_special_file_names_crlf_and_gzip(lake, tmp_path):
    names = ["a b.csv", "x[1].csv", "100%.csv", "a+b=c.csv", "{x,y}*.csv", "notes"]
    paths = [write_file(tmp_path / name, HEADER, LINE) for name in names]
    Path(paths[0]).write_bytes(f"{HEADER}\r\n{LINE}".encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{LINE}\n".encode())
    )
    report = load_files(lake, [*paths, str(tmp_path / "packed.csv.gz")])
    assert (report.dated_rows, report.undated_rows) == (len(names) + 1, 0)


def test_loads_hidden_files_and_skips_ignored_patterns(lake, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "PATHS_PER_STEP", 3)
    names = ["ok.csv", "_export.csv", "_depot/a.csv", ".b.csv", "export 10:00.csv"]
    for name in [*names, "half.csv.tmp"]:
        write_file(tmp_path / "landing" / name, "Order_ID", name)
    load_files(lake, str(tmp_path / "landing"), ignore=["*.tmp"])
    assert_same_rows(lake.read().select("order_id"), zip(names))


def test_reports_corrupt_files_once_and_loads_valid_files(lake, tmp_path):
    landing = tmp_path / "landing"
    csv_bytes = "".join(f"{line}\n" for line in ["Order_ID", *range(5000)]).encode()
    gzipped = gzip.compress(csv_bytes)
    write_file(landing / "ok.csv", "Order_ID", "A")
    (landing / "sound.csv.bz2").write_bytes(bz2.compress(b"Order_ID\nB"))
    # These files are intentionally corrupt.
    corrupt_files = {
        "plain.csv.gz": csv_bytes,
        "half.csv.gz": gzipped[: len(gzipped) // 2],
        "end.csv.gz": gzipped[:-4],
    }
    for name, content in corrupt_files.items():
        (landing / name).write_bytes(content)

    with stop_at_move(0):
        load_files(lake, str(landing), name="monday")
    load_files(lake, str(landing), name="monday")

    assert_same_rows(lake.read().select("order_id"), [("A",), ("B",)])
    outcomes_df = file_outcomes(lake).selectExpr(
        "endswith(source_file, '.gz')", "outcome", "isnotnull(error_text)"
    )
    assert_same_rows(
        outcomes_df, [(False, "loaded", False)] * 2 + [(True, "unreadable", True)] * 3
    )

    (landing / "half.csv.gz").write_bytes(gzip.compress(b"Order_ID\nC"))
    assert load.retry_failed_files(lake).failed_files.count() == 2
    assert_same_rows(lake.read().select("order_id"), zip("ABC"))


def test_skips_checksum_files_in_spark_output_directory(spark, lake, tmp_path):
    spark.range(5000, numPartitions=1).toDF("order_id").write.csv(
        str(tmp_path / "landing"), header=True
    )
    report = load_files(lake, str(tmp_path / "landing"), ignore=["_SUCCESS"])
    assert list(tmp_path.glob("landing/.*.crc")) and (
        report.files.count(),
        report.undated_rows,
    ) == (1, 5000)


def test_missing_file_fails_load_before_any_write(lake, tmp_path):
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        load_files(
            lake,
            [write_file(tmp_path / "a.csv", HEADER, LINE), str(tmp_path / "gone.csv")],
        )
    assert lake.files() == {}


def test_file_overwritten_during_load_is_not_parsed_with_stale_header(
    spark, lake, tmp_path
):
    parsed = ingest_files(
        list_files(
            spark, write_file(tmp_path / "a.csv", "Product,Region", "Cola,North")
        )
    )
    write_file(tmp_path / "a.csv", "Region,Product", "North,Cola")
    with pytest.raises(PythonException, match="a.csv changed while it was being read"):
        lake.append(parsed.rows)
    assert lake.files() == {}


def test_read_failure_after_header_does_not_block_other_files(
    lake, tmp_path, monkeypatch
):
    paths = [
        write_file(tmp_path / "a.csv", "Order_ID", "A"),
        str(tmp_path / "b.csv.gz"),
    ]
    Path(paths[1]).write_bytes(gzip.compress(b"Order_ID\nB\n"))

    def corrupt_and_read(*args):
        write_file(Path(paths[1]), "damaged for the test")
        return csv_files.read_records(*args)

    monkeypatch.setattr(load, "read_records", corrupt_and_read)
    assert_same_rows(
        load_files(lake, paths).files.select("outcome"), [("loaded",), ("unreadable",)]
    )
    assert_same_rows(
        file_outcomes(lake).select("outcome"), [("loaded",), ("unreadable",)]
    )
    assert_same_rows(lake.read().select("order_id"), [("A",)])


@pytest.mark.parametrize(
    "broadcast_limit", [joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_split_read_of_large_file_drops_only_header(
    spark, lake, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    monkeypatch.setattr(csv_files, "MIN_SPLIT_BYTES", 1024)
    order_ids = [f"ORD{i}" if i % 100 else "Order_ID" for i in range(3000)]
    source = write_file(
        tmp_path / "large.csv", *[" " * 50] * 100, "Order_ID", *order_ids
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        load_files(lake, source)
    assert_same_rows(lake.read().select("order_id"), zip(order_ids))


def test_header_detection_does_not_sort(spark, tmp_path):
    ingested_df = ingest_files(
        list_files(spark, write_file(tmp_path / "a.csv", HEADER, LINE))
    ).rows
    assert "Sort" not in physical_plan(ingested_df)
    assert "Sort" not in physical_plan(
        get_header_bounds(upload_lines(spark, {1: [HEADER, LINE]}), "upload_id")
    )


def test_counts_rows_without_reading_them_back(lake, tmp_path, monkeypatch):
    monkeypatch.setattr(SalesLake, "locate", None)
    report = load_files(
        lake, write_file(tmp_path / "a.csv", HEADER, LINE, LINE, "undated")
    )
    assert (report.dated_rows, report.undated_rows) == (2, 1)


def test_parses_month_first_dates_with_custom_format(lake, tmp_path):
    source = write_file(tmp_path / "a.csv", "Order_Date", "8/23/2023", "10/11/2023")
    assert load_files(lake, source, CsvFormat(date_formats=["M/d/yyyy"])).months == [
        (2023, 8),
        (2023, 10),
    ]


def test_loads_semicolon_delimited_files_with_custom_separator(lake, tmp_path):
    load_files(
        lake,
        write_file(tmp_path / "a.csv", "Product;Quantity", '"Cola; 0,5 l";3'),
        CsvFormat(separator=";"),
    )
    assert_same_rows(lake.read().select("product", "quantity"), [("Cola; 0,5 l", 3)])


def test_parsing_matches_spark_csv_reader(spark, lake, tmp_path):
    rng = random.Random(14)
    fields = [
        "",
        '""',
        " 2 ",
        "3.7",
        '"1,250.005"',
        r'"say \"hi\", twice"',
        "2024-03-07",
        "07/03/2024",
        "Käse",
    ]
    records = [",".join(rng.choices(fields, k=rng.randint(2, 14))) for _ in range(500)]
    source = write_file(tmp_path / "a.csv", HEADER, *records)
    load_files(lake, source)
    assert_same_rows(
        lake.read().select(*SALES_COLUMNS),
        clean_sales(spark.read.csv(source, header=True)),
    )


def test_scan_month_prunes_other_partitions(lake, tmp_path):
    load_files(
        lake, write_file(tmp_path / "a.csv", "Order_Date", "2025-05-01", "2025-06-01")
    )
    [june_file] = (tmp_path / "lake/processed/year=2025/month=6").glob("*.parquet")
    june_file.write_text("made unreadable for the test")
    may_df = lake.scan_month(2025, 5)
    assert [row.order_date for row in may_df.collect()] == [date(2025, 5, 1)]
    assert "PartitionFilters" in physical_plan(may_df)


def test_query_binds_parameters_and_preserves_current_database(spark, lake, tmp_path):
    load_files(lake, write_file(tmp_path / "a.csv", HEADER, LINE))
    result_df = lake.query(
        "SELECT order_id FROM processed_sales WHERE region = :region", region="North"
    )
    assert_same_rows(result_df, [("ORD1",)])
    assert spark.catalog.currentDatabase() == "default"


def test_uploads_restored_as_part_files_load_and_report_like_originals(
    spark, lake, many_tasks, tmp_path
):
    long_upload = [
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "Order_ID,Region",
        *[f"ORD{i}, a " for i in range(80)],
        "",
    ]
    lines_df = upload_lines(
        spark, {1: long_upload, 2: [HEADER, LINE], 3: [" "] * 20, 4: ["a,A"] * 60}
    )
    lines_df = lines_df.union(
        table(spark, "upload_lines", [(1, 10**15, "after a gap")])
    )
    landing = tmp_path / "landing"
    files_df = create_small_dataframe(
        spark,
        [(n, str(landing / f"{n}.csv")) for n in range(1, 6)],
        "upload_id long, path string",
    )
    write_csv_files(lines_df, files_df, max_lines=10)

    report = load_files(lake, str(landing))
    assert (
        max(
            len(part.read_text().splitlines())
            for part in landing.glob("1.csv.in-pieces/*")
        )
        < 50
    )
    assert (
        len(list(landing.glob("4.csv.in-pieces/*"))) > 1
        and (landing / "5.csv").read_text() == ""
    )
    assert_same_rows(
        report.files.select("outcome"), [("loaded",)] * 4 + [("rejected",)]
    )
    assert_same_rows(
        lake.read().select(*SALES_COLUMNS),
        parse_lines(lines_df, "upload_id").rows.select(*SALES_COLUMNS),
    )


def test_restore_splits_large_upload_into_bounded_part_files(spark, tmp_path):
    lines = ["Order_ID", *[f"ORD{i}" for i in range(199)]]
    files_df = create_small_dataframe(
        spark, [(1, str(tmp_path / "1.csv"))], "upload_id long, path string"
    )
    write_csv_files(upload_lines(spark, {1: lines}), files_df, max_lines=20)

    parts = [
        part.read_text().splitlines()
        for part in sorted(tmp_path.glob("1.csv.in-pieces/*"))
    ]
    assert [line for part in parts for line in part] == lines
    assert max(map(len, parts)) <= 25


def test_stored_name_is_path_safe_and_reversible(spark):
    keys = [
        "a",
        "a/b",
        "../a",
        "_a",
        "a b",
        "a+b",
        "a%20b",
        "10:00",
        "x[1]=",
        "",
        "ä" * 400,
    ]
    names = apply_column_function(spark, stored_name, [f"s3://b/{key}" for key in keys])
    assert [unquote_plus(name.replace("=/", "")) for name in names] == [
        f"b/{key}" for key in keys
    ]
    assert all(
        len(part) < 220 and part != ".." and ":" not in part
        for name in names
        for part in name.split("/")
    )
