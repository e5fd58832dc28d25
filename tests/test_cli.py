"""Tests for the CLI, run in the shared test Spark session."""

import csv

import pytest

from depotlake import cli
from tests.compare import assert_same_rows
from tests.rows import (
    NOON,
    messages,
    make_payload,
    make_raw_lines,
    record,
    table,
    upload_lines,
    write_file,
)


def test_end_to_end_from_csv_load_to_report(spark, lake, tmp_path, capsys):
    lines = ["Customer_ID,Total_Price,Order_Date", "C,5,5/7/2025", "C,2,8.6.2025"]
    source = write_file(tmp_path / "landing/a.csv", *lines)
    root_args = ["--root", lake.root]
    format_args = ["--date-formats", "M/d/yyyy"]

    cli.main(["load", source, *root_args, *format_args])
    assert (
        "Added 1 dated rows in 1 months and 1 undated rows" in capsys.readouterr().out
    )
    cli.main(
        [
            "watch",
            str(tmp_path / "landing"),
            "--checkpoint",
            str(tmp_path / "progress"),
            *root_args,
            *format_args,
        ]
    )
    for command in (
        "recover-undated",
        "correct-prices",
        "unify-labels",
        "compact",
        "remove-doubles",
    ):
        cli.main([command, *root_args])

    cases = {
        ("sql", "SELECT sum(totalprice) AS total FROM processed_sales"): (
            "total",
            [7.0],
        ),
        ("month", "2025", "6"): ("totalprice", [2.0]),
        ("repair-catalog",): ("finding", ["ok", "ok"]),
        ("refresh-summary", "--months", "2025-05"): ("revenue", [5.0]),
        ("report", "monthly_revenue_trend", "--publish"): ("ytd_revenue", [5.0, 7.0]),
        ("sql", "SELECT * FROM monthly_revenue_trend"): ("revenue", [5.0, 2.0]),
        ("report", "customer_rfm", "--as-of", "2025-06-01"): ("recency_days", [25]),
    }
    for index, (command, (column, expected)) in enumerate(cases.items()):
        output = str(tmp_path / f"result-{index}")
        cli.main(
            [*command, *root_args, "--database", lake.database, "--output", output]
        )
        assert_same_rows(spark.read.parquet(output).select(column), zip(expected))


def test_append_upsert_withdraw_and_csv_export(spark, lake, tmp_path):
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    root_args = ["--root", lake.root]
    product = ' Cola "Zero", 1 l'
    make_raw_lines(
        spark, {"order_id": "A"}, {"order_id": "B", "delivery_id": 2}
    ).write.parquet(first_path)
    make_raw_lines(
        spark, {"order_id": "A", "delivery_id": 3, "product": product}, first_id=3
    ).write.parquet(second_path)

    cli.main(["append", first_path, *root_args])
    cli.main(["upsert", second_path, *root_args])
    cli.main(["withdraw", "2", *root_args])
    export_args = [
        "--database",
        lake.database,
        "--output",
        str(tmp_path / "export"),
        "--format",
        "csv",
    ]
    cli.main(
        [
            "sql",
            "SELECT order_id, product FROM processed_sales",
            *root_args,
            *export_args,
        ]
    )

    [file] = (tmp_path / "export").glob("*.csv")
    assert list(csv.reader(file.read_text().splitlines())) == [
        ["order_id", "product"],
        ["A", product],
    ]


def test_dialects_and_resume_commands_detect_csv_dialect(spark, lake, tmp_path, capsys):
    lines = ["Order_ID;Order_Date", "A;8/23/2023"]
    cli.main(["dialects", write_file(tmp_path / "a.csv", *lines)])
    assert "month_first" in capsys.readouterr().out

    archive_tables = {
        "uploads": table(spark, "uploads", [(1, "landing", "a.csv", NOON)]),
        "upload_lines": upload_lines(spark, {1: lines}),
        "load_runs": table(spark, "load_runs", []),
    }
    for name, df in archive_tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    cli.main(["resume", "--data-dir", str(tmp_path), "--root", lake.root, "--detect"])
    assert list(lake.files()) == [(2023, 8)]


def test_stream_reads_one_directory_per_input_and_validates_options(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "live")
    make_raw_lines(spark, {}, {}).write.parquet(input_dir)
    options = [
        input_dir,
        "--into",
        output_dir,
        "--checkpoint",
        str(tmp_path / "progress"),
    ]
    cli.main(["stream", "daily_revenue", *options])
    assert_same_rows(
        spark.read.parquet(output_dir).select("lines", "revenue"), [(2, 20.0)]
    )
    with pytest.raises(SystemExit, match="uploads, load_runs"):
        cli.main(["stream", "upload_run_match", *options])
    with pytest.raises(SystemExit, match="no option --max-disorder"):
        cli.main(["stream", "daily_revenue", *options, "--max-disorder", "1 day"])


def test_notified_files_are_loaded_listed_and_exported(spark, lake, tmp_path, capsys):
    write_file(tmp_path / "store/landing/a.csv", "Order_ID,Order_Date", "A,2025-05-07")
    input_dir = str(tmp_path / "inbox")
    root_args = ["--root", lake.root]
    messages(spark, make_payload(record("a.csv"), record("gone.csv"))).write.parquet(
        input_dir
    )
    commands = {
        (
            "listen",
            input_dir,
            "--store",
            str(tmp_path / "store"),
            "--checkpoint",
            str(tmp_path / "progress"),
        ): "missing",
        ("files",): "loaded",
        ("migrate",): "recovered_lines",
        ("export", str(tmp_path / "export")): "2025-05",
    }
    for command, expected_output in commands.items():
        cli.main([*command, *root_args])
        assert expected_output in capsys.readouterr().out


def test_dispatch_prints_responses(spark, tmp_path, capsys):
    input_dir = str(tmp_path / "inbox")
    requests_dir = str(tmp_path / "requests")
    messages(spark, make_payload(record("a.csv"), {})).write.parquet(input_dir)
    cli.main(["dispatch", input_dir, "--requests", requests_dir, "--root", "lake"])
    assert (
        "started,skipped" in capsys.readouterr().out
        and spark.read.parquet(requests_dir).count() == 1
    )


def test_run_selects_pipeline_by_name(spark, data_dir, capsys):
    cli.main(["run", "route_counts", "--data-dir", data_dir])
    assert "undated_rows" in capsys.readouterr().out


def test_sql_requires_database_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["sql", "SELECT 1", "--root", "lake"])
    assert "--database" in capsys.readouterr().err
