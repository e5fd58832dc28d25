"""Tests for merge and repair jobs: output rows, untouched files, and retries after a failure."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lpad, when

from depotlake import SalesLake
from depotlake.jobs import (
    compaction,
    deliveries,
    export,
    migration,
    repair,
    summary,
    uploads,
)
from depotlake.plans import maintenance
from depotlake.schema import SALES_COLUMNS, TABLE_NAME
from depotlake.sources import storage
from depotlake.sources.partitioned import NULL_KEY_PARTITION
from tests.compare import assert_same_rows
from tests.rows import (
    INF,
    NAN,
    timestamp_at,
    make_payload,
    make_raw_lines,
    record,
    make_sale,
    make_sales_df,
    table,
    upload_lines,
)
from tests.stops import stop_at_move

JANUARY = date(2025, 1, 15)
JUNE = date(2025, 6, 15)

DUPLICATE_COLUMN_LINES = ["Region,REGION", "North,South"]


def orders(*ids: str, day: str = "2025-05-07") -> list[str]:
    """Return CSV lines with a header and one row per order ID."""
    return [
        "Order_ID,Order_Date,Total_Price",
        *[f"{order_id},{day},1.5" for order_id in ids],
    ]


def test_append_exposes_late_rows_and_new_partitions_and_keeps_existing_files(
    spark, lake
):
    lake.append(make_sales_df(spark, make_sale()))
    files_before = lake.files()[2025, 5]
    assert lake.catalog.read().count() == 1
    deliveries.append_sales(
        lake,
        make_raw_lines(spark, {}, {"order_date": "01-01-1970"}, {"order_date": None}),
    )
    assert_same_rows(
        lake.catalog.read().groupBy("year").count(), [(2025, 2), (1970, 1)]
    )
    assert (
        set(files_before) < set(lake.files()[2025, 5])
        and lake.read_keyless().count() == 1
    )


def test_quarantines_only_mostly_undated_deliveries(spark, tmp_path):
    dates = {
        1: ["2025-05-07", "x"],
        2: ["2025-05-07", None, "7.5.2025"],
        3: ["2025-05-07", "2024-05-07"],
    }
    raw_df = make_raw_lines(
        spark,
        *[
            {"delivery_id": d, "order_date": text}
            for d, texts in dates.items()
            for text in texts
        ],
    )
    for _ in range(2):
        report_df = deliveries.screen_deliveries(raw_df, str(tmp_path / "held"))
    assert_same_rows(
        report_df,
        [
            (1, 1, 1, True, 1, False),
            (2, 1, 2, True, 1, True),
            (3, 2, 0, False, 2, False),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "held")), raw_df.filter("delivery_id = 2")
    )


def test_quarantines_only_lines_with_invalid_dates(spark, tmp_path):
    quarantine_dir = tmp_path / "undated"
    assert deliveries.quarantine_undated(
        make_raw_lines(spark, {"unit_price": "free"}), str(quarantine_dir)
    ).isEmpty()
    assert not quarantine_dir.exists()
    quarantined_df = deliveries.quarantine_undated(
        make_raw_lines(spark, {"order_date": "31/02/2025", "total_price": ""}),
        str(quarantine_dir),
    )
    assert_same_rows(
        quarantined_df.select("totalprice", "raw_order_date", "reason"),
        [(10.0, "31/02/2025", "impossible")],
    )


@pytest.mark.parametrize("move", [0, 2])
def test_upsert_replaces_resent_order_across_partitions_on_retry(spark, lake, move):
    existing_rows = [
        make_sale(order_id="A"),
        make_sale(None, order_id="A"),
        make_sale(order_id=None),
        make_sale(JANUARY, order_id="B"),
    ]
    lake.append(make_sales_df(spark, *existing_rows))
    january_files = lake.files()[2025, 1]
    latest_line = {
        "order_id": "A",
        "delivery_id": 2,
        "received_at": timestamp_at(5),
        "order_date": "2025-06-15",
    }
    raw_df = make_raw_lines(
        spark,
        {"order_id": "A", "delivery_id": 3},
        latest_line,
        latest_line,
        {"order_id": "a"},
        {"order_id": None},
    )

    with stop_at_move(move):
        deliveries.upsert_resent_orders(lake, raw_df)
    deliveries.upsert_resent_orders(lake, raw_df)

    assert_same_rows(
        lake.read().select("order_id", "month", "origin"),
        [("A", 6, "replaced")] * 2
        + [
            ("a", 5, "inserted"),
            (None, 5, "inserted"),
            (None, 5, None),
            ("B", 1, None),
        ],
    )
    assert lake.files()[2025, 1] == january_files and lake.catalog.read().count() == 6


def test_out_of_order_upsert_does_not_overwrite_newer_delivery(spark, lake):
    def upsert_delivery(delivery_id: int, seconds: int, *order_ids: str) -> None:
        lines = [
            {
                "order_id": order_id,
                "delivery_id": delivery_id,
                "received_at": timestamp_at(seconds),
            }
            for order_id in order_ids
        ]
        deliveries.upsert_resent_orders(
            lake, make_raw_lines(spark, *lines, first_id=10 * delivery_id)
        )

    upsert_delivery(5, 60, "A", "A", "B")
    upsert_delivery(7, 0, "A", "C")
    upsert_delivery(6, 60, "B")
    expected = [("A", 5, "inserted")] * 2 + [("B", 6, "replaced"), ("C", 7, "inserted")]
    assert_same_rows(lake.read().select("order_id", "delivery_id", "origin"), expected)


def test_withdraw_requires_force_when_delivery_replaced_an_order(spark, lake):
    lake.append(make_sales_df(spark, make_sale()))
    resent_df = make_raw_lines(spark, {"delivery_id": 2})
    deliveries.upsert_resent_orders(lake, resent_df)
    files = lake.files()
    with pytest.raises(
        ValueError, match="Delivery 2 replaced earlier lines of order ORD1"
    ):
        deliveries.withdraw_deliveries(lake, resent_df)
    assert lake.files() == files
    assert (
        deliveries.withdraw_deliveries(lake, resent_df, force=True).count() == 1
        and lake.read().isEmpty()
    )


def test_reload_corrects_misparsed_deliveries_in_place(spark, lake):
    month_first_lines = [
        {"delivery_id": 2, "order_date": text} for text in ("10/27/2025", "10/11/2025")
    ]
    raw_df = make_raw_lines(
        spark,
        {"order_date": "10/11/2025"},
        *month_first_lines,
        {"delivery_id": 3, "unit_price": "1,75"},
    )
    deliveries.append_sales(lake, raw_df)
    deliveries.reload_misparsed_deliveries(lake, raw_df)
    expected = [(1, 11, 2.0), (2, 10, 2.0), (3, 10, 2.0), (4, 5, 1.75)]
    assert_same_rows(lake.read().select("line_id", "month", "unit_price"), expected)


def test_removes_duplicate_loads_but_keeps_duplicates_within_a_load(spark, lake):
    first_load = [
        make_sale(),
        make_sale(),
        make_sale(None, unit_price=NAN, region=None),
    ]
    duplicate_load = [{**row, "loaded_at": timestamp_at(60)} for row in first_load]
    other_rows = [
        make_sale(product="cola", loaded_at=timestamp_at(60)),
        make_sale(JANUARY),
    ]
    lake.append(make_sales_df(spark, *first_load, *duplicate_load, *other_rows))
    january_files = lake.files()[2025, 1]
    columns = make_sales_df(spark).columns

    with stop_at_move(1):
        repair.remove_duplicate_loads(lake)
    removed_df = repair.remove_duplicate_loads(lake)

    assert_same_rows(
        lake.read().select(*columns), make_sales_df(spark, *first_load, *other_rows)
    )
    assert_same_rows(removed_df.select(*columns), make_sales_df(spark, *duplicate_load))
    assert lake.files()[2025, 1] == january_files


def test_recovers_undated_rows_with_unambiguous_dates(spark, lake):
    raw_dates = [" 2025/6/15T10:00", "5/5/2025", "3/7/2025", "31.2.2025", None]
    deliveries.append_sales(
        lake,
        make_raw_lines(spark, *[{"order_date": raw_date} for raw_date in raw_dates]),
    )
    with stop_at_move(2):
        repair.recover_undated_rows(lake)
    repair.recover_undated_rows(lake)
    assert_same_rows(
        lake.catalog.read().select("order_date", "month"),
        [(JUNE, 6), (date(2025, 5, 5), 5)],
    )
    assert_same_rows(lake.read_keyless().select("raw_order_date"), zip(raw_dates[2:]))


def test_imputes_missing_date_only_when_order_date_is_unambiguous(spark, lake):
    dates_by_order = {
        "A": [JUNE, JUNE, None],
        "B": [JANUARY, JUNE, None],
        "C": [None],
        None: [JUNE, None],
    }
    lake.append(
        make_sales_df(
            spark,
            *[
                make_sale(day, order_id=order_id)
                for order_id in dates_by_order
                for day in dates_by_order[order_id]
            ],
        )
    )
    repair.impute_dates_from_orders(lake)
    assert_same_rows(
        lake.catalog.read().filter("order_id = 'A'").select("order_date", "month"),
        [(JUNE, 6)] * 3,
    )
    assert_same_rows(lake.read_keyless().select("order_id"), [("B",), ("C",), (None,)])
    assert repair.impute_dates_from_orders(lake).partitions == []


def test_corrects_only_integer_prices_near_100x_median(spark, lake):
    cases = [
        ((175.0, 875.0), (1.75, 8.75)),
        ((175.0, 8.75), (1.75, 8.75)),
        ((400.0, None), (4.0, None)),
        ((401.0, 2005.0), (401.0, 2005.0)),
        ((175.5, 877.5), (175.5, 877.5)),
        ((NAN, NAN), (NAN, NAN)),
    ]
    outliers = [
        make_sale(unit_price=price, totalprice=total) for (price, total), _ in cases
    ]
    lake.append(
        make_sales_df(
            spark,
            *[make_sale(JANUARY)] * 10,
            *outliers,
            make_sale(JANUARY, product="Rare", unit_price=200.0),
        )
    )
    january_files = lake.files()[2025, 1]

    with stop_at_move(2):
        repair.correct_hundredfold_prices(lake)
    assert repair.correct_hundredfold_prices(lake).partitions == []

    assert_same_rows(
        lake.scan_month(2025, 5).select("unit_price", "totalprice"),
        [expected for _, expected in cases],
    )
    assert lake.files()[2025, 1] == january_files


def test_rescales_total_only_when_it_reconciles_with_corrected_price(spark, lake):
    uncertain = repair.TOTAL_IN_DOUBT
    corrected = repair.PRICE_CORRECTED
    cases = [
        ((None, 0.0, 12.5), (12.5, uncertain)),
        ((10, 0.0, 125.0), (12.5, corrected)),
        ((10, None, 1250.0), (12.5, corrected)),
        ((10, 0.9, 125.0), (1.25, corrected)),
        ((-10, 0.0, -12.5), (-12.5, corrected)),
        ((10, 0.0, 400.0), (400.0, uncertain)),
        ((0, 0.0, 125.0), (125.0, uncertain)),
    ]
    outliers = [
        make_sale(
            unit_price=125.0, quantity=quantity, discount=discount, totalprice=total
        )
        for (quantity, discount, total), _ in cases
    ]
    lake.append(make_sales_df(spark, *[make_sale(JANUARY)] * 10, *outliers))
    repair.correct_hundredfold_prices(lake)
    result_df = (
        lake.read()
        .filter("unit_price = 1.25")
        .select("quantity", "totalprice", "origin")
    )
    assert_same_rows(result_df, [(inputs[0], *expected) for inputs, expected in cases])


def test_normalizes_labels_to_most_frequent_spelling_per_column(spark, lake):
    canonical_row = make_sale(JANUARY, product="Kölsch fine")
    variant_row = make_sale(
        None,
        product="Ko\N{COMBINING DIAERESIS}lsch  \N{LATIN SMALL LIGATURE FI}ne",
        region=" NORTH",
    )
    other_rows = [
        make_sale(product="north", customer_type="B2C", category=None),
        make_sale(region="Nord"),
    ]
    lake.append(
        make_sales_df(spark, canonical_row, canonical_row, variant_row, *other_rows)
    )
    columns = make_sales_df(spark).columns

    assert repair.normalize_labels(lake).partitions == [NULL_KEY_PARTITION]
    normalized_row = make_sale(None, product="Kölsch fine")
    assert_same_rows(
        lake.read().select(*columns),
        make_sales_df(spark, canonical_row, canonical_row, normalized_row, *other_rows),
    )


def test_withdraw_archives_delivery_exactly_once_on_retry(spark, lake):
    lake.append(make_sales_df(spark, make_sale()))
    deliveries.append_sales(
        lake,
        make_raw_lines(
            spark, {}, {"delivery_id": 2}, {"delivery_id": 2, "order_date": None}
        ),
    )
    withdrawals_df = make_raw_lines(spark, {"delivery_id": 2}, {"delivery_id": None})
    with stop_at_move(0):
        deliveries.withdraw_deliveries(lake, withdrawals_df)
    assert_same_rows(
        deliveries.withdraw_deliveries(lake, withdrawals_df).select("line_id", "month"),
        [(2, 5), (3, None)],
    )
    assert_same_rows(lake.read().select("delivery_id"), [(1,), (None,)])


def test_compaction_limits_rows_per_file_and_preserves_data(spark, lake):
    for _ in range(3):
        lake.append(
            make_sales_df(
                spark,
                *[make_sale()] * 450,
                make_sale(JUNE, totalprice=NAN),
                make_sale(None),
            )
        )
    lake.append(make_sales_df(spark, make_sale(JANUARY)))
    rows_before = lake.read().collect()
    january_files = lake.files()[2025, 1]

    with stop_at_move(2):
        compaction.compact_partitions(lake, max_rows=1000)
    assert compaction.compact_partitions(lake, max_rows=1000) == []

    assert_same_rows(lake.read(), rows_before)
    assert_same_rows(
        compaction.count_files_per_month(lake),
        [(2025, 5, 1350, 2), (2025, 6, 3, 1), (2025, 1, 1, 1)],
    )
    assert lake.locate().groupBy("file").count().agg(F.max("count")).first()[0] <= 1000
    assert (
        lake.files()[2025, 1] == january_files and lake.catalog.read().count() == 1354
    )


def test_repaired_catalog_returns_each_row_once(spark, lake):
    SalesLake(spark, lake.root).append(
        make_sales_df(spark, make_sale(JANUARY), make_sale(), make_sale(JUNE))
    )
    files = lake.files()
    lake.catalog.create()
    lake.catalog.add_partitions(
        {
            (2025, 1): lake.folder((2025, 1)) + "/",
            (2025, 2): lake.folder((2025, 1)),
            (2025, 5): storage.join(lake.path, "year=2025/month=05"),
        }
    )
    findings_df = repair.repair_catalog(lake).select("month", "lines", "finding")
    assert_same_rows(
        findings_df,
        [(1, 1, "ok"), (2, 0, "empty"), (5, 1, "misplaced"), (6, 1, "missing")],
    )
    assert_same_rows(lake.catalog.read().select("month"), [(1,), (5,), (6,)])
    assert lake.files() == files


def test_partition_locations_are_validated_and_listed_as_registered(spark, tmp_path):
    locations = {
        1: "processed//year=2025/month=1/",
        2: "/processed/year=2025/month=2/",
        3: "processed/year=2025/month=3//",
        4: "../old/year=2025/month=4/",
    }
    tables = {
        "catalog_partitions": table(
            spark,
            "catalog_partitions",
            [(TABLE_NAME, 2025, *p) for p in locations.items()],
        ),
        "sales_history": make_sales_df(
            spark, *[make_sale(date(2025, month, 1)) for month in locations]
        ),
        "raw_order_lines": make_raw_lines(spark, {}),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    findings_df = maintenance.repair_catalog(spark, str(tmp_path)).select(
        "old_location", "finding"
    )
    assert_same_rows(
        findings_df,
        zip(locations.values(), ["misplaced", "misplaced", "ok", "misplaced"]),
    )
    registered_df = maintenance.register_partitions(spark, str(tmp_path)).select(
        "month", "location_path"
    )
    assert_same_rows(
        registered_df,
        (
            locations
            | {month: f"processed/year=2025/month={month}/" for month in (3, 5)}
        ).items(),
    )


def test_legacy_migration_preserves_all_rows_on_retry(spark, lake, monkeypatch):
    rows_with_month = [
        make_sale(),
        make_sale(None, year=2025, month=5),
        make_sale(None, year=2024, month=7),
        make_sale(None, year=2024, month=13),
    ]
    legacy_df = (
        make_sales_df(
            spark,
            *rows_with_month,
            make_sale(None, year=2023),
            make_sale(None, year=2023),
        )
        .select(*SALES_COLUMNS)
        .coalesce(1)
    )
    padded_month = when(isnull("order_date"), lpad("month", 2, "0")).otherwise(
        col("month").cast("string")
    )
    legacy_df.dropna(subset="month").withColumn(
        "month", padded_month
    ).write.partitionBy("year", "month").parquet(lake.path)
    legacy_df.filter("month IS NULL").write.parquet(storage.join(lake.path, "no_date"))
    move_files = storage.move_files

    def move_two_files_then_fail(session, targets) -> None:
        move_files(session, dict(list(targets.items())[:2]))
        raise OSError("stopped by the test")

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patched.setattr(storage, "move_files", move_two_files_then_fail)
        migration.migrate_legacy_lake(lake)
    assert_same_rows(
        migration.migrate_legacy_lake(lake), [(2025, 5, 1), (2024, 7, 1), (2024, 13, 0)]
    )
    assert_same_rows(
        lake.catalog.read().union(lake.read_keyless().select(*SALES_COLUMNS)), legacy_df
    )
    assert_same_rows(spark.read.parquet(lake.path), lake.catalog.read())


def test_csv_export_round_trips_losslessly(spark, lake, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'say "hi", twice',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "\tä😀",
    ]
    texts += ["null", "\0", "\N{ZERO WIDTH NO-BREAK SPACE}", "order_id"]
    numbers = [NAN, INF, -INF, 0.1 + 0.2, 5e-324, 1e300, None]
    rows = [make_sale(order_id=text, region=text) for text in texts] + [
        make_sale(JUNE, totalprice=number) for number in numbers
    ]
    rows += [
        make_sale(None, year=2024),
        *[{"loaded_at": timestamp_at(0)}] * 2,
        make_sale(date(1, 1, 1)),
        make_sale(date(9999, 12, 31)),
    ]
    lake.append(make_sales_df(spark, *rows))
    sizes_df = export.export_sales_csv(lake, str(tmp_path / "export"))

    actual_df = export.read_export(spark, str(tmp_path / "export"))
    expected_df = make_sales_df(spark, *rows).select(*SALES_COLUMNS)
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
    counts = {
        "2025-05": len(texts),
        "2025-06": len(numbers),
        "no_date": 3,
        "0001-01": 1,
        "9999-12": 1,
    }
    assert_same_rows(
        sizes_df.select("period", "parquet_rows", "csv_rows"),
        [(period, n, n) for period, n in counts.items()],
    )
    bytes_written = sum(file.stat().st_size for file in tmp_path.glob("export/*/*.csv"))
    assert sizes_df.agg(F.sum("csv_bytes")).first()[0] == bytes_written


def test_summary_refresh_rewrites_only_specified_partitions(spark, lake):
    lake.append(make_sales_df(spark, make_sale(JANUARY, region=None), make_sale()))
    january_files = summary.refresh_monthly_summary(lake).files()[2025, 1]
    raw_df = make_raw_lines(
        spark,
        {},
        {"customer_id": "CUS2"},
        {"order_date": "2025-06-15"},
        {"order_date": None},
    )
    affected_partitions = deliveries.append_sales(lake, raw_df).partitions
    for _ in range(2):
        summary_table = summary.refresh_monthly_summary(lake, affected_partitions)
    assert_same_rows(
        summary_table.read().select("month", "region", "lines", "customers", "revenue"),
        [(1, None, 1, 1, 10.0), (5, "North", 3, 2, 30.0), (6, "North", 1, 1, 10.0)],
    )
    assert summary_table.files()[2025, 1] == january_files


def test_summary_refresh_detects_stale_partitions(spark, lake):
    lake.append(
        make_sales_df(
            spark,
            make_sale(JANUARY, order_id="stays"),
            make_sale(order_id="moves"),
            make_sale(None),
        )
    )
    january_files = summary.refresh_monthly_summary(lake).files()[2025, 1]
    lake.merge(make_sales_df(spark, make_sale(JUNE, order_id="moves")), ["order_id"])
    assert summary.find_stale_months(lake) == {(2025, 5), (2025, 6)}

    summary_table = summary.refresh_monthly_summary(lake)
    files = summary_table.files()
    assert_same_rows(summary_table.read().select("month", "lines"), [(1, 1), (6, 1)])
    assert (
        files[2025, 1] == january_files
        and summary.refresh_monthly_summary(lake).files() == files
    )


def test_loads_object_version_as_of_notification_time(spark, lake):
    upload_times = [("a b", 10), ("a b", 30), ("clash", 0), ("empty", 0)]
    versions_df = table(
        spark,
        "uploads",
        [
            (i, "landing", key, timestamp_at(seconds))
            for i, (key, seconds) in enumerate(upload_times, 1)
        ],
    )
    lines_df = upload_lines(
        spark,
        {1: orders("A", "B"), 2: orders("C", day="soon"), 3: DUPLICATE_COLUMN_LINES},
    )
    notifications = [
        (1, timestamp_at(5), make_payload(record("a+b"))),
        (
            2,
            timestamp_at(20),
            make_payload(record("a+b"), record("a%20b"), record("folder/")),
        ),
        (
            3,
            timestamp_at(30),
            make_payload(record("a+b"), record("clash"), record("empty")),
        ),
    ]
    report_df = uploads.load_notified_uploads(
        lake, table(spark, "upload_notifications", notifications), versions_df, lines_df
    )
    assert_same_rows(
        report_df.drop("object_uri"),
        [
            (1, 1, None, "missing", 0, 0, 0.0),
            (2, 1, 1, "loaded", 2, 0, 3.0),
            (2, 2, 1, "loaded", 2, 0, 3.0),
            (3, 1, 2, "loaded", 0, 1, 1.5),
            (3, 2, 3, "rejected", 0, 0, 0.0),
            (3, 3, 4, "loaded", 0, 0, 0.0),
        ],
    )
    assert (lake.catalog.read().count(), lake.read_keyless().count()) == (4, 1)


def test_resume_loads_each_pending_upload_exactly_once_on_retry(spark, lake):
    keys = ["done", "running", "failed", "newer", "clash", "folder/"]
    versions_df = table(
        spark,
        "uploads",
        [(i, "b", key, timestamp_at(10)) for i, key in enumerate(keys)],
    )
    lines_df = upload_lines(
        spark,
        {
            i: DUPLICATE_COLUMN_LINES if key == "clash" else orders(key)
            for i, key in enumerate(keys)
        },
    )
    attempts = [
        (1, "s3://b/done", timestamp_at(10), None, "SUCCEEDED"),
        (2, "s3://b/running", timestamp_at(11), None, "RUNNING"),
        (3, "s3://b/failed", timestamp_at(11), None, "FAILED"),
        (4, "s3://b/newer", timestamp_at(9), None, "SUCCEEDED"),
    ]
    runs_df = table(spark, "load_runs", attempts)

    with stop_at_move(3):
        uploads.resume_unloaded_uploads(lake, versions_df, runs_df, lines_df)
    uploads.resume_unloaded_uploads(lake, versions_df, runs_df, lines_df)
    files = lake.files()
    report_df = uploads.resume_unloaded_uploads(lake, versions_df, runs_df, lines_df)

    assert_same_rows(
        report_df.drop("object_uri"),
        [(2, 1, False, 1, 0), (3, 0, False, 1, 0), (4, 0, True, 0, 0)],
    )
    assert_same_rows(lake.catalog.read().select("order_id"), [("failed",), ("newer",)])
    assert lake.files() == files


@pytest.mark.parametrize(
    "batches", [(0, 1, 1), (1, 0)], ids=["in order and again", "newest first"]
)
def test_keeps_only_latest_accepted_version_per_object(spark, lake, batches):
    contents_by_key = {
        "corrected": (
            orders("old", day="soon"),
            orders("new", "new", day="2025-06-15"),
        ),
        "emptied": (orders("gone"), []),
        "broken": (orders("stays"), DUPLICATE_COLUMN_LINES),
    }
    files = [
        (key, version, lines)
        for key, contents in contents_by_key.items()
        for version, lines in enumerate(contents)
    ]
    lines_df = upload_lines(spark, {i: lines for i, (_, _, lines) in enumerate(files)})
    for batch in batches:
        upload_rows = [
            (i, "b", key, timestamp_at(version))
            for i, (key, version, _) in enumerate(files)
            if version == batch
        ]
        uploads.replace_reuploaded_files(
            lake, table(spark, "uploads", upload_rows), lines_df
        )
    expected = [
        ("corrected", "new", 6),
        ("corrected", "new", 6),
        ("broken", "stays", 5),
    ]
    assert_same_rows(lake.read().select("object_key", "order_id", "month"), expected)


def test_purges_superseded_rows_from_all_files_on_retry(spark, lake, tmp_path):
    lines_df = upload_lines(
        spark, {1: [*orders("old"), "old,soon"], 2: orders("other"), 3: orders("new")}
    )
    first_batch = [(1, "b", "k", timestamp_at(0)), (2, "b", "other", timestamp_at(0))]
    second_batch = [(3, "b", "k", timestamp_at(1))]
    uploads.replace_reuploaded_files(
        lake, table(spark, "uploads", first_batch), lines_df
    )
    with stop_at_move(2):
        uploads.replace_reuploaded_files(
            lake, table(spark, "uploads", second_batch), lines_df
        )
    uploads.replace_reuploaded_files(
        lake, table(spark, "uploads", second_batch), lines_df
    )

    arrow_tables = [pq.ParquetFile(file).read() for file in tmp_path.rglob("*.parquet")]
    stored_order_ids = [
        row.get("order_id")
        for arrow_table in arrow_tables
        for row in arrow_table.to_pylist()
    ]
    assert sorted(filter(None, stored_order_ids)) == ["new", "other"]
