"""Test data quality checks across uploads. When a file is given as a string, each character represents one line."""

from datetime import date, datetime

from depotlake.quality import uploads
from depotlake.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows
from tests.rows import timestamp_at, table, upload_lines


def test_duplicate_records_are_attributed_to_earliest_upload(spark):
    lines = upload_lines(
        spark, {3: "Habc", 2: "Hdee", 1: "Hcbeexx", 4: "Haxyzw", 5: "H", 99: "Hyzw"}
    )
    uploads_df = table(
        spark,
        "uploads",
        [
            (upload_id, "b", "k", timestamp_at(seconds))
            for seconds, upload_id in enumerate([3, 2, 1, 4, 5])
        ],
    )
    assert_same_rows(uploads.partly_repeated_uploads(uploads_df, lines), [(1, 6, 4, 2)])


def test_version_diff_ignores_row_order_but_counts_duplicates(spark, many_tasks):
    lines = upload_lines(spark, {1: "Haab", 2: "Gcb a", 5: "Haab"})
    uploads_df = table(
        spark,
        "uploads",
        [(i, "b", "other" if i == 5 else "k", timestamp_at(0)) for i in range(1, 6)],
    )
    expected = [(2, 1, 2, 1, 1), (3, 2, 0, 0, 3), (4, 3, 0, 0, 0)]
    assert_same_rows(uploads.diff_reuploaded_files(uploads_df, lines), expected)


def test_detects_past_and_ongoing_upload_gaps(spark):
    days_by_key = {
        "north/a.csv": [1, 2, 2, 3, 4, 7, 11],
        "north/": [9],
        "new/a.csv": [1, 2, 3, 20],
    }
    upload_rows = [
        ("b", key, datetime(2025, 7, day))
        for key in days_by_key
        for day in days_by_key[key]
    ]
    assert_same_rows(
        uploads.sender_silences(
            table(spark, "uploads", [(i, *row) for i, row in enumerate(upload_rows)])
        ),
        [
            ("north", date(2025, 7, 7), date(2025, 7, 11), 4, 1.0, 6),
            ("north", date(2025, 7, 11), None, 9, 1.0, 6),
        ],
    )


def test_reconciliation_compares_source_and_loaded_row_counts(spark):
    lines = upload_lines(
        spark, {1: "Ha b", 2: "Hab", 3: "Hab", 4: "Hab", 5: ["x,X", "a"]}
    )
    loaded_df = create_small_dataframe(
        spark,
        [(upload_id,) for upload_id in (1, 1, 2, 3, 3, 3, 3, 6, None)],
        "upload_id bigint",
    )
    assert_same_rows(
        uploads.reconcile_uploads(lines, loaded_df),
        [
            (1, 2, 2, "complete"),
            (2, 2, 1, "too_few"),
            (3, 2, 4, "too_many"),
            (4, 2, 0, "not_loaded"),
            (5, 1, 0, "rejected"),
            (6, 0, 1, "too_many"),
        ],
    )
