"""Test streaming jobs batch by batch. Each batch restarts the query, and some are interrupted and replayed."""

import time
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    count,
    isnotnull,
    lit,
    replace,
    spark_partition_id,
    substring_index,
)

from depotlake.jobs.load import file_outcomes
from depotlake.sources.tables import create_small_dataframe, stream_table
from depotlake.streaming import announcements, notifications, orders, runs, waits
from depotlake.streaming.arrival import ingest_on_arrival
from tests.compare import assert_same_rows
from tests.rows import (
    NOON,
    timestamp_at,
    messages,
    make_payload,
    make_raw_lines,
    record,
    table,
    write_file,
)
from tests.stops import stop_at_move


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Append rows to a job's input tables and run it from its checkpoint until all available data is processed."""

    def run(job, **tables) -> None:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / name), mode="append")
        streams = [stream_table(spark, str(tmp_path / name), name) for name in tables]
        job(*streams, output, str(tmp_path / "progress")).awaitTermination()

    return run


def test_each_new_file_is_ingested_exactly_once(spark, lake, tmp_path):
    landing = tmp_path / "landing"

    def run_ingestion() -> None:
        ingest_on_arrival(
            lake, str(landing), str(tmp_path / "progress"), ignore=["*.tmp"]
        ).awaitTermination()

    edge_case_names = ["_export.csv", "_depot/a.csv", ".b.csv", "export 10:00.csv"]
    for name in [*edge_case_names, "unfinished.csv.tmp", "not really packed.csv.gz"]:
        write_file(landing / name, "Order_ID", name)
    write_file(
        landing / "x[1].csv", "Order_ID,Order_Date", "A,2025-05-07", "B,2025-06-07"
    )
    write_file(landing / "north" / "100% a+b.csv", "Order_Date,Order_ID", "soon,C")
    write_file(landing / "clash.csv", "Region,REGION", "North,South")
    with stop_at_move(1):
        run_ingestion()
    write_file(landing / "late.csv", "Order_ID,Order_Date", "D,1999-01-01")
    run_ingestion()
    run_ingestion()

    assert_same_rows(
        lake.catalog.read().select("order_id", "year"),
        [("A", 2025), ("B", 2025), ("D", 1999)],
    )
    assert_same_rows(
        lake.read_keyless().select("order_id"), zip(["C", *edge_case_names])
    )
    outcomes = (
        file_outcomes(lake).groupBy("outcome").agg(count("*"), count("error_text"))
    )
    assert_same_rows(
        outcomes, [("loaded", 7, 0), ("rejected", 1, 1), ("unreadable", 1, 1)]
    )


def test_running_query_picks_up_new_files(lake, tmp_path):
    (tmp_path / "landing").mkdir()
    query = ingest_on_arrival(
        lake,
        str(tmp_path / "landing"),
        str(tmp_path / "progress"),
        "1 second",
        ignore=["*.tmp"],
    )
    Path(write_file(tmp_path / "landing/a.tmp", "Order_ID", "A")).rename(
        tmp_path / "landing/a.csv"
    )
    deadline = time.monotonic() + 60
    while (
        not any(batch.numInputRows for batch in query.recentProgress)
        and time.monotonic() < deadline
    ):
        query.awaitTermination(0.2)
    query.stop()
    assert_same_rows(lake.read().select("order_id"), [("A",)])


def test_notification_loads_latest_file_version_after_upload_completes(
    spark, lake, tmp_path
):
    incomplete_uploads = [("s3://landing/slow.csv",)]
    store = announcements.LandingStore(
        locate=lambda uri: replace(uri, lit("s3:/"), lit(str(tmp_path))),
        unfinished=lambda: create_small_dataframe(
            spark, incomplete_uploads, "object_uri string"
        ),
    )

    def notify_and_ingest(*keys: str) -> None:
        inbox = str(tmp_path / "inbox")
        if keys:
            messages(spark, make_payload(*map(record, keys))).write.parquet(
                inbox, mode="append"
            )
        stream = stream_table(spark, inbox, "upload_notifications")
        announcements.ingest_on_notification(
            lake, stream, str(tmp_path / "progress"), store=store
        ).awaitTermination()

    def read_outcomes():
        key = substring_index("object_uri", "/", -1)
        objects = announcements.read_notified_objects(lake)
        return objects.select(
            key, "announcements", "outcome", isnotnull("error_text"), "dated_rows"
        )

    for name in ("a b.csv", "unannounced.csv", "_10:00.csv", "slow.csv", "plain.gz"):
        write_file(
            tmp_path / "landing" / name, "Order_ID,Order_Date", f"{name},2025-05-07"
        )
    with stop_at_move(4):
        notify_and_ingest(
            "a+b.csv",
            "_10%3A00.csv",
            "_10:00.csv",
            "expired.csv",
            "folder/",
            "",
            "slow.csv",
            "plain.gz",
        )
    write_file(
        tmp_path / "landing" / "a b.csv", "Order_Date,Order_ID", "2025-06-07,new"
    )
    notify_and_ingest("a%20b.csv", "expired.csv")
    files_before = lake.files()
    notify_and_ingest()

    assert lake.files() == files_before
    assert_same_rows(
        lake.catalog.read().select("order_id", "month"), [("new", 6), ("_10:00.csv", 5)]
    )
    final_outcomes = [
        ("a b.csv", 2, "loaded", False, 1),
        ("_10:00.csv", 2, "loaded", False, 1),
        ("expired.csv", 2, "missing", False, 0),
        ("", 1, "missing", False, 0),
        ("plain.gz", 1, "failed", True, 0),
    ]
    assert_same_rows(
        read_outcomes(), [*final_outcomes, ("slow.csv", 1, "waiting", False, 0)]
    )
    incomplete_uploads.clear()
    announcements.load_waiting_objects(lake, store)
    assert_same_rows(
        read_outcomes(), [*final_outcomes, ("slow.csv", 1, "loaded", False, 1)]
    )


def test_daily_revenue_applies_late_data_and_is_idempotent_on_replay(
    spark, deliver, output
):
    first_batch = make_raw_lines(
        spark,
        {"received_at": datetime(2025, 5, 14, 23, 59)},
        {"order_date": "x", "region": None},
    )
    with stop_at_move(2):
        deliver(orders.stream_daily_revenue, raw_order_lines=first_batch)
    deliver(
        orders.stream_daily_revenue,
        raw_order_lines=make_raw_lines(spark, {"total_price": "0.105"}, first_id=3),
    )
    assert_same_rows(
        orders.daily_revenue_table(spark, output).read().drop("order_year"),
        [(date(2025, 5, 7), "North", 2, 1, 10.11), (None, None, 1, 0, 10.0)],
    )


def test_older_order_version_becomes_current_only_after_receiving_newer_line(
    spark, deliver, output
):
    def make_lines(*versions: tuple[str | None, int, int]):
        return make_raw_lines(
            spark,
            *[
                {"order_id": o, "delivery_id": d, "received_at": timestamp_at(t)}
                for o, d, t in versions
            ],
        )

    deliver(
        orders.stream_current_orders,
        raw_order_lines=make_lines(
            ("A", 2, 20), ("B", 1, 10), ("B", 2, 20), (None, 1, 1)
        ),
    )
    with stop_at_move(2):
        deliver(
            orders.stream_current_orders,
            raw_order_lines=make_lines(("A", 3, 10), ("A", 2, 5)),
        )
    deliver(orders.stream_current_orders, raw_order_lines=make_lines(("B", 1, 30)))
    assert_same_rows(
        orders.current_orders(spark, output),
        [
            ("A", 2, 2, 2, date(2025, 5, 7), 20.0),
            ("B", 1, 2, 2, date(2025, 5, 7), 20.0),
        ],
    )


def test_small_order_batch_reads_only_affected_buckets(spark, deliver, output):
    deliver(
        orders.stream_current_orders,
        raw_order_lines=make_raw_lines(
            spark, *[{"order_id": f"O{n}"} for n in range(60)]
        ),
    )
    versions = orders.order_versions_table(spark, output)
    target_bucket = versions.read().filter("order_id = 'O30'").first().bucket
    for file in Path(output).rglob("*.parquet"):
        if file.parent.name != f"bucket={target_bucket}":
            file.write_text("made unreadable for the test")
    deliver(
        orders.stream_current_orders,
        raw_order_lines=make_raw_lines(spark, {"order_id": "O30"}),
    )
    assert (
        versions.read()
        .filter(f"bucket = {target_bucket} AND order_id = 'O30'")
        .first()
        .lines
        == 2
    )
    with pytest.raises(ValueError, match="another number of buckets"):
        deliver(
            partial(orders.stream_current_orders, buckets=3),
            raw_order_lines=make_raw_lines(spark, {}),
        )


def test_state_partition_count_is_configurable(spark, deliver, tmp_path):
    job = partial(notifications.stream_dispatch_once, state_partitions=3)
    deliver(job, upload_notifications=messages(spark, make_payload(record("a"))))
    assert sorted(
        directory.name for directory in tmp_path.glob("progress/state/0/[0-9]*")
    ) == ["0", "1", "2"]


def test_upload_events_are_deduplicated_regardless_of_encoding(spark, deliver, output):
    first_payload = make_payload(
        record("a+b", sequencer="1"),
        record("a%20b", sequencer="1"),
        record("c"),
        record("folder/"),
    )
    second_payload = make_payload(
        record("a+b", sequencer="2"), record("c", sequencer=3)
    )
    deliver(
        notifications.stream_dispatch_once,
        upload_notifications=messages(spark, *[first_payload] * 100),
    )
    deliver(
        notifications.stream_dispatch_once,
        upload_notifications=messages(spark, second_payload, first_payload),
    )
    requests = spark.read.parquet(output).select("object_key", "sequencer")
    assert_same_rows(requests, [("a b", "1"), ("a b", "2"), ("c", None)])


def test_hourly_statuses_include_messages_without_records(spark, deliver, output):
    deliver(
        notifications.stream_status_per_hour,
        upload_notifications=messages(spark, None, make_payload(record("a"), {})),
    )
    second_batch = table(
        spark,
        "upload_notifications",
        [
            (3, timestamp_at(3599), make_payload(record("b/"), 1, 2)),
            (4, timestamp_at(3600), make_payload()),
        ],
    )
    deliver(notifications.stream_status_per_hour, upload_notifications=second_batch)
    assert_same_rows(
        notifications.hourly_status_table(spark, output).read().drop("year"),
        [(NOON, 3, 1, 1, 1, 1, 2), (timestamp_at(3600), 1, 1, 0, 0, 0, 0)],
    )


def test_wait_state_resolves_in_earliest_possible_batch_and_is_final(
    spark, deliver, output
):
    def process_readings(*checks: tuple[int, int, int | None]):
        readings = [
            (100 * wait_id + seconds, wait_id, "k", timestamp_at(seconds), size)
            for wait_id, seconds, size in checks
        ]
        deliver(
            waits.stream_settled_objects,
            size_readings=table(spark, "size_readings", readings),
        )
        return (
            waits.waits_table(spark, output)
            .read()
            .select("wait_id", "wait_state", "decided_at", "size_bytes")
        )

    settled_row = (1, "settled", timestamp_at(1), 5)
    assert_same_rows(
        process_readings(
            (1, 0, 5), (1, 1, 5), (2, 0, 7), (2, 1, None), (3, 0, None), (4, 1, 9)
        ),
        [
            settled_row,
            (2, "open", None, None),
            (3, "open", None, None),
            (4, "open", None, None),
        ],
    )
    assert_same_rows(
        process_readings((4, 1, 9), (1, 2, 6), (1, 3, 6), (2, 2, 7), (3, 31, None)),
        [
            settled_row,
            (2, "settled", timestamp_at(2), 7),
            (3, "timed_out", timestamp_at(31), None),
            (4, "open", None, None),
        ],
    )


def test_uploads_match_across_batches_and_unmatched_are_emitted_once(
    spark, deliver, output
):
    uploads = [
        (1, "b", "k", timestamp_at(0)),
        (2, "b", "k", timestamp_at(800)),
        (3, "b", "lost", timestamp_at(0)),
        (4, "b", "folder/", timestamp_at(0)),
    ]
    last_upload = (5, "b", "last", timestamp_at(9000))

    def process_batch(upload_rows: list[tuple], *run_starts: tuple[int, float]) -> None:
        load_runs = table(
            spark,
            "load_runs",
            [
                (run_id, "s3://b/k", timestamp_at(seconds), None, "FAILED")
                for run_id, seconds in run_starts
            ],
        )
        deliver(
            runs.stream_upload_run_match,
            uploads=table(spark, "uploads", upload_rows),
            load_runs=load_runs,
        )

    def read_matches():
        return (
            runs.matches_table(spark, output)
            .read()
            .select("upload_id", "run_id", "delay_seconds")
        )

    process_batch(uploads, (10, -1), (11, 0))
    process_batch([last_upload], (12, 900), (13, 900.5), (14, 9000))
    expected = [
        (1, 11, 0.0),
        (1, 12, 900.0),
        (2, 12, 100.0),
        (2, 13, 100.5),
        (3, None, None),
    ]
    assert_same_rows(read_matches(), expected)
    for _ in range(2):
        runs.finalize_unmatched_uploads(
            table(spark, "uploads", [*uploads, last_upload]), output
        )
    assert_same_rows(read_matches(), [*expected, (5, None, None)])


def test_upload_with_unix_epoch_timestamp_is_matched(spark, deliver, output):
    epoch = datetime(1970, 1, 1)
    uploads = table(spark, "uploads", [(1, "b", "k", epoch)])
    load_runs = table(spark, "load_runs", [(2, "s3://b/k", epoch, None, "RUNNING")])
    deliver(runs.stream_upload_run_match, uploads=uploads, load_runs=load_runs)
    assert_same_rows(
        runs.matches_table(spark, output).read().select("run_id", "delay_seconds"),
        [(2, 0.0)],
    )


def test_late_rows_dropped_by_stream_are_reconciled(spark, deliver, output):
    def make_load_runs(*run_starts: tuple[int, str, float]):
        return table(
            spark,
            "load_runs",
            [
                (run_id, f"s3://b/{key}", timestamp_at(t), None, "FAILED")
                for run_id, key, t in run_starts
            ],
        )

    on_time_batch = table(
        spark,
        "uploads",
        [(1, "b", "k", timestamp_at(0)), (2, "b", "next", timestamp_at(9000))],
    ), make_load_runs((20, "next", 9000))
    late_batch = table(
        spark, "uploads", [(3, "b", "k", timestamp_at(5))]
    ), make_load_runs((10, "k", 7))
    for uploads, load_runs in (on_time_batch, late_batch):
        deliver(runs.stream_upload_run_match, uploads=uploads, load_runs=load_runs)
    full_inputs = [
        on_time_df.union(late_df)
        for on_time_df, late_df in zip(on_time_batch, late_batch)
    ]

    assert_same_rows(
        runs.reconcile_matches(*full_inputs, output).select("upload_id", "run_id"),
        [(1, 10), (3, 10)],
    )
    assert runs.reconcile_matches(*full_inputs, output).isEmpty()
    matches = runs.matches_table(spark, output).read()
    assert_same_rows(matches.select("upload_id", "run_id"), [(1, 10), (3, 10), (2, 20)])


def test_skewed_join_key_is_distributed_across_tasks(spark, many_tasks):
    uploads = table(
        spark, "uploads", [(n, "b", "k", timestamp_at(0)) for n in range(200)]
    ).hint("merge")
    load_runs = table(
        spark,
        "load_runs",
        [(n, "s3://b/k", timestamp_at(1), None, "FAILED") for n in range(5)],
    )
    partition_counts = (
        runs.match_runs(uploads, load_runs).groupBy(spark_partition_id()).count()
    )
    row_counts = [row["count"] for row in partition_counts.collect()]
    assert sum(row_counts) == 1000 and max(row_counts) < 600
