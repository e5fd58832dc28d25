"""Tests for upload notification validation and upload completion detection."""

import random

import pytest

from depotlake.jobs.dispatch import dispatch_notifications, quarantine_notifications
from depotlake.operators.notifications import (
    classify_notifications,
    explode_notifications,
)
from depotlake.operators.settling import (
    resolve_wait_states,
    settled_objects,
    find_pending_uploads,
)
from tests.compare import assert_same_rows
from tests.rows import timestamp_at, messages, make_payload, record, table


def test_classifies_each_record_independently(spark):
    cases = [
        (record("raw/M%C3%BCnchen+1.csv"), "started", "s3://landing/raw/München 1.csv"),
        (record("100%.txt", member="S3"), "started", "s3://landing/100%.txt"),
        (record("a%252Fb"), "started", "s3://landing/a%2Fb"),
        (record(""), "started", "s3://landing/"),
        (
            record("first") | record("second", member="S3"),
            "started",
            "s3://landing/first",
        ),
        ({"s3": {}} | record("second", member="S3"), "started", "s3://landing/second"),
        ({"s3": {"note": 1}} | record("second", member="S3"), "error", None),
        (record("raw%2f"), "ignored", "s3://landing/raw/"),
        ({}, "skipped", None),
        ({"s3": None, "S3": []}, "skipped", None),
        ({"s3": "text"}, "error", None),
        ({"s3": {"bucket": {"name": "landing"}}}, "error", None),
        (
            {"s3": {"Bucket": {"name": "landing"}, "object": {"key": "k"}}},
            "error",
            None,
        ),
        (record(7), "error", None),
        (record("k", bucket=None), "error", None),
        ("text", "error", None),
        ([record("k")], "error", None),
        (None, "error", None),
    ]
    classified_df = classify_notifications(
        messages(spark, make_payload(*[case[0] for case in cases]))
    )
    expected = [(record_no, *case[1:]) for record_no, case in enumerate(cases, 1)]
    assert_same_rows(
        classified_df.select("record_no", "status", "object_uri"), expected
    )


def test_dispatch_responds_to_each_message_and_writes_request_per_started_record(
    spark, tmp_path
):
    payload = make_payload(record("a"), {}, record("b/"), 1, record("a"))
    # These synthetic payloads are intentionally malformed.
    malformed = [
        None,
        "",
        payload[:-3],
        payload + "x",
        f"[{payload}]",
        payload.replace("Records", "records"),
        '{"Records": {}}',
    ]
    malformed += [
        payload + ',"y":1',
        payload + "}] junk",
        payload + "] junk",
        f"{payload},{payload}",
        payload.replace('"', "'"),
    ]
    requests_path = str(tmp_path / "requests")
    responses_df = dispatch_notifications(
        messages(spark, payload, make_payload({}), make_payload(), *malformed),
        requests_path,
        "lake",
    )
    assert_same_rows(
        responses_df,
        [
            (
                1,
                200,
                None,
                5,
                "started,skipped,ignored,error,started",
                "s3://landing/a\ns3://landing/a",
            ),
            (2, 200, None, 1, "skipped", ""),
            *[
                (message_id, 400, "no records", 0, None, None)
                for message_id in range(3, 4 + len(malformed))
            ],
        ],
    )
    assert_same_rows(
        spark.read.parquet(requests_path).select("object_uri", "output_root"),
        [("s3://landing/a", "lake")] * 2,
    )


def test_duplicate_json_keys_use_last_value_regardless_of_session_config(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    payload = make_payload(record("good"), "twice", record("second")).replace(
        '"twice"', '{"x": 1, "x": 2}'
    )
    payload = payload.replace(
        '"key": "second"', '"key": "first", "key": "second"'
    ).replace("{", '{"Records": 1, ', 1)
    classified_df = classify_notifications(messages(spark, payload)).select(
        "record_no", "status", "object_key"
    )
    assert_same_rows(
        classified_df,
        [(1, "started", "good"), (2, "skipped", None), (3, "started", "second")],
    )


def test_explode_preserves_record_order_and_encoded_keys(spark):
    keys = ["a+b%2F", "_", '"{\\', "7", "ä😀"]
    exploded_df = explode_notifications(
        messages(spark, None, make_payload(*map(record, keys), record(7), None))
    )
    expected = [(2, n, "landing", key) for n, key in enumerate([*keys, None], 1)] + [
        (2, 7, None, None)
    ]
    assert_same_rows(
        exploded_df.select("message_id", "record_no", "bucket_name", "encoded_key"),
        expected,
    )


def test_quarantines_invalid_notifications_once_with_reason(spark, tmp_path):
    # These synthetic payloads are intentionally malformed.
    payloads_by_reason = {
        "no_payload": [None, "", "  "],
        "not_json": [
            "\t",
            "{",
            '"cut',
            "1 2",
            "1,2",
            "NaN",
            "{'a': 1}",
            '{"a": 01}',
            make_payload(record("a")) + "x",
        ],
        "no_records": [
            "null",
            "7",
            ' "text" ',
            "[]",
            '{"Records": "[1]"}',
            '{"a": 1, "a": 2}',
            make_payload(),
        ],
    }
    cases = [
        (payload, 0, reason)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    mixed_payload = make_payload(
        record("good"),
        None,
        {"s3": {}},
        record("k", bucket=1),
        record(None),
        record("folder/"),
    )
    messages_df = messages(
        spark, *[payload for payload, _, _ in cases], mixed_payload, mixed_payload
    )
    for _ in range(2):
        quarantined_df = quarantine_notifications(messages_df, str(tmp_path / "held"))
    record_errors = [
        (mixed_payload, *error)
        for error in enumerate(["not_object", "no_body", "no_bucket", "no_key"], 2)
    ]
    assert_same_rows(
        quarantined_df.select("payload", "record_no", "reason"),
        cases + record_errors * 2,
    )


def test_upload_is_pending_until_polling_ends_at_or_after_upload_time(spark):
    upload_times = {
        "settled": [1],
        "again": [0, 2],
        "timed out": [0],
        "growing": [0],
        "unchecked": [0],
    }
    sizes = {
        "settled": {0: 5, 1: 5},
        "again": {0: 5, 1: 5},
        "timed out": {0: 1, 31: 2},
        "growing": {0: 1, 1: 2},
    }
    uploads_df = table(
        spark,
        "uploads",
        [
            (1, "b", key, timestamp_at(seconds))
            for key in upload_times
            for seconds in upload_times[key]
        ],
    )
    readings = [
        (seconds, 1, f"s3://b/{key}", timestamp_at(seconds), size)
        for key in sizes
        for seconds, size in sizes[key].items()
    ]
    pending_df = find_pending_uploads(
        uploads_df, resolve_wait_states(table(spark, "size_readings", readings))
    )
    assert_same_rows(
        pending_df, [(f"s3://b/{key}",) for key in ("again", "growing", "unchecked")]
    )


def test_size_stability_rules(spark):
    cases = {
        "steady": ([(0, 5), (1, 5), (2, 9)], (True, timestamp_at(1), 5, 2)),
        "failed check between": (
            [(0, 5), (1, None), (2, 5)],
            (True, timestamp_at(2), 5, 3),
        ),
        "stays empty": ([(0, 0), (1, 0)], (False, None, None, 2)),
        "first late check counts": (
            [(0, 4), (30, 5), (99, 5)],
            (True, timestamp_at(99), 5, 3),
        ),
        "second late check does not": (
            [(0, 4), (30.000001, 5), (31, 5)],
            (False, None, None, 2),
        ),
        "one check": ([(0, 5)], (False, None, None, 1)),
    }
    checks = [
        (name, timestamp_at(seconds), size)
        for name, (sizes, _) in cases.items()
        for seconds, size in sizes
    ]
    duplicated_readings = [(-i, 1, *check) for i, check in enumerate(checks)] * 2
    result_df = settled_objects(table(spark, "size_readings", duplicated_readings))
    assert_same_rows(
        result_df, [(1, name, *expected) for name, (_, expected) in cases.items()]
    )


def simulate_polling(checks: list[tuple], timeout: int) -> tuple:
    """Simulate a sequential polling loop and return (state, decision time, size, check count)."""
    last_size = None
    for check_count, (checked_at, _, size) in enumerate(checks, 1):
        if size and size == last_size:
            return "settled", checked_at, size, check_count
        if (checked_at - checks[0][0]).total_seconds() > timeout:
            return "timed_out", checked_at, None, check_count
        last_size = last_size if size is None else size
    return "open", None, None, len(checks)


@pytest.mark.parametrize("timeout", [5, 30])
def test_wait_states_match_sequential_polling(spark, many_tasks, timeout):
    rng = random.Random(6)
    sizes = [None, *range(6)]
    readings = [
        (i, rng.randrange(80), "k", timestamp_at(rng.randrange(45)), rng.choice(sizes))
        for i in range(500)
    ]
    readings += [
        (1000 + i, 99, "k", timestamp_at(i / 100), i + 1) for i in range(400)
    ] + [(2000, 99, "k", timestamp_at(4.5), 400)]
    expected = [
        (
            wait_id,
            "k",
            *simulate_polling(
                sorted(
                    (checked_at, i, size)
                    for i, row_wait_id, _, checked_at, size in readings
                    if row_wait_id == wait_id
                ),
                timeout,
            ),
        )
        for wait_id in {reading[1] for reading in readings}
    ]
    states_df = resolve_wait_states(table(spark, "size_readings", readings), timeout)
    assert_same_rows(states_df.drop("started_at", "last_sized"), expected)
