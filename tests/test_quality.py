"""Edge case tests for the data quality checks."""

import random
import re
import unicodedata
from collections import Counter
from datetime import date

from depotlake.quality import (
    amounts,
    attributes,
    dates,
    deliveries,
    files,
    products,
    rows,
    runs,
)
from tests.compare import assert_same_rows
from tests.rows import (
    INF,
    NAN,
    NOON,
    timestamp_at,
    messages,
    make_payload,
    make_raw_lines,
    record,
    make_sale,
    make_sales_df,
    table,
    upload_lines,
)


def test_malformed_records_report_first_matching_problem(spark):
    lines_df = upload_lines(
        spark,
        {
            1: [
                "\N{ZERO WIDTH NO-BREAK SPACE}a,a",
                '"1,2",3',
                "a,a",
                ',"",',
                " ",
                "1",
                "1,2,",
            ]
        },
    )
    assert_same_rows(
        files.malformed_csv_records(lines_df).select(
            "problem", "found_fields", "line_text"
        ),
        [
            ("repeated_header", 2, "a,a"),
            ("empty", 3, ',"",'),
            ("short", 1, "1"),
            ("long", 3, "1,2,"),
        ],
    )


def test_header_drift_ignores_case_but_not_order(spark, many_tasks):
    lines_df = upload_lines(
        spark, {1: ["A,B"], 2: [" a,b"], 3: ["B,A"], 4: ["B,C,"], 5: ["X"]}
    )
    uploads = [
        (i, "b", "south" if i == 5 else f"north/{i}.csv", NOON) for i in range(1, 7)
    ]
    drift_df = files.header_drift(table(spark, "uploads", uploads), lines_df)
    assert_same_rows(
        drift_df, [(3, "b", "north", 2, [], []), (4, "b", "north", 3, ["", "c"], ["a"])]
    )


def test_duplicate_uploads_require_same_lines_in_same_order(spark, many_tasks):
    contents = {
        1: "abc",
        2: "abc",
        3: "abc",
        4: "acb",
        5: "aac",
        6: "acc",
        7: ["ab", "c"],
        99: "acb",
    }
    lines = [
        (upload_id, upload_id * i, line)
        for upload_id, text in contents.items()
        for i, line in enumerate(text)
    ]
    uploads = [
        (i, "b", "other" if i == 3 else "k", timestamp_at(-1 if i == 2 else 0))
        for i in range(1, 10)
    ]
    duplicates_df = files.duplicate_uploads(
        table(spark, "uploads", uploads), table(spark, "upload_lines", lines)
    )
    assert_same_rows(duplicates_df, [(1, 2, True, 3), (3, 2, False, 3)])


def test_month_first_detection_requires_majority_of_unambiguous_dates(spark):
    raw_dates = {
        1: ["10/27/2025", "3/7/2025", "01-02-2025"],
        2: ["10/27/2025", "27/10/2025", "03/07/2025"],
    }
    raw_df = make_raw_lines(
        spark,
        *[
            {"delivery_id": d, "order_date": text}
            for d, values in raw_dates.items()
            for text in values
        ],
    )
    actual = dates.detect_date_order(raw_df).orderBy("line_id").collect()
    assert [row.month_first for row in actual] == [True] * 3 + [False] * 3
    assert [row.order_date and row.order_date.month for row in actual] == [
        10,
        3,
        2,
        None,
        10,
        7,
    ]


def test_decimal_commas_are_detected_per_delivery(spark):
    raw_prices = {1: ["1,75", "1.234,5", "2.50"], 2: ["1,75", "1,250.00"]}
    raw_df = make_raw_lines(
        spark,
        *[
            {"delivery_id": d, "unit_price": text}
            for d, values in raw_prices.items()
            for text in values
        ],
    )
    actual = amounts.detect_decimal_commas(raw_df).orderBy("line_id").collect()
    assert [row.unit_price for row in actual] == [1.75, 1234.5, 2.5, 175.0, 1250.0]


def test_cleaning_loss_profile_accounts_for_every_value(spark):
    ambiguous = {
        "unit_price": "1,5",
        "quantity": "2.5",
        "discount": "10",
        "total_price": " ",
        "order_date": "07-05-2025",
    }
    invalid = {
        "unit_price": "$5",
        "quantity": "1e2",
        "discount": "NaN",
        "total_price": "n/a",
        "order_date": None,
    }
    assert_same_rows(
        deliveries.cleaning_loss_profile(
            make_raw_lines(spark, {}, ambiguous, invalid)
        ).drop("delivery_id"),
        [
            ("unit_price", 0, 1, 2, 1, 0),
            ("quantity", 0, 1, 2, 1, 0),
            ("discount", 0, 0, 3, 1, 0),
            ("total_price", 1, 1, 1, 0, 1),
            ("order_date", 1, 0, 2, 1, 0),
        ],
    )


def test_delivery_grouping_is_transitive_and_ignores_null_order_ids(spark):
    delivery_orders = [
        (4, "A"),
        (3, "A"),
        (3, "A"),
        (3, "B"),
        (2, "B"),
        (2, None),
        (1, None),
        (5, "a"),
    ]
    raw_df = make_raw_lines(
        spark,
        *[
            {"delivery_id": delivery, "order_id": order}
            for delivery, order in delivery_orders
        ],
    )
    assert_same_rows(
        deliveries.overlapping_delivery_groups(raw_df),
        [
            (1, 1, 1, 1, 0),
            (2, 2, 3, 6, 1),
            (3, 2, 3, 6, 2),
            (4, 2, 3, 6, 1),
            (5, 5, 1, 1, 0),
        ],
    )


def test_total_mismatches_allow_one_cent_tolerance(spark):
    sales_df = make_sales_df(
        spark,
        *[
            make_sale(totalprice=total)
            for total in (10.014, 10.015, 9.98, NAN, 1e12, None)
        ],
    )
    mismatches_df = rows.total_mismatches(sales_df).select("stated_total", "difference")
    assert_same_rows(mismatches_df, [(10.02, 0.02), (9.98, -0.02)])


def test_conflicting_orders_ignore_nulls(spark):
    with_nulls = [make_sale(order_id="B"), make_sale(None, order_id="B", region=None)]
    without_id = [make_sale(order_id=None), make_sale(order_id=None, region="South")]
    sales_df = make_sales_df(
        spark,
        make_sale(),
        make_sale(region="north", loaded_at=timestamp_at(1)),
        *with_nulls,
        *without_id,
    )
    assert_same_rows(rows.conflicting_orders(sales_df), [("ORD1", 2, 2, 1, 1, 2, 1)])


def test_column_stats_normalize_nan_and_signed_zero_in_distinct_count(spark):
    discounts = [NAN, NAN, 0.0, -0.0, INF, 2.0, None]
    sales_df = make_sales_df(
        spark,
        *[make_sale(None, discount=discount, product="🍺") for discount in discounts],
    )
    stats_df = (
        rows.partition_column_stats(sales_df)
        .filter("column_name IN ('discount', 'product')")
        .drop("year", "month")
    )
    assert_same_rows(
        stats_df,
        [("discount", 7, 1, 4, 0.0, 2.0, None), ("product", 7, 0, 1, None, None, 1)],
    )


def test_price_outlier_thresholds_are_exclusive(spark, many_tasks):
    prices = [2.0] * 7 + [20.0, 0.2, 20.5, 0.0, NAN, INF]
    sales_df = make_sales_df(
        spark,
        *[make_sale(unit_price=price) for price in prices],
        make_sale(product="Rare", unit_price=0.0),
    )
    assert_same_rows(
        rows.price_outliers(sales_df).select("unit_price", "median_price"),
        [(20.5, 2.0), (0.0, 2.0)],
    )


def test_reverted_customer_attribute_starts_new_validity_period(spark):
    regions = [
        (1, "North"),
        (2, "North"),
        (2, "South"),
        (5, "South"),
        (6, None),
        (9, "North"),
    ]
    sales_df = make_sales_df(
        spark,
        *[make_sale(date(2025, 5, day), region=region) for day, region in regions],
    )
    periods_df = attributes.customer_attribute_history(sales_df)
    actual = [
        (p.valid_from.day, p.valid_to and p.valid_to.day, p.region, p.order_days)
        for p in periods_df.collect()
    ]
    assert_same_rows(
        actual, [(1, 5, "North", 2), (5, 9, "South", 1), (9, None, "North", 1)]
    )


def test_attributes_are_filled_from_earlier_loads_only(spark, many_tasks):
    regions = [(0, None), (1, "South"), (1, "East"), (2, None), (3, "West"), (3, None)]
    null_keys = {"customer_id": None, "product": None}
    sales_df = make_sales_df(
        spark,
        *[
            make_sale(
                region=region,
                category=region and "Soft",
                loaded_at=timestamp_at(offset),
            )
            for offset, region in regions
        ],
        make_sale(**null_keys),
        make_sale(**null_keys, region=None, category=None, loaded_at=timestamp_at(9)),
    )
    assert_same_rows(
        attributes.fill_missing_attributes(sales_df).select(
            "loaded_at", "category", "region", "filled"
        ),
        [
            (timestamp_at(0), "Soft", None, 1),
            (timestamp_at(2), "Soft", "East", 2),
            (timestamp_at(3), "Soft", "West", 2),
            (timestamp_at(9), None, None, 0),
        ],
    )


def one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_canonical_product_names_match_brute_force(spark, many_tasks):
    rng = random.Random(7)
    names = {"".join(rng.choices("abA1２ \té", k=rng.randrange(5))) for _ in range(300)}
    line_counts = {name: rng.choice([1, 1, 2, 20, 40, 90]) for name in sorted(names)}
    line_counts |= {
        "Café": 20,
        "Café": 1,
        "x" * 3000: 20,
        "x" * 2999 + "y": 1,
        "🍺 ale": 40,
        "🍻 ale": 2,
    }
    normalized_names = {
        name: re.sub("[ \t]+", " ", unicodedata.normalize("NFKC", name).lower()).strip(
            " "
        )
        for name in line_counts
    }
    frequency = Counter(
        normalized_names[name] for name in Counter(line_counts).elements()
    )

    expected = []
    for name, normalized in normalized_names.items():
        candidates = [
            c
            for c in frequency
            if one_edit_apart(c, normalized)
            and re.findall("[0-9]", c) == re.findall("[0-9]", normalized)
        ]
        target = min(
            [c for c in candidates if frequency[c] >= 20 * frequency[normalized]],
            key=lambda c: (-frequency[c], c),
            default=normalized,
        )
        canonical = min(
            [n for n in line_counts if normalized_names[n] == target],
            key=lambda n: (-line_counts[n], n),
        )
        match_kind = (
            "typo"
            if target != normalized
            else "same" if canonical == name else "variant"
        )
        expected.append((name, line_counts[name], canonical, match_kind))

    sales_df = make_sales_df(
        spark,
        make_sale(product=None),
        *[make_sale(product=name) for name in Counter(line_counts).elements()],
    )
    assert_same_rows(products.unify_product_names(sales_df), expected)
    assert {row[-1] for row in expected} == {"typo", "same", "variant"}


def test_detects_typo_at_end_of_very_long_name(spark):
    name = "long name " * 20_000 + "a"
    sales_df = make_sales_df(
        spark, *[make_sale(product=name)] * 20, make_sale(product=name + "b")
    )
    unified_df = products.unify_product_names(sales_df).select(
        "lines", "canonical_product", "match_kind"
    )
    assert_same_rows(unified_df, [(20, name, "same"), (1, name, "typo")])


def test_run_concurrency_spans_midnight_and_excludes_back_to_back_runs(
    spark, many_tasks
):
    midnight = 12 * 3600
    load_runs = [
        (1, "a", timestamp_at(midnight - 10), timestamp_at(midnight + 20), "SUCCEEDED"),
        (2, "a", timestamp_at(midnight + 5), timestamp_at(midnight + 20), "SUCCEEDED"),
        (3, "b", timestamp_at(midnight + 20), timestamp_at(midnight + 22.5), "TIMEOUT"),
        (4, "b", timestamp_at(midnight + 6), None, "RUNNING"),
    ]
    assert_same_rows(
        runs.load_run_health(table(spark, "load_runs", load_runs)),
        [
            (date(2025, 7, 1), 1, 1, 0, 0, 30.0, 1),
            (date(2025, 7, 2), 3, 1, 1, 1, 8.75, 2),
        ],
    )


def test_trace_uploads_reports_pipeline_status(spark):
    run_states = {
        "unannounced": [],
        "not_started": [],
        "failed": ["FAILED"],
        "running": ["FAILED", "RUNNING"],
        "loaded": ["FAILED", "SUCCEEDED"],
        "loaded_again": ["SUCCEEDED", "SUCCEEDED"],
    }
    uploads_df = table(
        spark,
        "uploads",
        [(i, "landing", key, NOON) for i, key in enumerate(run_states)],
    )
    notifications_df = table(
        spark,
        "upload_notifications",
        [(1, timestamp_at(1), make_payload(record("not_started")))],
    )
    load_runs = [
        (f"s3://landing/{key}", timestamp_at(2), timestamp_at(3), state)
        for key in run_states
        for state in run_states[key]
    ]
    load_runs_df = table(
        spark, "load_runs", [(run_id, *run) for run_id, run in enumerate(load_runs)]
    )
    traced_df = runs.trace_uploads(uploads_df, notifications_df, load_runs_df)
    assert_same_rows(traced_df.select("upload_id", "finding"), enumerate(run_states))


def test_load_is_premature_unless_size_stabilized_in_latest_wait(spark, many_tasks):
    polls_by_wait = {1: [(0, 5), (2, 5)], 2: [(100, 1), (131, 2)], 3: [(200, None)]}
    readings = [
        (offset, wait_id, "k", timestamp_at(offset), size)
        for wait_id in polls_by_wait
        for offset, size in polls_by_wait[wait_id]
    ]
    start_offsets = [-1, 0.5, 2, 99, 140, 200]
    load_runs_df = table(
        spark,
        "load_runs",
        [
            (run_id, "k", timestamp_at(start), None, "FAILED")
            for run_id, start in enumerate(start_offsets)
        ],
    )
    assert_same_rows(
        runs.premature_loads(
            load_runs_df, table(spark, "size_readings", readings)
        ).drop("object_uri", "run_state"),
        [
            (0, None, "unchecked", None),
            (1, 1, "too_early", 1.5),
            (4, 2, "timed_out", None),
            (5, 3, "open", None),
        ],
    )


def test_unnecessary_load_requests_report_first_matching_reason(spark):
    empty_file_event = record("notes.txt")
    empty_file_event["s3"]["object"]["size"] = 0
    delete_event = record("a.csv", sequencer="2") | {
        "eventName": "ObjectRemoved:Delete"
    }
    first_payload = make_payload(
        record("a.csv", sequencer="1"),
        record("b.CSV.gz"),
        record("folder/"),
        empty_file_event,
        record("a.csv.bak"),
    )
    second_payload = make_payload(
        record("%61.csv", sequencer="1"),
        delete_event,
        record("a.csv", sequencer="3") | {"eventName": {}},
    )
    assert_same_rows(
        runs.needless_load_requests(
            messages(spark, first_payload, second_payload)
        ).drop("object_uri"),
        [(1, 4, "empty"), (1, 5, "not_csv"), (2, 1, "repeat"), (2, 2, "removal")],
    )
