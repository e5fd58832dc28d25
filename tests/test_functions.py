"""Tests for column functions, using explicit cases and comparisons with Python's parsers on random input."""

import csv
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import unquote_plus

import pytest
from pyspark.sql.functions import lit

from depotlake.functions import dates, money, numbers, objects, text
from depotlake.session import temporary_settings
from depotlake.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows
from tests.rows import INF, NAN, apply_column_function


def assert_function_outputs(
    spark, function, cases: dict, value_type: str = "string"
) -> None:
    assert_same_rows(
        zip(cases, apply_column_function(spark, function, cases, value_type)),
        cases.items(),
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_amount_strips_all_commas(spark, either_mode):
    cases = {
        "2.50": 2.5,
        "1,250.00": 1250.0,
        "1,75": 175.0,
        " 7 ": 7.0,
        "1e2": 100.0,
        "NaN": NAN,
        "-Infinity": -INF,
    }
    assert_function_outputs(
        spark,
        numbers.parse_amount,
        cases | dict.fromkeys(["", ",", "$5", "n/a", "1 000", None]),
    )


def test_parse_quantity_truncates_to_int32(spark, either_mode):
    cases = {
        "4": 4,
        " 5 ": 5,
        "+6": 6,
        "3.7": 3,
        "-3.7": -3,
        ".5": 0,
        "-.5": 0,
        "8.": 8,
        "2147483647.9": 2**31 - 1,
    }
    invalid_values = [
        "",
        ".",
        "-",
        "1e2",
        "1.5e2",
        "1,000",
        "1.2.3",
        "2147483648",
        "two",
        None,
    ]
    assert_function_outputs(
        spark, numbers.parse_quantity, cases | dict.fromkeys(invalid_values)
    )


def test_discounts_above_one_are_percentages(spark, either_mode):
    cases = {
        "0.1": 0.1,
        "10": 0.1,
        "1": 1.0,
        "150": 1.5,
        "-0.5": -0.5,
        "12.345": 0.1235,
        "0.12345": 0.1235,
        "NaN": NAN,
    }
    cases |= dict.fromkeys(["", "10%", "0,1", None])
    assert_function_outputs(
        spark,
        lambda value: numbers.normalize_discount(numbers.parse_discount(value)),
        cases,
    )


def test_totals_round_half_away_from_zero(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675: 2.68,
        0.004: 0.0,
        NAN: NAN,
        INF: INF,
        None: None,
    }
    assert_function_outputs(spark, numbers.round_total, cases, "double")


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_parse_date_is_strict_under_any_parser_policy(spark, policy):
    cases = dict.fromkeys(["2024-03-07", "07/03/2024", "07-03-2024"], date(2024, 3, 7))
    cases |= {
        "29/02/2024": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    cases |= dict.fromkeys(
        [
            "31/02/2024",
            "10/27/2024",
            "3/7/2024",
            "2024-3-7",
            " 2024-03-07",
            "2024-03-07\n",
        ]
    )
    cases |= dict.fromkeys(
        ["2024-03-07 10:00:00", "0000-01-01", "+12024-03-07", "٢٠٢٤-٠٣-٠٧", "", None]
    )
    with temporary_settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        assert_function_outputs(spark, dates.parse_date, cases)


def test_parse_date_accepts_custom_formats(spark):
    cases = {
        "10/11/2024": date(2024, 10, 11),
        "3/7/2024": date(2024, 3, 7),
        "20240307": date(2024, 3, 7),
    }
    cases |= dict.fromkeys(["27/10/2024", "2024-03-07"])
    assert_function_outputs(
        spark, lambda value: dates.parse_date(value, ["M/d/yyyy", "yyyyMMdd"]), cases
    )


@pytest.mark.parametrize(
    "date_format", ["yy-MM-dd", "MMM d yyyy", "yyyy-MM", "yyyy-MM-dd HH"]
)
def test_parse_date_rejects_unsupported_formats(spark, date_format):
    with pytest.raises(ValueError, match="must hold"):
        dates.parse_date(lit(""), [date_format])


def test_undated_reasons(spark):
    cases = {
        None: "missing",
        "  ": "missing",
        "31/02/2025": "impossible",
        "0000-01-01": "impossible",
    }
    assert_function_outputs(
        spark,
        dates.undated_reason,
        cases | {"3/7/2025": "other_format", "\t": "other_format"},
    )


def test_timestamp_arithmetic_ignores_dst(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 5)
    assert apply_column_function(
        spark, dates.hour_start, [dst_gap_time], "timestamp_ntz"
    ) == [datetime(2025, 3, 9, 2)]
    midnight = lit("2025-03-09").cast("timestamp_ntz")
    elapsed = apply_column_function(
        spark,
        lambda end: dates.seconds_between(midnight, end),
        [dst_gap_time],
        "timestamp_ntz",
    )
    assert elapsed == [Decimal("9000.000005")]


def test_cents_matches_decimal_rounding_of_float_repr(spark):
    rng = random.Random(1)
    ties = [
        rng.randrange(-(10**digits), 10**digits) / 1000
        for digits in (3, 6, 9, 12, 15)
        for _ in range(2000)
    ]
    amounts = (
        ties
        + [rng.uniform(-100, 100) * 0.85 for _ in range(5000)]
        + [0.0, 5e-324, 0.005, 999999999999.995]
    )
    expected = [
        int(Decimal(repr(a)).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)
        for a in amounts
    ]
    assert apply_column_function(spark, money.cents, amounts, "double") == expected
    assert (
        apply_column_function(
            spark, money.cents, [None, NAN, INF, 1e12, -1e12], "double"
        )
        == [None] * 5
    )


def test_revenue_is_exact_beyond_int64_and_zero_without_valid_amounts(spark):
    large_amounts_df = spark.range(100_000).select(
        lit(999_999_999_999.99).alias("totalprice")
    )
    assert (
        large_amounts_df.agg(money.revenue_cents()).first()[0]
        == 99_999_999_999_999 * 100_000
    )
    assert (
        create_small_dataframe(spark, [(None,), (NAN,)], "totalprice double")
        .agg(money.revenue())
        .first()[0]
        == 0
    )


def test_decode_key_matches_unquote_plus(spark):
    # These keys are synthetic, and most have intentionally malformed URL encoding.
    rng = random.Random(2)
    fragments = ["a", "+", "%", "%2", "%2B", "%25", "%2f", "%-1", "ü"]
    fragments += ["%C3", "%BC", "%E2%82", "%AC", "%ED%A0", "%80", "%F0"]
    keys = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3000)]
    assert apply_column_function(spark, objects.decode_key, keys) == [
        unquote_plus(key) for key in keys
    ]


@pytest.mark.parametrize("separator", [",", ";", "|", "\t"])
def test_split_fields_matches_csv_reader_on_quoted_fields(spark, separator):
    rng = random.Random(3)
    fields = [
        "",
        "a",
        " b ",
        "ü",
        '""',
        f'"c{separator}d"',
        r'"say \"hi\""',
        f'"{separator}"',
        '"$1"',
    ]
    lines = [
        separator.join(rng.choices(fields, k=rng.randint(2, 6))) for _ in range(500)
    ]
    expected = list(
        csv.reader(lines, delimiter=separator, escapechar="\\", doublequote=False)
    )
    assert (
        apply_column_function(
            spark, lambda line: text.split_fields(line, separator), lines
        )
        == expected
    )


def test_split_fields_handles_unbalanced_quotes_and_long_fields(spark):
    long_field = "x, " * 100_000
    assert apply_column_function(
        spark, text.split_fields, ['a"b,"c', f'"{long_field}",1']
    ) == [['a"b', '"c'], [long_field, "1"]]


def test_name_normalization_preserves_repeated_separators_and_punctuation(spark):
    cases = {
        " Order Date\t": "order_date",
        "Unit  Price": "unit__price",
        "Größe (l)": "größe_(l)",
        " A": "a",
    }
    assert_function_outputs(spark, text.normal_name, cases)
