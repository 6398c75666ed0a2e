"""Tests for column expressions on hand-picked values. All malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwatch.functions import dates, money, text


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of `cases` to its value, and null to null."""

    def assert_maps(function, cases: dict, data_type: str = "string") -> None:
        cases = {**cases, None: None}
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        assert (
            dict(input_df.coalesce(1).select("value", function("value")).collect())
            == cases
        )

    return assert_maps


def test_parse_amount_preserves_sign(check):
    valid = {
        "$1,137.58": "1137.58",
        " -$80 ": "-80",
        "$-0.5": "-0.5",
        "9" * 16: "9" * 16,
    }
    invalid = ["", "$", "(80.00)", "1e3", "1.234", "1.", "12\n", "- 5", "９", "9" * 17]
    cases = {raw: Decimal(number) for raw, number in valid.items()}
    check(money.parse_amount, cases | dict.fromkeys(invalid))


def test_parse_deposit_amount_strips_leading_dash(check):
    valid = {"$ 1,200.00": 1200, "-$1,200.00": 1200, " $ 80.00 ": 80, "12 ,": 12}
    check(
        money.parse_deposit_amount,
        valid | dict.fromkeys(["$ -", "#REF!", "80$", ",$80"]),
    )


def test_bands_are_half_open_and_last_band_is_unbounded(check):
    cases = {
        Decimal("99.99"): None,
        Decimal(100): 100,
        Decimal("499.99"): 100,
        Decimal(9000): 500,
    }
    check(
        lambda value: money.band_lower_bound(value, [500, 100]), cases, "decimal(18,2)"
    )


def test_format_cash_uses_two_decimal_places(check):
    cases = {
        Decimal("1200.5"): "1200.50 USD",
        Decimal(0): "0.00 USD",
        Decimal(-5): "-5.00 USD",
    }
    check(lambda value: money.format_cash(value, F.lit("USD")), cases, "decimal(18,2)")


def test_extract_serial_returns_first_match(check):
    cases = {
        "Kiosk BT000001 BT000002": "BT000001",
        "DEBT desk BT1": "BT desk ",
        "BT😀2345é": "BT😀2345é",
    }
    check(
        text.extract_serial,
        cases | dict.fromkeys(["bt000001", "BT12345", "BT12\n3456"]),
    )


def test_strip_suffix_removes_repeated_exact_matches(check):
    cases = {
        "a = {}, b = {}, b = {}": "a = {}",
        "a, b = {}\n": "a, b = {}\n",
        ", b = {}" * 9999: "",
    }
    check(lambda value: text.strip_suffix(value, ", b = {}"), cases)


def test_normalize_phone_keeps_last_ten_digits(check):
    check(
        text.normalize_phone,
        {"+1 (201) 555-0142": "2015550142", "55-01": "5501", "none ٥": ""},
    )


def test_decode_casts_unknown_codes_to_string(check):
    check(lambda value: text.decode(value, {0: "Buy"}), {0: "Buy", 9: "9"}, "int")


def test_parse_us_date_accepts_unpadded_month_and_day(check):
    cases = {"01/08/2024": date(2024, 1, 8), "2/29/2024": date(2024, 2, 29)}
    invalid = ["2/29/2023", "1/8/24", "001/8/2024", " 1/8/2024", "1/8/0000", ""]
    check(dates.parse_us_date, cases | dict.fromkeys(invalid))


def test_parse_export_day_reads_timestamp_prefix(check):
    cases = {
        "Mar 8, 2021, 9:05 AM": date(2021, 3, 8),
        "dEC 18, 2021, ?": date(2021, 12, 18),
    }
    invalid = ["March 8, 2021", "Feb 30, 2021", "Mar 8 2021 9:05", "Mar  8, 2021", ""]
    check(dates.parse_export_day, cases | dict.fromkeys(invalid))


def test_parse_sheet_month_requires_exact_format(check):
    cases = {"March '23": date(2023, 3, 1), "May '99": date(2099, 5, 1)}
    check(
        dates.parse_sheet_month,
        cases | dict.fromkeys(["march '23", "Mar '23", "March '23 "]),
    )


def test_to_utc_date_rolls_over_at_utc_midnight(check):
    cases = {
        datetime(2021, 3, 1, 17, 59): date(2021, 3, 1),
        datetime(2021, 3, 1, 18): date(2021, 3, 2),
        datetime(1969, 1, 1, 17, 59, 59, 999999): date(1969, 1, 1),
        datetime(2021, 7, 1, 18): date(2021, 7, 1),
        datetime(2023, 3, 12, 2, 30): date(2023, 3, 12),
    }
    check(
        lambda value: dates.to_utc_date(value, "America/Chicago"),
        cases,
        "timestamp_ntz",
    )


def test_hours_between_truncates_and_ignores_dst(check):
    start = dates.start_of_day(date(2023, 3, 12))
    cases = {
        datetime(2023, 3, 12, 0, 59, 59, 999999): 0,
        datetime(2023, 3, 12, 2, 30): 2,
    }
    check(lambda value: dates.hours_between(start, value), cases, "timestamp_ntz")


def test_month_arithmetic_handles_year_boundaries_and_short_months():
    assert dates.previous_month_start(date(2024, 1, 10)) == date(2023, 12, 1)
    assert dates.monthly_dates(date(2023, 12, 31), date(2024, 3, 30)) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
