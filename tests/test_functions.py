from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.functions import money, parsing, scores, text, times
from tests import plain_loader


def evaluate(spark, column, values, sql_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"cell {sql_type}")
    return [row[0] for row in df.select(column).collect()]


def assert_evaluates_to(spark, column, expected: dict, sql_type="string") -> None:
    assert dict(zip(expected, evaluate(spark, column, expected, sql_type))) == expected


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def either_ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_parse_text_requires_exact_match_for_null_markers(spark):
    cases = {
        "": None,
        "N/A": None,
        "None": None,
        None: None,
        "none": "none",
        " NA": " NA",
        "NAB": "NAB",
        " ": " ",
    }
    assert_evaluates_to(spark, parsing.parse_text("cell"), cases)


def test_parse_date_with_default_formats(spark, either_ansi_mode):
    equivalent_dates = [
        "1/5/2026",
        "01/05/2026",
        "2026-01-05",
        " 2026-01-05 23:59:59 ",
        "  1/5/2026 00:00:00",
    ]
    invalid_dates = [
        "2026-02-29",
        "13/1/2026",
        "0/1/2026",
        "1/5/26",
        "2026-1-5",
        "2026",
        "0000-01-01",
        "2026-01-05\n",
        None,
    ]
    invalid_times = [
        "2026-01-05 24:00:00",
        "2026-01-05T10:00:00",
        "2026-01-05 10:00",
        "2026-01-05  10:00:00",
    ]
    cases = dict.fromkeys(equivalent_dates, date(2026, 1, 5)) | dict.fromkeys(
        invalid_dates + invalid_times
    )
    assert_evaluates_to(
        spark,
        parsing.parse_date("cell"),
        cases | {"2/29/2024": date(2024, 2, 29), "1/1/0001": date.min},
    )


def test_parse_money_is_exact_and_rounds_half_away_from_zero(spark, either_ansi_mode):
    amounts = {
        "68.90000000000001": "68.9",
        " 1.2E+02 ": "120",
        "0.00005": "0.0001",
        "-5e-5": "-0.0001",
        "0.000049999999999999999999": "0",
        "+.5": "0.5",
        "7.": "7",
        "0e50": "0",
        "1e-999999999": "0",
        "99999999999999.9999": "99999999999999.9999",
    }
    invalid_values = [
        "99999999999999.99995",
        "1e30",
        "1e999999999",
        "$5",
        "1,204.10",
        "12d",
        "inf",
        "\t1",
        ".",
        "٣",
        None,
    ]
    cases = {
        value: Decimal(amount) for value, amount in amounts.items()
    } | dict.fromkeys(invalid_values)
    assert_evaluates_to(spark, parsing.parse_money("cell"), cases)


def test_parse_whole_number_accepts_only_int32_values(spark, either_ansi_mode):
    cases = {
        "2.0": 2,
        " +3": 3,
        "-0": 0,
        "1.5e1": 15,
        "0e99": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid_values = [
        "2147483648",
        "2.5",
        "2.0000000000000000001",
        "1e-400",
        "1e400",
        "two",
        "1 pcs",
        "",
        None,
    ]
    assert_evaluates_to(
        spark, parsing.parse_whole_number("cell"), cases | dict.fromkeys(invalid_values)
    )


def test_parse_double_accepts_only_finite_values(spark, either_ansi_mode):
    invalid_values = ["1e999", "Infinity", "NaN", "15%", "1f", "0x10"]
    assert_evaluates_to(
        spark,
        parsing.parse_double("cell"),
        {"1e30": 1e30, "-.25": -0.25} | dict.fromkeys(invalid_values),
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789015..e+- ", max_size=9), min_size=80, max_size=80))
def test_numeric_parsers_match_decimal_reference(spark, values):
    assert evaluate(spark, parsing.parse_money("cell"), values) == list(
        map(plain_loader.money, values)
    )
    assert evaluate(spark, parsing.parse_double("cell"), values) == list(
        map(plain_loader.double, values)
    )
    assert evaluate(spark, parsing.parse_whole_number("cell"), values) == list(
        map(plain_loader.whole_number, values)
    )


def test_strip_whitespace_handles_unicode(spark):
    cases = {
        "\t\xa0A 1\N{IDEOGRAPHIC SPACE}\x85\n": "A 1",
        "A-1": "A-1",
        "é ": "é",
        " \t": "",
        "": "",
        None: None,
    }
    non_whitespace = "\N{ZERO WIDTH SPACE}A\x1f"
    assert_evaluates_to(
        spark, text.strip_whitespace("cell"), cases | {non_whitespace: non_whitespace}
    )


def test_extract_brand(spark):
    cases = {
        None: "Necunoscut",
        "": "Brand Necunoscut",
        "12 345 台灯": "Brand Necunoscut",
        "Desk Lamp BY lumo-tech": "Lumo",
        "by\xa0R&D by Other": "R&d",
        "Card 3 by 5": "5",
        "Lamp by (Lumo) by Other": "Other",
        "Baby Chair": "Baby",
        "Lamp éby Lumo": "Lamp",
        "Lamp \N{MATHEMATICAL BOLD CAPITAL A}by Lumo": "Lamp",
        "3M Tape": "3m",
        "12 (ACME) Clips": "Acme",
        "north-STAR Pen": "North-star",
        "ÉCLAIRÉS Pen": "Clairés",
        "AB&C Phone": "Ab&c",
        "Stone & WOOD, Shelf": "Stone & Wood",
        "Stone & -- Shelf": "Stone & ",
        "Stone &Wood": "Stone",
        "Stone &": "Stone",
        # Synthetic mojibake input.
        "Acme\xef\xbf\xbdStapler": "Acme",
        "Acme\xa0Stapler": "Acme",
    }
    assert_evaluates_to(spark, text.extract_brand("cell"), cases)


def test_very_long_strings_are_not_truncated(spark):
    assert evaluate(
        spark, text.extract_brand("cell"), ["1" * 300_000 + " " * 300_000 + "acme"]
    ) == ["Acme"]
    assert evaluate(spark, text.strip_whitespace("cell"), [f" a{' ' * 300_000}b "]) == [
        f"a{' ' * 300_000}b"
    ]


def test_rounded_percent_rounds_half_to_even(spark, either_ansi_mode):
    cases = {
        ("12.345", "100"): 12.34,
        ("12.355", "100"): 12.36,
        ("-1.015", "100"): -1.02,
        ("1.025", "-100"): -1.02,
        ("1234500000000.0001", "10000000000000"): 12.35,
        ("2", "3"): 66.67,
        ("1", "0"): None,
    }
    pairs = [tuple(map(Decimal, pair)) for pair in cases]
    column = money.rounded_percent("cell.part", "cell.whole")
    assert evaluate(
        spark, column, pairs, "struct<part decimal(28,4), whole decimal(28,4)>"
    ) == list(cases.values())


def test_format_currency(spark):
    cases = {
        "1234.5": "$1,234.50",
        "-20": "$-20.00",
        "0.125": "$0.12",
        "0.135": "$0.14",
        "0": "$0.00",
    }
    assert evaluate(
        spark, money.format_currency("cell"), map(Decimal, cases), "decimal(28,4)"
    ) == list(cases.values())


def test_timestamp_functions_ignore_session_time_zone(spark):
    cases = {
        datetime(2025, 3, 9, 2, 30): "2025-03-09 02:30:00",
        datetime(2025, 3, 9, 2, 30, 0, 23100): "2025-03-09 02:30:00.023100",
    }
    assert_evaluates_to(spark, times.format_timestamp("cell"), cases, "timestamp_ntz")
    utc_cases = {timestamp.replace(tzinfo=UTC): timestamp for timestamp in cases}
    assert_evaluates_to(spark, times.to_utc_ntz("cell"), utc_cases, "timestamp")


def test_regression_metrics_handle_null_predictions_and_undefined_values(spark):
    rows = [
        ("train", 0.0, 1.0),
        ("train", 4.0, 3.0),
        ("train", 9.0, None),
        *[("test", 0.1, 0.2)] * 3,
    ]
    predictions_df = spark.createDataFrame(
        rows, "split_name string, actual double, guess double"
    )
    scorers = (scores.r2, scores.mae, scores.mape)
    metrics = predictions_df.agg(
        *(scorer("guess", split) for split in ("train", "test") for scorer in scorers)
    ).first()
    assert list(metrics) == pytest.approx([0.75, 1.0, 0.25, None, 0.1, 1.0])


def test_parse_date_uses_first_format_that_yields_valid_date(spark):
    formats = ["d.M.yyyy", "M.d.yyyy", "yyyy-MM-dd'T'HH:mm:ss"]
    expected = {
        " 05.01.2026 ": date(2026, 1, 5),
        "1.13.2026": date(2026, 1, 13),
        "2026-01-05T23:59:59": date(2026, 1, 5),
    }
    expected |= dict.fromkeys(
        [
            "30.2.2026",
            "5x1x2026",
            "5.1.2026 x",
            "2026-01-05T24:00:00",
            "1/5/2026",
            "",
            None,
        ]
    )
    df = spark.createDataFrame([(value,) for value in expected], "cell string")
    assert (
        dict(df.select("cell", parsing.parse_date("cell", formats)).collect())
        == expected
    )
    for invalid_format in ("d.M", "d.M.yy", "d MMM yyyy"):
        with pytest.raises(ValueError, match="needs a year"):
            parsing.parse_date("cell", [invalid_format])
