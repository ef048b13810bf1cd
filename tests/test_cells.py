"""Tests for the cell value parsers. All malformed inputs are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pytest

from starloom.functions import cells
from starloom.period import Period, parse_run_date
from tests import by_hand

PARSER_CASES = {
    cells.as_text: {
        " Ada ": " Ada ",
        " ": " ",
        " NA": " NA",
        "na": "na",
        "NA": None,
        "": None,
    },
    cells.as_name: {
        "\t Red\r\n": "Red",
        "08": "08",
        "a  b": "a  b",
        "\xa0x": "\xa0x",
        " ": None,
    },
    cells.as_date: {
        **dict.fromkeys(
            ["2025-06-16", " 2025-06-16\n", "2025-06-16T10:00"], date(2025, 6, 16)
        ),
        **dict.fromkeys(
            ["2025-02-30", "2025", "2025-6-1", "20250616", "16/06/2025", "0000-01-01"]
        ),
    },
    cells.as_money: {
        "12.345": Decimal("12.35"),
        "-12.345": Decimal("-12.35"),
        "99999999.994": Decimal("99999999.99"),
        "0e99": Decimal(0),
        **dict.fromkeys(
            ["99999999.995", "19,99", "1e100", "Infinity", "２", "NA", None]
        ),
    },
    cells.as_price: {
        None: Decimal(0),
        "n/a": Decimal(0),
        " ": None,
        "1e1": Decimal(10),
    },
    cells.as_count: {
        "12.0": 12,
        "3.7": 3,
        "-3.7": -3,
        " 7 ": 7,
        "0." + "9" * 40: 0,
        "3e9": None,
    },
    cells.as_percent: {
        **dict.fromkeys(["12.50%", "12,5%", " 12.5 %", "12.5"], Decimal("0.125")),
        **dict.fromkeys(["-5%", "%", "", " ", "NaN", None], Decimal(0)),
        **dict.fromkeys(["1,234.5%", "10%%", "NaN%", "Infinity%", "junk"]),
        "0.125": Decimal("0.0013"),
        "1e1%": Decimal("0.1"),
        "150%": Decimal(1),
    },
}


def read(spark, texts, parser) -> dict:
    df = spark.createDataFrame(zip(texts), "cell string").coalesce(1)
    return dict(df.selectExpr("cell", parser("cell")).collect())


def generate_edge_case_strings(count: int) -> set[str]:
    """Generate valid and slightly malformed number, percentage and date strings."""
    rng = random.Random(3)
    padding = ["", "", "", " ", "\t", "\r\n", "\x0b", "\x00", "\xa0", " "]
    digits = [
        "",
        "0",
        "00",
        "1",
        "5",
        "49",
        "100",
        "004",
        "995",
        "99999999",
        "2147483648",
        "٣",
    ]
    digits += ["9" * 19, "9" * 45, "0" * 45, "4" + "9" * 40, "0" * 40 + "1"]
    exponents = [
        *[""] * 4,
        "e2",
        "E-3",
        "e+09",
        "e-45",
        "e45",
        "e99",
        "e-99",
        "e100",
        "e",
        "f",
    ]
    signs = ["", "", "+", "-"]
    separators = ["", ".", ".", ","]
    percents = ["", "", "%", " %"]
    number_template = [signs, digits, separators, digits, exponents, percents]
    years = ["2024", "2025", "0001", "1582", "0000", "20250"]
    months = ["-02-", "-10-", "-13-", "-2-", "/02/"]
    times = ["", "", " x", "T", "T1\n2", "\t10:00", "1"]
    date_template = [years, months, ["10", "29", "31", "00", "1"], times]
    templates = (
        rng.choice([number_template, number_template, number_template, date_template])
        for _ in range(count)
    )
    return {
        "".join(map(rng.choice, [padding, *template, padding]))
        for template in templates
    }


@pytest.mark.parametrize("reader", PARSER_CASES)
def test_parser_returns_expected_values(spark, reader):
    assert read(spark, PARSER_CASES[reader], reader) == PARSER_CASES[reader]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", PARSER_CASES)
def test_parser_matches_reference_implementation(spark, settings, reader, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    reference_parser = by_hand.READERS[reader.__name__]
    actual = read(
        spark,
        {*generate_edge_case_strings(20_000), *cells.MISSING_TOKENS, None},
        reader,
    )
    assert {
        text: value for text, value in actual.items() if value != reference_parser(text)
    } == {}


@pytest.mark.parametrize(
    "text", ["20250230", "2025616", "2025-06-16", "２０２５０６１６", "", "junk"]
)
def test_rejects_invalid_run_date(text):
    with pytest.raises(ValueError, match="YYYYMMDD"):
        parse_run_date(text)


def test_period_is_inclusive_and_rejects_reversed_range():
    assert Period.parse("20240228", "20240301").run_dates() == [
        "20240228",
        "20240229",
        "20240301",
    ]
    with pytest.raises(ValueError, match="after its end"):
        Period.parse("20250617", "20250616")
