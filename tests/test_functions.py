"""Tests for column expressions. All phone numbers and postcodes are synthetic."""

from __future__ import annotations

import datetime as dt
import itertools
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cardtally.functions import dates, money, text
from tests.support import day, frame


def evaluate(spark, expression, values):
    """Evaluate ``expression`` on a ``value`` column containing ``values`` and map each input to its result."""
    return dict(
        frame(spark, "value string", [(value,) for value in values])
        .select("value", expression)
        .collect()
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.trim_trailing,
            {" a \t  ": " a \t", "   ": "", "a\u00a0": "a\u00a0", None: None},
        ),
        (
            text.squeeze_spaces,
            {"a  b": "a b", "a   b": "a  b", "a    b": "a  b", "a\t\tb": "a\t\tb"},
        ),
        (
            text.strip_phones,
            {
                "A 020-7946-0018": "A ",
                "0113 496 0123": "",
                "01632 960123!": "!",
                "123456789012": "12",
            },
        ),
        (text.strip_postcodes, {"A LS1 4AP": "A ", "EC2A4NE": "", "W1K 1AA": ""}),
        (
            text.strip_postcodes,
            {"LS1 4CP": "LS1 4CP", "QQ1 4AP": "QQ1 4AP", "ls1 4ap": "ls1 4ap"},
        ),
        (
            text.strip_country,
            {
                "A GBR  ": "A",
                "A LUX": "A LUX",
                "A GBR B": "A GBR B",
                "A IRL JPN": "A IRL",
            },
        ),
        (
            text.merchant_name,
            {
                "  straße   café ": "STRASSE CAFÉ",
                "a\tb\u00a0": "A\tB\u00a0",
                "  ": "",
                None: None,
            },
        ),
    ],
)
def test_text_functions(spark, function, expected):
    assert evaluate(spark, function("value"), expected) == expected


def test_first_match_distinguishes_empty_match_from_no_match(spark):
    assert evaluate(
        spark, text.first_match(col("value"), "(?<=a)b*"), ["abbab", "a", "c"]
    ) == {
        "abbab": "bb",
        "a": "",
        "c": None,
    }


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    def parse_strictly(value):
        try:
            return day(value) if re.fullmatch(dates.ISO_DATE_PATTERN, value) else None
        except ValueError:
            return None

    values = {"0000-01-01", "0001-01-01", "1582-10-10", "1900-02-29", "9999-12-31"}
    replacements = [
        "",
        " ",
        "\t",
        "\n",
        "\x7f",
        "-",
        "+",
        "T",
        "0",
        "1",
        "11",
        "é",
        "１",
    ]
    for indices in itertools.combinations(range(10), 2):
        for characters in itertools.product(replacements, repeat=2):
            mutations = dict(zip(indices, characters, strict=True))
            values.add(
                "".join(
                    mutations.get(index, character)
                    for index, character in enumerate("2020-02-29")
                )
            )
    assert evaluate(spark, dates.parse_iso_date("value"), values) == {
        value: parse_strictly(value) for value in values
    }


def test_parse_amount_accepts_plain_decimals_and_rounds_to_two_places(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "0" * 60 + "7": Decimal("7.00"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            [
                "99999999.995",
                "9" * 60,
                "1e3",
                "+1",
                ".5",
                "5.",
                " 1",
                "1\n",
                "1,000",
                "",
                None,
            ]
        ),
    }
    assert evaluate(spark, money.parse_amount(col("value")), expected) == expected


@pytest.mark.parametrize(
    "value",
    [
        "",
        "20200827",
        "2020-8-27",
        "2020-02-30",
        "2020-W35-4",
        None,
        dt.datetime(2020, 8, 27),
    ],
)
def test_rejects_malformed_date_parameters(value):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        dates.coerce_date(value)


def test_to_epoch_micros_ignores_daylight_saving(cluster_like):
    df = frame(
        cluster_like,
        "at timestamp_ntz",
        [("2021-03-14 02:30:00.000001",), ("1969-12-31 23:59:59.5",)],
    )
    assert [
        row[0] for row in df.select(dates.to_epoch_micros(col("at"))).collect()
    ] == [1615689000000001, -500000]
