"""Unit tests for column expressions."""

from __future__ import annotations

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from spendlens.functions import dates, delimited, money, names


@pytest.fixture
def check(spark):
    def assert_outputs(function, input_type: str, cases: dict) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {input_type}"
        ).coalesce(1)
        assert (
            dict(
                zip(
                    cases,
                    (
                        row[0]
                        for row in input_df.select(function(F.col("value"))).collect()
                    ),
                )
            )
            == cases
        )

    return assert_outputs


def test_split_keeps_quoted_commas_and_tolerates_stray_quotes(check):
    cases = {
        "a,b,c,d": ["a", "b", "c", "d"],
        'a,b,"c, d",e': ["a", "b", "c, d", "e"],
        "a,b,,": ["a", "b", "", ""],
        "": [""],
        'a,5" nail,c': ["a", '5" nail', "c"],
        'a,"x ""y"" z",c': ["a", 'x "y" z', "c"],
        'a,"b,",c': ["a", "b,", "c"],
        'a,5",c': ["a", '5"', "c"],
        '"open,b': ['"open', "b"],
        '"a"b",c': ['"a"b"', "c"],
        'a""b,""': ['a""b', ""],
        ' "a, b" ': [' "a', ' b" '],
    }
    check(delimited.split_fields, "string", cases)


def test_split_handles_very_long_quoted_field(check):
    check(
        delimited.split_fields,
        "string",
        {'a,"' + 'x,""' * 50_000 + '"': ["a", 'x,"' * 50_000]},
    )


def test_has_min_fields_ignores_trailing_empty_fields(check):
    cases = {
        "a,b,c": True,
        "a,b": False,
        "a,b,,,": False,
        ",,,,x": True,
        ",,,,": False,
        'a,b,""': False,
    }
    check(
        lambda line: delimited.has_min_fields(delimited.split_fields(line), 3),
        "string",
        cases,
    )


def test_parse_field_rejects_malformed_and_overflowing_integers(check):
    invalid_cases = dict.fromkeys(
        ["", " 1", "1\n", "1.0", "1,050", "2147483648", "١", None]
    )
    check(
        lambda text: delimited.parse_field(text, "int"),
        "string",
        {"+7": 7, "-007": -7, **invalid_cases},
    )


def test_parse_amount(check):
    valid_cases = {
        "$12.50": Decimal("12.50"),
        "7": Decimal(7),
        "$-5": Decimal(-5),
        "9" * 16: Decimal("9" * 16),
    }
    invalid_cases = dict.fromkeys(
        ["-$5", "$1,200", "(5.00)", "", "$", "1.234", ".5", "5.", "9" * 17, "5\n", None]
    )
    check(money.parse_amount, "string", {**valid_cases, **invalid_cases})


def test_halves_round_toward_positive_infinity(check):
    cases = {"2.50": 3, "-2.50": -2, "-2.51": -3, "2.49": 2, "-0.50": 0}
    check(lambda text: money.round_whole(text.cast("decimal(38,2)")), "string", cases)


def test_rounded_quotient_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    cases = [(rng.randint(-2000, 2000) * 25, rng.randint(-1, 8)) for _ in range(300)]
    cases += [
        (10**11 - 1, 2 * 10**9),
        (-(10**11) - 1, 2 * 10**9),
        (10**20 + 50, 2**31 - 1),
    ]
    df = spark.createDataFrame(
        [(Decimal(cents) / 100, n) for cents, n in cases], "total decimal(38,2), n int"
    )
    expected = [
        math.floor(Fraction(cents, 100 * n) + Fraction(1, 2)) if n > 0 else None
        for cents, n in cases
    ]
    assert [
        row[0]
        for row in df.select(
            money.rounded_quotient(F.col("total"), F.col("n"))
        ).collect()
    ] == expected


def test_magnitude(check):
    cases = {
        "0.01": -2,
        "0.99": -1,
        "999.99": 2,
        "1000": 3,
        "999999999999999.99": 14,
        "0": None,
        "-4": None,
    }
    check(lambda text: money.magnitude(text.cast("decimal(18,2)")), "string", cases)


def test_format_money(check):
    check(
        money.format_money,
        "bigint",
        {999: "$999", 1234567: "$1,234,567", -123: "$-123", 0: "$0", None: None},
    )


def test_clean_name_normalizes_and_is_idempotent(check):
    cases = {
        "Oak High* ": "Oak High School",
        "Oak High School": "Oak High School",
        "Oak High, The": "Oak High, The",
        "* \tElm Mid*dle\x00": "Elm Middle School",
        "Elm Middle\xa0": "Elm Middle\xa0",
        "oak high": "oak high",
    }
    check(names.clean_name, "string", cases)
    check(lambda name: names.clean_name(names.clean_name(name)), "string", cases)


def test_display_name_replaces_only_first_slash(check):
    check(
        names.display_name,
        "string",
        {"A/B/C": "A B/C", "A\nB/C": "A\nB C", "/": " ", "A": "A"},
    )


def test_encode_uri_component(check):
    texts = ["O'Neil, J & Co", "".join(map(chr, range(128))), "é😀", "%21+%20"]
    check(
        names.encode_uri_component,
        "string",
        {text: quote(text, safe="!*'()") for text in texts},
    )


def test_trigrams_skip_generic_and_short_words(check):
    cases = {
        "Oaks High School of Oak": ["aks", "oak"],
        "K-8 Academy": [],
        "Crèche": ["che"],
    }
    check(
        names.trigrams,
        "string",
        {
            name: [int(trigram, 36) for trigram in trigrams]
            for name, trigrams in cases.items()
        },
    )


def test_parse_date_accepts_only_valid_iso_dates(check):
    invalid_cases = dict.fromkeys(
        ["2015-02-29", "2015-3-5", "3/5/2015", "2015-03-05 ", "0000-01-01", None]
    )
    check(
        dates.parse_date, "string", {"2016-02-29": date(2016, 2, 29), **invalid_cases}
    )


def test_weeks_start_on_monday(check):
    check(
        dates.week_start,
        "date",
        {date(2016, 1, 3): date(2015, 12, 28), date(2016, 1, 4): date(2016, 1, 4)},
    )
