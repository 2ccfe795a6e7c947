"""Tests for parsing and cleaning individual fields. The malformed inputs are synthetic."""

import math
import re
from contextlib import suppress
from datetime import date, datetime
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col

from trackform.functions import fields, identifiers, text
from trackform.operators.dates import infer_and_parse_dates
from trackform.sources.tables import create_small_dataframe

CASES = {
    fields.race_date: {
        "05-Jan-2023": date(2023, 1, 5),
        "\xa05-JAN-2023\t": date(2023, 1, 5),
        "2024-02-29": date(2024, 2, 29),
        "31-Feb-2023": None,
        "2023-1-5": None,
        "2023-01-05 18:00": None,
        "05-Jan-23": None,
    },
    fields.place: {
        "1.": 1,
        "1.0": 1,
        "8.": 6,
        "10.": 6,
        "0": 6,
        "-1": 6,
        "1.5": None,
        "1st": None,
    },
    fields.legacy_place: {"1.0": 1, "10.": 1, "0": None, "1.5": 6, "-1": 6, "-": None},
    fields.trap: {"Trap 3": 3, "trap_03.gif": 3, "vacant": None, "9" * 11: None},
    fields.prize: {
        "€1,250": 1250,
        "\x80 65": 65,
        "£1,2.5": 12.5,
        "$1 000": None,
        "€": None,
    },
    fields.dog_grade: {
        " a5\xa0": "A5",
        "none": None,
        " NaN": None,
        " ": None,
        "é": "É",
    },
    fields.distance: {
        "Race 12 - 2023 Derby 550": 2023,
        "Cup 12345": 1234,
        "Race 12": None,
    },
    fields.race_number: {"The Race\xa0 07": 7, "race 1": None, "Race1 Race 2": 2},
    fields.race_grade: {
        "(Grade : a5 /6 )": "a5 /6",
        "(Grade: )": "",
        "(Grade:) (Grade:B)": "B",
    },
    text.leading_number: {
        "-.30 Slow": -0.3,
        " +.1\xa0Fast": 0.1,
        "-.30Slow": None,
        "Slow": None,
    },
    identifiers.race_day: {"2018-11-25_A_B_10": date(2018, 11, 25), "nan_A_1": None},
}


def parse_all(spark, parse, texts):
    df = create_small_dataframe(
        spark, [(value,) for value in texts], "text string"
    ).repartition(2)
    return dict(df.select("text", parse(col("text"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_cast_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
def test_parses_known_values(spark, parse, any_cast_mode):
    expected = {**CASES[parse], None: None, "": None}
    assert parse_all(spark, parse, expected) == expected


def test_number_parses_all_and_only_finite_decimals(spark):
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in product("019.e-+dx /\x1f", repeat=n)
    ]
    texts += [
        "1e999",
        "1e-999",
        "0x1p1",
        "1_000",
        "nan",
        "Infinity",
        "١٢",
        "1١2",
        "1\n",
    ]

    def parse_reference(value):
        if re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", value.strip(" \n"), re.ASCII
        ):
            return float(value) if math.isfinite(float(value)) else None
        return None

    assert parse_all(spark, text.number, texts) == {
        value: parse_reference(value) for value in texts
    }


def test_date_with_two_mutated_characters_parses_only_if_valid(spark):
    texts = set()
    for positions in combinations(range(11), 2):
        for chars in product("039 -+T\0é", repeat=2):
            replacements = dict(zip(positions, chars, strict=True))
            texts.add(
                "".join(replacements.get(*item) for item in enumerate("20-Feb-2000"))
            )

    def parse_reference(value):
        with suppress(ValueError):
            return datetime.strptime(value.strip(" "), "%d-%b-%Y").date()

    assert parse_all(spark, fields.race_date, texts) == {
        value: parse_reference(value) for value in texts
    }


def test_parses_very_long_race_names_without_truncation(spark):
    name = "word " * 50_000 + "Race 4 525 (Grade : " + "A " * 50_000 + ")"
    assert parse_all(spark, fields.race_grade, [name])[name] == ("A " * 50_000).strip()
    assert parse_all(spark, fields.race_number, [name])[name] == 4


@pytest.mark.parametrize(
    "expected",
    [
        {"07/08/2022": date(2022, 8, 7), "25/08/2022": date(2022, 8, 25), "TBC": None},
        {
            "07/08/2022": date(2022, 7, 8),
            "8/25/2022": date(2022, 8, 25),
            "14-Mar": None,
        },
        {"20220807": date(2022, 8, 7), "2022/8/9 19:45": date(2022, 8, 9), None: None},
        {
            "7 August 2022": date(2022, 8, 7),
            "Aug 9, 2022": date(2022, 8, 9),
            "31.02.22": None,
        },
        {"no date at all": None},
    ],
    ids=["day first", "month first", "year first", "month names", "none"],
)
def test_infers_date_format_from_whole_column(spark, expected):
    df = create_small_dataframe(
        spark, [(value,) for value in expected], "race_date string"
    )
    assert dict(infer_and_parse_dates(df).drop("date_layout").collect()) == expected
