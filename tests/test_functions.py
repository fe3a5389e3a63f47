"""Tests for row-level column expressions."""

import sys

import pytest
import regex
from pyspark.sql import functions as F

from rentlens.functions import text
from rentlens.functions.floors import parse_floors
from rentlens.functions.literals import create_literal_df


@pytest.fixture
def applied(spark):
    """Return a helper that maps each input string to the result of an expression on ``text``."""

    def evaluate(expr, texts):
        df = create_literal_df(spark, [[value] for value in texts], "text string")
        return dict(df.select("text", expr).collect())

    return evaluate


def test_whitespace_matches_unicode_property():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert sorted(text.WHITESPACE) == regex.findall(r"\p{White_Space}", all_chars)


def test_strips_only_leading_and_trailing_whitespace(applied):
    expected = {
        "\tMill Road\n": "Mill Road",
        "Mill  Road\N{NO-BREAK SPACE}": "Mill  Road",
        "\N{IDEOGRAPHIC SPACE}é": "é",
        "\N{ZERO WIDTH SPACE}x": "\N{ZERO WIDTH SPACE}x",
        "~tilde~ ": "~tilde~",
        "x": "x",
        " ": "",
        "": "",
        None: None,
    }
    assert applied(text.strip_whitespace("text"), expected) == expected


def test_normalises_locality_spellings(applied):
    expected = {
        " MILL--Road, 2nd ": "mill road 2nd",
        "Café_Lane": "caf lane",
        "\N{DEVANAGARI LETTER KA}": "",
        None: None,
    }
    assert applied(text.normalise_locality("text"), expected) == expected


def test_capitalises_only_lowercase_names(applied):
    names = ["old-town 2nd stage", "école d'été", "mG road", "12", ""]
    expected = {name: name.title() if name.islower() else name for name in names}
    assert applied(text.capitalise_if_lower(F.col("text")), names) == expected


def test_parses_floor_text(spark):
    expected = {
        "3 out of 5": (3, 5, False),
        "\tGround out of 2 ": (0, 2, False),
        "Upper Basement out of 4": (-1, 4, False),
        "Lower Basement": (-2, None, False),
        "7 out of 5": (7, 7, True),
        "+1.5  out of  2": (1.5, 2, False),
        "ground out of 2": (None, 2, False),
        "1 out of 2 out of 3": (1, None, False),
        "1e1 out of NaN": (None, None, False),
        "": (None, None, False),
        None: (None, None, False),
    }
    floors = parse_floors(
        create_literal_df(spark, zip(expected), "floor_text string")
    ).collect()
    assert {row.floor_text: row[1:] for row in floors} == expected
