"""Parsing of rating lines and catalog lines, including damaged lines.

Every line below is made up for the test.
"""

import datetime as dt

import pytest

from starfit.operators.ingest import parse_catalog_lines, parse_rating_lines

KEY = ["line_no"]

RATING_CASES = [
    ("521::210::1.5::1230868696", None),
    ("  487::333::3::1170953005\r", None),
    ("7::8::4.50::0", None),
    ("", "blank"),
    ("   \r", "blank"),
    ("1\t2\t3.5\t1230868696", "field_count"),
    ("1::2::3.5", "field_count"),
    ("1::2::3.5::1230868696::x", "field_count"),
    ("userId::movieId::rating::timestamp", "not_a_number"),
    ("1::2::4,5::1230868696", "not_a_number"),
    ("1::2::four::1230868696", "not_a_number"),
    ("1::2::NaN::1230868696", "not_a_number"),
    ("1::2::::1230868696", "not_a_number"),
    ("u1::2::3.5::1230868696", "not_a_number"),
    ("1::2::.5::1230868696", "not_a_number"),
    ("1::2::7::1230868696", "out_of_range"),
    ("1::2::0::1230868696", "out_of_range"),
    ("1::2::-1::1230868696", "out_of_range"),
    ("1::2::3.5::1230868696000", "out_of_range"),
    ("9223372036854775808::2::3.5::1230868696", "out_of_range"),
    ("9223372036854775807::2::3.5::1230868696", None),
    ("1::2::3.5::1230868696\r\r", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, line) for i, (line, _) in enumerate(RATING_CASES)]
    df = spark.createDataFrame(rows, "line_no bigint, line string")
    return {r["line_no"]: r for r in parse_rating_lines(df, KEY).collect()}


@pytest.mark.parametrize("index", range(len(RATING_CASES)))
def test_rating_line_reason(parsed, index):
    assert parsed[index]["reason"] == RATING_CASES[index][1]


def test_valid_rating_line_fields(parsed):
    row = parsed[0]
    assert (row["user_id"], row["movie_id"], row["rating"]) == (521, 210, 1.5)
    assert row["rated_at"] == dt.datetime(2009, 1, 2, 3, 58, 16)
    assert parsed[2]["rating"] == 4.5
    assert parsed[2]["rated_at"] == dt.datetime(1970, 1, 1)


def test_rejected_lines_have_no_fields(parsed):
    for index, (_, reason) in enumerate(RATING_CASES):
        if reason is not None:
            assert parsed[index]["user_id"] is None and parsed[index]["rated_at"] is None


CATALOG_CASES = [
    ("1::Plain (1995)::A|B", (1, "Plain (1995)", "A|B")),
    ('2::"Quoted" Start: x (1999)::C', (2, '"Quoted" Start: x (1999)', "C")),
    ("3::Extra::D::E", (3, "Extra", "D::E")),
    ("4::Short", (4, "Short", "")),
    ("5::::F", (5, "", "F")),
    ("﻿6::Marked::G\r", (6, "Marked", "G")),
    ("  7 ::  Spaced Title ::H", (7, "  Spaced Title ", "H")),
    ("m123::Bad id::A", (None, "Bad id", "A")),
    ("", (None, "", "")),
    ("8", (8, "", "")),
]


def test_catalog_lines(spark):
    rows = [(i, line) for i, (line, _) in enumerate(CATALOG_CASES)]
    df = spark.createDataFrame(rows, "line_no bigint, line string")
    got = {r["line_no"]: (r["movie_id"], r["title"], r["genres"])
           for r in parse_catalog_lines(df, KEY).collect()}
    for index, (_, expected) in enumerate(CATALOG_CASES):
        assert got[index] == expected
