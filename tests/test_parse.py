"""Strict parsing of delivered text fields."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.functions.parse import normalise_title, parse_date, parse_double, parse_int

INTS = [("42", 42), ("+7", 7), ("-3", -3), ("007", 7), ("2147483647", 2147483647),
        ("2147483648", None), (" 42", None), ("42 ", None), ("42a", None), ("n/a", None),
        ("", None), (None, None), ("91 min", None), ("4.0", None)]
DOUBLES = [("1.5", 1.5), ("1.009e+08", 1.009e8), ("-1", -1.0), ("+2.50", 2.5), ("3E2", 300.0),
           ("7,5", None), ("$1,234,000", None), ("1,5M", None), ("n/a", None), (".5", None),
           ("5.", None), ("", None), (None, None), ("NaN", None), ("Infinity", None)]
DATES = [("2020-01-02", dt.date(2020, 1, 2)), ("2018-7-10", dt.date(2018, 7, 10)),
         ("2020-02-29", dt.date(2020, 2, 29)), ("2021-02-29", None), ("2020-02-30", None),
         ("10/22/2016", None), ("2006-01-12T00:00:00", None), ("2020-01-02 10:00", None),
         ("", None), (None, None)]


def _run(spark, fn, cases, dtype):
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    return [r[0] for r in df.select(fn("s")).collect()], [e for _, e in cases]


@pytest.mark.parametrize("fn,cases", [(parse_int, INTS), (parse_double, DOUBLES),
                                      (parse_date, DATES)])
def test_parsers(spark, fn, cases):
    got, expected = _run(spark, fn, cases, None)
    assert got == expected


def test_normalise_title(spark):
    cases = [("  The  Lost\tKingdom ", "the lost kingdom"), ("Noël", "noël"),
             ("ÉCOLE", "école"), ("A", "a")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    assert [r[0] for r in df.select(normalise_title("s")).collect()] == [e for _, e in cases]


def test_a_final_line_break_makes_text_invalid(spark):
    row = spark.createDataFrame([("42\n",)], "t string").select(parse_int("t").alias("i"), parse_double("t").alias("d")).first()
    assert row.i is None and row.d is None
