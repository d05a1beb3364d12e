"""Strict parsers for delivered text fields, as JVM-side column expressions.

Each parser accepts exactly one textual form and yields null for anything else
(empty, null, junk, out of range), so a bad field never fails a load and never
turns into a wrong value. They stay inside whole-stage code generation: a regular
expression guards a ``try_`` conversion, which is safe under ANSI mode.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign and decimal digits (32-bit range is checked by the cast).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A double: optional sign, digits, optional fraction, optional exponent.
DOUBLE_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A date: year-month-day with one or two digit month and day and nothing after.
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Text to 32-bit integer, or null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """Text to double, or null."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_TEXT), c.try_cast("double"))


def parse_date(c: Column | str) -> Column:
    """``yyyy-M-d`` text naming a real calendar day to a date, or null."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-M-d"))


def normalise_title(c: Column | str) -> Column:
    """Trim, collapse inner white space to one space, and lower-case."""
    c = _col(c)
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def same_values(left: list[Column], right: list[Column]) -> Column:
    """Null-safe equality over several columns (null equals null)."""
    return reduce(lambda a, b: a & b, [lc.eqNullSafe(rc) for lc, rc in zip(left, right)])
