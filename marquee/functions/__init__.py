"""Column expressions shared by the jobs."""

from marquee.functions.parse import (normalise_title, parse_date, parse_double, parse_int,
                                     same_values)

__all__ = ["normalise_title", "parse_date", "parse_double", "parse_int", "same_values"]
