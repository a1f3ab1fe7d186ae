"""Parsing helpers for delimited text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A 64-bit integer written in decimal.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A timestamp written as yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strip(s: Column) -> Column:
    """Remove leading and trailing white space, tabs, carriage returns and newlines."""
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def parse_decimal(s: Column) -> Column:
    """The number a decimal text spells, or null."""
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_long(s: Column) -> Column:
    """The 64-bit integer a decimal text spells, or null (also on overflow)."""
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("long"))


def parse_timestamp(s: Column) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' UTC time, or null when malformed or not a real date."""
    return F.when(s.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")))


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The first reason whose check fails, or null when all pass."""
    expr = None
    for ok, reason in reversed(checks):
        branch = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason))
        expr = branch if expr is None else branch.otherwise(expr)
    return expr
