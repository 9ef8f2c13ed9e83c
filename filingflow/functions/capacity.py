"""Capacity text such as ``'100 Mbps'``, ``'1.5 Gbps'`` or ``'Unlimited'``, split into parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingflow.functions._util import as_col

# First run of ASCII digits, an optional '.', then any further digits.
FIRST_NUMBER_PATTERN = r"[0-9]+\.?[0-9]*"
# First run of characters that are not ASCII digits (spaces of any kind included).
FIRST_NON_DIGITS_PATTERN = r"[^0-9]+"

# Unit factors to megabits per second, keyed by lower-case unit.
MBPS_PER_UNIT = {"kbps": 0.001, "mbps": 1.0, "gbps": 1000.0}


def first_number(c: Column | str) -> Column:
    """First unsigned number with optional fraction, as text; ``''`` without digits, NULL for NULL."""
    return F.regexp_extract(as_col(c), FIRST_NUMBER_PATTERN, 0)


def first_non_digits(c: Column | str) -> Column:
    """First run of non-digit characters, as text (the unit the value was written with).

    ``'100 Mbps'`` gives ``' Mbps'``, ``'1.5 Gbps'`` gives ``'.'`` and ``'1,000 Mbps'`` gives ``','``:
    the split is positional and keeps whatever character follows the first number.
    """
    return F.regexp_extract(as_col(c), FIRST_NON_DIGITS_PATTERN, 0)


def split_capacity(c: Column | str) -> tuple[Column, Column]:
    """(value, unit) texts of one capacity column, without converting units."""
    return first_number(c), first_non_digits(c)


def _trim_all_space(c: Column) -> Column:
    # White space of any kind at both ends, no-break spaces included.
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def suffix_digits(c: Column | str) -> Column:
    """Leading decimal number of trimmed capacity text, commas between digits removed, as text."""
    trimmed = _trim_all_space(as_col(c))
    text = F.regexp_extract(trimmed, r"^([0-9]+(?:,[0-9]+)*(?:\.[0-9]*)?)", 1)
    return F.nullif(F.regexp_replace(text, ",", ""), F.lit(""))


def suffix_number(c: Column | str) -> Column:
    """Leading decimal number of trimmed capacity text, commas between digits removed, as double."""
    return suffix_digits(c).try_cast("double")


def suffix_unit(c: Column | str) -> Column:
    """Trailing letters of trimmed capacity text (``'Gbps'`` of ``'10Gbps'``), NULL if none."""
    trimmed = _trim_all_space(as_col(c))
    return F.nullif(F.regexp_extract(trimmed, r"(\p{L}+)$", 1), F.lit(""))


def to_mbps(number: Column, unit: Column) -> Column:
    """Number scaled to megabits per second for kbps, mbps or gbps in any case, else NULL."""
    factor = F.lit(None).cast("double")
    lowered = F.lower(unit)
    for name, scale in MBPS_PER_UNIT.items():
        factor = F.when(lowered == F.lit(name), F.lit(scale)).otherwise(factor)
    return number * factor


def exact_kbps(c: Column | str) -> Column:
    """Capacity text in kilobits per second as an exact decimal, read as ``to_mbps`` of its number and unit.

    Numbers count with up to 21 digits before and 9 after the point.
    """
    number = suffix_digits(c).try_cast("decimal(30,9)")
    factor = F.lit(None).cast("decimal(7,0)")
    for name, scale in MBPS_PER_UNIT.items():
        factor = F.when(F.lower(suffix_unit(c)) == F.lit(name), F.lit(round(scale * 1000)).cast("decimal(7,0)")).otherwise(factor)
    return number * factor
