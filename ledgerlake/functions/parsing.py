"""Parsing rules for the raw text columns of the bank feeds.

Spark 4 runs with ANSI mode on, where ``to_date`` and ``cast`` raise on dirty input; the
rules here use ``try_*`` functions behind a regular-expression guard instead, so a bad
value becomes NULL and the row can be judged by the cleaning step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake._columns import as_column

# Exact ISO calendar date text: four-digit year, two-digit month and day, hyphens.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A plain decimal number: optional sign, digits with an optional point and fraction (or a
# point and fraction), optional exponent. Surrounding blanks are stripped before matching.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_BLANKS = r"^[ \t]+|[ \t]+$"


def parse_date(col: Column | str) -> Column:
    """DATE from exact ``yyyy-MM-dd`` text naming a real calendar day, else NULL.

    Blanks around the value, a time part, slashes, one-digit fields and impossible days
    such as 1990-02-30 all give NULL; 2024-02-29 parses.
    """
    c = as_column(col)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_percent(col: Column | str) -> Column:
    """DOUBLE from a percentage text, kept in percent units.

    Every ``%`` is removed and the rest must be a decimal number (blanks around it allowed):
    ``'5.5%'`` gives 5.5, ``' 7 %'`` 7.0, ``'1%2'`` 12.0; ``'5,5%'``, ``'abc'`` and ``'%'``
    give NULL. Spark's own cast would also accept ``'7d'``, ``'Infinity'`` or hexadecimal
    text, which the guard rejects.
    """
    stripped = F.regexp_replace(F.regexp_replace(as_column(col), "%", ""), _EDGE_BLANKS, "")
    return F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("double"))


def null_sentinel(col: Column | str, value: str) -> Column:
    """NULL where the text equals a sentinel such as ``9999-99-99`` or ``N/A``."""
    return F.nullif(as_column(col), F.lit(value))


def date_parts(col: Column | str, parts: dict[str, str]) -> dict[str, Column]:
    """Calendar parts of a date for partition columns, e.g. ``{"year": "year"}``."""
    c = as_column(col)
    fns = {"year": F.year, "month": F.month}
    return {name: fns[part](c) for name, part in parts.items()}


def duration_years(start: Column | str, end: Column | str) -> Column:
    """Days from start to end divided by 365, truncated toward zero.

    Leap days are ignored, the result may be negative and is NULL without an end date.
    """
    return (F.datediff(as_column(end), as_column(start)) / F.lit(365)).cast("int")


def status_flag(col: Column | str, value: str) -> Column:
    """1 when the text equals ``value`` exactly (case-sensitive), else 0, NULL included."""
    return F.when(as_column(col) == F.lit(value), F.lit(1)).otherwise(F.lit(0))
