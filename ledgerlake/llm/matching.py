"""Where a regular expression matches in a text, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _around(text: Column, pattern: str) -> tuple[Column, Column]:
    """The text between the leftmost non-overlapping matches, and the matches."""
    return F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def spans(text: Column, pattern: str) -> Column:
    """array<struct<start, end>> of the matches, in characters, end exclusive. The pattern mustn't
    match an empty string."""
    between, found = _around(text, pattern)
    steps = F.zip_with(F.slice(between, 1, F.size(found)), found,
                       lambda b, m: F.struct(F.length(b).alias("skip"), F.length(m).alias("take")))
    kind = "struct<at:int,spans:array<struct<start:int,end:int>>>"
    return F.aggregate(
        steps, F.struct(F.lit(0), F.array()).cast(kind),
        lambda done, x: F.struct(
            (done["at"] + x["skip"] + x["take"]).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + x["skip"]).alias("start"),
                (done["at"] + x["skip"] + x["take"]).alias("end")))).alias("spans")).cast(kind),
        lambda done: done["spans"])


def replaced(text: Column, pattern: str, replace: Callable[[Column], Column]) -> Column:
    """The text with every match replaced by what ``replace`` makes of it."""
    between, found = _around(text, pattern)
    return F.array_join(F.zip_with(between, F.transform(found, replace),
                                   lambda b, m: F.concat(b, F.coalesce(m, F.lit("")))), "")
