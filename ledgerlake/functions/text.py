"""Splitting landed text files into lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake._columns import as_column

# Line ends recognised when a text body is split into lines: CR LF, LF, CR, and the other
# Unicode line separators (VT, FF, FS, GS, RS, NEL, LINE SEPARATOR, PARAGRAPH SEPARATOR).
LINE_END = "\\r\\n|[\\n\\r\\u000B\\u000C\\u001C\\u001D\\u001E\\u0085\\u2028\\u2029]"


def split_lines(body: Column | str) -> Column:
    """ARRAY of the lines of a text, without their line ends.

    A final line end adds no empty line and an empty text has no lines; the text is kept
    byte for byte otherwise.
    """
    b = as_column(body)
    parts = F.split(b, LINE_END, -1)
    return (
        F.when(b == F.lit(""), F.array().cast("array<string>"))
        .when(b.rlike(f"({LINE_END})\\z"), F.slice(parts, F.lit(1), F.size(parts) - 1))
        .otherwise(parts)
    )
