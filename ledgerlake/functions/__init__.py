"""Column expressions shared by the jobs; all are built-in Spark SQL functions."""

from ledgerlake.functions.lineage import ingestion_time, row_hash, source_file
from ledgerlake.functions.parsing import (
    date_parts,
    duration_years,
    null_sentinel,
    parse_date,
    parse_percent,
    status_flag,
)
from ledgerlake.functions.text import split_lines

__all__ = [
    "date_parts", "duration_years", "ingestion_time", "null_sentinel", "parse_date",
    "parse_percent", "row_hash", "source_file", "split_lines", "status_flag",
]
