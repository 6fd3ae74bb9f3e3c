"""Lineage columns stamped on every silver row: run time, source file and row hash."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake._columns import as_column

RunTs = str | dt.datetime | None

# Logical run time the named jobs use unless the caller passes the real one.
DEFAULT_RUN_TS = "2026-02-01 00:00:00"


def ingestion_time(run_ts: RunTs = None) -> Column:
    """The run time of a job, one value for every row.

    ``None`` stamps the query's current time. A string ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` or a
    ``datetime`` is read as wall-clock time in the session time zone, so a rerun with the
    same run time reproduces the same rows and hashes.
    """
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, dt.datetime):
        run_ts = run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(run_ts))


def source_file() -> Column:
    """Full path of the file a row was read from (file sources only)."""
    return F.col("_metadata.file_path")


def landing_date(file_name: Column | str) -> Column:
    """The date after ``ingest_date=`` in a landing file's name; NULL where that is no real date."""
    return F.try_to_date(F.nullif(F.regexp_extract(
        as_column(file_name), r"ingest_date=(\d{4}-\d{2}-\d{2})(?!\d)", 1), F.lit("")), "yyyy-MM-dd")


def row_text(cols: Sequence[Column | str], encoding: str = "pipe") -> Column:
    """The text of a row's values that ``row_hash`` fingerprints."""
    if encoding == "pipe":
        return F.concat_ws("|", *[as_column(c).cast("string") for c in cols])
    if encoding == "json":
        return F.to_json(F.struct(*[as_column(c) for c in cols]))
    raise ValueError(f"unknown row hash encoding: {encoding!r}")


def row_hash(cols: Sequence[Column | str], encoding: str = "pipe") -> Column:
    """Lower-case hex SHA-256 fingerprint of a row's values.

    ``pipe``: the non-NULL values as text, in order, joined by ``|``. NULLs are skipped and
    ``|`` is not escaped, so ('a', NULL, 'b') and ('a', 'b', NULL) hash alike; this is the
    hash the silver tables carry.
    ``json``: a compact JSON object of the named columns with NULL-valued keys left out,
    so NULL placement changes the hash.
    """
    return F.sha2(row_text(cols, encoding), 256)
