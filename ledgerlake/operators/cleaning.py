"""The silver cleaning recipe, driven by an ``EntitySpec``.

parse -> fill -> require -> stamp lineage -> hash -> deduplicate -> derive partitions.

Deduplication moves every row once, dealt by its text, so a hot account or customer is spread
over many tasks instead of landing on one. Rows are fingerprinted where they arrive: the
fingerprint would double what is moved. Rows meant for a partitioned table are dealt so that those
of one folder lie together, and are written from there without being moved again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.lineage import RunTs, ingestion_time, row_hash, row_text
from ledgerlake.functions.parsing import date_parts, parse_date, parse_percent
from ledgerlake.specs import EntitySpec

DEDUP_MODES = ("file", "content", "latest")

# Feed bytes whose rows one task deduplicates: some 250,000 transactions. They are sorted twice, to find
# copies and to write them by folder, which takes 200 MB; more would spill where executors are small.
TASK_BYTES = 4 << 20


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with a per-column constant.

    Empty strings are values and stay.
    """
    return df.fillna(dict(defaults)) if defaults else df


def require_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL (or NaN)."""
    return df.dropna(subset=list(cols)) if cols else df


def complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL in any column."""
    return df.dropna()


def parse_columns(df: DataFrame, spec: EntitySpec) -> DataFrame:
    exprs: dict[str, Column] = {c: parse_date(c) for c in spec.dates}
    exprs.update({c: parse_percent(c) for c in spec.percents})
    return df.withColumns(exprs)


def keep_once(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``; which of several differing rows survives is open."""
    return df.dropDuplicates(list(keys))


def keep_greatest(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order_cols`` (compared in order), and among rows equal
    there the one greatest in its other columns.

    Runs as ``max`` in an aggregate that combines map-side, so a key that holds a large share of
    rows reaches the shuffle as one row per input partition. Each value is moved once: the order
    columns stand first in the row that is compared, and the keys are not part of it.
    """
    values = [c for c in dict.fromkeys([*order_cols, *df.columns]) if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.max(F.struct(*[F.col(f"`{c}`") for c in values])).alias("_kept"))
            .select(*[F.col(c) if c in keys else F.col("_kept")[c].alias(c) for c in df.columns]))


def stamped_rows(bronze: DataFrame, spec: EntitySpec, run_ts: RunTs = None,
                 source_col: str = "src_file") -> DataFrame:
    """Every feed row parsed, filled and stamped with lineage, before the required-value filter,
    the fingerprint and deduplication."""
    business = list(spec.business_columns)
    df = bronze.select(*business, F.col(source_col).alias("bronze_file_name"))
    df = fill_defaults(parse_columns(df, spec), spec.fills)
    return (df.withColumn(spec.ingestion_column, ingestion_time(run_ts))
            .select(*business, spec.ingestion_column, "bronze_file_name"))


def _folder(text: Column, hashed: Sequence[str], spec: EntitySpec) -> Column:
    """A number for the partition folder of a row, read off its text, so that rows of equal text have
    equal numbers. A ``|`` inside a value can give another folder's number: that costs one more file."""
    def value(col: str) -> Column:
        return F.substring_index(F.substring_index(text, "|", hashed.index(col) + 1), "|", -1)

    derived = [name for name, _, _ in spec.partitions]
    dates = {col: 7 if part == "month" else 4 for _, col, part in spec.partitions}  # of yyyy-MM-dd
    return F.hash(*[value(c) for c in spec.partition_by if c not in derived],
                  *[F.left(value(c), F.lit(n)) for c, n in dates.items()])


def _tasks(rows: DataFrame) -> list[int]:
    """How many tasks the rows are dealt to, by the size of their feed; nothing where that is unknown."""
    size = int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return [max(size // TASK_BYTES, min(size >> 20, cores)) + 1] if size < 1 << 50 else []


def _deal(rows: DataFrame, hashed: Sequence[str], spec: EntitySpec, encoding: str, by_folder: bool
          ) -> tuple[DataFrame, list[str]]:
    """Rows moved so that those of equal text lie in one task, and the columns they were dealt by, which
    are made again where rows arrive.

    A stream moves its rows to the state of their keys by itself."""
    if rows.isStreaming:
        return rows, []
    text = row_text(hashed, encoding)
    by = {"_text": F.hash(text)}
    if by_folder:
        by = {"_folder": _folder(text, hashed, spec)} | by
    move = rows.repartitionByRange if by_folder else rows.repartition
    return move(*_tasks(rows), *by.values()).withColumns(by), list(by)


def missing_required(spec: EntitySpec) -> Column:
    """True where a required column is NULL after parsing (required columns are text or
    dates, so this matches the rows ``require_values`` drops)."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.required])


def clean_entity(bronze: DataFrame, spec: EntitySpec, run_ts: RunTs = None,
                 dedup: str = "file", source_col: str = "src_file",
                 hash_encoding: str = "pipe", by_folder: bool = False) -> DataFrame:
    """Silver rows of one entity from its raw feed.

    ``dedup`` chooses how copies collapse:

    * ``file`` - row_hash covers every column, lineage included; rows equal in the business
      key and row_hash appear once. Copies from one file collapse; copies from other files
      and changed records stay.
    * ``content`` - row_hash covers only the business columns, so it is the same in every
      run; rows equal in key and row_hash appear once, keeping the greatest file name.
    * ``latest`` - one row per entity id, taken from the greatest (most recently landed)
      file name; among differing rows of that file, the one with the greatest row_hash.

    ``hash_encoding="json"`` fingerprints a JSON rendering instead of the pipe-join, so
    rows whose values differ only in where a NULL or a ``|`` falls no longer hash alike.

    ``by_folder`` leaves the rows of each partition folder in few tasks, ready to be written. It reads
    the feed once more to find even shares, and does nothing for ``latest``.
    """
    if dedup not in DEDUP_MODES:
        raise ValueError(f"dedup must be one of {DEDUP_MODES}")
    df = require_values(stamped_rows(bronze, spec, run_ts, source_col), spec.required)
    hashed = list(spec.business_columns) if dedup == "content" else df.columns
    columns = [*df.columns, "row_hash"]
    if dedup == "latest":
        df = df.withColumn("row_hash", row_hash(hashed, hash_encoding))
        df = keep_greatest(df, [spec.entity_id], ["bronze_file_name", "row_hash"])
    else:
        df, dealt_by = _deal(df, hashed, spec, hash_encoding, by_folder)
        df = df.withColumn("row_hash", row_hash(hashed, hash_encoding))
        keys = [*dealt_by, spec.key, "row_hash"]
        df = keep_once(df, keys) if dedup == "file" else keep_greatest(df, keys, ["bronze_file_name"])
        df = df.select(*columns)
    parts: dict[str, Column] = {}
    for name, date_col, part in spec.partitions:
        parts.update(date_parts(date_col, {name: part}))
    return df.withColumns(parts) if parts else df


def clean_accounts_standalone(bronze: DataFrame, run_ts: RunTs = None,
                              source_col: str = "src_file") -> DataFrame:
    """Account cleaning of the catalog-free job.

    Drops rows without account_id or customer_id first, then parses open_date (which may
    stay NULL) and fills account_type, status and balance. Columns follow the job's declared
    order (balance before open_date); the stamp is bronze_ingestion_time and the output is
    unpartitioned.
    """
    cols = ["account_id", "customer_id", "account_type", "balance", "open_date", "status"]
    df = bronze.select(*cols, F.col(source_col).alias("bronze_file_name"))
    df = require_values(df, ["account_id", "customer_id"])
    df = df.withColumn("open_date", parse_date("open_date"))
    df = fill_defaults(df, {"account_type": "Unknown", "status": "active", "balance": 0.0})
    lineage = cols + ["bronze_ingestion_time", "bronze_file_name"]
    df = df.withColumn("bronze_ingestion_time", ingestion_time(run_ts)).select(*lineage)
    df = df.withColumn("row_hash", row_hash(lineage))
    return keep_once(df, ["account_id", "row_hash"])


def with_pii_tags(df: DataFrame, pii_columns: Sequence[str]) -> DataFrame:
    """Mark personal-data columns in the column metadata (``{"pii": true}``), others false.

    Values are not changed; the marking is stored with the schema of a written Parquet table
    and returns with it on read.
    """
    out = df
    for f in df.schema.fields:
        meta = dict(f.metadata)
        meta["pii"] = f.name in pii_columns
        out = out.withMetadata(f.name, meta)
    return out
