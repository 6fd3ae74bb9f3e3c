"""Lakehouse jobs that write and register tables.

Layout under a root folder: ``silver/<entity>`` (partitioned Parquet), ``gold/<table>``,
``landing/alerts`` and ``outbox``. Silver tables are registered in ``silver_db`` as
``silver_<entity>``, raw feeds in ``bronze_db`` as ``bronze_<entity>`` and gold tables in
``gold_db``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.lineage import RunTs, landing_date
from ledgerlake.operators.cleaning import clean_entity
from ledgerlake.plans import gold
from ledgerlake.plans.silver import SILVER_DB, publish_silver, silver, silver_path
from ledgerlake.sources.catalog import (
    discover_tables,
    qualified,
    refresh_schema,
    register_table,
    registered_schema,
    table_location,
)
from ledgerlake.sources.feeds import feed_path, read_feed
from ledgerlake.sources.states import (
    expire_states,
    publish_state,
    table_states,
    undo_refresh,
    write_state,
)
from ledgerlake.sources.storage import (
    new_version_root,
    schema_differences,
    stored_schema,
    storage_order,
)
from ledgerlake.specs import ACCOUNTS, CUSTOMERS, SPECS

GOLD_DB = "gold_db"
BRONZE_DB = "bronze_db"
SILVER_ORDER = ("customers", "accounts", "loans", "loan_payments", "transactions")


def gold_path(root: str, table: str) -> str:
    return f"{root}/gold/{table}"


def publish_gold(df: DataFrame, table: str, root: str | None = None, database: str = GOLD_DB) -> DataFrame:
    """Write gold table ``table``, let its catalog entry show it and return it read back.

    Without ``root`` it goes to a new folder; with it, the folder below ``root`` is replaced, and
    readers of the table may see it half written."""
    spark, name = df.sparkSession, f"{database}.{table}"
    path = gold_path(root or new_version_root(spark), table)
    if root is None:
        write_state(df, name, path)
    else:
        df.write.mode("overwrite").parquet(path)
        publish_state(df, name, path)
    return spark.read.schema(df.schema).parquet(path)


def silver_table_name(entity: str) -> str:
    return f"{SILVER_DB}.{SPECS[entity].silver_table}"


def customer_360_from_catalog(spark: SparkSession, txn_attribution: str = "id") -> DataFrame:
    """Customer 360 over the registered silver tables (column pruning reaches their scans)."""
    t = {e: spark.table(silver_table_name(e)) for e in SILVER_ORDER}
    return gold.customer_360(t["customers"], t["loans"], t["loan_payments"], t["accounts"],
                             t["transactions"], txn_attribution)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count")


def _landed_by(df: DataFrame, cutoff: str | None) -> DataFrame:
    """Rows of landing files dated up to and including ``cutoff``; all rows without one."""
    return df if cutoff is None else df.where(landing_date("src_file") <= F.lit(cutoff).cast("date"))


def refresh_tables(spark: SparkSession, source_dir: str, root: str | None, run_ts: RunTs,
                   cutoff: str | None = None, lake: str = "") -> dict[str, DataFrame]:
    """Write all five silver tables, then both gold tables from them, with one run time.

    Returns the written tables by name. Every silver table is written and registered before gold
    starts; gold reads the folders just written, with only the columns it needs reaching the scans.
    ``cutoff`` leaves out files that landed later. ``lake`` is put before the databases' names, for a
    lakehouse beside the usual one.
    """
    written = {}
    for entity in SILVER_ORDER:
        spec = SPECS[entity]
        rows = clean_entity(_landed_by(read_feed(spark, source_dir, spec.feed), cutoff), spec, run_ts,
                            by_folder=True)
        written[spec.silver_table] = publish_silver(rows, spec, root, database=lake + SILVER_DB, by_folder=True)
    customers, accounts, loans, payments, txns = written.values()
    gold_tables = {"customer_360": gold.customer_360(customers, loans, payments, accounts, txns),
                   "loan_risk_scoring": gold.loan_risk_scoring(loans, payments, accounts)}
    for name, rows in gold_tables.items():
        written[name] = publish_gold(rows, name, root, lake + GOLD_DB)
    return written


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [_count(df, name) for name, df in tables.items()])


def lakehouse_refresh(spark: SparkSession, source_dir: str, root: str | None, run_ts: RunTs) -> DataFrame:
    """Refresh all silver and gold tables. Output: table_name and row_count of each written table."""
    return _counts(refresh_tables(spark, source_dir, root, run_ts))


def lake_tables(lake: str = "") -> dict[str, str]:
    """Catalog names of the tables of a lakehouse by their plain names."""
    silver_names = {SPECS[e].silver_table: f"{lake}{SILVER_DB}.{SPECS[e].silver_table}" for e in SILVER_ORDER}
    return silver_names | {t: f"{lake}{GOLD_DB}.{t}" for t in ("customer_360", "loan_risk_scoring")}


def _new_lake() -> str:
    return f"lake_{uuid.uuid4().hex}_"


def lakehouse_restore(spark: SparkSession, source_dir: str, run_ts: RunTs, cutoff: str) -> DataFrame:
    """Refresh a lakehouse of its own with the files landed up to ``cutoff``, then with all files, and
    undo the second refresh: every table shows its state before it again.

    Output: table_name, refreshed_rows after the second refresh and restored_rows after the undo.
    """
    lake = _new_lake()
    refresh_tables(spark, source_dir, None, run_ts, cutoff, lake)
    refreshed = _counts(refresh_tables(spark, source_dir, None, run_ts, lake=lake))
    for name in lake_tables(lake).values():
        undo_refresh(spark, name)
    restored = _counts({table: spark.table(name) for table, name in lake_tables(lake).items()})
    return (refreshed.withColumnRenamed("row_count", "refreshed_rows")
            .join(restored.withColumnRenamed("row_count", "restored_rows"), "table_name"))


STATE_SCHEMA = "table_name string, state_no int, row_count bigint, is_kept boolean"


def lakehouse_expiry(spark: SparkSession, source_dir: str, run_ts: RunTs, cutoffs: Sequence[str],
                     keep: int) -> DataFrame:
    """Refresh a lakehouse of its own once per cutoff and once with all files, then let all but the
    newest ``keep`` states of each table expire. Output: every state with its row count and whether it
    is kept. Nobody else reads these tables, so expired data is deleted at once."""
    lake, counts = _new_lake(), []
    for cutoff in [*sorted(cutoffs), None]:
        counts.append(_counts(refresh_tables(spark, source_dir, None, run_ts, cutoff, lake)).collect())
    for name in lake_tables(lake).values():
        expire_states(spark, name, keep, longest_read=0)
    kept = {table: len(table_states(spark, name)) for table, name in lake_tables(lake).items()}
    rows = [(r["table_name"], no, r["row_count"], no > len(counts) - kept[r["table_name"]])
            for no, refresh in enumerate(counts, 1) for r in refresh]
    return spark.createDataFrame(rows, STATE_SCHEMA)


def register_silver_accounts(spark: SparkSession, source_dir: str, root: str,
                             run_ts: RunTs, elsewhere: str = "refuse") -> DataFrame:
    """Write silver accounts, register the folder as silver_db.silver_accounts (an existing
    registration is left as it is) and report the rows of each partition written.

    A registration of another folder is an error, unless ``elsewhere`` is ``keep``."""
    rows = publish_silver(silver(spark, source_dir, "accounts", run_ts, by_folder=True), ACCOUNTS, root,
                          by_folder=True)
    if elsewhere != "keep":
        name = f"{SILVER_DB}.{ACCOUNTS.silver_table}"
        where = table_location(spark, name)
        if where != qualified(spark, silver_path(root, ACCOUNTS)):
            raise ValueError(f"{name} is registered at {where}, not at the folder just written "
                             f"under {root}; drop that registration to move the table")
        rows = spark.table(name)
    return (rows.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "row_count"))


def bronze_targets(source_dir: str) -> list[tuple[str, str, str, bool]]:
    return [(BRONZE_DB, f"bronze_{e}", feed_path(source_dir, SPECS[e].feed), False)
            for e in SILVER_ORDER]


def silver_targets(root: str) -> list[tuple[str, str, str, bool]]:
    return [(SILVER_DB, SPECS[e].silver_table, silver_path(root, SPECS[e]), True)
            for e in SILVER_ORDER]


def catalog_discovery(spark: SparkSession, source_dir: str, root: str | None, run_ts: RunTs
                      ) -> DataFrame:
    """Write the silver tables where missing (in the catalog or, with ``root``, in that folder),
    then register and describe the five bronze feeds and the five silver tables."""
    if root is None:
        for entity in SILVER_ORDER:
            if registered_schema(spark, silver_table_name(entity)) is None:
                publish_silver(silver(spark, source_dir, entity, run_ts, by_folder=True), SPECS[entity],
                               by_folder=True)
        registered = [(SILVER_DB, SPECS[e].silver_table, "", True) for e in SILVER_ORDER]
        return discover_tables(spark, bronze_targets(source_dir) + registered)
    for entity in SILVER_ORDER:
        spec = SPECS[entity]
        if stored_schema(spark, silver_path(root, spec)) is None:
            publish_silver(silver(spark, source_dir, entity, run_ts, by_folder=True), spec, root,
                           register=False, by_folder=True)
    return discover_tables(spark, bronze_targets(source_dir) + silver_targets(root))


def catalog_schema_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the bronze feeds where missing and bring each catalog schema up to date
    with the files now in its folder, reporting every difference."""
    targets = bronze_targets(source_dir)
    diffs = []
    for db, table, path, partitioned in targets:
        register_table(spark, f"{db}.{table}", path, "parquet", partitioned)
        diffs.append(refresh_schema(spark, f"{db}.{table}", path))
    return reduce(DataFrame.unionByName, diffs)


PII_SCHEMA = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField("is_pii", T.BooleanType())])


def pii_columns(df: DataFrame) -> DataFrame:
    """column_name and is_pii for every column, in table order, from column metadata."""
    spark = df.sparkSession
    rows = [(f.name, bool(f.metadata.get("pii", False))) for f in df.schema.fields]
    return spark.createDataFrame(rows, PII_SCHEMA)


def tag_pii(spark: SparkSession, source_dir: str, root: str | None, run_ts: RunTs) -> DataFrame:
    """Write silver customers with email, phone and dob marked as personal data, read the
    table back and list the marking stored with it."""
    back = publish_silver(silver(spark, source_dir, "customers", run_ts, by_folder=True), CUSTOMERS, root,
                          register=False, by_folder=True)
    return pii_columns(back)


GUARD_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("change", T.StringType()), T.StructField("allowed", T.BooleanType())])


def silver_schema_guard(spark: SparkSession, source_dir: str, root: str | None, run_ts: RunTs
                        ) -> DataFrame:
    """Compare each silver job's new output schema with its stored table: the registered one or,
    with ``root``, the one in that folder. Output: one row per difference with whether the job
    allows it. Nothing is written; ``publish_silver`` makes the same check and refuses."""
    rows = []
    for entity in SILVER_ORDER:
        spec = SPECS[entity]
        new = silver(spark, source_dir, entity, run_ts)
        old = (stored_schema(spark, silver_path(root, spec)) if root
               else registered_schema(spark, silver_table_name(entity)))
        if old is None:
            continue
        diffs = schema_differences(old, storage_order(new.schema, spec.partition_by))
        rows.extend((spec.silver_table, col, change, spec.schema_change_allowed)
                    for col, change, _, _ in diffs)
    return spark.createDataFrame(rows, GUARD_SCHEMA)
