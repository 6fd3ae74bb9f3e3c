"""Silver jobs: clean each raw feed into its silver table and publish it.

``silver(...)`` builds the silver rows lazily; ``publish_silver(...)`` replaces the table
folder (partitioned, schema-guarded where the job forbids schema changes, PII-tagged),
registers it in ``silver_db`` and returns the table read back from storage, which also cuts
the lineage for the jobs downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.functions.lineage import RunTs, source_file
from ledgerlake.operators.cleaning import (
    clean_accounts_standalone,
    clean_entity,
    with_pii_tags,
)
from ledgerlake.sources.catalog import (
    qualified,
    register_table,
    registered_schema,
    scan_table,
    table_location,
)
from ledgerlake.sources.feeds import read_declared_csv, read_feed
from ledgerlake.sources.storage import (
    new_version_root,
    read_table,
    refuse_schema_change,
    write_parquet,
    write_partitioned,
)
from ledgerlake.sources.states import write_state
from ledgerlake.specs import FEED_SCHEMAS, SPECS, STANDALONE_ACCOUNTS_SCHEMA, EntitySpec

SILVER_DB = "silver_db"


def silver(spark: SparkSession, source_dir: str, entity: str, run_ts: RunTs = None,
           dedup: str = "file", by_folder: bool = False) -> DataFrame:
    """Silver rows for ``entity`` (customers, accounts, loans, loan_payments, transactions), with
    ``by_folder`` ready to be written to its partition folders."""
    spec = SPECS[entity]
    return clean_entity(read_feed(spark, source_dir, spec.feed), spec, run_ts, dedup, by_folder=by_folder)


def _with_source(df: DataFrame) -> DataFrame:
    if "src_file" in df.columns:
        return df
    return df.withColumn("src_file", source_file())


def silver_from_table(spark: SparkSession, entity: str, bronze_table: str | None = None,
                      run_ts: RunTs = None, dedup: str = "file") -> DataFrame:
    """Silver rows from a registered bronze table (default ``bronze_db.bronze_<entity>``).

    A table over landed files without a ``src_file`` column takes each row's file path.
    """
    spec = SPECS[entity]
    df = _with_source(scan_table(spark, bronze_table or f"bronze_db.bronze_{entity}"))
    return clean_entity(df, spec, run_ts, dedup)


def silver_from_csv(spark: SparkSession, entity: str, csv_dir: str, run_ts: RunTs = None,
                    dedup: str = "file") -> DataFrame:
    """Silver rows from a CSV landing folder whose files carry the feed's declared header
    (without src_file); each row records the file it came from."""
    spec = SPECS[entity]
    declared = FEED_SCHEMAS[spec.feed]
    schema = T.StructType([f for f in declared.fields if f.name != "src_file"])
    return clean_entity(read_declared_csv(spark, csv_dir, schema), spec, run_ts, dedup)


def silver_path(root: str, spec: EntitySpec) -> str:
    return f"{root}/silver/{spec.entity}"


def publish_silver(df: DataFrame, spec: EntitySpec, root: str | None = None,
                   register: bool = True, database: str = SILVER_DB, by_folder: bool = False) -> DataFrame:
    """Replace the silver table of ``spec`` with ``df`` and return it read back.

    Without ``root`` the rows go to a new folder and become the table's current state once all are
    written. With ``root`` the folder below it is replaced, and an entry that points elsewhere stays.
    Customers and accounts refuse an overwrite that changes the stored schema; loans, payments and
    transactions may replace it. PII columns are tagged in the metadata. ``by_folder`` says that the rows
    of each partition folder lie in few tasks already.
    """
    spark = df.sparkSession
    name = f"{database}.{spec.silver_table}"
    out = with_pii_tags(df, spec.pii) if spec.pii else df
    if root is None:
        if not spec.schema_change_allowed:
            refuse_schema_change(name, registered_schema(spark, name), out, spec.partition_by)
        path = silver_path(new_version_root(spark), spec)
        write_state(out, name, path, spec.partition_by, register, by_folder)
        return read_table(spark, path, out.schema, spec.partition_by)
    path = silver_path(root, spec)
    write_partitioned(out, path, spec.partition_by,
                      allow_schema_change=spec.schema_change_allowed, by_folder=by_folder)
    if register and not register_table(spark, name, path) and (
            table_location(spark, name) == qualified(spark, path)):
        spark.catalog.refreshTable(name)  # its files changed
    return read_table(spark, path, out.schema, spec.partition_by)


def accounts_standalone(spark: SparkSession, bronze: DataFrame, out_path: str | None = None,
                        run_ts: RunTs = None) -> DataFrame:
    """The catalog-free account job: clean, then replace one unpartitioned Parquet folder
    when ``out_path`` is given."""
    df = clean_accounts_standalone(bronze, run_ts)
    if out_path is None:
        return df
    write_parquet(df, out_path)
    return spark.read.schema(df.schema).parquet(out_path)


def accounts_standalone_from_csv(spark: SparkSession, csv_dir: str, out_path: str,
                                 run_ts: RunTs = None) -> DataFrame:
    """The catalog-free account job over a CSV landing folder: the files must carry the
    declared six-column header in order (a header in another order fails the job), rows
    are cleaned and one unpartitioned Parquet folder is replaced."""
    bronze = read_declared_csv(spark, csv_dir, STANDALONE_ACCOUNTS_SCHEMA)
    return accounts_standalone(spark, bronze, out_path, run_ts)
