"""Registering lakehouse folders as catalog tables and keeping their schemas current."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.sources.footers import MIXED, merged_schema
from ledgerlake.sources.storage import schema_differences

#: Changing an entry takes several statements; jobs that share a session take turns.
ENTRIES = RLock()

COLUMN_SCHEMA = T.StructType([
    T.StructField("database", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("is_partition", T.BooleanType()),
])

CHANGE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("change", T.StringType()),
    T.StructField("old_type", T.StringType()),
    T.StructField("new_type", T.StringType()),
])


def quoted(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A registered table by catalog name, e.g. ``silver_db.silver_loans``."""
    return spark.table(name)


def _folder_session(spark: SparkSession) -> SparkSession:
    """A session on the same catalog whose new tables find their partitions by folder."""
    session = spark.newSession()
    session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    return session


def declare_entry(spark: SparkSession, name: str, path: str, schema: T.StructType,
                  partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """A catalog entry with exactly these columns, whatever the files hold.

    Partitions are found by their folders whenever the table is read, not listed in the catalog: such an
    entry shows all rows from the start, and needs no upkeep as folders come and go.
    """
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}"
                        + (" COMMENT 'personal data'" if f.metadata.get("pii") else "") for f in schema.fields)
    by = f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})" if partition_by else ""
    _folder_session(spark).sql(
        f"CREATE TABLE {quoted(name)} ({columns}) USING {fmt} {by} LOCATION {sql_string(path)}")


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   partitioned: bool = False) -> bool:
    """Register existing data at ``path`` as table ``name`` (``db.table``), all partitions included.

    Creates the database if missing. Does nothing if the table already exists; returns
    whether it was created. Partition folders are found with or without ``partitioned``.
    """
    with ENTRIES:
        if "." in name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name.split('.')[0])}")
        if spark.catalog.tableExists(name):
            return False
        _folder_session(spark).sql(f"CREATE TABLE {quoted(name)} USING {fmt} LOCATION {sql_string(path)}")
        return True


def registered_schema(spark: SparkSession, name: str) -> T.StructType | None:
    """Schema of a registered table, or None where there is no such table."""
    with ENTRIES:
        return spark.table(name).schema if spark.catalog.tableExists(name) else None


def qualified(spark: SparkSession, path: str) -> str:
    """A path in the fully qualified form the catalog stores (scheme included)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a registered table, or None for a table without one."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)}").collect():
        if row[0] == "Location":
            return row[1].rstrip("/")
    return None


def table_columns(spark: SparkSession, name: str) -> list[tuple[str, str, str, str, bool]]:
    db, table = name.split(".") if "." in name else ("default", name)
    return [(db, table, c.name, c.dataType, bool(c.isPartition))
            for c in spark.catalog.listColumns(name)]


def discover_tables(spark: SparkSession, targets: Iterable[tuple[str, str, str, bool]],
                    fmt: str = "parquet") -> DataFrame:
    """Register one table per folder and describe what was registered.

    ``targets`` holds (database, table, path, partitioned). The schema and partition
    columns of each table are inferred from its files. Existing registrations stay in
    place. Output: database, table_name, column_name, data_type, is_partition.
    """
    rows = []
    for db, table, path, partitioned in targets:
        name = f"{db}.{table}"
        with ENTRIES:
            register_table(spark, name, path, fmt, partitioned)
            rows.extend(table_columns(spark, name))
    return spark.createDataFrame(rows, COLUMN_SCHEMA)


def refresh_schema(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Compare table ``name`` with the data now at ``path`` and bring the catalog up to date.

    Columns are compared by name, case-sensitive. Added columns are appended to the catalog
    entry; a type change re-registers the table over the same folder (the table is external,
    so no data is touched); removed columns are reported and stay in the entry, where they
    read as NULL. Files that disagree on a column's type count as a change to the type that
    holds both; where Spark can't read them as one type, that is reported as a change to string and
    the entry stays as it is, since a new one could not be read. Output: table_name, column_name, change, old_type, new_type; empty when
    nothing changed.
    """
    stored = spark.table(name).schema
    current = merged_schema(spark, path) if fmt == "parquet" else spark.read.format(fmt).load(path).schema
    diffs = [d for d in schema_differences(stored, current) if d[1] != "moved"]
    table = name.split(".")[-1]
    added = [(c, new) for c, change, _, new in diffs if change == "added" and not current[c].metadata.get(MIXED)]
    changed = [c for c, change, _, _ in diffs if change == "type_changed"]
    if changed and not any(current[c].metadata.get(MIXED) for c in changed):
        partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
        removed = [stored[c] for c, change, _, _ in diffs if change == "removed"]
        fields = [f for f in current.fields if f.name not in partitions] + removed
        schema = T.StructType(fields + [current[c] for c in partitions])
        with ENTRIES:
            spark.sql(f"DROP TABLE {quoted(name)}")
            declare_entry(spark, name, path, schema, partitions, fmt)
    elif added:
        cols = ", ".join(f"`{c}` {typ}" for c, typ in added)
        spark.sql(f"ALTER TABLE {quoted(name)} ADD COLUMNS ({cols})")
    return spark.createDataFrame([(table, *d) for d in diffs], CHANGE_SCHEMA)
