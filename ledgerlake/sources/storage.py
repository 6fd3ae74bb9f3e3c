"""Writing lakehouse tables.

Every table write fills one folder completely, so a rerun after a failure gives the same table
and never appends rows. By default each run writes to a new folder and the catalog entry moves
there last (see ``states``): readers never see half a table, and jobs that run side by side don't
disturb each other. With a root folder given, the table there is replaced in place instead, which
is not atomic: don't read it meanwhile.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROOT_CONF = "ledgerlake.root"

#: Row hashes are half of a silver table, and zstd stores their hexadecimal text in half the bytes.
COMPRESSION = "zstd"


class SchemaChangeError(RuntimeError):
    """An overwrite would change a table's schema where the job forbids it."""


def lakehouse_root(spark: SparkSession) -> str:
    """Root folder of the bronze/silver/gold layout.

    Taken from the session setting ``ledgerlake.root``; when unset, a ``ledgerlake`` folder
    in the session's warehouse directory, which a cluster places on shared storage.
    """
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerlake"


def new_version_root(spark: SparkSession) -> str:
    """A root folder of its own for one run, so that no other run replaces files it reads."""
    return f"{lakehouse_root(spark)}/versions/{uuid.uuid4().hex}"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts: ``spark.checkpoint.dir`` when the cluster names one,
    else ``_checkpoints`` under the lakehouse root."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return lakehouse_root(spark) + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The SparkContext checkpoint folder, set to ``checkpoint_root`` only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all files in it. Callers pass only folders that they made in this run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """Schema of the table stored at ``path`` (from file footers), or None if absent.

    A folder that exists but can't be read raises: an unknown schema must stop an overwrite.
    """
    if not path_exists(spark, path):
        return None
    return spark.read.format(fmt).load(path).schema


def schema_differences(old: T.StructType, new: T.StructType
                       ) -> list[tuple[str, str, str | None, str | None]]:
    """(column, change, old_type, new_type) by name, case-sensitive: added, removed,
    type_changed, and moved for a column at another place among those that both have."""
    def placed(schema: T.StructType, other: T.StructType) -> dict[str, tuple[int, str]]:
        place, out = 0, {}
        for f in schema.fields:
            out[f.name] = place, f.dataType.simpleString()
            place += f.name in other.names
        return out

    old_pos, new_pos = placed(old, new), placed(new, old)
    out: list[tuple[str, str, str | None, str | None]] = []
    for name, (i, typ) in new_pos.items():
        if name not in old_pos:
            out.append((name, "added", None, typ))
            continue
        oi, otyp = old_pos[name]
        if otyp != typ:
            out.append((name, "type_changed", otyp, typ))
        if oi != i:
            out.append((name, "moved", otyp, typ))
    for name, (oi, otyp) in old_pos.items():
        if name not in new_pos:
            out.append((name, "removed", otyp, None))
    return out


def storage_order(schema: T.StructType, partition_by: Sequence[str]) -> T.StructType:
    """Schema as a partitioned folder stores it: partition columns last."""
    rest = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[c] for c in partition_by]
    return T.StructType(rest + parts)


def refuse_schema_change(table: str, old: T.StructType | None, df: DataFrame,
                         partition_by: Sequence[str] = ()) -> None:
    """Raise ``SchemaChangeError`` if ``df`` stored as a table differs from the ``old`` schema."""
    diffs = schema_differences(old, storage_order(df.schema, partition_by)) if old else []
    if diffs:
        raise SchemaChangeError(f"overwrite of {table} would change its schema: {diffs}")


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                      fmt: str = "parquet", allow_schema_change: bool = True, by_folder: bool = False) -> None:
    """Replace the whole table at ``path``, partitioned by ``partition_by``.

    Without ``allow_schema_change`` the stored schema is compared first and a difference
    raises ``SchemaChangeError``, leaving the stored table untouched. Spark stores an
    empty-string partition value as its default partition, which reads back as NULL. Rows are rebalanced on
    the partition columns before writing, so each task writes few partition folders and
    files come out evenly sized; ``by_folder`` says that they lie like that already.
    """
    spark = df.sparkSession
    if not allow_schema_change:
        refuse_schema_change(path, stored_schema(spark, path, fmt), df, partition_by)
    out = df.hint("rebalance", *partition_by) if partition_by and not by_folder else df
    writer = (out.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
              .option("compression", COMPRESSION))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               partition_by: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """Read a written table back with its declared schema and column order.

    Giving the schema avoids type inference on partition folder names.
    """
    stored = storage_order(schema, partition_by)
    return spark.read.format(fmt).schema(stored).load(path).select(*schema.fieldNames())


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet folder."""
    df.write.mode("overwrite").parquet(path)


def write_csv_file(df: DataFrame, folder: str, name: str) -> str:
    """Add the file ``name``, UTF-8 with a header, to ``folder`` and return its path.

    The file is written aside and moved in when it is complete, so whoever watches the folder never
    picks up a part of it. The rows pass through one writer task; use it only for result sets that a
    filter has already reduced, such as alert lists.
    """
    spark, aside, path = df.sparkSession, f"{folder}/_{uuid.uuid4().hex}", f"{folder}/{name}"
    (df.repartition(1).write.option("header", True)
     .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(aside))
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(aside).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    part, = (f.getPath() for f in files.listStatus(hadoop.Path(aside)) if f.getPath().getName().startswith("part-"))
    moved = files.rename(part, hadoop.Path(path))
    delete_folder(spark, aside)
    if not moved:
        raise FileExistsError(path)
    return path
