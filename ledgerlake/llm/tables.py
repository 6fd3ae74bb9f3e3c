"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.storage import delete_folder

#: Lets Spark delete shuffle files as soon as the job that made them has ended.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folder of each table that ``materialise`` wrote.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; where none is set, a folder in the warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/intermediate"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a folder that no other run uses."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def without(df: DataFrame, *names: str) -> list[str]:
    """Columns of ``df`` but for those that an operator adds anew under ``names``."""
    return [c for c in df.columns if c.lower() not in {n.lower() for n in names}]


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then start from stored rows: they don't repeat the work, values such as row
    numbers stay as they are, and a lost executor costs only its own unfinished tasks. The shuffle
    files behind them are no longer needed then and go at once.
    """
    path, settings = new_folder(df.sparkSession, purpose), df.sparkSession.conf
    before = settings.get(_CLEAN_UP, "false")
    settings.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        settings.set(_CLEAN_UP, before)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[written] = path
    return written


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialise`` returned and that nothing reads any more."""
    for table in tables:
        delete_folder(table.sparkSession, _FOLDERS.pop(table))
