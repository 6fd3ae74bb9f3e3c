"""Readers for the raw bank feeds, in batch and as file streams.

A feed location is ``<source_dir>/<feed>.parquet``: either one Parquet file or a folder of
Parquet files. CSV landing folders are read against a declared schema whose header must
match, so columns are never shifted silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.functions.lineage import source_file
from ledgerlake.sources.schema_check import feed_problems
from ledgerlake.sources.storage import path_exists
from ledgerlake.specs import FEED_SCHEMAS


class FeedSchemaError(ValueError):
    """A feed does not match its declared columns and types."""


def feed_path(source_dir: str, feed: str) -> str:
    return f"{source_dir.rstrip('/')}/{feed}.parquet"


def _stop_on_problems(feed: str, df: DataFrame) -> None:
    problems = feed_problems(feed, df, FEED_SCHEMAS[feed])
    if problems:
        raise FeedSchemaError(f"feed {feed} does not match its declaration: {problems}")


def read_feed(spark: SparkSession, source_dir: str, feed: str, validate: bool = True) -> DataFrame:
    """Batch read of one feed, columns in declared order.

    With ``validate`` the schema of every file (footers only, no data scan) is checked against
    the declaration first and a mismatch stops the load.
    """
    df = spark.read.parquet(feed_path(source_dir, feed))
    declared = FEED_SCHEMAS.get(feed)
    if declared is None:
        return df
    if validate:
        _stop_on_problems(feed, df)
    return df.select(*declared.fieldNames())


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_feed(spark: SparkSession, source_dir: str, feed: str,
                schema: T.StructType | None = None, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Streaming read of one feed: every file that lands becomes part of a micro-batch.

    A folder feed is watched as a folder; a single-file feed is watched through its parent
    folder with a file-name filter, since a file stream always lists a folder. Files that
    have already landed are checked against the declared columns first, since a stream
    binds its schema by name and would otherwise read a missing column as NULL.
    """
    schema = schema or FEED_SCHEMAS[feed]
    path = feed_path(source_dir, feed)
    if feed in FEED_SCHEMAS and path_exists(spark, path):
        _stop_on_problems(feed, spark.read.parquet(path))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{feed}.parquet").parquet(source_dir)


def read_declared_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder of CSV files with headers against a declared schema.

    The header of every file must name the declared columns in the declared order; a file
    with another order fails the read instead of binding values to the wrong columns. Empty
    fields become NULL. ``src_file`` records the file each row came from.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
        .withColumn("src_file", source_file())
    )


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with names from the header and types inferred from the values."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
