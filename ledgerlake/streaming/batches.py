"""Idempotent micro-batch sinks for ``foreachBatch``.

Each micro-batch writes its own ``batch_id=<n>`` folder in overwrite mode. When a batch is
replayed after a failure (same id, same input, as the checkpoint guarantees), it replaces
its earlier partial output instead of appending a second copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.storage import path_exists


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def earlier_batches(spark: SparkSession, sink: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """Rows with these columns that batches before ``batch_id`` wrote; none where there is no sink yet.

    Any other failure to read them stops the stream: taking it for an empty sink would repeat output.
    """
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    whole = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(whole).parquet(sink).where(F.col("batch_id") < batch_id).drop("batch_id")


def without_seen(batch: DataFrame, sink: str, batch_id: int, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key no earlier batch has written (an anti join)."""
    keys = list(keys)
    seen = earlier_batches(batch.sparkSession, sink, batch_id, batch.select(*keys).schema)
    return batch.join(seen.distinct(), keys, "left_anti")


def read_sink(spark: SparkSession, sink: str, columns: Sequence[str]) -> DataFrame:
    """All committed rows of a batch sink, without the batch column."""
    return spark.read.parquet(sink).select(*columns)
