"""Session settings the jobs are designed around.

Nothing in the library changes a running session; callers apply these when they build one.
Settings already given (for example by the cluster's defaults) are kept.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from measured sizes, splits skewed join partitions
# (a hot customer or loan id) and skewed rebalance partitions before partitioned writes,
# and coalesces small shuffle partitions. Streaming deduplication and aggregation keep
# their state in RocksDB so state larger than memory spills to local disk and is
# checkpointed incrementally.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def builder_with_defaults(builder: SparkSession.Builder | None = None,
                          overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """A session builder carrying the recommended settings (``overrides`` win)."""
    builder = builder or SparkSession.builder
    for key, value in {**RECOMMENDED, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
