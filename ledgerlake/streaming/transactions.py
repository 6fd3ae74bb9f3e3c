"""Incremental ingestion of transaction files into the silver transaction table.

Rows are cleaned like the batch silver job, deduplicated over the whole stream on every
column except the stamp and hash (so a copy landing in a later batch is dropped by the
streaming deduplication state, which holds one hash per row), stamped with the time their micro-batch ran and appended
through the file sink, whose commit log makes each batch visible exactly once. Late rows
are accepted: there is no watermark dropping them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.lineage import row_hash
from ledgerlake.operators.cleaning import fill_defaults, parse_columns, require_values
from ledgerlake.sources.storage import COMPRESSION
from ledgerlake.specs import TRANSACTIONS


def silver_transaction_rows(txns: DataFrame, source_col: str = "src_file") -> DataFrame:
    """Streaming silver transaction rows (works on a batch DataFrame too)."""
    spec = TRANSACTIONS
    business = list(spec.business_columns)
    df = txns.select(*business, F.col(source_col).alias("bronze_file_name"))
    df = require_values(fill_defaults(parse_columns(df, spec), spec.fills), spec.required)
    content = row_hash([*business, "bronze_file_name"], "json")  # unlike the pipe-join, never equal for other values
    df = df.withColumn("_content", F.unhex(content)).dropDuplicates(["_content"]).drop("_content")
    lineage = business + [spec.ingestion_column, "bronze_file_name"]
    df = df.withColumn(spec.ingestion_column, F.current_timestamp()).select(*lineage)
    df = df.withColumn("row_hash", row_hash(lineage))
    return df.withColumns({name: (F.year if part == "year" else F.month)(F.col(date_col))
                           for name, date_col, part in spec.partitions})


def start_silver_transactions(txns: DataFrame, table_path: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Append newly landed transactions to the partitioned silver table at ``table_path``."""
    writer = (silver_transaction_rows(txns).writeStream.format("parquet")
              .outputMode("append")
              .partitionBy(*TRANSACTIONS.partition_by)
              .option("path", table_path).option("compression", COMPRESSION)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
