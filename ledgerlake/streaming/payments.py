"""Running failed-payment counts per customer from the payment feed, as a stream.

Payments are cleaned and deduplicated over the whole stream as the silver payment job does; the state
holds a hash per payment. Failed payments are counted per loan in a streaming aggregation. Loans join in
only when a micro-batch reports: each batch reads the loan owners anew, so a payment that came before its
loan counts as soon as the loan is there, and a loan on k rows counts k times. A customer is flagged by
the first batch that finds the count over the threshold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.lineage import DEFAULT_RUN_TS
from ledgerlake.operators.cleaning import clean_entity
from ledgerlake.specs import LOAN_PAYMENTS, STATUS_FAILED
from ledgerlake.streaming.batches import read_sink, without_seen, write_batch


def start_failed_payment_counts(payments: DataFrame, owners: Callable[[], DataFrame], threshold: int,
                                counts_sink: str, alerts_sink: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Start the stream. ``owners`` gives the silver loans as they are now.

    ``counts_sink`` gets the failed payments of each loan whose count changed, ``alerts_sink`` the
    customers as they pass the threshold.
    """
    if threshold is None:
        raise ValueError("threshold is required")
    # One stamp for all runs: it enters the hash that tells repeated payments.
    cleaned = clean_entity(payments, LOAN_PAYMENTS, DEFAULT_RUN_TS)
    counts = (cleaned.where(F.col("status") == F.lit(STATUS_FAILED)).groupBy("loan_id")
              .agg(F.count(F.lit(1)).alias("failed_payments")))

    def process(updated: DataFrame, batch_id: int) -> None:
        write_batch(updated, counts_sink, batch_id)
        over = customers_over_threshold(
            read_sink(updated.sparkSession, counts_sink, updated.columns), owners(), threshold)
        write_batch(without_seen(over, alerts_sink, batch_id, ["customer_id"]), alerts_sink, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def customers_over_threshold(loan_counts: DataFrame, owners: DataFrame, threshold: int) -> DataFrame:
    """Customers with more than ``threshold`` failed payments over their current loans. A loan's counts
    only grow, so the largest one written is its latest."""
    latest = loan_counts.groupBy("loan_id").agg(F.max("failed_payments").alias("failed_payments"))
    return (latest.join(owners.select("loan_id", "customer_id"), "loan_id").groupBy("customer_id")
            .agg(F.sum("failed_payments").alias("failed_payments"))
            .where(F.col("failed_payments") > F.lit(int(threshold))))
