"""Failed-payment alerts: select the customers, export the alert file, digest alert files.

The digest transform is plain DataFrame code, so the same function serves a batch read of
the landing notifications, each micro-batch of the alert stream, and the end-to-end export.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import split_lines
from ledgerlake.sources.storage import write_csv_file

# Subject and first line of every alert notification, and the columns of the alert file.
ALERT_SUBJECT = "High Failed Payments Alert"
ALERT_HEADING = "⚠️ High Failed Payments Detected"
ALERT_COLUMNS = ["customer_id", "first_name", "last_name", "failed_payments"]
NOTIFICATION_KEY = ["bucket", "object_key"]


def failed_payment_alerts(customer_360: DataFrame, threshold: int) -> DataFrame:
    """Customer 360 rows whose failed_payments exceed ``threshold`` (NULL never alerts)."""
    if threshold is None:
        raise ValueError("threshold is required")
    return (customer_360.where(F.col("failed_payments") > F.lit(int(threshold)))
            .select(*ALERT_COLUMNS))


def export_alert_file(alerts: DataFrame, landing_dir: str) -> str:
    """Add the alert rows as a new CSV file with a header to ``landing_dir``; returns its path."""
    return write_csv_file(alerts.select(*ALERT_COLUMNS), landing_dir, f"failed-payments-{uuid.uuid4().hex}.csv")


def first_csv_notifications(notifications: DataFrame) -> DataFrame:
    """The earliest notification of each (bucket, object_key) whose key ends in '.csv'.

    Repeated deliveries collapse in a hash aggregate (``min_by`` on the event time), which
    combines map-side before the shuffle.
    """
    cols = notifications.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (notifications.where(F.col("object_key").endswith(".csv"))
            .groupBy(*NOTIFICATION_KEY)
            .agg(F.min_by(packed, F.col("event_time")).alias("_n"))
            .select(*[F.col("_n")[c].alias(c) for c in cols]))


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file body: bucket, object_key, line_no (1 = header), line."""
    return files.select(
        *NOTIFICATION_KEY,
        F.posexplode(split_lines("body")).alias("pos", "line")
    ).select(*NOTIFICATION_KEY, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def digest(files: DataFrame) -> DataFrame:
    """One notification message per file body that has a line after its header.

    Output: bucket, object_key, event_time, customer_count (lines after the header),
    subject and message. Header-only files give no row.
    """
    lines = split_lines("body")
    n = F.size(lines) - 1
    details = F.array_join(F.slice(lines, 2, F.greatest(n, F.lit(1))), "\n")
    message = F.concat_ws(
        "\n", F.lit(ALERT_HEADING), F.lit(""),
        F.concat(n.cast("string"), F.lit(" customer(s) exceeded threshold.")), F.lit(""),
        F.lit("Details:"), details)
    return (files.where(n >= 1)
            .select(*NOTIFICATION_KEY, "event_time",
                    n.cast("bigint").alias("customer_count"),
                    F.lit(ALERT_SUBJECT).alias("subject"), message.alias("message")))


def alert_digest(notifications: DataFrame) -> DataFrame:
    """Batch form of the alert stream: earliest CSV notification per key, digested."""
    return digest(first_csv_notifications(notifications))


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """A landed CSV file, or those of a folder, as (bucket, object_key, event_time, body) rows."""
    return (spark.read.option("pathGlobFilter", "*.csv")
            .text(path, wholetext=True)
            .select(F.lit(path.rpartition("/")[0]).alias("bucket"),
                    F.col("_metadata.file_path").alias("object_key"),
                    F.col("_metadata.file_modification_time").alias("event_time"),
                    F.col("value").alias("body")))


def export_to_digest(spark: SparkSession, alerts: DataFrame, landing_dir: str,
                     outbox: str | None = None) -> DataFrame:
    """Export the alert rows as a CSV file, then digest that file into the notification.

    Output: subject, customer_count and message; no row when nothing alerts. With
    ``outbox`` the message is also added there.
    """
    file = export_alert_file(alerts, landing_dir)
    out = digest(read_landed_files(spark, file)).select("subject", "customer_count", "message")
    if outbox is not None:
        out.write.mode("append").parquet(outbox)
    return out
