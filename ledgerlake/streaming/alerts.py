"""Alert landing notifications as a stream: file lines and notification messages.

Each landed object is processed once, from its earliest notification; repeated deliveries
in the same micro-batch collapse in the batch, and those in later batches are removed by an
anti join against the keys of all files handled so far. That list lies beside the sink and also
holds the files that gave no rows, so a later delivery with other content adds nothing either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans.alerts import NOTIFICATION_KEY, digest, file_lines, first_csv_notifications
from ledgerlake.streaming.batches import without_seen, write_batch


def _start(notifications: DataFrame, transform: Callable[[DataFrame], DataFrame], sink: str,
           checkpoint: str, available_now: bool) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = without_seen(first_csv_notifications(batch), f"{sink}_handled", batch_id, NOTIFICATION_KEY)
        write_batch(transform(fresh), sink, batch_id)
        write_batch(fresh.select(*NOTIFICATION_KEY), f"{sink}_handled", batch_id)

    writer = (notifications.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_alert_file_lines(notifications: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Split each newly landed CSV alert file into numbered lines, once per file."""
    return _start(notifications, file_lines, sink, checkpoint, available_now)


def start_alert_digest(notifications: DataFrame, outbox: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append one message per newly landed CSV alert file with data lines to the outbox."""
    return _start(notifications, digest, outbox, checkpoint, available_now)
