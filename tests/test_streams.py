"""Streams over a landing folder filled in steps, with a restart between steps.

Notification, payment and transaction rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import alerts
from ledgerlake.plans.silver import silver
from ledgerlake.sources.feeds import stream_feed
from ledgerlake.specs import ALERT_FILES_SCHEMA, FEED_SCHEMAS
from ledgerlake.streaming import alerts as stream_alerts
from ledgerlake.streaming import payments as stream_payments
from ledgerlake.streaming import transactions as stream_txns
from ledgerlake.streaming.batches import read_sink
from tests.compare import assert_same_rows
from tests.conftest import data_dir

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)
HEADER = "customer_id,first_name,last_name,failed_payments"


def _land(spark, folder, feed, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, f"{feed}.parquet"))


def _note(minutes, key, body, bucket="b"):
    return (T0 + dt.timedelta(minutes=minutes), "ObjectCreated:Put", bucket, key, body)


STEP1 = [
    _note(0, "a/1.csv", f"{HEADER}\nC1,Ånne,Lee,4\nC2,Bo,Ng,5\n"),
    _note(1, "a/2.csv", f"{HEADER}\r\n"),                      # header only
    _note(2, "a/3.txt", f"{HEADER}\nC9,X,Y,9\n"),              # not a CSV key
    _note(3, "a/1.csv", f"{HEADER}\nC1,Ånne,Lee,4\nC2,Bo,Ng,5\n"),  # repeated delivery
    _note(4, "a/4.csv", f"{HEADER}\nC3,Çe,Li,7"),               # no final line end
]
STEP2 = [
    _note(9, "a/1.csv", f"{HEADER}\nC1,Ånne,Lee,4\nC2,Bo,Ng,5\n"),  # late repeat
    _note(10, "a/5.csv", f"{HEADER} C4,Dé,Wu,6 "),
    _note(11, "a/6.CSV", f"{HEADER}\nC5,E,F,3\n"),              # suffix case differs
]


def test_alert_digest_stream_restarts_without_repeats(spark):
    base = tempfile.mkdtemp(prefix="alerts-")
    landing, outbox, ckpt = (os.path.join(base, p) for p in ("land", "outbox", "ckpt"))
    lines_sink, lines_ckpt = os.path.join(base, "lines"), os.path.join(base, "lines_ckpt")
    for step in (STEP1, STEP2, []):
        if step:
            _land(spark, landing, "alert_files", step, ALERT_FILES_SCHEMA)
        notes = stream_feed(spark, landing, "alert_files", ALERT_FILES_SCHEMA)
        stream_alerts.start_alert_digest(notes, outbox, ckpt).awaitTermination()
        notes = stream_feed(spark, landing, "alert_files", ALERT_FILES_SCHEMA)
        stream_alerts.start_alert_file_lines(notes, lines_sink, lines_ckpt).awaitTermination()
    cols = ["bucket", "object_key", "event_time", "customer_count", "subject", "message"]
    got = read_sink(spark, outbox, cols).collect()
    batch = alerts.alert_digest(spark.createDataFrame(STEP1 + STEP2, ALERT_FILES_SCHEMA))
    assert_same_rows(got, batch.select(*cols).collect())
    assert sorted(r.object_key for r in got) == ["a/1.csv", "a/4.csv", "a/5.csv"]
    first = [r for r in got if r.object_key == "a/1.csv"][0]
    assert first.event_time == T0 and first.customer_count == 2
    assert first.message == ("⚠️ High Failed Payments Detected\n\n2 customer(s) exceeded "
                             "threshold.\n\nDetails:\nC1,Ånne,Lee,4\nC2,Bo,Ng,5")
    lines = read_sink(spark, lines_sink, ["object_key", "line_no", "line"]).collect()
    assert sorted((r.object_key, r.line_no) for r in lines) == [
        ("a/1.csv", 1), ("a/1.csv", 2), ("a/1.csv", 3), ("a/2.csv", 1), ("a/4.csv", 1),
        ("a/4.csv", 2), ("a/5.csv", 1), ("a/5.csv", 2)]


def test_silver_transactions_stream_equals_batch(spark):
    src = data_dir("odd")
    rows = spark.read.parquet(os.path.join(src, "account_txns.parquet")).orderBy("src_file").collect()
    half = len(rows) // 2
    base = tempfile.mkdtemp(prefix="txns-")
    landing, table, ckpt = (os.path.join(base, p) for p in ("land", "table", "ckpt"))
    schema = FEED_SCHEMAS["account_txns"]
    # The second step replays some first-step rows, as a re-sent landing file would.
    for step in (rows[:half], rows[half:] + rows[:50]):
        _land(spark, landing, "account_txns", [tuple(r) for r in step], schema)
        stream_txns.start_silver_transactions(
            stream_feed(spark, landing, "account_txns"), table, ckpt).awaitTermination()
    keep = ["txn_id", "account_id", "txn_type", "amount", "txn_date", "merchant", "location",
            "bronze_file_name", "txn_year", "txn_month"]
    got = spark.read.parquet(table).select(*keep).collect()
    expected = silver(spark, src, "transactions", "2026-02-01 00:00:00").select(*keep).collect()
    assert_same_rows(got, expected)


def test_failed_payments_count_before_their_loan_and_across_restarts(spark):
    src = data_dir("sf0.001")
    pays = spark.read.parquet(os.path.join(src, "loan_payments.parquet")).orderBy("src_file").collect()
    base = tempfile.mkdtemp(prefix="pays-")
    landing, ckpt = os.path.join(base, "land"), os.path.join(base, "ckpt")
    counts, alerts_sink = os.path.join(base, "counts"), os.path.join(base, "alerts")
    loans = silver(spark, src, "loans", "2026-02-01 00:00:00").select("loan_id", "customer_id")
    third = len(pays) // 3
    # The second step replays some first-step rows; half of the loans only land before the last step.
    for step, owners in ((pays[:third], loans.where("loan_id < 'LN0000000030'")),
                         (pays[third:2 * third] + pays[:100], loans.where("loan_id < 'LN0000000030'")),
                         (pays[2 * third:], loans)):
        _land(spark, landing, "loan_payments", [tuple(r) for r in step],
              FEED_SCHEMAS["loan_payments"])
        stream_payments.start_failed_payment_counts(
            stream_feed(spark, landing, "loan_payments"), lambda now=owners: now, 1, counts,
            alerts_sink, ckpt).awaitTermination()
    got = stream_payments.customers_over_threshold(
        read_sink(spark, counts, ["loan_id", "failed_payments"]), loans, 1).collect()
    p = silver(spark, src, "loan_payments", "2026-02-01 00:00:00")
    expected = (p.join(loans, "loan_id").groupBy("customer_id")
                .agg(F.count_if(F.col("status") == "Failed").alias("failed_payments"))
                .where("failed_payments > 1")).collect()
    assert_same_rows(got, expected)
    emitted = read_sink(spark, alerts_sink, ["customer_id"]).collect()
    assert sorted(r.customer_id for r in emitted) == sorted(r.customer_id for r in expected)


def test_a_file_without_rows_stays_handled(spark):
    base = tempfile.mkdtemp(prefix="alerts-")
    landing, outbox, ckpt = (os.path.join(base, p) for p in ("land", "outbox", "ckpt"))
    steps = [[_note(0, "a/1.csv", HEADER)], [_note(5, "a/1.csv", f"{HEADER}\nC1,Ann,Lee,4")]]
    for step in steps:
        _land(spark, landing, "alert_files", step, ALERT_FILES_SCHEMA)
        stream_alerts.start_alert_digest(
            stream_feed(spark, landing, "alert_files", ALERT_FILES_SCHEMA), outbox, ckpt).awaitTermination()
    batch = alerts.alert_digest(spark.createDataFrame(steps[0] + steps[1], ALERT_FILES_SCHEMA))
    assert read_sink(spark, outbox, ["object_key"]).count() == batch.count() == 0


def test_transaction_stream_and_batch_share_the_registered_table(spark):
    src = data_dir("sf0.001")
    expected = jobs.silver_transactions(spark, src).count()
    for _ in range(2):
        assert jobs.silver_transactions_stream(spark, src).count() == expected
        assert spark.table("silver_db.silver_transactions").count() == expected


def test_threshold_is_required(spark):
    with pytest.raises(ValueError):
        alerts.failed_payment_alerts(spark.createDataFrame([], "failed_payments bigint"), None)
