"""Named jobs over a folder of raw feeds.

Each function takes a ``SparkSession`` and the folder holding the feeds
(``<feed>.parquet``) and returns the job's result as a lazy DataFrame. ``run_ts`` is the
job's logical run time: every silver row is stamped with it and it enters the row hash, so a
rerun with the same run time reproduces the same tables. The default is a fixed stamp so
results are repeatable; a scheduler passes the real run time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.lineage import DEFAULT_RUN_TS, RunTs
from ledgerlake.operators import ml, rollups
from ledgerlake.plans import alerts, audits, early_warning, gold, lakehouse, lending, models, monitoring, training
from ledgerlake.plans import silver as silver_plan
from ledgerlake.plans.silver import publish_silver, silver
from ledgerlake.sources import schema_check
from ledgerlake.sources.feeds import feed_path, read_feed, stream_feed
from ledgerlake.sources.states import publish_state
from ledgerlake.sources.storage import lakehouse_root, new_version_root, write_parquet
from ledgerlake.specs import ALERT_FILES_SCHEMA, FEED_SCHEMAS, SPECS
from ledgerlake.streaming import alerts as stream_alerts
from ledgerlake.streaming import payments as stream_payments
from ledgerlake.streaming import transactions as stream_txns
from ledgerlake.streaming.batches import read_sink

RUN_TS = DEFAULT_RUN_TS


def _silver_job(spark: SparkSession, source_dir: str, entity: str, run_ts: RunTs, dedup: str,
                publish: bool, root: str | None) -> DataFrame:
    by_folder = publish and dedup != "latest"
    df = silver(spark, source_dir, entity, run_ts, dedup, by_folder)
    if not publish:
        return df
    return publish_silver(df, SPECS[entity], root, by_folder=by_folder)


# --- silver -------------------------------------------------------------------------------
# A silver job replaces its partitioned table (customers and accounts refuse a schema change),
# tags personal-data columns, points the table's entry in silver_db at it and returns it read
# back. With publish=False it only returns the rows.

def silver_customers(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                     publish: bool = True, root: str | None = None) -> DataFrame:
    """Typed, filled, deduplicated customer records with lineage (partitioned by state)."""
    return _silver_job(spark, source_dir, "customers", run_ts, "file", publish, root)


def silver_accounts(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                    publish: bool = True, root: str | None = None) -> DataFrame:
    """Typed, filled, deduplicated account records with lineage (by open year and month)."""
    return _silver_job(spark, source_dir, "accounts", run_ts, "file", publish, root)


def silver_loans(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                 publish: bool = True, root: str | None = None) -> DataFrame:
    """Typed, filled, deduplicated loan records with lineage (by loan type and start year)."""
    return _silver_job(spark, source_dir, "loans", run_ts, "file", publish, root)


def silver_loan_payments(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                         publish: bool = True, root: str | None = None) -> DataFrame:
    """Typed, filled, deduplicated payment records with lineage (by payment year, month)."""
    return _silver_job(spark, source_dir, "loan_payments", run_ts, "file", publish, root)


def silver_transactions(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                        publish: bool = True, root: str | None = None) -> DataFrame:
    """Typed, filled, deduplicated transactions with lineage (by transaction year, month)."""
    return _silver_job(spark, source_dir, "transactions", run_ts, "file", publish, root)


def silver_loans_content_dedup(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                               publish: bool = True, root: str | None = None) -> DataFrame:
    """Silver loans with a run-independent content hash; a record landed in several files
    is kept once, from the greatest file name."""
    return _silver_job(spark, source_dir, "loans", run_ts, "content", publish, root)


def silver_transactions_content_dedup(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                                      publish: bool = True, root: str | None = None) -> DataFrame:
    """Silver transactions with a content hash, so replays in later files are kept once."""
    return _silver_job(spark, source_dir, "transactions", run_ts, "content", publish, root)


def silver_loans_latest(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                        publish: bool = True, root: str | None = None) -> DataFrame:
    """Current state of each loan: one row per loan_id from the latest landing file."""
    return _silver_job(spark, source_dir, "loans", run_ts, "latest", publish, root)


def silver_payments_latest(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                           publish: bool = True, root: str | None = None) -> DataFrame:
    """Current state of each payment: one row per payment_id from the latest landing file."""
    return _silver_job(spark, source_dir, "loan_payments", run_ts, "latest", publish, root)


def silver_accounts_latest(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                           publish: bool = True, root: str | None = None) -> DataFrame:
    """Current state of each account: one row per account_id from the latest landing file."""
    return _silver_job(spark, source_dir, "accounts", run_ts, "latest", publish, root)


def silver_customers_latest(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                            publish: bool = True, root: str | None = None) -> DataFrame:
    """Current customer profile: one row per customer_id from the latest landing file."""
    return _silver_job(spark, source_dir, "customers", run_ts, "latest", publish, root)


# --- gold ---------------------------------------------------------------------------------

def _silver_inputs(spark: SparkSession, source_dir: str, run_ts: RunTs):
    return {e: silver(spark, source_dir, e, run_ts)
            for e in ("customers", "loans", "loan_payments", "accounts", "transactions")}


def customer_360(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                 publish: bool = True, root: str | None = None) -> DataFrame:
    """Every silver customer row with loan, payment, account and transaction measures;
    transactions attach where their account_id equals the customer_id. The result
    replaces gold_db.customer_360 unless ``publish`` is off."""
    s = _silver_inputs(spark, source_dir, run_ts)
    df = gold.customer_360(s["customers"], s["loans"], s["loan_payments"], s["accounts"],
                           s["transactions"])
    return lakehouse.publish_gold(df, "customer_360", root) if publish else df


def customer_360_no_ingestion_time(spark: SparkSession, source_dir: str,
                                   run_ts: RunTs = RUN_TS) -> DataFrame:
    """Customer 360 without the silver ingestion time: identical from run to run."""
    s = _silver_inputs(spark, source_dir, run_ts)
    return gold.customer_360(s["customers"], s["loans"], s["loan_payments"], s["accounts"],
                             s["transactions"], keep_ingestion_time=False)


def customer_360_via_accounts(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                              publish: bool = True, root: str | None = None) -> DataFrame:
    """Customer 360 with transactions reaching customers through the accounts they own.
    The result replaces gold_db.customer_360 unless ``publish`` is off."""
    s = _silver_inputs(spark, source_dir, run_ts)
    df = gold.customer_360(s["customers"], s["loans"], s["loan_payments"], s["accounts"],
                           s["transactions"], txn_attribution="accounts")
    return lakehouse.publish_gold(df, "customer_360", root) if publish else df


def loan_risk_scoring(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                      publish: bool = True, root: str | None = None) -> DataFrame:
    """Each silver loan row with duration, payment history, owner balances, default flag.
    The result replaces gold_db.loan_risk_scoring unless ``publish`` is off."""
    df = gold.loan_risk_scoring(silver(spark, source_dir, "loans", run_ts),
                                silver(spark, source_dir, "loan_payments", run_ts),
                                silver(spark, source_dir, "accounts", run_ts))
    return lakehouse.publish_gold(df, "loan_risk_scoring", root) if publish else df


def _current(spark: SparkSession, source_dir: str, entity: str, run_ts: RunTs) -> DataFrame:
    return lending.current_rows(silver(spark, source_dir, entity, run_ts), SPECS[entity])


def customer_360_latest(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                        publish: bool = True) -> DataFrame:
    """Customer 360 over current records only: each customer, loan, payment, account and transaction
    counts once. The result replaces gold_db.customer_360_latest unless ``publish`` is off."""
    df = gold.customer_360(
        *(_current(spark, source_dir, e, run_ts) for e in ("customers", "loans", "loan_payments", "accounts")),
        silver(spark, source_dir, "transactions", run_ts, "content"))
    return lakehouse.publish_gold(df, "customer_360_latest") if publish else df


def loan_portfolio_kpis(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                        publish: bool = True) -> DataFrame:
    """Key figures of the loan portfolio by loan type and start year. The result replaces
    gold_db.loan_portfolio_kpis unless ``publish`` is off."""
    df = lending.portfolio_kpis(_current(spark, source_dir, "loans", run_ts),
                                _current(spark, source_dir, "loan_payments", run_ts))
    return lakehouse.publish_gold(df, "loan_portfolio_kpis") if publish else df


def loan_status_history(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS) -> DataFrame:
    """Every loan's periods of equal status with the dates from and to which they held."""
    return lending.status_history(silver(spark, source_dir, "loans", run_ts), SPECS["loans"].business_columns)


def loan_arrears(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS) -> DataFrame:
    """Collections worklist: loans with payments that failed after their last successful one."""
    return lending.arrears(_current(spark, source_dir, "loans", run_ts),
                           _current(spark, source_dir, "loan_payments", run_ts))


def settlement_account_daily(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                             account_id: str = "ACC0000000007") -> DataFrame:
    """Daily totals of the bank's settlement account by transaction type."""
    return monitoring.daily_totals(silver(spark, source_dir, "transactions", run_ts), account_id)


def silver_transactions_late_rows(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS) -> DataFrame:
    """Transactions whose file landed 30 or more days after them, counted by month of landing."""
    return monitoring.late_rows(silver(spark, source_dir, "transactions", run_ts))


def unusual_transactions(spark: SparkSession, source_dir: str, factor: float = 10, days: int = 365,
                         min_txns: int = 10) -> DataFrame:
    """Fraud review list: transactions far larger than what their account usually moved before."""
    return monitoring.unusual_amounts(silver(spark, source_dir, "transactions", RUN_TS, "content"), factor, days, min_txns)


# --- rollups ------------------------------------------------------------------------------

def loans_by_customer(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS) -> DataFrame:
    """Loan count, total principal and mean interest rate per customer (silver loans)."""
    return rollups.loans_by_customer(silver(spark, source_dir, "loans", run_ts))


def payment_owner(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS) -> DataFrame:
    """Every silver payment with its owning customer, once per loan row of its loan."""
    return rollups.payment_owner(silver(spark, source_dir, "loan_payments", run_ts),
                                 silver(spark, source_dir, "loans", run_ts))


def payments_by_customer(spark: SparkSession, source_dir: str,
                         run_ts: RunTs = RUN_TS) -> DataFrame:
    """Amount paid, payment count and failed payments per customer through each loan."""
    return rollups.payments_by_customer(silver(spark, source_dir, "loan_payments", run_ts),
                                        silver(spark, source_dir, "loans", run_ts))


def payments_by_loan(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS) -> DataFrame:
    """Amount paid, payment count and failed payments per loan id, orphans included."""
    return rollups.payments_by_loan(silver(spark, source_dir, "loan_payments", run_ts),
                                    silver(spark, source_dir, "loans", run_ts))


def accounts_by_customer(spark: SparkSession, source_dir: str,
                         run_ts: RunTs = RUN_TS) -> DataFrame:
    """Account count, total and mean balance and suspended accounts per customer."""
    return rollups.accounts_by_customer(silver(spark, source_dir, "accounts", run_ts))


def balance_by_customer(spark: SparkSession, source_dir: str,
                        run_ts: RunTs = RUN_TS) -> DataFrame:
    """Mean balance and account count per customer."""
    return rollups.balance_by_customer(silver(spark, source_dir, "accounts", run_ts))


def transactions_by_account(spark: SparkSession, source_dir: str,
                            run_ts: RunTs = RUN_TS) -> DataFrame:
    """Signed amount total and transaction count per account."""
    return rollups.transactions_by_account(silver(spark, source_dir, "transactions", run_ts))


def transactions_by_customer(spark: SparkSession, source_dir: str,
                             run_ts: RunTs = RUN_TS) -> DataFrame:
    """Transaction totals per customer through the accounts the customer owns."""
    return rollups.transactions_by_customer(silver(spark, source_dir, "transactions", run_ts),
                                            silver(spark, source_dir, "accounts", run_ts))


# --- audits -------------------------------------------------------------------------------

def date_parsing(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every distinct raw date text of the feeds parses under the strict rule."""
    return audits.date_parsing(spark, source_dir)


def interest_rate_parsing(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every distinct raw interest-rate text parses into a percentage."""
    return audits.interest_rate_parsing(spark, source_dir)


def row_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pipe-joined content fingerprint of every raw customer row."""
    return audits.row_fingerprints(read_feed(spark, source_dir, "bank_customers"))


def row_fingerprints_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """JSON content fingerprint of every raw customer row (NULL placement matters)."""
    return audits.row_fingerprints(read_feed(spark, source_dir, "bank_customers"), "json")


def bronze_reject_report(spark: SparkSession, source_dir: str,
                         run_ts: RunTs = RUN_TS) -> DataFrame:
    """Rows read, rejected, collapsed and written by each silver job."""
    return audits.bronze_reject_report(spark, source_dir, run_ts)


def orphan_payments(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS) -> DataFrame:
    """Silver payments whose loan id matches no silver loan."""
    return audits.orphan_payments(silver(spark, source_dir, "loan_payments", run_ts),
                                  silver(spark, source_dir, "loans", run_ts))


def duplicate_loan_fanout(spark: SparkSession, source_dir: str,
                          run_ts: RunTs = RUN_TS) -> DataFrame:
    """Loan ids on several silver loan rows and how they multiply their payments."""
    return audits.duplicate_loan_fanout(silver(spark, source_dir, "loans", run_ts),
                                        silver(spark, source_dir, "loan_payments", run_ts))


# --- training data and models -------------------------------------------------------------

def ml_clean_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw loans cleaned for model training: parsed, required fields present, no dedup."""
    return training.ml_clean_loans(read_feed(spark, source_dir, "loans"))


def ml_clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw payments cleaned for model training: parsed, filled, loan id present."""
    return training.ml_clean_payments(read_feed(spark, source_dir, "loan_payments"))


def payment_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-loan payment behaviour features and the default label."""
    return training.payment_features(ml_clean_payments(spark, source_dir))


def ml_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan terms, payment features and default label for every loan with payments."""
    return training.ml_training_table(ml_clean_loans(spark, source_dir),
                                      payment_features(spark, source_dir))


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded, key-hashed 80/20 assignment of the training rows."""
    return models.train_test_split(ml_training_table(spark, source_dir))


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unscaled feature vectors and labels of the default classifier."""
    return models.assemble_features(ml_training_table(spark, source_dir))


def loan_default_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out loans scored by the logistic default model (label-leaking features)."""
    return models.default_classifier(ml_training_table(spark, source_dir))


def leak_free_default_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out loans scored by a default model without the payment status counts."""
    return models.default_classifier(ml_training_table(spark, source_dir),
                                     training.LEAK_FREE_FEATURES)


def loan_default_scores(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS) -> DataFrame:
    """Every loan of the loan risk table with its probability of default."""
    return models.loan_default_scores(loan_risk_scoring(spark, source_dir, run_ts, publish=False))


def payment_failure_scores(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                           cutoff: str = "2025-01-01") -> DataFrame:
    """Payments from ``cutoff`` on with their probability of failing, by what was known before their date."""
    return early_warning.payment_failure_scores(
        _current(spark, source_dir, "loans", run_ts), _current(spark, source_dir, "loan_payments", run_ts), cutoff)


def payment_total_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out loans with actual and least-squares predicted total payment amount."""
    return models.payment_regression(ml_training_table(spark, source_dir))


def default_model_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test rows and share predicted correctly by the default model."""
    return ml.accuracy(loan_default_classifier(spark, source_dir))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out loans counted by actual and predicted default class."""
    return ml.confusion_matrix(loan_default_classifier(spark, source_dir))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with overall averages."""
    return ml.classification_report(loan_default_classifier(spark, source_dir))


def payment_model_r_squared(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficient of determination of the payment regression on held-out loans."""
    return ml.r_squared(payment_total_regression(spark, source_dir),
                        "actual_total_payment_amount", "predicted_total_payment_amount")


def scored_loans_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five scored held-out loans in a repeatable order."""
    return models.preview(loan_default_classifier(spark, source_dir),
                          ["loan_id", "customer_id", "loan_type", "principal",
                           "interest_rate", "total_payment_amount"])


def payment_predictions_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five held-out payment predictions in a repeatable order."""
    return models.preview(payment_total_regression(spark, source_dir),
                          ["loan_id", "customer_id", "loan_type", "principal",
                           "interest_rate"])


# --- schema checks ------------------------------------------------------------------------

def bronze_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Problems of each raw feed against its declared columns and types (empty = all fine)."""
    feeds = {f: spark.read.parquet(feed_path(source_dir, f)) for f in FEED_SCHEMAS}
    return schema_check.schema_check(spark, feeds, FEED_SCHEMAS)


def infer_bronze_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column types of the raw feeds inferred from their values, as a crawler would."""
    return reduce(DataFrame.unionByName,
                  [schema_check.infer_types(read_feed(spark, source_dir, f), f)
                   for f in FEED_SCHEMAS])


# --- lakehouse: write, register, refresh ----------------------------------------------------

def lakehouse_refresh(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                      root: str | None = None) -> DataFrame:
    """Refresh every silver table, then both gold tables from them; row count per table."""
    return lakehouse.lakehouse_refresh(spark, source_dir, root, run_ts)


def lakehouse_restore(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                      cutoff: str = "2025-06-30") -> DataFrame:
    """Undo the last of two refreshes; each table's row count after that refresh and after the undo."""
    return lakehouse.lakehouse_restore(spark, source_dir, run_ts, cutoff)


def lakehouse_expiry(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                     cutoffs: Sequence[str] = ("2024-12-31", "2025-06-30"), keep: int = 2) -> DataFrame:
    """Remove all but the newest states of each table after several refreshes; every state with its
    row count and whether it is kept."""
    return lakehouse.lakehouse_expiry(spark, source_dir, run_ts, cutoffs, keep)


def register_silver_accounts(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                             root: str | None = None) -> DataFrame:
    """Write and register silver accounts; rows per registered (year, month) partition."""
    return lakehouse.register_silver_accounts(
        spark, source_dir, root or new_version_root(spark), run_ts,
        elsewhere="refuse" if root else "keep")


def catalog_discovery(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                      root: str | None = None) -> DataFrame:
    """Register the bronze feeds and silver folders; their columns, types and partitions."""
    return lakehouse.catalog_discovery(spark, source_dir, root, run_ts)


def catalog_schema_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema differences between the registered bronze tables and their files now."""
    return lakehouse.catalog_schema_refresh(spark, source_dir)


def tag_pii(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
            root: str | None = None) -> DataFrame:
    """The personal-data marking stored with the written silver customer table."""
    return lakehouse.tag_pii(spark, source_dir, root, run_ts)


def silver_schema_guard(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                        root: str | None = None) -> DataFrame:
    """Schema differences of each silver job against its stored table, with whether the
    job allows them."""
    return lakehouse.silver_schema_guard(spark, source_dir, root, run_ts)


def silver_accounts_standalone(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                               root: str | None = None) -> DataFrame:
    """Catalog-free account cleaning into one unpartitioned Parquet folder."""
    bronze = read_feed(spark, source_dir, "deposit_accounts")
    out = f"{root or lakehouse_root(spark)}/standalone/accounts/{_digest(source_dir)}"
    return silver_plan.accounts_standalone(spark, bronze, out, run_ts)


# --- alerts -------------------------------------------------------------------------------

ALERT_THRESHOLD = 3


def failed_payment_alerts(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                          threshold: int = ALERT_THRESHOLD, export: bool = True,
                          root: str | None = None) -> DataFrame:
    """Customer 360 rows with more failed loan payments than the threshold. Unless
    ``export`` is off, the rows are also written as the one-file alert CSV (with a header) into
    the alert landing folder, which is what triggers notification."""
    rows = alerts.failed_payment_alerts(
        customer_360(spark, source_dir, run_ts, publish=False), threshold)
    if not export:
        return rows
    written = f"{root or new_version_root(spark)}/gold/failed_payment_alerts"  # so that file and result are computed once
    write_parquet(rows, written)
    rows = spark.read.schema(rows.schema).parquet(written)
    alerts.export_alert_file(rows, alert_landing(root or lakehouse_root(spark)))
    return rows


def alert_landing(root: str) -> str:
    """The folder below a lakehouse root where alert files land, one more with each run."""
    return f"{root}/landing/alerts"


def alert_export_to_digest(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                           threshold: int = ALERT_THRESHOLD,
                           root: str | None = None) -> DataFrame:
    """Export the alert file, digest it into the notification and publish it to the outbox."""
    root = root or lakehouse_root(spark)
    return alerts.export_to_digest(
        spark, failed_payment_alerts(spark, source_dir, run_ts, threshold, export=False),
        alert_landing(root), f"{root}/outbox/alerts")


# --- streams ------------------------------------------------------------------------------

def _digest(source_dir: str) -> str:
    return hashlib.md5(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


# Version of the streams' stateful plans. A checkpoint only restores into the plan that
# wrote it, so a change to a stream's deduplication or aggregation state moves to a new
# version folder (fresh state and output) instead of failing on the old checkpoint.
STREAM_LAYOUT = "v2"


def _stream_paths(spark: SparkSession, name: str, source_dir: str, root: str | None):
    """Output folder and checkpoint of a stream over ``source_dir``.

    The checkpoint sits inside the stream's own folder, so output and progress always
    travel together: a restart resumes exactly where the written output ends.
    """
    base = (f"{root or lakehouse_root(spark)}/streams/{name}/{STREAM_LAYOUT}/"
            f"{_digest(source_dir)}")
    return f"{base}/output", f"{base}/_checkpoint"


def alert_file_lines(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Lines of each landed CSV alert file, processed once per file by a stream."""
    sink, ckpt = _stream_paths(spark, "alert_file_lines", source_dir, root)
    stream_alerts.start_alert_file_lines(
        stream_feed(spark, source_dir, "alert_files", ALERT_FILES_SCHEMA), sink, ckpt
    ).awaitTermination()
    return read_sink(spark, sink, ["bucket", "object_key", "line_no", "line"])


def alert_digest_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Notification messages appended once per landed CSV alert file with data lines."""
    outbox, ckpt = _stream_paths(spark, "alert_digest", source_dir, root)
    stream_alerts.start_alert_digest(
        stream_feed(spark, source_dir, "alert_files", ALERT_FILES_SCHEMA), outbox, ckpt
    ).awaitTermination()
    return read_sink(spark, outbox, ["bucket", "object_key", "event_time", "customer_count",
                                     "subject", "message"])


def alert_digest_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alert digest computed in batch over all notifications."""
    return alerts.alert_digest(read_feed(spark, source_dir, "alert_files"))


def failed_payment_alerts_stream(spark: SparkSession, source_dir: str, run_ts: RunTs = RUN_TS,
                                 threshold: int = ALERT_THRESHOLD,
                                 root: str | None = None) -> DataFrame:
    """Running failed-payment counts per customer from the payment stream, over threshold."""
    base, ckpt = _stream_paths(spark, "failed_payment_counts", source_dir, root)

    def owners() -> DataFrame:
        return silver(spark, source_dir, "loans", run_ts)

    stream_payments.start_failed_payment_counts(
        stream_feed(spark, source_dir, "loan_payments"), owners, threshold,
        f"{base}/counts", f"{base}/alerts", ckpt).awaitTermination()
    return stream_payments.customers_over_threshold(
        read_sink(spark, f"{base}/counts", ["loan_id", "failed_payments"]), owners(), threshold)


def silver_transactions_stream(spark: SparkSession, source_dir: str,
                               root: str | None = None) -> DataFrame:
    """Silver transactions ingested incrementally by a restartable stream. Without ``root``,
    silver_db.silver_transactions shows the stream's table from then on."""
    table, ckpt = _stream_paths(spark, "silver_transactions", source_dir, root)
    stream_txns.start_silver_transactions(
        stream_feed(spark, source_dir, "account_txns"), table, ckpt).awaitTermination()
    spec = SPECS["transactions"]
    cols = [*spec.business_columns, spec.ingestion_column, "bronze_file_name", "row_hash",
            *spec.partition_by]
    rows = spark.read.parquet(table).select(*cols)
    if root is None:
        publish_state(rows, f"{silver_plan.SILVER_DB}.{spec.silver_table}", table, spec.partition_by)
    return rows
