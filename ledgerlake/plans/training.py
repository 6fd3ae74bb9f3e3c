"""Training data for the loan models, built from the raw feeds (not silver).

The model cleaning keeps every repeat: it neither fills loans nor deduplicates anything,
and it requires principal, which silver fills instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import null_sentinel, parse_date, parse_percent
from ledgerlake.operators.cleaning import complete_rows, fill_defaults, require_values
from ledgerlake.specs import END_DATE_SENTINEL, PAYMENT_DATE_SENTINEL, STATUS_FAILED

# Payment statuses counted as model features, by feature name (exact text).
PAYMENT_STATUSES = {"num_successful": "Successful", "num_pending": "Pending",
                    "num_failed": STATUS_FAILED, "num_unknown": "Unknown"}

# Features of the default classifier, in vector order. The four status counts reveal the
# label (default_label is num_failed > 0), so accuracy with them says nothing about
# predicting real defaults; LEAK_FREE_FEATURES leaves them out.
DEFAULT_FEATURES = ["principal", "interest_rate", "total_payment_amount", "num_payments",
                    "num_successful", "num_pending", "num_failed", "num_unknown"]
LEAK_FREE_FEATURES = ["principal", "interest_rate", "total_payment_amount", "num_payments"]
# Features of the payment-total regression (everything but its target).
PAYMENT_FEATURES = ["principal", "interest_rate", "num_payments", "num_successful",
                    "num_pending", "num_failed", "num_unknown"]
IDENTIFIERS = ["loan_id", "customer_id", "loan_type"]


def ml_clean_loans(raw: DataFrame) -> DataFrame:
    """Parse rate and dates (end-date sentinel 9999-99-99 is NULL); keep rows with loan_id,
    customer_id, start_date and principal. No fill, no dedup."""
    df = raw.select(
        "loan_id", "customer_id", "loan_type",
        parse_date("start_date").alias("start_date"),
        parse_date(null_sentinel("end_date", END_DATE_SENTINEL)).alias("end_date"),
        "principal",
        parse_percent("interest_rate").alias("interest_rate"),
        "status")
    return require_values(df, ["loan_id", "customer_id", "start_date", "principal"])


def ml_clean_payments(raw: DataFrame) -> DataFrame:
    """Parse the date ('N/A' is NULL), fill method, status and amount, keep rows with a
    loan_id. Repeats and orphans stay."""
    df = raw.select(
        "payment_id", "loan_id",
        parse_date(null_sentinel("payment_date", PAYMENT_DATE_SENTINEL)).alias("payment_date"),
        "amount", "method", "status")
    df = fill_defaults(df, {"method": "Unknown", "status": "Unknown", "amount": 0.0})
    return require_values(df, ["loan_id"])


def payment_features(payments: DataFrame) -> DataFrame:
    """Per loan_id: total_payment_amount, num_payments, the four exact-status counts and
    default_label (1 when any payment failed)."""
    counts = [F.count_if(F.col("status") == F.lit(s)).alias(n) for n, s in PAYMENT_STATUSES.items()]
    return (payments.groupBy("loan_id")
            .agg(F.sum("amount").alias("total_payment_amount"),
                 F.count(F.lit(1)).alias("num_payments"), *counts)
            .withColumn("default_label", (F.col("num_failed") > 0).cast("int")))


def ml_training_table(loans: DataFrame, features: DataFrame) -> DataFrame:
    """Cleaned loan rows that have payments, with their payment features and label;
    rows with any NULL column are dropped."""
    return complete_rows(
        loans.join(features, "loan_id", "inner")
        .select(*IDENTIFIERS, "principal", "interest_rate", "total_payment_amount",
                "num_payments", *PAYMENT_STATUSES, "default_label"))
