"""Early warning for collections: how likely a loan payment is to fail, by what is known before its date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.ml import forest_probability
from ledgerlake.sources.storage import ensure_checkpoint_dir
from ledgerlake.specs import STATUS_FAILED

FEATURES = ["interest_rate", "principal", "term_days", "days_since_start", "payments_before", "failed_share_before",
            "days_since_failure"]


def with_history(payments: DataFrame) -> DataFrame:
    """Add what the loan's payments of earlier dates tell: ``payments_before``, ``failed_before`` and
    ``last_failure``, the date of the latest failed one.

    Payments are summed up per loan and day first, so a loan with very many payments has few rows in the
    running totals, and payments of one day know nothing of each other.
    """
    failed = F.col("status") == STATUS_FAILED
    days = payments.groupBy("loan_id", "payment_date").agg(F.count("*").alias("paid"), F.count_if(failed).alias("failed"))
    earlier = Window.partitionBy("loan_id").orderBy("payment_date").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(
        "loan_id", "payment_date", F.coalesce(F.sum("paid").over(earlier), F.lit(0)).alias("payments_before"),
        F.coalesce(F.sum("failed").over(earlier), F.lit(0)).alias("failed_before"),
        F.max(F.when(F.col("failed") > 0, F.col("payment_date"))).over(earlier).alias("last_failure"))
    return payments.join(known, ["loan_id", "payment_date"])


def payment_failure_scores(loans: DataFrame, payments: DataFrame, cutoff: str) -> DataFrame:
    """Payments dated ``cutoff`` or later with their probability of failing, learned from all earlier ones.

    Both tables hold current rows. Payments without a loan are left out. A payment's probability depends on
    its date, its loan's terms and the loan's payments of earlier dates, and on nothing else: neither on
    how it went itself nor on any payment of the same day or later.
    """
    terms = loans.select("loan_id", "interest_rate", "principal", "start_date",
                         F.date_diff("end_date", "start_date").alias("term_days"))
    rows = with_history(payments).join(terms, "loan_id").select(
        "payment_id", "loan_id", "payment_date", F.coalesce(F.col("status") == STATUS_FAILED, F.lit(False)).alias("has_failed"),
        "interest_rate", "principal", "term_days", F.date_diff("payment_date", "start_date").alias("days_since_start"),
        "payments_before", F.try_divide("failed_before", "payments_before").alias("failed_share_before"),
        F.date_diff("payment_date", "last_failure").alias("days_since_failure"),
        (F.col("payment_date") >= F.lit(cutoff).cast("date")).alias("is_new"))
    ensure_checkpoint_dir(rows.sparkSession)
    scored = forest_probability(rows.checkpoint(), FEATURES, "has_failed", "is_new", "failure_probability",
                                order=["payment_id"])
    return scored.where("is_new").select("payment_id", "loan_id", "payment_date", "has_failed", "failure_probability")
