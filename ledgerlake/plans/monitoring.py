"""Reports over the silver transactions: the settlement account, late files and unusual amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.lineage import landing_date


def daily_totals(txns: DataFrame, account_id: str) -> DataFrame:
    """Rows and summed amount of one account by txn_date and txn_type. The sums are built where the rows
    are read, so an account with a large share of them costs no more than others."""
    return (txns.where(F.col("account_id") == account_id).groupBy("txn_date", "txn_type")
            .agg(F.count("*").alias("txn_count"), F.sum("amount").alias("total_amount")))


def late_rows(txns: DataFrame, days: int = 30) -> DataFrame:
    """Transactions whose file landed ``days`` or more days after them, by month of landing."""
    landed = txns.select("txn_date", landing_date("bronze_file_name").alias("landed"))
    return (landed.where(F.datediff("landed", "txn_date") >= days)
            .groupBy(F.year("landed").alias("landing_year"), F.month("landed").alias("landing_month"))
            .agg(F.count("*").alias("late_rows")))


def unusual_amounts(txns: DataFrame, factor: float, days: int, min_txns: int) -> DataFrame:
    """Transactions of more than ``factor`` times the mean amount, without sign, that their account moved
    on the ``days`` days before, given ``min_txns`` or more transactions then.

    The window runs over days, not transactions, so the busiest account adds no more than its days.
    """
    before = (Window.partitionBy("account_id").orderBy(F.unix_date("txn_date")).rangeBetween(-days, -1))
    daily = txns.groupBy("account_id", "txn_date").agg(F.count("*").alias("n"), F.sum(F.abs("amount")).alias("moved"))
    usual = daily.select("account_id", "txn_date", F.sum("n").over(before).alias("prior_txns"),
                         (F.sum("moved").over(before) / F.sum("n").over(before)).alias("usual_amount"))
    return (txns.join(usual.where(F.col("prior_txns") >= min_txns), ["account_id", "txn_date"])
            .where(F.abs("amount") > factor * F.col("usual_amount"))
            .select("txn_id", "account_id", "txn_date", "txn_type", "amount", "merchant", "location",
                    "prior_txns", "usual_amount"))
