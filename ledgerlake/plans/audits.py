"""Data-quality audits over the raw feeds and the silver tables.

They make the cleaning rules inspectable: how each raw date and rate text parses, what the
row fingerprints are, how many rows each silver job rejects or collapses, and which
payments or loans the gold tables silently drop or multiply.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.lineage import RunTs, row_hash
from ledgerlake.functions.parsing import parse_date, parse_percent
from ledgerlake.operators.cleaning import missing_required, stamped_rows
from ledgerlake.sources.feeds import read_feed
from ledgerlake.specs import SPECS

# Raw date columns of each feed.
DATE_COLUMNS = {
    "bank_customers": ("dob",),
    "deposit_accounts": ("open_date",),
    "loans": ("start_date", "end_date"),
    "loan_payments": ("payment_date",),
    "account_txns": ("txn_date",),
}

CUSTOMER_FEED_COLUMNS = ["customer_id", "first_name", "last_name", "dob", "email", "phone",
                         "address", "city", "state", "zip", "src_file"]


def date_parsing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct non-NULL raw date text of the feeds with the date it parses to.

    Each column is reduced to its distinct texts where it is read (partial aggregation),
    so only the few thousand distinct texts are shuffled, however large the feeds.
    """
    texts = [
        read_feed(spark, source_dir, feed).select(F.col(c).alias("raw_text"))
        .where(F.col("raw_text").isNotNull()).distinct()
        for feed, cols in DATE_COLUMNS.items() for c in cols
    ]
    raw = reduce(DataFrame.unionByName, texts).distinct()
    return raw.select("raw_text", parse_date("raw_text").alias("parsed"))


def interest_rate_parsing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct non-NULL raw interest-rate text with the percentage it parses to."""
    raw = (read_feed(spark, source_dir, "loans").select(F.col("interest_rate").alias("raw_text"))
           .where(F.col("raw_text").isNotNull()).distinct())
    return raw.select("raw_text", parse_percent("raw_text").alias("rate"))


def row_fingerprints(customers: DataFrame, encoding: str = "pipe") -> DataFrame:
    """customer_id, src_file and the content fingerprint of every raw customer row."""
    return customers.select(
        "customer_id", "src_file",
        row_hash(CUSTOMER_FEED_COLUMNS, encoding).alias("row_hash"))


def bronze_reject_report(spark: SparkSession, source_dir: str, run_ts: RunTs = None) -> DataFrame:
    """Per entity: rows read, rejected for a missing required value, collapsed as repeats,
    and written by the silver job. rows_read = missing + duplicate + written.

    One scan per feed: every row is fingerprinted as the silver job does and moved to the task of its
    fingerprint. Rows are counted there per (key, row_hash, rejected), so that no task holds the groups of
    all that it reads, and one small global aggregate turns those groups into the four counts (each kept
    group is one silver row).
    """
    parts = []
    for entity, spec in SPECS.items():
        rows = stamped_rows(read_feed(spark, source_dir, spec.feed), spec, run_ts)
        groups = (rows.select(spec.key, F.unhex(row_hash(rows.columns)).alias("_hash"),
                              missing_required(spec).alias("_rejected"))
                  .repartition("_hash").groupBy(spec.key, "_hash", "_rejected")
                  .agg(F.count(F.lit(1)).alias("_n")))
        parts.append(groups.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_read"),
            F.coalesce(F.sum(F.when(F.col("_rejected"), F.col("_n"))), F.lit(0))
            .alias("rows_missing_required"),
            F.count_if(~F.col("_rejected")).alias("rows_written"),
        ).select(F.lit(entity).alias("entity"), "*"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "entity", F.col("rows_read").cast("bigint"),
        F.col("rows_missing_required").cast("bigint"),
        (F.col("rows_read") - F.col("rows_missing_required") - F.col("rows_written"))
        .cast("bigint").alias("rows_duplicate"),
        F.col("rows_written").cast("bigint"))


def orphan_payments(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Silver payments whose loan_id matches no silver loan (exact text)."""
    known = loans.select("loan_id").distinct()
    return (payments.join(known, "loan_id", "left_anti")
            .select("payment_id", "loan_id", "payment_date", "amount", "status",
                    "bronze_file_name"))


def duplicate_loan_fanout(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Loan ids on more than one silver loan row, with how often the gold tables count
    each of their payments."""
    multi = (loans.groupBy("loan_id")
             .agg(F.count(F.lit(1)).alias("loan_rows"),
                  F.count_distinct("status").alias("distinct_statuses"))
             .where(F.col("loan_rows") > 1))
    pays = payments.groupBy("loan_id").agg(F.count(F.lit(1)).alias("payment_rows"))
    return (multi.join(pays, "loan_id", "left")
            .select("loan_id", "loan_rows", "distinct_statuses",
                    F.coalesce("payment_rows", F.lit(0)).cast("bigint").alias("payment_rows"),
                    (F.col("loan_rows") * F.coalesce("payment_rows", F.lit(0)))
                    .cast("bigint").alias("counted_payment_rows")))
