"""Per-key rollups and the joins that attach them, for the gold tables.

Each rollup is one ``groupBy().agg()``: Spark aggregates partially inside every input
partition and shuffles one row per key and partition, so skewed keys (the settlement
account, customers with many loans) cost no more than others. Payments are rolled up per
loan *before* meeting the loan table, which shrinks that join from payment rows to loan
rows; since a loan id on k loan rows multiplies its payments k times, the per-loan sums are
the same whichever side is aggregated first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.specs import STATUS_FAILED, STATUS_SUSPENDED


def _failed(status: str = "status") -> F.Column:
    return F.count_if(F.col(status) == F.lit(STATUS_FAILED))


def loans_by_customer(loans: DataFrame) -> DataFrame:
    """num_loans, total_principal and the plain mean interest rate per customer_id."""
    return loans.groupBy("customer_id").agg(
        F.count("loan_id").alias("num_loans"),
        F.sum("principal").alias("total_principal"),
        F.avg("interest_rate").alias("avg_interest_rate"),
    )


def payment_owner(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Every payment row with customer_id, once per loan row carrying its loan_id.

    Payments whose loan_id matches no loan keep a NULL customer_id.
    """
    owners = loans.select("loan_id", "customer_id")
    return payments.join(owners, "loan_id", "left").select(*payments.columns, "customer_id")


def _payment_totals_by_loan(payments: DataFrame) -> DataFrame:
    return payments.groupBy("loan_id").agg(
        F.sum("amount").alias("total_paid"),
        F.count(F.lit(1)).alias("num_payments"),
        _failed().alias("failed_payments"),
    )


def _loan_multiplicity(loans: DataFrame) -> DataFrame:
    return loans.groupBy("loan_id").agg(F.count(F.lit(1)).alias("loan_rows"))


def payments_by_loan(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """total_paid, num_payments and failed_payments per loan_id over ``payment_owner``.

    A loan on k loan rows shows k times its real totals; orphan loan ids appear once.
    """
    k = F.coalesce(F.col("loan_rows"), F.lit(1))
    return (_payment_totals_by_loan(payments)
            .join(_loan_multiplicity(loans), "loan_id", "left")
            .select("loan_id",
                    (F.col("total_paid") * k).alias("total_paid"),
                    (F.col("num_payments") * k).alias("num_payments"),
                    (F.col("failed_payments") * k).alias("failed_payments")))


def payments_by_customer(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """total_paid, num_payments and failed_payments per customer_id over ``payment_owner``.

    Payments reach a customer once per loan row of their loan; orphans form the NULL group.
    """
    per_loan = _payment_totals_by_loan(payments)
    owners = loans.select("loan_id", "customer_id")
    return (per_loan.join(owners, "loan_id", "left")
            .groupBy("customer_id").agg(
                F.sum("total_paid").alias("total_paid"),
                F.sum("num_payments").alias("num_payments"),
                F.sum("failed_payments").alias("failed_payments")))


def accounts_by_customer(accounts: DataFrame) -> DataFrame:
    """num_accounts, total_balance, avg_balance and suspended_accounts per customer_id."""
    return accounts.groupBy("customer_id").agg(
        F.count("account_id").alias("num_accounts"),
        F.sum("balance").alias("total_balance"),
        F.avg("balance").alias("avg_balance"),
        F.count_if(F.col("status") == F.lit(STATUS_SUSPENDED)).alias("suspended_accounts"),
    )


def balance_by_customer(accounts: DataFrame) -> DataFrame:
    """avg_balance and num_accounts per customer_id (the owner measures of loan risk)."""
    return accounts.groupBy("customer_id").agg(
        F.avg("balance").alias("avg_balance"),
        F.count("account_id").alias("num_accounts"),
    )


def transactions_by_account(txns: DataFrame) -> DataFrame:
    """total_txn_amount (signed sum as stored) and txn_count per account_id."""
    return txns.groupBy("account_id").agg(
        F.sum("amount").alias("total_txn_amount"),
        F.count(F.lit(1)).alias("txn_count"),
    )


def transactions_by_customer(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transaction totals per customer through the distinct (account, owner) pairs.

    Transactions are first rolled up per account, so the join meets one row per account
    however many transactions a hot account has; each account total then counts for every
    customer paired with it. Accounts without an owner pair count for nobody.
    """
    pairs = accounts.select("account_id", "customer_id").dropDuplicates()
    return (transactions_by_account(txns)
            .join(pairs, "account_id", "inner")
            .groupBy("customer_id").agg(
                F.sum("total_txn_amount").alias("total_txn_amount"),
                F.sum("txn_count").alias("txn_count")))
