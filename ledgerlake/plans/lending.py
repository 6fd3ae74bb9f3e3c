"""The loan book over time: status history, arrears and key figures.

Only ``current`` rows count for arrears and key figures, so a retried payment or a changed loan is one
row, not two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.lineage import landing_date
from ledgerlake.operators.cleaning import keep_greatest
from ledgerlake.specs import STATUS_DEFAULTED, STATUS_FAILED, STATUS_SUCCESSFUL, EntitySpec


def current_rows(silver: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per entity id, from the greatest file name; of several there, the one greatest in its
    business columns in turn, NULL lowest. The row hash is left out: it would take up much of what is moved."""
    return keep_greatest(silver.drop("row_hash"), [spec.entity_id], ["bronze_file_name", *spec.business_columns])


def status_history(loans: DataFrame, business_columns: tuple[str, ...]) -> DataFrame:
    """Periods of equal status of each loan: period_no, status, valid_from and valid_to.

    A record counts once, when its first dated file landed; later copies are replays. Records of one loan
    go by landing date, file name and status. A period ends when the loan's next one begins; the last has
    no end. Rows of files without a landing date are left out.
    """
    landed = F.struct(landing_date("bronze_file_name").alias("date"), F.col("bronze_file_name").alias("file"))
    records = (loans.where(landing_date("bronze_file_name").isNotNull())
               .groupBy(*business_columns).agg(F.min(landed).alias("landed")))
    by_loan = Window.partitionBy("loan_id")
    order = by_loan.orderBy("landed", "status")
    changes = (records.select("loan_id", "status", "landed", F.lag("status").over(order).alias("before"))
               .where(~F.col("status").eqNullSafe(F.col("before"))))
    return changes.select(
        "loan_id", F.row_number().over(order).alias("period_no"), "status", F.col("landed.date").alias("valid_from"),
        F.lead("landed.date").over(order).alias("valid_to"))


def _when(status: str, value: Column) -> Column:
    return F.when(F.col("status") == status, value)


def arrears(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Loans with payments that failed after their last successful one, from current rows.

    Payments are summed up per loan and day first: what is open depends on the loan's last success, and
    the days of a loan are few however many payments it has. A failure on the day of the last success is
    not open. Statuses are compared exactly.
    """
    days = payments.groupBy("loan_id", "payment_date").agg(
        F.max(_when(STATUS_SUCCESSFUL, F.col("payment_date"))).alias("success"),
        F.count(_when(STATUS_FAILED, F.lit(1))).alias("failures"),
        F.sum(_when(STATUS_FAILED, F.col("amount"))).alias("amount"))
    last = F.max("success").over(Window.partitionBy("loan_id")).alias("last_success_date")
    open_days = days.select("*", last).where(
        (F.col("failures") > 0) & (F.col("last_success_date").isNull() | (F.col("payment_date") > F.col("last_success_date"))))
    late = open_days.groupBy("loan_id").agg(
        F.first("last_success_date").alias("last_success_date"), F.min("payment_date").alias("first_failed_date"),
        F.sum("failures").alias("open_failures"), F.sum("amount").alias("failed_amount"))
    return loans.select("loan_id", "customer_id", "status").join(late, "loan_id")


def portfolio_kpis(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Volume, rates, defaults and payments by loan type and start year, from current rows.

    Payment counts are NULL where a group has no payments at all."""
    paid = payments.groupBy("loan_id").agg(F.count("*").alias("num_payments"),
                                           F.count_if(F.col("status") == STATUS_FAILED).alias("failed_payments"))
    defaulted = F.count_if(F.col("status") == STATUS_DEFAULTED)
    return loans.join(paid, "loan_id", "left").groupBy("loan_type", "start_year").agg(
        F.count("*").alias("num_loans"), F.sum("principal").alias("total_principal"),
        F.avg("interest_rate").alias("avg_interest_rate"), defaulted.alias("defaulted_loans"),
        (defaulted / F.count("*")).alias("default_rate"), F.sum("num_payments").alias("num_payments"),
        F.sum("failed_payments").alias("failed_payments"))
