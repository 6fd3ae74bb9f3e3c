"""Loan book and transaction reports agree with their reference SQL and with worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import lending, lending_sql
from ledgerlake.specs import LOANS
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    (jobs.loan_status_history, lending_sql.LOAN_STATUS_HISTORY_SQL),
    (jobs.loan_arrears, lending_sql.LOAN_ARREARS_SQL),
    (jobs.loan_portfolio_kpis, lending_sql.LOAN_PORTFOLIO_KPIS_SQL),
    (jobs.customer_360_latest, lending_sql.CUSTOMER_360_LATEST_SQL),
    (jobs.settlement_account_daily, lending_sql.SETTLEMENT_ACCOUNT_DAILY_SQL),
    (jobs.silver_transactions_late_rows, lending_sql.SILVER_TRANSACTIONS_LATE_ROWS_SQL),
    (jobs.unusual_transactions, lending_sql.UNUSUAL_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, duck_small, duck_odd, job, sql, folder):
    duck = duck_small if folder == "sf0.01" else duck_odd
    assert_same_rows(job(spark, data_dir(folder)).collect(), duck.execute(sql).fetchall())


def _file(day: str, part: int = 0) -> str:
    return f"s3://landing/loans/ingest_date={day}/part-{part}.csv"


def test_status_history_of_a_loan(spark):
    # Made-up records of one loan, out of order, with a replay and a file without a date.
    rows = [("Defaulted", 5.0, _file("2024-03-01")), ("Active", 5.0, _file("2024-01-01")),
            ("Active", 6.0, _file("2024-02-01")), ("Active", 5.0, _file("2024-04-01")),
            ("Active", 7.0, _file("2024-04-01", 1)), ("Closed", 7.0, "s3://landing/loans/undated.csv")]
    loans = spark.createDataFrame(rows, "status string, principal double, bronze_file_name string").withColumns(
        {c: F.lit("L1") for c in LOANS.business_columns if c not in ("status", "principal")}).repartition(3)
    found = lending.status_history(loans, LOANS.business_columns).orderBy("period_no").collect()
    day = dt.date.fromisoformat
    assert [tuple(r)[1:] for r in found] == [
        (1, "Active", day("2024-01-01"), day("2024-03-01")), (2, "Defaulted", day("2024-03-01"), day("2024-04-01")),
        (3, "Active", day("2024-04-01"), None)]


def test_arrears_of_a_few_loans(spark):
    # Made-up payments: L1 failed again after a success, L2 on the day of one, L3 never succeeded.
    loans = spark.createDataFrame([(x, "C1", "Active") for x in ("L1", "L2", "L3")],
                                  "loan_id string, customer_id string, status string")
    pays = [("L1", 1, 10.0, "Failed"), ("L1", 2, 10.0, "Successful"), ("L1", 3, 7.0, "Failed"), ("L1", 3, 1.0, "failed"),
            ("L1", 4, 5.0, "Failed"), ("L2", 2, 10.0, "Successful"), ("L2", 2, 10.0, "Failed"), ("L3", 5, 2.0, "Failed"),
            ("L4", 1, 2.0, "Failed")]
    payments = spark.createDataFrame([(x, dt.date(2024, 1, d), a, s) for x, d, a, s in pays],
                                     "loan_id string, payment_date date, amount double, status string")
    found = {r.loan_id: tuple(r)[3:] for r in lending.arrears(loans, payments).collect()}
    assert found == {"L1": (dt.date(2024, 1, 2), dt.date(2024, 1, 3), 2, 12.0), "L3": (None, dt.date(2024, 1, 5), 1, 2.0)}


def _ranking_quality(rows: list[tuple[float, int]]) -> float:
    good, bad = [x for x, y in rows if y == 0], [x for x, y in rows if y == 1]
    return sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(good) * len(bad))


def test_default_scores_rank_and_are_calibrated(spark):
    folder = data_dir("sf0.1")  # the smallest with 100 test rows of each class
    risk = jobs.loan_risk_scoring(spark, folder, publish=False)
    scores = jobs.loan_default_scores(spark, folder)
    assert scores.count() == risk.count()
    assert scores.where("default_probability IS NULL OR NOT default_probability BETWEEN 0 AND 1").count() == 0
    rates = {r.loan_id: r.interest_rate for r in risk.collect()}
    test = [r for r in scores.collect() if r.is_test]
    own = _ranking_quality([(r.default_probability, r.is_defaulted) for r in test])
    assert own >= _ranking_quality([(rates[r.loan_id], r.is_defaulted) for r in test]) - 0.03
    share = sum(r.is_defaulted for r in test) / len(test)
    assert abs(sum(r.default_probability for r in test) / len(test) - share) < 0.1
