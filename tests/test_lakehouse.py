"""Writes, registrations and schema handling in fresh folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.lineage import DEFAULT_RUN_TS
from ledgerlake.plans import lakehouse
from ledgerlake.plans.silver import publish_silver, silver, silver_path
from ledgerlake.sources.catalog import discover_tables, refresh_schema, register_table
from ledgerlake.sources.feeds import (
    FeedSchemaError,
    read_declared_csv,
    read_feed,
    read_inferred_csv,
)
from ledgerlake.sources.storage import SchemaChangeError
from ledgerlake.specs import ACCOUNTS, CUSTOMERS, LOANS, STANDALONE_ACCOUNTS_SCHEMA
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SRC = data_dir("sf0.001")


def test_publish_replaces_partitioned_table_and_reruns_identically(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    df = silver(spark, SRC, "accounts", DEFAULT_RUN_TS)
    first = publish_silver(df, ACCOUNTS, root, register=False).collect()
    again = publish_silver(df, ACCOUNTS, root, register=False).collect()
    assert_same_rows(first, df.collect())
    assert_same_rows(again, first)
    parts = os.listdir(silver_path(root, ACCOUNTS))
    assert any(p.startswith("year=") for p in parts)


def test_customers_refuse_a_schema_change_and_stay_untouched(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    df = silver(spark, SRC, "customers", DEFAULT_RUN_TS)
    publish_silver(df, CUSTOMERS, root, register=False)
    before = spark.read.parquet(silver_path(root, CUSTOMERS)).count()
    with pytest.raises(SchemaChangeError):
        publish_silver(df.withColumn("extra", F.lit(1)), CUSTOMERS, root, register=False)
    assert spark.read.parquet(silver_path(root, CUSTOMERS)).count() == before
    assert "extra" not in spark.read.parquet(silver_path(root, CUSTOMERS)).columns


def test_loans_may_replace_their_schema(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    df = silver(spark, SRC, "loans", DEFAULT_RUN_TS)
    publish_silver(df, LOANS, root, register=False)
    out = publish_silver(df.withColumn("extra", F.lit(1)), LOANS, root, register=False)
    assert "extra" in out.columns


def test_pii_marking_survives_write_and_read(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    back = publish_silver(silver(spark, SRC, "customers", DEFAULT_RUN_TS), CUSTOMERS, root,
                          register=False)
    reread = spark.read.parquet(silver_path(root, CUSTOMERS))
    marks = {f.name: f.metadata.get("pii") for f in reread.schema.fields}
    assert {c for c, m in marks.items() if m} == {"email", "phone", "dob"}
    rows = {r.column_name: r.is_pii for r in lakehouse.pii_columns(back).collect()}
    assert list(rows) == back.columns


def test_register_is_idempotent_and_shows_all_partitions(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    df = silver(spark, SRC, "accounts", DEFAULT_RUN_TS)
    publish_silver(df, ACCOUNTS, root, register=False)
    name = "reg_test_db.silver_accounts"
    assert register_table(spark, name, silver_path(root, ACCOUNTS), partitioned=True)
    assert not register_table(spark, name, "/nowhere", partitioned=True)
    assert spark.table(name).count() == df.count()
    part_cols = {c.name for c in spark.catalog.listColumns(name) if c.isPartition}
    assert part_cols == {"year", "month"}


def test_discovery_describes_registered_tables(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    df = silver(spark, SRC, "loans", DEFAULT_RUN_TS)
    publish_silver(df, LOANS, root, register=False)
    out = discover_tables(spark, [("disc_db", "silver_loans", silver_path(root, LOANS), True),
                                  ("disc_db", "bronze_loans", f"{SRC}/loans.parquet", False)])
    rows = {(r.table_name, r.column_name): (r.data_type, r.is_partition) for r in out.collect()}
    assert rows[("silver_loans", "start_year")] == ("int", True)
    assert rows[("silver_loans", "loan_type")][1] is True
    assert rows[("bronze_loans", "principal")] == ("double", False)
    again = discover_tables(spark, [("disc_db", "bronze_loans", "/elsewhere", False)])
    assert again.count() == 9


def test_refresh_schema_reports_and_applies_changes(spark):
    base = tempfile.mkdtemp(prefix="refresh-")
    path = os.path.join(base, "t")
    spark.createDataFrame([(1, "a", 1.0)], "a int, b string, gone double").write.parquet(path)
    register_table(spark, "ref_db.t", path)
    assert refresh_schema(spark, "ref_db.t", path).count() == 0
    spark.createDataFrame([(2, "b", "x")], "a int, b string, c string").write.mode(
        "overwrite").parquet(path)
    diff = {(r.column_name, r.change, r.old_type, r.new_type)
            for r in refresh_schema(spark, "ref_db.t", path).collect()}
    assert diff == {("c", "added", None, "string"), ("gone", "removed", "double", None)}
    assert "c" in spark.table("ref_db.t").columns
    spark.createDataFrame([(3, "c", "y")], "a bigint, b string, c string").write.mode(
        "overwrite").parquet(path)
    diff = {(r.column_name, r.change) for r in refresh_schema(spark, "ref_db.t", path).collect()}
    assert ("a", "type_changed") in diff
    assert dict(spark.table("ref_db.t").dtypes)["a"] == "bigint"


def test_declared_csv_rejects_a_header_in_another_order(spark):
    # The account rows below are made up for the test.
    base = tempfile.mkdtemp(prefix="csv-")
    good, bad = os.path.join(base, "good"), os.path.join(base, "bad")
    os.makedirs(good)
    os.makedirs(bad)
    with open(os.path.join(good, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("account_id,customer_id,account_type,balance,open_date,status\n"
                 "ACC1,CUST1,Savings,10.5,2024-01-02,Active\nACC2,CUST2,,,N/A,\n")
    with open(os.path.join(bad, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("account_id,customer_id,account_type,open_date,status,balance\n"
                 "ACC1,CUST1,Savings,2024-01-02,Active,10.5\n")
    inferred = dict(read_inferred_csv(spark, good).dtypes)
    assert inferred["balance"] == "double" and inferred["account_id"] == "string"
    rows = read_declared_csv(spark, good, STANDALONE_ACCOUNTS_SCHEMA).collect()
    assert rows[1].account_type is None and rows[1].balance is None
    assert rows[0].src_file.endswith("a.csv")
    with pytest.raises(Exception):
        read_declared_csv(spark, bad, STANDALONE_ACCOUNTS_SCHEMA).collect()


def test_feed_with_shifted_columns_stops_the_load(spark):
    base = tempfile.mkdtemp(prefix="feed-")
    raw = spark.read.parquet(f"{SRC}/loans.parquet")
    shifted = ["customer_id", "loan_id"] + raw.columns[2:]
    raw.select(*shifted).write.parquet(os.path.join(base, "loans.parquet"))
    with pytest.raises(FeedSchemaError):
        read_feed(spark, base, "loans")


def test_lakehouse_refresh_writes_silver_then_gold(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    counts = dict(lakehouse.lakehouse_refresh(spark, SRC, root, DEFAULT_RUN_TS).collect())
    assert counts["customer_360"] == counts["silver_customers"]
    assert counts["loan_risk_scoring"] == counts["silver_loans"]
    assert spark.table("gold_db.customer_360").count() == counts["customer_360"]
    assert spark.table("silver_db.silver_loans").count() == counts["silver_loans"]
    again = dict(lakehouse.lakehouse_refresh(spark, SRC, root, DEFAULT_RUN_TS).collect())
    assert again == counts


def test_schema_guard_reports_and_skips_disallowed_changes(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    assert lakehouse.silver_schema_guard(spark, SRC, root, DEFAULT_RUN_TS).count() == 0
    old = silver(spark, SRC, "customers", DEFAULT_RUN_TS).drop("zip")
    publish_silver(old, CUSTOMERS, root, register=False)
    rows = lakehouse.silver_schema_guard(spark, SRC, root, DEFAULT_RUN_TS).collect()
    assert ("silver_customers", "zip", "added", False) in {
        (r.table_name, r.column_name, r.change, r.allowed) for r in rows}
    assert all(r.table_name == "silver_customers" and not r.allowed for r in rows)
    assert "zip" not in spark.read.parquet(silver_path(root, CUSTOMERS)).columns


def test_standalone_accounts_from_csv(spark):
    from ledgerlake.plans.silver import accounts_standalone_from_csv

    # The account rows below are made up for the test.
    base = tempfile.mkdtemp(prefix="csvjob-")
    land, out = os.path.join(base, "land"), os.path.join(base, "out")
    os.makedirs(land)
    with open(os.path.join(land, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("account_id,customer_id,account_type,balance,open_date,status\n"
                 "ACC1,CUST1,Savings,10.5,2024-01-02,Active\n"
                 "ACC1,CUST1,Savings,10.5,2024-01-02,Active\n"
                 "ACC2,CUST2,,,N/A,\n,CUST3,Savings,1.0,2024-01-02,Active\n")
    rows = accounts_standalone_from_csv(spark, land, out, DEFAULT_RUN_TS).collect()
    assert sorted((r.account_id, r.account_type, r.balance, str(r.open_date), r.status)
                  for r in rows) == [("ACC1", "Savings", 10.5, "2024-01-02", "Active"),
                                     ("ACC2", "Unknown", 0.0, "None", "active")]
    assert spark.read.parquet(out).count() == 2


def test_register_silver_accounts_refuses_a_table_registered_elsewhere(spark):
    first, second = tempfile.mkdtemp(prefix="lake-"), tempfile.mkdtemp(prefix="lake-")
    spark.sql("DROP TABLE IF EXISTS silver_db.silver_accounts")
    rows = lakehouse.register_silver_accounts(spark, SRC, first, DEFAULT_RUN_TS).collect()
    assert sum(r.row_count for r in rows) == silver(spark, SRC, "accounts").count()
    again = lakehouse.register_silver_accounts(spark, SRC, first, DEFAULT_RUN_TS).collect()
    assert sorted(again) == sorted(rows)
    with pytest.raises(ValueError):
        lakehouse.register_silver_accounts(spark, SRC, second, DEFAULT_RUN_TS)
    spark.sql("DROP TABLE IF EXISTS silver_db.silver_accounts")


def test_jobs_publish_their_tables_unless_told_not_to(spark):
    from ledgerlake import jobs

    root = tempfile.mkdtemp(prefix="lake-")
    spark.sql("DROP TABLE IF EXISTS silver_db.silver_loans")
    pure = jobs.silver_loans(spark, SRC, publish=False)
    assert not spark.catalog.tableExists("silver_db.silver_loans")
    written = jobs.silver_loans(spark, SRC)
    assert_same_rows(written.collect(), pure.collect())
    assert spark.table("silver_db.silver_loans").count() == pure.count()
    risk = jobs.loan_risk_scoring(spark, SRC, root=root)
    assert spark.table("gold_db.loan_risk_scoring").count() == risk.count() == pure.count()
    spark.sql("DROP TABLE IF EXISTS silver_db.silver_loans")


def test_alert_export_writes_one_csv_with_header(spark):
    from ledgerlake import jobs

    root = tempfile.mkdtemp(prefix="lake-")
    rows = jobs.failed_payment_alerts(spark, SRC, threshold=1, export=True, root=root)
    landing = jobs.alert_landing(root)
    files = [f for f in os.listdir(landing) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(landing, files[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "customer_id,first_name,last_name,failed_payments"
    assert len(lines) - 1 == rows.count() > 0
    digest = jobs.alert_export_to_digest(spark, SRC, threshold=1, root=root).collect()
    assert [r.customer_count for r in digest] == [len(lines) - 1]
    assert len([f for f in os.listdir(landing) if f.endswith(".csv")]) == 2


def test_silver_from_csv_landing_and_catalog_table(spark):
    from ledgerlake.plans.silver import silver_from_csv, silver_from_table

    # CSV landing files written here from the smallest loans feed.
    land = os.path.join(tempfile.mkdtemp(prefix="csvland-"), "loans")
    raw = spark.read.parquet(f"{SRC}/loans.parquet").drop("src_file")
    raw.coalesce(2).write.option("header", True).csv(land)
    keep = ["loan_id", "customer_id", "loan_type", "start_date", "end_date", "principal",
            "interest_rate", "status"]
    from_csv = silver_from_csv(spark, "loans", land, DEFAULT_RUN_TS)
    assert all(r.bronze_file_name.endswith(".csv") for r in from_csv.collect())
    from_parquet = silver(spark, SRC, "loans", DEFAULT_RUN_TS)
    assert_same_rows(from_csv.select(*keep).distinct().collect(),
                     from_parquet.select(*keep).distinct().collect())
    register_table(spark, "csvland_db.bronze_loans", f"{SRC}/loans.parquet")
    from_table = silver_from_table(spark, "loans", "csvland_db.bronze_loans", DEFAULT_RUN_TS)
    assert_same_rows(from_table.collect(), from_parquet.collect())


def test_gold_over_written_silver_reads_only_needed_columns(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    for entity in lakehouse.SILVER_ORDER:
        spark.sql(f"DROP TABLE IF EXISTS {lakehouse.silver_table_name(entity)}")
    lakehouse.lakehouse_refresh(spark, SRC, root, DEFAULT_RUN_TS).collect()
    plan = lakehouse.customer_360_from_catalog(spark)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "ReadSchema: struct<account_id:string,amount:double>" in text
    assert "ReadSchema: struct<loan_id:string,amount:double,status:string>" in text
    for entity in lakehouse.SILVER_ORDER:
        spark.sql(f"DROP TABLE IF EXISTS {lakehouse.silver_table_name(entity)}")


def test_stream_of_a_feed_with_a_missing_column_does_not_start(spark):
    from ledgerlake.sources.feeds import stream_feed

    base = tempfile.mkdtemp(prefix="feed-")
    (spark.read.parquet(f"{SRC}/loans.parquet").drop("interest_rate")
     .write.parquet(os.path.join(base, "loans.parquet")))
    with pytest.raises(FeedSchemaError):
        stream_feed(spark, base, "loans")


def test_a_single_deviating_file_is_reported_and_stops_the_load(spark):
    from ledgerlake import jobs
    from ledgerlake.specs import FEED_SCHEMAS

    base = tempfile.mkdtemp(prefix="feed-")
    for feed in FEED_SCHEMAS:
        spark.read.parquet(f"{SRC}/{feed}.parquet").write.parquet(f"{base}/{feed}.parquet")
    assert jobs.bronze_schema_check(spark, base).count() == 0
    (spark.read.parquet(f"{SRC}/loans.parquet").drop("interest_rate").coalesce(1)
     .write.mode("append").parquet(f"{base}/loans.parquet"))
    found = {(r.table_name, r.column_name, r.problem)
             for r in jobs.bronze_schema_check(spark, base).collect()}
    assert ("loans", "interest_rate", "missing") in found
    with pytest.raises(FeedSchemaError):
        jobs.silver_loans(spark, base)


def test_writing_jobs_run_side_by_side(spark):
    from concurrent.futures import ThreadPoolExecutor

    from ledgerlake import jobs

    work = [jobs.silver_accounts, jobs.silver_accounts_latest, jobs.register_silver_accounts,
            jobs.catalog_discovery, jobs.tag_pii, jobs.silver_customers]
    with ThreadPoolExecutor(len(work)) as pool:
        running = [pool.submit(lambda j=job: j(spark, SRC).collect()) for job in work]
        assert all(r.result() for r in running)
    assert spark.table("silver_db.silver_customers").count() > 0


def test_refresh_keeps_removed_columns_and_reports_mixed_types(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "t")
    spark.createDataFrame([(1, "a", 1.0)], "a int, b string, gone double").write.parquet(path)
    register_table(spark, "mixed_db.t", path)
    for n, kind in enumerate(("bigint", "int")):
        spark.createDataFrame([(2, "b")], f"a {kind}, b string").coalesce(1).write.mode(
            "append" if n else "overwrite").parquet(path)
    diff = {(r.column_name, r.change) for r in refresh_schema(spark, "mixed_db.t", path).collect()}
    assert diff == {("a", "type_changed"), ("gone", "removed")}
    assert dict(spark.table("mixed_db.t").dtypes) == {"a": "bigint", "b": "string", "gone": "double"}
    assert sorted(r.a for r in spark.table("mixed_db.t").collect()) == [2, 2]


def test_a_mix_of_types_that_cannot_be_read_keeps_the_entry(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "t")
    spark.createDataFrame([(1, "a")], "a bigint, b string").write.parquet(path)
    register_table(spark, "mixed_db.u", path)
    spark.createDataFrame([(2.5, "b")], "a double, b string").coalesce(1).write.mode("append").parquet(path)
    diff = [(r.column_name, r.change, r.new_type) for r in refresh_schema(spark, "mixed_db.u", path).collect()]
    assert diff == [("a", "type_changed", "string")]
    assert dict(spark.table("mixed_db.u").dtypes)["a"] == "bigint"
    assert spark.table("mixed_db.u").select("b").count() == 2
