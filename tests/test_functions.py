"""Parsing, hashing and line-splitting rules on small rows built here."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from ledgerlake.functions import (
    duration_years,
    parse_date,
    parse_percent,
    row_hash,
    split_lines,
    status_flag,
)


def test_parse_date_is_strict(spark):
    cases = {
        "2024-01-05": dt.date(2024, 1, 5), "2024-02-29": dt.date(2024, 2, 29),
        "2023-02-29": None, "1990-02-30": None, " 2024-01-05": None, "2024-01-05 ": None,
        "2024-1-5": None, "01/05/2024": None, "2024-01-05T09:15:00Z": None,
        "2025-12-31 10:13:00": None, "N/A": None, "bad-date": None, "": None,
        "+2024-01-05": None, "9999-99-99": None, "２０２４-01-05": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = dict(df.select("s", parse_date("s").alias("d")).collect())
    assert got.pop(None) is None
    assert got == cases


def test_parse_percent_keeps_percent_units(spark):
    cases = {"5.5%": 5.5, " 7 %": 7.0, "1%2": 12.0, "7.25": 7.25, "%": None, "abc": None,
             "5,5%": None, "7d": None, "Infinity": None, "0x1p3": None, "-1.5%": -1.5,
             "1e2%": 100.0, ".5%": 0.5, "": None, "\t3.0%\t": 3.0}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", parse_percent("s").alias("r")).collect())
    assert got == cases


def test_duration_truncates_toward_zero_and_flag_is_exact(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 1, 1), dt.date(2021, 12, 30), "Defaulted"),
         (dt.date(2020, 1, 1), dt.date(2019, 1, 1), "defaulted"),
         (dt.date(2020, 1, 1), None, None)], "s date, e date, st string")
    got = df.select(duration_years("s", "e").alias("y"), status_flag("st", "Defaulted")
                    .alias("f")).collect()
    assert [tuple(r) for r in got] == [(1, 1), (-1, 0), (None, 0)]


def test_row_hash_pipe_skips_nulls_and_json_does_not(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), ("é|x", "y", "z")],
                               "c1 string, c2 string, c3 string")
    rows = df.select(row_hash(["c1", "c2", "c3"]).alias("p"),
                     row_hash(["c1", "c2", "c3"], "json").alias("j")).collect()
    def sha(s):
        return hashlib.sha256(s.encode("utf-8")).hexdigest()

    assert rows[0].p == rows[1].p == sha("a|b")
    assert rows[2].p == sha("é|x|y|z")
    assert rows[0].j != rows[1].j
    assert rows[0].j == sha(json.dumps({"c1": "a", "c3": "b"}, separators=(",", ":")))
    assert rows[2].j == sha(json.dumps({"c1": "é|x", "c2": "y", "c3": "z"},
                                       separators=(",", ":"), ensure_ascii=False))


def test_split_lines_handles_every_line_end(spark):
    bodies = {
        "h\nA\nB\n": ["h", "A", "B"], "h\r\nA\r\nB": ["h", "A", "B"], "h\rA": ["h", "A"],
        "": [], "h": ["h"], "h\n": ["h"], "h\n\n": ["h", ""],
        "h A\u0085B\u000bC\u001eD": ["h", "A", "B", "C", "D"], "\n": [""],
    }
    df = spark.createDataFrame([(k,) for k in bodies], "b string")
    got = {r.b: r.l for r in df.select("b", split_lines("b").alias("l")).collect()}
    assert got == bodies


def test_parsing_runs_without_python(spark):
    df = spark.createDataFrame([("2024-01-05", "5%")], "d string, r string")
    plan = df.select(parse_date("d"), parse_percent("r"), split_lines("d"),
                     row_hash(["d", "r"]), F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_infer_types_takes_the_narrowest_type_all_values_fit(spark):
    from ledgerlake.sources.schema_check import infer_types

    rows = [("1", "1.5", "2024-01-05", "2024-01-05 10:13:00", "true", "00123", None, 2.0),
            ("-7", "3", "2023-12-31", "2024-01-05T09:15:00", "FALSE", "12345-6789", None, 1.0),
            (None, "1e3", "2024-02-29", None, None, "00001", None, None)]
    df = spark.createDataFrame(rows, "i string, d string, dt string, ts string, b string, "
                                     "zip string, empty string, x double")
    got = {r.column_name: r.inferred_type for r in infer_types(df, "t").collect()}
    assert got == {"i": "bigint", "d": "double", "dt": "date", "ts": "timestamp",
                   "b": "boolean", "zip": "string", "empty": "string", "x": "double"}
