"""Reference SQL (DuckDB dialect) stating what the silver jobs return.

The SQL reads the raw feeds as tables named after them and is used by the tests to check
the Spark jobs. It is generated from the same ``EntitySpec`` objects as the jobs, but it
states each rule independently: regular expressions plus ``TRY_CAST`` for parsing,
``COALESCE`` for fills, ``DISTINCT`` / window ranking for deduplication.
"""

from __future__ import annotations

from ledgerlake.functions.lineage import DEFAULT_RUN_TS
from ledgerlake.specs import ACCOUNTS, CUSTOMERS, LOAN_PAYMENTS, LOANS, SPECS, TRANSACTIONS, EntitySpec

RUN_TS_SQL = f"TIMESTAMP '{DEFAULT_RUN_TS}'"


def date_sql(col: str) -> str:
    """Exact yyyy-MM-dd naming a real day, else NULL."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({col} AS DATE) END")


def percent_sql(col: str) -> str:
    """Every '%' removed, blanks trimmed, then a plain decimal number, else NULL."""
    t = f"trim(replace({col}, '%', ''), ' \t')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) END")


def double_text_sql(col: str) -> str:
    """A DOUBLE as text the way Spark casts it: plain below 1e7, else d.dddE<n>."""
    a = f"CAST(abs({col}) AS VARCHAR)"
    ip = f"split_part({a}, '.', 1)"
    digits = f"rtrim({ip} || split_part({a}, '.', 2), '0')"
    mant = (f"left({digits}, 1) || '.' || "
            f"CASE WHEN length({digits}) > 1 THEN substr({digits}, 2) ELSE '0' END")
    sci = (f"CASE WHEN {col} < 0 THEN '-' ELSE '' END || {mant} || 'E' || "
           f"CAST(length({ip}) - 1 AS VARCHAR)")
    return f"CASE WHEN abs({col}) >= 1e7 THEN {sci} ELSE CAST({col} AS VARCHAR) END"


def text_sql(col: str, typ: str) -> str:
    if typ == "double":
        return double_text_sql(col)
    if typ == "timestamp":
        return f"strftime({col}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({col} AS VARCHAR)"


def _types(spec: EntitySpec) -> dict[str, str]:
    from ledgerlake.specs import FEED_SCHEMAS
    types = {f.name: f.dataType.simpleString() for f in FEED_SCHEMAS[spec.feed].fields}
    types.update({c: "date" for c in spec.dates})
    types.update({c: "double" for c in spec.percents})
    types[spec.ingestion_column] = "timestamp"
    types["bronze_file_name"] = "string"
    return types


def silver_sql(spec: EntitySpec, dedup: str = "file", run_ts_sql: str = RUN_TS_SQL) -> str:
    """SELECT producing the silver table of ``spec`` from its raw feed."""
    cols = list(spec.business_columns)
    parsed = []
    for c in cols:
        e = date_sql(c) if c in spec.dates else percent_sql(c) if c in spec.percents else c
        if c in spec.fills:
            v = spec.fills[c]
            lit = f"'{v}'" if isinstance(v, str) else f"CAST({v} AS DOUBLE)"
            e = f"COALESCE({e}, {lit})"
        parsed.append(f"{e} AS {c}")
    lineage = cols + [spec.ingestion_column, "bronze_file_name"]
    hashed = cols if dedup == "content" else lineage
    types = _types(spec)
    hash_sql = "sha256(concat_ws('|', " + ", ".join(text_sql(c, types[c]) for c in hashed) + "))"
    required = " AND ".join(f"{c} IS NOT NULL" for c in spec.required)
    parts = ", ".join(
        f"CAST({part}({date_col}) AS INTEGER) AS {name}" for name, date_col, part in spec.partitions)
    part_sel = (", " + parts) if parts else ""
    base = (f"SELECT {', '.join(parsed)}, {run_ts_sql} AS {spec.ingestion_column}, "
            f"src_file AS bronze_file_name FROM {spec.feed}")
    hashed_sel = (f"SELECT {', '.join(lineage)}, {hash_sql} AS row_hash FROM ({base}) p "
                  f"WHERE {required}")
    if dedup == "file":
        kept = f"SELECT DISTINCT * FROM ({hashed_sel}) h"
    else:
        if dedup == "content":
            keys, order = f"{spec.key}, row_hash", "bronze_file_name DESC"
        else:
            keys, order = spec.entity_id, "bronze_file_name DESC, row_hash DESC"
        kept = (f"SELECT * FROM ({hashed_sel}) h QUALIFY row_number() OVER "
                f"(PARTITION BY {keys} ORDER BY {order}) = 1")
    return f"SELECT *{part_sel} FROM ({kept}) k"


SILVER_CUSTOMERS_SQL = silver_sql(CUSTOMERS)
SILVER_ACCOUNTS_SQL = silver_sql(ACCOUNTS)
SILVER_LOANS_SQL = silver_sql(LOANS)
SILVER_LOAN_PAYMENTS_SQL = silver_sql(LOAN_PAYMENTS)
SILVER_TRANSACTIONS_SQL = silver_sql(TRANSACTIONS)
SILVER_LOANS_CONTENT_DEDUP_SQL = silver_sql(LOANS, "content")
SILVER_TRANSACTIONS_CONTENT_DEDUP_SQL = silver_sql(TRANSACTIONS, "content")
SILVER_LOANS_LATEST_SQL = silver_sql(LOANS, "latest")
SILVER_PAYMENTS_LATEST_SQL = silver_sql(LOAN_PAYMENTS, "latest")
SILVER_CUSTOMERS_LATEST_SQL = silver_sql(CUSTOMERS, "latest")
SILVER_ACCOUNTS_LATEST_SQL = silver_sql(ACCOUNTS, "latest")


def silver_ctes(*entities: str) -> str:
    """``WITH`` list naming each silver table ``s_<entity>``."""
    return "WITH " + ", ".join(f"s_{e} AS ({silver_sql(SPECS[e])})" for e in entities)
