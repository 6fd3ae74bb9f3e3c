"""Reference SQL (DuckDB dialect) for the lakehouse jobs whose output is data."""

from __future__ import annotations

from ledgerlake.plans.gold_sql import CUSTOMER_360_SQL, LOAN_RISK_SCORING_SQL
from ledgerlake.plans.silver_sql import RUN_TS_SQL, date_sql, double_text_sql, silver_sql
from ledgerlake.specs import ACCOUNTS, FEED_SCHEMAS, SPECS

_STANDALONE_TEXT = ["account_id", "customer_id", "account_type",
                    double_text_sql("balance"), "CAST(open_date AS VARCHAR)", "status",
                    "strftime(bronze_ingestion_time, '%Y-%m-%d %H:%M:%S')", "bronze_file_name"]

SILVER_ACCOUNTS_STANDALONE_SQL = (
    "SELECT DISTINCT *, sha256(concat_ws('|', " + ", ".join(_STANDALONE_TEXT) + ")) AS row_hash "
    "FROM (SELECT account_id, customer_id, coalesce(account_type, 'Unknown') AS account_type, "
    "coalesce(balance, 0.0) AS balance, " + date_sql("open_date") + " AS open_date, "
    f"coalesce(status, 'active') AS status, {RUN_TS_SQL} AS bronze_ingestion_time, "
    "src_file AS bronze_file_name FROM deposit_accounts "
    "WHERE account_id IS NOT NULL AND customer_id IS NOT NULL) a")

REGISTER_SILVER_ACCOUNTS_SQL = (
    f"SELECT year, month, count(*) AS row_count FROM ({silver_sql(ACCOUNTS)}) s "
    "GROUP BY year, month")

LAKEHOUSE_REFRESH_SQL = " UNION ALL ".join(
    [f"SELECT '{spec.silver_table}' AS table_name, count(*) AS row_count FROM ({silver_sql(spec)}) s"
     for spec in SPECS.values()]
    + [f"SELECT 'customer_360' AS table_name, count(*) AS row_count FROM ({CUSTOMER_360_SQL}) g",
       "SELECT 'loan_risk_scoring' AS table_name, count(*) AS row_count "
       f"FROM ({LOAN_RISK_SCORING_SQL}) g"])

TAG_PII_SQL = (
    "SELECT column_name, column_name IN ('email', 'phone', 'dob') AS is_pii FROM (VALUES "
    + ", ".join(f"('{c}')" for c in [
        "customer_id", "first_name", "last_name", "dob", "email", "phone", "address", "city",
        "state", "zip", "silver_customers_ingestion_time", "bronze_file_name", "row_hash"])
    + ") t(column_name)")

_DUCK_TYPES = "CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' " \
              "WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END"

_DECLARED = ", ".join(
    f"('{feed}', '{f.name}', {i + 1}, '{f.dataType.simpleString()}')"
    for feed, schema in FEED_SCHEMAS.items() for i, f in enumerate(schema.fields))

BRONZE_SCHEMA_CHECK_SQL = (
    f"WITH d AS (SELECT * FROM (VALUES {_DECLARED}) t(table_name, column_name, pos, typ)), "
    f"a AS (SELECT table_name, column_name, ordinal_position AS pos, {_DUCK_TYPES} AS typ "
    "FROM information_schema.columns WHERE table_name IN ("
    + ", ".join(f"'{f}'" for f in FEED_SCHEMAS) + ")) "
    "SELECT d.table_name, d.column_name, 'missing' AS problem, d.typ AS expected, "
    "CAST(NULL AS VARCHAR) AS found FROM d LEFT JOIN a USING (table_name, column_name) "
    "WHERE a.pos IS NULL "
    "UNION ALL SELECT d.table_name, d.column_name, 'wrong_position', CAST(d.pos AS VARCHAR), "
    "CAST(a.pos AS VARCHAR) FROM d JOIN a USING (table_name, column_name) WHERE d.pos <> a.pos "
    "UNION ALL SELECT d.table_name, d.column_name, 'wrong_type', d.typ, a.typ "
    "FROM d JOIN a USING (table_name, column_name) WHERE d.typ <> a.typ "
    "UNION ALL SELECT a.table_name, a.column_name, 'unexpected', NULL, a.typ "
    "FROM a LEFT JOIN d USING (table_name, column_name) WHERE d.pos IS NULL")


def _silver_columns() -> str:
    from ledgerlake.specs import SPECS as _SPECS

    rows = []
    for spec in _SPECS.values():
        types = {c: "string" for c in spec.business_columns}
        types.update({c: "date" for c in spec.dates})
        types.update({c: "double" for c in spec.percents})
        for f in FEED_SCHEMAS[spec.feed].fields:
            if f.name in types and f.dataType.simpleString() == "double":
                types[f.name] = "double"
        types[spec.ingestion_column] = "timestamp"
        types["bronze_file_name"] = "string"
        types["row_hash"] = "string"
        types.update({name: "int" for name, _, _ in spec.partitions})
        for c, t in types.items():
            part = "true" if c in spec.partition_by else "false"
            rows.append(f"('silver_db', '{spec.silver_table}', '{c}', '{t}', {part})")
    return ", ".join(rows)


_BRONZE_NAMES = ", ".join(f"('{spec.feed}', 'bronze_{spec.entity}')" for spec in SPECS.values())

CATALOG_DISCOVERY_SQL = (
    "SELECT 'bronze_db' AS database, n.table_name, c.column_name, "
    f"{_DUCK_TYPES} AS data_type, false AS is_partition "
    f"FROM information_schema.columns c JOIN (VALUES {_BRONZE_NAMES}) n(feed, table_name) "
    "ON c.table_name = n.feed "
    "UNION ALL SELECT * FROM (VALUES " + _silver_columns()
    + ") s(database, table_name, column_name, data_type, is_partition)")
