"""Feed schemas and the per-entity cleaning specifications.

The five silver jobs share one recipe (parse, fill, require, stamp, hash, deduplicate,
partition, overwrite); an ``EntitySpec`` holds everything that differs between them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Declared column lists of the raw feeds, in landing order; every feed ends with src_file,
# the landing file a row came from.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "bank_customers": _schema(
        ("customer_id", S), ("first_name", S), ("last_name", S), ("dob", S), ("email", S),
        ("phone", S), ("address", S), ("city", S), ("state", S), ("zip", S), ("src_file", S)),
    "deposit_accounts": _schema(
        ("account_id", S), ("customer_id", S), ("account_type", S), ("open_date", S),
        ("status", S), ("balance", D), ("src_file", S)),
    "loans": _schema(
        ("loan_id", S), ("customer_id", S), ("loan_type", S), ("start_date", S),
        ("end_date", S), ("principal", D), ("interest_rate", S), ("status", S), ("src_file", S)),
    "loan_payments": _schema(
        ("payment_id", S), ("loan_id", S), ("payment_date", S), ("amount", D), ("method", S),
        ("status", S), ("src_file", S)),
    "account_txns": _schema(
        ("txn_id", S), ("account_id", S), ("txn_type", S), ("amount", D), ("txn_date", S),
        ("merchant", S), ("location", S), ("src_file", S)),
}

# Status values the gold tables, the alerts and the models count. They are compared exactly,
# case included: 'failed' or 'suspended' in a feed do not count.
STATUS_FAILED = "Failed"
STATUS_SUCCESSFUL = "Successful"
STATUS_SUSPENDED = "Suspended"
STATUS_DEFAULTED = "Defaulted"

# Texts that the model cleaning reads as "no value": the open-ended loan end date and the
# missing payment date.
END_DATE_SENTINEL = "9999-99-99"
PAYMENT_DATE_SENTINEL = "N/A"

ALERT_FILES_SCHEMA = _schema(
    ("event_time", T.TimestampType()), ("event_name", S), ("bucket", S), ("object_key", S),
    ("body", S))

# Account layout of the standalone CSV job: balance comes before open_date there.
STANDALONE_ACCOUNTS_SCHEMA = _schema(
    ("account_id", S), ("customer_id", S), ("account_type", S), ("balance", D),
    ("open_date", S), ("status", S))


@dataclass(frozen=True)
class EntitySpec:
    """What one silver job does to its feed.

    ``dates`` are parsed with the strict yyyy-MM-dd rule, ``percents`` with the percent rule;
    ``fills`` replace NULLs after parsing; rows missing any ``required`` value are dropped.
    Rows equal on ``dedup_keys`` (the business key plus row_hash) are kept once.
    ``partitions`` maps each derived partition column to (date column, calendar part).
    """

    entity: str
    feed: str
    business_columns: tuple[str, ...]
    dates: tuple[str, ...]
    fills: dict[str, object]
    required: tuple[str, ...]
    key: str
    ingestion_column: str
    partitions: tuple[tuple[str, str, str], ...]
    partition_by: tuple[str, ...]
    percents: tuple[str, ...] = ()
    schema_change_allowed: bool = True
    pii: tuple[str, ...] = ()
    entity_id: str = ""
    table_name: str = field(default="")

    @property
    def silver_table(self) -> str:
        return self.table_name or f"silver_{self.entity}"


# The five silver jobs. For each: the columns parsed as dates or percentages, the value that
# replaces a NULL in each filled column, the columns a row must have, the business key that
# deduplication pairs with row_hash, the ingestion column name and the partition layout.
CUSTOMERS = EntitySpec(
    entity="customers",
    feed="bank_customers",
    business_columns=("customer_id", "first_name", "last_name", "dob", "email", "phone",
                      "address", "city", "state", "zip"),
    dates=("dob",),
    fills={"first_name": "Unknown", "last_name": "Unknown", "city": "Unknown",
           "email": "unknown@example.com", "phone": "0000000000", "address": "Not Provided",
           "state": "NA", "zip": "00000"},
    required=("customer_id", "dob"),
    key="customer_id",
    ingestion_column="silver_customers_ingestion_time",
    partitions=(),
    partition_by=("state",),
    schema_change_allowed=False,
    pii=("email", "phone", "dob"),
    entity_id="customer_id",
)

ACCOUNTS = EntitySpec(
    entity="accounts",
    feed="deposit_accounts",
    business_columns=("account_id", "customer_id", "account_type", "open_date", "status",
                      "balance"),
    dates=("open_date",),
    fills={"account_type": "Unknown", "status": "active", "balance": 0.0},
    required=("account_id", "customer_id", "open_date"),
    key="account_id",
    ingestion_column="silver_accounts_ingestion_time",
    partitions=(("year", "open_date", "year"), ("month", "open_date", "month")),
    partition_by=("year", "month"),
    schema_change_allowed=False,
    entity_id="account_id",
)

LOANS = EntitySpec(
    entity="loans",
    feed="loans",
    business_columns=("loan_id", "customer_id", "loan_type", "start_date", "end_date",
                      "principal", "interest_rate", "status"),
    dates=("start_date", "end_date"),
    percents=("interest_rate",),
    fills={"status": "Unknown", "loan_type": "Unknown", "interest_rate": 0.0,
           "principal": 0.0},
    required=("loan_id", "customer_id", "start_date"),
    key="loan_id",
    ingestion_column="silver_loans_ingestion_time",
    partitions=(("start_year", "start_date", "year"),),
    partition_by=("loan_type", "start_year"),
    entity_id="loan_id",
)

LOAN_PAYMENTS = EntitySpec(
    entity="loan_payments",
    feed="loan_payments",
    business_columns=("payment_id", "loan_id", "payment_date", "amount", "method", "status"),
    dates=("payment_date",),
    fills={"method": "Unknown", "status": "Unknown", "amount": 0.0},
    required=("payment_id", "loan_id", "payment_date"),
    key="loan_id",
    ingestion_column="silver_payments_ingestion_time",
    partitions=(("payment_year", "payment_date", "year"),
                ("payment_month", "payment_date", "month")),
    partition_by=("payment_year", "payment_month"),
    entity_id="payment_id",
)

TRANSACTIONS = EntitySpec(
    entity="transactions",
    feed="account_txns",
    business_columns=("txn_id", "account_id", "txn_type", "amount", "txn_date", "merchant",
                      "location"),
    dates=("txn_date",),
    fills={"txn_type": "Unknown", "merchant": "Unknown", "location": "Unknown", "amount": 0.0},
    required=("txn_id", "account_id", "txn_date"),
    key="account_id",
    ingestion_column="silver_transactions_ingestion_time",
    partitions=(("txn_year", "txn_date", "year"), ("txn_month", "txn_date", "month")),
    partition_by=("txn_year", "txn_month"),
    entity_id="txn_id",
)

SPECS: dict[str, EntitySpec] = {
    s.entity: s for s in (CUSTOMERS, ACCOUNTS, LOANS, LOAN_PAYMENTS, TRANSACTIONS)
}
