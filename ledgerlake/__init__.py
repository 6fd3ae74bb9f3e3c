"""ledgerlake: a retail-banking lakehouse on Spark.

Raw bank feeds (customers, deposit accounts, loans, loan payments, account transactions)
are cleaned into typed, deduplicated, partitioned silver tables with lineage; gold tables
(customer 360, loan risk) are built from them; MLlib models predict loan default and total
payment; failed-payment alerts are raised in batch or with Structured Streaming.

Every job is a composition of DataFrame transforms that Catalyst plans and Spark runs
distributed; input and output locations are always passed in by the caller.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "specs"]
