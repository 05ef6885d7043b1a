"""quarry: audit database workloads and query relational tables with Spark.

The package reads exported customer tables, stored-procedure call logs,
plan-cache snapshots, statement logs and connection-pool logs, and finds
SQL injection, plan-cache bloat, parameter-sniffing risk, isolation
anomalies (dirty, non-repeatable and phantom reads), blocking, and isolation
levels leaked through connection pools.  Every job is a DataFrame plan that
Catalyst optimizes; nothing row-by-row runs on the Spark driver.
"""

__version__ = "0.1.0"
