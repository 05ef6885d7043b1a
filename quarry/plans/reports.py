"""Jobs that draw on several logs: what remedies would bring, and the daily health report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import remedies as R
from quarry.operators.pool import pool_leaks
from quarry.operators.querylog import audit_flags
from quarry.plans.anomalies import ISOLATION_ANOMALY_REPORT_SQL, findings, txn_log
from quarry.plans.history import widgets
from quarry.plans.pool import POOL_LEAKS_SQL, leases
from quarry.plans.querylog import QUERY_AUDIT_REPORT_SQL, SNIFFING_RISK_SQL, calls, log
from quarry.sources.tables import fresh_dir, read_table, write_table


def email_lookup_refactoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """What binding the email lookup's argument would change per cache epoch: leaks, failed calls and cached plans."""
    return R.email_refactoring(log(spark, data_dir), read_table(spark, data_dir, "customer_directory"))


EMAIL_LOOKUP_REFACTORING_SQL = """
WITH e AS (SELECT email_address AS v, count(*) AS n FROM customer_directory WHERE email_address IS NOT NULL GROUP BY 1),
c AS (SELECT c.*, coalesce(e.n, 0) AS n FROM (SELECT DISTINCT * FROM call_log) c LEFT JOIN e ON e.v = c.param_value
      WHERE c.proc_name = 'dbo.FindCustomerByEmail')
SELECT cache_epoch, count(*) AS calls, count(*) FILTER (WHERE rows_returned > n) AS leaks_stopped,
       CAST(coalesce(sum(rows_returned - n) FILTER (WHERE rows_returned > n), 0) AS BIGINT) AS leaked_rows,
       count(*) FILTER (WHERE rows_returned IS NULL
         AND (length(param_value) - length(replace(param_value, '''', ''))) % 2 = 1) AS mended_calls,
       count(DISTINCT sql_text) AS plans, greatest(count(DISTINCT sql_text) - 1, 0) AS saved_plans
FROM c GROUP BY cache_epoch
"""


def company_plan_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company for which the lookup's plan should always be compiled, so that the fewest calls misfit it."""
    return R.plan_choice(calls(spark, data_dir), read_table(spark, data_dir, "customer_directory"))


COMPANY_PLAN_CHOICE_SQL = f"""
WITH co AS (SELECT company_name AS v, count(*) AS n FROM customer_directory WHERE company_name IS NOT NULL GROUP BY 1),
c AS (SELECT c.param_value, coalesce(co.n, 0) AS n FROM (SELECT DISTINCT * FROM call_log) c LEFT JOIN co ON co.v = c.param_value
      WHERE c.proc_name = 'dbo.ListCustomersByCompany'),
h AS (SELECT n, count(*) AS calls FROM c GROUP BY n),
m AS (SELECT a.n, coalesce(sum(b.calls) FILTER (WHERE greatest(a.n, b.n) >= 10 * greatest(least(a.n, b.n), 1)), 0) AS misfits
      FROM h a, h b GROUP BY a.n),
p AS (SELECT param_value, n, count(*) AS calls FROM c WHERE param_value IS NOT NULL GROUP BY 1, 2)
SELECT p.param_value, p.n, p.calls, CAST(m.misfits AS BIGINT) AS misfit_calls,
       CAST((SELECT count(*) FROM ({SNIFFING_RISK_SQL})) - m.misfits AS BIGINT) AS saved_calls,
       m.misfits = min(m.misfits) OVER () AS best
FROM p JOIN m ON m.n = p.n
"""

FINDINGS = {"dirty_read": "dirty_reads", "non_repeatable_read": "non_repeatable_reads", "phantom_read": "phantom_reads", "blocked_read": "blocked_reads", "blocked_insert": "blocked_inserts"}
DAILY_COLUMNS = ["calls", "injections", "overfetches", "leaked_rows", "sniffed_calls", "adhoc_plans", "leases", "pool_leaks", *FINDINGS.values()]


def daily_audit_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per day with what all audits found on it; written as a table.

    Every log is reduced to one row per day before the parts meet.
    """

    def per_day(rows: DataFrame, moment: str, **sums) -> DataFrame:
        return rows.groupBy(F.to_date(moment).alias("report_date")).agg(*(value.alias(name) for name, value in sums.items()))

    flags = audit_flags(log(spark, data_dir), read_table(spark, data_dir, "customer_directory"), read_table(spark, data_dir, "procedures"))
    pool = leases(spark, data_dir)
    statements = txn_log(spark, data_dir)
    ends = statements.groupBy("stmt_id").agg(F.max("end_ts").alias("end_ts"))
    found = findings(widgets(spark, data_dir), statements).select("kind", "stmt_id").join(ends, "stmt_id")
    parts = [
        per_day(
            flags, "ts", calls=F.count(F.lit(1)), injections=F.count_if("injection"), overfetches=F.count_if("overfetch"),
            leaked_rows=F.sum("excess_rows"), sniffed_calls=F.count_if("sniffing"),
        ),
        per_day(read_table(spark, data_dir, "cached_plans").where("objtype = 'Adhoc'"), "created_ts", adhoc_plans=F.count(F.lit(1))),
        per_day(pool, "opened_ts", leases=F.count(F.lit(1))),
        per_day(pool_leaks(pool).join(pool.select("lease_id", "opened_ts"), "lease_id"), "opened_ts", pool_leaks=F.count(F.lit(1))),
        per_day(found, "end_ts", **{name: F.count_if(F.col("kind") == kind) for kind, name in FINDINGS.items()}),
    ]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("report_date")
    report = days.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in DAILY_COLUMNS))
    return write_table(report.where(F.greatest(*DAILY_COLUMNS) > 0), output_dir or fresh_dir(spark, "daily_audit_report"))


DAILY_AUDIT_REPORT_SQL = f"""
WITH a AS ({QUERY_AUDIT_REPORT_SQL}), lk AS ({POOL_LEAKS_SQL}), f AS ({ISOLATION_ANOMALY_REPORT_SQL}),
s AS (SELECT stmt_id, max(end_ts) AS end_ts FROM txn_log GROUP BY 1),
e AS (SELECT CAST(ts AS DATE) AS d, 'calls' AS k, 1 AS v FROM (SELECT DISTINCT * FROM call_log)
  UNION ALL SELECT CAST(ts AS DATE), 'injections', 1 FROM a WHERE injection
  UNION ALL SELECT CAST(ts AS DATE), 'overfetches', 1 FROM a WHERE overfetch
  UNION ALL SELECT CAST(ts AS DATE), 'leaked_rows', excess_rows FROM a WHERE overfetch
  UNION ALL SELECT CAST(ts AS DATE), 'sniffed_calls', 1 FROM a WHERE sniffing
  UNION ALL SELECT CAST(created_ts AS DATE), 'adhoc_plans', 1 FROM cached_plans WHERE objtype = 'Adhoc'
  UNION ALL SELECT CAST(opened_ts AS DATE), 'leases', 1 FROM (SELECT DISTINCT * FROM leases)
  UNION ALL SELECT CAST(l.opened_ts AS DATE), 'pool_leaks', 1 FROM lk JOIN (SELECT DISTINCT * FROM leases) l ON l.lease_id = lk.lease_id
  UNION ALL SELECT CAST(s.end_ts AS DATE), f.kind || 's', 1 FROM f JOIN s ON s.stmt_id = f.stmt_id)
SELECT d AS report_date, {", ".join(f"CAST(coalesce(sum(v) FILTER (WHERE k = '{c}'), 0) AS BIGINT) AS {c}" for c in DAILY_COLUMNS)}
FROM e GROUP BY d HAVING max(v) > 0
"""
