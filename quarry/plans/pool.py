"""Session and connection-pool jobs: decoded levels, leaks, polluters and the pool audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.isolation import decode_isolation, flag_serializable
from quarry.operators import pool as P
from quarry.operators.relational import exact_distinct
from quarry.sources.tables import fresh_dir, read_table, write_table


def leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts; rows exported twice are equal in all columns and count once."""
    return exact_distinct(read_table(spark, data_dir, "leases"))


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sessions")


_LEVEL_CASE = """CASE {c} WHEN 0 THEN 'Unspecified' WHEN 1 THEN 'ReadUncommitted' WHEN 2 THEN 'ReadCommitted'
  WHEN 3 THEN 'RepeatableRead' WHEN 4 THEN 'Serializable' WHEN 5 THEN 'Snapshot' END"""


def session_levels_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's isolation code with its name."""
    return sessions(spark, data_dir).select(
        "session_id", "transaction_isolation_level",
        decode_isolation(F.col("transaction_isolation_level")).alias("level_name"),
    )


SESSION_LEVELS_DECODED_SQL = f"""
SELECT session_id, transaction_isolation_level, {_LEVEL_CASE.format(c='transaction_isolation_level')} AS level_name
FROM sessions
"""


def session_serializable_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session marked 'Serializable' or 'Other'."""
    return sessions(spark, data_dir).select(
        "session_id", flag_serializable(F.col("transaction_isolation_level")).alias("level_flag")
    )


SESSION_SERIALIZABLE_FLAG_SQL = """
SELECT session_id, CASE WHEN transaction_isolation_level = 4 THEN 'Serializable' ELSE 'Other' END AS level_flag
FROM sessions
"""


def session_level_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per decoded level and program, and how many of them are sleeping."""
    s = sessions(spark, data_dir)
    return s.groupBy(
        decode_isolation(F.col("transaction_isolation_level")).alias("level_name"), "program_name"
    ).agg(F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("status") == "sleeping", 1)).alias("sleeping"))


SESSION_LEVEL_CENSUS_SQL = f"""
SELECT {_LEVEL_CASE.format(c='transaction_isolation_level')} AS level_name, program_name,
       count(*) AS sessions, count(*) FILTER (WHERE status = 'sleeping') AS sleeping
FROM sessions GROUP BY 1, 2
"""


def pool_leaks(spark: SparkSession, data_dir: str, default_level: int = 2) -> DataFrame:
    """Checkouts that inherited an earlier user's isolation level through the pool."""
    return P.pool_leaks(leases(spark, data_dir), default_level)


_LEAKS = """
ls AS (SELECT DISTINCT * FROM leases),
o AS (SELECT *, lag(level_at_close) OVER w AS prev_close,
             last(CASE WHEN requested_level IS NOT NULL THEN lease_id END IGNORE NULLS) OVER we AS origin_lease
      FROM ls WINDOW w AS (PARTITION BY session_id ORDER BY opened_ts, lease_id),
                     we AS (PARTITION BY session_id ORDER BY opened_ts, lease_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
lk AS (SELECT o.lease_id, o.session_id, o.app, o.level_at_open, o.origin_lease, org.app AS origin_app
       FROM o JOIN ls org ON org.lease_id = o.origin_lease
       WHERE o.level_at_open <> 2 AND o.level_at_open = o.prev_close AND o.level_at_open = org.requested_level)
"""

POOL_LEAKS_SQL = f"WITH {_LEAKS} SELECT * FROM lk"


def implicit_serializable(spark: SparkSession, data_dir: str, default_level: int = 2) -> DataFrame:
    """Per application, serializable checkouts nobody asked for and no leak explains."""
    return P.implicit_serializable(leases(spark, data_dir), default_level)


_IMPLICIT = """
im AS (SELECT app, count(*) AS leases FROM ls
       WHERE level_at_open = 4 AND requested_level IS NULL AND lease_id NOT IN (SELECT lease_id FROM lk)
       GROUP BY app)
"""

IMPLICIT_SERIALIZABLE_SQL = f"WITH {_LEAKS}, {_IMPLICIT} SELECT * FROM im"


def pool_polluters(spark: SparkSession, data_dir: str, default_level: int = 2) -> DataFrame:
    """Checkouts that released their session at a non-default level to later users."""
    return P.pool_polluters(leases(spark, data_dir), default_level)


POOL_POLLUTERS_SQL = """
WITH ls AS (SELECT DISTINCT * FROM leases),
n AS (SELECT lease_id, session_id, app, requested_level, level_at_close,
             lead(lease_id) OVER w AS next_lease, lead(app) OVER w AS next_app,
             lead(level_at_open) OVER w AS next_level_at_open
      FROM ls WINDOW w AS (PARTITION BY session_id ORDER BY opened_ts, lease_id))
SELECT * FROM n WHERE level_at_close IS NOT NULL AND level_at_close <> 2 AND next_lease IS NOT NULL
"""


def pool_leak_pairs(spark: SparkSession, data_dir: str, default_level: int = 2) -> DataFrame:
    """Pool leaks per polluting application, affected application and level."""
    return P.leak_pairs(leases(spark, data_dir), default_level)


POOL_LEAK_PAIRS_SQL = f"""
WITH {_LEAKS}
SELECT origin_app, app AS victim_app, level_at_open AS level, count(*) AS leaks, count(DISTINCT session_id) AS sessions
FROM lk GROUP BY 1, 2, 3
"""


def app_isolation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application, the levels its checkouts opened at and how many asked for a level."""
    return P.isolation_mix(leases(spark, data_dir))


APP_ISOLATION_MIX_SQL = f"""
SELECT app, level_at_open, {_LEVEL_CASE.format(c='level_at_open')} AS level_name, count(*) AS leases,
       count(requested_level) AS requested
FROM (SELECT DISTINCT * FROM leases) GROUP BY app, level_at_open
"""


def pool_audit_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the per-application pool audit: checkouts, leaks suffered and caused, implicit serializable."""
    report = P.audit(leases(spark, data_dir))
    out = output_dir or fresh_dir(spark, "pool_audit_report")
    return write_table(report, out)


POOL_AUDIT_REPORT_SQL = f"""
WITH {_LEAKS}, {_IMPLICIT},
a AS (SELECT app, count(*) AS leases FROM ls GROUP BY app)
SELECT a.app, a.leases,
       (SELECT count(*) FROM lk WHERE lk.app = a.app) AS leaked,
       (SELECT count(*) FROM lk WHERE lk.origin_app = a.app) AS caused,
       coalesce((SELECT im.leases FROM im WHERE im.app = a.app), 0) AS implicit_serializable
FROM a
"""


def leaked_level_calls(spark: SparkSession, data_dir: str, default_level: int = 2) -> DataFrame:
    """Procedure calls and batches that ran at an isolation level leaked through the connection pool."""
    return P.leaked_level_calls(read_table(spark, data_dir, "call_log"), leases(spark, data_dir), default_level)


LEAKED_LEVEL_CALLS_SQL = f"""
WITH {_LEAKS},
c AS (SELECT DISTINCT call_id, ts, session_id, proc_name FROM call_log),
x AS (SELECT c.*, l.lease_id, l.app, l.level_at_open AS level, l.closed_ts, l.requested_level
      FROM c JOIN (SELECT DISTINCT * FROM leases) l ON l.session_id = c.session_id AND l.opened_ts <= c.ts
      QUALIFY row_number() OVER (PARTITION BY c.call_id ORDER BY l.opened_ts DESC, l.lease_id DESC) = 1)
SELECT x.call_id, x.ts, x.session_id, x.proc_name, x.lease_id, x.app, x.level, lk.origin_lease, lk.origin_app
FROM x JOIN lk ON lk.lease_id = x.lease_id
WHERE x.requested_level IS NULL AND (x.closed_ts IS NULL OR x.closed_ts >= x.ts)
"""
