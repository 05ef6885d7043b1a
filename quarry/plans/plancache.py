"""Plan-cache jobs: bloat indicators, text search, orphans and the cache history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import plancache as P
from quarry.plans.querylog import template_sql
from quarry.sources.tables import fresh_dir, read_table, write_table

DEFAULT_PATTERN = "FROM Sales.Customer"


def _plans(spark, data_dir):
    return read_table(spark, data_dir, "cached_plans")


def _texts(spark, data_dir):
    return read_table(spark, data_dir, "plan_text")


def adhoc_plan_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad hoc plans in each plan-cache snapshot, the bloat indicator."""
    return P.adhoc_plan_count(_plans(spark, data_dir))


ADHOC_PLAN_COUNT_SQL = """
SELECT snapshot_ts, count(*) FILTER (WHERE objtype = 'Adhoc') AS AdHocPlanCount
FROM cached_plans GROUP BY snapshot_ts
"""


def plan_cache_objtype_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, object type and cache object type: plans, uses and bytes."""
    return P.objtype_summary(_plans(spark, data_dir))


PLAN_CACHE_OBJTYPE_SUMMARY_SQL = """
SELECT snapshot_ts, objtype, cacheobjtype, count(*) AS plans,
       CAST(sum(usecounts) AS BIGINT) AS use_counts, CAST(sum(size_in_bytes) AS BIGINT) AS bytes
FROM cached_plans GROUP BY 1, 2, 3
"""


def plan_text_search(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN, objtype: str = "Adhoc"
) -> DataFrame:
    """Cached plans of one object type whose text contains a pattern."""
    return P.plan_text_search(_plans(spark, data_dir), _texts(spark, data_dir), pattern, objtype)


PLAN_TEXT_SEARCH_SQL = """
SELECT p.plan_handle, p.cacheobjtype, p.objtype, t.text AS QueryText
FROM cached_plans p JOIN plan_text t ON t.plan_handle = p.plan_handle
WHERE p.objtype = 'Adhoc' AND contains(t.text, 'FROM Sales.Customer')
"""


def orphan_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached plans whose statement text cannot be retrieved."""
    return P.orphan_plans(_plans(spark, data_dir), _texts(spark, data_dir))


ORPHAN_PLANS_SQL = """
SELECT p.plan_handle, p.objtype, p.snapshot_ts,
       CASE WHEN t.plan_handle IS NULL THEN 'no_text_row' ELSE 'null_text' END AS reason
FROM cached_plans p LEFT JOIN plan_text t ON t.plan_handle = p.plan_handle
WHERE t.plan_handle IS NULL OR t.text IS NULL
"""


def plan_cache_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the plan-cache history, one row per plan with its text, partitioned by snapshot."""
    history = P.plan_history(_plans(spark, data_dir), _texts(spark, data_dir))
    out = output_dir or fresh_dir(spark, "plan_cache_ingest")
    return write_table(history, out, partition_by=["snapshot_ts"])


PLAN_CACHE_INGEST_SQL = """
SELECT p.*, t.dbid, t.text FROM cached_plans p LEFT JOIN plan_text t ON t.plan_handle = p.plan_handle
"""


def plan_cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory held by ad hoc plans per snapshot and template, and how much one parameterized plan would free."""
    return P.plan_savings(_plans(spark, data_dir), _texts(spark, data_dir))


PLAN_CACHE_SAVINGS_SQL = f"""
WITH t AS (SELECT plan_handle, {template_sql('text')} AS template FROM plan_text)
SELECT p.snapshot_ts, t.template, count(*) AS plans, count(*) FILTER (WHERE p.usecounts = 1) AS single_use_plans,
       CAST(sum(p.usecounts) AS BIGINT) AS uses, CAST(sum(p.size_in_bytes) AS BIGINT) AS bytes,
       CASE WHEN t.template IS NOT NULL THEN CAST(sum(p.size_in_bytes) - max(p.size_in_bytes) AS BIGINT) END
         AS reclaimable_bytes
FROM cached_plans p LEFT JOIN t ON t.plan_handle = p.plan_handle
WHERE p.objtype = 'Adhoc' GROUP BY p.snapshot_ts, t.template
"""


def plan_cache_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad hoc plans of each snapshot traced to the procedures whose calls compiled them."""
    return P.plans_by_procedure(_plans(spark, data_dir), _texts(spark, data_dir), read_table(spark, data_dir, "call_log"))


PLAN_CACHE_BY_PROCEDURE_SQL = """
WITH p AS (SELECT p.*, t.text FROM cached_plans p LEFT JOIN plan_text t ON t.plan_handle = p.plan_handle WHERE p.objtype = 'Adhoc'),
u AS (SELECT DISTINCT p.plan_handle, c.proc_name FROM p JOIN call_log c
        ON c.sql_text = p.text AND c.ts BETWEEN p.created_ts AND p.snapshot_ts)
SELECT p.snapshot_ts, u.plan_handle IS NOT NULL AS logged, u.proc_name, count(*) AS plans,
       count(*) FILTER (WHERE p.usecounts = 1) AS single_use_plans, CAST(sum(p.size_in_bytes) AS BIGINT) AS bytes
FROM p LEFT JOIN u ON u.plan_handle = p.plan_handle GROUP BY ALL
"""
