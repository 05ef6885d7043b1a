"""Query-log jobs: plan-cache bloat, injection, over-fetching and sniffing.

Each job reads the exported call log (and, where it needs match counts, the
customer table and the procedure catalog) and drops re-delivered copies of a
call before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import querylog as Q
from quarry.sources.tables import fresh_dir, read_table, write_table


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.distinct_calls(read_table(spark, data_dir, "call_log"))


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call log with its copies, for jobs that drop them once the texts are gone."""
    return read_table(spark, data_dir, "call_log")


def _inputs(spark: SparkSession, data_dir: str, read=calls):
    return (
        read(spark, data_dir),
        read_table(spark, data_dir, "customer_directory"),
        read_table(spark, data_dir, "procedures"),
    )


# Pieces shared by the SQL statements below that state the same results.
_CALLS = "(SELECT DISTINCT * FROM call_log)"
_MASK = "regexp_replace({t}, '(?:''[^'']*'')+', '?', 'g')"
_TEMPLATE = (
    "lower(trim(regexp_replace(regexp_replace(" + _MASK + ", '\\b\\d+(?:\\.\\d+)?\\b', '?', 'g'),"
    " '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')))"
)
_TAUT = "'(?i)\\bor\\s*(\\d+)\\s*=\\s*(\\d+)'"


def template_sql(col: str) -> str:
    return _TEMPLATE.format(t=col)


QUERY_FINGERPRINTS_SQL = f"""
SELECT call_id, {template_sql('sql_text')} AS template, md5({template_sql('sql_text')}) AS fingerprint
FROM {_CALLS}
"""


PLAN_BLOAT_REPORT_SQL = f"""
WITH t AS (SELECT sql_text, {template_sql('sql_text')} AS template FROM {_CALLS} WHERE sql_text IS NOT NULL)
SELECT template, md5(template) AS fingerprint, count(*) AS calls, count(DISTINCT sql_text) AS plans,
       count(DISTINCT sql_text) - 1 AS redundant_plans
FROM t GROUP BY template
"""


PLAN_BLOAT_BY_EPOCH_SQL = f"""
WITH t AS (SELECT cache_epoch, sql_text, {template_sql('sql_text')} AS template
           FROM {_CALLS} WHERE sql_text IS NOT NULL)
SELECT cache_epoch, template, count(*) AS calls, count(DISTINCT sql_text) AS plans,
       count(DISTINCT sql_text) - 1 AS redundant_plans
FROM t GROUP BY cache_epoch, template
"""


_INJECTION_FLAGS = f"""
SELECT *, coalesce(regexp_matches(masked, {_TAUT})
         AND regexp_replace(regexp_extract(masked, {_TAUT}, 1), '^0+', '')
           = regexp_replace(regexp_extract(masked, {_TAUT}, 2), '^0+', ''), false) AS has_tautology,
       coalesce(contains(masked, '--'), false) AS has_comment
FROM (SELECT *, {_MASK.format(t='sql_text')} AS masked FROM {_CALLS})
"""

INJECTION_SCAN_SQL = f"""
SELECT call_id, ts, proc_name, param_value, has_tautology, has_comment
FROM ({_INJECTION_FLAGS}) WHERE has_tautology OR has_comment
"""


def overfetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email-lookup calls that returned more rows than their argument matches."""
    return Q.overfetch_audit(*_inputs(spark, data_dir))


OVERFETCH_AUDIT_SQL = f"""
WITH e AS (SELECT email_address AS v, count(*) AS n FROM customer_directory
           WHERE email_address IS NOT NULL GROUP BY 1)
SELECT c.call_id, c.ts, c.proc_name, c.param_value, c.rows_returned, coalesce(e.n, 0) AS matches,
       c.rows_returned - coalesce(e.n, 0) AS excess_rows
FROM {_CALLS} c JOIN (SELECT proc_name FROM procedures WHERE lookup_column = 'EmailAddress') p
  ON p.proc_name = c.proc_name
LEFT JOIN e ON e.v = c.param_value
WHERE c.rows_returned > coalesce(e.n, 0)
"""


def sniffed_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per procedure and cache epoch, the first call's argument and its match count."""
    return Q.sniffed_parameters(*_inputs(spark, data_dir))


_COUNTS = """
e AS (SELECT email_address AS v, count(*) AS n FROM customer_directory WHERE email_address IS NOT NULL GROUP BY 1),
co AS (SELECT company_name AS v, count(*) AS n FROM customer_directory WHERE company_name IS NOT NULL GROUP BY 1)
"""

SNIFFED_PARAMETERS_SQL = f"""
WITH {_COUNTS},
r AS (SELECT *, row_number() OVER (PARTITION BY proc_name, cache_epoch ORDER BY ts, call_id) AS rn,
             count(*) OVER (PARTITION BY proc_name, cache_epoch) AS calls
      FROM {_CALLS} WHERE proc_name IS NOT NULL)
SELECT r.proc_name, r.cache_epoch, r.call_id, r.param_value,
       CASE p.lookup_column WHEN 'EmailAddress' THEN coalesce(e.n, 0)
                            WHEN 'CompanyName' THEN coalesce(co.n, 0) END AS first_n,
       r.calls
FROM r LEFT JOIN procedures p ON p.proc_name = r.proc_name
LEFT JOIN e ON e.v = r.param_value LEFT JOIN co ON co.v = r.param_value
WHERE rn = 1
"""


def sniffing_risk(
    spark: SparkSession, data_dir: str, proc: str = Q.COMPANY_PROC, ratio: float = 10
) -> DataFrame:
    """Company-lookup calls whose argument is far more or less selective than the sniffed one."""
    return Q.sniffing_risk(calls(spark, data_dir), read_table(spark, data_dir, "customer_directory"), proc, ratio)


_SNIFFING = f"""
WITH {_COUNTS},
cn AS (SELECT c.*, coalesce(co.n, 0) AS n FROM {_CALLS} c LEFT JOIN co ON co.v = c.param_value
       WHERE c.proc_name = 'dbo.ListCustomersByCompany'),
r AS (SELECT *, first_value(call_id) OVER w AS first_call, first_value(param_value) OVER w AS first_param,
             first_value(n) OVER w AS first_n
      FROM cn WINDOW w AS (PARTITION BY cache_epoch ORDER BY ts, call_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT * FROM r WHERE call_id <> first_call AND greatest(n, first_n) >= 10 * greatest(least(n, first_n), 1)
"""

SNIFFING_RISK_SQL = f"""
SELECT call_id, cache_epoch, param_value, n, first_param, first_n FROM ({_SNIFFING})
"""


QUERY_AUDIT_REPORT_SQL = f"""
WITH inj AS ({INJECTION_SCAN_SQL}), ovf AS ({OVERFETCH_AUDIT_SQL}), snf AS ({SNIFFING_RISK_SQL}),
ids AS (SELECT call_id FROM inj UNION SELECT call_id FROM ovf UNION SELECT call_id FROM snf)
SELECT c.call_id, c.ts, c.proc_name, md5({template_sql('c.sql_text')}) AS fingerprint,
       inj.call_id IS NOT NULL AS injection, ovf.call_id IS NOT NULL AS overfetch, ovf.excess_rows,
       snf.call_id IS NOT NULL AS sniffing
FROM ids JOIN {_CALLS} c ON c.call_id = ids.call_id
LEFT JOIN inj ON inj.call_id = ids.call_id LEFT JOIN ovf ON ovf.call_id = ids.call_id
LEFT JOIN snf ON snf.call_id = ids.call_id
"""


INJECTION_EXPOSURE_BY_PROC_SQL = f"""
WITH inj AS ({INJECTION_SCAN_SQL}), ovf AS ({OVERFETCH_AUDIT_SQL})
SELECT c.proc_name, count(*) AS calls, count(inj.call_id) AS flagged, count(ovf.call_id) AS leaked,
       CAST(coalesce(sum(ovf.excess_rows), 0) AS BIGINT) AS leaked_rows
FROM {_CALLS} c LEFT JOIN inj ON inj.call_id = c.call_id LEFT JOIN ovf ON ovf.call_id = c.call_id
WHERE c.proc_name IS NOT NULL GROUP BY c.proc_name
"""


RENDERED_EMAIL_STATEMENTS_SQL = f"""
SELECT call_id, proc_name, param_value,
       'SELECT CustomerID, FirstName, LastName, EmailAddress FROM Sales.Customer WHERE EmailAddress = '''
         || param_value || '''' AS rendered
FROM {_CALLS} WHERE proc_name IN ('dbo.FindCustomerByEmail', 'dbo.FindCustomerByEmailSafe')
"""


# --- approximate profiles -------------------------------------------------------


def approx_rows_returned_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Median, 95th and 99th percentile of rows returned per procedure.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most 1/accuracy of the group's calls.
    """
    c = calls(spark, data_dir).where(F.col("rows_returned").isNotNull())
    q = F.percentile_approx("rows_returned", [0.5, 0.95, 0.99], accuracy)
    return (
        c.groupBy("proc_name")
        .agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
        .select(
            "proc_name",
            "calls",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p95"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def approx_frequent_params(spark: SparkSession, data_dir: str, min_share: float = 0.0075) -> DataFrame:
    """Heavy-hitter arguments per procedure with their call counts and shares.

    Counts come from a hash aggregate with map-side combining, so the hot
    argument is pre-aggregated in every partition before the shuffle and the
    counts are exact.  The cut-off lies between the 0.5% share that must not
    be reported and the 1% share that must.
    """
    c = calls(spark, data_dir).where(F.col("proc_name").isNotNull() & F.col("param_value").isNotNull())
    per_value = c.groupBy("proc_name", "param_value").agg(F.count(F.lit(1)).alias("approx_calls"))
    totals = c.groupBy("proc_name").agg(F.count(F.lit(1)).alias("total"))
    return (
        per_value.join(totals, "proc_name")
        .withColumn("share", F.col("approx_calls") / F.col("total"))
        .where(F.col("share") >= F.lit(min_share))
        .select("proc_name", "param_value", "approx_calls", "share")
    )


APPROX_FREQUENT_PARAMS_SQL = f"""
WITH c AS (SELECT * FROM {_CALLS} WHERE proc_name IS NOT NULL AND param_value IS NOT NULL),
v AS (SELECT proc_name, param_value, count(*) AS approx_calls FROM c GROUP BY 1, 2),
t AS (SELECT proc_name, count(*) AS total FROM c GROUP BY 1)
SELECT v.proc_name, v.param_value, v.approx_calls, v.approx_calls / t.total AS share
FROM v JOIN t ON t.proc_name = v.proc_name WHERE v.approx_calls / t.total >= 0.0075
"""


def sniffing_by_epoch(
    spark: SparkSession, data_dir: str, proc: str = Q.COMPANY_PROC, ratio: float = 10
) -> DataFrame:
    """Per cache epoch of the company procedure: calls, the sniffed argument and the risky calls.

    ``risky_calls`` counts calls whose argument is at least ``ratio`` times
    more or less selective than the one the epoch's plan was compiled for.
    """
    cand = Q.sniffing_candidates(calls(spark, data_dir), read_table(spark, data_dir, "customer_directory"), proc)
    return cand.groupBy("cache_epoch").agg(
        F.count(F.lit(1)).alias("calls"),
        F.first("first_param").alias("first_param"),
        F.first("first_n").alias("first_n"),
        F.count(F.when(Q.sniffing_flag(ratio), 1)).alias("risky_calls"),
        F.max("n").alias("max_n"),
        F.min("n").alias("min_n"),
    )


SNIFFING_BY_EPOCH_SQL = f"""
WITH {_COUNTS},
cn AS (SELECT c.*, coalesce(co.n, 0) AS n FROM {_CALLS} c LEFT JOIN co ON co.v = c.param_value
       WHERE c.proc_name = 'dbo.ListCustomersByCompany'),
r AS (SELECT *, first_value(call_id) OVER w AS first_call, first_value(param_value) OVER w AS first_param,
             first_value(n) OVER w AS first_n
      FROM cn WINDOW w AS (PARTITION BY cache_epoch ORDER BY ts, call_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT cache_epoch, count(*) AS calls, any_value(first_param) AS first_param, any_value(first_n) AS first_n,
       count(*) FILTER (WHERE call_id <> first_call AND greatest(n, first_n) >= 10 * greatest(least(n, first_n), 1))
         AS risky_calls,
       max(n) AS max_n, min(n) AS min_n
FROM r GROUP BY cache_epoch
"""


_RENDERED = (
    "'SELECT CustomerID, FirstName, LastName, EmailAddress FROM Sales.Customer WHERE EmailAddress = ''' "
    "|| param_value || ''''"
)

INJECTION_ATTEMPTS_SQL = f"""
WITH ovf AS ({OVERFETCH_AUDIT_SQL}),
m AS (SELECT *, {_MASK.format(t=_RENDERED)} AS masked FROM {_CALLS} WHERE proc_name IS NOT NULL),
f AS (SELECT call_id, ts, proc_name, param_value,
             coalesce(regexp_matches(masked, {_TAUT})
               AND regexp_replace(regexp_extract(masked, {_TAUT}, 1), '^0+', '')
                 = regexp_replace(regexp_extract(masked, {_TAUT}, 2), '^0+', ''), false) AS has_tautology,
             coalesce(contains(masked, '--'), false) AS has_comment
      FROM m)
SELECT f.*, ovf.call_id IS NOT NULL AS leaked FROM f LEFT JOIN ovf ON ovf.call_id = f.call_id
WHERE has_tautology OR has_comment
"""


INJECTION_INCIDENTS_SQL = f"""
WITH inj AS ({INJECTION_SCAN_SQL}), ovf AS ({OVERFETCH_AUDIT_SQL}),
s AS (SELECT c.session_id, c.ts, c.call_id, ovf.excess_rows
      FROM {_CALLS} c LEFT JOIN inj ON inj.call_id = c.call_id LEFT JOIN ovf ON ovf.call_id = c.call_id
      WHERE c.proc_name IS NOT NULL AND (inj.call_id IS NOT NULL OR ovf.call_id IS NOT NULL)),
o AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS opens
      FROM s WINDOW w AS (PARTITION BY session_id ORDER BY ts, call_id)),
i AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY session_id ORDER BY ts, call_id
                                                    ROWS UNBOUNDED PRECEDING) AS incident FROM o)
SELECT session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS calls, count(excess_rows) AS leaking_calls,
       CAST(coalesce(sum(excess_rows), 0) AS BIGINT) AS leaked_rows
FROM i GROUP BY session_id, incident
"""


def sniffing_cost(spark: SparkSession, data_dir: str, proc: str = Q.COMPANY_PROC, ratio: float = 10) -> DataFrame:
    """Per company looked up: how long calls took under plans made for a similar and for a very different number of rows."""
    return Q.sniffing_cost(calls(spark, data_dir), read_table(spark, data_dir, "customer_directory"), proc, ratio)


SNIFFING_COST_SQL = f"""
WITH {_COUNTS}, m AS (SELECT call_id FROM ({_SNIFFING})),
c AS (SELECT c.param_value, coalesce(co.n, 0) AS n, CAST(round(c.duration_ms * 1000) AS BIGINT) AS us, m.call_id IS NOT NULL AS misfit
      FROM {_CALLS} c LEFT JOIN co ON co.v = c.param_value LEFT JOIN m ON m.call_id = c.call_id
      WHERE c.proc_name = 'dbo.ListCustomersByCompany'),
a AS (SELECT param_value, any_value(n) AS n,
             count(*) FILTER (WHERE NOT misfit) AS fitting_calls, avg(us) FILTER (WHERE NOT misfit) / 1000 AS fitting_avg_ms,
             count(*) FILTER (WHERE misfit) AS misfit_calls, avg(us) FILTER (WHERE misfit) / 1000 AS misfit_avg_ms
      FROM c GROUP BY param_value)
SELECT *, misfit_avg_ms / nullif(fitting_avg_ms, 0) AS slowdown FROM a
"""
