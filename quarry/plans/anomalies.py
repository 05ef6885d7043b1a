"""Isolation-audit jobs over the statement log.

Dirty, non-repeatable and phantom reads, reads and inserts that waited on a
lock holder, the chains those waits form, and one findings table with all
of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import anomalies as A
from quarry.operators.timeline import hour_of
from quarry.plans.history import VERSION_AT_READ_STATEMENT_SQL, widgets
from quarry.sources.tables import fresh_dir, read_table, write_table


def txn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statement log as exported, copies included.

    The detectors below only take minima, maxima, latest versions, and
    semi- or anti-joins, and they group reads by statement, so rows exported
    twice cannot change a finding.  Skipping the all-column deduplication
    saves a shuffle of the whole log.
    """
    return read_table(spark, data_dir, "txn_log")


def dirty_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads of another transaction's uncommitted value, with the writer and its outcome."""
    return A.dirty_reads(widgets(spark, data_dir), txn_log(spark, data_dir))


def non_repeatable_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose value changed between two reads of one transaction."""
    return A.non_repeatable_reads(txn_log(spark, data_dir))


def phantom_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that appear when a transaction repeats a predicate read."""
    return A.phantom_reads(txn_log(spark, data_dir))


def blocked_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads that waited on an open writer of the same table."""
    return A.blocked_reads(txn_log(spark, data_dir))


def blocked_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts that waited on an open serializable reader of the same table."""
    return A.blocked_inserts(txn_log(spark, data_dir))


def _edges(log: DataFrame) -> DataFrame:
    reads = A.blocked_reads(log).select("txn_id", "blocker_txn")
    inserts = A.blocked_inserts(log).select("txn_id", "blocker_txn")
    return reads.unionByName(inserts)


def blocking_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every waiting transaction, the head blockers it reaches and at what depth."""
    return A.blocking_chains(_edges(txn_log(spark, data_dir)))


def findings(widgets_df: DataFrame, log: DataFrame) -> DataFrame:
    """All five kinds of finding in one table."""
    null_key = F.lit(None).cast("long")
    parts = [
        A.dirty_reads(widgets_df, log).select(
            F.lit("dirty_read").alias("kind"), "stmt_id", "txn_id", "table_name", "row_key",
            F.col("writer_txn").alias("other_txn"),
        ),
        A.non_repeatable_reads(log).select(
            F.lit("non_repeatable_read").alias("kind"), F.col("second_stmt").alias("stmt_id"), "txn_id",
            "table_name", "row_key", null_key.alias("other_txn"),
        ),
        A.phantom_reads(log).select(
            F.lit("phantom_read").alias("kind"), F.col("second_stmt").alias("stmt_id"), "txn_id",
            "table_name", "row_key", null_key.alias("other_txn"),
        ),
        A.blocked_reads(log).select(
            F.lit("blocked_read").alias("kind"), "stmt_id", "txn_id", "table_name", null_key.alias("row_key"),
            F.col("blocker_txn").alias("other_txn"),
        ),
        A.blocked_inserts(log).select(
            F.lit("blocked_insert").alias("kind"), "stmt_id", "txn_id", "table_name", null_key.alias("row_key"),
            F.col("blocker_txn").alias("other_txn"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def isolation_anomaly_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every isolation finding of the statement log as one table."""
    report = findings(widgets(spark, data_dir), txn_log(spark, data_dir))
    out = output_dir or fresh_dir(spark, "isolation_anomaly_report")
    return write_table(report, out)


# --- SQL statements of the same results ------------------------------------------

_BASE_CTES = """
l AS (SELECT DISTINCT * FROM txn_log),
fin AS (SELECT txn_id, min(end_ts) AS finish_ts, first(op ORDER BY end_ts, stmt_id) AS outcome
        FROM l WHERE op IN ('COMMIT', 'ROLLBACK') GROUP BY 1),
c AS (SELECT txn_id, min(end_ts) AS commit_ts FROM l WHERE op = 'COMMIT' GROUP BY 1),
cw AS (SELECT l.*, c.commit_ts FROM l JOIN c ON c.txn_id = l.txn_id
       WHERE l.op IN ('INSERT', 'UPDATE') AND l.row_key IS NOT NULL),
b AS (SELECT table_name, widget_id AS row_key, widget_name AS name, quantity FROM widgets)
"""

_DIRTY = f"""
WITH {_BASE_CTES},
r AS (SELECT * FROM l WHERE op = 'READ' AND status = 'OK' AND row_key IS NOT NULL),
cand AS (SELECT r.stmt_id, r.txn_id, r.table_name, r.row_key, r.end_ts, r.name, r.quantity,
                w.txn_id AS w_txn, w.stmt_id AS w_stmt, w.name AS w_name, w.quantity AS w_quantity,
                coalesce(f.outcome, 'OPEN') AS w_outcome,
                row_number() OVER (PARTITION BY r.stmt_id, r.row_key ORDER BY w.end_ts DESC, w.stmt_id DESC) AS rn
         FROM r JOIN l w ON w.table_name = r.table_name AND w.row_key = r.row_key
                       AND w.op IN ('INSERT', 'UPDATE')
         LEFT JOIN fin f ON f.txn_id = w.txn_id
         WHERE w.txn_id <> r.txn_id AND w.end_ts <= r.end_ts AND (f.finish_ts IS NULL OR r.end_ts < f.finish_ts)),
top AS (SELECT * FROM cand WHERE rn = 1 AND name IS NOT DISTINCT FROM w_name
                              AND quantity IS NOT DISTINCT FROM w_quantity),
m AS (SELECT top.stmt_id, top.row_key, cw.name, cw.quantity,
             row_number() OVER (PARTITION BY top.stmt_id, top.row_key
                                ORDER BY cw.commit_ts DESC, cw.end_ts DESC, cw.stmt_id DESC) AS rn
      FROM top JOIN cw ON cw.table_name IS NOT DISTINCT FROM top.table_name AND cw.row_key = top.row_key
                      AND cw.commit_ts <= top.end_ts),
v AS (SELECT top.*, m.stmt_id IS NOT NULL OR b.row_key IS NOT NULL AS present,
             CASE WHEN m.stmt_id IS NOT NULL THEN m.name ELSE b.name END AS c_name,
             CASE WHEN m.stmt_id IS NOT NULL THEN m.quantity ELSE b.quantity END AS c_quantity
      FROM top LEFT JOIN (SELECT * FROM m WHERE rn = 1) m ON m.stmt_id = top.stmt_id AND m.row_key = top.row_key
      LEFT JOIN b ON b.table_name IS NOT DISTINCT FROM top.table_name AND b.row_key = top.row_key)
SELECT stmt_id, txn_id, table_name, row_key, quantity AS read_quantity, w_txn AS writer_txn, w_stmt AS writer_stmt,
       w_outcome AS writer_outcome, c_quantity AS committed_quantity
FROM v WHERE NOT (present AND name IS NOT DISTINCT FROM c_name AND quantity IS NOT DISTINCT FROM c_quantity)
"""

DIRTY_READS_SQL = _DIRTY

NON_REPEATABLE_READS_SQL = f"""
WITH {_BASE_CTES},
r AS (SELECT * FROM l WHERE op = 'READ' AND status = 'OK' AND row_key IS NOT NULL),
p AS (SELECT *, lag(stmt_id) OVER w AS ps, lag(name) OVER w AS pn, lag(quantity) OVER w AS pq
      FROM r WINDOW w AS (PARTITION BY txn_id, table_name, row_key ORDER BY end_ts, stmt_id, name, quantity)),
own AS (SELECT txn_id, table_name, row_key, min(end_ts) AS own_first FROM l
        WHERE op IN ('INSERT', 'UPDATE') AND row_key IS NOT NULL GROUP BY ALL)
SELECT p.txn_id, p.table_name, p.row_key, p.ps AS first_stmt, p.stmt_id AS second_stmt,
       p.pq AS first_quantity, p.quantity AS second_quantity, p.pn AS first_name, p.name AS second_name
FROM p LEFT JOIN own ON own.txn_id = p.txn_id AND own.table_name = p.table_name AND own.row_key = p.row_key
WHERE p.ps IS NOT NULL AND p.ps <> p.stmt_id
  AND (p.pn IS DISTINCT FROM p.name OR p.pq IS DISTINCT FROM p.quantity)
  AND (own.own_first IS NULL OR own.own_first > p.end_ts)
"""

PHANTOM_READS_SQL = f"""
WITH {_BASE_CTES},
ok AS (SELECT * FROM l WHERE op = 'READ' AND status = 'OK'),
s AS (SELECT stmt_id, min(txn_id) AS txn_id, min(table_name) AS table_name, min(predicate) AS predicate,
             max(end_ts) AS end_ts FROM ok GROUP BY stmt_id),
p AS (SELECT *, lag(stmt_id) OVER (PARTITION BY txn_id, table_name, predicate ORDER BY end_ts, stmt_id) AS first_stmt
      FROM s),
k AS (SELECT DISTINCT stmt_id, row_key FROM ok WHERE row_key IS NOT NULL),
own AS (SELECT txn_id, table_name, row_key, min(end_ts) AS own_insert FROM l
        WHERE op = 'INSERT' AND row_key IS NOT NULL GROUP BY ALL)
SELECT p.txn_id, p.table_name, p.predicate, p.first_stmt, p.stmt_id AS second_stmt, k.row_key
FROM p JOIN k ON k.stmt_id = p.stmt_id
LEFT JOIN own ON own.txn_id = p.txn_id AND own.table_name = p.table_name AND own.row_key = k.row_key
WHERE p.first_stmt IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM k k1 WHERE k1.stmt_id = p.first_stmt AND k1.row_key = k.row_key)
  AND (own.own_insert IS NULL OR own.own_insert > p.end_ts)
"""


def _blocked_sql(waiter_op: str, holder_filter: str) -> str:
    return f"""
s AS (SELECT stmt_id, min(txn_id) AS txn_id, min(table_name) AS table_name, min(start_ts) AS s_start,
             max(end_ts) AS s_end, bool_or(status = 'TIMEOUT') AS timed_out
      FROM l WHERE op = '{waiter_op}' GROUP BY stmt_id),
h AS (SELECT txn_id AS h_txn, table_name, min(end_ts) AS h_from FROM l
      WHERE {holder_filter} AND table_name IS NOT NULL GROUP BY 1, 2),
hf AS (SELECT h.*, fin.finish_ts AS h_finish FROM h LEFT JOIN fin ON fin.txn_id = h.h_txn),
bl AS (SELECT s.stmt_id, s.txn_id, s.table_name, hf.h_txn AS blocker_txn, s.s_start,
              (epoch_us(CASE WHEN hf.h_finish IS NOT NULL AND hf.h_finish < s.s_end THEN hf.h_finish ELSE s.s_end END)
               - epoch_us(s.s_start)) / 1e6 AS wait_s,
              s.timed_out
       FROM s JOIN hf ON hf.table_name = s.table_name AND hf.h_txn <> s.txn_id
       WHERE hf.h_from <= s.s_start AND (hf.h_finish IS NULL OR s.s_start < hf.h_finish)
         AND (s.s_end >= hf.h_finish OR s.timed_out))
"""


_BLOCKED_READS_CTES = _blocked_sql("READ", "op IN ('INSERT', 'UPDATE')")
_BLOCKED_INSERTS_CTES = _blocked_sql("INSERT", "op = 'READ' AND level = 4")

BLOCKED_READS_SQL = f"""
WITH {_BASE_CTES}, {_BLOCKED_READS_CTES}
SELECT stmt_id, txn_id, table_name, blocker_txn, wait_s, timed_out FROM bl
"""

BLOCKED_INSERTS_SQL = f"""
WITH {_BASE_CTES}, {_BLOCKED_INSERTS_CTES},
pr AS (SELECT txn_id, table_name, predicate, min(end_ts) AS p_end FROM l
       WHERE op = 'READ' AND level = 4 AND table_name IS NOT NULL GROUP BY ALL),
nm AS (SELECT DISTINCT stmt_id, name FROM l WHERE op = 'INSERT'),
mp AS (SELECT bl.stmt_id, bl.blocker_txn, bool_or(coalesce(nm.name LIKE pr.predicate, false)) AS m
       FROM bl JOIN pr ON pr.txn_id = bl.blocker_txn AND pr.table_name = bl.table_name
       JOIN nm ON nm.stmt_id = bl.stmt_id WHERE pr.p_end <= bl.s_start GROUP BY ALL)
SELECT bl.stmt_id, bl.txn_id, bl.table_name, bl.blocker_txn, bl.wait_s, bl.timed_out,
       coalesce(mp.m, false) AS matches_predicate
FROM bl LEFT JOIN mp ON mp.stmt_id = bl.stmt_id AND mp.blocker_txn = bl.blocker_txn
"""

BLOCKING_CHAINS_SQL = f"""
WITH RECURSIVE {_BASE_CTES},
br AS (WITH {_BLOCKED_READS_CTES} SELECT txn_id, blocker_txn FROM bl),
bi AS (WITH {_BLOCKED_INSERTS_CTES} SELECT txn_id, blocker_txn FROM bl),
edges AS (SELECT DISTINCT txn_id AS src, blocker_txn AS dst FROM (SELECT * FROM br UNION ALL SELECT * FROM bi)),
heads AS (SELECT DISTINCT dst AS node FROM edges WHERE dst NOT IN (SELECT src FROM edges)),
walk(node, head, depth) AS (
  SELECT node, node, 0 FROM heads
  UNION
  SELECT e.src, w.head, w.depth + 1 FROM walk w JOIN edges e ON e.dst = w.node
  WHERE w.depth < (SELECT count(*) FROM edges)),
found AS (SELECT node AS txn_id, head AS head_txn, CAST(min(depth) AS INT) AS depth FROM walk
          WHERE depth > 0 GROUP BY 1, 2)
SELECT * FROM found
UNION ALL
SELECT DISTINCT src, CAST(NULL AS BIGINT), CAST(NULL AS INT) FROM edges WHERE src NOT IN (SELECT txn_id FROM found)
"""

ISOLATION_ANOMALY_REPORT_SQL = f"""
SELECT 'dirty_read' AS kind, stmt_id, txn_id, table_name, row_key, writer_txn AS other_txn FROM ({DIRTY_READS_SQL})
UNION ALL
SELECT 'non_repeatable_read', second_stmt, txn_id, table_name, row_key, CAST(NULL AS BIGINT) FROM ({NON_REPEATABLE_READS_SQL})
UNION ALL
SELECT 'phantom_read', second_stmt, txn_id, table_name, row_key, CAST(NULL AS BIGINT) FROM ({PHANTOM_READS_SQL})
UNION ALL
SELECT 'blocked_read', stmt_id, txn_id, table_name, CAST(NULL AS BIGINT), blocker_txn FROM ({BLOCKED_READS_SQL})
UNION ALL
SELECT 'blocked_insert', stmt_id, txn_id, table_name, CAST(NULL AS BIGINT), blocker_txn FROM ({BLOCKED_INSERTS_SQL})
"""


def lock_wait_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and hour: blocked reads and inserts, their total and longest wait.

    Shows when and where lock contention peaks.  The hour is the hour in
    which the waiting statement started.
    """
    log = txn_log(spark, data_dir)
    starts = log.groupBy("stmt_id").agg(F.min("start_ts").alias("start_ts"))
    waits = (
        A.blocked_reads(log).select("stmt_id", "table_name", "wait_s", F.lit("read").alias("kind"))
        .unionByName(A.blocked_inserts(log).select("stmt_id", "table_name", "wait_s", F.lit("insert").alias("kind")))
        .join(starts, "stmt_id")
    )
    return waits.groupBy("table_name", hour_of(F.col("start_ts")).alias("hour")).agg(
        F.count(F.when(F.col("kind") == "read", 1)).alias("blocked_reads"),
        F.count(F.when(F.col("kind") == "insert", 1)).alias("blocked_inserts"),
        (F.sum(F.round(F.col("wait_s") * F.lit(1_000_000.0)).cast("long")) / F.lit(1_000_000.0)).alias("total_wait_s"),
        F.max("wait_s").alias("max_wait_s"),
    )


LOCK_WAIT_BY_TABLE_SQL = f"""
WITH w AS (
  SELECT stmt_id, table_name, wait_s, 'read' AS kind FROM ({BLOCKED_READS_SQL})
  UNION ALL
  SELECT stmt_id, table_name, wait_s, 'insert' AS kind FROM ({BLOCKED_INSERTS_SQL})),
s AS (SELECT stmt_id, min(start_ts) AS start_ts FROM txn_log GROUP BY 1)
SELECT w.table_name, date_trunc('hour', s.start_ts) AS hour,
       count(*) FILTER (WHERE kind = 'read') AS blocked_reads,
       count(*) FILTER (WHERE kind = 'insert') AS blocked_inserts,
       sum(CAST(round(wait_s * 1000000) AS BIGINT)) / 1e6 AS total_wait_s, max(wait_s) AS max_wait_s
FROM w JOIN s ON s.stmt_id = w.stmt_id GROUP BY 1, 2
"""


def lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that overwrote another transaction's committed change, made since they had read the row."""
    return A.lost_updates(txn_log(spark, data_dir))


LOST_UPDATES_SQL = f"""
WITH {_BASE_CTES},
rw AS (SELECT * FROM l WHERE table_name IS NOT NULL AND row_key IS NOT NULL),
w AS (SELECT * FROM rw WHERE op IN ('INSERT', 'UPDATE')),
u AS (SELECT w.*, r.stmt_id AS read_stmt, r.end_ts AS read_ts, r.name AS read_name, r.quantity AS read_quantity
      FROM w JOIN rw r ON r.txn_id = w.txn_id AND r.table_name = w.table_name AND r.row_key = w.row_key
                      AND r.op = 'READ' AND r.status = 'OK' AND r.end_ts <= w.start_ts
      WHERE w.op = 'UPDATE' AND w.txn_id IN (SELECT txn_id FROM c)
      QUALIFY row_number() OVER (PARTITION BY w.stmt_id, w.table_name, w.row_key ORDER BY r.end_ts DESC, r.stmt_id DESC) = 1),
k AS (SELECT * FROM u WHERE NOT EXISTS (
        SELECT 1 FROM w o WHERE o.txn_id = u.txn_id AND o.table_name = u.table_name AND o.row_key = u.row_key
          AND (o.end_ts, o.stmt_id) > (u.read_ts, u.read_stmt) AND (o.end_ts, o.stmt_id) < (u.end_ts, u.stmt_id))),
x AS (SELECT w.*, c.commit_ts FROM w JOIN c ON c.txn_id = w.txn_id
      QUALIFY row_number() OVER (PARTITION BY w.txn_id, w.table_name, w.row_key ORDER BY w.end_ts DESC, w.stmt_id DESC) = 1)
SELECT k.stmt_id, k.txn_id, k.table_name, k.row_key, k.quantity AS new_quantity, k.read_stmt, k.read_quantity,
       x.txn_id AS other_txn, x.quantity AS lost_quantity
FROM k JOIN x ON x.table_name = k.table_name AND x.row_key = k.row_key AND x.txn_id <> k.txn_id
WHERE k.read_ts < x.commit_ts AND x.commit_ts <= k.end_ts
  AND (x.name IS DISTINCT FROM k.read_name OR x.quantity IS DISTINCT FROM k.read_quantity)
"""


def row_versioning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What row-versioned reads would change per table: waits that end, time saved, and reads that return other values."""
    return A.versioning_impact(widgets(spark, data_dir), txn_log(spark, data_dir))


ROW_VERSIONING_IMPACT_SQL = f"""
WITH b AS ({BLOCKED_READS_SQL}), v AS ({VERSION_AT_READ_STATEMENT_SQL}), l AS (SELECT DISTINCT * FROM txn_log),
r AS (SELECT stmt_id, min(txn_id) AS txn_id, min(table_name) AS table_name, max(end_ts) AS end_ts,
             bool_or(status = 'TIMEOUT') AS timed_out
      FROM l WHERE op = 'READ' AND level = 2 AND table_name IS NOT NULL GROUP BY stmt_id),
w AS (SELECT stmt_id, max(wait_s) AS wait_s FROM b GROUP BY 1),
ch AS (SELECT DISTINCT v.stmt_id FROM v JOIN r ON r.stmt_id = v.stmt_id
       WHERE v.differs AND NOT EXISTS (SELECT 1 FROM l o WHERE o.op IN ('INSERT', 'UPDATE') AND o.txn_id = r.txn_id
         AND o.table_name = v.table_name AND o.row_key = v.row_key AND o.end_ts <= r.end_ts))
SELECT r.table_name, count(*) AS reads, count(w.stmt_id) AS waiting_reads,
       count(w.stmt_id) FILTER (WHERE r.timed_out) AS timeouts, coalesce(sum(w.wait_s), 0.0) AS wait_saved_s,
       count(ch.stmt_id) AS changed_reads
FROM r LEFT JOIN w ON w.stmt_id = r.stmt_id LEFT JOIN ch ON ch.stmt_id = r.stmt_id GROUP BY r.table_name
"""
