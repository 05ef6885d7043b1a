"""Statement-log jobs: transactions, table states at a moment, and version history.

They answer what a reader at a given isolation level would have seen, and
rebuild any past state of the widget tables from the log, without replaying
it row by row.  The moment defaults to the midpoint of the logged period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import history as H
from quarry.plans.params import log_midpoint
from quarry.sources.tables import fresh_dir, read_table, write_table


def txn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statement log as exported, copies included.

    Every operator here copes with rows exported twice: those that keep the
    latest version or take minima ignore them, and those that count drop
    them on just the columns they read, which keeps the scan and shuffle
    narrow.
    """
    return read_table(spark, data_dir, "txn_log")


def widgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "widgets")


def _moment(spark, data_dir, at):
    if at is not None:
        return at
    return log_midpoint(read_table(spark, data_dir, "txn_log"), "start_ts", "end_ts")


# Pieces of the SQL statements that state the same results.
_LOG = "l AS (SELECT DISTINCT * FROM txn_log)"
_MID = """mid AS (SELECT make_timestamp(epoch_us(min(start_ts))
              + (epoch_us(max(end_ts)) - epoch_us(min(start_ts))) // 2) AS t FROM txn_log)"""
_COMMITTED = """c AS (SELECT txn_id, min(end_ts) AS commit_ts FROM l WHERE op = 'COMMIT' GROUP BY 1),
cw AS (SELECT l.*, c.commit_ts FROM l JOIN c ON c.txn_id = l.txn_id
       WHERE l.op IN ('INSERT', 'UPDATE') AND l.row_key IS NOT NULL)"""
_TXNS = """t AS (SELECT txn_id, min(level) AS level, min(start_ts) AS begin_ts,
        min(end_ts) FILTER (WHERE op IN ('COMMIT', 'ROLLBACK')) AS finish_ts,
        coalesce(first(op ORDER BY end_ts, stmt_id) FILTER (WHERE op IN ('COMMIT', 'ROLLBACK')), 'OPEN') AS outcome,
        count(DISTINCT stmt_id) FILTER (WHERE op IN ('READ', 'INSERT', 'UPDATE')) AS statements,
        count(*) FILTER (WHERE op IN ('INSERT', 'UPDATE') AND row_key IS NOT NULL) AS rows_written
      FROM l GROUP BY txn_id),
ts AS (SELECT txn_id, level, begin_ts, finish_ts, outcome,
              (epoch_us(finish_ts) - epoch_us(begin_ts)) / 1e6 AS duration_s, statements, rows_written FROM t)"""


def txn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction: level, begin, finish, outcome, duration, statements, rows written."""
    return H.transactions(txn_log(spark, data_dir))


TXN_SUMMARY_SQL = f"WITH {_LOG}, {_TXNS} SELECT * FROM ts"


def longest_transactions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k longest finished transactions, the likeliest lock holders."""
    order = [F.col("duration_s").desc(), F.col("txn_id").asc()]
    top = H.transactions(txn_log(spark, data_dir)).where(F.col("outcome") != "OPEN").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "txn_id", "level", "outcome", "begin_ts", "duration_s",
    )


LONGEST_TRANSACTIONS_SQL = f"""
WITH {_LOG}, {_TXNS}
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY duration_s DESC, txn_id) AS INT) AS rank,
                      txn_id, level, outcome, begin_ts, duration_s FROM ts WHERE outcome <> 'OPEN')
WHERE rank <= 20
"""


def outcome_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per isolation level and outcome, with their durations and writes."""
    return (
        H.transactions(txn_log(spark, data_dir))
        .groupBy("level", "outcome")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            # Durations are whole microseconds: summing them as integers
            # makes the mean independent of summation order.
            (F.sum(_micros("duration_s")) / F.count("duration_s") / F.lit(1_000_000.0)).alias("avg_duration_s"),
            F.max("duration_s").alias("max_duration_s"),
            F.sum("rows_written").cast("long").alias("rows_written"),
        )
    )


def _micros(seconds: str):
    return F.round(F.col(seconds) * F.lit(1_000_000.0)).cast("long")


OUTCOME_BY_LEVEL_SQL = f"""
WITH {_LOG}, {_TXNS}
SELECT level, outcome, count(*) AS transactions,
       sum(CAST(round(duration_s * 1000000) AS BIGINT)) / count(duration_s) / 1e6 AS avg_duration_s,
       max(duration_s) AS max_duration_s, CAST(sum(rows_written) AS BIGINT) AS rows_written
FROM ts GROUP BY level, outcome
"""


def open_transactions_at(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """Transactions open at a moment, with their age and writes so far."""
    return H.open_transactions_at(txn_log(spark, data_dir), _moment(spark, data_dir, at))


OPEN_TRANSACTIONS_AT_SQL = f"""
WITH {_LOG}, {_MID},
t AS (SELECT txn_id, min(level) AS level, min(start_ts) AS begin_ts,
             min(end_ts) FILTER (WHERE op IN ('COMMIT', 'ROLLBACK')) AS finish_ts,
             count(*) FILTER (WHERE op IN ('INSERT', 'UPDATE') AND row_key IS NOT NULL
                              AND end_ts <= (SELECT t FROM mid)) AS writes_so_far
      FROM l GROUP BY txn_id)
SELECT txn_id, level, begin_ts, (epoch_us((SELECT t FROM mid)) - epoch_us(begin_ts)) / 1e6 AS age_s, writes_so_far
FROM t WHERE begin_ts <= (SELECT t FROM mid) AND (finish_ts IS NULL OR finish_ts > (SELECT t FROM mid))
"""


def table_write_hotness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables ranked by the logged work that touches them."""
    log = txn_log(spark, data_dir)
    total = log.where(F.col("table_name").isNotNull()).agg(F.countDistinct("stmt_id")).first()[0] or 0
    return H.table_hotness(log, max(total, 1)).orderBy(F.col("statements").desc(), "table_name")


TABLE_WRITE_HOTNESS_SQL = f"""
WITH {_LOG}, x AS (SELECT * FROM l WHERE table_name IS NOT NULL)
SELECT table_name, count(DISTINCT stmt_id) AS statements, count(DISTINCT txn_id) AS transactions,
       count(*) FILTER (WHERE op = 'READ' AND row_key IS NOT NULL) AS read_rows,
       count(*) FILTER (WHERE op IN ('INSERT', 'UPDATE') AND row_key IS NOT NULL) AS write_rows,
       count(DISTINCT row_key) AS rows_touched,
       count(DISTINCT stmt_id) / (SELECT count(DISTINCT stmt_id) FROM x) AS share
FROM x GROUP BY table_name
"""


# --- table states ------------------------------------------------------------


def committed_as_of(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """Every widget row as a read-committed-snapshot reader sees it at a moment."""
    return H.committed_as_of(widgets(spark, data_dir), txn_log(spark, data_dir), _moment(spark, data_dir, at))


_BASE = "b AS (SELECT table_name, widget_id AS row_key, widget_name AS name, quantity, last_updated FROM widgets)"


def _state_sql(writes: str, order: str) -> str:
    return f"""
x AS (SELECT * FROM (SELECT table_name, row_key, name, quantity,
                            row_number() OVER (PARTITION BY table_name, row_key ORDER BY {order}) AS rn
                     FROM {writes}) WHERE rn = 1)
SELECT coalesce(x.table_name, b.table_name) AS table_name, coalesce(x.row_key, b.row_key) AS row_key,
       CASE WHEN x.row_key IS NOT NULL THEN x.name ELSE b.name END AS name,
       CASE WHEN x.row_key IS NOT NULL THEN x.quantity ELSE b.quantity END AS quantity
FROM x FULL JOIN b ON x.table_name = b.table_name AND x.row_key = b.row_key
"""


COMMITTED_AS_OF_SQL = f"""
WITH {_LOG}, {_MID}, {_COMMITTED}, {_BASE},
vis AS (SELECT * FROM cw WHERE commit_ts <= (SELECT t FROM mid)),
{_state_sql('vis', 'commit_ts DESC, end_ts DESC, stmt_id DESC')}
"""


def uncommitted_as_of(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """Every widget row as a no-lock reader sees it at a moment."""
    return H.uncommitted_as_of(widgets(spark, data_dir), txn_log(spark, data_dir), _moment(spark, data_dir, at))


UNCOMMITTED_AS_OF_SQL = f"""
WITH {_LOG}, {_MID}, {_BASE},
rb AS (SELECT txn_id, min(end_ts) AS rollback_ts FROM l WHERE op = 'ROLLBACK' GROUP BY 1),
cnt AS (SELECT l.* FROM l LEFT JOIN rb ON rb.txn_id = l.txn_id
        WHERE l.op IN ('INSERT', 'UPDATE') AND l.row_key IS NOT NULL AND l.end_ts <= (SELECT t FROM mid)
          AND (rb.rollback_ts IS NULL OR rb.rollback_ts > (SELECT t FROM mid))),
{_state_sql('cnt', 'end_ts DESC, stmt_id DESC')}
"""


def version_at_read_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row a read returned beside the committed version at the statement's start."""
    return H.version_at_read(widgets(spark, data_dir), txn_log(spark, data_dir), "statement")


def version_at_read_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row a read returned beside the committed version at its transaction's start."""
    return H.version_at_read(widgets(spark, data_dir), txn_log(spark, data_dir), "transaction")


def _version_at_read_sql(anchor: str) -> str:
    return f"""
WITH {_LOG}, {_COMMITTED}, {_BASE},
beg AS (SELECT txn_id, min(start_ts) AS begin_ts FROM l GROUP BY 1),
r AS (SELECT l.*, {anchor} AS anchor_ts FROM l JOIN beg ON beg.txn_id = l.txn_id
      WHERE op = 'READ' AND status = 'OK' AND row_key IS NOT NULL),
m AS (SELECT r.stmt_id, r.row_key, cw.name, cw.quantity,
             row_number() OVER (PARTITION BY r.stmt_id, r.row_key
                                ORDER BY cw.commit_ts DESC, cw.end_ts DESC, cw.stmt_id DESC) AS rn
      FROM r JOIN cw ON cw.table_name IS NOT DISTINCT FROM r.table_name AND cw.row_key = r.row_key
                AND cw.commit_ts <= r.anchor_ts),
v AS (SELECT r.stmt_id, r.txn_id, r.table_name, r.row_key, r.name AS read_name, r.quantity AS read_quantity,
             m.stmt_id IS NOT NULL OR b.row_key IS NOT NULL AS present,
             CASE WHEN m.stmt_id IS NOT NULL THEN m.name ELSE b.name END AS committed_name,
             CASE WHEN m.stmt_id IS NOT NULL THEN m.quantity ELSE b.quantity END AS committed_quantity
      FROM r LEFT JOIN (SELECT * FROM m WHERE rn = 1) m ON m.stmt_id = r.stmt_id AND m.row_key = r.row_key
      LEFT JOIN b ON b.table_name = r.table_name AND b.row_key = r.row_key)
SELECT stmt_id, txn_id, table_name, row_key, read_name, read_quantity, committed_name, committed_quantity, present,
       NOT present OR read_name IS DISTINCT FROM committed_name
                   OR read_quantity IS DISTINCT FROM committed_quantity AS differs
FROM v
"""


VERSION_AT_READ_STATEMENT_SQL = _version_at_read_sql("l.start_ts")
VERSION_AT_READ_TRANSACTION_SQL = _version_at_read_sql("beg.begin_ts")


def widget_version_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the committed version history of every widget row; return it as written."""
    history = H.version_history(widgets(spark, data_dir), txn_log(spark, data_dir))
    out = output_dir or fresh_dir(spark, "widget_version_history")
    return write_table(history, out)


WIDGET_VERSION_HISTORY_SQL = f"""
WITH {_LOG}, {_COMMITTED},
u AS (SELECT table_name, widget_id AS row_key, 0 AS kind, CAST(NULL AS TIMESTAMP) AS valid_from,
             CAST(NULL AS TIMESTAMP) AS o1, CAST(NULL AS BIGINT) AS o2, CAST(NULL AS BIGINT) AS txn_id,
             widget_name AS name, quantity FROM widgets
      UNION ALL
      SELECT table_name, row_key, 1, commit_ts, end_ts, stmt_id, txn_id, name, quantity FROM cw)
SELECT table_name, row_key,
       CAST(row_number() OVER w - max(CASE WHEN kind = 0 THEN 1 ELSE 0 END)
            OVER (PARTITION BY table_name, row_key) AS INT) AS version,
       name, quantity, txn_id, valid_from, lead(valid_from) OVER w AS valid_to
FROM u WINDOW w AS (PARTITION BY table_name, row_key ORDER BY kind, valid_from, o1, o2)
"""


def widgets_replay_merge(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every widget table as it stands when the log ends; the source is untouched."""
    merged = H.replay_merge(widgets(spark, data_dir), txn_log(spark, data_dir))
    out = output_dir or fresh_dir(spark, "widgets_replay_merge")
    return write_table(merged, out)


WIDGETS_REPLAY_MERGE_SQL = f"""
WITH {_LOG}, {_COMMITTED}, {_BASE},
x AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_name, row_key
                                                  ORDER BY commit_ts DESC, end_ts DESC, stmt_id DESC) AS rn
                     FROM cw) WHERE rn = 1),
fi AS (SELECT * FROM (SELECT table_name, row_key, start_ts,
                             row_number() OVER (PARTITION BY table_name, row_key
                                                ORDER BY commit_ts, end_ts, stmt_id) AS rn
                      FROM cw WHERE op = 'INSERT') WHERE rn = 1)
SELECT coalesce(x.table_name, b.table_name) AS table_name, coalesce(x.row_key, b.row_key) AS row_key,
       CASE WHEN x.row_key IS NOT NULL THEN x.name ELSE b.name END AS name,
       CASE WHEN x.row_key IS NOT NULL THEN x.quantity ELSE b.quantity END AS quantity,
       CASE WHEN b.row_key IS NOT NULL THEN b.last_updated ELSE fi.start_ts END AS last_updated
FROM x FULL JOIN b ON x.table_name = b.table_name AND x.row_key = b.row_key
LEFT JOIN fi ON fi.table_name IS NOT DISTINCT FROM coalesce(x.table_name, b.table_name)
            AND fi.row_key = coalesce(x.row_key, b.row_key)
"""


def widgets_insert_committed(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Copy the widget tables, then append the rows of committed inserts in the table's column order."""
    w = widgets(spark, data_dir)
    out = output_dir or fresh_dir(spark, "widgets_insert_committed")
    write_table(w, out)
    H.insert_committed(w, txn_log(spark, data_dir)).write.mode("append").parquet(out)
    return spark.read.schema(w.schema).parquet(out)


WIDGETS_INSERT_COMMITTED_SQL = f"""
WITH {_LOG}, {_COMMITTED}
SELECT * FROM widgets
UNION ALL
SELECT row_key AS widget_id, table_name, name AS widget_name, quantity, start_ts AS last_updated
FROM cw WHERE op = 'INSERT'
"""


def version_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour by hour, the old row versions that row versioning would store, and the most it would keep at once."""
    return H.version_store_load(txn_log(spark, data_dir))


VERSION_STORE_LOAD_SQL = f"""
WITH {_LOG}, {_TXNS},
f AS (SELECT txn_id, begin_ts, coalesce(finish_ts, TIMESTAMP '9999-12-31') AS finish FROM t),
g AS (SELECT a.txn_id, greatest(a.finish, max(b.finish)) AS until FROM f a JOIN f b ON b.begin_ts < a.finish GROUP BY a.txn_id, a.finish),
v AS (SELECT l.end_ts AS stored, coalesce(g.until, f.finish) AS until
      FROM l JOIN f ON f.txn_id = l.txn_id LEFT JOIN g ON g.txn_id = l.txn_id WHERE l.op = 'UPDATE' AND l.row_key IS NOT NULL),
h AS (SELECT date_trunc('hour', stored) AS hour_ts, count(*) AS new_versions FROM v GROUP BY 1),
m AS (SELECT DISTINCT stored AS at FROM v WHERE until > stored UNION SELECT hour_ts FROM h),
k AS (SELECT m.at, (SELECT count(*) FROM v WHERE v.stored <= m.at AND m.at < v.until) AS kept FROM m)
SELECT h.hour_ts, h.new_versions, max(k.kept) AS peak_versions
FROM h JOIN k ON date_trunc('hour', k.at) = h.hour_ts GROUP BY 1, 2
"""
