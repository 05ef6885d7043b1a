"""Blocked reads detected continuously from the statement log.

New log rows are appended, once, to a store partitioned by date, and each
transaction's first write per table and its finish to a compact store of
holder events.  After each batch the blocked-read rules run for the reads
and transactions the batch touched, reading only the date partitions they
can involve, and a finding is emitted only when later rows cannot undo it:
its blocker has finished.
Findings whose blocker is still open (only a timed-out read can wait on
one) are never stored, because a finish that arrives later can change or undo
them: they are worked out when the result is read and added to the stored
ones.  Findings already stored are anti-joined away, so each
``(stmt_id, blocker_txn)`` is written once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from quarry.operators.anomalies import blocked_pairs, blocked_reads, statements_of
from quarry.operators.history import finishes
from quarry.operators.timeline import moment
from quarry.sources.ingest import not_yet_written
from quarry.sources.schemas import TXN_LOG
from quarry.sources.tables import fresh_dir
from quarry.streaming.common import exists, read_or_empty, run_available, stream_dirs

FINDING_SCHEMA = (
    "stmt_id bigint, txn_id bigint, table_name string, blocker_txn bigint, wait_s double, timed_out boolean"
)


def _store_schema() -> StructType:
    return StructType(TXN_LOG.fields + [StructField("log_date", DateType())])


def append_rows(batch: DataFrame, store: str) -> bool:
    """Append the batch's rows not stored yet; return whether the store held rows before."""
    had_rows = exists(batch.sparkSession, store)
    rows = batch.dropDuplicates().withColumn("log_date", F.to_date("end_ts"))
    not_yet_written(rows, store, [f.name for f in TXN_LOG.fields], "log_date").write.mode("append").partitionBy(
        "log_date"
    ).parquet(store)
    return had_rows


HOLDER_EVENTS = "h_txn bigint, table_name string, h_from timestamp_ntz, h_finish timestamp_ntz"


def append_holder_events(batch: DataFrame, holders: str) -> None:
    """Record, per transaction, its first write on each table and its finish.

    Both are minima, so appending a batch's own minima (copies included, or
    a replayed batch) never changes what the events add up to.
    """
    writes = (
        batch.where(F.col("op").isin("INSERT", "UPDATE") & F.col("table_name").isNotNull())
        .groupBy(F.col("txn_id").alias("h_txn"), "table_name")
        .agg(F.min("end_ts").alias("h_from"))
        .withColumn("h_finish", F.lit(None).cast("timestamp_ntz"))
    )
    ends = (
        batch.where(F.col("op").isin("COMMIT", "ROLLBACK"))
        .groupBy(F.col("txn_id").alias("h_txn"))
        .agg(F.min("end_ts").alias("h_finish"))
        .select("h_txn", F.lit(None).cast("string").alias("table_name"), F.lit(None).cast("timestamp_ntz").alias("h_from"), "h_finish")
    )
    writes.unionByName(ends).write.mode("append").parquet(holders)


def holders_of(spark: SparkSession, holders: str) -> DataFrame:
    """Writers per (transaction, table) with their first write and finish, from the events."""
    events = read_or_empty(spark, holders, spark.createDataFrame([], HOLDER_EVENTS).schema)
    first = events.where(F.col("table_name").isNotNull()).groupBy("h_txn", "table_name").agg(F.min("h_from").alias("h_from"))
    finish = events.where(F.col("h_finish").isNotNull()).groupBy("h_txn").agg(F.min("h_finish").alias("h_finish"))
    return first.join(finish, "h_txn", "left")


def emit(
    spark: SparkSession, store: str, sink: str, batch: DataFrame | None = None, holders: str | None = None
) -> None:
    """Append the findings not emitted yet.

    Without a ``batch`` the whole stored log is evaluated.  Otherwise only
    findings touched by it are computed, with holders taken from the compact
    holder events: the batch's new reads, read from their own date
    partitions, against every holder; and every read from the first write
    of a touched holder on, against the touched holders.  Only findings
    whose blocker has finished are stored.
    """
    if not exists(spark, store):
        return
    log = spark.read.schema(_store_schema()).parquet(store)
    if batch is None or holders is None:
        found = blocked_reads(log.drop("log_date"))
        done = finishes(log.drop("log_date")).select(F.col("txn_id").alias("blocker_txn"))
        found = found.join(done, "blocker_txn", "left_semi")
    else:
        found = _touched_findings(log, batch, holders_of(spark, holders))
    found = found.select(*[c.split()[0] for c in FINDING_SCHEMA.split(", ")])
    if exists(spark, sink):
        emitted = spark.read.schema(found.schema).parquet(sink).select("stmt_id", "blocker_txn")
        found = found.join(emitted, ["stmt_id", "blocker_txn"], "left_anti")
    found.write.mode("append").parquet(sink)


def _touched_findings(log: DataFrame, batch: DataFrame, holders: DataFrame) -> DataFrame:
    reads = batch.where(F.col("op") == "READ")
    read_dates = [r[0] for r in reads.select(F.to_date("end_ts")).distinct().collect()]
    new_reads = statements_of(
        log.where(F.col("log_date").isin(*read_dates)).drop("log_date"), "READ"
    ).join(reads.select("stmt_id").distinct(), "stmt_id", "left_semi")
    finished = holders.where(F.col("h_finish").isNotNull())
    parts = [blocked_pairs(new_reads, finished)]
    touched = batch.where(F.col("op") != "READ").select(F.col("txn_id").alias("h_txn")).distinct()
    touched_holders = finished.join(touched, "h_txn", "left_semi")
    since = touched_holders.agg(F.min("h_from")).first()[0]
    if since is not None:
        window = log.where(F.col("log_date") >= F.to_date(moment(since))).drop("log_date")
        parts.append(blocked_pairs(statements_of(window, "READ"), touched_holders))
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    return found.dropDuplicates(["stmt_id", "blocker_txn"])


def open_findings(spark: SparkSession, store: str, holders: str) -> DataFrame:
    """Blocked reads whose blocker hasn't finished so far."""
    waiting = holders_of(spark, holders).where(F.col("h_finish").isNull())
    since = waiting.agg(F.min("h_from")).first()[0]
    log = read_or_empty(spark, store, _store_schema())
    window = log.where(F.col("log_date") >= F.to_date(moment(since))) if since is not None else log.limit(0)
    return blocked_pairs(statements_of(window.drop("log_date"), "READ"), waiting).dropDuplicates(["stmt_id", "blocker_txn"])


def run(
    spark: SparkSession, source_dir: str, pattern: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    d = stream_dirs(root, "store", "holders", "findings")

    def on_batch(df: DataFrame, _: int) -> None:
        had_rows = append_rows(df, d["store"])
        append_holder_events(df, d["holders"])
        # Into an empty store everything is new: restricting to the batch would only repeat work.
        emit(spark, d["store"], d["findings"], batch=df if had_rows else None, holders=d["holders"])

    run_available(spark, source_dir, pattern, TXN_LOG, on_batch, d["checkpoint"], max_files_per_trigger)
    stored = read_or_empty(spark, d["findings"], spark.createDataFrame([], FINDING_SCHEMA).schema)
    return stored.unionByName(open_findings(spark, d["store"], d["holders"]).select(*stored.columns))


def blocked_reads_stream(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Blocked reads of the statement log processed as a stream."""
    return run(spark, data_dir, "txn_log.parquet", output_root or fresh_dir(spark, "blocked_reads_stream"))
