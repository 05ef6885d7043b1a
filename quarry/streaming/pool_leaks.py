"""Pool leaks found continuously in a lease log that keeps arriving.

Leases are stored by session. A batch touches some sessions; their leaks are
worked out anew and compared with what was found before, and only differences
are appended to the findings. A lease that arrives late can explain, add or undo
a leak of later checkouts: an earlier finding is then followed by a row that
corrects or withdraws it, and the latest row of a lease counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quarry.functions.isolation import READ_COMMITTED
from quarry.operators.pool import pool_leaks
from quarry.sources.schemas import LEASES
from quarry.sources.tables import fresh_dir
from quarry.streaming.common import read_or_empty, run_available, stream_dirs

#: Folders that sessions are spread over; a batch reads those of its own sessions.
BUCKETS = 64


def _fields(**kinds: str) -> list[StructField]:
    return StructType.fromJson({"fields": [{"name": n, "type": k, "nullable": True, "metadata": {}} for n, k in kinds.items()]}).fields


LEAK = StructType(
    _fields(lease_id="long", session_id="long", app="string", level_at_open="integer", origin_lease="long", origin_app="string")
)
FINDINGS = StructType([*LEAK.fields, *_fields(leaks="boolean", batch="long", bucket="integer")])
STORED = StructType([*LEASES.fields, *_fields(bucket="integer")])


def _with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("session_id"), F.lit(BUCKETS)).cast("int"))


def current_leaks(findings: DataFrame) -> DataFrame:
    """The leaks that stand: the latest finding of each lease, unless it was withdrawn."""
    latest = findings.groupBy("lease_id").agg(F.max_by(F.struct(*findings.columns), "batch").alias("last"))
    return latest.where("last.leaks").select("last.*").select(*LEAK.fieldNames())


def process_batch(batch: DataFrame, batch_id: int, leases_dir: str, findings_dir: str, default_level: int = READ_COMMITTED) -> None:
    """Store new leases and append what changed for their sessions; safe to replay.

    The sessions are those of the whole batch, not only of leases that are new,
    so a batch that stopped between the two writes is made good the next time.
    """
    spark = batch.sparkSession
    rows = _with_bucket(batch.dropDuplicates(["lease_id"]))
    # At most one number per folder reaches the Spark driver, so that only these folders are read.
    mine = F.col("bucket").isin([row[0] for row in rows.select("bucket").distinct().collect()])
    known = read_or_empty(spark, leases_dir, STORED).where(mine).select("lease_id", "bucket")
    rows.join(known, ["lease_id", "bucket"], "left_anti").select(*STORED.fieldNames()).write.mode("append").partitionBy("bucket").parquet(leases_dir)
    sessions = rows.select("session_id").distinct()
    stored = read_or_empty(spark, leases_dir, STORED).where(mine).join(sessions, "session_id", "left_semi")
    before = current_leaks(read_or_empty(spark, findings_dir, FINDINGS).where(mine).join(sessions, "session_id", "left_semi"))
    now = pool_leaks(stored.drop("bucket"), default_level).select(*LEAK.fieldNames())
    new, gone = now.exceptAll(before), before.join(now.select("lease_id"), "lease_id", "left_anti").select(*LEAK.fieldNames())
    changes = new.withColumn("leaks", F.lit(True)).unionByName(gone.withColumn("leaks", F.lit(False)))
    found = _with_bucket(changes.withColumn("batch", F.lit(batch_id).cast("long"))).select(*FINDINGS.fieldNames())
    found.write.mode("append").partitionBy("bucket").parquet(findings_dir)


def run(
    spark: SparkSession, source_dir: str, pattern: str, root: str,
    default_level: int = READ_COMMITTED, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process the leases that are new in ``source_dir`` and return the leaks that stand."""
    d = stream_dirs(root, "leases", "findings")
    run_available(
        spark, source_dir, pattern, LEASES,
        lambda batch, batch_id: process_batch(batch, batch_id, d["leases"], d["findings"], default_level),
        d["checkpoint"], max_files_per_trigger,
    )
    return current_leaks(read_or_empty(spark, d["findings"], FINDINGS))


def pool_leak_stream(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Leaking checkouts of the lease log processed as a stream, each once."""
    return run(spark, data_dir, "leases.parquet", output_root or fresh_dir(spark, "pool_leak_stream"))
