import pytest

from quarry.plans import anomalies as A
from tests.sqlcheck import assert_matches

CASES = [
    (A.dirty_reads, A.DIRTY_READS_SQL),
    (A.non_repeatable_reads, A.NON_REPEATABLE_READS_SQL),
    (A.phantom_reads, A.PHANTOM_READS_SQL),
    (A.blocked_reads, A.BLOCKED_READS_SQL),
    (A.blocked_inserts, A.BLOCKED_INSERTS_SQL),
    (A.blocking_chains, A.BLOCKING_CHAINS_SQL),
    (A.isolation_anomaly_report, A.ISOLATION_ANOMALY_REPORT_SQL),
    (A.lock_wait_by_table, A.LOCK_WAIT_BY_TABLE_SQL),
    (A.lost_updates, A.LOST_UPDATES_SQL),
    (A.row_versioning_impact, A.ROW_VERSIONING_IMPACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    n = assert_matches(job(spark, data_dir), sql, data_dir)
    print(job.__name__, folder, n)


def test_copies_do_not_change_findings(spark, odd):
    from quarry.operators import anomalies as ops
    from quarry.operators.history import distinct_log
    from quarry.sources.tables import read_table
    from tests.sqlcheck import rows

    raw = read_table(spark, odd, "txn_log")
    doubled = raw.unionByName(raw)
    clean = distinct_log(raw)
    w = read_table(spark, odd, "widgets")
    for job in (
        lambda log: ops.dirty_reads(w, log),
        ops.non_repeatable_reads,
        ops.phantom_reads,
        ops.blocked_reads,
        ops.blocked_inserts,
    ):
        assert rows(job(doubled).toPandas()) == rows(job(clean).toPandas())


def test_incremental_blocked_reads_find_what_a_full_run_adds(spark, odd):
    from quarry.operators import anomalies as ops
    from quarry.sources.tables import read_table
    from tests.sqlcheck import rows
    from pyspark.sql import functions as F

    log = read_table(spark, odd, "txn_log")
    cut = log.agg(F.percentile_approx("stmt_id", 0.6)).first()[0]
    old, new = log.where(F.col("stmt_id") <= cut), log.where(F.col("stmt_id") > cut)
    before = ops.blocked_reads(old)
    after = ops.blocked_reads(log)
    added = ops.blocked_reads(
        log,
        new.where(F.col("op") == "READ").select("stmt_id").distinct(),
        new.where(F.col("op") != "READ").select("txn_id").distinct(),
    )
    keys = ["stmt_id", "blocker_txn"]
    fresh = after.join(before.select(*keys), keys, "left_anti")
    assert rows(fresh.toPandas()) == rows(added.join(before.select(*keys), keys, "left_anti").toPandas())
