import pytest

from quarry.plans import history as H
from tests.sqlcheck import assert_matches

CASES = [
    (H.txn_summary, H.TXN_SUMMARY_SQL),
    (H.longest_transactions, H.LONGEST_TRANSACTIONS_SQL),
    (H.outcome_by_level, H.OUTCOME_BY_LEVEL_SQL),
    (H.open_transactions_at, H.OPEN_TRANSACTIONS_AT_SQL),
    (H.table_write_hotness, H.TABLE_WRITE_HOTNESS_SQL),
    (H.committed_as_of, H.COMMITTED_AS_OF_SQL),
    (H.uncommitted_as_of, H.UNCOMMITTED_AS_OF_SQL),
    (H.version_at_read_statement, H.VERSION_AT_READ_STATEMENT_SQL),
    (H.version_at_read_transaction, H.VERSION_AT_READ_TRANSACTION_SQL),
    (H.widget_version_history, H.WIDGET_VERSION_HISTORY_SQL),
    (H.widgets_replay_merge, H.WIDGETS_REPLAY_MERGE_SQL),
    (H.widgets_insert_committed, H.WIDGETS_INSERT_COMMITTED_SQL),
    (H.version_store_load, H.VERSION_STORE_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_copies_do_not_change_states_or_versions(spark, odd):
    from quarry.operators import history as ops
    from quarry.plans.params import log_midpoint
    from quarry.sources.tables import read_table
    from tests.sqlcheck import rows

    raw = read_table(spark, odd, "txn_log")
    doubled = raw.unionByName(raw)
    clean = ops.distinct_log(raw)
    w = read_table(spark, odd, "widgets")
    at = log_midpoint(raw, "start_ts", "end_ts")
    for job in (
        lambda log: ops.committed_as_of(w, log, at),
        lambda log: ops.uncommitted_as_of(w, log, at),
        lambda log: ops.version_at_read(w, log, "statement"),
        lambda log: ops.version_history(w, log),
        lambda log: ops.replay_merge(w, log),
        lambda log: ops.insert_committed(w, log),
    ):
        assert rows(job(doubled).toPandas()) == rows(job(clean).toPandas())


def test_copies_do_not_change_counts(spark, odd):
    from quarry.operators import history as ops
    from quarry.plans.params import log_midpoint
    from quarry.sources.tables import read_table
    from tests.sqlcheck import rows

    raw = read_table(spark, odd, "txn_log")
    doubled = raw.unionByName(raw)
    at = log_midpoint(raw, "start_ts", "end_ts")
    for job in (ops.transactions, lambda log: ops.open_transactions_at(log, at), lambda log: ops.table_hotness(log, 1)):
        assert rows(job(doubled).toPandas()) == rows(job(raw).toPandas())


def test_old_versions_stay_until_no_earlier_transaction_is_open(spark):
    """A made-up log: an update at 0:10 that finishes at 0:20 while another transaction is open from 0:15 to 1:30."""
    import datetime as dt

    from quarry.operators.history import version_store_load
    from quarry.sources.schemas import TXN_LOG

    def row(stmt, txn, op, minute, key=None):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)
        return (stmt, txn, 2, op, "OK", at, at, "t" if key else None, None, key, None, key)

    log = [
        row(1, 1, "UPDATE", 10, 5), row(2, 1, "COMMIT", 20), row(3, 2, "READ", 15, 5), row(4, 2, "COMMIT", 90),
        row(5, 3, "UPDATE", 70, 6), row(6, 3, "UPDATE", 71, 7), row(7, 3, "ROLLBACK", 72),
        # Its versions go as it finishes, since nobody else is open by then.
        row(8, 4, "UPDATE", 150, 5), row(9, 4, "COMMIT", 150),
    ]
    found = version_store_load(spark.createDataFrame(log * 2, TXN_LOG)).orderBy("hour_ts").collect()
    assert [(r.hour_ts.hour, r.new_versions, r.peak_versions) for r in found] == [(0, 1, 1), (1, 2, 3), (2, 1, 0)]
