"""Lost updates and the effect of row versioning on small made-up statement logs, with findings worked out by hand."""

import datetime as dt

from quarry.operators.anomalies import lost_updates, versioning_impact
from quarry.operators.querylog import injection_incidents
from quarry.sources.schemas import TXN_LOG, WIDGETS

T0 = dt.datetime(2024, 1, 1)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def row(stmt, txn, op, start, end, key=None, quantity=None, level=2, status="OK", name="n"):
    finish = op in ("COMMIT", "ROLLBACK")
    return (stmt, txn, level, op, status, at(start), at(end), None if finish else "t", None, key, name if key else None, quantity)


def found(spark, rows):
    return sorted(tuple(r) for r in lost_updates(spark.createDataFrame(rows * 2, TXN_LOG)).collect())


def test_an_update_loses_what_was_committed_since_the_read(spark):
    rows = [
        row(1, 1, "READ", 0, 1, 5, 10),
        row(2, 2, "UPDATE", 2, 3, 5, 20), row(3, 2, "UPDATE", 3, 4, 5, 21), row(4, 2, "COMMIT", 5, 5),
        row(5, 1, "UPDATE", 6, 7, 5, 11), row(6, 1, "COMMIT", 8, 8),
    ]
    assert found(spark, rows) == [(5, 1, "t", 5, 11, 1, 10, 2, 21)]


def test_commits_on_the_edges_of_the_span(spark):
    rows = [
        row(1, 1, "READ", 0, 1, 5, 10), row(2, 1, "UPDATE", 6, 7, 5, 11), row(3, 1, "COMMIT", 9, 9),
        # Committed as the read ended: the read could see it. As the update ended: it could not.
        row(4, 2, "UPDATE", 0, 0.5, 5, 20), row(5, 2, "COMMIT", 1, 1),
        row(6, 3, "UPDATE", 2, 3, 5, 30), row(7, 3, "COMMIT", 7, 7),
        row(8, 4, "UPDATE", 2, 3, 5, 40), row(9, 4, "COMMIT", 7.1, 7.1),
    ]
    assert [r[7] for r in found(spark, rows)] == [3]


def test_no_finding_without_a_read_a_commit_or_a_change(spark):
    other = [row(20, 9, "UPDATE", 2, 3, 5, 20), row(21, 9, "COMMIT", 4, 4)]
    read, update, commit = row(1, 1, "READ", 0, 1, 5, 10), row(2, 1, "UPDATE", 6, 7, 5, 11), row(3, 1, "COMMIT", 8, 8)
    assert len(found(spark, [*other, read, update, commit])) == 1
    assert not found(spark, [*other, update, commit])
    assert not found(spark, [*other, read, update])
    assert not found(spark, [*other, read, update, row(3, 1, "ROLLBACK", 8, 8)])
    assert not found(spark, [*other, row(1, 1, "READ", 0, 1, 5, 20), update, commit])
    assert not found(spark, [*other, read, row(4, 1, "READ", 5, 5.5, 5, 20), update, commit])
    # Its own write since the read means that the transaction held the row.
    assert [r[0] for r in found(spark, [*other, read, row(4, 1, "UPDATE", 5, 5, 5, 12), update, commit])] == [4]


def test_many_transactions_on_one_row_meet_only_where_their_times_do(spark):
    rows = []
    for n in range(3000):
        rows += [row(4 * n, n, "READ", 10 * n, 10 * n + 1, 5, n), row(4 * n + 1, n, "UPDATE", 10 * n + 2, 10 * n + 3, 5, n + 1)]
        rows += [row(4 * n + 2, n, "COMMIT", 10 * n + 4, 10 * n + 4)]
    rows += [row(90_000, 9000, "UPDATE", 100, 101, 5, 77), row(90_001, 9000, "COMMIT", 102.5, 102.5)]
    assert [(r[0], r[7]) for r in found(spark, rows)] == [(41, 9000)]


def test_a_read_with_two_blockers_counts_once(spark):
    rows = [
        row(1, 1, "UPDATE", 0, 1, 5, 20), row(2, 1, "COMMIT", 10, 10),
        row(3, 2, "UPDATE", 0, 1, 6, 30), row(4, 2, "COMMIT", 12, 12),
        row(5, 3, "READ", 4, 12, 5, 20), row(6, 3, "COMMIT", 13, 13),
        row(7, 4, "READ", 5, 9, 5, 20, status="TIMEOUT"), row(8, 4, "ROLLBACK", 9, 9),
        # Not at level 2, and a read of the transaction's own change.
        row(9, 5, "READ", 4, 12, 5, 20, level=4), row(10, 5, "COMMIT", 14, 14),
        row(11, 1, "READ", 2, 3, 5, 20),
    ]
    widgets = spark.createDataFrame([(5, "t", "n", 10, T0), (6, "t", "n", 10, T0)], WIDGETS)
    impact = versioning_impact(widgets, spark.createDataFrame(rows * 2, TXN_LOG)).collect()
    # Statement 5 waits for up to 8 s and 7 for 4 s; 11 ends before its blocker. Only 5 would read another value.
    assert [tuple(r) for r in impact] == [("t", 3, 2, 1, 12.0, 1)]


def test_incidents_end_after_a_longer_pause(spark):
    minute = 60
    calls = [(1, at(0), 1, True, 5), (2, at(30 * minute), 1, False, None), (3, at(60 * minute + 0.000001), 1, True, 2), (4, at(0), 2, False, None)]
    flags = spark.createDataFrame(calls, "call_id long, ts timestamp_ntz, session_id long, overfetch boolean, excess_rows long")
    flags = flags.selectExpr("*", "'p' AS proc_name", "true AS injection")
    found = sorted(tuple(r) for r in injection_incidents(flags).collect())
    assert found == [
        (1, at(0), at(30 * minute), 2, 1, 5),
        (1, at(60 * minute + 0.000001), at(60 * minute + 0.000001), 1, 1, 2),
        (2, at(0), at(0), 1, 0, 0),
    ]
