"""The isolation scenarios as one small statement log, with their expected findings.

The log is made up for the test: a seed, a non-repeatable read, a dirty
read, a phantom, a blocking read, a versioned read, a framework-default
serializable reader that blocks an insert, and a pooled connection that
leaks its level.  Times are seconds after midnight, 2024-01-01.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import anomalies as A
from quarry.operators import history as H
from quarry.operators import pool as P
from quarry.sources.schemas import LEASES, TXN_LOG, WIDGETS

T0 = dt.datetime(2024, 1, 1)
NAMES = {1: "Standard Gear", 2: "Flux Capacitor", 3: "Hyper Spanner", 4: "Sonic Screwdriver", 5: "Nano Spanner", 6: "Mini Spanner"}

# stmt, txn, level, op, start, end, predicate, rows {key: quantity}, finish (op, time), status
SCRIPT = [
    (1, 1, 2, "INSERT", 0, 0, None, {1: 100, 2: 10, 3: 50, 4: 1}, ("COMMIT", 0), "OK"),
    (2, 2, 2, "READ", 10, 10, "Hyper Spanner", {3: 50}, None, "OK"),
    (3, 3, 2, "UPDATE", 15, 15, None, {3: 45}, ("COMMIT", 15), "OK"),
    (4, 2, 2, "READ", 20, 20, "Hyper Spanner", {3: 45}, ("COMMIT", 20), "OK"),
    (5, 4, 2, "UPDATE", 30, 30, None, {2: 999}, ("ROLLBACK", 45), "OK"),
    (6, 5, 1, "READ", 35, 35, "Flux Capacitor", {2: 999}, ("COMMIT", 35), "OK"),
    (7, 6, 2, "READ", 50, 50, "Flux Capacitor", {2: 10}, ("COMMIT", 50), "OK"),
    (8, 7, 3, "READ", 60, 60, "%Spanner%", {3: 45}, None, "OK"),
    (9, 8, 2, "INSERT", 65, 65, None, {5: 200}, ("COMMIT", 65), "OK"),
    (10, 7, 3, "READ", 70, 70, "%Spanner%", {3: 45, 5: 200}, ("COMMIT", 70), "OK"),
    (11, 9, 2, "UPDATE", 80, 80, None, {1: 99}, ("COMMIT", 95), "OK"),
    (12, 10, 2, "READ", 85, 95, "%", {1: 99, 2: 10, 3: 45, 4: 1, 5: 200}, ("COMMIT", 95), "OK"),
    (13, 11, 2, "UPDATE", 100, 100, None, {1: 101}, ("COMMIT", 115), "OK"),
    (14, 12, 2, "READ", 105, 105, "%", {1: 99, 2: 10, 3: 45, 4: 1, 5: 200}, ("COMMIT", 105), "OK"),
    (15, 13, 4, "READ", 120, 120, "%Spanner%", {3: 45, 5: 200}, ("COMMIT", 140), "OK"),
    (16, 14, 2, "INSERT", 125, 140, None, {6: 150}, ("COMMIT", 140), "OK"),
    (17, 15, 2, "UPDATE", 150, 150, None, {1: 102}, ("ROLLBACK", 210), "OK"),
    (18, 16, 4, "READ", 155, 185, "%", {}, ("ROLLBACK", 185), "TIMEOUT"),
]

# lease, session, app, opened, requested, at open, at close
LEASE_ROWS = [
    (1, 53, "scoped", 118, None, 4, 4),
    (2, 54, "careless", 144, 4, 2, 4),
    (3, 54, "victim", 150, None, 4, 4),
    (4, 54, "victim", 220, None, 4, 4),
    (5, 55, "tidy", 230, 4, 2, 2),
    (6, 55, "reader", 240, None, 2, 2),
]


def t(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def _log_rows():
    out = []
    for stmt, txn, level, op, start, end, pred, rows, finish, status in SCRIPT:
        if rows:
            for key, qty in rows.items():
                out.append((stmt, txn, level, op, status, t(start), t(end), "widgets", pred, key, NAMES[key], qty))
        else:
            out.append((stmt, txn, level, op, status, t(start), t(end), "widgets", pred, None, None, None))
        if finish:
            fop, ftime = finish
            out.append((stmt + 100, txn, level, fop, "OK", t(ftime), t(ftime), None, None, None, None, None))
    return out


@pytest.fixture(scope="module")
def log(spark):
    # Every row twice, as a log exported twice would be.
    rows = _log_rows()
    return H.distinct_log(spark.createDataFrame(rows + rows, TXN_LOG))


@pytest.fixture(scope="module")
def widgets(spark):
    return spark.createDataFrame([], WIDGETS)


@pytest.fixture(scope="module")
def leases(spark):
    rows = [(lid, sid, app, t(o), t(o + 5), req, lo, lc) for lid, sid, app, o, req, lo, lc in LEASE_ROWS]
    return spark.createDataFrame(rows, LEASES)


def _state(df):
    return {r.row_key: r.quantity for r in df.collect()}


def test_transactions(log):
    txns = {r.txn_id: r for r in H.transactions(log).collect()}
    assert len(txns) == 16
    assert {k for k, r in txns.items() if r.outcome == "ROLLBACK"} == {4, 15, 16}
    longest = max(txns.values(), key=lambda r: r.duration_s)
    assert (longest.txn_id, longest.duration_s) == (15, 60.0)


@pytest.mark.parametrize(
    "at,expected",
    [
        (35, {1: 100, 2: 10, 3: 45, 4: 1}),
        (105, {1: 99, 2: 10, 3: 45, 4: 1, 5: 200}),
        (210, {1: 101, 2: 10, 3: 45, 4: 1, 5: 200, 6: 150}),
    ],
)
def test_committed_as_of(widgets, log, at, expected):
    assert _state(H.committed_as_of(widgets, log, t(at))) == expected


@pytest.mark.parametrize("at,expected", [(35, {1: 100, 2: 999, 3: 45, 4: 1}), (45, {1: 100, 2: 10, 3: 45, 4: 1})])
def test_uncommitted_as_of(widgets, log, at, expected):
    assert _state(H.uncommitted_as_of(widgets, log, t(at))) == expected


def test_version_at_read(widgets, log):
    stmt = H.version_at_read(widgets, log, "statement").where("differs").collect()
    assert {(r.stmt_id, r.row_key, r.committed_quantity) for r in stmt} == {(6, 2, 10), (12, 1, 100)}
    txn = H.version_at_read(widgets, log, "transaction").where("differs").collect()
    assert {(r.stmt_id, r.row_key, r.committed_quantity) for r in txn} == {(6, 2, 10), (12, 1, 100), (4, 3, 50), (10, 5, None)}


def test_dirty_reads(widgets, log):
    got = [(r.stmt_id, r.row_key, r.writer_txn, r.writer_outcome, r.committed_quantity) for r in A.dirty_reads(widgets, log).collect()]
    assert got == [(6, 2, 4, "ROLLBACK", 10)]


def test_non_repeatable_reads(log):
    got = [(r.txn_id, r.row_key, r.first_quantity, r.second_quantity) for r in A.non_repeatable_reads(log).collect()]
    assert got == [(2, 3, 50, 45)]


def test_phantom_reads(log):
    got = [(r.txn_id, r.second_stmt, r.row_key) for r in A.phantom_reads(log).collect()]
    assert got == [(7, 10, 5)]


def test_blocked_reads(log):
    got = {(r.stmt_id, r.blocker_txn, r.wait_s, r.timed_out) for r in A.blocked_reads(log).collect()}
    assert got == {(12, 9, 10.0, False), (18, 15, 30.0, True)}


def test_blocked_inserts(log):
    got = [(r.stmt_id, r.blocker_txn, r.wait_s, r.matches_predicate) for r in A.blocked_inserts(log).collect()]
    assert got == [(16, 13, 15.0, True)]


def test_blocking_chains_on_made_up_edges(spark):
    # 1 waits on 2, 2 on 3 (a head); 4 waits on 3 and on 5 (two heads); 6 and 7 wait on each other.
    edges = spark.createDataFrame([(1, 2), (2, 3), (4, 3), (4, 5), (6, 7), (7, 6), (8, 6)], "txn_id long, blocker_txn long")
    got = {(r.txn_id, r.head_txn, r.depth) for r in A.blocking_chains(edges).collect()}
    assert got == {(1, 3, 2), (2, 3, 1), (4, 3, 1), (4, 5, 1), (6, None, None), (7, None, None), (8, None, None)}


def test_pool_leaks(leases):
    got = sorted((r.lease_id, r.origin_lease) for r in P.pool_leaks(leases).collect())
    assert got == [(3, 2), (4, 2)]


def test_implicit_serializable(leases):
    got = [(r.app, r.leases) for r in P.implicit_serializable(leases).collect()]
    assert got == [("scoped", 1)]


def test_serial_history_has_no_findings(spark, widgets):
    # One transaction at a time: nothing overlaps, so nothing is found.
    rows = []
    for i in range(6):
        base = i * 100
        rows.append((i * 10 + 1, i + 1, 2, "UPDATE", "OK", t(base), t(base), "widgets", None, 1, "a", i))
        rows.append((i * 10 + 2, i + 1, 2, "READ", "OK", t(base + 1), t(base + 1), "widgets", "%", 1, "a", i))
        rows.append((i * 10 + 3, i + 1, 2, "COMMIT", "OK", t(base + 2), t(base + 2), None, None, None, None, None))
    log = spark.createDataFrame(rows, TXN_LOG)
    assert A.dirty_reads(widgets, log).count() == 0
    assert A.non_repeatable_reads(log).count() == 0
    assert A.phantom_reads(log).count() == 0
    assert A.blocked_reads(log).count() == 0


def test_as_of_views_agree_when_nothing_is_open(widgets, log):
    at = t(72)
    c = _state(H.committed_as_of(widgets, log, at))
    u = _state(H.uncommitted_as_of(widgets, log, at))
    assert c == u


def test_moments_do_not_depend_on_session_zone(spark, widgets, log):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _state(H.committed_as_of(widgets, log, t(105))) == {1: 99, 2: 10, 3: 45, 4: 1, 5: 200}
        assert _state(H.uncommitted_as_of(widgets, log, t(35))) == {1: 100, 2: 999, 3: 45, 4: 1}
        assert {r.txn_id for r in H.open_transactions_at(log, t(152)).collect()} == {15}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
