"""Odd inputs that once broke a job; all rows are made up for the tests."""

import datetime as dt

import pytest
from quarry.operators import anomalies
from quarry.sources import catalog
from quarry.sources.schemas import TXN_LOG, WIDGETS


def test_recreated_table_is_empty_at_a_used_location(spark, scratch_dir):
    row = spark.createDataFrame([(1, "t", "a", 5, None)], WIDGETS)
    for _ in range(2):
        assert catalog.recreate_table(spark, "used_location", WIDGETS, scratch_dir).count() == 0
        assert catalog.insert_rows(spark, "used_location", row).count() == 1


def test_backslash_in_a_predicate_is_an_ordinary_character(spark):
    at = lambda s: dt.datetime(2024, 1, 1, 0, 0, s)
    log = spark.createDataFrame(
        [
            (1, 1, 4, "READ", "OK", at(0), at(1), "t", "a\\b%", None, None, None),
            (2, 2, 2, "INSERT", "OK", at(2), at(9), "t", None, 7, "a\\bc", 1),
            (3, 1, 4, "COMMIT", "OK", at(8), at(8), None, None, None, None, None),
        ],
        TXN_LOG,
    )
    (found,) = anomalies.blocked_inserts(log).collect()
    assert found.blocker_txn == 1 and found.matches_predicate


def test_chain_of_several_dozen_transactions(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(40)], "txn_id long, blocker_txn long")
    found = {r.txn_id: (r.head_txn, r.depth) for r in anomalies.blocking_chains(edges).collect()}
    assert found == {n: (40, 40 - n) for n in range(40)}
