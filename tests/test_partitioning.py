"""Results do not depend on how the input is split into partitions."""

import pytest

from quarry.operators import anomalies as A
from quarry.operators import history as H
from quarry.operators import pool as P
from quarry.operators import querylog as Q
from quarry.sources.tables import read_table
from tests.sqlcheck import rows


@pytest.mark.parametrize("parts", [1, 13])
def test_statement_log_jobs(spark, odd, parts):
    log = read_table(spark, odd, "txn_log")
    w = read_table(spark, odd, "widgets")
    split = log.repartition(parts)
    for job in (A.non_repeatable_reads, A.phantom_reads, A.blocked_reads, lambda x: H.version_history(w, x)):
        assert rows(job(split).toPandas()) == rows(job(log).toPandas())


@pytest.mark.parametrize("parts", [1, 13])
def test_lease_and_call_log_jobs(spark, odd, parts):
    leases = H.distinct_log(read_table(spark, odd, "leases"))
    calls = Q.distinct_calls(read_table(spark, odd, "call_log"))
    customers = read_table(spark, odd, "customer_directory")
    assert rows(P.pool_leaks(leases.repartition(parts)).toPandas()) == rows(P.pool_leaks(leases).toPandas())
    assert rows(Q.sniffing_risk(calls.repartition(parts), customers).toPandas()) == rows(
        Q.sniffing_risk(calls, customers).toPandas()
    )
