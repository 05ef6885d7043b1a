import pytest
from pyspark.sql import functions as F

from quarry.plans import querylog as L
from tests.sqlcheck import duckdb_frame


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values = duckdb_frame(
        "SELECT proc_name, rows_returned FROM (SELECT DISTINCT * FROM call_log) WHERE rows_returned IS NOT NULL",
        data_dir,
    )
    got = L.approx_rows_returned_quantiles(spark, data_dir).toPandas()
    for _, row in got.iterrows():
        grp = values[values.proc_name.isna()] if row.proc_name is None else values[values.proc_name == row.proc_name]
        ordered = sorted(grp.rows_returned.astype(int))
        n = len(ordered)
        assert row.calls == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert ranks, (row.proc_name, q, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_frequent_params_meet_share_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    truth = duckdb_frame(
        """WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM call_log) WHERE proc_name IS NOT NULL AND param_value IS NOT NULL)
           SELECT proc_name, param_value, count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY proc_name) AS share
           FROM c GROUP BY 1, 2""",
        data_dir,
    )
    got = {(r.proc_name, r.param_value) for r in L.approx_frequent_params(spark, data_dir).collect()}
    must = {(r.proc_name, r.param_value) for r in truth.itertuples() if r.share >= 0.01}
    never = {(r.proc_name, r.param_value) for r in truth.itertuples() if r.share < 0.005}
    assert must <= got and not (got & never)
