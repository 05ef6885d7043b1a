import pytest

from quarry.plans import plancache as P
from tests.sqlcheck import assert_matches

CASES = [
    (P.adhoc_plan_count, P.ADHOC_PLAN_COUNT_SQL),
    (P.plan_cache_objtype_summary, P.PLAN_CACHE_OBJTYPE_SUMMARY_SQL),
    (P.plan_text_search, P.PLAN_TEXT_SEARCH_SQL),
    (P.orphan_plans, P.ORPHAN_PLANS_SQL),
    (P.plan_cache_ingest, P.PLAN_CACHE_INGEST_SQL),
    (P.plan_cache_savings, P.PLAN_CACHE_SAVINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_text_search_pushes_filter_to_scan(spark, sf001):
    plan = P.plan_text_search(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(objtype), EqualTo(objtype,Adhoc)" in plan


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_savings_cover_every_ad_hoc_plan(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = {row[0]: row[1] for row in P.adhoc_plan_count(spark, data_dir).collect()}
    savings = P.plan_cache_savings(spark, data_dir)
    assert {row[0]: row[1] for row in savings.groupBy("snapshot_ts").sum("plans").collect()} == {t: n for t, n in counts.items() if n}
    assert savings.where("plans = 1 AND template IS NOT NULL AND reclaimable_bytes <> 0").isEmpty()
