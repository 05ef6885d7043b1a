import pytest

from quarry.plans import plancache, pool, reports
from tests.sqlcheck import assert_matches

CASES = [
    (reports.email_lookup_refactoring, reports.EMAIL_LOOKUP_REFACTORING_SQL),
    (reports.company_plan_choice, reports.COMPANY_PLAN_CHOICE_SQL),
    (reports.daily_audit_report, reports.DAILY_AUDIT_REPORT_SQL),
    (plancache.plan_cache_by_procedure, plancache.PLAN_CACHE_BY_PROCEDURE_SQL),
    (pool.leaked_level_calls, pool.LEAKED_LEVEL_CALLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches(job(spark, data_dir), sql, data_dir) > 0
