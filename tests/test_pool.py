import pytest

from quarry.plans import pool as P
from tests.sqlcheck import assert_matches

CASES = [
    (P.session_levels_decoded, P.SESSION_LEVELS_DECODED_SQL),
    (P.session_serializable_flag, P.SESSION_SERIALIZABLE_FLAG_SQL),
    (P.session_level_census, P.SESSION_LEVEL_CENSUS_SQL),
    (P.pool_leaks, P.POOL_LEAKS_SQL),
    (P.implicit_serializable, P.IMPLICIT_SERIALIZABLE_SQL),
    (P.pool_polluters, P.POOL_POLLUTERS_SQL),
    (P.pool_leak_pairs, P.POOL_LEAK_PAIRS_SQL),
    (P.app_isolation_mix, P.APP_ISOLATION_MIX_SQL),
    (P.pool_audit_report, P.POOL_AUDIT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    n = assert_matches(job(spark, data_dir), sql, data_dir)
    print(job.__name__, folder, n)
