import pytest

from quarry.plans import customers as C
from tests.sqlcheck import assert_matches, rows

CASES = [
    (C.company_frequency, C.COMPANY_FREQUENCY_SQL),
    (C.company_frequency_ignore_case, C.COMPANY_FREQUENCY_IGNORE_CASE_SQL),
    (C.company_key_extremes, C.COMPANY_KEY_EXTREMES_SQL),
    (C.customer_by_email, C.CUSTOMER_BY_EMAIL_SQL),
    (C.customer_by_email_ignore_case, C.CUSTOMER_BY_EMAIL_IGNORE_CASE_SQL),
    (C.customers_by_company, C.CUSTOMERS_BY_COMPANY_SQL),
    (C.customers_match_any, C.CUSTOMERS_MATCH_ANY_SQL),
    (C.named_lookup_calls, C.NAMED_LOOKUP_CALLS_SQL),
    (C.customers_with_email, C.CUSTOMERS_WITH_EMAIL_SQL),
    (C.batch_email_lookup, C.BATCH_EMAIL_LOOKUP_SQL),
    (C.shared_email_report, C.SHARED_EMAIL_REPORT_SQL),
    (C.cursor_plan_estimate, C.CURSOR_PLAN_ESTIMATE_SQL),
    (C.customer_key_check, C.CUSTOMER_KEY_CHECK_SQL),
    (C.customer_directory_load, C.CUSTOMER_DIRECTORY_LOAD_SQL),
    (C.company_lookup_test, C.COMPANY_LOOKUP_TEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_company_lookup_by_position_gives_the_same_rows(spark, odd):
    named, positional = C.company_lookup_test(spark, odd), C.company_lookup_test(spark, odd, named=False)
    assert rows(named.toPandas()) == rows(positional.toPandas())


def test_company_lookup_with_one_company_and_with_none(spark, tmp_path):
    import datetime as dt

    from quarry.sources.schemas import SCHEMAS

    people = [(1, "A", "B", "Acme", None, dt.datetime(2024, 1, 1)), (2, "C", "D", None, None, dt.datetime(2024, 1, 1))]
    table = spark.createDataFrame(people, SCHEMAS["customer_directory"])
    table.write.parquet(f"{tmp_path}/one/customer_directory.parquet")
    table.where("customer_id = 2").write.parquet(f"{tmp_path}/none/customer_directory.parquet")
    found = C.company_lookup_test(spark, f"{tmp_path}/one").select("side", "customer_id").collect()
    assert sorted(map(tuple, found)) == [("frequent", 1), ("rare", 1)]
    assert C.company_lookup_test(spark, f"{tmp_path}/none").count() == 0
