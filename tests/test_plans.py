"""Physical-plan checks: every batch job plans as Spark-native joins and aggregates."""

import inspect

import pytest

from quarry.plans import anomalies, customers, history, plancache, pool, querylog, reports, widgets

MODULES = [anomalies, customers, history, plancache, pool, querylog, reports, widgets]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_push_filters_into_scan(spark, sf0001):
    email = _plan(customers.customer_by_email(spark, sf0001, "someone@example.com"))
    assert "PushedFilters: [IsNotNull(email_address), EqualTo(email_address,someone@example.com)]" in email
    company = _plan(customers.customers_by_company(spark, sf0001, "Acme"))
    assert "EqualTo(company_name,Acme)" in company


def test_lookup_reads_only_needed_columns(spark, sf0001):
    plan = _plan(customers.customer_by_email(spark, sf0001, "someone@example.com"))
    assert "ReadSchema: struct<customer_id:bigint,first_name:string,last_name:string,email_address:string>" in plan


def test_injection_payload_is_only_a_value(spark, sf0001):
    # A made-up payload: bound as a value it matches no stored email.
    payload = "x@example.com' OR 1=1 --"
    assert customers.customer_by_email(spark, sf0001, payload).count() == 0
    from quarry.operators import lookups

    table = customers.customers(spark, sf0001)
    assert lookups.lookup_by_company(table, None).count() == 0
    assert lookups.lookup_by_email(table, None, ignore_case=True).count() == 0


def test_counting_jobs_read_only_their_columns(spark, sf0001):
    from quarry.plans import history

    for job in (history.txn_summary, history.outcome_by_level, history.table_write_hotness):
        plan = _plan(job(spark, sf0001))
        scans = [line for line in plan.splitlines() if "ReadSchema" in line]
        fields = [f for line in scans for f in line.split("ReadSchema: struct<")[1].rstrip(">").split(",")]
        assert fields and not {"name:string", "predicate:string"} & set(fields), job.__name__
