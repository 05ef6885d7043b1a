"""Edge cases of the column functions and the small relational operators.

All statements and values here are made up for the test; the injection
payloads are the classic textbook forms.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.isolation import decode_isolation, flag_serializable
from quarry.operators import lookups
from quarry.operators.relational import (
    count_where,
    filter_boolean,
    filter_equals,
    filter_like,
    filter_not_null,
    group_count,
    key_extremes,
    project_columns,
    sort_by_count,
)
from quarry.sources.schemas import CUSTOMER_DIRECTORY
from quarry.sources.tables import values_source

STATEMENTS = [
    # text, tautology, comment
    ("SELECT * FROM t WHERE e = 'a@x.com'", False, False),
    ("SELECT * FROM t WHERE e = 'a@x.com' OR 1=1 --'", True, True),
    ("SELECT * FROM t WHERE e = 'a@x.com'' OR 1=1 --'", False, False),
    ("SELECT * FROM t WHERE e = 'a@x.com' or 7 = 07", True, False),
    ("SELECT * FROM t WHERE e = 'a@x.com' OR 1=2", False, False),
    ("SELECT * FROM t WHERE e = 'a@x.com' OR 1=2 OR 1=1", False, False),
    ("SELECT * FROM t WHERE name = 'O''Neil' -- honest comment", False, True),
    ("SELECT * FROM t WHERE note = 'a -- b'", False, False),
    ("SELECT * FROM t WHERE name = 'O'Neil'", False, False),
    ("SELECT * FROM t WHERE floor 1=1", False, False),
    (None, False, False),
]


@pytest.fixture(scope="module")
def statements(spark):
    return spark.createDataFrame([(i, s[0]) for i, s in enumerate(STATEMENTS)], "id int, sql_text string")


def test_isolation_names(spark):
    df = spark.createDataFrame([(c,) for c in [0, 1, 2, 3, 4, 5, 6, None]], "c int")
    got = [(r.n, r.f) for r in df.select(decode_isolation(F.col("c")).alias("n"), flag_serializable(F.col("c")).alias("f")).collect()]
    assert got == [
        ("Unspecified", "Other"), ("ReadUncommitted", "Other"), ("ReadCommitted", "Other"),
        ("RepeatableRead", "Other"), ("Serializable", "Serializable"), ("Snapshot", "Other"),
        (None, "Other"), (None, "Other"),
    ]


@pytest.fixture(scope="module")
def people(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [
        (1, "Ann", "Lee", "Acme", "ann@x.com", ts),
        (2, "Bo", "O'Neil", "acme ", "o'neil@x.com", ts),
        (3, "Cy", "Ng", "Acme", "ANN@X.COM  ", ts),
        (4, "Di", "Wu", None, None, ts),
        (5, "Ed", "Fox", "", "", ts),
        (6, "Fa", "Li", "Acme", "ann@x.com", ts),
    ]
    return values_source(spark, rows, CUSTOMER_DIRECTORY)


def test_lookup_edges(people):
    ids = lambda df: sorted(r.customer_id for r in df.collect())
    assert ids(lookups.lookup_by_email(people, "ann@x.com")) == [1, 6]
    assert ids(lookups.lookup_by_email(people, "ANN@x.com ", ignore_case=True)) == [1, 3, 6]
    assert ids(lookups.lookup_by_email(people, "o'neil@x.com")) == [2]
    assert ids(lookups.lookup_by_email(people, "")) == [5]
    assert ids(lookups.lookup_by_email(people, None)) == []
    assert ids(lookups.lookup_by_company(people, "acme", ignore_case=True)) == [1, 2, 3, 6]
    assert ids(lookups.match_any(people, None, None, True)) == [1, 2, 3, 4, 5, 6]


def test_batch_lookup_multiplies_shared_emails(people):
    assert lookups.batch_lookup(people, people).count() == 2 * 2 + 1 + 1 + 1


def test_relational_operators(people):
    assert filter_equals(people, "company_name", None).count() == 0
    assert filter_not_null(people, "email_address").count() == 5
    assert filter_like(people, "last_name", "%'%").count() == 1
    assert filter_like(people, "company_name", "ACME%", ignore_case=True).count() == 4
    assert filter_boolean(people, all_of=[F.col("customer_id") > 1], any_of=[F.col("company_name") == "Acme", F.lit(True)]).count() == 5
    assert count_where(people.where(F.lit(False)), None, "n").first().n == 0
    assert count_where(people, F.col("company_name") == "Acme", "n").first().n == 3
    assert project_columns(people, [("customer_id", "CustomerID"), "last_name"]).columns == ["CustomerID", "last_name"]
    counts = group_count(people, "company_name", "n")
    ordered = [(r.company_name, r.n) for r in sort_by_count(counts, "n", "company_name").collect()]
    assert ordered == [("Acme", 3), ("", 1), ("acme ", 1)]
    ext = {(r.side, r.rank): r.company_name for r in key_extremes(counts, "company_name", "n", 2).collect()}
    assert ext == {("frequent", 1): "Acme", ("frequent", 2): "", ("rare", 1): "", ("rare", 2): "acme "}


def test_cli_runs_a_job(spark, sf0001, capsys, tmp_path):
    from quarry.cli import main

    main(["run", "company_frequency", sf0001, "--show", "3"])
    assert "number_of_customers" in capsys.readouterr().out
    out = str(tmp_path / "freq")
    main(["run", "session_levels_decoded", sf0001, "--output", out])
    assert spark.read.parquet(out).count() > 0
