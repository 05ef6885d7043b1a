"""Customer lookups, as the stored procedures run them, with values bound.

A value is always a ``Literal`` in the logical plan, never text spliced into
a statement, so an injection payload is just a string that matches nothing.
Equality filters reach the parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import filter_boolean

EMAIL_COLUMNS = ["customer_id", "first_name", "last_name", "email_address"]
COMPANY_COLUMNS = ["customer_id", "first_name", "last_name", "company_name", "email_address"]


def fold_key(value: Column) -> Column:
    """How a case-insensitive collation that ignores trailing spaces sees a string."""
    return F.lower(F.rtrim(value))


def lookup_by_email(customers: DataFrame, email: str | None, ignore_case: bool = False) -> DataFrame:
    """Customers whose email equals ``email``; a NULL argument matches nothing."""
    if email is None:
        return customers.select(*EMAIL_COLUMNS).where(F.lit(False))
    if ignore_case:
        cond = fold_key(F.col("email_address")) == fold_key(F.lit(email))
    else:
        cond = F.col("email_address") == F.lit(email)
    return customers.where(cond).select(*EMAIL_COLUMNS)


def lookup_by_company(customers: DataFrame, company: str | None, ignore_case: bool = False) -> DataFrame:
    """All five customer columns for one company; NULL matches nothing."""
    if company is None:
        return customers.select(*COMPANY_COLUMNS).where(F.lit(False))
    if ignore_case:
        cond = fold_key(F.col("company_name")) == fold_key(F.lit(company))
    else:
        cond = F.col("company_name") == F.lit(company)
    return customers.where(cond).select(*COMPANY_COLUMNS)


def match_any(customers: DataFrame, email: str | None, company: str | None, always_true: bool) -> DataFrame:
    """``(email = E OR company = C OR always_true) AND customer_id IS NOT NULL``."""
    alternatives = [
        F.col("email_address") == F.lit(email) if email is not None else F.lit(False),
        F.col("company_name") == F.lit(company) if company is not None else F.lit(False),
        F.lit(bool(always_true)),
    ]
    found = filter_boolean(customers, all_of=[F.col("customer_id").isNotNull()], any_of=alternatives)
    return found.select("customer_id", "company_name", "email_address")


def batch_lookup(keys: DataFrame, customers: DataFrame) -> DataFrame:
    """One email lookup per key row, as a single equi-join.

    Keys are not deduplicated, so an email held by k rows yields k squared
    rows, exactly as a cursor running the lookup once per row would.  Adaptive
    execution splits a skewed email's partition when one email is very common.
    """
    k = keys.where(F.col("email_address").isNotNull()).select(
        F.col("customer_id").alias("key_customer_id"), F.col("email_address").alias("key_email")
    )
    c = customers.where(F.col("email_address").isNotNull()).select(*EMAIL_COLUMNS)
    return k.join(c, k.key_email == c.email_address, "inner").select(
        "key_customer_id", "customer_id", "first_name", "last_name", "email_address"
    )


EMAIL_FUNCTION = "customer_by_email_lookup"
COMPANY_FUNCTION = "customers_by_company_lookup"


def named_lookups(spark: SparkSession, view: str) -> tuple[str, str]:
    """Register the email and company lookups as SQL table functions over ``view``.

    Like stored procedures they are called by name, with named
    (``email => :e``) or positional arguments, and their argument is a bound
    value.  Returns the two function names.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {EMAIL_FUNCTION}(email STRING)
        RETURNS TABLE (customer_id BIGINT, first_name STRING, last_name STRING, email_address STRING)
        RETURN SELECT customer_id, first_name, last_name, email_address
               FROM {view} WHERE email_address = email
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {COMPANY_FUNCTION}(company STRING)
        RETURNS TABLE (customer_id BIGINT, first_name STRING, last_name STRING,
                       company_name STRING, email_address STRING)
        RETURN SELECT customer_id, first_name, last_name, company_name, email_address
               FROM {view} WHERE company_name = company
        """
    )
    return EMAIL_FUNCTION, COMPANY_FUNCTION


def call_email_lookup(spark: SparkSession, email: str | None, named: bool = True) -> DataFrame:
    """Call the registered email lookup with a bound argument."""
    if named:
        return spark.sql(f"SELECT * FROM {EMAIL_FUNCTION}(email => :e)", args={"e": email})
    return spark.sql(f"SELECT * FROM {EMAIL_FUNCTION}(:e)", args={"e": email})


def call_company_lookup(spark: SparkSession, company: str | None, named: bool = True) -> DataFrame:
    """Call the registered company lookup with a bound argument."""
    if named:
        return spark.sql(f"SELECT * FROM {COMPANY_FUNCTION}(company => :c)", args={"c": company})
    return spark.sql(f"SELECT * FROM {COMPANY_FUNCTION}(:c)", args={"c": company})
