"""Customer-table jobs: lookups, key profiles and validation.

These answer the questions a sniffing or injection test starts from: which
company names are frequent or rare, which emails are shared, what a bound
lookup returns, and which rows break the declared key and lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import lookups
from quarry.operators.relational import filter_not_null, group_count, key_extremes, project_columns, sort_by_count
from quarry.operators.tables import repeated_keys
from quarry.plans.params import most_common
from quarry.sources.tables import fresh_dir, read_table, write_table


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_directory")


# --- company profiles -------------------------------------------------------


def company_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per company, most frequent first, names compared exactly."""
    counts = group_count(customers(spark, data_dir), "company_name", "number_of_customers")
    return sort_by_count(counts, "number_of_customers", "company_name")


COMPANY_FREQUENCY_SQL = """
SELECT company_name, count(*) AS number_of_customers
FROM customer_directory WHERE company_name IS NOT NULL
GROUP BY company_name ORDER BY number_of_customers DESC, company_name
"""


def company_frequency_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per company as a case-insensitive, trailing-space-blind collation groups them."""
    df = customers(spark, data_dir).where(F.col("company_name").isNotNull())
    return df.groupBy(lookups.fold_key(F.col("company_name")).alias("company_key")).agg(
        F.count(F.lit(1)).alias("number_of_customers"),
        F.countDistinct("company_name").alias("spellings"),
    )


COMPANY_FREQUENCY_IGNORE_CASE_SQL = """
SELECT lower(rtrim(company_name, ' ')) AS company_key, count(*) AS number_of_customers,
       count(DISTINCT company_name) AS spellings
FROM customer_directory WHERE company_name IS NOT NULL GROUP BY 1
"""


def company_key_extremes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most and k least frequent companies: the sniffing test's parameters."""
    counts = group_count(customers(spark, data_dir), "company_name", "n")
    return key_extremes(counts, "company_name", "n", k).select("side", "rank", "company_name", "n")


COMPANY_KEY_EXTREMES_SQL = """
WITH c AS (SELECT company_name, count(*) AS n FROM customer_directory
           WHERE company_name IS NOT NULL GROUP BY 1),
f AS (SELECT 'frequent' AS side, CAST(row_number() OVER (ORDER BY n DESC, company_name) AS INT) AS rank,
             company_name, n FROM c),
r AS (SELECT 'rare' AS side, CAST(row_number() OVER (ORDER BY n ASC, company_name) AS INT) AS rank,
             company_name, n FROM c)
SELECT * FROM f WHERE rank <= 10 UNION ALL SELECT * FROM r WHERE rank <= 10
"""


# --- lookups ----------------------------------------------------------------


def customer_by_email(spark: SparkSession, data_dir: str, email: str | None = None) -> DataFrame:
    """The safe email lookup: the argument is bound, so a payload is only a value.

    Without an argument, the email held by the most customers is looked up.
    """
    df = customers(spark, data_dir)
    if email is None:
        email = most_common(df, "email_address")
    return lookups.lookup_by_email(df, email)


_TOP_EMAIL = """(SELECT email_address FROM customer_directory WHERE email_address IS NOT NULL
   GROUP BY 1 ORDER BY count(*) DESC, email_address LIMIT 1)"""

CUSTOMER_BY_EMAIL_SQL = f"""
SELECT customer_id, first_name, last_name, email_address FROM customer_directory
WHERE email_address = {_TOP_EMAIL}
"""


def customer_by_email_ignore_case(spark: SparkSession, data_dir: str, email: str | None = None) -> DataFrame:
    """Email lookup ignoring letter case and trailing spaces.

    Without an argument, the most held email is looked up in upper case with
    two spaces appended, which must return the same rows as the plain email.
    """
    df = customers(spark, data_dir)
    if email is None:
        top = most_common(df, "email_address")
        email = None if top is None else top.upper() + "  "
    return lookups.lookup_by_email(df, email, ignore_case=True)


CUSTOMER_BY_EMAIL_IGNORE_CASE_SQL = f"""
SELECT customer_id, first_name, last_name, email_address FROM customer_directory
WHERE lower(rtrim(email_address, ' ')) = lower(rtrim(upper({_TOP_EMAIL}) || '  ', ' '))
"""


def customers_by_company(spark: SparkSession, data_dir: str, company: str | None = None) -> DataFrame:
    """The company lookup; by default for the most frequent company, the sniffing-prone value."""
    df = customers(spark, data_dir)
    if company is None:
        company = most_common(df, "company_name")
    return lookups.lookup_by_company(df, company)


_TOP_COMPANY = """(SELECT company_name FROM customer_directory WHERE company_name IS NOT NULL
   GROUP BY 1 ORDER BY count(*) DESC, company_name LIMIT 1)"""
_RARE_COMPANY = """(SELECT company_name FROM customer_directory WHERE company_name IS NOT NULL
   GROUP BY 1 ORDER BY count(*) ASC, company_name LIMIT 1)"""

CUSTOMERS_BY_COMPANY_SQL = f"""
SELECT customer_id, first_name, last_name, company_name, email_address FROM customer_directory
WHERE company_name = {_TOP_COMPANY}
"""


def customers_match_any(
    spark: SparkSession,
    data_dir: str,
    email: str | None = None,
    company: str | None = None,
    always_true: bool = False,
) -> DataFrame:
    """Customers matching the email OR the company OR an always-true term.

    Defaults: the most held email and the rarest company.  With
    ``always_true`` every row with a key qualifies, as after a successful
    injection.
    """
    df = customers(spark, data_dir)
    if email is None:
        email = most_common(df, "email_address")
    if company is None:
        company = most_common(df, "company_name", rarest=True)
    return lookups.match_any(df, email, company, always_true)


CUSTOMERS_MATCH_ANY_SQL = f"""
SELECT customer_id, company_name, email_address FROM customer_directory
WHERE (email_address = {_TOP_EMAIL} OR company_name = {_RARE_COMPANY}) AND customer_id IS NOT NULL
"""


def named_lookup_calls(spark: SparkSession, data_dir: str, email: str | None = None) -> DataFrame:
    """Register the two lookups as SQL functions and call the email one by name."""
    df = customers(spark, data_dir)
    if email is None:
        email = most_common(df, "email_address")
    view = "quarry_customers"
    df.createOrReplaceTempView(view)
    lookups.named_lookups(spark, view)
    return lookups.call_email_lookup(spark, email, named=True)


NAMED_LOOKUP_CALLS_SQL = CUSTOMER_BY_EMAIL_SQL


# --- the cursor workload and its keys ----------------------------------------


def customers_with_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key set the cursor loops over: every customer with a non-NULL email."""
    return project_columns(filter_not_null(customers(spark, data_dir), "email_address"), ["customer_id", "email_address"])


CUSTOMERS_WITH_EMAIL_SQL = """
SELECT customer_id, email_address FROM customer_directory WHERE email_address IS NOT NULL
"""


def batch_email_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cursor workload, one lookup per key row, as one join."""
    df = customers(spark, data_dir)
    return lookups.batch_lookup(df, df)


BATCH_EMAIL_LOOKUP_SQL = """
SELECT k.customer_id AS key_customer_id, c.customer_id, c.first_name, c.last_name, c.email_address
FROM customer_directory k JOIN customer_directory c ON k.email_address = c.email_address
"""


def shared_email_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails held by two or more customers, with the holders' ids in ascending order."""
    df = customers(spark, data_dir).where(F.col("email_address").isNotNull())
    return (
        df.groupBy("email_address")
        .agg(F.count(F.lit(1)).alias("holders"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
        .where(F.col("holders") >= 2)
    )


SHARED_EMAIL_REPORT_SQL = """
SELECT email_address, count(*) AS holders, list(customer_id ORDER BY customer_id) AS customer_ids
FROM customer_directory WHERE email_address IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def cursor_plan_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad hoc plans a concatenating lookup per customer email would compile."""
    df = customers(spark, data_dir)
    return df.agg(
        F.count("email_address").alias("key_rows"),
        F.countDistinct("email_address").alias("adhoc_plans"),
    ).withColumn("reused_calls", F.col("key_rows") - F.col("adhoc_plans"))


CURSOR_PLAN_ESTIMATE_SQL = """
SELECT count(email_address) AS key_rows, count(DISTINCT email_address) AS adhoc_plans,
       count(email_address) - count(DISTINCT email_address) AS reused_calls
FROM customer_directory
"""


# --- validation ---------------------------------------------------------------

EMAIL_MAX = 50
COMPANY_MAX = 128


def _violation(kind: str, length):
    value = F.lit(None) if length is None else length
    return F.struct(F.lit(kind).alias("violation"), value.cast("int").alias("value_length"))


def customer_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that break the primary key or the declared email and company lengths.

    Repeated keys come from an aggregate joined back (see ``repeated_keys``),
    and each row's violations are exploded from one array.
    """
    df = customers(spark, data_dir)
    email_len = F.length("email_address")
    company_len = F.length("company_name")
    violations = F.array(
        F.when(F.col("customer_id").isNull(), _violation("null_key", None)),
        F.when(F.col("_key_rows").isNotNull(), _violation("duplicate_key", None)),
        F.when(email_len > EMAIL_MAX, _violation("email_too_long", email_len)),
        F.when(company_len > COMPANY_MAX, _violation("company_too_long", company_len)),
    )
    return (
        repeated_keys(df, "customer_id")
        .select("customer_id", F.explode(F.filter(violations, lambda v: v.isNotNull())).alias("v"))
        .select("customer_id", F.col("v.violation").alias("violation"), F.col("v.value_length").alias("value_length"))
    )


CUSTOMER_KEY_CHECK_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS key_rows FROM customer_directory)
SELECT customer_id, 'null_key' AS violation, CAST(NULL AS INT) AS value_length FROM c WHERE customer_id IS NULL
UNION ALL SELECT customer_id, 'duplicate_key', CAST(NULL AS INT) FROM c WHERE customer_id IS NOT NULL AND key_rows > 1
UNION ALL SELECT customer_id, 'email_too_long', CAST(length(email_address) AS INT) FROM c WHERE length(email_address) > 50
UNION ALL SELECT customer_id, 'company_too_long', CAST(length(company_name) AS INT) FROM c WHERE length(company_name) > 128
"""


def load_customer_directory(df: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate the exported customer table and write the lookup table.

    Rows with a NULL or repeated ``customer_id`` go, all of them, to a
    quarantine with a reason; the rest are written under the host's column
    names with over-length flags.  Returns ``(customers, quarantine)`` as read
    back from ``output_dir``.
    """
    checked = repeated_keys(df, "customer_id").withColumn(
        "reason",
        F.when(F.col("customer_id").isNull(), F.lit("null_key")).when(F.col("_key_rows").isNotNull(), F.lit("duplicate_key")),
    )
    good = checked.where(F.col("reason").isNull()).select(
        F.col("customer_id").alias("CustomerID"),
        F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"),
        F.col("company_name").alias("CompanyName"),
        F.col("email_address").alias("EmailAddress"),
        F.coalesce(F.length("email_address") > EMAIL_MAX, F.lit(False)).alias("email_too_long"),
        F.coalesce(F.length("company_name") > COMPANY_MAX, F.lit(False)).alias("company_too_long"),
    )
    bad = checked.where(F.col("reason").isNotNull()).drop("_key_rows")
    loaded = write_table(good, f"{output_dir}/customers")
    quarantine = write_table(bad, f"{output_dir}/quarantine")
    return loaded, quarantine


def customer_directory_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load and validate the customer export; return the written lookup table."""
    out = output_dir or fresh_dir(spark, "customer_directory_load")
    loaded, _ = load_customer_directory(customers(spark, data_dir), out)
    return loaded


CUSTOMER_DIRECTORY_LOAD_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS key_rows FROM customer_directory)
SELECT customer_id AS CustomerID, first_name AS FirstName, last_name AS LastName,
       company_name AS CompanyName, email_address AS EmailAddress,
       coalesce(length(email_address) > 50, false) AS email_too_long,
       coalesce(length(company_name) > 128, false) AS company_too_long
FROM c WHERE customer_id IS NOT NULL AND key_rows = 1
"""


def company_lookup_test(spark: SparkSession, data_dir: str, named: bool = True) -> DataFrame:
    """The parameter-sniffing test: the company lookup called by name for the most frequent and the rarest company.

    Only the two names reach the Spark driver; they are passed on as bound values.
    """
    df = customers(spark, data_dir)
    extremes = key_extremes(group_count(df, "company_name", "n"), "company_name", "n", 1).collect()
    view = "quarry_customers"
    df.createOrReplaceTempView(view)
    lookups.named_lookups(spark, view)
    companies = {row["side"]: row["company_name"] for row in extremes}
    found = [
        lookups.call_company_lookup(spark, companies.get(side), named).select(F.lit(side).alias("side"), *lookups.COMPANY_COLUMNS)
        for side in ("frequent", "rare")
    ]
    return found[0].unionByName(found[1])


COMPANY_LOOKUP_TEST_SQL = """
WITH n AS (SELECT company_name, count(*) AS n FROM customer_directory WHERE company_name IS NOT NULL GROUP BY 1),
s AS ((SELECT 'frequent' AS side, company_name FROM n ORDER BY n DESC, company_name LIMIT 1)
      UNION ALL (SELECT 'rare', company_name FROM n ORDER BY n, company_name LIMIT 1))
SELECT s.side, c.customer_id, c.first_name, c.last_name, c.company_name, c.email_address
FROM s JOIN customer_directory c ON c.company_name = s.company_name
"""
