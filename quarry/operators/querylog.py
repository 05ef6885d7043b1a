"""Query-log audits over exported stored-procedure calls.

The log is one row per call.  Re-delivered copies share a ``call_id`` and are
dropped once, up front.  Per-argument match counts come from one aggregate of
the customer table, joined to the calls on the argument; adaptive execution
broadcasts that side when it is small and splits the hot argument (one
company is sent by a tenth of all calls) when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from quarry.operators.timeline import carry

# Procedure names as logged by the host.
EMAIL_PROC = "dbo.FindCustomerByEmail"
SAFE_EMAIL_PROC = "dbo.FindCustomerByEmailSafe"
COMPANY_PROC = "dbo.ListCustomersByCompany"

# Host column names that procedures filter on, and the exported column each maps to.
LOOKUP_COLUMNS = {"EmailAddress": "email_address", "CompanyName": "company_name"}

# The statement the concatenating email procedure builds around its argument.
EMAIL_STATEMENT_PREFIX = (
    "SELECT CustomerID, FirstName, LastName, EmailAddress FROM Sales.Customer WHERE EmailAddress = '"
)
EMAIL_STATEMENT_SUFFIX = "'"


def distinct_calls(log: DataFrame) -> DataFrame:
    """One row per ``call_id``; re-delivered copies are exact and count once."""
    return log.dropDuplicates(["call_id"])


def text_key(text):
    """A fixed-width stand-in for a statement text when counting distinct texts.

    Counting SHA-256 digests instead of texts keeps literals of up to 200,000
    characters out of the shuffle.
    """
    return F.sha2(text, 256)


def lookup_counts(customers: DataFrame) -> DataFrame:
    """Customer rows per value of each lookup column: ``lookup_column, value, n``."""
    parts = [
        customers.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(host).alias("lookup_column"), "value", "n")
        for host, col in LOOKUP_COLUMNS.items()
    ]
    return parts[0].unionByName(parts[1])


def with_matches(calls: DataFrame, lookup_column, counts: DataFrame) -> DataFrame:
    """Add ``n``: customer rows matching the call's argument in ``lookup_column``.

    ``lookup_column`` is a Column naming, per call, the host column its
    procedure filters on.  A procedure that filters on no customer column
    gets a NULL ``n``; a NULL or unknown argument matches 0 rows.
    """
    c = calls.withColumn("_lookup", lookup_column)
    joined = c.join(
        counts,
        (c["_lookup"] == counts["lookup_column"]) & (c["param_value"] == counts["value"]),
        "left",
    )
    return joined.select(
        *[c[x] for x in calls.columns],
        c["_lookup"].alias("lookup"),
        F.when(c["_lookup"].isin(*LOOKUP_COLUMNS), F.coalesce(counts["n"], F.lit(0).cast("long")))
        .alias("n"),
    )


def procedure_lookup(calls: DataFrame, procedures: DataFrame) -> DataFrame:
    """Add ``proc_lookup``, the lookup column of each call's procedure.

    The catalog is normally a handful of rows; adaptive execution measures
    it and broadcasts it when it is small, and shuffles both sides when not.
    """
    proc = procedures.select(
        F.col("proc_name").alias("_proc"), F.col("lookup_column").alias("proc_lookup")
    ).dropDuplicates(["_proc"])
    return calls.join(proc, calls["proc_name"] == proc["_proc"], "left").drop("_proc")


def overfetch(calls_n: DataFrame) -> DataFrame:
    """Email-lookup calls that returned more rows than their argument matches."""
    return (
        calls_n.where((F.col("lookup") == "EmailAddress") & (F.col("rows_returned") > F.col("n")))
        .withColumn("excess_rows", F.col("rows_returned") - F.col("n"))
    )


def overfetch_audit(calls: DataFrame, customers: DataFrame, procedures: DataFrame) -> DataFrame:
    with_proc = procedure_lookup(calls, procedures)
    calls_n = with_matches(with_proc, F.col("proc_lookup"), lookup_counts(customers))
    return overfetch(calls_n).select(
        "call_id", "ts", "proc_name", "param_value", "rows_returned",
        F.col("n").alias("matches"), "excess_rows",
    )


def first_calls(calls: DataFrame) -> DataFrame:
    """Per procedure and cache epoch, the first call (smallest ts, then call_id)."""
    return (
        calls.where(F.col("proc_name").isNotNull())
        .groupBy("proc_name", "cache_epoch")
        .agg(
            F.min_by(
                F.struct("call_id", "param_value"), F.struct("ts", "call_id")
            ).alias("first"),
            F.count(F.lit(1)).alias("calls"),
        )
        .select("proc_name", "cache_epoch", "first.call_id", "first.param_value", "calls")
    )


def sniffed_parameters(calls: DataFrame, customers: DataFrame, procedures: DataFrame) -> DataFrame:
    """The argument each procedure's plan was compiled for, per cache lifetime."""
    first = procedure_lookup(first_calls(calls), procedures)
    first_n = with_matches(first, F.col("proc_lookup"), lookup_counts(customers))
    return first_n.select(
        "proc_name", "cache_epoch", "call_id", "param_value", F.col("n").alias("first_n"), "calls"
    )


def sniffing_candidates(calls: DataFrame, customers: DataFrame, proc: str) -> DataFrame:
    """Calls of ``proc`` with ``n`` (company matches) and their epoch's first call."""
    p = calls.where(F.col("proc_name") == F.lit(proc))
    counts = lookup_counts(customers)
    p_n = with_matches(p, F.lit("CompanyName"), counts)
    first = first_calls(p).select(
        "cache_epoch", F.col("call_id").alias("first_call"), F.col("param_value").alias("first_param")
    )
    first_n = with_matches(
        first.withColumn("param_value", F.col("first_param")), F.lit("CompanyName"), counts
    ).select("cache_epoch", "first_call", "first_param", F.col("n").alias("first_n"))
    return p_n.join(first_n, "cache_epoch", "left")


def sniffing_flag(ratio: float):
    big = F.greatest(F.col("n"), F.col("first_n"))
    small = F.greatest(F.least(F.col("n"), F.col("first_n")), F.lit(1))
    return (big >= F.lit(ratio) * small) & (F.col("call_id") != F.col("first_call"))


def sniffing_risk(calls: DataFrame, customers: DataFrame, proc: str = COMPANY_PROC, ratio: float = 10) -> DataFrame:
    """Calls whose argument matches far more or fewer rows than the sniffed one."""
    cand = sniffing_candidates(calls, customers, proc)
    return cand.where(sniffing_flag(ratio)).select(
        "call_id", "cache_epoch", "param_value", "n", "first_param", "first_n"
    )


def sniffing_cost(calls: DataFrame, customers: DataFrame, proc: str = COMPANY_PROC, ratio: float = 10) -> DataFrame:
    """Per argument of ``proc``: how long calls took whose plan fitted, and those whose plan didn't.

    A plan misfits a call when it was compiled for an argument that matches
    ``ratio`` times as many or as few rows. NULL is an argument of its own.
    """
    misfit = F.coalesce(sniffing_flag(ratio), F.lit(False))

    def average_ms(rows) -> Column:
        # Durations are whole microseconds: added as integers, they give one average in any order.
        micros = F.when(rows, F.round(F.col("duration_ms") * 1000).cast("long"))
        return F.sum(micros) / F.count(micros) / F.lit(1000.0)

    judged = sniffing_candidates(calls, customers, proc).withColumn("misfit", misfit)
    costs = judged.groupBy("param_value").agg(
        F.max("n").alias("n"),
        F.count_if(~F.col("misfit")).alias("fitting_calls"),
        average_ms(~F.col("misfit")).alias("fitting_avg_ms"),
        F.count_if("misfit").alias("misfit_calls"),
        average_ms(F.col("misfit")).alias("misfit_avg_ms"),
    )
    return costs.withColumn("slowdown", F.try_divide("misfit_avg_ms", "fitting_avg_ms"))


def injection_incidents(flags: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Suspicious procedure calls grouped into incidents: a pause of more than ``gap_minutes`` ends one.

    ``flags`` comes from ``audit_flags``. The call before each one and the start
    of its incident are carried along the session in time buckets, so a session
    that sends a large share of all calls isn't sorted in one task.
    """
    suspicious = flags.where(F.col("proc_name").isNotNull() & (F.col("injection") | F.col("overfetch")))
    rows = suspicious.select("session_id", "ts", "call_id", "overfetch", "excess_rows")
    order = ["ts", "call_id"]
    rows = carry(rows, ["session_id"], "ts", order, F.col("ts"), "previous_ts", include_current=False)
    pause = F.timestamp_diff("MICROSECOND", F.col("previous_ts"), F.col("ts"))
    opens = F.col("previous_ts").isNull() | (pause > F.lit(int(gap_minutes * 60_000_000)))
    rows = carry(rows, ["session_id"], "ts", order, F.when(opens, F.col("ts")), "start_ts")
    return rows.groupBy("session_id", "start_ts").agg(
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("calls"),
        F.count_if("overfetch").alias("leaking_calls"),
        F.coalesce(F.sum("excess_rows"), F.lit(0)).cast("long").alias("leaked_rows"),
    )
