"""What changes to a workload would bring, worked out from its call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.querylog import (
    COMPANY_PROC,
    EMAIL_PROC,
    distinct_calls,
    lookup_counts,
    sniffing_candidates,
    sniffing_flag,
    text_key,
    with_matches,
)


def email_refactoring(log: DataFrame, customers: DataFrame, proc: str = EMAIL_PROC) -> DataFrame:
    """Per cache epoch, what binding the argument of the concatenating email lookup would change.

    A bound argument matches only equal emails, so rows beyond those are no
    longer leaked; a call that failed on an odd number of apostrophes had left a
    literal open and would succeed; and one statement text serves all calls.
    Texts are reduced to digests before copies of a call are dropped.
    """
    apostrophes = F.length("param_value") - F.length(F.replace("param_value", F.lit("'"), F.lit("")))
    narrow = log.where(F.col("proc_name") == F.lit(proc)).select(
        "call_id", "cache_epoch", "param_value", "rows_returned", text_key(F.col("sql_text")).alias("text_key")
    )
    calls = with_matches(distinct_calls(narrow), F.lit("EmailAddress"), lookup_counts(customers))
    leak = F.coalesce(F.col("rows_returned") > F.col("n"), F.lit(False))
    mended = F.col("rows_returned").isNull() & F.coalesce(apostrophes % 2 == 1, F.lit(False))
    # One row per text first, so that counting texts doesn't copy the calls.
    per_text = calls.groupBy("cache_epoch", "text_key").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(leak).alias("leaks_stopped"),
        F.coalesce(F.sum(F.when(leak, F.col("rows_returned") - F.col("n"))), F.lit(0)).alias("leaked_rows"),
        F.count_if(mended).alias("mended_calls"),
    )
    sums = per_text.groupBy("cache_epoch").agg(
        *(F.sum(c).cast("long").alias(c) for c in ("calls", "leaks_stopped", "leaked_rows", "mended_calls")),
        F.count("text_key").alias("plans"),
    )
    return sums.withColumn("saved_plans", F.greatest(F.col("plans") - 1, F.lit(0).cast("long")))


def plan_choice(calls: DataFrame, customers: DataFrame, proc: str = COMPANY_PROC, ratio: int = 10) -> DataFrame:
    """For each argument of ``proc``, how many calls would misfit a plan that is always compiled for it.

    Calls misfit if they match ``ratio`` times as many or as few rows. That
    depends on the number of matches alone, so calls are first counted per
    number. There are few different numbers (their sum is bounded by the customer
    table), and one running total over them answers every argument.
    """
    judged = sniffing_candidates(calls, customers, proc).select("param_value", "n", F.coalesce(sniffing_flag(ratio), F.lit(False)).alias("today"))
    arguments = judged.groupBy("param_value", "n").agg(F.count(F.lit(1)).alias("calls"), F.count_if("today").alias("today"))
    sizes = arguments.groupBy("n").agg(F.sum("calls").alias("calls"), F.sum("today").alias("today"), F.max(F.col("param_value").isNotNull()).alias("named"))
    # Calls with at most a tenth of the matches, and with less than ten times as many.
    few, many = F.floor(F.col("n") / ratio), ratio * F.greatest("n", F.lit(1)) - 1
    probes = F.array(
        F.struct(F.lit(0).alias("kind"), F.col("n").alias("at"), F.col("calls").alias("added"), F.col("today").alias("risky")),
        F.struct(F.lit(1).alias("kind"), F.when(F.col("n") >= ratio, few).otherwise(-1).alias("at"), F.lit(0).alias("added"), F.lit(0).alias("risky")),
        F.struct(F.lit(2).alias("kind"), many.alias("at"), F.lit(0).alias("added"), F.lit(0).alias("risky")),
    )
    events = sizes.select("n", F.explode(probes).alias("e")).select("n", "e.*")
    up_to, everything = Window.orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    totals = events.select(
        "n", "kind", F.sum("added").over(up_to).alias("so_far"), F.sum("added").over(everything).alias("all"), F.sum("risky").over(everything).alias("risky")
    )
    misfits = totals.groupBy("n").agg(
        (F.max(F.when(F.col("kind") == 1, F.col("so_far"))) + F.max("all") - F.max(F.when(F.col("kind") == 2, F.col("so_far")))).alias("misfit_calls"),
        F.max("risky").alias("risky"),
    )
    named = sizes.where("named").select("n").join(misfits, "n").withColumn("least", F.min("misfit_calls").over(everything))
    return arguments.where(F.col("param_value").isNotNull()).join(named, "n").select(
        "param_value", "n", "calls", "misfit_calls", (F.col("risky") - F.col("misfit_calls")).alias("saved_calls"),
        (F.col("misfit_calls") == F.col("least")).alias("best"),
    )
