"""Plan-cache snapshots and their statement texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.sqltext import statement_template
from quarry.operators.querylog import text_key
from quarry.operators.timeline import interval_join


def adhoc_plan_count(cached_plans: DataFrame) -> DataFrame:
    """Ad hoc plans per snapshot; a snapshot without any counts 0."""
    return cached_plans.groupBy("snapshot_ts").agg(
        F.count(F.when(F.col("objtype") == F.lit("Adhoc"), 1)).alias("AdHocPlanCount")
    )


def objtype_summary(cached_plans: DataFrame) -> DataFrame:
    """Plans, total uses and total bytes per snapshot, object type and cache object type."""
    return cached_plans.groupBy("snapshot_ts", "objtype", "cacheobjtype").agg(
        F.count(F.lit(1)).alias("plans"),
        F.sum(F.col("usecounts").cast("long")).alias("use_counts"),
        F.sum(F.col("size_in_bytes").cast("long")).alias("bytes"),
    )


def plan_text_search(cached_plans: DataFrame, plan_text: DataFrame, pattern: str, objtype: str = "Adhoc") -> DataFrame:
    """Plans of one object type whose text contains ``pattern`` (case-sensitive).

    The ``CROSS APPLY`` of each plan to its text is an inner equi-join, so
    plans without a text row or with NULL text drop out.  Both filters are
    applied before the join, the object type one inside the parquet scan.
    """
    plans = cached_plans.where(F.col("objtype") == F.lit(objtype)).select("plan_handle", "cacheobjtype", "objtype")
    texts = plan_text.where(F.col("text").contains(F.lit(pattern))).select(
        "plan_handle", F.col("text").alias("QueryText")
    )
    return plans.join(texts, "plan_handle").select("plan_handle", "cacheobjtype", "objtype", "QueryText")


def orphan_plans(cached_plans: DataFrame, plan_text: DataFrame) -> DataFrame:
    """Plans whose text cannot be retrieved: no text row, or a NULL text."""
    texts = plan_text.select(F.col("plan_handle").alias("_h"), F.col("text"), F.lit(True).alias("_has_row"))
    joined = cached_plans.join(texts, cached_plans["plan_handle"] == texts["_h"], "left")
    reason = F.when(F.col("_has_row").isNull(), F.lit("no_text_row")).when(F.col("text").isNull(), F.lit("null_text"))
    return joined.select("plan_handle", "objtype", "snapshot_ts", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def plan_history(cached_plans: DataFrame, plan_text: DataFrame) -> DataFrame:
    """Every cached plan with its text row's ``dbid`` and ``text``, NULL when missing."""
    texts = plan_text.select(F.col("plan_handle").alias("_h"), "dbid", "text")
    joined = cached_plans.join(texts, cached_plans["plan_handle"] == texts["_h"], "left")
    return joined.select(*cached_plans.columns, "dbid", "text")


def plan_savings(cached_plans: DataFrame, plan_text: DataFrame) -> DataFrame:
    """Per snapshot and statement template: ad hoc plans, their memory, and what one parameterized plan would free.

    One plan of each template stays, the largest. Texts are reduced to templates
    before the join, so long literals aren't shuffled. Plans without a text
    form one row per snapshot, for which nothing is known to be reclaimable.
    """
    plans = cached_plans.where(F.col("objtype") == F.lit("Adhoc"))
    templates = plan_text.select("plan_handle", statement_template(F.col("text")).alias("template"))
    size = F.col("size_in_bytes").cast("long")
    return plans.join(templates, "plan_handle", "left").groupBy("snapshot_ts", "template").agg(
        F.count(F.lit(1)).alias("plans"),
        F.count_if(F.col("usecounts") == 1).alias("single_use_plans"),
        F.sum(F.col("usecounts").cast("long")).alias("uses"),
        F.sum(size).alias("bytes"),
        F.when(F.col("template").isNotNull(), F.sum(size) - F.max(size)).alias("reclaimable_bytes"),
    )


def plans_by_procedure(cached_plans: DataFrame, plan_text: DataFrame, calls: DataFrame) -> DataFrame:
    """Ad hoc plans of each snapshot by the procedures whose logged calls ran their text while they were cached.

    Texts are compared by digest, so long literals aren't shuffled. Calls are
    instants and plans spans of time, matched by an interval join per text: a
    text that very many calls share doesn't meet all plans ever made for it.
    ``logged`` is false for plans that no logged call used.
    """
    plans = cached_plans.where(F.col("objtype") == F.lit("Adhoc"))
    texts = plan_text.select("plan_handle", text_key(F.col("text")).alias("text_key"))
    spans = plans.join(texts, "plan_handle").where("text_key IS NOT NULL").select("plan_handle", "text_key", "created_ts", "snapshot_ts")
    runs = calls.select("proc_name", "ts", text_key(F.col("sql_text")).alias("text_key")).distinct()
    runs = runs.join(spans.select("text_key").distinct(), "text_key", "left_semi")
    used = runs.join(spans, "text_key").where(F.col("ts").between(F.col("created_ts"), F.col("snapshot_ts")))
    owners = used.select("plan_handle", "proc_name", F.lit(True).alias("logged")).distinct()
    return plans.join(owners, "plan_handle", "left").groupBy("snapshot_ts", F.coalesce("logged", F.lit(False)).alias("logged"), "proc_name").agg(
        F.count(F.lit(1)).alias("plans"),
        F.count_if(F.col("usecounts") == 1).alias("single_use_plans"),
        F.sum(F.col("size_in_bytes").cast("long")).alias("bytes"),
    )
