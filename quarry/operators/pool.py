"""Connection-pool audits: isolation levels leaking from one checkout to the next.

A pooled session keeps the isolation level its last user set.  Each
session's checkouts are ordered by open time; the previous checkout's level
at release and the latest level anybody in the session asked for are
carried forward per session and time bucket (see ``carry``), so a session
that serves a large share of all checkouts is not handled in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.isolation import READ_COMMITTED, SERIALIZABLE, decode_isolation
from quarry.operators.timeline import carry


def pool_leaks(leases: DataFrame, default_level: int = READ_COMMITTED) -> DataFrame:
    """Checkouts that inherited an earlier user's isolation level, with the checkout that set it."""
    order = ["opened_ts", "lease_id"]
    prev = carry(
        leases, ["session_id"], "opened_ts", order, F.struct(F.col("level_at_close").alias("c")), "_prev",
        include_current=False,
    )
    requested = F.when(F.col("requested_level").isNotNull(), F.struct("requested_level", "lease_id", "app"))
    flagged = carry(prev, ["session_id"], "opened_ts", order, requested, "origin", include_current=False).select(
        "lease_id", "session_id", "app", "level_at_open", F.col("_prev.c").alias("prev_close"), "origin"
    )
    leak = (
        (F.col("level_at_open") != F.lit(default_level))
        & (F.col("level_at_open") == F.col("prev_close"))
        & (F.col("level_at_open") == F.col("origin.requested_level"))
    )
    return flagged.where(leak).select(
        "lease_id", "session_id", "app", "level_at_open",
        F.col("origin.lease_id").alias("origin_lease"), F.col("origin.app").alias("origin_app"),
    )


def implicit_serializable(
    leases: DataFrame, default_level: int = READ_COMMITTED, leaks: DataFrame | None = None
) -> DataFrame:
    """Per application, serializable checkouts that nobody asked for and no leak explains.

    ``leaks`` may pass in an already computed ``pool_leaks`` result.
    """
    leaks = (leaks if leaks is not None else pool_leaks(leases, default_level)).select("lease_id")
    cand = leases.where((F.col("level_at_open") == SERIALIZABLE) & F.col("requested_level").isNull())
    return cand.join(leaks, "lease_id", "left_anti").groupBy("app").agg(F.count(F.lit(1)).alias("leases"))


def pool_polluters(leases: DataFrame, default_level: int = READ_COMMITTED) -> DataFrame:
    """Checkouts that released their session at a non-default level while others came after."""
    following = carry(
        leases, ["session_id"], "opened_ts", ["opened_ts", "lease_id"],
        F.struct(F.col("lease_id").alias("id"), F.col("app").alias("app"), F.col("level_at_open").alias("level")),
        "_next", include_current=False, backward=True,
    )
    nxt = following.select(
        "lease_id", "session_id", "app", "requested_level", "level_at_close",
        F.col("_next.id").alias("next_lease"), F.col("_next.app").alias("next_app"),
        F.col("_next.level").alias("next_level_at_open"),
    )
    return nxt.where(
        F.col("level_at_close").isNotNull()
        & (F.col("level_at_close") != F.lit(default_level))
        & F.col("next_lease").isNotNull()
    )


def leak_pairs(leases: DataFrame, default_level: int = READ_COMMITTED) -> DataFrame:
    """Leaks per polluting application, affected application and leaked level."""
    return (
        pool_leaks(leases, default_level)
        .groupBy("origin_app", F.col("app").alias("victim_app"), F.col("level_at_open").alias("level"))
        .agg(F.count(F.lit(1)).alias("leaks"), F.countDistinct("session_id").alias("sessions"))
    )


def isolation_mix(leases: DataFrame) -> DataFrame:
    """Per application and opening level: decoded name, checkouts, and how many asked for a level."""
    return (
        leases.groupBy("app", "level_at_open")
        .agg(F.count(F.lit(1)).alias("leases"), F.count("requested_level").alias("requested"))
        .select("app", "level_at_open", decode_isolation(F.col("level_at_open")).alias("level_name"), "leases", "requested")
    )


def audit(leases: DataFrame, default_level: int = READ_COMMITTED) -> DataFrame:
    """Per application: checkouts, leaks suffered, leaks caused, unexplained serializable checkouts.

    The four counts are tagged rows of one union summed in a single
    aggregate, so no per-application join is needed.
    """
    leaks = pool_leaks(leases, default_level)
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    parts = [
        leases.select("app", one.alias("leases"), zero.alias("leaked"), zero.alias("caused"), zero.alias("implicit_serializable")),
        leaks.select("app", zero.alias("leases"), one.alias("leaked"), zero.alias("caused"), zero.alias("implicit_serializable")),
        leaks.select(F.col("origin_app").alias("app"), zero.alias("leases"), zero.alias("leaked"), one.alias("caused"), zero.alias("implicit_serializable")),
        implicit_serializable(leases, default_level, leaks).select(
            "app", zero.alias("leases"), zero.alias("leaked"), zero.alias("caused"), F.col("leases").alias("implicit_serializable")
        ),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("app").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("leases", "leaked", "caused", "implicit_serializable")]
    ).where(F.col("leases") > 0)


def leaked_level_calls(calls: DataFrame, leases: DataFrame, default_level: int = READ_COMMITTED) -> DataFrame:
    """Calls that ran at an isolation level leaked through the pool, with the application hit and the one that set it.

    A call belongs to the latest checkout of its session, if that was still open.
    Checkouts and calls of a session are ordered together in time buckets, so a
    busy session is spread over many tasks. An application that sets a level itself doesn't run at the leaked one.
    """
    leaks = pool_leaks(leases, default_level).select("lease_id", "origin_lease", "origin_app")
    lease = F.struct("lease_id", "app", "level_at_open", "closed_ts", "requested_level")
    opened = leases.select("session_id", F.col("opened_ts").alias("ts"), F.lit(0).alias("kind"), F.col("lease_id").alias("id"), lease.alias("opened"))
    called = calls.select("session_id", "ts", F.lit(1).alias("kind"), F.col("call_id").alias("id"), "proc_name").dropDuplicates(["id"])
    events = called.unionByName(opened, allowMissingColumns=True)
    placed = carry(events, ["session_id"], "ts", ["ts", "kind", "id"], F.col("opened"), "lease")
    within = F.col("lease.closed_ts").isNull() | (F.col("lease.closed_ts") >= F.col("ts"))
    inherited = placed.where((F.col("kind") == 1) & F.col("lease").isNotNull() & within & F.col("lease.requested_level").isNull())
    return inherited.select(
        F.col("id").alias("call_id"), "ts", "session_id", "proc_name", "lease.lease_id", "lease.app", F.col("lease.level_at_open").alias("level")
    ).join(leaks, "lease_id").select("call_id", "ts", "session_id", "proc_name", "lease_id", "app", "level", "origin_lease", "origin_app")
