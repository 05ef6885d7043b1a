"""Isolation anomalies and blocking found in a statement log.

Every detector gives the same findings whether or not the log still holds
rows exported twice: they aggregate with minima, maxima and latest values,
join with semi- and anti-joins, and group reads by statement.

Reads are matched to the writes and locks that could explain them through
equi-joins on the row or table plus a time condition.  Where the key alone
is hot (one shared table holds most of the traffic), the time condition is
turned into join keys with ``interval_join`` so that a read meets only the
writers whose open interval holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.history import WRITE_OPS, committed_at, finishes, read_rows, same_version, version_at_read
from quarry.operators.timeline import interval_join, seconds_between
from quarry.sources.tables import cut_lineage


def dirty_reads(widgets: DataFrame, log: DataFrame) -> DataFrame:
    """Reads that returned another transaction's uncommitted value.

    First every read row is compared with the committed version at its end;
    only rows that differ can be dirty.  Those are joined, by row and time,
    to the writes still pending when the read ended, and the latest such
    write must carry exactly the value read.
    """
    reads = read_rows(log).select(
        F.col("stmt_id").alias("r_stmt"), F.col("txn_id").alias("r_txn"), "table_name", "row_key",
        F.col("end_ts").alias("r_end"), F.col("name").alias("r_name"), F.col("quantity").alias("r_quantity"),
    )
    committed = committed_at(widgets, log, reads, "r_end")
    suspects = committed.where(~same_version(F.col("r_name"), F.col("r_quantity"), F.col("committed")))
    fin = finishes(log).select(F.col("txn_id").alias("w_txn"), F.col("finish_ts").alias("w_finish"), F.col("outcome").alias("w_outcome"))
    writes = (
        log.where(F.col("op").isin(*WRITE_OPS) & F.col("row_key").isNotNull())
        .select(
            F.col("stmt_id").alias("w_stmt"), F.col("txn_id").alias("w_txn"), "table_name", "row_key",
            F.col("end_ts").alias("w_end"), F.col("name").alias("w_name"), F.col("quantity").alias("w_quantity"),
        )
        .join(fin, "w_txn", "left")
    )
    # A still-open writer's interval only needs to reach the last suspect read of its row.
    caps = suspects.groupBy("table_name", "row_key").agg(F.max("r_end").alias("_cap"))
    writes = writes.join(caps, ["table_name", "row_key"]).withColumn("w_hi", F.coalesce("w_finish", "_cap")).drop("_cap")
    pairs = interval_join(suspects, writes, ["table_name", "row_key"], "r_end", "w_end", "w_hi").where(
        (F.col("w_end") <= F.col("r_end"))
        & (F.col("w_finish").isNull() | (F.col("r_end") < F.col("w_finish")))
        & (F.col("w_txn") != F.col("r_txn"))
    )
    latest = pairs.groupBy("r_stmt", "row_key").agg(
        F.max_by(
            F.struct("r_txn", "table_name", "r_name", "r_quantity", "committed", "w_txn", "w_stmt", "w_name", "w_quantity", "w_outcome"),
            F.struct("w_end", "w_stmt"),
        ).alias("x")
    )
    hit = latest.where(
        F.col("x.r_name").eqNullSafe(F.col("x.w_name")) & F.col("x.r_quantity").eqNullSafe(F.col("x.w_quantity"))
    )
    return hit.select(
        F.col("r_stmt").alias("stmt_id"), F.col("x.r_txn").alias("txn_id"), F.col("x.table_name").alias("table_name"),
        "row_key", F.col("x.r_quantity").alias("read_quantity"), F.col("x.w_txn").alias("writer_txn"),
        F.col("x.w_stmt").alias("writer_stmt"), F.coalesce(F.col("x.w_outcome"), F.lit("OPEN")).alias("writer_outcome"),
        F.col("x.committed.quantity").alias("committed_quantity"),
    )


def non_repeatable_reads(log: DataFrame) -> DataFrame:
    """A row whose value changed between two reads of one transaction, by another's commit."""
    reads = read_rows(log).select("txn_id", "table_name", "row_key", "stmt_id", "end_ts", "name", "quantity")
    w = Window.partitionBy("txn_id", "table_name", "row_key").orderBy("end_ts", "stmt_id", "name", "quantity")
    prev = F.lag(F.struct("stmt_id", "name", "quantity")).over(w)
    pairs = reads.withColumn("prev", prev).where(
        F.col("prev").isNotNull()
        & (F.col("prev.stmt_id") != F.col("stmt_id"))
        & ~(F.col("prev.name").eqNullSafe(F.col("name")) & F.col("prev.quantity").eqNullSafe(F.col("quantity")))
    )
    own = (
        log.where(F.col("op").isin(*WRITE_OPS) & F.col("row_key").isNotNull())
        .groupBy("txn_id", "table_name", "row_key")
        .agg(F.min("end_ts").alias("own_first"))
    )
    kept = pairs.join(own, ["txn_id", "table_name", "row_key"], "left").where(
        F.col("own_first").isNull() | (F.col("own_first") > F.col("end_ts"))
    )
    return kept.select(
        "txn_id", "table_name", "row_key",
        F.col("prev.stmt_id").alias("first_stmt"), F.col("stmt_id").alias("second_stmt"),
        F.col("prev.quantity").alias("first_quantity"), F.col("quantity").alias("second_quantity"),
        F.col("prev.name").alias("first_name"), F.col("name").alias("second_name"),
    )


def phantom_reads(log: DataFrame) -> DataFrame:
    """Rows that appear when a transaction repeats a predicate read, inserted by another."""
    ok_reads = log.where((F.col("op") == "READ") & (F.col("status") == "OK"))
    stmts = ok_reads.groupBy("stmt_id").agg(
        F.min("txn_id").alias("txn_id"), F.min("table_name").alias("table_name"),
        F.min("predicate").alias("predicate"), F.max("end_ts").alias("end_ts"),
    )
    w = Window.partitionBy("txn_id", "table_name", "predicate").orderBy("end_ts", "stmt_id")
    pairs = stmts.withColumn("first_stmt", F.lag("stmt_id").over(w)).where(F.col("first_stmt").isNotNull())
    keys = ok_reads.where(F.col("row_key").isNotNull()).select("stmt_id", "row_key").distinct()
    later = pairs.join(keys, "stmt_id").withColumnRenamed("stmt_id", "second_stmt")
    earlier = keys.withColumnRenamed("stmt_id", "first_stmt")
    new_keys = later.join(earlier, ["first_stmt", "row_key"], "left_anti")
    own = (
        log.where((F.col("op") == "INSERT") & F.col("row_key").isNotNull())
        .groupBy("txn_id", "table_name", "row_key")
        .agg(F.min("end_ts").alias("own_insert"))
    )
    kept = new_keys.join(own, ["txn_id", "table_name", "row_key"], "left").where(
        F.col("own_insert").isNull() | (F.col("own_insert") > F.col("end_ts"))
    )
    return kept.select("txn_id", "table_name", "predicate", "first_stmt", "second_stmt", "row_key")


def lost_updates(log: DataFrame) -> DataFrame:
    """Committed updates that overwrote another transaction's change, made since they read the row.

    Each update is matched with the last read of the row by its own
    transaction, in a window over that transaction's rows only. Another
    transaction's change is lost when it was committed between the two and
    differs from what was read. Those commits are instants within the span from
    read to update, so an interval join finds them, and the updates and commits
    of a hot row don't all meet. A transaction's own earlier write since the
    read means that it knew the row as it was then, and there is no finding.
    """
    key = ["txn_id", "table_name", "row_key"]
    commits = finishes(log).where(F.col("commit_ts").isNotNull()).select("txn_id", "commit_ts")
    rows = log.where(F.col("row_key").isNotNull() & F.col("table_name").isNotNull())
    moment = F.struct("end_ts", "stmt_id")
    version = F.struct("name", "quantity")
    writes = rows.where(F.col("op").isin(*WRITE_OPS)).select(*key, "op", "stmt_id", "start_ts", "end_ts", "name", "quantity").dropDuplicates()
    earlier = Window.partitionBy(*key).orderBy("end_ts", "stmt_id")
    updates = writes.withColumn("own_before", F.lag(moment).over(earlier)).where("op = 'UPDATE'")
    # Reads up to the start of an update come before it, those at the same instant included.
    reads = read_rows(rows).select(*key, F.col("end_ts").alias("at"), F.lit(0).alias("kind"), F.struct(moment.alias("moment"), version.alias("v")).alias("read"))
    events = reads.unionByName(
        updates.select(*key, F.col("start_ts").alias("at"), F.lit(1).alias("kind"), "stmt_id", "end_ts", "quantity", "own_before"), allowMissingColumns=True
    )
    so_far = Window.partitionBy(*key).orderBy("at", "kind").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.withColumn("seen", F.max("read").over(so_far)).where((F.col("kind") == 1) & F.col("seen").isNotNull())
    open_to_loss = (
        known.where(F.col("own_before").isNull() | (F.col("own_before") <= F.col("seen.moment")))
        .join(commits.select("txn_id"), "txn_id", "left_semi")
        .select("stmt_id", *key, "end_ts", "quantity", F.col("seen.moment.stmt_id").alias("read_stmt"), F.col("seen.moment.end_ts").alias("read_ts"), F.col("seen.v").alias("read"))
    )
    changes = (
        writes.groupBy(F.col("txn_id").alias("other_txn"), "table_name", "row_key")
        .agg(F.max_by(version, moment).alias("change"))
        .join(commits.select(F.col("txn_id").alias("other_txn"), "commit_ts"), "other_txn")
    )
    pairs = interval_join(changes, open_to_loss, ["table_name", "row_key"], "commit_ts", "read_ts", "end_ts").where(
        (F.col("read_ts") < F.col("commit_ts")) & (F.col("commit_ts") <= F.col("end_ts")) & (F.col("other_txn") != F.col("txn_id"))
        & ~same_version(F.col("read.name"), F.col("read.quantity"), F.col("change"))
    )
    return pairs.select(
        "stmt_id", "txn_id", "table_name", "row_key", F.col("quantity").alias("new_quantity"), "read_stmt",
        F.col("read.quantity").alias("read_quantity"), "other_txn", F.col("change.quantity").alias("lost_quantity"),
    )


def statements_of(log: DataFrame, op: str) -> DataFrame:
    """One row per statement of kind ``op``: its transaction, table, times and status."""
    return log.where(F.col("op") == op).groupBy("stmt_id").agg(
        F.min("txn_id").alias("txn_id"), F.min("table_name").alias("table_name"),
        F.min("start_ts").alias("s_start"), F.max("end_ts").alias("s_end"),
        F.max(F.col("status") == "TIMEOUT").alias("timed_out"),
    )


def blocked_pairs(waiters: DataFrame, holders: DataFrame) -> DataFrame:
    """Statements that waited on a holder transaction of the same table.

    ``holders`` has one row per (holder, table) with ``h_from``, the end of
    its first lock-taking row on the table, and ``h_finish`` (NULL while
    open).  A waiter that did not time out must span the holder's finish:
    its interval holds that instant, so finishes are the points of an
    interval join.  A waiter that timed out needs only to start while the
    holder is open: its start is the point and the holder's open interval
    the interval.  Both joins are keyed on the table and on time segments,
    so a hot table does not put every waiter against every holder.
    """
    finished = holders.where(F.col("h_finish").isNotNull())
    ok = waiters.where(~F.col("timed_out"))
    spans = interval_join(finished, ok, ["table_name"], "h_finish", "s_start", "s_end").where(
        (F.col("s_start") < F.col("h_finish")) & (F.col("h_finish") <= F.col("s_end"))
        & (F.col("h_from") <= F.col("s_start")) & (F.col("h_txn") != F.col("txn_id"))
    )
    timeouts = waiters.where(F.col("timed_out"))
    # A holder's interval only needs to reach the last timed-out start on its table.
    caps = timeouts.groupBy("table_name").agg(F.max("s_start").alias("_cap"))
    open_holders = holders.join(caps, "table_name").withColumn("h_hi", F.coalesce("h_finish", "_cap")).drop("_cap")
    waited = interval_join(timeouts, open_holders, ["table_name"], "s_start", "h_from", "h_hi").where(
        (F.col("h_from") <= F.col("s_start"))
        & (F.col("h_finish").isNull() | (F.col("s_start") < F.col("h_finish")))
        & (F.col("h_txn") != F.col("txn_id"))
    )
    cols = ["stmt_id", "txn_id", "table_name", "h_txn", "s_start", "s_end", "h_finish", "timed_out"]
    both = spans.select(*cols).unionByName(waited.select(*cols))
    return both.select(
        "stmt_id", "txn_id", "table_name", F.col("h_txn").alias("blocker_txn"),
        seconds_between(F.col("s_start"), F.least(F.col("s_end"), F.col("h_finish"))).alias("wait_s"),
        "timed_out",
    )


def _holder_finish(log: DataFrame) -> DataFrame:
    return finishes(log).select(F.col("txn_id").alias("h_txn"), F.col("finish_ts").alias("h_finish"))


def blocked_reads(
    log: DataFrame, new_statements: DataFrame | None = None, new_transactions: DataFrame | None = None
) -> DataFrame:
    """Reads that waited on another transaction's open write to the same table.

    With ``new_statements`` (``stmt_id``) and ``new_transactions``
    (``txn_id``), only findings whose read is among the new statements or
    whose blocker is among the new transactions are computed: a finding
    depends only on its read's rows and its blocker's writes and finish, so
    a log that grew by those rows has no other new findings.
    """
    writers = (
        log.where(F.col("op").isin(*WRITE_OPS) & F.col("table_name").isNotNull())
        .groupBy(F.col("txn_id").alias("h_txn"), "table_name")
        .agg(F.min("end_ts").alias("h_from"))
        .join(_holder_finish(log), "h_txn", "left")
    )
    waiters = statements_of(log, "READ")
    if new_statements is None and new_transactions is None:
        return blocked_pairs(waiters, writers)
    parts = []
    if new_statements is not None:
        parts.append(blocked_pairs(waiters.join(new_statements.select("stmt_id"), "stmt_id", "left_semi"), writers))
    if new_transactions is not None:
        touched = new_transactions.select(F.col("txn_id").alias("h_txn"))
        parts.append(blocked_pairs(waiters, writers.join(touched, "h_txn", "left_semi")))
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    return found.dropDuplicates(["stmt_id", "blocker_txn"])


def versioning_impact(widgets: DataFrame, log: DataFrame) -> DataFrame:
    """What row-versioned reads would change, per table with reads at level 2 (ReadCommitted).

    Such reads would return the values committed at their start and never
    wait. Waits and changed values are each reduced to one row per statement
    before they meet, so a read with several blockers counts once, with its
    longest wait. A value that the reading transaction wrote itself stays.
    """
    log = log.where((F.col("op") != "READ") | (F.col("level") == 2))
    reads = statements_of(log, "READ").where(F.col("table_name").isNotNull())
    waits = blocked_reads(log).groupBy("stmt_id").agg(F.max("wait_s").alias("wait_s"))
    own = (
        log.where(F.col("op").isin(*WRITE_OPS) & F.col("row_key").isNotNull())
        .groupBy("txn_id", "table_name", "row_key")
        .agg(F.min("end_ts").alias("own_first"))
    )
    changed = (
        version_at_read(widgets, log).where("differs").select("stmt_id", "txn_id", "table_name", "row_key")
        .join(reads.select("stmt_id", "s_end"), "stmt_id")
        .join(own, ["txn_id", "table_name", "row_key"], "left")
        .where(F.col("own_first").isNull() | (F.col("own_first") > F.col("s_end")))
        .select("stmt_id", F.lit(True).alias("changed")).distinct()
    )
    waiting = F.col("wait_s").isNotNull()
    micros = F.sum(F.round(F.col("wait_s") * 1_000_000).cast("long"))
    return reads.join(waits, "stmt_id", "left").join(changed, "stmt_id", "left").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_if(waiting).alias("waiting_reads"),
        F.count_if(waiting & F.col("timed_out")).alias("timeouts"),
        F.coalesce(micros / F.lit(1_000_000.0), F.lit(0.0)).alias("wait_saved_s"),
        F.count_if("changed").alias("changed_reads"),
    )


def blocked_inserts(log: DataFrame) -> DataFrame:
    """Inserts that waited on an open serializable reader of the same table.

    ``matches_predicate`` tells whether some inserted name matches the
    ``LIKE`` predicate of one of the holder's serializable reads that came
    before the insert; it is reported, not required, because a scan can
    lock beyond its matches.
    """
    serial = log.where((F.col("op") == "READ") & (F.col("level") == 4) & F.col("table_name").isNotNull())
    holders = (
        serial.groupBy(F.col("txn_id").alias("h_txn"), "table_name")
        .agg(F.min("end_ts").alias("h_from"))
        .join(_holder_finish(log), "h_txn", "left")
    )
    pairs = blocked_pairs(statements_of(log, "INSERT"), holders)
    predicates = serial.groupBy(F.col("txn_id").alias("blocker_txn"), "table_name", "predicate").agg(
        F.min("end_ts").alias("p_end")
    )
    names = log.where(F.col("op") == "INSERT").select("stmt_id", "name").distinct()
    starts = statements_of(log, "INSERT").select("stmt_id", "s_start")
    # The host's patterns have no escape character, so a backslash stands for itself.
    pattern = F.replace("predicate", F.lit("\\"), F.lit("\\\\"))
    matched = (
        pairs.select("stmt_id", "blocker_txn", "table_name")
        .join(starts, "stmt_id")
        .join(predicates, ["blocker_txn", "table_name"])
        .where(F.col("p_end") <= F.col("s_start"))
        .join(names, "stmt_id")
        .groupBy("stmt_id", "blocker_txn")
        .agg(F.max(F.coalesce(F.like("name", pattern), F.lit(False))).alias("matches_predicate"))
    )
    return pairs.join(matched, ["stmt_id", "blocker_txn"], "left").select(
        "stmt_id", "txn_id", "table_name", "blocker_txn", "wait_s", "timed_out",
        F.coalesce(F.col("matches_predicate"), F.lit(False)).alias("matches_predicate"),
    )


def blocking_chains(edges: DataFrame) -> DataFrame:
    """From every waiting transaction, the head blockers it reaches and how far they are.

    ``edges`` holds ``txn_id -> blocker_txn``.  The search walks backwards
    from the heads (blockers that wait on nobody), one edge per round, and
    keeps only pairs it has not reached before, so it stores exactly the
    pairs it returns.  Each round's new pairs are checkpointed to the
    shared folder, so a lost executor replays one round, not the search.  It
    ends when a round reaches nothing new.  Transactions that only reach
    cycles get one row with NULLs.
    """
    e = edges.select(F.col("txn_id").alias("src"), F.col("blocker_txn").alias("dst")).distinct()
    e = cut_lineage(e)
    waiting = e.select(F.col("src").alias("node")).distinct()
    heads = e.select(F.col("dst").alias("node")).distinct().join(waiting, "node", "left_anti")
    frontier = heads.select(F.col("node"), F.col("node").alias("head_txn"), F.lit(0).alias("depth"))
    reached = frontier.limit(0)
    while True:
        step = (
            frontier.join(e, frontier["node"] == e["dst"])
            .select(F.col("src").alias("node"), "head_txn", (F.col("depth") + 1).alias("depth"))
            .groupBy("node", "head_txn")
            .agg(F.min("depth").alias("depth"))
            .join(reached.select("node", "head_txn"), ["node", "head_txn"], "left_anti")
        )
        step = cut_lineage(step)
        if step.isEmpty():
            break
        # Every round is checkpointed, so the union stays a shallow list of scans.
        reached = reached.unionByName(step)
        frontier = step
    found = reached.select(F.col("node").alias("txn_id"), "head_txn", F.col("depth").cast("int").alias("depth"))
    stuck = waiting.join(found.select(F.col("txn_id").alias("node")), "node", "left_anti").select(
        F.col("node").alias("txn_id"), F.lit(None).cast("long").alias("head_txn"), F.lit(None).cast("int").alias("depth")
    )
    return found.unionByName(stuck)
