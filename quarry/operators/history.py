"""Transactions and row versions rebuilt from a statement log.

The log holds one row per statement and row it touched; ``COMMIT`` and
``ROLLBACK`` rows end a transaction.  Rows exported twice are equal in every
column.  Operators that keep the latest version or take minima ignore them;
those that emit one row per read or write deduplicate just those rows.  Nothing here replays the log in
order: per-transaction facts are hash aggregates, and the state of a row at
a moment is the greatest version by commit order, found with ``max_by`` in
an aggregate that combines map-side, so a hot row or table is
pre-aggregated before the shuffle.

Versions are carried as a ``struct(name, quantity)`` so that a committed
NULL is still a version and is not skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.timeline import carry, hour_of, moment, rank_within, seconds_between

FINISH_OPS = ("COMMIT", "ROLLBACK")
WRITE_OPS = ("INSERT", "UPDATE")
ROW_OPS = ("READ", "INSERT", "UPDATE")


def distinct_log(log: DataFrame) -> DataFrame:
    """Rows exported twice are equal in every column and count once."""
    return log.dropDuplicates()


def is_write() -> Column:
    return F.col("op").isin(*WRITE_OPS) & F.col("row_key").isNotNull()


def finishes(log: DataFrame) -> DataFrame:
    """Per finished transaction: ``finish_ts``, ``outcome`` and ``commit_ts``.

    The earliest finish row decides; ``commit_ts`` is set only for commits.
    """
    fin = log.where(F.col("op").isin(*FINISH_OPS))
    return (
        fin.groupBy("txn_id")
        .agg(
            F.min("end_ts").alias("finish_ts"),
            F.min_by("op", F.struct("end_ts", "stmt_id")).alias("outcome"),
            F.min(F.when(F.col("op") == "COMMIT", F.col("end_ts"))).alias("commit_ts"),
            F.min(F.when(F.col("op") == "ROLLBACK", F.col("end_ts"))).alias("rollback_ts"),
        )
    )


def transactions(log: DataFrame) -> DataFrame:
    """One row per transaction: level, begin, finish, outcome, duration, statements, rows written.

    Statements are counted in two aggregation steps, first per statement and
    then per transaction, instead of a distinct count that would re-expand
    the rows.  Copies are dropped on just the columns read here, so the
    scan and the shuffle skip names, predicates and table names.
    """
    log = log.select("txn_id", "stmt_id", "level", "op", "start_ts", "end_ts", "row_key").dropDuplicates()
    per_stmt = log.groupBy("txn_id", "stmt_id").agg(
        F.min("level").alias("level"),
        F.min("start_ts").alias("start_ts"),
        F.min(F.when(F.col("op").isin(*FINISH_OPS), F.col("end_ts"))).alias("fin_ts"),
        F.min(F.when(F.col("op").isin(*FINISH_OPS), F.col("op"))).alias("fin_op"),
        F.max(F.col("op").isin(*ROW_OPS)).alias("is_row_stmt"),
        F.count(F.when(is_write(), 1)).alias("writes"),
    )
    per_txn = per_stmt.groupBy("txn_id").agg(
        F.min("level").alias("level"),
        F.min("start_ts").alias("begin_ts"),
        F.min("fin_ts").alias("finish_ts"),
        F.min_by("fin_op", F.when(F.col("fin_ts").isNotNull(), F.struct("fin_ts", "stmt_id"))).alias("fin_op"),
        F.count(F.when(F.col("is_row_stmt"), 1)).alias("statements"),
        F.sum("writes").cast("long").alias("rows_written"),
    )
    return per_txn.select(
        "txn_id",
        "level",
        "begin_ts",
        "finish_ts",
        F.coalesce(F.col("fin_op"), F.lit("OPEN")).alias("outcome"),
        seconds_between(F.col("begin_ts"), F.col("finish_ts")).alias("duration_s"),
        "statements",
        "rows_written",
    )


def committed_writes(log: DataFrame) -> DataFrame:
    """Writes of committed transactions with their ``commit_ts``."""
    commits = finishes(log).where(F.col("commit_ts").isNotNull()).select("txn_id", "commit_ts")
    return log.where(is_write()).join(commits, "txn_id")


def _version() -> Column:
    return F.struct(F.col("name"), F.col("quantity"))


def base_rows(widgets: DataFrame) -> DataFrame:
    """The widget tables as they stood when the log starts, keyed like the log."""
    return widgets.select(
        "table_name",
        F.col("widget_id").alias("row_key"),
        F.struct(F.col("widget_name").alias("name"), F.col("quantity")).alias("v"),
        "last_updated",
    )


def _latest(base: DataFrame, writes: DataFrame, order: list[str]) -> DataFrame:
    """Per key, the greatest write by ``order``, else the base row."""
    rank_base = F.struct(F.lit(0).alias("src"), *[F.lit(None).cast(writes.schema[c].dataType).alias(c) for c in order])
    rank_write = F.struct(F.lit(1).alias("src"), *[F.col(c) for c in order])
    u = base.select("table_name", "row_key", "v", rank_base.alias("rank")).unionByName(
        writes.select("table_name", "row_key", _version().alias("v"), rank_write.alias("rank"))
    )
    return u.groupBy("table_name", "row_key").agg(F.max_by("v", "rank").alias("v")).select(
        "table_name", "row_key", F.col("v.name").alias("name"), F.col("v.quantity").alias("quantity")
    )


def committed_as_of(widgets: DataFrame, log: DataFrame, at) -> DataFrame:
    """Every row as a read-committed-snapshot reader sees it at ``at``."""
    visible = committed_writes(log).where(F.col("commit_ts") <= moment(at))
    return _latest(base_rows(widgets), visible, ["commit_ts", "end_ts", "stmt_id"])


def uncommitted_as_of(widgets: DataFrame, log: DataFrame, at) -> DataFrame:
    """Every row as a no-lock reader sees it at ``at``: the latest write not rolled back by then."""
    rollbacks = finishes(log).where(F.col("rollback_ts").isNotNull()).select("txn_id", "rollback_ts")
    writes = log.where(is_write() & (F.col("end_ts") <= moment(at))).join(rollbacks, "txn_id", "left")
    counting = writes.where(F.col("rollback_ts").isNull() | (F.col("rollback_ts") > moment(at)))
    return _latest(base_rows(widgets), counting, ["end_ts", "stmt_id"])


def committed_at(widgets: DataFrame, log: DataFrame, probes: DataFrame, at: str) -> DataFrame:
    """Add ``committed``, the committed version of each probe's row at its time ``at``.

    An as-of join: base rows, committed versions and probes are ordered
    together per row key, versions before probes at equal times (a commit
    at exactly ``at`` is visible), and each probe takes the last version
    before it.  The ordering runs per time bucket (see ``carry``), so a hot
    row is not sorted in one task.  ``committed`` is NULL when the row did
    not exist then.
    """
    versions = committed_writes(log).select(
        "table_name", "row_key", F.col("commit_ts").alias("_t"), F.lit(0).alias("_kind"),
        F.col("end_ts").alias("_o1"), F.col("stmt_id").alias("_o2"), _version().alias("_v"),
    )
    base = base_rows(widgets).select(
        "table_name", "row_key", F.lit(None).cast("timestamp_ntz").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("timestamp_ntz").alias("_o1"), F.lit(None).cast("long").alias("_o2"), F.col("v").alias("_v"),
    )
    p = probes.select(
        "*", F.col(at).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp_ntz").alias("_o1"), F.lit(None).cast("long").alias("_o2"),
        F.lit(None).cast(versions.schema["_v"].dataType).alias("_v"),
    )
    events = p.unionByName(versions, allowMissingColumns=True).unionByName(base, allowMissingColumns=True)
    out = carry(events, ["table_name", "row_key"], "_t", ["_t", "_kind", "_o1", "_o2"], F.col("_v"), "committed")
    return out.where(F.col("_kind") == 1).select(*probes.columns, "committed")


def read_rows(log: DataFrame) -> DataFrame:
    """Rows returned by reads that completed."""
    return log.where((F.col("op") == "READ") & (F.col("status") == "OK") & F.col("row_key").isNotNull())


def same_version(name: Column, quantity: Column, v: Column) -> Column:
    return v.isNotNull() & name.eqNullSafe(v["name"]) & quantity.eqNullSafe(v["quantity"])


def version_at_read(widgets: DataFrame, log: DataFrame, anchor: str = "statement") -> DataFrame:
    """Each row a read returned, beside the committed version at the anchor.

    ``anchor`` is ``statement`` (the statement's start: statement-level
    versioning) or ``transaction`` (the transaction's first start: snapshot
    isolation).
    """
    reads = read_rows(log).select(
        "stmt_id", "txn_id", "table_name", "row_key", "start_ts",
        F.col("name").alias("read_name"), F.col("quantity").alias("read_quantity"),
    ).dropDuplicates()
    if anchor == "statement":
        probes = reads.withColumn("anchor_ts", F.col("start_ts"))
    elif anchor == "transaction":
        begins = log.groupBy("txn_id").agg(F.min("start_ts").alias("anchor_ts"))
        probes = reads.join(begins, "txn_id")
    else:
        raise ValueError(f"unknown anchor {anchor!r}")
    at = committed_at(widgets, log, probes, "anchor_ts")
    present = F.col("committed").isNotNull()
    return at.select(
        "stmt_id", "txn_id", "table_name", "row_key", "read_name", "read_quantity",
        F.col("committed.name").alias("committed_name"),
        F.col("committed.quantity").alias("committed_quantity"),
        present.alias("present"),
        (~same_version(F.col("read_name"), F.col("read_quantity"), F.col("committed"))).alias("differs"),
    )


def version_history(widgets: DataFrame, log: DataFrame) -> DataFrame:
    """Committed versions of every row with the interval each was current.

    Version 0 is the row when the log starts; then one version per committed
    write in commit order.  ``valid_to`` is the next version's ``valid_from``.
    """
    writes = committed_writes(log).select(
        "table_name", "row_key", F.lit(1).alias("_kind"), F.col("commit_ts").alias("valid_from"),
        F.col("end_ts").alias("_o1"), F.col("stmt_id").alias("_o2"), "txn_id", "name", "quantity",
    ).dropDuplicates()
    base = widgets.select(
        "table_name", F.col("widget_id").alias("row_key"), F.lit(0).alias("_kind"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("_o1"),
        F.lit(None).cast("long").alias("_o2"), F.lit(None).cast("long").alias("txn_id"),
        F.col("widget_name").alias("name"), "quantity",
    )
    key = ["table_name", "row_key"]
    order = ["valid_from", "_kind", "_o1", "_o2"]
    numbered = rank_within(writes, key, "valid_from", order, "version").unionByName(
        base.withColumn("version", F.lit(0).cast("long"))
    )
    with_next = carry(
        numbered, key, "valid_from", order, F.col("valid_from"), "valid_to", include_current=False, backward=True
    )
    return with_next.select(
        "table_name", "row_key", F.col("version").cast("int").alias("version"),
        "name", "quantity", "txn_id", "valid_from", "valid_to",
    )


def replay_merge(widgets: DataFrame, log: DataFrame) -> DataFrame:
    """Every table as it stands when the log ends: base rows merged with committed writes."""
    writes = committed_writes(log)
    order = F.struct(F.lit(1).alias("src"), "commit_ts", "end_ts", "stmt_id")
    base = base_rows(widgets).select(
        "table_name", "row_key", "v",
        F.struct(
            F.lit(0).alias("src"), F.lit(None).cast("timestamp_ntz").alias("commit_ts"),
            F.lit(None).cast("timestamp_ntz").alias("end_ts"), F.lit(None).cast("long").alias("stmt_id"),
        ).alias("rank"),
        F.col("last_updated").alias("base_updated"),
        F.lit(None).cast("timestamp_ntz").alias("insert_ts"),
        F.lit(True).alias("is_base"),
    )
    w = writes.select(
        "table_name", "row_key", _version().alias("v"), order.alias("rank"),
        F.lit(None).cast("timestamp_ntz").alias("base_updated"),
        F.when(F.col("op") == "INSERT", F.col("start_ts")).alias("insert_ts"),
        F.lit(False).alias("is_base"),
    )
    merged = base.unionByName(w).groupBy("table_name", "row_key").agg(
        F.max_by("v", "rank").alias("v"),
        F.max("is_base").alias("is_base"),
        F.max("base_updated").alias("base_updated"),
        F.min_by("insert_ts", F.when(F.col("insert_ts").isNotNull(), F.col("rank"))).alias("insert_ts"),
    )
    return merged.select(
        "table_name", "row_key", F.col("v.name").alias("name"), F.col("v.quantity").alias("quantity"),
        F.when(F.col("is_base"), F.col("base_updated")).otherwise(F.col("insert_ts")).alias("last_updated"),
    )


def insert_committed(widgets: DataFrame, log: DataFrame) -> DataFrame:
    """The rows of committed INSERT statements, shaped as widget rows.

    ``last_updated`` was omitted by the insert and takes its default, the
    time the insert ran.
    """
    inserts = committed_writes(log).where(F.col("op") == "INSERT").dropDuplicates(
        [c for c in log.columns]
    )
    return inserts.select(
        F.col("row_key").alias("widget_id"), "table_name", F.col("name").alias("widget_name"),
        "quantity", F.col("start_ts").alias("last_updated"),
    ).select(*widgets.columns)


def open_transactions_at(log: DataFrame, at) -> DataFrame:
    """Transactions open at ``at``: begun by then and not finished by then."""
    log = log.select("txn_id", "stmt_id", "level", "op", "start_ts", "end_ts", "row_key").dropDuplicates()
    t = moment(at)
    per_txn = log.groupBy("txn_id").agg(
        F.min("level").alias("level"),
        F.min("start_ts").alias("begin_ts"),
        F.min(F.when(F.col("op").isin(*FINISH_OPS), F.col("end_ts"))).alias("finish_ts"),
        F.count(F.when(is_write() & (F.col("end_ts") <= t), 1)).alias("writes_so_far"),
    )
    open_now = per_txn.where((F.col("begin_ts") <= t) & (F.col("finish_ts").isNull() | (F.col("finish_ts") > t)))
    return open_now.select(
        "txn_id", "level", "begin_ts", seconds_between(F.col("begin_ts"), t).alias("age_s"), "writes_so_far"
    )


def table_hotness(log: DataFrame, total_statements: int) -> DataFrame:
    """Per table: statements, transactions, rows read and written, rows touched, share of statements."""
    t = (
        log.where(F.col("table_name").isNotNull())
        .select("table_name", "stmt_id", "txn_id", "op", "row_key")
        .dropDuplicates()
    )
    return t.groupBy("table_name").agg(
        F.countDistinct("stmt_id").alias("statements"),
        F.countDistinct("txn_id").alias("transactions"),
        F.count(F.when((F.col("op") == "READ") & F.col("row_key").isNotNull(), 1)).alias("read_rows"),
        F.count(F.when(is_write(), 1)).alias("write_rows"),
        F.countDistinct("row_key").alias("rows_touched"),
    ).withColumn("share", F.col("statements") / F.lit(float(total_statements)))


def _running(rows: DataFrame, at: str, value: Column, total, out: str) -> DataFrame:
    """Add ``out``: ``total`` (a maximum or sum) of ``value`` over all rows up to ``at``, rows at the same time included.

    There is one timeline for all rows, so it is worked through hour by hour:
    a window over one row per hour carries the total into each, and rows are
    only ordered within their hour.
    """
    tagged = rows.withColumns({"_hour": hour_of(F.col(at)), "_value": value})
    per_hour = tagged.groupBy("_hour").agg(total("_value").alias("_sum"))
    before = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_hour.select(F.col("_hour").alias("_h"), total("_sum").over(before).alias("_before"))
    within = Window.partitionBy("_hour").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    joined = tagged.join(carried, F.col("_hour") == F.col("_h")).withColumn("_within", total("_value").over(within))
    both = F.greatest("_before", "_within") if total is F.max else F.coalesce("_before", F.lit(0)) + F.coalesce("_within", F.lit(0))
    return joined.withColumn(out, both).drop("_hour", "_h", "_value", "_before", "_within")


def version_store_load(log: DataFrame) -> DataFrame:
    """Old row versions that row versioning would store and keep, hour by hour.

    Every updated row leaves its old version behind. It is kept until all
    transactions that began before the updating one finished have finished too.
    The latest finish among those comes from one running maximum over
    transactions in order of their begin, and the number kept at a moment from a
    running sum of versions stored and dropped, both hour by hour.
    """
    never = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    txns = transactions(log).select("txn_id", "begin_ts", F.coalesce("finish_ts", never).alias("finish"))
    updates = log.where((F.col("op") == "UPDATE") & F.col("row_key").isNotNull()).dropDuplicates()
    stored = updates.groupBy("txn_id", F.col("end_ts").alias("stored")).agg(F.count(F.lit(1)).alias("n"))
    stored = stored.join(txns.select("txn_id", "finish"), "txn_id")
    begun = txns.select(F.col("begin_ts").alias("at"), "finish")
    # Transactions that begin at the very finish don't count, so it is looked up just before it.
    asked = stored.select(F.timestamp_add("MICROSECOND", F.lit(-1), "finish").alias("at")).distinct().withColumn("asked", F.lit(True))
    latest = _running(begun.unionByName(asked, allowMissingColumns=True), "at", F.col("finish"), F.max, "latest").where("asked").select("at", "latest")
    kept = stored.withColumn("at", F.timestamp_add("MICROSECOND", F.lit(-1), "finish")).join(latest, "at").withColumn("until", F.greatest("finish", "latest"))
    spans = kept.where(F.col("until") > F.col("stored"))
    hours = stored.groupBy(hour_of(F.col("stored")).alias("hour_ts")).agg(F.sum("n").alias("new_versions"))
    changes = (
        spans.select(F.col("stored").alias("at"), "n").unionByName(spans.where(F.col("until") < never).select(F.col("until").alias("at"), (-F.col("n")).alias("n")))
        .unionByName(hours.select(F.col("hour_ts").alias("at"), F.lit(0).cast("long").alias("n")))
        .groupBy("at").agg(F.sum("n").alias("n"))
    )
    levels = _running(changes, "at", F.col("n"), F.sum, "level").groupBy(hour_of(F.col("at")).alias("hour_ts")).agg(F.max("level").alias("peak_versions"))
    return hours.join(levels, "hour_ts").select("hour_ts", "new_versions", "peak_versions")
