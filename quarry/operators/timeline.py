"""Time helpers and an interval join for statement and lease logs.

``interval_join`` pairs points in time with intervals that may contain them,
for the same key, without comparing every point with every interval of the
key.  Time is cut into ticks; every interval is split into at most two
aligned dyadic segments per level (a segment tree laid flat), and every
point is listed once per level in the segment that holds it.  A point and an
interval meet in exactly one segment when the point's tick lies in the
interval, so an equi-join on ``(key, level, segment)`` yields every candidate
pair exactly once.  The work grows with the number of true candidates, not
with the square of a hot key's rows, and callers then apply their exact
condition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ticks count whole seconds from this origin, so they are never negative.
ORIGIN = "1900-01-01 00:00:00"
TICK_US = 1_000_000
# 2**20 ticks is about 12 days; longer intervals use several top segments.
LEVELS = 20


def moment(at) -> Column:
    """A TIMESTAMP_NTZ value for ``at``: a Column, a datetime or its text.

    A Python datetime literal would become a zoned TIMESTAMP read in the
    session time zone; spelling it out as text keeps the wall-clock value
    whatever the session zone is.
    """
    if isinstance(at, Column):
        return at
    if isinstance(at, dt.datetime):
        at = at.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(at)).cast("timestamp_ntz")


def hour_of(ts: Column) -> Column:
    """The start of the hour holding ``ts``, computed without any time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, fractions kept (microsecond exact)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def tick(ts: Column) -> Column:
    origin = F.lit(ORIGIN).cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("MICROSECOND", origin, ts) / F.lit(TICK_US)).cast("long")


def _covering_segments(intervals: DataFrame, lo: str, hi: str, levels: int) -> DataFrame:
    """One row per interval and canonical dyadic segment, as ``_level, _s``.

    At level ``l`` the segments inside ``[lo, hi]`` run from ``_a`` to
    ``_b``, and those whose parent is also inside from ``2 * _pa`` to
    ``2 * _pb + 1``; what is left is at most one segment at each end.  At
    the top level every inside segment is kept.
    """
    rows = (
        intervals.withColumn("_lo", tick(F.col(lo)))
        .withColumn("_hi", tick(F.col(hi)))
        .withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
        .withColumn("_a", F.expr("shiftright(_lo + shiftleft(1L, _level) - 1, _level)"))
        .withColumn("_b", F.expr("shiftright(_hi + 1, _level) - 1"))
        .withColumn("_pa", F.expr("shiftright(_lo + shiftleft(1L, _level + 1) - 1, _level + 1)"))
        .withColumn("_pb", F.expr("shiftright(_hi + 1, _level + 1) - 1"))
    )
    segs = F.expr(
        f"""CASE
              WHEN _a > _b THEN array()
              WHEN _level = {levels} OR _pa > _pb THEN sequence(_a, _b)
              ELSE concat(IF(_a <= 2 * _pa - 1, array(_a), array()), IF(2 * _pb + 2 <= _b, array(_b), array()))
            END"""
    )
    return rows.withColumn("_s", F.explode(segs)).drop("_lo", "_hi", "_a", "_b", "_pa", "_pb")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    lo: str,
    hi: str,
    levels: int = LEVELS,
) -> DataFrame:
    """Candidate pairs of ``points`` and ``intervals`` with equal ``keys``.

    A pair is returned when the point's tick (``at``) lies within the ticks
    of ``[lo, hi]``; ``hi`` must not be NULL (cap open intervals first).
    Column names of the two sides other than ``keys`` must differ.  The
    result is a superset at one-second resolution: apply the exact
    condition afterwards.
    """
    p = (
        points.withColumn("_t", tick(F.col(at)))
        .withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
        .withColumn("_s", F.expr("shiftright(_t, _level)"))
        .drop("_t")
    )
    i = _covering_segments(intervals, lo, hi, levels)
    return p.join(i, [*keys, "_level", "_s"]).drop("_level", "_s")


# Width of the time buckets that split one key's timeline; a session can set
# the Spark conf below to cut busier timelines finer.
BUCKET_SECONDS = 3600
BUCKET_CONF = "quarry.timeline.bucketSeconds"


def _bucket_width(df: DataFrame, given: int | None) -> int:
    if given is not None:
        return given
    return int(df.sparkSession.conf.get(BUCKET_CONF, str(BUCKET_SECONDS)))


def _bucket(ts: Column, seconds: int) -> Column:
    """Time bucket of ``ts``; rows without a time sort before every bucket."""
    return F.coalesce(F.floor(tick(ts) / F.lit(seconds)).cast("long"), F.lit(-1).cast("long"))


def _key(keys: Sequence[str]) -> Column:
    """One struct column for the keys: equal structs match even where a field is NULL,
    as grouping treats NULL keys, so a plain equi-join on it is NULL-safe."""
    return F.struct(*[F.col(c) for c in keys])


def carry(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
    value: Column,
    out: str,
    include_current: bool = True,
    backward: bool = False,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among rows of the same ``keys`` up to each row.

    The same as ``last(value, ignorenulls)`` over a window partitioned by
    ``keys`` and ordered by ``order`` (whose first column is ``time_col``,
    ascending, NULLs first), framed up to the current row or, without
    ``include_current``, up to the row before.  With ``backward`` it is the
    first non-null value from the row on (or after it).

    A plain window would put every row of a key in one task.  Here each
    key's timeline is cut into time buckets: the last value of every bucket
    is a hash aggregate (combined map-side), the value carried into a bucket
    comes from a window over one row per bucket, and rows are ordered only
    within their bucket.  A hot key is spread over as many tasks as it has
    busy buckets.  The join back and the in-bucket window share one
    partitioning on (key, bucket).
    """
    tagged = (
        df.withColumn("_kid", _key(keys))
        .withColumn("_b", _bucket(F.col(time_col), _bucket_width(df, bucket_seconds)))
        .withColumn("_val", value)
    )
    rank = F.when(F.col("_val").isNotNull(), F.struct(*[F.col(c) for c in order]))
    pick = F.min_by if backward else F.max_by
    per_bucket = tagged.groupBy("_kid", "_b").agg(pick("_val", rank).alias("_edge"))
    bucket_order = F.col("_b").desc() if backward else F.col("_b").asc()
    across = Window.partitionBy("_kid").orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_kid", "_b", F.last("_edge", ignorenulls=True).over(across).alias("_in"))
    row_order = [F.col(c).desc_nulls_last() if backward else F.col(c).asc_nulls_first() for c in order]
    upto = 0 if include_current else -1
    within = Window.partitionBy("_kid", "_b").orderBy(*row_order).rowsBetween(Window.unboundedPreceding, upto)
    joined = tagged.join(carried, ["_kid", "_b"])
    return joined.withColumn(out, F.coalesce(F.last("_val", ignorenulls=True).over(within), F.col("_in"))).drop(
        "_kid", "_b", "_val", "_in"
    )


def rank_within(
    df: DataFrame, keys: Sequence[str], time_col: str, order: Sequence[str], out: str, bucket_seconds: int | None = None
) -> DataFrame:
    """Add ``out``: the row's position (1, 2, ...) among rows of the same ``keys`` in ``order``.

    Rows are counted per time bucket, the counts of earlier buckets are
    summed over one row per bucket, and rows are numbered within their
    bucket, so a hot key is not numbered in one task.
    """
    tagged = df.withColumn("_kid", _key(keys)).withColumn(
        "_b", _bucket(F.col(time_col), _bucket_width(df, bucket_seconds))
    )
    counts = tagged.groupBy("_kid", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_kid").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_kid", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_kid", "_b").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return (
        tagged.join(offsets, ["_kid", "_b"])
        .withColumn(out, F.col("_offset") + F.row_number().over(within))
        .drop("_kid", "_b", "_offset")
    )
