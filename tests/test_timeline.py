import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.operators.timeline import interval_join

BASE = dt.datetime(2026, 3, 1)


def _ts(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def test_interval_join_matches_brute_force(spark):
    rnd = random.Random(7)
    points = [(k, i, _ts(rnd.uniform(0, 5_000_000))) for i in range(400) for k in [rnd.choice("ab")]]
    intervals = []
    for j in range(300):
        a = rnd.uniform(0, 5_000_000)
        length = rnd.choice([0, 0.5, 3, 70, 4000, 90_000, 2_000_000])
        intervals.append((rnd.choice("ab"), j, _ts(a), _ts(a + length)))
    p = spark.createDataFrame(points, "k string, pid int, at timestamp_ntz")
    i = spark.createDataFrame(intervals, "k string, iid int, lo timestamp_ntz, hi timestamp_ntz")
    got = interval_join(p, i, ["k"], "at", "lo", "hi").where(
        (F.col("lo") <= F.col("at")) & (F.col("at") <= F.col("hi"))
    )
    pairs = [(r.pid, r.iid) for r in got.collect()]
    assert len(pairs) == len(set(pairs))
    want = {
        (pid, iid)
        for (pk, pid, at) in points
        for (ik, iid, lo, hi) in intervals
        if pk == ik and lo <= at <= hi
    }
    assert set(pairs) == want


def _window_brute_force(rows, include_current, backward):
    """Brute force: last non-null value per key up to (or from) each row."""
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        rs = sorted(rs, key=lambda r: (r[2] is not None, r[2] or BASE, r[1]))
        if backward:
            rs = rs[::-1]
        seen = None
        for r in rs:
            if include_current and r[3] is not None:
                seen = r[3]
            out[r[1]] = seen
            if not include_current and r[3] is not None:
                seen = r[3]
    return out


import pytest
from quarry.operators.timeline import carry, rank_within


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("backward", [False, True])
def test_carry_matches_window(spark, include_current, backward):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        key = rnd.choice(["hot", "hot", "hot", "a", "b"])
        at = None if rnd.random() < 0.03 else _ts(rnd.uniform(0, 40_000))
        val = None if rnd.random() < 0.4 else rnd.randint(0, 9)
        rows.append((key, i, at, val))
    df = spark.createDataFrame(rows, "k string, id int, at timestamp_ntz, v int")
    got = carry(df, ["k"], "at", ["at", "id"], F.col("v"), "out", include_current, backward, bucket_seconds=600)
    result = {r.id: r.out for r in got.collect()}
    assert result == _window_brute_force(rows, include_current, backward)


def test_rank_within_matches_row_number(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("xy"), i, _ts(rnd.uniform(0, 20_000))) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, id int, at timestamp_ntz")
    got = {r.id: r.pos for r in rank_within(df, ["k"], "at", ["at", "id"], "pos", bucket_seconds=300).collect()}
    want = {}
    for k in "xy":
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[2], r[1]))
        for pos, r in enumerate(ordered, 1):
            want[r[1]] = pos
    assert got == want


def test_bucket_width_from_session_conf(spark):
    rows = [("k", i, _ts(i * 37.0), i % 3 or None) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, id int, at timestamp_ntz, v int")
    base = {r.id: r.out for r in carry(df, ["k"], "at", ["at", "id"], F.col("v"), "out").collect()}
    spark.conf.set("quarry.timeline.bucketSeconds", "60")
    try:
        fine = {r.id: r.out for r in carry(df, ["k"], "at", ["at", "id"], F.col("v"), "out").collect()}
    finally:
        spark.conf.unset("quarry.timeline.bucketSeconds")
    assert fine == base
