"""Default parameters derived from the data with one small aggregate each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_common(df: DataFrame, column: str, rarest: bool = False):
    """The non-null value of ``column`` held by the most (or fewest) rows.

    Ties go to the smaller value in binary order.  Only one row reaches the
    Spark driver.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    order = F.col("n").asc() if rarest else F.col("n").desc()
    row = counts.orderBy(order, F.col(column).asc()).select(column).first()
    return None if row is None else row[0]


def log_midpoint(df: DataFrame, start: str, end: str):
    """The midpoint, to the microsecond, between the earliest ``start`` and latest ``end``."""
    row = df.agg(F.min(start).alias("lo"), F.max(end).alias("hi")).select(
        F.timestamp_add(
            "MICROSECOND",
            F.floor(F.timestamp_diff("MICROSECOND", F.col("lo"), F.col("hi")) / 2).cast("long"),
            F.col("lo"),
        ).alias("mid")
    ).first()
    return None if row is None else row[0]
