"""Projections, filters, counts and top-k: the host's plain relational work."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: Sequence[str | Column | tuple[str, str]]) -> DataFrame:
    """A column list; ``(name, alias)`` pairs rename, as ``AS`` does."""
    cols = [F.col(c[0]).alias(c[1]) if isinstance(c, tuple) else c for c in columns]
    return df.select(*cols)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """``column = value`` with the value bound as a literal; NULL matches nothing."""
    if value is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(value))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """``column IS NOT NULL``."""
    return df.where(F.col(column).isNotNull())


def filter_like(df: DataFrame, column: str, pattern: str, ignore_case: bool = False) -> DataFrame:
    """``LIKE``; the infix ``%text%`` form is planned as a substring test."""
    c = F.col(column)
    return df.where(c.ilike(pattern) if ignore_case else c.like(pattern))


def contains_text(df: DataFrame, column: str, text: str) -> DataFrame:
    """``column LIKE '%text%'`` for a text without wildcards; NULL never matches."""
    if text is None:
        return df.where(F.lit(False))
    return df.where(F.col(column).contains(F.lit(text)))


def filter_boolean(df: DataFrame, all_of: Iterable[Column] = (), any_of: Iterable[Column] = ()) -> DataFrame:
    """``AND`` of ``all_of`` with the ``OR`` of ``any_of``.

    NULL predicates count as false, as in a ``WHERE`` clause.  An always-true
    member of ``any_of`` is folded away by the optimizer and every row that
    satisfies ``all_of`` passes.
    """
    cond = F.lit(True)
    for c in all_of:
        cond = cond & c
    any_list = list(any_of)
    if any_list:
        alt = F.lit(False)
        for c in any_list:
            alt = alt | F.coalesce(c, F.lit(False))
        cond = cond & alt
    return df.where(cond)


def count_where(df: DataFrame, condition: Column | None, alias: str) -> DataFrame:
    """Global filtered ``COUNT(*)``; empty input gives one row holding 0."""
    if condition is None:
        return df.agg(F.count(F.lit(1)).alias(alias))
    return df.agg(F.count(F.when(condition, 1)).alias(alias))


def group_count(df: DataFrame, key: str | Column, alias: str) -> DataFrame:
    """Rows per non-null key, with a map-side partial count before the shuffle."""
    k = F.col(key) if isinstance(key, str) else key
    return df.where(k.isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias(alias))


def sort_by_count(counts: DataFrame, column: str, key: str) -> DataFrame:
    """``ORDER BY column DESC``, ties broken by ascending key in binary order."""
    return counts.orderBy(F.col(column).desc(), F.col(key).asc())


def key_extremes(counts: DataFrame, key: str, n: str, k: int = 10) -> DataFrame:
    """The k most and k least frequent keys as ``side, rank, key, n``.

    Each side is a distributed top-k (``TakeOrderedAndProject``): every
    partition keeps its best k and only those meet in one task, so only 2k
    rows are ranked together.
    """
    frequent_order = [F.col(n).desc(), F.col(key).asc()]
    rare_order = [F.col(n).asc(), F.col(key).asc()]
    frequent = counts.orderBy(*frequent_order).limit(k)
    rare = counts.orderBy(*rare_order).limit(k)
    ranked_frequent = frequent.select(
        F.lit("frequent").alias("side"),
        F.row_number().over(Window.orderBy(*frequent_order)).cast("int").alias("rank"),
        F.col(key),
        F.col(n),
    )
    ranked_rare = rare.select(
        F.lit("rare").alias("side"),
        F.row_number().over(Window.orderBy(*rare_order)).cast("int").alias("rank"),
        F.col(key),
        F.col(n),
    )
    return ranked_frequent.unionByName(ranked_rare)


def exact_distinct(df: DataFrame) -> DataFrame:
    """Rows equal in all columns count once."""
    return df.dropDuplicates()
