"""Parallel reads from a remote database by key range.

A client that fetches a whole table through one cursor funnels every row
through one process.  Spark's JDBC source instead opens one connection per
partition, each reading one range of a numeric key, so the pull spreads
over the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def key_range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """``WHERE`` clauses that split ``[lower, upper]`` of an integer key into contiguous ranges.

    The first range also takes NULL keys and the last everything above
    ``upper``, so together the clauses cover every row exactly once.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    if upper < lower:
        raise ValueError("upper must not be below lower")
    quoted = f'"{column}"'
    width = max((upper - lower + 1) // partitions, 1)
    bounds = [lower + i * width for i in range(1, partitions) if lower + i * width <= upper]
    if not bounds:
        return [f"{quoted} IS NULL OR {quoted} IS NOT NULL"]
    preds = [f"{quoted} < {bounds[0]} OR {quoted} IS NULL"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{quoted} >= {lo} AND {quoted} < {hi}")
    preds.append(f"{quoted} >= {bounds[-1]}")
    return preds


def jdbc_source(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC in ``partitions`` key ranges of ``split_column``.

    Filters and column lists applied to the result are pushed into each
    range's query by the JDBC source.
    """
    return spark.read.jdbc(
        url,
        table,
        predicates=key_range_predicates(split_column, lower, upper, partitions),
        properties=dict(properties or {}),
    )
