"""Joins with a table that is usually small, but may not be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import cut_lineage

#: A table of a few short columns with up to this many rows is sent to all tasks, some tens of MB.
BROADCAST_ROWS = 500_000


def counted_side(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` worked out once, and marked for broadcast if it has at most ``max_rows`` rows.

    The other side of a join with it, often whole texts, is then not shuffled.
    Beyond that size both sides are shuffled as usual.
    """
    held = cut_lineage(table)
    return F.broadcast(held) if held.count() <= max_rows else held
