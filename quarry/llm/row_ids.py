"""Numbers that tell rows apart where document ids are missing or shared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.small_sides import counted_side

#: Ids from here on stand for rows without an id of their own.
LATE = 1 << 62


def row_key(*columns: str) -> Column:
    """A key that only rows equal in ``columns`` share; the first column is an id, nulls being equal."""
    return F.struct(F.col(columns[0]).alias("id"), F.xxhash64(*columns[1:]).alias("digest"))


def with_row_ids(rows: DataFrame, doc: str = "doc", text: str = "text") -> DataFrame:
    """Add ``row_id``: ``doc``, but for rows without one and further texts of one id a number after all ids.

    These come in the order of a digest of their text. Only rows equal in both
    columns share a number. Ids are taken to lie below 2 to the power of 62.
    """
    digest = F.xxhash64(text)
    shared = counted_side(
        rows.filter(F.col(doc).isNotNull())
        .groupBy(F.col(doc).alias("shared_id"))
        .agg(F.min(digest).alias("first"), F.max(digest).alias("last"))
        .filter("first <> last")
        .select("shared_id", "first")
    )
    late = F.lit(LATE) + F.shiftrightunsigned(digest, 2)
    if shared.isEmpty():
        return rows.withColumn("row_id", F.coalesce(F.col(doc), late))
    marked = rows.join(shared, F.col(doc) == F.col("shared_id"), "left")
    own = F.when(F.col("first").isNull() | (F.col("first") == digest), F.col(doc))
    return marked.select(*rows.columns, F.coalesce(own, late).alias("row_id"))
