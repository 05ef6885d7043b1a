"""Catalog tables: recreate a table under a declared schema and insert rows into it."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.tables import assign_identity, fill_defaults


def recreate_table(spark: SparkSession, name: str, schema: StructType, location: str | None = None) -> DataFrame:
    """Drop ``name`` if it exists, then create it empty as a parquet table with ``schema``.

    The name is passed as an identifier, never spliced into the statement.
    Dropping a table leaves the files at its ``location``, so each table gets a
    new folder there.
    """
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = " LOCATION :loc" if location else ""
    args = {"t": name, **({"loc": f"{location}/{uuid.uuid4().hex}"} if location else {})}
    spark.sql(f"CREATE TABLE IDENTIFIER(:t) ({columns}) USING parquet{where}", args=args)
    return spark.table(name)


def insert_rows(
    spark: SparkSession,
    name: str,
    rows: DataFrame,
    defaults: Mapping[str, Column] | None = None,
    identity: str | None = None,
    order: str | None = None,
) -> DataFrame:
    """``INSERT`` rows with a partial column list into a catalog table.

    Omitted columns take their defaults, columns are put in the table's
    order and types, and the rows are appended. An ``identity`` column goes on
    from its greatest value, in ascending order of the rows' column ``order``,
    which needn't be one of the table's.
    """
    target = spark.table(name)
    if identity:
        last = target.agg(F.max(identity)).first()[0] or 0
        rows = assign_identity(rows, order, last).withColumnRenamed("identity_id", identity)
    shaped = fill_defaults(rows, defaults or {}, target.schema)
    shaped.write.insertInto(name)
    return spark.table(name)
