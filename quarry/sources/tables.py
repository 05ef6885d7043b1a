"""Table readers and writers.

Tables are parquet files or folders named ``<name>.parquet`` inside a data
folder.  Readers apply the declared schema, so column pruning and filters
reach the parquet scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one exported table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_scan(spark: SparkSession, source: str, name: str | None = None) -> DataFrame:
    """``SELECT *``: every row of a parquet table, unordered.

    ``source`` is a path; with ``name`` set, the declared schema of that table
    is applied.
    """
    reader = spark.read
    if name is not None:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(source)


def values_source(spark: SparkSession, rows, schema) -> DataFrame:
    """A multi-row ``VALUES`` list as a relation with an explicit schema."""
    return spark.createDataFrame(rows, schema)


def output_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and for tables without a destination.

    It is the folder named by ``spark.checkpoint.dir``; where that is unset, a
    folder inside the session's warehouse, which executors share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Iterative jobs call this once per round so that a lost executor costs a
    re-read of the last checkpoint, not a replay of every earlier round.
    """
    output_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return os.path.join(output_root(spark), "quarry", job, uuid.uuid4().hex)


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write ``df`` as parquet and return a DataFrame that reads it back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Read back under the written schema so that partition values keep their
    # types instead of being inferred from folder names.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
