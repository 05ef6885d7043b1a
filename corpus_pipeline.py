"""From raw documents to training sequences: quality, language, copies, repeated passages, packing.

Each stage takes ``(spark, docs, sf_dir)`` and returns what is left of ``docs``,
with the same columns; the last returns the packed pieces. ``run`` writes the
result of each stage to the shared checkpoint folder and reads it again, so a
lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.language import keep_known_languages
from quarry.llm.line_quality import keep_good_documents
from quarry.llm.packing import pack_documents
from quarry.llm.repeats import drop_repeated_passages
from quarry.llm.simhash import drop_near_copies
from quarry.llm.tokens import tokenizer_json
from quarry.sources.tables import fresh_dir, table_path, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive and very short documents, and lines that a whole source repeats."""
    return keep_good_documents(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that labelled documents are in."""
    return keep_known_languages(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out long passages that an earlier document has."""
    return drop_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality rules", quality_rules),
    ("language id", language_id),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents that every stage keeps."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), fresh_dir(spark, name.replace(" ", "_")))
    return docs
