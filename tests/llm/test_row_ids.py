"""Rows whose id is missing or shared by different texts: each is a row of its own in every operator and stage."""

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import chunk_reuse, line_quality, near_vectors, repeats
from quarry.llm.row_ids import LATE, with_row_ids
from quarry.llm.tokens import text_coder, tokenizer_json

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 9))) for _ in range(900)]


def prose(words: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=words))


SHARED = prose(60)
#: Made-up rows: good texts of one id, of none, and some that fail.
GOOD = [(1, prose(90)), (1, prose(90)), (None, prose(90)), (None, prose(90)), (2, prose(90)), (3, f"{prose(30)} {SHARED}"), (3, f"{SHARED} {prose(30)}")]
BAD = [(1, "too short"), (None, "x"), (2, "same words here " * 40), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(n, text, "en", "s", 1) for n, text in [*GOOD, *BAD]], SCHEMA).repartition(3)


def test_only_equal_rows_share_a_number(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "a"), (None, "c"), (2, "a"), (None, None)]
    found = with_row_ids(spark.createDataFrame(rows, "doc long, text string")).collect()
    by_row = {(r.doc, r.text): r.row_id for r in found}
    assert len(found) == len(rows) and len(set(by_row.values())) == len(by_row) == 6
    assert by_row[2, "a"] == 2 and 1 in (by_row[1, "a"], by_row[1, "b"]) and by_row[None, "c"] >= LATE


def test_each_row_gets_its_own_verdict(spark, docs):
    kept = corpus_pipeline.quality_rules(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, GOOD))
    assert line_quality.judge_documents(docs).count() == len(GOOD) + len(BAD)
    foreign = spark.createDataFrame([(None, "Ж" * 300, None, "s", 1), (1, "Ж" * 300, None, "s", 1)], SCHEMA)
    kept = corpus_pipeline.language_id(spark, docs.union(foreign), "").select("doc_id", "text").collect()
    assert {tuple(r) for r in kept} >= set(GOOD) and not {r.text for r in kept} & {None, "Ж" * 300}


def test_a_passage_stays_in_one_of_the_texts_of_an_id(docs):
    found = repeats.cut_repeats(docs).collect()
    assert len(found) == len(GOOD) + len(BAD)
    removed = [r.n_removed for r in found if r.n_removed and "same words" not in r.kept]
    assert sum(SHARED in (r.kept or "") for r in found) == 1
    assert len(removed) == 1 and removed[0] >= len(SHARED)


def test_token_ids_of_rows_without_an_id_cost_no_more(spark, docs):
    coder = text_coder(tokenizer_json())
    found = chunk_reuse.encode_documents(docs, tokenizer_json()).collect()
    assert sorted(bytes(r.ids) for r in found) == sorted(coder.encode(text or "") for _, text in [*GOOD, *BAD])
    base, seconds = prose(2000), []
    for named in (True, False):
        rows = [(n if named else None, f"{base} {n}") for n in range(600)]
        start = time.monotonic()
        chunk_reuse.encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_json()).drop("ids").collect()
        seconds.append(time.monotonic() - start)
    assert seconds[1] < 3 * seconds[0] + 2


def test_vectors_that_share_an_id_stay_apart(spark):
    rows = [(5, [1.0, 0.0]), (5, [0.0, 1.0]), (7, [0.0, 1.0]), (None, [1.0, 0.01]), (8, [-1.0, 0.0])]
    found = near_vectors.group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links) for r in found) == [(0, 1), (5, 1), (5, 1), (7, 1), (8, 0)]


def test_all_stages_in_a_row(spark, docs, tmp_path):
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.cache()
    assert docs.agg(F.sum("length")).first()[0] > 500
