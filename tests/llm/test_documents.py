"""Document operators on small made-up texts, against plain Python versions of what they compute."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import chunk_reuse, language, line_quality, packing, repeats, simhash
from quarry.llm.tokens import tokenizer_json

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, gone string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 9))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=words))


BASE = prose(300)
TEXTS = [
    BASE, BASE, BASE.replace(WORDS[3], "other", 1), "start " + BASE[100:900] + " end", None, "", " \n\t ", "a" * 700, "é" * 300,
    "one two", "x <|endoftext|>  y\r\n z", prose(4000), "\n".join(["same line of words here"] * 30), *(prose(60) for _ in range(12)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "en" if n % 2 else None, "s", 1, False, "x") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeated_passages_equal_a_search_for_every_string(docs):
    seen, expected = set(), {}
    for n, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        left = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[n] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest(), text and left.decode("utf-8", "ignore"))
    for batches in ((1.0,), (0.25,) * 4, repeats.BATCHES):
        assert {r[0]: tuple(r[1:]) for r in repeats.cut_repeats(docs, batches=batches).collect()} == expected


def test_counts_of_words_and_repeats(docs):
    for row in line_quality.judge_documents(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = defaultdict(list)
        for at in range(len(words) - 7):
            places[tuple(words[at : at + 8])].append(at)
        repeated = {at + k for found in places.values() if len(found) > 1 for at in found for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == expected


def test_lines_common_to_a_host_are_removed(spark):
    rows = [(n, f"{prose(40)}\nAccept all our cookies", None, "h", 1, None, None) for n in range(30)]
    rows.append((99, "\n".join(["Accept all our cookies"] * 8), None, "h", 1, None, None))
    many = spark.createDataFrame(rows, SCHEMA)
    verdicts = {r.doc_id: r for r in line_quality.judge_documents(many, max_documents=10).collect()}
    assert not verdicts[99].kept and all(verdicts[n].kept and verdicts[n].share_left < 1 for n in range(30))


def test_small_hosts_are_cleaned_too(spark):
    rows = [(n, f"{prose(40)}\nAccept all our cookies" + "\nSeen by chance" * (n < 4), None, "h", 1, None, None) for n in range(30)]
    cleaned = line_quality.keep_good_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in cleaned} == {n: text.replace("\nAccept all our cookies", "") for n, text, *_ in rows}


def test_pages_of_mostly_shared_lines_count_one_by_one(spark):
    shared = "\n".join(prose(12) for _ in range(10))
    rows = [(n, f"{shared}\n{prose(5)}", None, "h", 1, None, None) for n in range(120)]
    rows += [(n, prose(40), None, "h", 1, None, None) for n in range(120, 200)]
    copies = [(n, BASE, None, "copied", 1, None, None) for n in range(200, 400)]
    kept = {r.doc_id: r.kept for r in line_quality.judge_documents(spark.createDataFrame(rows + copies, SCHEMA)).collect()}
    assert [n for n in sorted(kept) if not kept[n]] == list(range(120))


def test_tokens_and_packing_are_exact(docs):
    plain = Tokenizer.from_str(tokenizer_json())
    ids = [np.array(plain.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in TEXTS]
    found = chunk_reuse.encode_documents(docs, tokenizer_json()).collect()
    assert {r.doc_id: bytes(r.ids) for r in found} == dict(enumerate(ids))
    assert all(r.decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest() for r in found)
    per_doc, per_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_json(), length=256).collect():
        piece = (ids[r.doc_id] + b"\1\0\0\0")[4 * r.start : 4 * (r.start + r.length)]
        assert zlib.crc32(piece) == r.ids_crc32 and len(piece) == 4 * r.length
        per_doc[r.doc_id].append((r.start, r.length))
        per_sequence[r.sequence_id].append((r.offset, r.length))
    for held in (per_doc, per_sequence):
        for pieces in held.values():
            pieces.sort()
            assert [start for start, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
    assert all(sum(n for _, n in pieces) == len(ids[d]) // 4 + 1 for d, pieces in per_doc.items())
    assert all(sum(n for _, n in pieces) <= 256 for pieces in per_sequence.values())


def test_codewords_meet_after_any_single_error():
    words = np.random.default_rng(1).integers(0, 1 << 23, 3000)
    near = simhash.near_codewords(words)
    for bit in range(23):
        other = simhash.near_codewords(words ^ (1 << bit))[:, :1]
        assert (near == other).any(axis=1).all()


def test_fingerprints_within_three_bits_are_found(spark):
    rng = np.random.default_rng(2)
    prints = rng.integers(-(1 << 63), 1 << 63, 300)
    near = [int(p) ^ int(sum(1 << int(b) for b in rng.choice(63, k, replace=False))) for p, k in zip(prints, [1, 2, 3, 4] * 75, strict=True)]
    every = sorted({*map(int, prints), *near})
    found = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in every], "bits long")).collect()
    close = {(a, b) for a in every for b in every if a > b and bin((a ^ b) & (2**64 - 1)).count("1") <= 3}
    assert {(r.a, r.b) for r in found} == close and len(close) >= 200


def test_copies_share_a_group(docs):
    groups = {r.doc_id: r for r in simhash.group_by_fingerprint(docs).collect()}
    assert groups[1].component_id == 0 and groups[5].component_id == 4
    assert groups[4].fingerprint == "0" * 16 and groups[11].component_id == 11


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    first, second, third = prose(80), prose(80), prose(80)
    rows = [(None, first), (None, first), (None, second), (7, third), (7, BASE), (3, BASE), (None, BASE)]
    left = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted([(0, first), (0, second), (7, third), (3, BASE)])


def test_languages_are_told_apart(spark):
    forms = {"aa": ["tak", "mok", "rikat"], "bb": ["élu", "vaine", "soué"]}
    rows = [(n, " ".join(RANDOM.choices(forms[k], k=30)), k) for n in range(60) for k in forms]
    models = language.learn_languages(spark.createDataFrame(rows[:80] + [(0, None, "aa"), (0, "x", None)], "doc_id long, text string, lang string"))
    test = spark.createDataFrame([(n, text) for n, (_, text, _) in enumerate(rows[80:])] + [(-1, None), (-2, "12 !?"), (-3, "Ж" * 200)], "doc_id long, text string")
    found = {r.doc_id: r for r in language.predict_languages(test, models).collect()}
    assert all(found[n].lang_pred == lang and found[n].accepted for n, (*_, lang) in enumerate(rows[80:]))
    assert found[-1].lang_pred == found[-2].lang_pred == "und" and not found[-3].accepted


def test_stages_keep_columns_and_stand_empty_and_repeated_rows(spark, docs):
    for given in (docs.limit(0), docs.union(docs).union(spark.createDataFrame([(None,) * 7], SCHEMA))):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, given, "").columns == given.columns
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, given, "").count()
    once = corpus_pipeline.near_copies(spark, docs.union(docs), "")
    assert once.filter(F.col("doc_id").isin(0, 1)).count() == 1
