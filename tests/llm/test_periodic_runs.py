"""Runs of a fixed period, against a search that tries every period at every word."""

import hashlib
import random

from quarry.llm.periodic_runs import collapse_runs, run_digests


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, len(words) // 4 + 1):
        begin = 0
        for end in range(period, len(words) + 1):
            if end < len(words) and words[end] == words[end - period]:
                continue
            length = end - begin
            shorter = any(words[begin : end - p] == words[begin + p : end] for p in range(1, period))
            if length >= max(6, 4 * period) and not shorter:
                runs.append((begin, length, period))
            begin = end - period + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def left(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {n for start, length, period in runs for n in range(start + period, start + length)}
    return " ".join(word for n, word in enumerate(words) if n not in dropped)


def made_up_text(rng: random.Random) -> str:
    """Words from a small stock, with stretches repeated up to nine times."""
    words, stock = [], rng.choice([1, 2, 3, 30])
    while len(words) < rng.choice([0, 4, 40, 400]):
        part = [f"w{rng.randrange(stock)}" for _ in range(rng.choice([1, 1, 2, 3, 5, 6, 18, 19, 57]))]
        words += part * rng.choice([1, 1, 3, 4, 5, 9])
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_finds_the_runs_of_a_plain_search(spark):
    rng = random.Random(3)
    texts = [made_up_text(rng) for _ in range(300)]
    rows = collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id].split()
        runs = every_run(words)
        assert [tuple(run) for run in row.runs] == runs
        assert (row.n_words, row.collapsed) == (len(words), left(words, runs))
    assert sum(len(row.runs) for row in rows) > 100


def test_a_run_ends_where_the_next_word_breaks_its_period(spark):
    text = "so a b c a b c a b c a b c a x"
    found = collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(run) for run in found.runs] == [(1, 13, 3)]
    assert found.collapsed == "so a b c x"
    short = collapse_runs(spark.createDataFrame([(1, "a a a a a b"), (2, "a b a b a b a")], "doc_id long, text string"))
    assert {len(row.runs) for row in short.collect()} == {0}


def test_digests_describe_the_longest_run_and_all_runs(spark):
    text = "x x x x x x y y y y y y y z"
    rows = [(1, text), (2, None), (3, ""), (3, "a\xa0a b")]
    found = run_digests(collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")))
    by_text = {row.collapsed_sha256: row for row in found.collect()}
    sha = lambda value: hashlib.sha256(value.encode()).hexdigest()
    first = by_text[sha("x y z")]
    assert first[:6] == (1, 2, 6, 7, 1, 7000)
    assert first.runs_sha256 == sha("0,6,1\n6,7,1\n")
    assert by_text[sha("")][1:6] == (0, None, None, None, None)
    assert sha("a\xa0a b") in by_text and found.count() == 4


def test_extra_columns_and_empty_tables(spark):
    rows = spark.createDataFrame([("n", 7, "a a a a a a", "x")], "n_words string, id int, body string, runs string")
    assert collapse_runs(rows, "id", "body").first().collapsed == "a"
    assert collapse_runs(rows.limit(0), "id", "body").count() == 0


def test_a_long_text_of_one_word(spark):
    text = "word " * 2_000_000
    found = collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(run) for run in found.runs] == [(0, 2_000_000, 1)] and found.collapsed == "word"
