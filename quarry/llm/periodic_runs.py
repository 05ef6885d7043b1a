"""Stretches of a text that go on repeating with a fixed period, found by seeds that are extended along diagonals.

Two equal places of a text lie on the diagonal of their distance, the lag. A
run of period ``q`` that is at least four periods long equals itself on
diagonal ``q`` over three periods, so it holds equal sequences of any size up to
``3 * q`` words at that distance. Sizes grow by about three from band to band:
a size is the overlap guaranteed to the shortest period of its band, and no
shorter than the longest one. The next place with an equal sequence is then
exactly one period away, so a word begins one seed per band, however often its
sequence occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import text_blocks
from quarry.llm.rolling import mix

#: A run has at least this many periods and words.
PERIODS, WORDS = 4, 6
#: Words and their numbers take about twenty times the bytes of a block.
BLOCK_BYTES = 4 << 20

RUNS = "array<struct<start: long, length: long, period: long>>"


class _Numbers(dict):
    """A number for each different word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _longer(digests: np.ndarray, size: int, wanted: int) -> np.ndarray:
    """Digests of ``wanted`` words from each place on, from those of ``size`` words, by overlapping two at a time."""
    while size < wanted:
        shift = min(size, wanted - size)
        digests, size = mix(mix(digests[:-shift]) + digests[shift:]), size + shift
    return digests


def seeds(digests: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places followed by the next equal digest ``least`` to ``most`` places on, in order, and these lags."""
    order = np.argsort(digests, kind="stable")
    lags = np.diff(order)
    found = (digests[order[1:]] == digests[order[:-1]]) & (lags >= least) & (lags <= most)
    places, lags = order[:-1][found], lags[found]
    ascending = np.argsort(places)
    return places[ascending], lags[ascending]


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """With how many equal values two stretches begin; looks no further than twice that."""
    at, step, end = 0, 64, min(len(left), len(right))
    while at < end:
        differs = left[at : min(at + step, end)] != right[at : min(at + step, end)]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, 2 * step
    return end


def find_runs(words: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs in texts of numbered words, by start and period.

    The texts, of ``sizes`` words, lie one behind the other, the longest first,
    each followed by a number found nowhere else. Long periods are then only
    looked for in the front part, in texts with room for them.
    """
    runs, covered = [], {}
    digests, size, least = mix(words.astype(np.uint64) + np.uint64(1)), 1, 1
    while True:
        roomy = sizes[sizes >= max(WORDS, PERIODS * least)]
        if not len(roomy):
            break
        overlap = max(WORDS - least, (PERIODS - 1) * least)
        digests, size = _longer(digests[: roomy.sum() + len(roomy)], size, overlap), overlap
        for place, lag in zip(*(found.tolist() for found in seeds(digests, least, overlap)), strict=True):
            if place < covered.get(lag, 0):
                continue
            after = _agreement(words[place:], words[place + lag :])
            before = _agreement(words[:place][::-1], words[: place + lag][::-1])
            covered[lag] = place + after
            length = before + after + lag
            if length >= max(WORDS, PERIODS * lag):
                runs.append((place - before, length, lag))
        least = overlap + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapsed(texts: list[bytes | None]) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """Number of words, runs, and the words left of each text, whose words are numbered together."""
    numbers, split = _Numbers(), [(text or b"").split() for text in texts]
    sizes = np.array([len(words) for words in split])
    order = np.argsort(-sizes, kind="stable")
    begins = np.cumsum(sizes[order] + 1) - sizes[order] - 1
    words = np.full(sizes.sum() + len(sizes), -2) - np.arange(sizes.sum() + len(sizes))
    for place, begin in zip(order.tolist(), begins.tolist(), strict=True):
        words[begin : begin + sizes[place]] = [numbers[word] for word in split[place]]
    found: dict[int, list[tuple[int, int, int]]] = {}
    for start, length, period in find_runs(words, sizes[order]):
        rank = np.searchsorted(begins, start, "right") - 1
        found.setdefault(int(order[rank]), []).append((start - int(begins[rank]), length, period))
    for place, kept in enumerate(split):
        if place in found:
            keep = np.ones(len(kept), dtype=bool)
            for start, length, period in found[place]:
                keep[start + period : start + length] = False
            kept = [kept[n] for n in np.flatnonzero(keep).tolist()]
        yield int(sizes[place]), found.get(place, []), b" ".join(kept)


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every row.

    Words are what white space of ASCII parts. A run is a stretch of at least
    six words and four periods with a smallest period (words that far apart are
    equal) which no neighbouring word continues. ``collapsed`` holds the words
    that lie behind the first period of no run, joined by one space. Null and
    empty texts have no words and collapse to an empty text. Rows are judged one
    by one, so repeated rows and ids are returned as often as they occur.
    """

    def run(batches):
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            counts, runs, left = zip(*_collapsed(block.column("text").to_pylist()), strict=True)
            flat = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3)
            ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            held = pa.StructArray.from_arrays([pa.array(column) for column in flat.T], ["start", "length", "period"])
            columns = [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(ends, held), pa.array(left, pa.binary()).view(pa.string())]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *columns], ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the words left.

    Of equally long runs the first counts, then the one with the smallest period.
    """

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))

    def rank(run: Column) -> Column:
        return F.struct(run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter"))

    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return collapsed.withColumn("longest", F.array_max(F.transform("runs", rank))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
