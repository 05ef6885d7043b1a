"""Removal of long passages that occur earlier in the corpus, with a logarithmic family of sparse suffix arrays.

A passage is a string of 100 bytes. Each one is filed under one suffix that
starts inside it: that whose first 32 bytes have the smallest hash. Equal
passages pick equal suffixes, so a suffix array needs about one suffix in 35
bytes. Consecutive passages with the same suffix form a run; the run's digest
covers all its bytes. An entry is ``a`` (digest of the suffix's first bytes),
``b`` (digest of the run), ``doc`` and ``place``: the first passage's byte and,
in 7 bits each, the number of further passages and the distance to the suffix.
Arrays are kept in order of ``a, b, doc, place``, so equal suffixes lie side by
side with the earliest first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.blocks import text_blocks
from quarry.llm.rolling import mix, power, rolling_digests
from quarry.llm.row_ids import with_row_ids
from quarry.sources.tables import fresh_dir, table_path, write_table

PASSAGE = 100
PREFIX = 32
#: The share of documents in each batch. The first two make levels of equal size, which merge; since they
#: are small, little is written again. All others are searched for in the merged level.
BATCHES = (1 / 8, 1 / 8, 3 / 4)
#: Digests and places take over a hundred bytes of memory per byte of a block.
BLOCK_BYTES = 1 << 20

SCHEMA = "kind int, a long, b long, doc long, place long"
#: Kinds of rows: an entry; a removed stretch (from byte ``a`` up to ``b``); an entry whose suffix begins
#: several runs; an entry of an array that is only searched.
ENTRY, STRETCH, OPEN, SEARCHED = 0, 1, 2, 3


def _digests(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rolling digests of the 32 and of the 100 bytes from each position on, by doubling."""
    by_length = rolling_digests(data, 64)
    n = len(data) - PASSAGE + 1
    passages = by_length[64][:n] * power(36) + by_length[32][64 : 64 + n] * power(4) + by_length[4][96 : 96 + n]
    return by_length[PREFIX], passages


def _place(first: np.ndarray, more: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    return first << 14 | more << 7 | suffix


def _unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 14, place >> 7 & 127, place & 127


def _runs(data: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
    """``a, b``, first byte, further passages and distance to the suffix of each run of passages that share a suffix, within one document each."""
    if len(data) < PASSAGE:
        return (np.zeros(0, np.int64),) * 5
    prefixes, passages = _digests(data)
    lowest = (mix(prefixes) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(prefixes), dtype=np.uint64)
    for n in (1, 2, 4, 8, 16, 32):
        lowest = np.minimum(lowest[:-n], lowest[n:])
    lowest = np.minimum(lowest[: len(passages)], lowest[PASSAGE - PREFIX + 1 - 64 :][: len(passages)])
    suffix = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    at = np.flatnonzero(owner[: len(passages)] == owner[PASSAGE - 1 :])
    if not len(at):
        return (np.zeros(0, np.int64),) * 5
    begins = np.flatnonzero((np.diff(suffix[at], prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
    first, last = at[begins], at[np.append(begins[1:], len(at)) - 1]
    shape = ((last - first) * 128 + suffix[first] - first).astype(np.uint64)
    run = mix(passages[first] ^ mix(passages[last] + mix(shape + np.uint64(1))))
    return prefixes[suffix[first]].view(np.int64), run.view(np.int64), first, last - first, suffix[first] - first


def _joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, the number of each byte's text, and where each text begins."""
    held = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    sizes = np.array([len(h) for h in held], dtype=np.int64)
    return np.frombuffer(b"".join(held), np.uint8), np.repeat(np.arange(len(held)), sizes), np.cumsum(sizes) - sizes


def _rows(kind: int, *columns: np.ndarray) -> pa.RecordBatch:
    kinds = pa.array(np.full(len(columns[0]), kind, np.int32))
    return pa.RecordBatch.from_arrays([kinds, *(pa.array(c.astype(np.int64)) for c in columns)], ["kind", "a", "b", "doc", "place"])


def _stretches(doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """The bytes covered by runs, with overlapping runs of a document in one row."""
    order = np.lexsort((place, doc))
    doc, (begin, more, _) = doc[order], _unpacked(place[order])
    end = begin + more + PASSAGE
    starts = np.flatnonzero((np.diff(doc, prepend=-1 - abs(doc[:1].sum())) != 0) | (begin > np.concatenate(([0], end[:-1]))))
    ends = np.maximum.reduceat(end, starts) if len(starts) else end[:0]
    return _rows(STRETCH, begin[starts], ends, doc[starts], begin[starts])


def _suffix_array(a: np.ndarray, b: np.ndarray, doc: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sorted array of one block: first places as entries, later ones as stretches to remove.

    However common a run is, each block passes on one entry of it.
    """
    order = np.lexsort((place, doc, b, a))
    a, b, doc, place = a[order], b[order], doc[order], place[order]
    fresh = np.ones(len(a), dtype=bool)
    fresh[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    yield _rows(ENTRY, a[fresh], b[fresh], doc[fresh], place[fresh])
    # Equal rows given twice are one document, so the same place isn't a repeat of itself.
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(a)), 0))
    again = (doc != doc[first]) | (place != place[first])
    if again.any():
        yield _stretches(doc[again], place[again])


def suffix_arrays(docs: DataFrame) -> DataFrame:
    """Suffix arrays of blocks of ``docs`` (``doc``, ``text``)."""

    def run(batches):
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            ids = np.asarray(block.column("doc"))
            data, owner, begins = _joined(block.column("text").to_pylist())
            a, b, first, more, suffix = _runs(data, owner)
            which = owner[first] if len(first) else first
            yield from _suffix_array(a, b, ids[which], _place(first - begins[which], more, suffix))

    return docs.mapInArrow(run, SCHEMA)


def merge_scan(arrays: DataFrame, keep: bool) -> DataFrame:
    """Walk through all arrays in common order and tell first runs from repeated ones.

    Gives stretches for runs that lie behind an equal one, ``OPEN`` rows for the
    first place of runs whose suffix also begins other runs (these may still
    share some of their passages), and with ``keep`` the merged array.
    """

    def run(batches):
        last, held, linked = None, None, False
        for batch in batches:
            kind, *columns = (np.asarray(c) for c in batch.columns)
            through = kind == STRETCH
            if through.any():
                yield _rows(STRETCH, *(c[through] for c in columns))
            entries = [c[~through] for c in (*columns, kind)]
            if not len(entries[0]):
                continue
            if last is not None:
                entries = [np.concatenate(([x], c)) for x, c in zip(last, entries, strict=True)]
            a, b, doc, place, _ = entries
            fresh = np.ones(len(a), dtype=bool)
            fresh[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            first = np.maximum.accumulate(np.where(fresh, np.arange(len(a)), 0))
            again = (doc != doc[first]) | (place != place[first])
            if again.any():
                yield _stretches(doc[again], place[again])
            # The first place of the run that the batch ends in is carried over to the next batch.
            last = tuple(c[first[-1]] for c in entries)
            if held is not None:
                fresh[0] = False
            *heads, kinds = (c[fresh] for c in entries)
            if keep:
                yield _rows(ENTRY, *(c[kinds == ENTRY] for c in heads))
            if held is not None:
                heads = [np.concatenate(([x], c)) for x, c in zip(held, heads, strict=True)]
            same = heads[0][1:] == heads[0][:-1]
            open_ends = np.concatenate(([linked], same)) | np.concatenate((same, [False]))
            if open_ends[:-1].any():
                yield _rows(OPEN, *(c[:-1][open_ends[:-1]] for c in heads))
            held, linked = tuple(c[-1] for c in heads), bool(open_ends[-1])
        if linked:
            yield _rows(OPEN, *(np.array([x]) for x in held))

    # Stretches only pass through, so they are dealt out by document and not by suffix.
    key = F.when(F.col("kind") == STRETCH, F.xxhash64("doc", "place")).otherwise(F.col("a"))
    return arrays.repartition(key).sortWithinPartitions("a", "b", "doc", "place").mapInArrow(run, SCHEMA)


@dataclass
class Level:
    """A suffix array over the documents of ``batches`` consecutive batches."""

    batches: int
    array: DataFrame


class SuffixIndex:
    """Suffix arrays of all earlier documents, at most one per power of two of batches.

    A new batch is scanned against all levels at once. In the same pass it
    merges with the levels as large as itself, then as large as the result, and
    so on, so each entry is rewritten a number of times that grows with the
    logarithm of the number of batches. Batches come in order of document id.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.levels: list[Level] = []

    def add(self, docs: DataFrame, keep: bool = True) -> DataFrame:
        """Scan ``docs`` (``doc``, ``text``) and return stretches and open ends; without ``keep`` the index stays as it is."""
        merged, rest = 1, list(self.levels)
        while keep and rest and rest[-1].batches == merged:
            merged += rest.pop().batches
        arrays = suffix_arrays(docs)
        for place, level in enumerate(self.levels):
            searched = level.array.withColumn("kind", F.lit(SEARCHED)) if place < len(rest) else level.array
            arrays = arrays.union(searched)
        found = write_table(merge_scan(arrays, keep), fresh_dir(self.spark, "suffix_level"), ["kind"])
        if keep:
            self.levels = [*rest, Level(merged, found.filter(F.col("kind") == ENTRY))]
        return found.filter(F.col("kind") != ENTRY)


def _with_places(docs: DataFrame, places: DataFrame, look) -> DataFrame:
    """Rows that ``look`` makes of the documents that have ``places`` (``doc``, ``place``).

    It gets the bytes of a block, and per place its document, the byte where
    that begins, and the place.
    """

    def run(batches):
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            data, _, begins = _joined(block.column("text").to_pylist())
            if len(data) >= PASSAGE:
                held = block.column("places")
                which = np.repeat(np.arange(block.num_rows), np.diff(np.asarray(held.offsets)))
                yield from look(data, np.asarray(block.column("doc"))[which], begins[which], np.asarray(held.flatten()))

    wanted = places.groupBy(F.col("doc").alias("open_doc")).agg(F.collect_set("place").alias("places"))
    return docs.join(wanted, F.col("doc") == F.col("open_doc")).select(*docs.columns, "places").mapInArrow(run, SCHEMA)


#: Passages of a run whose distances to the suffix lie this close together are looked up by what they have in common.
PART = 18


def _parts(data: np.ndarray, doc: np.ndarray, begin: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Up to four parts of each run with the digest of the 83 bytes that all passages of the part hold.

    Passages of a part whose digest is unique can't be repeated.
    """
    by_length, (first, more, suffix) = rolling_digests(data, 64), _unpacked(place)
    for nearest in range(0, PASSAGE - PREFIX + 1, PART):
        low, high = np.maximum(nearest, suffix - more), np.minimum(nearest + PART - 1, suffix)
        held = low <= high
        at = (begin + first + suffix - nearest)[held]
        common = by_length[64][at] * power(19) + by_length[16][at + 64] * power(3) + by_length[2][at + 80] * power(1)
        common += by_length[1][at + 82]
        part = _place(first + suffix - high, high - low, 0 * low)[held]
        yield _rows(OPEN, common.view(np.int64), part, doc[held], part)


def _passages(data: np.ndarray, doc: np.ndarray, begin: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
    """An entry for each single passage of the runs."""
    first, more, _ = _unpacked(place)
    count = more + 1
    at = np.repeat(begin + first - np.cumsum(count) + count, count) + np.arange(count.sum())
    prefixes, passages = _digests(data)
    second = mix(prefixes[at] + mix(prefixes[at + PASSAGE - PREFIX]))
    single = _place(at - np.repeat(begin, count), 0 * at, 0 * at)
    yield from _suffix_array(passages[at].view(np.int64), second.view(np.int64), np.repeat(doc, count), single)


def _open_passages(docs: DataFrame, ends: DataFrame) -> DataFrame:
    """Stretches for single passages that lie in different runs of the same suffix."""
    parts = _with_places(docs, ends, _parts)
    shared = parts.groupBy("a").agg(F.count("*").alias("found")).filter("found > 1")
    passages = _with_places(docs, parts.join(shared, "a", "left_semi"), _passages)
    return merge_scan(passages, keep=False).filter(F.col("kind") == STRETCH)


def repeated_stretches(docs: DataFrame, batches: Sequence[float] = BATCHES) -> DataFrame:
    """``doc, stretches`` of the documents (``doc``, ``text``) that repeat a passage which starts earlier."""
    known = docs.select("doc", "text")
    cuts = known.approxQuantile("doc", [*accumulate(batches)][:-1], 0.01) if len(batches) > 1 else []
    index, found = SuffixIndex(docs.sparkSession), []
    edges = [None, *sorted(set(cuts)), None]
    for number, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        part = known if low is None else known.filter(F.col("doc") > int(low))
        part = part if high is None else part.filter(F.col("doc") <= int(high))
        found.append(index.add(part, keep=number < len(edges) - 2))
    all_found = found[0]
    for more in found[1:]:
        all_found = all_found.union(more)
    ends = all_found.filter(F.col("kind") == OPEN)
    stretches = all_found.filter(F.col("kind") == STRETCH).union(_open_passages(docs, ends))
    pairs = F.collect_list(F.struct(F.col("a").alias("begin"), F.col("b").alias("end")))
    return stretches.groupBy("doc").agg(pairs.alias("stretches"))


def _merged(stretches: list[dict] | None) -> list[tuple[int, int]]:
    runs: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in stretches or []):
        if runs and begin <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((begin, end))
    return runs


def cut_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", batches: Sequence[float] = BATCHES, carry: list[str] | None = None
) -> DataFrame:
    """Every document without the bytes of passages that start earlier in the corpus.

    A string of 100 bytes is removed where it also starts in a document with a
    smaller id or earlier in the same one, as the texts were given. Returns
    ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` per row: the digest
    is that of the remaining bytes, ``kept`` their text without characters of
    which only some bytes are left. The columns named in ``carry`` come along in
    a struct ``rest``. Null texts count as empty and stay null. Equal rows count
    as one document. Rows without an id, and all but one of the different texts
    that share one, come after all other documents.
    """

    def run(rows):
        for block in text_blocks(rows, "text", BLOCK_BYTES):
            out = []
            for doc, content, found in zip(*(block.column(c).to_pylist() for c in ("doc_id", "text", "stretches")), strict=True):
                data, spans = (content or "").encode("utf-8", "surrogatepass"), _merged(found)
                cuts = [0, *(x for span in spans for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))
                left = None if content is None else kept.decode("utf-8", "ignore")
                out.append((doc, len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), left))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, *(block.column(c) for c in carried)], [*names, *carried])

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    types = [pa.int64()] * 4 + [pa.string(), pa.string()]
    carried = ["rest"] if carry else []
    # The same columns in the same form feed each join, so that the texts are shuffled once.
    named = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(text).cast("string").alias("text"),
        *(F.struct(*(carry or [])).alias(name) for name in carried),
    )
    rows = with_row_ids(named, "doc_id").withColumnRenamed("row_id", "doc")
    found = repeated_stretches(rows, batches).withColumnRenamed("doc", "found_doc")
    marked = rows.join(found, F.col("doc") == F.col("found_doc"), "left").select(*rows.columns, "stretches")
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
    return marked.mapInArrow(run, StructType([*schema.fields, *(rows.schema[name] for name in carried)]))


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with all their columns and without repeated passages; those with nothing left are dropped."""
    cut = cut_repeats(docs, doc_id, text, carry=[name for name in docs.columns if name != text])
    left = cut.filter((F.col("n_removed") == 0) | (F.col("kept") != ""))
    return left.select(*(F.col("kept").alias(text) if name == text else F.col("rest")[name].alias(name) for name in docs.columns))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every row of ``documents`` without passages that occur earlier."""
    return cut_repeats(spark.read.parquet(table_path(data_dir, "documents"))).drop("kept")
