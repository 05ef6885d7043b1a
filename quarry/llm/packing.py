"""Packing of documents into fixed-length training sequences as a cutting-stock problem."""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.blocks import text_blocks
from quarry.llm.tokens import text_coder, tokenizer_json
from quarry.sources.tables import fresh_dir, table_path, write_table

SEQUENCE = 2048
END_ID = 1
#: Piece lengths are rounded up to multiples of this for the plan, which wastes half of it per piece.
STEP = 16
#: The linear program ends once it is proven to lie this close to its optimum.
TOLERANCE = 1e-3
#: Rows that one task ranks at once.
RANKED_ROWS = 50_000
BLOCK_BYTES = 4 << 20


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The sizes, repeats allowed, that fit into ``room`` and are worth most, by dynamic programming."""
    value, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for used in range(1, room + 1):
        fitting = np.searchsorted(sizes, used, "right")
        value[used] = value[used - 1]
        if fitting:
            worths = value[used - sizes[:fitting]] + worth[:fitting]
            best = int(worths.argmax())
            if worths[best] > value[used]:
                value[used], choice[used] = worths[best], best
    pattern, used = np.zeros(len(sizes), dtype=np.int64), room
    while used > 0:
        if choice[used] < 0:
            used -= 1
        else:
            pattern[choice[used]] += 1
            used -= sizes[choice[used]]
    return float(value[room]), pattern


def cutting_patterns(demand: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """How often to use which pattern (size to count) so that all of ``demand`` is packed in few sequences.

    Column generation: the linear program over the patterns so far prices each
    size, and the best pattern at these prices joins until none improves the
    program. Its solution is rounded down; the few pieces left are packed
    largest first.
    """
    sizes = np.array(sorted(demand), dtype=np.int64)
    wanted = np.array([demand[s] for s in sizes], dtype=np.int64)
    patterns = np.diag(room // sizes)
    inverse, used = np.diag(1.0 / (room // sizes)), wanted / (room // sizes)
    bound = wanted @ sizes / room  # no plan needs fewer sequences than the tokens fill
    while len(sizes):
        prices = inverse.sum(axis=0)
        value, pattern = _best_pattern(sizes, prices, room)
        bound = max(bound, used.sum() / value)
        if used.sum() <= bound * (1 + TOLERANCE):
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.maximum(change, 1e-9), np.inf)
        leaving = int(ratio.argmin())
        used = np.maximum(used - ratio[leaving] * change, 0)
        used[leaving] = ratio[leaving] if np.isfinite(ratio[leaving]) else 0
        inverse[leaving] /= change[leaving]
        others = np.arange(len(sizes)) != leaving
        inverse[others] -= np.outer(change[others], inverse[leaving])
        patterns[:, leaving] = pattern
    times = np.floor(used + 1e-6).astype(np.int64)
    while len(sizes) and (over := patterns @ times - wanted).max() > 0:
        times[int(np.flatnonzero((patterns[int(over.argmax())] > 0) & (times > 0))[0])] -= 1
    left = wanted - patterns @ times if len(sizes) else wanted
    plan = [(int(n), {int(s): int(k) for s, k in zip(sizes, column, strict=True) if k}) for n, column in zip(times, patterns.T, strict=True) if n]
    return plan + [(n, dict(content)) for content, n in Counter(_largest_first(sizes, left, room)).items()]


def _largest_first(sizes: np.ndarray, left: np.ndarray, room: int) -> list[tuple[tuple[int, int], ...]]:
    """Patterns for single sequences, each filled with the largest pieces that still fit."""
    found, left = [], left.copy()
    while left.any():
        space, content = room, []
        for k in range(len(sizes) - 1, -1, -1):
            if count := min(int(left[k]), int(space // sizes[k])):
                content.append((int(sizes[k]), count))
                left[k] -= count
                space -= count * int(sizes[k])
        found.append(tuple(content))
    return found


@dataclass
class Slots:
    """Where the piece of some size and rank goes, in arrays ordered by size and first rank."""

    keys: list[int] = field(default_factory=list)
    firsts: list[tuple[int, int, int, int]] = field(default_factory=list)

    @classmethod
    def of(cls, plan: list[tuple[int, dict[int, int]]]) -> Slots:
        ranks, sequence, slots = Counter(), 0, cls()
        for times, content in plan:
            slot = 0
            for size, count in content.items():
                slots.keys.append(size << 48 | ranks[size])
                slots.firsts.append((ranks[size], count, sequence, slot))
                ranks[size] += count * times
                slot += count
            sequence += times
        order = np.argsort(slots.keys)
        slots.keys, slots.firsts = np.array(slots.keys)[order], np.array(slots.firsts).reshape(-1, 4)[order]
        return slots

    def place(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and slot in it."""
        first, count, sequence, slot = self.firsts[np.searchsorted(self.keys, size << 48 | rank, "right") - 1].T
        return sequence + (rank - first) // count, slot + (rank - first) % count


def cut_documents(docs: DataFrame, definition: str, doc_id: str, text: str, length: int, end_id: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``length`` and one shorter rest."""

    def run(batches):
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            coder, out, end = text_coder(definition), [], int(end_id).to_bytes(4, "little")
            for doc, content in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist(), strict=True):
                ids = coder.encode(content or "") + end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at : at + 4 * length]
                    out.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def pack_documents(
    docs: DataFrame,
    definition: str,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = SEQUENCE,
    end_id: int = END_ID,
) -> DataFrame:
    """Assign all tokens of all documents to sequences of at most ``length`` tokens with little padding.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Null and empty texts consist of ``end_id``
    alone. Repeated rows are packed as often as they occur. The driver sees
    only how many pieces there are of each length.
    """
    spark = docs.sparkSession
    pieces = write_table(cut_documents(docs, definition, doc_id, text, length, end_id), fresh_dir(spark, "pieces"))
    size = F.ceil(F.col("length") / STEP)
    share = F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 + pieces.count() // RANKED_ROWS))
    sized = pieces.withColumn("size", size).withColumn("share", share)
    counts = sized.groupBy("size", "share").agg(F.count("*").alias("found"))
    demand = {row["size"]: row["found"] for row in counts.groupBy("size").agg(F.sum("found").alias("found")).collect()}
    slots = spark.sparkContext.broadcast(Slots.of(cutting_patterns(demand, length // STEP)))

    before = F.sum("found").over(Window.partitionBy("size").orderBy("share")) - F.col("found")
    ranked = (
        sized.withColumn("rank", F.row_number().over(Window.partitionBy("size", "share").orderBy("doc_id", "start")) - 1)
        .join(counts.select("size", "share", before.alias("before")), ["size", "share"])
        .select(*pieces.columns, "size", (F.col("rank") + F.col("before")).alias("rank"))
    )

    names = pieces.columns

    def place(batches):
        for batch in batches:
            size, rank = (np.asarray(batch.column(c), dtype=np.int64) for c in ("size", "rank"))
            found = [pa.array(c) for c in slots.value.place(size, rank)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *found], [*names, "sequence_id", "slot"])

    placed = ranked.mapInArrow(place, ", ".join(f"{name} long" for name in [*names, "sequence_id", "slot"]))
    inside = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("offset", F.sum("length").over(inside) - F.col("length")).drop("slot")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every row of ``documents`` in sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_json())
