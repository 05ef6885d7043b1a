"""Near-duplicate documents by 64-bit similarity fingerprints and the binary Golay code."""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import text_blocks
from quarry.llm.components import connected_components
from quarry.sources.tables import cut_lineage, fresh_dir, table_path, write_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

#: Generator polynomial of the binary Golay code of length 23: x^11+x^9+x^7+x^6+x^5+x+1.
GENERATOR = 0b101011100011
#: The fingerprint as three segments, highest bits first; the last is shorter than a codeword.
SEGMENT_BITS = (23, 23, 18)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A text's fingerprint: bit i is set if it is set in over half of the shingle hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z, only ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` of every document; ``bits`` is the fingerprint as a signed 64-bit integer."""

    def run(batches):
        for block in text_blocks(batches, "text", 8 << 20):
            found = np.array([fingerprint(t, shingle_words) for t in block.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, bits long")


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of all values of each byte, and per remainder the error patterns of up to four bits.

    The code is perfect: each remainder has one pattern of at most three bits,
    listed first. Where that has three bits there are five more of four bits,
    else the rest of the row is -1.
    """
    single = [_remainder(1 << bit) for bit in range(23)]
    byte = np.zeros((3, 256), dtype=np.int64)
    for part in range(3):
        for value in range(256):
            for bit in range(8):
                if value >> bit & 1 and 8 * part + bit < 23:
                    byte[part, value] ^= single[8 * part + bit]
    patterns: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            left = 0
            for bit in bits:
                left ^= single[bit]
            patterns[left].append(sum(1 << bit for bit in bits))
    near = np.full((2048, 6), -1, dtype=np.int64)
    for left, found in enumerate(patterns):
        near[left, : len(found)] = found
    return byte, near


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords within four bits of each 23-bit word, the nearest first, -1 where there are fewer.

    If two words differ in at most one bit, the nearest codeword of either is
    among those near the other.
    """
    byte, near = _tables()
    left = byte[0, words & 255] ^ byte[1, words >> 8 & 255] ^ byte[2, words >> 16 & 255]
    errors = near[left]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def _keys(bits: np.ndarray, probe: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of fingerprints: one codeword per segment to be found by, all near ones to search with.

    Three differing bits leave either one segment equal and another with at
    most one difference, or exactly one difference in each. The first case
    gives a key of an equal segment and a codeword of another one; the second
    a codeword of the first segment and equal halves of the other two.
    """
    bits = bits.view(np.uint64)
    high, middle, low = ((bits >> np.uint64(s)).astype(np.int64) & m for s, m in ((41, 0x7FFFFF), (18, 0x7FFFFF), (0, 0x3FFFF)))
    parts = (high, middle, low)
    codes = [near_codewords(part)[:, : 6 if probe else 1] for part in parts]
    cases = [(parts[equal], codes[near]) for equal in range(3) for near in range(3) if equal != near]
    cases += [
        (half * 512 + third, codes[0])
        for half in (middle >> 11, middle & 0x7FF)
        for third in (low >> 9, low & 0x1FF)
    ]
    rows, keys = [], []
    for number, (equal, near) in enumerate(cases):
        row, column = np.nonzero(near >= 0)
        rows.append(row)
        keys.append((number << 44) | (equal[row] << 12) | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _with_keys(prints: DataFrame, probe: bool, name: str) -> DataFrame:
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                bits = np.asarray(batch.column(0).slice(at, 20_000), dtype=np.int64)
                rows, keys = _keys(bits, probe)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(bits[rows])], ["key", name])

    return prints.select("bits").mapInArrow(run, f"key long, {name} long")


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a, b`` of the distinct fingerprints ``bits`` that differ in at most ``max_distance`` (0 to 3) bits."""
    if not 0 <= max_distance <= 3:
        raise ValueError("the keys find differences of up to 3 bits")
    searched, found = _with_keys(prints, True, "a"), _with_keys(prints, False, "b")
    near = (F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return searched.join(found, (searched["key"] == found["key"]) & near).select("a", "b").distinct()


def group_by_fingerprint(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    id reachable over fingerprints at most ``max_distance`` bits apart. Equal
    fingerprints are searched once, whatever the number of copies. Null, empty
    and wordless texts have fingerprint 0 and are linked like any other;
    repeated rows are returned as often as they occur. Rows without an id get
    no component of their own and join that of their fingerprint.
    """
    marked = cut_lineage(fingerprints(docs, doc_id, text, shingle_words))
    groups = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    pairs = near_fingerprints(groups, max_distance)
    edges = (
        pairs.join(groups.select(F.col("bits").alias("a"), F.col("first").alias("first_a")), "a")
        .join(groups.select(F.col("bits").alias("b"), F.col("first").alias("first_b")), "b")
        .select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    )
    components = connected_components(edges)
    heads = groups.join(components, F.col("first") == F.col("node"), "left").select(
        "bits", F.coalesce("component_id", "first").alias("component_id")
    )
    return marked.join(heads, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies, with all its columns: that with the smallest id.

    Rows are told apart by a number of their own, so documents without an id
    and different texts with the same id stay as well. The numbers are written
    out with the documents, because they may differ when worked out again.
    """
    numbered = write_table(docs.withColumn("__row", F.monotonically_increasing_id()), fresh_dir(docs.sparkSession, "numbered_documents"))
    groups = group_by_fingerprint(numbered, "__row", text).select(F.col("doc_id").alias("__row"), "component_id")
    rank = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col("__row").alias("row"))
    first = groups.join(numbered.select("__row", rank.alias("rank")), "__row").groupBy("component_id").agg(F.min("rank").alias("rank"))
    return numbered.join(first.select(F.col("rank.row").alias("__row")), "__row", "left_semi").select(*docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every row of ``documents``."""
    return group_by_fingerprint(spark.read.parquet(table_path(data_dir, "documents")))
