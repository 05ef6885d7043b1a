"""Token ids of all documents, with passages that documents share encoded once."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import text_blocks
from quarry.llm.rolling import mix, rolling_digests
from quarry.llm.row_ids import with_row_ids
from quarry.llm.tokens import text_coder, tokenizer_json
from quarry.sources.tables import fresh_dir, table_path, write_table

#: A chunk ends where the hash of the next 32 bytes has this many zero bits, so after about 1,000 bytes.
CHUNK_BITS = 10
HASHED_BYTES = 32
BLOCK_BYTES = 4 << 20

Chunk = tuple[int, int, bytes]


def chunks(data: bytes) -> list[Chunk]:
    """Begin, end and digest of the reusable part of each content-defined chunk of a text.

    Equal passages are cut alike wherever they stand. Tokens may reach over a
    cut, but never over a place where white space follows a visible ASCII
    character. A chunk's reusable part lies between its first and last such
    places; its ids are then the same in every text. What is left around the
    cuts is encoded anew in each text.
    """
    if len(data) <= HASHED_BYTES:
        return []
    values = np.frombuffer(data, np.uint8)
    hashes = mix(rolling_digests(values, HASHED_BYTES)[HASHED_BYTES])
    cuts = np.concatenate(([0], np.flatnonzero(hashes >> np.uint64(64 - CHUNK_BITS) == 0), [len(data)]))
    visible = (values[:-1] > 32) & (values[:-1] < 127)
    safe = 1 + np.flatnonzero(visible & ((values[1:] == 32) | (values[1:] == 10)))
    if not len(safe):
        return []
    begins = np.searchsorted(safe, cuts[:-1], "right")
    ends = np.searchsorted(safe, cuts[1:], "left") - 1
    spans = [(int(safe[a]), int(safe[b])) for a, b in zip(begins, ends, strict=True) if a < b]
    return [(a, b, xxhash.xxh3_128_digest(data[a:b])) for a, b in spans]


def _encoded(text: str, known: dict[bytes, bytes], definition: str) -> bytes:
    """Ids of a text, with those of ``known`` chunks put in and all between them encoded in one go each."""
    coder = text_coder(definition)
    if not known:
        return coder.encode(text)
    data, out, at = text.encode(), [], 0
    for begin, end, digest in chunks(data):
        if digest in known:
            out += [coder.encode(data[at:begin].decode()), known[digest]]
            at = end
    return b"".join([*out, coder.encode(data[at:].decode())])


def _compressed(ids: bytes) -> bytes:
    """Ids with the low halves of all before the high ones, which are mostly zero and then take no space."""
    return zlib.compress(np.frombuffer(ids, "<u2").reshape(-1, 2).T.tobytes())


def _restored(packed: bytes) -> bytes:
    return np.frombuffer(zlib.decompress(packed), "<u2").reshape(2, -1).T.tobytes()


def _shared_chunks(docs: DataFrame, definition: str) -> DataFrame:
    """``doc, known``: digest and compressed ids of each chunk of a document that occurs more than once."""

    def find(batches):
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            rows = zip(block.column("doc").to_pylist(), block.column("text").to_pylist(), strict=True)
            found = [
                (digest, doc, times)
                for doc, text in rows
                for digest, times in Counter(digest for *_, digest in chunks((text or "").encode())).items()
            ]
            digests, ids, times = zip(*found, strict=True) if found else ((), (), ())
            columns = [pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(times, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "doc", "times"])

    def encode(batches):
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            coder, out = text_coder(definition), {}
            for text, wanted in zip(block.column("text").to_pylist(), block.column("wanted").to_pylist(), strict=True):
                data, wanted = (text or "").encode(), set(wanted)
                out |= {d: _compressed(coder.encode(data[a:b].decode())) for a, b, d in chunks(data) if d in wanted and d not in out}
            yield pa.RecordBatch.from_arrays([pa.array(list(out), pa.binary()), pa.array(list(out.values()), pa.binary())], ["digest", "ids"])

    held = write_table(docs.mapInArrow(find, "digest binary, doc long, times long"), fresh_dir(docs.sparkSession, "chunks"))
    shared = held.groupBy("digest").agg(F.sum("times").alias("found"), F.min("doc").alias("owner")).filter("found > 1")
    wanted = shared.groupBy("owner").agg(F.collect_list("digest").alias("wanted"))
    # All columns come along, so that this join and the last one share a single shuffle of the texts.
    owners = docs.join(wanted, F.col("doc") == F.col("owner")).select(*docs.columns, "wanted")
    encoded = owners.mapInArrow(encode, "digest binary, ids binary").dropDuplicates(["digest"])
    return held.join(encoded, "digest").groupBy("doc").agg(F.collect_set(F.struct("digest", "ids")).alias("known"))


def encode_documents(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text they stand for.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256, ids`` per row;
    ``ids`` are little-endian unsigned 32-bit integers, equal to those of the
    tokenizers library for the tokenizer ``definition``. Null texts count as
    empty. Repeated rows, rows without an id and different texts that share one
    are encoded like any other.
    """

    def run(batches):
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            out = []
            for doc, content, known in zip(*(block.column(c).to_pylist() for c in ("doc_id", "text", "known")), strict=True):
                ids = _encoded(content or "", {k["digest"]: _restored(k["ids"]) for k in known or []}, definition)
                decoded = text_coder(definition).decode(ids).encode()
                out.append((doc, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest(), ids))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    # The same columns in the same form feed each join, so that the texts are shuffled once.
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    rows = with_row_ids(named, "doc_id").withColumnRenamed("row_id", "doc")
    shared = _shared_chunks(rows, definition).withColumnRenamed("doc", "known_doc")
    joined = rows.join(shared, F.col("doc") == F.col("known_doc"), "left").select("doc_id", "text", "known")
    return joined.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of the token ids of every row of ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return encode_documents(docs, tokenizer_json()).drop("ids")
