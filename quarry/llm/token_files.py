"""Token ids of a corpus in files that give any id, or any document's, without decoding what lies before it.

An id is cut into chunks of bits, the lowest first. Level 1 of a file holds the
first chunk of every id, level 2 the second chunk of those that have more, and
so on. A bitmap per level marks the ids that go on in the next one; how many do
so before a place is known from a directory with a count every 512 bits, so
the place in the next level takes two short reads. The widths of the chunks are
those that take the least room for the ids of the file.

Layout, in little-endian integers of 64 bits unless named otherwise: a magic
word, numbers of documents, ids and levels; width and number of chunks of each
level; per level its chunks, its bitmap and its directory (none of both for the
last one), each rounded up to whole bytes; ids of the documents; where each
document starts in this file, and the end of the last one.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.blocks import text_blocks
from quarry.llm.tokens import byte_letters, tokenizer_json
from quarry.sources.tables import fresh_dir, table_path, write_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

MAGIC = int.from_bytes(b"quarryTF", "little")
DIRECTORY_BITS = 512
#: A file is closed once it holds this many ids, and packed and read in parts of so many.
FILE_IDS, PART_IDS = 1 << 24, 1 << 20
BLOCK_BYTES = 4 << 20
#: Words whose ids a task remembers.
KNOWN_WORDS = 500_000

#: Stands for a missing document id.
NO_ID = -(1 << 63)


def chunk_widths(lengths: np.ndarray) -> list[int]:
    """The chunk widths, lowest first, that take the fewest bits; ``lengths[n]`` ids have ``n`` bits.

    A chunk costs its width and a bit of the bitmap for each id that reaches it.
    """
    longest = int(np.max(np.flatnonzero(lengths), initial=1))
    beyond = [int(lengths.sum()), *(int(lengths[n + 1 :].sum()) for n in range(1, longest))]
    best: list[tuple[int, list[int]]] = [(0, [])]
    for end in range(1, longest + 1):
        best.append(min((best[at][0] + (end - at + 1) * beyond[at], [*best[at][1], end - at]) for at in range(end)))
    return best[longest][1]


def _pack(values: np.ndarray, width: int) -> Iterator[bytes]:
    for at in range(0, len(values), PART_IDS):
        bits = values[at : at + PART_IDS, None] >> np.arange(width, dtype=values.dtype) & 1
        yield np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def _directory(more: np.ndarray) -> np.ndarray:
    """Marked ids before each stretch of ``DIRECTORY_BITS``."""
    counts = np.add.reduceat(more, np.arange(0, len(more), DIRECTORY_BITS), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
    return np.cumsum(counts) - counts


def file_parts(docs: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> Iterator[bytes]:
    """The bytes of a file with ``ids`` of unsigned 32 bits, of which each document has ``sizes``."""
    bit_lengths = np.bincount(np.frexp(ids.astype(np.float64))[1], minlength=33) if len(ids) else np.zeros(33, np.int64)
    widths, levels = chunk_widths(bit_lengths), []
    for width in widths:
        rest = ids >> np.uint32(width) if width < 32 else np.zeros_like(ids)
        levels.append((width, ids & np.uint32((1 << width) - 1), rest > 0))
        ids = rest[rest > 0]
    yield np.array([MAGIC, len(docs), sizes.sum(), len(widths)], "<i8").tobytes()
    yield np.array([(width, len(chunks)) for width, chunks, _ in levels], "<i8").tobytes()
    for number, (width, chunks, more) in enumerate(levels, 1):
        yield from _pack(chunks, width)
        if number < len(levels):
            yield from _pack(more.astype(np.uint8), 1)
            yield _directory(more).astype("<i8").tobytes()
    yield docs.astype("<i8").tobytes()
    yield np.cumsum([0, *sizes]).astype("<i8").tobytes()


class TokenFile:
    """Reads ids anywhere in a file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        magic, self.n_docs, self.n_ids, n_levels = self._numbers(0, 4)
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        self.levels, at = [], 32 + 16 * n_levels
        for number in range(n_levels):
            width, count = self._numbers(32 + 16 * number, 2).tolist()
            bitmap = at + (width * count + 7) // 8
            directory = bitmap + (count + 7) // 8
            self.levels.append((width, at, bitmap, directory))
            at = directory + 8 * -(-count // DIRECTORY_BITS) if number < n_levels - 1 else bitmap
        self.docs_at = at

    def _numbers(self, at: int, count: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(8 * int(count), int(at)), "<i8")

    def _bits(self, at: int, first: int, last: int) -> np.ndarray:
        """Bits ``first`` up to ``last`` of the section that starts at byte ``at``."""
        held = np.frombuffer(self.file.read_at((last + 7) // 8 - first // 8, at + first // 8), np.uint8)
        return np.unpackbits(held, bitorder="little")[first % 8 :][: last - first]

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids from place ``first`` up to ``last``."""
        found, reached, shift = np.zeros(last - first, np.uint32), np.arange(last - first), 0
        for width, chunks, bitmap, directory in self.levels:
            bits = self._bits(chunks, width * first, width * last).reshape(-1, width)
            found[reached] |= bits @ (np.uint32(1) << np.arange(width, dtype=np.uint32)) << np.uint32(shift)
            if bitmap == self.docs_at:  # the last level has none
                break
            more = self._bits(bitmap, first, last).astype(bool)
            reached, shift = reached[more], shift + width
            if not len(reached):
                break
            block = first // DIRECTORY_BITS
            before = self._numbers(directory + 8 * block, 1)[0] + self._bits(bitmap, block * DIRECTORY_BITS, first).sum()
            first, last = int(before), int(before) + len(reached)
        return found

    def docs(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents, and where each starts, with the end of the last one."""
        return self._numbers(self.docs_at, self.n_docs), self._numbers(self.docs_at + 8 * self.n_docs, self.n_docs + 1)


class WordCoder:
    """Ids of texts for lower-casing BPE tokenizers that mark the ends of words and drop white space.

    A word has the same ids wherever it stands, so each different word is
    encoded once. Words of Latin letters go through tiktoken, which merges
    several times faster than the tokenizers library; a space stands for the end
    of a word there, since no word holds one.
    """

    #: Words that lower-casing and composing characters leave within these letters, and how they are split.
    LATIN = re.compile(r"(?!.*<\|)[\x21-\x7e\u00c0-\u017f]+")
    PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u017f]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u017f]+")
    #: Parts the words of a list; no word holds a line end.
    BETWEEN = "\n "

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        if self._plain(["a \n b"])[0] != b"".join(self._plain(["a", "b"])):
            raise ValueError("the tokenizer keeps white space")
        parts, letters = json.loads(definition), byte_letters()
        added, end = {token["content"] for token in parts["added_tokens"]}, parts["model"]["end_of_word_suffix"]
        ranks = {
            bytes(letters[c] for c in token.removesuffix(end)) + b" " * token.endswith(end): number
            for token, number in parts["model"]["vocab"].items()
            if token not in added
        }
        self.latin = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.between = ranks[self.BETWEEN.encode()]

    def _plain(self, words: list[str]) -> list[bytes]:
        return [np.array(one.ids, "<u4").tobytes() for one in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _quick(self, words: list[str]) -> list[bytes]:
        # A word of plain letters is one piece.
        split = self.BETWEEN.join(
            [f"{word.lower()} " if word.isascii() and word.isalpha() else "".join([f"{piece} " for piece in self.PIECES.findall(word.lower())]) for word in words]
        )
        ids = self.latin.encode_to_numpy(split, disallowed_special=()).astype("<u4")
        cuts = np.flatnonzero(ids == self.between)
        data, begins, ends = ids.tobytes(), [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), 4 * len(ids)]
        return [data[a:b] for a, b in zip(begins, ends, strict=True)]

    def _learn(self, words: list[bytes]) -> None:
        texts = {word: word.decode("utf-8", "replace") for word in words}
        latin = [word for word, text in texts.items() if self.LATIN.fullmatch(text)]
        self.known |= zip(latin, self._quick([texts.pop(word) for word in latin]) if latin else [], strict=True)
        self.known |= zip(texts, self._plain(list(texts.values())), strict=True)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        Words are split, told apart and replaced by their ids for all texts at
        once; Python sees each different word only.
        """
        held = pa.array([text or b"" for text in texts], pa.binary()).view(pa.string())
        split = pc.ascii_split_whitespace(held)  # white space at either end leaves an empty word, which has no ids
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.view(pa.binary()).to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        self._learn([word for word in words if word not in self.known])
        found = [self.known[word] for word in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, at = np.cumsum(sizes) - sizes, np.asarray(coded.indices)
        ends = np.cumsum(np.concatenate(([0], sizes[at])))
        places = np.repeat(starts[at] - ends[:-1], sizes[at]) + np.arange(ends[-1])
        data = np.frombuffer(b"".join(found), "<u4")[places].tobytes()
        cuts = (4 * ends[np.asarray(split.offsets)]).tolist()
        return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def word_coder(definition: str) -> WordCoder:
    """The coder of this process, kept from task to task."""
    return WordCoder(definition)


def _save(folder: str, docs: list[int], texts: list[bytes]) -> tuple[str, int, int]:
    """Write one file under a name of its own; returns the name and the numbers of documents and ids."""
    store, root = fs.FileSystem.from_uri(folder)
    sizes, name = np.array([len(ids) // 4 for ids in texts], np.int64), f"{uuid.uuid4().hex}.tokens"
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/{name}", compression=None) as file:
        for part in file_parts(np.array(docs, np.int64), sizes, np.frombuffer(b"".join(texts), "<u4")):
            file.write(part)
    return name, len(docs), int(sizes.sum())


def write_token_files(
    docs: DataFrame, folder: str, definition: str, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids of all texts to files in ``folder``, in ascending order of ``doc_id``.

    Returns ``name, start, n_docs, n_ids`` of each file, ``start`` being the
    number of ids in all files before it. Each text is followed by ``end_id``.
    Null texts count as empty; documents without an id come first, and those
    that share one are ordered by a hash of their text. ``folder`` is a path or
    URI that all executors reach. A file counts once it is in the returned
    table, so what a lost executor or a repeated task leaves behind is no part
    of the result.
    """

    def run(batches):
        coder, part = word_coder(definition), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        number, held_docs, held_ids, size = 0, [], [], 0

        def saved() -> pa.RecordBatch:
            columns = zip((part, number, *_save(folder, held_docs, held_ids)), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["part", "number", "name", "n_docs", "n_ids"])

        for batch in batches:
            for block in text_blocks(iter([batch]), "text", BLOCK_BYTES):
                encoded = [ids + end for ids in coder.encode(block.column("text").to_pylist())]
                held_docs += block.column("doc").to_pylist()
                held_ids += encoded
                size += sum(map(len, encoded)) // 4
                if size >= FILE_IDS:
                    yield saved()
                    number, held_docs, held_ids, size = number + 1, [], [], 0
        if held_docs:
            yield saved()

    rows = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc"), F.col(text).cast("string").cast("binary").alias("text")
    )
    order = ["doc", F.xxhash64("text")]
    written = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, "part long, number long, name string, n_docs long, n_ids long"
    )
    files = write_table(written, f"{folder}/files.parquet")
    # One row per file, so a single task can add them up.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("name", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_docs", "n_ids")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the ``files`` (``name``, ``start``) of ``folder``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers.
    """

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with store.open_input_file(f"{root}/{name}") as opened:
                    file = TokenFile(opened)
                    docs, places = file.docs()
                    first = 0
                    while first < len(docs):
                        last = max(first + 1, int(np.searchsorted(places, places[first] + PART_IDS, "right")) - 1)
                        ids = file.ids(int(places[first]), int(places[last])).astype("<u4").tobytes()
                        cuts = (4 * (places[first : last + 1] - places[first])).tolist()
                        held = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                        numbers = pa.array(docs[first:last], mask=docs[first:last] == NO_ID)
                        columns = [numbers, pa.array(start + places[first:last]), pa.array(held, pa.binary())]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])
                        first = last

    # The rows are few and small, and each stands for much work, so they are dealt out one by one.
    spread = files.select("name", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of the ids of every row of ``documents``, read back from token files."""
    definition = tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    folder = fresh_dir(spark, "token_files")
    files = write_token_files(spark.read.parquet(table_path(data_dir, "documents")), folder, definition)
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
