"""Token files: every range of ids reads back, and documents equal what the tokenizers library gives."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarry.llm import token_files
from quarry.llm.token_files import TokenFile, chunk_widths, file_parts, read_token_files, write_token_files
from quarry.llm.tokens import tokenizer_json


@pytest.fixture(scope="module")
def definition():
    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))


def file_of(ids: np.ndarray, sizes: list[int]) -> TokenFile:
    return TokenFile(pa.BufferReader(b"".join(file_parts(np.arange(len(sizes)), np.array(sizes), ids))))


@pytest.mark.parametrize("top", [1, 2, 300, 70_000, 1 << 32])
def test_any_range_reads_back(top):
    rng = np.random.default_rng(top)
    for count in (0, 1, 511, 512, 513, 4000):
        ids = (rng.random(count) ** 4 * top).astype(np.uint32)
        file = file_of(ids, [count // 2, 0, count - count // 2])
        for _ in range(30):
            first, last = sorted(rng.integers(0, count + 1, 2).tolist())
            assert (file.ids(first, last) == ids[first:last]).all()
        assert [part.tolist() for part in file.docs()] == [[0, 1, 2], [0, count // 2, count // 2, count]]


def test_chunks_take_the_fewest_bits():
    lengths = np.zeros(33, np.int64)
    lengths[[3, 16]] = 1000, 10
    assert chunk_widths(lengths) == [3, 13]
    lengths[[3, 16]] = 10, 1000
    assert chunk_widths(lengths) == [16]


def odd_texts() -> list[str | None]:
    rng = random.Random(2)
    stock = ["It's", "naïve", "é", "́", "ΣΟΣ", "İ", "100", "...", "<|endoftext|>", "a<|startoftext|>b", "汉字", "🙂", "\x1c", "\xa0", " ", "x" * 900]
    texts = [rng.choice([" ", "\n", "\t \r", "\x0b\x0c"]).join(rng.choices(stock, k=rng.randrange(30))) for _ in range(300)]
    return [None, "", " \n ", *texts]


def test_documents_equal_the_tokenizers_library(spark, tmp_path, definition, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 500)
    texts = odd_texts()
    rows = [(n * 7 % len(texts), text, "x") for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    files = write_token_files(docs, f"file://{tmp_path}/tokens", definition)
    found = {row.doc_id: row for row in read_token_files(files, f"file://{tmp_path}/tokens").collect()}
    plain, start = Tokenizer.from_str(definition), 0
    for doc_id, text, _ in sorted(rows):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == ids and found[doc_id].start == start
        start += len(ids)
    assert len(found) == len(rows)


def test_quick_words_equal_the_tokenizers_library(definition):
    rng = random.Random(8)
    letters = [*map(chr, range(0x21, 0x7F)), *map(chr, range(0xC0, 0x180))]
    words = ["".join(rng.choices(rng.choice([letters, letters[:94], "etaoinshr'd"]), k=rng.randint(1, 20))) for _ in range(20_000)]
    coder = token_files.WordCoder(definition)
    assert coder.encode([word.encode() for word in words]) == coder._plain(words)


def test_repeated_and_missing_ids_and_empty_tables(spark, tmp_path, definition):
    rows = [(None, "b"), (None, None), (3, "a a"), (3, "a a"), (3, "b"), (-4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    files = write_token_files(docs, str(tmp_path / "some"), definition)
    found = sorted(read_token_files(files, str(tmp_path / "some")).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in found] == [None, None, -4, 3, 3, 3]
    assert [row.start for row in found] == np.cumsum([0, *(len(row.ids) // 4 for row in found)])[:-1].tolist()
    files = write_token_files(docs.limit(0), str(tmp_path / "none"), definition)
    assert files.count() == 0 and read_token_files(files, str(tmp_path / "none")).count() == 0


def test_refuses_tokenizers_for_which_white_space_counts():
    with pytest.raises(ValueError, match="white space"):
        token_files.WordCoder(tokenizer_json())


def test_a_word_is_looked_up_once_for_all_its_places(definition):
    class Counted(dict):
        reads = 0

        def __getitem__(self, word):
            self.reads += 1
            return super().__getitem__(word)

    coder = token_files.WordCoder(definition)
    coder.known = Counted()
    # Made up for the test: odd white space and a byte that isn't UTF-8.
    texts = [b" some words\x0b\x0c again " * 500, None, b"", b" \n", b"again\xc2\xa0some \x1fwords\xff"]
    found = coder.encode(texts)
    assert coder.known.reads < 20
    assert found == [b"".join(coder._plain([word.decode("utf-8", "replace") for word in (text or b"").split()])) for text in texts]
