"""Byte-level BPE token ids of texts, equal to those of the tokenizers library but found several times faster."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Where a byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer definition at ``path``, by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the characters from 256
    on for the other bytes, in order.
    """
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


class TextCoder:
    """Encodes and decodes texts; ids are little-endian unsigned 32-bit integers in one bytes object."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        parts, letters = json.loads(definition), byte_letters()
        added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): n for t, n in parts["model"]["vocab"].items() if t not in added}
        self.encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.pieces = [b""] * (max([*ranks.values(), *added.values()]) + 1)
        for piece, number in [*ranks.items(), *((token.encode(), number) for token, number in added.items())]:
            self.pieces[number] = piece

    def encode(self, text: str) -> bytes:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:  # the split pattern can't walk back over hundreds of thousands of spaces
            plain = Tokenizer.from_str(self.definition)
            plain.no_truncation()
            return np.array(plain.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that form no character become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def text_coder(definition: str) -> TextCoder:
    """The coder of this process, kept from task to task."""
    return TextCoder(definition)
