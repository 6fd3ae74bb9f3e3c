"""Public tokenizer files, read inside tasks, and a bounded memory of encoded words."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import tiktoken

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: A space inside a run of white space; such a run must be encoded as one piece.
_SPACE_RUN = re.compile(r"\s (?:\s|\Z)")
_WORD_START = re.compile(r"(?<=\S)(?= \S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the TOKENIZER_DIR of this process."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Remembered(dict):
    """Results of ``compute`` by key; forgets everything once ``limit`` keys are held."""

    def __init__(self, compute: Callable, limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelTokenizer:
    """Token ids of a byte-level BPE file, as little-endian unsigned 32-bit numbers.

    Merging never crosses a space between two words, so words are encoded once each and
    remembered. The string of a special token gets that token's id, also within a text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self._special = {s: array("I", [i]).tobytes() for s, i in special.items()}
        self._split = re.compile("|".join(f"({re.escape(s)})" for s in special) or r"(?!)")
        byte_of = _byte_characters()
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in model["model"]["vocab"].items() if token not in special}
        encode = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                   special_tokens={}).encode_ordinary
        self._encode = lambda text: array("I", encode(text)).tobytes()
        self._word = Remembered(lambda word: self._encode(" " + word))

    def encode(self, text: str) -> bytes:
        if self._split.search(text):
            parts = [p for p in self._split.split(text) if p]
            return b"".join(self._special[p] if p in self._special else self.encode(p) for p in parts)
        if _SPACE_RUN.search(text):
            return b"".join(map(self._encode, _WORD_START.split(text)))
        first, *words = text.split(" ")
        return self._encode(first) + b"".join(map(self._word.__getitem__, words))


@lru_cache(maxsize=2)
def byte_level_tokenizer(path: str) -> ByteLevelTokenizer:
    return ByteLevelTokenizer(path)
