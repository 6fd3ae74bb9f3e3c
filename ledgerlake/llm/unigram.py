"""SentencePiece encoding by the unigram model, and decoding.

A text is cut into the pieces of a public vocabulary whose log scores add up highest. Pieces are
looked up in a double-array trie over their bytes. No piece reaches past the spaces that begin a
word, so each distinct word of a batch is cut once, all words together in NumPy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.vocabulary import tokenizer_file

MARKER = "▁"
#: How much worse than the worst piece a character without a piece of its own scores.
FALLBACK_PENALTY = 10.0
#: Words encoded together, and words remembered by a task.
WORDS_AT_ONCE, WORDS_KEPT = 20_000, 100_000
#: Bytes beyond which a word is cut by itself.
LONG_WORD = 1000
#: Documents that a task encodes and decodes at a time.
DOCUMENTS = 250
_WORD = re.compile(" +[^ ]*")


@dataclass
class Trie:
    """Double array: node ``s`` has a child by byte ``c`` at ``t = base[s] + c`` if
    ``parent[t] == s``. ``piece`` is the id that ends at a node, or -1."""

    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray


def double_array(pieces: dict[bytes, int]) -> Trie:
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for text, i in pieces.items():
        node = 0
        for byte in text:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][byte]
        ends[node] = i
    base, parent, piece = {}, {0: -1}, {}
    # nodes with several children go behind each other, those with one fill the gaps
    gap, behind, placed = 1, 256, [(0, 0)]
    for node, slot in placed:
        piece[slot] = ends[node]
        below = children[node]
        if not below:
            continue
        first = min(below)
        if len(below) == 1:
            while gap in parent or gap < first:
                gap += 1
            at = gap
        else:
            while any(behind - first + c in parent for c in below):
                behind += 1
            at = behind
        base[slot] = at - first
        for byte, child in below.items():
            parent[at - first + byte] = slot
            placed.append((child, at - first + byte))
    size = max(parent) + 257
    return Trie(*(np.array([x.get(i, none) for i in range(size)], np.int32)
                  for x, none in ((base, 0), (parent, -1), (piece, -1))))


class Unigram:
    """Encoder and decoder for pieces with log scores; ``single`` has the id of each byte's piece."""

    def __init__(self, pieces: dict[str, tuple[int, float]], single: list[int]):
        self.trie = double_array({p.encode(): i for p, (i, _) in pieces.items()})
        top = max([*single, *(i for i, _ in pieces.values())]) + 1
        self.scores = np.zeros(top)
        self.bytes_of = np.full(top, b"", object)
        for p, (i, score) in pieces.items():
            self.scores[i], self.bytes_of[i] = score, p.replace(MARKER, " ").encode()
        for byte, i in enumerate(single):
            self.bytes_of[i] = bytes([byte])
        self.single = np.array(single)
        self.fallback = min((s for _, s in pieces.values()), default=0.0) - FALLBACK_PENALTY

    @classmethod
    def from_file(cls, path: str) -> Unigram:
        """Read a SentencePiece model. One of the merging kind has ranks instead of log scores;
        the log of a rank's share by Zipf's law takes their place."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.vocab_size())
               if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == -np.arange(len(ids))).all():
            scores = -np.log1p(-scores)
        single = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return cls({model.id_to_piece(i): (i, s) for i, s in zip(ids, scores.tolist())}, single)

    def cut(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each word's best pieces; the words are short or few."""
        lengths = np.array([len(w) for w in words])
        n, longest = len(words), int(lengths.max(initial=0))
        text = np.zeros((longest, n), np.uint8)
        for i, word in enumerate(words):
            text[:len(word), i] = np.frombuffer(word, np.uint8)
        best = np.full((longest + 1, n), -np.inf)
        begin, chosen = np.zeros((longest + 1, n), np.int32), np.zeros((longest + 1, n), np.int32)
        best[0] = 0
        trie = self.trie
        for start in range(longest):
            rows = np.flatnonzero(lengths > start)
            byte = text[start, rows]
            # a piece never begins inside a character, so only the first byte bears the penalty
            score = best[start, rows] + np.where(byte & 0xC0 == 0x80, 0.0, self.fallback)
            better = score > best[start + 1, rows]
            into = rows[better]
            best[start + 1, into], begin[start + 1, into] = score[better], start
            chosen[start + 1, into] = self.single[byte[better]]
            node = np.zeros(len(rows), np.int64)
            for end in range(start + 1, longest + 1):
                step = trie.base[node] + text[end - 1, rows]
                known = (trie.parent[step] == node) & (lengths[rows] >= end)
                rows, node = rows[known], step[known].astype(np.int64)
                if not rows.size:
                    break
                piece = trie.piece[node]
                score = np.where(piece >= 0, best[start, rows] + self.scores[piece], -np.inf)
                better = score > best[end, rows]
                into = rows[better]
                best[end, into], begin[end, into], chosen[end, into] = score[better], start, piece[better]
        rows, at, found = np.arange(n), lengths.copy(), []
        while True:
            rows = rows[at[rows] > 0]
            if not rows.size:
                break
            found.append((rows, chosen[at[rows], rows]))
            at[rows] = begin[at[rows], rows]
        if not found:
            return [np.zeros(0, np.int32)] * n
        owner = np.concatenate([r for r, _ in reversed(found)])
        order = np.argsort(owner, kind="stable")
        ids = np.concatenate([c for _, c in reversed(found)])[order]
        return np.split(ids, np.cumsum(np.bincount(owner, minlength=n))[:-1])

    def cut_long(self, word: bytes) -> np.ndarray:
        """The same for one long word: all pieces in it are looked up at once, then followed in order."""
        text, n = np.frombuffer(word, np.uint8), len(word)
        start, node, depth, found = np.arange(n), np.zeros(n, np.int64), 0, []
        while start.size:
            step = self.trie.base[node] + text[start + depth]
            known = self.trie.parent[step] == node
            start, node, depth = start[known], step[known].astype(np.int64), depth + 1
            piece = self.trie.piece[node]
            found.append(np.stack([start + depth, start, piece])[:, piece >= 0])
            start, node = start[start + depth < n], node[start + depth < n]
        end, begin, piece = np.concatenate(found, axis=1)
        order = np.lexsort((begin, end))
        edges = zip(end[order].tolist(), begin[order].tolist(), piece[order].tolist(), self.scores[piece[order]].tolist())
        alone = np.where(text & 0xC0 == 0x80, 0.0, self.fallback).tolist()
        best, before, chosen = [0.0] * (n + 1), [0] * (n + 1), [0] * (n + 1)
        edge = next(edges, None)
        for at in range(1, n + 1):
            top, came, taken = -np.inf, at - 1, -1
            while edge and edge[0] == at and edge[1] < at - 1:
                if best[edge[1]] + edge[3] > top:
                    top, came, taken = best[edge[1]] + edge[3], edge[1], edge[2]
                edge = next(edges, None)
            if best[at - 1] + alone[at - 1] > top:
                top, came, taken = best[at - 1] + alone[at - 1], at - 1, self.single[text[at - 1]]
            if edge and edge[0] == at:
                if best[at - 1] + edge[3] > top:
                    top, came, taken = best[at - 1] + edge[3], at - 1, edge[2]
                edge = next(edges, None)
            best[at], before[at], chosen[at] = top, came, taken
        ids, at = [], n
        while at:
            ids.append(chosen[at])
            at = before[at]
        return np.array(ids[::-1], np.int32)

    def _cut_all(self, words: list[str]) -> list[np.ndarray]:
        parts = [w.replace(" ", MARKER).encode("utf-8", "replace") for w in words]
        short = iter(self.cut([p for p in parts if len(p) <= LONG_WORD]))
        return [next(short) if len(p) <= LONG_WORD else self.cut_long(p) for p in parts]

    def encode(self, texts: list[str], known: dict[str, bytes]) -> list[np.ndarray]:
        """Ids of each text; ``known`` remembers words. A marker in the text itself is kept apart
        from spaces by encoding it as single bytes."""
        own = self.single[list(MARKER.encode())].astype(np.int32).tobytes()
        split = [_WORD.findall(" " + t) if t else [] for t in texts]
        new = sorted({w for words in split for w in words if w not in known}, key=len)
        if len(known) + len(new) > WORDS_KEPT:
            known.clear()
            new = sorted(set(chain.from_iterable(split)), key=len)
        plain = [w for w in new if MARKER not in w]
        at = 0
        while at < len(plain):  # about as much memory for a few long words as for many short ones
            many = max(1, min(WORDS_AT_ONCE, 400_000 // len(plain[min(at + WORDS_AT_ONCE, len(plain)) - 1])))
            part = plain[at:at + many]
            known.update(zip(part, (x.tobytes() for x in self._cut_all(part))))
            at += many
        for word in (w for w in new if MARKER in w):
            known[word] = own.join(x.tobytes() for x in self._cut_all(word.split(MARKER)))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: pieces joined, markers turned into spaces, the first one dropped."""
        ids = ids[(ids >= 0) & (ids < len(self.bytes_of))]
        return b"".join(self.bytes_of[ids].tolist()).decode("utf-8", "replace").removeprefix(" ")


class Codec:
    """Columns that encode and decode with one model file, read once and sent to the tasks (its
    size is that of the vocabulary)."""

    def __init__(self, spark, vocabulary: str = "piece_bpe_32k.model", tokenizer_dir: str | None = None):
        self.model = spark.sparkContext.broadcast(
            Unigram.from_file(tokenizer_file(vocabulary, tokenizer_dir)))

    def encode(self, text: Column) -> Column:
        """array<int> of token ids; empty for a null or empty text."""
        model = self.model

        @F.pandas_udf("array<int>")
        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known: dict[str, bytes] = {}
            for texts in batches:
                parts = (texts.iloc[i:i + 1000] for i in range(0, len(texts), 1000))
                yield pd.Series(list(chain.from_iterable(
                    model.value.encode([t or "" for t in part], known) for part in parts)), dtype=object)

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """The text of token ids; empty for null. Ids without text of their own add nothing."""
        model = self.model

        @F.pandas_udf("string")
        def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for rows in batches:
                yield pd.Series([model.value.decode(np.asarray(() if x is None else x, np.int64))
                                 for x in rows], dtype=object)

        return decoded(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """(doc_id, ids, decoded): the token ids of each ``text`` and the text that they decode to.

        Both are made in one pass and returned a few documents at a time, so a task holds one process
        and little text. A null text is like an empty one.
        """
        model, kind = self.model, docs.select("doc_id").dtypes[0][1]

        def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known: dict[str, bytes] = {}
            for batch in batches:
                for i in range(0, batch.num_rows, DOCUMENTS):
                    part = batch.slice(i, DOCUMENTS)
                    ids = model.value.encode([t or "" for t in part.column(1).to_pylist()], known)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(ids, pa.list_(pa.int32())),
                         pa.array([model.value.decode(x) for x in ids], pa.string())], names=["doc_id", "ids", "decoded"])

        return docs.select("doc_id", "text").mapInArrow(both_ways, f"doc_id {kind}, ids array<int>, decoded string")
