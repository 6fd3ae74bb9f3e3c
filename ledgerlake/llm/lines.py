"""Removing lines that repeat, exactly or nearly, across and within documents.

A line is the set of its five-word shingles; two lines match if their sets have a Jaccard similarity
of 0.8 or more. Sets that similar share one of their rarest shingles, so only those few are joined on.
What their number and place in the order rule out is dropped, and the rest is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.tables import discard, materialise, without
from ledgerlake.llm.vocabulary import Remembered

SHINGLE = 5
SIMILARITY = 0.8
#: Shingles are counted by a hash of this many bits. Shingles of one count are in hash order, so
#: collisions only make the order less apt, not the result less exact.
COUNT_BITS = 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of the longest words that are hashed together.
LONG_WORD = 32
#: Masks for the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _mixed(words: np.ndarray, starts: np.ndarray | slice, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words that begin at ``starts``."""
    mixed = np.uint64(0)
    for i in range(size):
        part = words[i:len(words) - size + 1 + i][starts] if isinstance(starts, slice) else words[starts + i]
        mixed = (mixed ^ part) * _FACTOR
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray, word: Remembered) -> np.ndarray:
    """Hashes of the words of ``data`` between ``starts`` and ``ends``, which has eight more bytes behind them.

    Words are taken eight bytes at a time, all at once; only long ones are looked up in ``word``."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    length = ends - starts
    mixed = length.astype(np.uint64)
    some = slice(None)
    for at in range(0, LONG_WORD, 8):
        part = eights[starts[some] + at] & _FIRST_BYTES[np.minimum(length[some] - at, 8)]
        part = (mixed[some] ^ part) * _FACTOR
        mixed[some] = part ^ part >> np.uint64(32)
        some = np.flatnonzero(length > at + 8)
    for i in np.flatnonzero(length > LONG_WORD):
        mixed[i] = word[data[starts[i]:ends[i]]]
    return mixed


@dataclass
class Lines:
    """The lines with words of some texts: which text, which line of it, and all shingle hashes with
    the line each belongs to."""

    text: np.ndarray
    number: np.ndarray
    shingle: np.ndarray
    line: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[str | None], word: Remembered) -> Lines:
        """A line of under five words is one shingle. A to Z and a to z are the same, and white space
        only separates words."""
        encoded = [(text or "").encode("utf-8", "replace").lower() for text in texts]
        data = b"\n".join([b"", *encoded, bytes(8)])
        letters = np.frombuffer(data, np.uint8)[:-8]
        blank = (letters == 32) | (letters - np.uint8(9) < 5)
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        starts = edges[::2]
        hashes = _word_hashes(data, starts, edges[1::2], word)

        breaks = np.flatnonzero(letters == 10)  # one before each line, and one at the end
        count = np.diff(np.searchsorted(starts, breaks))
        used = np.flatnonzero(count)
        count = count[used]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        first = np.searchsorted(breaks, np.cumsum(sizes) - sizes)
        owner = np.searchsorted(first, used, "right") - 1

        ends = np.cumsum(count)
        runs, lines = [], []
        if len(hashes) >= SHINGLE:
            line = np.repeat(np.arange(len(count)), count)
            whole = np.flatnonzero(line[:1 - SHINGLE] == line[SHINGLE - 1:])
            runs.append(_mixed(hashes, slice(None), SHINGLE)[whole])
            lines.append(line[whole])
        for size in range(1, SHINGLE):
            short = np.flatnonzero(count == size)
            runs.append(_mixed(hashes, ends[short] - size, size))
            lines.append(short)
        return cls(owner, (used - first[owner]).astype(np.int32),
                   np.concatenate(runs).astype(np.uint64), np.concatenate(lines))


def _hashed_words() -> Remembered:
    return Remembered(xxhash.xxh64_intdigest)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of up to 250 documents, whose hashes fit a processor's cache."""
    for batch in batches:
        yield from (batch.slice(i, 250) for i in range(0, batch.num_rows, 250))


def _count_places(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often shingles of each hash occur: 2 ** COUNT_BITS numbers at any corpus size."""
    size = 1 << COUNT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, totals = _hashed_words(), np.zeros(size, np.int64)
        for part in _parts(batches):
            found = Lines.of(part.column(0).to_pylist(), word)
            totals += np.bincount(_count_places(found.shingle), minlength=size)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"hash": pa.array(used), "n": pa.array(totals[used])})

    totals = np.zeros(size, np.int64)
    rows = docs.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    for row in rows.collect():
        totals[row["hash"]] = row["n"]
    return totals


def _places(counts: np.ndarray) -> np.ndarray:
    """For each number that shingles are counted by, its place when the rarest come first."""
    places = np.empty(len(counts), np.uint64)
    places[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return places


def _distinct(found: Lines, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each line, in the order of ``rank``, and the line each belongs to."""
    order = np.argsort(rank)
    line = found.line[order]
    order = order[np.argsort(line.astype(np.uint16) if len(found.text) <= 1 << 16 else line, kind="stable")]
    shingle, line = found.shingle[order], found.line[order]
    new = np.ones(len(line), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (line[1:] != line[:-1])
    return shingle[new], line[new]


def _by_rarity(shingles: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Numbers in whose order the rarest shingles come first, and those of one count by their hash: the
    place of the count replaces the bits that shingles are counted by."""
    rest = np.uint64(64 - COUNT_BITS)
    return places[_count_places(shingles)] << rest | shingles & (np.uint64(1) << rest) - np.uint64(1)


def _described(docs: DataFrame) -> DataFrame:
    """A row for each line: doc, line, key (of its whole set), size, parity and its rarest shingles.

    Each bit of ``parity`` tells whether an odd number of shingles falls on it, so two sets differ in
    at least as many shingles as their parities differ in bits.
    """
    rarity = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs))
    schema = T.StructType([
        docs.schema["doc"], T.StructField("line", T.IntegerType()), T.StructField("key", T.LongType()),
        T.StructField("size", T.IntegerType()), T.StructField("parity", T.LongType()),
        T.StructField("rare", T.ArrayType(T.LongType()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, places = _hashed_words(), _places(rarity.value)
        for part in _parts(batches):
            found = Lines.of(part.column(1).to_pylist(), word)
            if not found.text.size:
                continue
            shingle, line = _distinct(found, _by_rarity(found.shingle, places))
            size = np.bincount(line)
            starts = np.cumsum(size) - size
            key = np.add.reduceat(shingle * _FACTOR ^ shingle >> np.uint64(31), starts)
            parity = np.bitwise_xor.reduceat(np.uint64(1) << (shingle & np.uint64(63)), starts)
            many = size - np.ceil(SIMILARITY * size - 1e-9).astype(np.int64) + 1
            rare = shingle[np.arange(len(line)) - starts[line] < many[line]].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(found.text)), pa.array(found.number), pa.array(key.view(np.int64)),
                 pa.array(size.astype(np.int32)), pa.array(parity.view(np.int64)),
                 pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(many)]).astype(np.int32), pa.array(rare))],
                names=schema.names)

    return docs.select("doc", "text").mapInArrow(describe, schema)


def _whole_sets(docs: DataFrame) -> DataFrame:
    """(doc, line, shingles) for those lines of each text whose numbers ``docs`` has beside it."""
    schema = T.StructType([docs.schema["doc"], T.StructField("line", T.IntegerType()),
                           T.StructField("shingles", T.ArrayType(T.LongType()))])

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = _hashed_words()
        for part in _parts(batches):
            owners, numbers, lines = [], [], []
            for owner, (text, some) in enumerate(zip(part.column(1).to_pylist(), part.column(2).to_pylist())):
                split = text.split("\n")
                owners += [owner] * len(some)
                numbers += some
                lines += [split[i] for i in some]
            found = Lines.of(lines, word)
            shingle, line = _distinct(found, found.shingle)
            ends = np.cumsum(np.bincount(line, minlength=len(found.text)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(owners, pa.int64()).take(pa.array(found.text))),
                 pa.array(numbers, pa.int32()).take(pa.array(found.text)),
                 pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32),
                                          pa.array(shingle.view(np.int64)))], names=schema.names)

    return docs.select("doc", "text", "numbers").mapInArrow(chosen, schema)


def _shared_places(sets: DataFrame) -> DataFrame:
    """A row for each set and rare shingle of it that another set has among its rarest, too."""
    places = sets.select("key", F.posexplode("rare").alias("place", "shingle"))
    sharers = F.count("*").over(Window.partitionBy("shingle"))
    shared = places.withColumn("sharers", sharers).where("sharers > 1").drop("sharers")
    return materialise(shared.join(sets.select("key", "size", "parity", "first"), "key"),
                       "rare-shingles")


def _candidates(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Pairs (later, earlier) of keys that share a rare shingle and may match by size, place and parity."""
    a, b = later.alias("a"), earlier.alias("b")
    smaller = F.least("a.size", "b.size")
    larger = F.greatest("a.size", "b.size")
    rest = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    before = F.least("a.place", "b.place")
    overlap = F.ceil(SIMILARITY / (1 + SIMILARITY) * (F.col("a.size") + F.col("b.size")) - 1e-9)
    differ = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity")))
    most = (1 - SIMILARITY) / (1 + SIMILARITY) * (F.col("a.size") + F.col("b.size")) + 1e-9
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("b.first") < F.col("a.first"))
                   & (smaller >= SIMILARITY * larger - 1e-9) & (before + rest >= overlap)
                   & (differ <= most)
                   ).select(F.col("a.key").alias("later"), F.col("b.key").alias("earlier")).distinct()
    return materialise(pairs, "line-pairs")


def _matching(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The keys of ``pairs`` whose whole set really matches that of an earlier line."""
    asked = pairs.select(F.explode(F.array("later", "earlier")).alias("key")).distinct().join(sets, "key")
    numbers = asked.groupBy("first.doc").agg(F.collect_list("first.line").alias("numbers"))
    full = _whole_sets(docs.join(numbers, "doc")).select(F.struct("doc", "line").alias("first"), "shingles")
    full = materialise(asked.select("key", "first").join(full, "first").select("key", "shingles")
                       .dropDuplicates(["key"]), "line-shingles")
    both = F.size(F.array_intersect("shingles", "others"))
    found = materialise(
        pairs.join(full.withColumnRenamed("key", "later"), "later")
        .join(full.select(F.col("key").alias("earlier"), F.col("shingles").alias("others")), "earlier")
        .where(both >= SIMILARITY * (F.size("shingles") + F.size("others") - both) - 1e-9)
        .select(F.col("later").alias("key")).distinct(), "line-matches")
    discard(full, pairs)
    return found


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc, lines): for each ``doc`` the numbers of its lines that match an earlier line.

    ``docs`` has doc, which orders the documents and tells them apart, and text. Lines are first
    compared with the earliest one of each rare shingle. That settles most of a large group of
    alike lines; only what it leaves open is compared with all other earlier lines.
    """
    described = materialise(_described(docs), "described-lines")
    at = F.struct("doc", "line")
    sets = materialise(described.groupBy("key").agg(
        F.min(at).alias("first"), *(F.first(c).alias(c) for c in ("size", "parity", "rare"))), "line-sets")
    lines = materialise(described.select("key", "doc", "line"), "lines")
    discard(described)  # the shingles of each set are kept once
    places = _shared_places(sets)
    heads = (places.groupBy("shingle").agg(F.min(F.struct("first", "key", "place", "size", "parity")).alias("head"))
             .select("shingle", "head.*"))
    settled = _matching(_candidates(places, heads), sets, docs)
    others = _matching(_candidates(places.join(settled, "key", "left_anti"), places), sets, docs)
    near = settled.unionByName(others).withColumn("near", F.lit(True))
    judged = sets.select("key", "first").join(near, "key", "left")
    found = materialise(lines.join(judged, "key").where(F.col("near") | (at != F.col("first")))
                        .groupBy("doc").agg(F.collect_set("line").alias("lines")), "repeated-lines")
    discard(lines, sets, places, settled, others)
    return found


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove from ``text`` every line that matches an earlier one; add ``n_removed_lines``.

    Earlier means a smaller doc_id, or further up in the same document. Lines without words stay,
    so does the order of the rest. Rows with the same doc_id and text count as one document and
    stay alike. A text of which nothing is left is empty; null stays null.
    """
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
    found = repeated_lines(docs.where("text is not null").select(doc, "text"))
    found = found.withColumnRenamed("doc", "found_doc")
    carried = F.struct(*without(docs, "n_removed_lines")).alias("row")
    joined = docs.select(doc, carried).join(found, F.col("doc") == F.col("found_doc"), "left")
    kept = F.filter(F.split("row.text", "\n", -1), lambda _, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(F.col("row").withField("text", text).alias("row"),
                         F.coalesce(F.size("lines"), F.lit(0)).alias("n_removed_lines")
                         ).select("row.*", "n_removed_lines")
