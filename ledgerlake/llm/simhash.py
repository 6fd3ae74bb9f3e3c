"""Near-duplicate documents by SimHash, found through the binary Golay code.

The code's 4096 codewords of 23 bits lie so that every 23-bit word is within 3 bits of exactly one
of them. Two words that differ in at most 2 bits therefore share a codeword within 4 bits of both,
and a word has 1 or 6 codewords that near. A 64-bit fingerprint has three segments (23, 23 and 18
bits); where two fingerprints differ in at most 5 bits, at most one segment differs in over 2, so
the codewords of some two segments agree. Those pairs of codewords are the keys to join on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.tables import materialise, without

#: First bit and width of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code.
GENERATOR = 0b101011100011
MOST_BITS = 5


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint: a bit is 1 if set in over half the hashes of the text's shingles.

    Words are separated by ASCII white space, A to Z in lower case. Fewer words than a shingle are
    one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends[:n - 1])]
    hash_ = partial(xxhash.xxh64_intdigest, seed=42)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 8192):
        pairs = zip(starts[at:at + 8192], ends[min(shingle, len(words)) - 1 + at:])
        hashes = np.array([hash_(joined[a:b]) for a, b in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def simhash_column(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words divided by the generator."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ GENERATOR << bit - 11, rest)
    return rest


@lru_cache(maxsize=1)
def _near_errors() -> np.ndarray:
    """For each remainder, the up to 6 patterns of at most 4 wrong bits that lead to it; a
    remainder with one such pattern repeats it."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5)
                         for bits in combinations(range(23), n)])
    found: list[list[int]] = [[] for _ in range(2048)]
    for pattern, rest in zip(patterns.tolist(), _syndrome(patterns).tolist()):
        found[rest].append(pattern)
    return np.array([(x * 6)[:6] for x in found])


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints (uint64), and for each key the index of its fingerprint."""
    rows, keys, near = [], [], []
    for first, width in SEGMENTS:
        words = (prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        near.append((words[:, None] ^ _near_errors()[_syndrome(words)]) >> 11)
    for kind, (i, j) in enumerate(combinations(range(3), 2)):
        pairs = (kind << 24 | near[i][:, :, None] << 12 | near[j][:, None, :]).reshape(-1, 36)
        pairs.sort(axis=1)
        new = np.ones(pairs.shape, bool)
        new[:, 1:] = pairs[:, 1:] != pairs[:, :-1]
        keys.append(pairs[new])
        rows.append(np.nonzero(new)[0])
    return np.concatenate(keys), np.concatenate(rows)


def _forest(keys: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each run of equal keys, what lies ``most`` bits apart or less.

    Every pair of a run is compared, but a link within what is connected already is left out.
    """
    parent, links, shift = list(range(len(keys))), [], 1

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    left = np.arange(len(keys))
    while True:
        left = left[left < len(keys) - shift]
        left = left[keys[left] == keys[left + shift]]
        if not left.size:
            break
        near = left[np.bitwise_count(prints[left] ^ prints[left + shift]) <= most]
        for x in near.tolist():
            if (a := root(x)) != (b := root(x + shift)):
                parent[b] = a
                links.append((x, x + shift))
        shift += 1
    ends = np.array(links, np.int64).reshape(-1, 2)
    return prints[ends[:, 0]], prints[ends[:, 1]]


def near_fingerprints(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values ``most_bits`` or fewer apart.

    Only a spanning forest of each key's fingerprints is returned, never all pairs.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be 0 to {MOST_BITS}")

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            keys, rows = golay_keys(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.astype(np.int32)), pa.array(own[rows])], names=["key", "fingerprint"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            a, b = _forest(*(np.concatenate(x) for x in zip(*parts)), most_bits)
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, own = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            own = own.view(np.uint64)
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if last or held and held[-1][0][-1] != keys[0]:
                yield compared([*held, (keys[:last], own[:last])])
                held = []
            held.append((keys[last:], own[last:]))
        if held:
            yield compared(held)

    keyed = prints.select("fingerprint").distinct().mapInArrow(with_keys, "key int, fingerprint long")
    return (keyed.repartition("key").sortWithinPartitions("key", "fingerprint")
            .mapInArrow(links, "a long, b long").distinct())


def _with_components(docs: DataFrame, carry: list[str], shingle: int, most_bits: int) -> DataFrame:
    """(doc, id, fingerprint, root, component_id); ``root`` tells components apart, also those
    without any doc_id."""
    carried = F.struct(*carry).alias("doc")
    marked = materialise(docs.select(carried, F.col("doc_id").alias("id"),
                                     simhash_column(F.col("text"), shingle).alias("fingerprint")),
                         "fingerprints")
    firsts = materialise(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "firsts")
    roots = connected_components(near_fingerprints(firsts, most_bits))
    rooted = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.join(least, "root").select("fingerprint", "root", "component_id")
    return marked.join(components, "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4,
                    carry: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the least doc_id that a document is linked with.

    Documents whose fingerprints differ in at most ``most_bits`` bits are linked, also through
    others. ``carry`` names the columns to return, all by default. A null doc_id only counts where
    a component has no other.
    """
    carry = carry or without(docs, "fingerprint", "component_id")
    return _with_components(docs, carry, shingle, most_bits).select("doc.*", "fingerprint", "component_id")


def one_of_near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """One row of each component: one of those with its least doc_id, or with none if it has no doc_id.

    Where several different rows have that doc_id, a hash of their columns decides, the same way each
    time. Ids and hashes alone choose the rows; the documents are only read again to pick them out.
    """
    row = F.xxhash64(*docs.columns, *(F.col(f"`{c}`").isNull() for c in docs.columns)).alias("_row")
    found = _with_components(docs.select("doc_id", "text", row), ["_row"], shingle, most_bits)
    copies = (found.where(F.col("id").eqNullSafe(F.col("component_id")))
              .groupBy("root", "id", "doc._row").agg(F.count("*").alias("copies")))
    chosen = copies.groupBy("root").agg(F.min(F.struct("_row", "id", "copies")).alias("row")).select("row.*")
    chosen = materialise(chosen, "chosen-documents")

    def picked(of: DataFrame) -> DataFrame:
        same = (F.col("_row") == F.col("_chosen")) & F.col("doc_id").eqNullSafe(F.col("_id"))
        keys = of.select(F.col("_row").alias("_chosen"), F.col("id").alias("_id"))
        return docs.withColumn("_row", row).join(keys, same, "left_semi")

    repeated = chosen.where("copies > 1")
    if repeated.isEmpty():
        return picked(chosen).drop("_row")
    once = picked(repeated).dropDuplicates(["_row", "doc_id"])
    return picked(chosen.where("copies = 1")).unionByName(once).drop("_row")
