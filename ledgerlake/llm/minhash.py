"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A document is the set of its shingles. Sketches find candidates and the full sets decide. They come from
fast similarity sketching: in each round every shingle falls into a place of the sketch, and a place
keeps the least value of the first round that reached it. Rounds past the sketch's size give shingles a
set place each, so all places are full in the end, also for a set of one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.tables import materialise, without
from ledgerlake.llm.vocabulary import Remembered

#: Documents share a candidate key if one of BANDS bands of ROWS places agrees. At a similarity of 0.8,
#: 1 pair in 20 million shares none.
BANDS, ROWS = 32, 4
PLACES = BANDS * ROWS
#: Hashes that a sketch works on at a time.
BLOCK = 1 << 14
#: Sets are compared with each other in parts of about so many shingles; a set counts as LEAST_WEIGHT or more.
PART, LEAST_WEIGHT = 100_000, 250


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_set(text: str | None, shingle: int, word: Remembered) -> np.ndarray:
    """The hashes of the text's distinct shingles in ascending order.

    Words are separated by ASCII white space, A to Z in lower case. Fewer words than a shingle are one
    shingle; no words, none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(word.__getitem__, words), np.uint64, len(words))
    size = min(shingle, len(words))
    if not size:
        return hashes
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = _mixed(runs + hashes[i:len(words) - size + 1 + i])
    return np.unique(runs)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """PLACES values, of which two sets share about as large a part as their similarity."""
    least = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    at_once = max(1, BLOCK // len(shingles))
    for first in range(0, 2 * PLACES, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * PLACES), dtype=np.uint64)[:, None]
        hashes = _mixed(shingles[None, :] ^ _mixed(rounds + np.uint64(1)))
        places = np.where(rounds < PLACES, hashes % np.uint64(PLACES), rounds - np.uint64(PLACES))
        values = rounds << np.uint64(48) | hashes >> np.uint64(16)
        np.minimum.at(least, np.broadcast_to(places, values.shape).ravel().astype(np.int64), values.ravel())
        if least.max() >> np.uint64(48) < 2 * PLACES:
            break
    return least


def band_keys(places: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of a sketch."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in places.reshape(BANDS, ROWS).T:
        keys = _mixed(keys + row)
    return keys.view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches of up to 500 rows with the shingle sets of their last column."""
    word = Remembered(xxhash.xxh64_intdigest)
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            yield part, [shingle_set(t, shingle, word) for t in part.columns[-1].to_pylist()]


def _identity(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def _marked(docs: DataFrame, shingle: int) -> DataFrame:
    """(row, n_shingles, same, keys, source): ``same`` names the set and ``source`` finds its text."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, np.ndarray] = {}
        for part, sets in _sets(batches, shingle):
            names, keys = [_identity(s) for s in sets], []
            for name, own in zip(names, sets):
                if name is not None and name not in known:
                    if len(known) == 4096:
                        known.clear()
                    known[name] = band_keys(sketch(own))
                keys.append(None if name is None else known[name])
            yield pa.RecordBatch.from_arrays(
                [part.columns[0], pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), part.columns[1]],
                names=["row", "n_shingles", "same", "keys", "source"])

    kind = docs.select("row").schema[0].dataType.simpleString()
    return docs.select("row", F.xxhash64("text").alias("source"), "text").mapInArrow(
        mark, f"row {kind}, n_shingles long, same binary, keys array<long>, source long")


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """(same, shingles) for the sets in ``wanted`` (same, source), from one text of each."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, shingle):
            yield pa.RecordBatch.from_arrays(
                [pa.array([_identity(s) for s in sets], pa.binary()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["same", "shingles"])

    texts = (docs.select("text", F.xxhash64("text").alias("source")).join(wanted, "source", "left_semi")
             .select("text").distinct())
    found = texts.mapInArrow(hashed, "same binary, shingles array<long>")
    return found.join(wanted, "same", "left_semi").dropDuplicates(["same"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are similar enough."""
    own, other = (sets.select(F.col("same").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    return pairs.join(own, "a").join(other, "b").where(100 * shared >= percent * union).select("a", "b")


def _linked(sets: list[np.ndarray], roots: list[bytes], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets that connect what different roots have kept apart so far."""
    size = np.array([len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(times > 1) - 1  # only shingles that several sets have matter
    row, column = np.repeat(np.arange(len(sets)), size)[times[column] > 1], common[column[times[column] > 1]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(common[-1]) + 1, 4096):
        low, high = np.searchsorted(column, [first, first + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[low:high], column[low:high] - first] = 1
        shared += has @ has.T
    number, shared = np.unique(np.array(roots, object), return_inverse=True)[1], shared.astype(np.int64)
    similar = 100 * shared >= percent * (size[:, None] + size - shared)
    for i, j in np.argwhere(np.triu(similar & (number[:, None] != number))).tolist():
        if number[i] != number[j]:
            number[number == number[j]] = number[i]
            yield i, j


def _links_within(pools: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between similar sets of each part of a pool. Rows: (pool, part, same, root, shingles)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            ends = [(names[i], names[j]) for i, j in _linked(sets, roots, percent)]
            return pa.RecordBatch.from_arrays(
                [pa.array([e[k] for e in ends], pa.binary()) for k in range(2)], names=["a", "b"])

        own, names, roots, sets = None, [], [], []
        for batch in batches:
            shingles = batch.column(4)
            values, ends = shingles.flatten().to_numpy(), np.cumsum(shingles.value_lengths().to_numpy())
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for key, name, root, part in zip(keys, batch.column(2).to_pylist(), batch.column(3).to_pylist(),
                                             np.split(values, ends[:-1])):
                if key != own:
                    if sets:
                        yield found()
                    own, names, roots, sets = key, [], [], []
                names.append(name)
                roots.append(root)
                sets.append(part.copy())
        if sets:
            yield found()

    sorted_ = pools.repartition("pool", "part").sortWithinPartitions("pool", "part")
    return sorted_.mapInArrow(compare, "a binary, b binary")


def _links(docs: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of ``sets`` (same, n, keys, source).

    Keys with the same least set form a pool. Its sets are compared with that one first, which connects
    most of what belongs together. In pools that are still apart all sets are compared, in parts of a
    bounded size, of which each pair has a task of its own.
    """
    keyed = sets.select(F.explode("keys").alias("key"), "same", "n")
    firsts = keyed.groupBy("key").agg(F.min(F.struct("same", "n")).alias("first"), F.count("*").alias("sets"))
    firsts = materialise(firsts.where("sets > 1").select("key", "first"), "first-sets")
    pools = materialise(keyed.join(firsts, "key").select("first", "same", "n").distinct(), "pools")
    wanted = pools.select("same").distinct().join(sets.select("same", "source"), "same")
    full = materialise(_full_sets(docs, materialise(wanted, "wanted-sets"), shingle), "full-sets")
    near = 100 * F.least("first.n", "n") >= percent * F.greatest("first.n", "n")
    pairs = pools.where((F.col("first.same") != F.col("same")) & near).select(
        F.col("first.same").alias("a"), F.col("same").alias("b"))
    links = materialise(_similar(materialise(pairs, "pairs"), full, percent), "links")
    rooted = pools.join(connected_components(links), F.col("same") == F.col("node"), "left").select(
        F.col("first.same").alias("pool"), "same", "n", F.coalesce("root", "same").alias("root"))
    size = F.ceil(F.sum(F.greatest("n", F.lit(LEAST_WEIGHT))) / PART).cast("int")
    apart = rooted.groupBy("pool").agg(F.min("root").alias("low"), F.max("root").alias("high"), size.alias("parts"))
    apart = materialise(apart.where("low <> high").select("pool", "parts"), "pools-apart")
    members = materialise(rooted.join(apart, "pool").select("pool", "parts", "same", "root"), "sets-apart")
    own = F.pmod(F.xxhash64("same"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    members = members.join(full, "same").select("pool", own.alias("own"), other, "same", "root", "shingles")
    members = members.select("pool", F.struct(F.least("own", "other"), F.greatest("own", "other")).alias("part"),
                             "same", "root", "shingles")
    return links.unionByName(_links_within(members, percent))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80,
                    carry: list[str] | None = None) -> DataFrame:
    """Add ``n_shingles`` (the size of a document's set), ``component_id`` and ``kept``.

    Documents are linked if their sets' intersection is ``percent`` or more of their union, and
    ``component_id`` is the least doc_id that a document is linked with, also through others. It is kept
    if that is its own. Texts without words, null ones too, are linked with nothing. Rows that repeat a
    doc_id are documents of their own; a null doc_id counts only where a component has no other, and is
    never kept. ``carry`` names the columns to return, all by default; those named like new ones go.
    """
    carry = carry or without(docs, "n_shingles", "component_id", "kept")
    rows = docs.select(F.struct(*carry, F.col("doc_id").alias("_doc_id")).alias("row"), "text")
    marked = materialise(_marked(rows, shingle), "shingle-sets")
    sets = marked.where("same IS NOT NULL").groupBy("same").agg(
        F.min("row._doc_id").alias("least"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys"),
        F.min("source").alias("source"))
    sets = materialise(sets, "distinct-sets")
    roots = connected_components(_links(docs, sets, shingle, percent))
    rooted = sets.join(roots, F.col("same") == F.col("node"), "left").select(
        "same", "least", F.coalesce("root", "same").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    components = materialise(rooted.join(least, "root").select("same", "component_id"), "components")
    own = F.col("row._doc_id")
    component = F.when(F.col("same").isNull(), own).otherwise(F.col("component_id"))
    return marked.join(components, "same", "left").select(
        *(F.col(f"row.`{c}`") for c in carry), "n_shingles", component.alias("component_id"),
        F.coalesce(own == component, F.lit(False)).alias("kept"))
