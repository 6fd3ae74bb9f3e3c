"""Ranked lexical search: the best documents for each of many queries.

Every task ranks its own documents. It sorts them into one list per query term, highest impact first, and
reads a query's lists from the top. A document met in one list is scored in full at once, which marks its
places in the other lists as seen too. What no list has shown yet can score no more than the first unseen
places of all lists together, so reading stops once that is below the last place of the ranking.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import materialise, without

#: Queries that one pass over the documents answers; more are answered in blocks of this many.
QUERIES = 1000
#: A task ranks about this many documents or postings at a time, whichever it reaches first.
DOCUMENTS, POSTINGS = 20_000, 2_000_000
#: Places read from each list at first; later reads are longer.
DEPTH = 32
#: A missing doc_id comes before all others.
NO_ID = np.iinfo(np.int64).min
#: ASCII digits, letters and all bytes of other characters make up terms; A to Z become a to z.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def term_weight(documents: int, frequency: int) -> int:
    """Whole thousandths of the logarithm that makes rare terms count more."""
    return int(np.floor(1000 * np.log((2 * documents + 2) / (2 * frequency + 1))))


def impacts(times: np.ndarray, lengths: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What a term that occurs ``times`` in documents of these lengths adds per unit of its weight."""
    size = 100 - 25 + 25 * lengths * documents // all_terms
    return 1_000_000_000 * times // (1000 * times + 12 * size)


@dataclass
class Lists:
    """Some documents as postings, each a (document, term) with its impact.

    ``term``, ``impact`` and ``place`` are in document order, where ``first`` says where each document
    begins; ``place`` is the posting's number among ``ranked``, the documents of all lists one after
    the other, highest impact first. The list of a term begins at ``begins[term]``.
    """

    ids: np.ndarray
    first: np.ndarray
    term: np.ndarray
    impact: np.ndarray
    place: np.ndarray
    ranked: np.ndarray
    ranked_impact: np.ndarray
    begins: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, counts: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int) -> Lists:
        order = np.lexsort((-impact, term))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        document = np.repeat(np.arange(len(ids)), counts)
        return cls(ids, np.concatenate([[0], np.cumsum(counts)]), term, impact, place, document[order],
                   impact[order], np.searchsorted(term[order], np.arange(n_terms + 1)))

    def scored(self, documents: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Full scores of documents, and the places where the lists hold them."""
        sizes = self.first[documents + 1] - self.first[documents]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.first[documents] - ends + sizes, sizes)
        return np.add.reduceat(weights[self.term[at]] * self.impact[at], ends - sizes), self.place[at]

    def best(self, wanted: np.ndarray, weights: np.ndarray, best: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` best of ``best`` and these documents, as (score, doc_id) rows in order.

        ``weights`` holds the query's weight of each term and ``wanted`` the terms where it isn't 0.
        """
        at, end = self.begins[wanted].copy(), self.begins[wanted + 1]
        seen, met, depth = np.zeros(len(self.ranked), bool), np.zeros(len(self.ids), bool), DEPTH
        while True:
            for i in range(len(wanted)):  # past what is seen without a gap
                while at[i] < end[i] and seen[at[i]]:
                    ahead = seen[at[i]:min(end[i], at[i] + 4 * depth)]
                    at[i] += len(ahead) if ahead.all() else ahead.argmin()
            left = at < end
            bound = (weights[wanted[left]] * self.ranked_impact[at[left]]).sum()
            if not left.any() or len(best) == most and bound < best[-1, 0]:
                return best
            read = np.concatenate([self.ranked[a:min(a + depth, b)] for a, b in zip(at[left], end[left])])
            met_now = np.zeros(len(self.ids), bool)
            met_now[read] = True
            fresh = np.flatnonzero(met_now & ~met)
            met |= met_now
            scores, places = self.scored(fresh, weights)
            seen[places] = True
            if len(best) == most:
                good = scores >= best[-1, 0]
                fresh, scores = fresh[good], scores[good]
            best = np.concatenate([best, np.stack([scores, self.ids[fresh]], 1)])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))][:most]
            depth *= 2


def _counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, times): the length of each document with terms, and how often it has those of
    ``numbers``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part, sizes, own, times = batch.slice(i, 1000), [], [], []
                for text in part.column(1).to_pylist():
                    words = terms(text)
                    found = np.fromiter((numbers.get(w, -1) for w in words), np.int32, len(words))
                    term, n = np.unique(found[found >= 0], return_counts=True)
                    sizes.append(len(words))
                    own.append(term)
                    times.append(n)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(own, pa.list_(pa.int32())),
                     pa.array(times, pa.list_(pa.int64()))], names=["id", "n", "terms", "times"])

    counted = docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(
        count, "id long, n long, terms array<int>, times array<long>")
    return materialise(counted.where("n > 0"), "query-terms")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of a bounded number of documents and postings."""
    held, rows, postings = [], 0, 0
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            part = batch.slice(i, 1000)
            held.append(part)
            rows, postings = rows + part.num_rows, postings + len(part.column(2).flatten())
            if rows >= DOCUMENTS or postings >= POSTINGS:
                yield pa.Table.from_batches(held)
                held, rows, postings = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def _answers(docs: DataFrame, queries: list[list[bytes]], most: int) -> DataFrame:
    """(query, rank, doc_id, score) for queries given by their terms."""
    numbers = {t: i for i, t in enumerate(sorted({t for q in queries for t in q}))}
    counted = _counted(docs, numbers)
    documents, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = np.zeros(len(numbers), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[row["term"]] = row["count"]
    weight = np.array([term_weight(documents, n) for n in held_by.tolist()], np.int64)
    asked = []
    for query in queries:
        term, times = np.unique(np.array([numbers[t] for t in query], np.int64), return_counts=True)
        useful = (weight[term] > 0) & (held_by[term] > 0)
        asked.append((term[useful], weight[term[useful]] * times[useful]))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 2), np.int64) for _ in asked]
        for chunk in _chunks(batches):
            ids, n, own, times = (c.combine_chunks() for c in chunk.columns)
            counts = np.diff(own.offsets.to_numpy())
            lengths = np.repeat(n.to_numpy(), counts)
            lists = Lists.of(ids.fill_null(NO_ID).to_numpy(), counts, own.flatten().to_numpy(), impacts(
                times.flatten().to_numpy(), lengths, documents, all_terms), len(numbers))
            weights = np.zeros(len(numbers), np.int64)
            for i, (wanted, values) in enumerate(asked):
                weights[wanted] = values
                best[i] = lists.best(wanted, weights, best[i], most)
                weights[wanted] = 0
        found = np.concatenate([np.column_stack([np.full(len(b), i), b]) for i, b in enumerate(best)])
        found = found[found[:, 1] > 0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[:, 0]), pa.array(found[:, 2], mask=found[:, 2] == NO_ID), pa.array(found[:, 1])],
            names=["query", "doc_id", "score"])

    found = counted.mapInArrow(rank, "query long, doc_id long, score long")
    order = [F.desc("score"), F.asc_nulls_first("doc_id")]
    for group in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["query"]):  # so that no task ranks all tasks' rows
        found = (found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
                 .where(F.col("rank") <= most))
    return found


def ranked_documents(docs: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """Each query's ``most`` highest-scoring documents: the columns of ``queries`` but for ``text``, and
    ``rank`` (from 1), ``doc_id`` (long) and ``score``, which replace columns of these names.

    Equal scores go by doc_id, a missing one first. Documents without any of a query's terms aren't
    ranked, so a query may have fewer rows, and one without terms, or with null text, none. Repeated
    documents and queries each count. The queries are numbered and answered in blocks of QUERIES, whose
    texts must fit in the driver's memory.
    """
    keep = [c for c in without(queries, "rank", "doc_id", "score") if c.lower() != "text"]
    numbered = materialise(queries.select(
        F.monotonically_increasing_id().alias("query"), F.struct(F.lit(0), *keep).alias("item"), "text"), "queries")
    edges, total = [], 0
    for row in (numbered.groupBy(F.shiftright("query", 33).alias("part")).count().orderBy("part")).collect():
        edges += [(row["part"] << 33) + at for at in range(-total % QUERIES, row["count"], QUERIES)]
        total += row["count"]
    found = None
    for low, high in zip(edges, [*edges[1:], None]):
        block = numbered.where(F.col("query") >= low if high is None else F.col("query").between(low, high - 1))
        rows = block.orderBy("query").select("query", "text").collect()
        answers = _answers(docs, [terms(r["text"]) for r in rows], most)
        ids = docs.sparkSession.createDataFrame([(i, r["query"]) for i, r in enumerate(rows)], "at long, query long")
        answers = answers.withColumnRenamed("query", "at").join(ids, "at").drop("at")
        found = answers if found is None else found.unionByName(answers)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "query long, rank int, doc_id long, score long")
    return numbered.join(found, "query").select(
        *(F.col(f"item.`{c}`") for c in keep), "rank", "doc_id", "score")
