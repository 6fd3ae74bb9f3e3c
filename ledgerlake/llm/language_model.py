"""Scoring texts by a log-bilinear language model trained with noise-contrastive estimation.

The model predicts each word from up to 32 before it. Every word that makes up 1/20,000 of the corpus or
more has vectors of its own. Rarer ones share an output with words of about their frequency and are told
apart by their own counts. Every task learns from all its texts, and the model is the mean of what the
tasks learned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import bilinear
from ledgerlake.llm.tables import materialise, without

#: The least share of all tokens that gives a word an output of its own, so there are 20,000 at most.
OWN_SHARE = 1 / 20_000
#: Outputs for the other common words.
SHARED_OUTPUTS = 63
#: Tokens that a task takes together.
TOKENS_HELD = 65_536
#: The most frequent words, which every task knows; counts of all others are joined.
COMMON_WORDS = 200_000
#: Words that a task counts before it passes the counts on.
WORDS_HELD = 500_000
#: Ends every text. No word can be white space.
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case, then the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(tokens(text.as_py()))
                if len(held) > WORDS_HELD:
                    yield _rows(held)
                    held.clear()
        yield _rows(held)

    return (texts.select("text").mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _rows(counts: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                       pa.array(list(counts.values()), pa.int64())], names=["word", "n"])


@dataclass
class Words:
    """What every task knows of the common words, by rank; the last entry stands for all others."""

    rank: dict[bytes, int]
    counts: np.ndarray
    outputs: np.ndarray

    @classmethod
    def by_frequency(cls, common: list[tuple[bytes, int]], total: int) -> Words:
        """Beyond the words with an output each, outputs get about equal shares of all tokens."""
        counts = np.array([n for _, n in common] + [0], np.int64)
        own = int((counts[:-1] >= OWN_SHARE * total).sum())
        outputs = np.arange(len(counts))
        shared = np.cumsum(counts[own:-1])
        if shared.size:
            outputs[own:-1] = own + np.minimum(SHARED_OUTPUTS - 1, SHARED_OUTPUTS * shared // (shared[-1] + 1))
        outputs[-1] = own + SHARED_OUTPUTS
        return cls({w: i for i, (w, _) in enumerate(common)}, counts, outputs)

    def ranks(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.rank.get, words, repeat(len(self.rank))), np.int64, len(words))


def _held(texts: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Texts in lists of about ``TOKENS_HELD`` tokens; a longer text is in a list of its own or the last."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= TOKENS_HELD:
            yield held
            held, size = [], 0
    if held:
        yield held


def trained(texts: DataFrame, words: Broadcast[Words], start: list[np.ndarray]) -> list[np.ndarray]:
    """The model after one pass over the column ``text``, beginning from ``start``.

    Each task improves a copy with all its texts. The copies' mean, by the tokens that each has seen,
    is as large as the model, whatever the size of the corpus.
    """
    begun = texts.sparkSession.sparkContext.broadcast(start)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, learner = words.value, bilinear.Learner(begun.value, begun.value)
        outputs = (known.outputs[known.ranks(tokens(text.as_py()))] for batch in batches for text in batch.column(0))
        for held in _held(outputs):
            for part in bilinear.slices(held):
                learner.learn(part)
        if learner.seen:
            values = np.concatenate([x.ravel() for x in learner.model]).astype(float) * learner.seen
            yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(values))), "value": pa.array(values),
                                              "seen": pa.array(np.full(len(values), learner.seen))})

    copies = texts.select("text").mapInArrow(learn, "place long, value double, seen long")
    mean = copies.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toArrow()
    if not mean.num_rows:
        return start
    values = np.empty(mean.num_rows, np.float32)
    values[mean["place"].to_numpy()] = mean["value"].to_numpy()
    ends = np.cumsum([x.size for x in start])
    return [part.reshape(x.shape) for part, x in zip(np.split(values, ends[:-1]), start)]


def score(docs: DataFrame, held_out: str, carry: list[str] | None = None) -> DataFrame:
    """Add ``lm``: n_tokens, n_known, train_tokens, base_score and score of each text.

    The model learns from rows where the column ``held_out`` isn't true. n_known counts tokens seen
    there, train_tokens all tokens there. base_score adds up log10((c + 1) / (N + V + 1)) for each
    token's count c, with N tokens and V distinct ones; score is the log10 probability by the model,
    in which all unseen words are one. A null text is empty.
    """
    spark = docs.sparkSession
    learn = docs.where(~F.coalesce(held_out, F.lit(False)))
    counts = materialise(word_counts(learn), "word-counts")
    total, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    # words seen once show how likely unseen ones are, so they are never common
    common = [(bytes(r["word"]), r["n"]) for r in counts.where("n > 1").orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()]
    ranked = Words.by_frequency(common, total)
    words = spark.sparkContext.broadcast(ranked)
    size = ranked.outputs[-1] + 1
    frequent = np.bincount(ranked.outputs, ranked.counts, size)
    frequent[-1] = total - frequent.sum()
    network = trained(learn, words, bilinear.weights(frequent))
    # within an output, words by their counts; of rare words' counts, some goes to unseen ones
    shares = frequent[ranked.outputs]
    within = np.log10(np.maximum(ranked.counts, 1) / np.maximum(shares, 1))
    within[-1] = 0
    rare_total, rare_distinct = total - int(ranked.counts.sum()), distinct - len(common)
    discount = once / (once + 2 * twice) if rare_distinct and once else 0.0
    unseen = float(np.log10((discount * rare_distinct + 1) / (rare_total + 1)))
    model = spark.sparkContext.broadcast((network, within))

    @F.pandas_udf("n_tokens long, n_common long, base double, model double, rare array<binary>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, (network, within) = words.value, model.value
        base = np.log10(known.counts + 1)
        for texts in batches:
            rows = []
            for held in _held((np.array(tokens(text), object) for text in texts)):
                ranks = [known.ranks(own) for own in held]
                found = np.concatenate([bilinear.log_probabilities(network, part)
                                        for part in bilinear.slices([known.outputs[r] for r in ranks])])
                ends = np.cumsum([len(own) for own in held])
                for own, rank, logs in zip(held, ranks, np.split(found, ends[:-1])):
                    rare = own[rank == len(known.rank)].tolist()
                    rows.append((len(own), len(own) - len(rare), base[rank].sum(),
                                 logs.sum() / np.log(10) + within[rank].sum(), rare))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_common", "base", "model", "rare"])

    parts = materialise(docs.select(F.monotonically_increasing_id().alias("row"), scored("text").alias("part"),
                                    F.struct(*(carry or without(docs, "lm"))).alias("doc")), "scores")
    rare_counts = counts.where(F.col("n") <= (common[-1][1] if len(common) == COMMON_WORDS else 1))
    each = parts.select("row", F.explode("part.rare").alias("word")).join(rare_counts, "word", "left")
    rare = each.groupBy("row").agg(
        F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("base"),
        F.sum(F.coalesce(F.log10((F.col("n") - discount) / (rare_total + 1)), F.lit(unseen))).alias("model"))
    part, none = F.col("part"), F.lit(0.0)
    return parts.join(rare, "row", "left").select("doc.*", F.struct(
        part["n_tokens"].alias("n_tokens"), (part["n_common"] + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (part["base"] + F.coalesce("base", none) - part["n_tokens"] * float(np.log10(total + distinct + 1))
         ).alias("base_score"),
        (part["model"] + F.coalesce("model", none)).alias("score")).alias("lm"))
