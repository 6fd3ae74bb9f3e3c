"""Rejecting documents that a public vocabulary splits in an unusual way.

Prose of one language takes a typical number of characters per token, seldom falls back to
single bytes, and spreads over many tokens. Markup remains, encoded data, keyboard noise and
endless repeats do not. What is typical is measured per language over the whole corpus, in a way
that holds while up to a third of a language's documents are junk, also if all of it is alike.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgerlake.llm.tables import materialise, without
from ledgerlake.llm.vocabulary import Remembered, tokenizer_file

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
RATES = ("chars_per_token", "fallback_share", "token_entropy")
SYMBOLS = "#*$%&|<>"

#: Entropy is taken in blocks of this many tokens, since longer texts have more of it.
BLOCK = 64

#: Half-width of a band in standard deviations, and the least that it can be for each rate.
DEVIATIONS = 3.5
LEAST = {"chars_per_token": 0.03, "fallback_share": 0.05, "token_entropy": 0.02}
#: Rates of longer texts stray less by chance. Beyond this many tokens, only their subjects differ.
STEADY_TOKENS = 4096
#: Standard deviations within which half of a normal distribution lies.
HALF_WITHIN = 0.6745
#: With this many documents in a language, its bands are twice as wide as with very many.
FEW = 20
#: Steps of one percentile range when the densest half of a language's documents is looked for.
STEPS = 40


@lru_cache(maxsize=2)
def _word_encoder(path: str) -> tuple[Remembered, int, int]:
    """Ids of a word, and the range of ids that stand for single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    single = [i for i in range(model.vocab_size()) if model.is_byte(i)]
    return (Remembered(lambda w: array("I", model.encode(w.decode("utf-8", "replace"))).tobytes()),
            min(single, default=0), max(single, default=-1))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, until = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, until)
            until = i + 3
    return covered


def block_entropy(ids: np.ndarray) -> float:
    """Mean entropy of blocks of BLOCK tokens, as a share of the most that they can have.

    The last block ends with the text and may overlap the one before; a shorter text is one block.
    """
    size = min(len(ids), BLOCK)
    if size < 2:
        return 0.0
    whole = len(ids) // size * size
    blocks = ids[:whole].reshape(-1, size)
    if whole < len(ids):
        blocks = np.concatenate([blocks, ids[None, -size:]])
    blocks = np.sort(blocks, axis=1)
    new = np.ones(blocks.shape, bool)
    new[:, 1:] = blocks[:, 1:] != blocks[:, :-1]
    counts = np.diff(np.append(np.flatnonzero(new), blocks.size))
    return 1 - float((counts * np.log2(counts)).sum()) / blocks.size / float(np.log2(size))


def _measure(text: str | None, encode: Remembered, low: int, high: int) -> tuple:
    text = text or ""
    data = text.encode("utf-8", "replace")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    ids = np.frombuffer(b"".join(map(encode.__getitem__, words)), np.uint32)
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    if ids.size:
        rates = chars / ids.size, np.count_nonzero((ids >= low) & (ids <= high)) / ids.size, block_entropy(ids)
    else:
        rates = 0.0, 0.0, 0.0
    return (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), ids.size, *rates)


def text_measures(text: Column, vocabulary: str = "piece_bpe_32k.model",
                  tokenizer_dir: str | None = None) -> Column:
    """Struct of the counts and rates of a text; all zero for a null or wordless text.

    Words are separated by ASCII white space and encoded one by one. token_entropy is that of
    block_entropy.
    """
    fields = ", ".join([*(f"{c} long" for c in COUNTS), *(f"{c} double" for c in RATES)])

    @F.pandas_udf(fields)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _word_encoder(tokenizer_file(vocabulary, tokenizer_dir))
        for texts in batches:
            yield pd.DataFrame([_measure(t, *encoder) for t in texts], columns=[*COUNTS, *RATES])

    return measure(text)


def _strayed(rate: str) -> Column:
    """How far a document's rate is from the middle, in the unit of ``spread``."""
    return F.abs(F.col("quality")[rate] - F.col(f"middle.{rate}")) * F.sqrt(
        F.least(F.col("quality.n_tokens"), F.lit(STEADY_TOKENS)))


def _densest_half(rate: str) -> Column:
    """Middle of the shortest range that holds half of the values."""
    at = F.percentile_approx(F.col("quality")[rate], [i / STEPS for i in range(STEPS + 1)], 1000)
    return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(STEPS // 2)), lambda i: F.struct(
        (F.get(at, i + STEPS // 2) - F.get(at, i)).alias("width"),
        ((F.get(at, i + STEPS // 2) + F.get(at, i)) / 2).alias("middle"))))["middle"]


def typical_rates(measured: DataFrame) -> DataFrame:
    """(language, n, middle, spread): where the rates of a language's prose lie, from n documents.

    Junk on one side pulls a median along, so the first middle is that of the densest half. What is
    within three standard deviations of it then gives middle and spread anew. Copies count once.
    """
    once = materialise(measured.select("language", F.struct(*(
        F.col("quality")[c].alias(c) for c in ("n_tokens", *RATES))).alias("quality")).distinct(), "rates")

    def beside(found: DataFrame) -> GroupedData:
        return once.join(F.broadcast(found), "language").groupBy("language")

    def each(of: Callable[[str], Column]) -> Column:
        return F.struct(*(of(rate).alias(rate) for rate in RATES))

    def half(value: Column) -> Column:
        return F.percentile_approx(value, 0.5, 1000)

    def near(rate: str, value: Column) -> Column:
        return F.when(_strayed(rate) <= 3 * F.col(f"spread.{rate}"), value)

    found = once.groupBy("language").agg(each(_densest_half).alias("middle"))
    found = beside(found).agg(F.any_value("middle").alias("middle"),
                              each(lambda r: half(_strayed(r)) / HALF_WITHIN).alias("spread"))
    found = beside(found).agg(F.any_value("spread").alias("spread"),
                              each(lambda r: half(near(r, F.col("quality")[r]))).alias("middle"))
    return beside(found).agg(F.count("*").alias("n"), F.any_value("middle").alias("middle"),
                             each(lambda r: half(near(r, _strayed(r))) / HALF_WITHIN).alias("spread"))




def with_verdict(docs: DataFrame, carry: Sequence[str] | None = None, **tokenizer: str
                 ) -> DataFrame:
    """Add ``quality``: the measures, base_failed and kept. ``carry`` names the columns to return
    beside it, all by default; an older ``quality`` column is replaced.

    base_failed: under 50 words, or over half of them in repeated three-word windows. Other
    documents are kept if each rate lies in the band of their language (``lang``; null or
    missing counts as one language), which is wider for short texts and for languages of few
    documents. Documents that pass the base rules shape the bands.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    carried = F.struct(*(carry or without(docs, "quality")))
    m = F.col("quality")
    measured = materialise(
        docs.select(carried.alias("doc"), lang.alias("language"),
                    text_measures(F.col("text"), **tokenizer).alias("quality"))
        .withColumn("quality", m.withField("base_failed", (m["n_words"] < 50)
                                           | (100 * m["n_repeat_words"] > 50 * m["n_words"]))),
        "quality")
    typical = typical_rates(measured.where(~m["base_failed"]))
    inside = F.lit(True)
    for rate, least in LEAST.items():
        # both sides are times the root of the tokens, as the spread is
        width = F.greatest(DEVIATIONS * F.col(f"spread.{rate}"), least * F.sqrt(
            F.least(m["n_tokens"], F.lit(STEADY_TOKENS))))
        inside = inside & (_strayed(rate) <= width * (1 + FEW / F.col("n")))
    return measured.join(F.broadcast(typical), "language", "left").select(
        "doc.*", m.withField("kept", ~m["base_failed"] & F.coalesce(inside, F.lit(True)))
        .alias("quality"))
