"""Tests of the quality rules; all texts and measures are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import quality

SYLLABLES = ["ka", "lo", "mi", "ter", "en", "su", "ra", "ble", "ti", "on", "ing", "the", "ver", "al"]


def text(seed: int, mark: bool) -> str:
    """Words of one vocabulary; as junk, each with signs of lost markup behind it."""
    words = random.Random(0)
    known = ["".join(words.choices(SYLLABLES, k=words.randint(1, 4))) for _ in range(2000)]
    rng = random.Random(seed)
    return " ".join(w + (rng.choice(["###", "%%%", "&&&", "$$$"]) if mark else "")
                    for w in rng.choices(known, k=rng.randint(80, 400)))


@pytest.mark.parametrize("copies", [1, 60])
def test_junk_is_rejected_however_much_of_it_there_is(spark, copies):
    good = [(i, text(i, False), "en") for i in range(240)]
    junk = [(1000 + i, text(i, True), "en") for i in range(100)]
    hot = [(2000 + i, junk[0][1], "en") for i in range(copies)]
    docs = spark.createDataFrame(good + junk + hot, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in quality.with_verdict(docs).where("quality.kept").collect()}
    assert len([i for i in kept if i >= 1000]) <= 5
    assert len([i for i in kept if i < 1000]) >= 230


def test_languages_of_few_documents_keep_their_prose(spark):
    docs = spark.createDataFrame([(i, text(i, False), f"l{i // 3}") for i in range(12)],
                                 "doc_id long, text string, lang string")
    assert quality.with_verdict(docs).where(~F.col("quality.kept")).count() == 0


def test_entropy_of_blocks():
    assert quality.block_entropy(np.arange(64)) == pytest.approx(1)
    assert quality.block_entropy(np.zeros(500, np.uint32)) == pytest.approx(0)
    assert quality.block_entropy(np.array([1, 1, 2, 2])) == pytest.approx(0.5)
    assert quality.block_entropy(np.tile(np.arange(64), 3)[:150]) == pytest.approx(1)
    assert quality.block_entropy(np.array([7])) == 0
