"""Tests of the fingerprints."""

from pyspark.sql import functions as F

from ledgerlake.llm import syncmers


def test_short_texts_have_fingerprints_of_their_own(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(n)) for n in (1, 4, 5, 6, 7) for i in range(30)]
    pairs = spark.createDataFrame(list(zip(texts, texts[1:])), "a string, b string")
    found = syncmers.with_anchors(pairs, {"a": "left", "b": "right"}).select(
        F.size("left").alias("n"), syncmers.likeness(F.col("left"), F.col("right")).alias("alike")).collect()
    assert all(r["n"] > 0 and r["alike"] == 0 for r in found)


def test_a_text_without_words_has_no_anchor(spark):
    docs = spark.createDataFrame([("",), (" \n",), (None,)], "a string")
    assert [r["left"] for r in syncmers.with_anchors(docs, {"a": "left"}).collect()] == [[], [], []]
