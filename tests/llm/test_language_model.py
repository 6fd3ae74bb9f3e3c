"""Tests of the language model against plain counts and sums; all texts are made up for the tests."""

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import bilinear, jobs, language_model
from tests.llm.conftest import ODD


def _model(outputs: int, seed: int = 1) -> list[np.ndarray]:
    random_ = np.random.default_rng(seed)
    return [x + random_.normal(0, 0.5, x.shape).astype(np.float32) for x in bilinear.weights(np.arange(outputs, 0, -1))]


def _plain(model: list[np.ndarray], text: np.ndarray) -> np.ndarray:
    """Log probabilities of all outputs at each place of a text, one place at a time."""
    vectors, classes, class_bias, members, member_bias = model
    rows = []
    for i in range(len(text)):
        before = text[max(0, i - bilinear.WINDOW):i]
        context = vectors[before].sum(axis=0) / max(1, len(before)) ** 0.5
        first, second = classes @ context + class_bias, members @ context + member_bias
        rows.append(((first - np.log(np.exp(first).sum()))[:, None]
                     + second - np.log(np.exp(second).sum(axis=1, keepdims=True))).ravel())
    return np.array(rows)


def test_probabilities_equal_a_plain_sum_and_add_up_to_one(monkeypatch):
    monkeypatch.setattr(bilinear, "BATCH", 50)  # texts are then cut, and several share a slice
    model, random_ = _model(30), np.random.default_rng(0)
    texts = [random_.integers(0, 30, n) for n in (1, 170, 3, 40, 1, 75)]
    found = np.concatenate([bilinear.log_probabilities(model, s) for s in bilinear.slices(texts)])
    plain = [_plain(model, t) for t in texts]
    assert np.allclose(np.exp(np.concatenate(plain)).sum(axis=1), 1, atol=1e-4)
    assert np.allclose(found, np.concatenate([p[np.arange(len(t)), t] for p, t in zip(plain, texts)]), atol=1e-3)


def test_slopes_point_where_the_estimate_rises():
    model, start = _model(12), bilinear.weights(np.arange(12, 0, -1))
    noise = [bilinear.NOISE * np.exp(start[2]), bilinear.NOISE * np.exp(start[4])]
    part = next(bilinear.slices([np.random.default_rng(3).integers(0, 12, n) for n in (60, 5, 90)]))

    def estimate() -> float:
        """How well real outputs and noise are told apart, for each output."""
        vectors, classes, class_bias, members, member_bias = (x.astype(float) for x in model)
        total = 0.0
        for context, output in zip(part.contexts(vectors).astype(float), part.outputs):
            of, own = divmod(int(output), member_bias.shape[1])
            for scores, drawn, real in ((classes @ context + class_bias, noise[0], of),
                                        (members[of] @ context + member_bias[of], noise[1][of], own)):
                chance = 1 / (1 + drawn * np.exp(-scores))
                total += np.log(chance[real]) + (drawn * np.log(1 - chance)).sum()
        return total / len(part.outputs)

    for weight, slope in zip(model, bilinear.slopes(model, noise, part)):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        middle, step = weight[place], 0.01
        weight[place] = middle + step
        above = estimate()
        weight[place] = middle - step
        below = estimate()
        weight[place] = middle
        assert slope[place] == pytest.approx((above - below) / (2 * step), rel=0.02, abs=1e-4)


def test_counts_and_base_scores_equal_plain_ones(spark, tmp_path):
    texts = [*ODD, *(f"word{i % 7} Word{i % 3} rare{i}" for i in range(40))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    words = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in enumerate(texts)}
    held_out = {i for i in words if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i in words if i not in held_out for w in words[i])
    total, distinct = sum(counts.values()), len(counts)
    rows = jobs.language_model_scores(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(words)
    for r in rows:
        own = words[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            r["doc_id"] in held_out, len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert r["score"] < 0


def test_unseen_texts_score_better_than_by_word_counts(spark):
    """Two made-up languages: the words before tell which one a text is in."""
    random_ = random.Random(5)
    texts = [" ".join(f"{'ab'[i % 2]}{int(random_.paretovariate(0.6)) % 300}" for _ in range(150)) for i in range(1500)]
    docs = spark.createDataFrame([(t, i % 10 == 3 or i % 10 == 6) for i, t in enumerate(texts)], "text string, held_out boolean")
    row = (language_model.score(docs, "held_out").where("held_out")
           .agg((F.sum("lm.score") - F.sum("lm.base_score")).alias("gain"), F.sum("lm.n_tokens").alias("n")).first())
    assert row["gain"] / row["n"] > 0.2  # knowing the language is worth log10(2) = 0.30


def test_no_rows_and_no_training_texts(spark):
    docs = spark.createDataFrame([("some words", True), (None, True)], "text string, held_out boolean")
    assert language_model.score(docs.limit(0), "held_out").count() == 0
    assert [r["lm"]["n_known"] for r in language_model.score(docs, "held_out").collect()] == [0, 0]
