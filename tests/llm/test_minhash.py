"""Near-duplicate documents by shingle sets, against comparing all documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import minhash
from tests.llm.conftest import ODD, prose


def plain_set(text: str | None, k: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def plain_components(docs: list[tuple[int | None, str | None]], k: int, percent: int) -> list[int | None]:
    sets = [plain_set(t, k) for _, t in docs]
    part = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                part = [part[j] if p == part[i] else p for p in part]
    ids = [[d for (d, _), p in zip(docs, part) if p == own and d is not None] for own in part]
    return [min(x, default=None) for x in ids]


def edited(text: str, share: float, rng: random.Random) -> str:
    """Made-up near copies: some words replaced."""
    return " ".join("x%d" % rng.randrange(10**6) if rng.random() < share else w for w in text.split())


@pytest.mark.parametrize("k, part", [(2, 100_000), (5, 1000)])
def test_components_equal_those_of_all_pairs(spark, make_docs, monkeypatch, k, part):
    monkeypatch.setattr(minhash, "PART", part)
    rng = random.Random(k)
    texts = list(ODD) + ["One  TWO\nthree", "one two three", "one two four", "ONE"]
    for seed in range(6):
        base = prose(120, seed)
        texts += [base] * 3 + [edited(base, share, rng) for share in (0.01, 0.03, 0.05, 0.08) for _ in range(6)]
    rng.shuffle(texts)
    ids = rng.sample(range(-500, 5000), len(texts))
    found = {r.doc_id: r for r in minhash.near_duplicates(make_docs(texts, ids), k).collect()}
    assert len(found) == len(texts)
    for own, text, expected in zip(ids, texts, plain_components(list(zip(ids, texts)), k, 80)):
        assert found[own].component_id == expected
        assert found[own].n_shingles == len(plain_set(text, k))
        assert found[own].kept == (own == expected)


def test_sets_that_only_others_connect_are_linked(spark, make_docs):
    words = [f"w{i}" for i in range(400)]  # a chain whose ends have little in common
    texts = [" ".join(words[i:i + 200]) for i in range(0, 200, 8)]
    found = minhash.near_duplicates(make_docs(texts, list(range(10, 10 + len(texts)))), 2)
    assert {r.component_id for r in found.collect()} == {10}


def test_repeated_and_missing_ids(spark, make_docs):
    same, other = prose(50, 1), prose(50, 2)
    docs = make_docs([same, same, same, other, None, ""], [7, 7, None, None, 3, None])
    rows = [(r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect()]
    assert sorted(rows, key=str) == sorted(
        [(7, 7, True), (7, 7, True), (None, 7, False), (None, None, False), (3, 3, True), (None, None, False)], key=str)


def test_no_rows_and_clashing_columns(spark, make_docs):
    docs = make_docs(["a b c", "a b c"]).withColumns({"component_id": F.lit("x"), "same": F.lit(1), "row": F.lit(2)})
    found = minhash.near_duplicates(docs)
    assert found.columns == [*docs.drop("component_id").columns, "n_shingles", "component_id", "kept"]
    assert sorted((r.doc_id, r.component_id, r.row) for r in found.collect()) == [(0, 0, 2), (1, 0, 2)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 40, 3000])
def test_sketches_estimate_similarity(size):
    rng = np.random.default_rng(size)
    a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
    b = np.concatenate([a[: size * 9 // 10], rng.integers(0, 1 << 63, size // 10, dtype=np.uint64)])
    agree = np.mean(minhash.sketch(a) == minhash.sketch(b)) if len(b) else 0
    assert abs(agree - len(np.intersect1d(a, b)) / len(np.union1d(a, b))) < 0.2
    assert (minhash.sketch(a) < np.iinfo(np.uint64).max).all()
