"""Ranked search, against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerlake.llm import search
from tests.llm.conftest import ODD, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs: list[tuple[int | None, str | None]], query: str | None, most: int) -> list[tuple]:
    counts = [(i, Counter(plain_terms(t))) for i, t in docs if plain_terms(t)]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    scores = []
    for i, own in counts:
        m = 100 - 25 + 25 * sum(own.values()) * n_docs // n_terms
        score = 0
        for term in plain_terms(query):
            df = sum(term in c for _, c in counts)
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            score += w * (10**9 * own[term] // (1000 * own[term] + 12 * m))
        if score > 0:
            scores.append((-score, i is not None, i or 0))
    return [(rank, i if known else None, -s) for rank, (s, known, i) in enumerate(sorted(scores)[:most], 1)]


def made_up_documents() -> list[tuple[int | None, str | None]]:
    rng = random.Random(4)
    words = " ".join(prose(400, 9).split()).split()
    texts = list(ODD) + [" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(1, 60)))
                         for _ in range(300)]
    texts += [texts[-1]] * 30  # ties
    ids = rng.sample(range(-50, 2000), len(texts) - 1) + [None]
    return list(zip(ids, texts))


@pytest.mark.parametrize("at_once", [3, 1000])
@pytest.mark.parametrize("depth", [1, 32])
def test_rankings_equal_full_scoring(spark, monkeypatch, at_once, depth):
    monkeypatch.setattr(search, "QUERIES", at_once)
    monkeypatch.setattr(search, "DEPTH", depth)
    docs = made_up_documents()
    asked = [(1, docs[40][1]), (2, docs[-1][1]), (3, "no-such-term"), (4, None), (5, ""), (None, "KA ka, Ka lo!"),
             (6, " ".join(t or "" for _, t in docs[13:23])), (6, "日本語 x")]
    queries = spark.createDataFrame(asked, "item_id long, text string").repartition(2)
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = [(r.item_id, r.rank, r.doc_id, r.score) for r in search.ranked_documents(rows, queries).collect()]
    expected = [(i, *r) for i, text in asked for r in plain_ranking(docs, text, 20)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "b")], "doc_id long, text string")
    queries = spark.createDataFrame([("x", 9, "B", 0)], "rank string, query int, text string, id int")
    found = search.ranked_documents(docs, queries)
    assert found.columns == ["query", "id", "rank", "doc_id", "score"]
    assert [(r.query, r.rank, r.doc_id) for r in found.orderBy("rank").collect()] == [(9, 1, 2), (9, 2, 1)]
    assert search.ranked_documents(docs.limit(0), queries).count() == 0
    assert search.ranked_documents(docs, queries.limit(0)).count() == 0
