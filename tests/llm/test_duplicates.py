"""Near-duplicate documents and lines, against comparing everything with everything."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import lines, simhash
from ledgerlake.llm.components import connected_components
from tests.llm.conftest import ODD, prose


def plain_simhash(text: str | None, k: int) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ODD)
def test_fingerprint_counts_bits_of_shingle_hashes(text):
    assert simhash.simhash(text, 4) % (1 << 64) == plain_simhash(text, 4)


def test_words_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    for bits in range(5 + 1):
        for own in prints[:60]:
            other = own
            for b in rng.choice(64, bits, replace=False):
                other ^= np.uint64(1 << int(b))
            keys = [set(simhash.golay_keys(np.array([x]))[0].tolist()) for x in (own, other)]
            assert keys[0] & keys[1]


def test_all_links_are_found_in_clusters_of_fingerprints(spark):
    rng = random.Random(5)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(60)}
    signed = [p - (p >> 63 << 64) for p in prints]
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4)
    parent = {p: p for p in signed}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(signed):
        for b in signed[:i]:
            if ((a ^ b) % (1 << 64)).bit_count() <= 4:
                parent[root(a)] = root(b)
    expected = {}
    for p in signed:
        expected.setdefault(root(p), set()).add(p)
    found = {p: {p} for p in signed}
    for row in connected_components(links).collect():
        found.setdefault(row.root, {row.root}).add(row.node)
        found.pop(row.node)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_components_of_a_long_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500)], "a long, b long")
    found = connected_components(chain).collect()
    assert {r.node for r in found} == set(range(1, 201)) and {r.root for r in found} == {0}
    assert connected_components(chain.limit(0)).count() == 0


def test_near_duplicate_documents_share_a_component(make_docs):
    text = prose(2000, 7)
    docs = make_docs([*ODD, text, text.replace("ka", "KA"), text + " end"], [*range(len(ODD)), 90, 91, 92])
    found = {r.doc_id: r for r in simhash.near_duplicates(
        docs.withColumn("fingerprint", F.lit("old"))).collect()}
    assert found[91].component_id == found[90].component_id == 90
    assert found[5].component_id == found[6].component_id == 5
    assert found[0].fingerprint == found[1].fingerprint == found[2].fingerprint == 0
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_component_stays(spark, make_docs):
    texts = [prose(300, 1)] * 5 + [prose(300, 2)] * 3 + [prose(300, 3)] * 2
    docs = make_docs(texts, [7, 7, 7, 9, None, None, None, None, None, None])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted(
        [(7, texts[0]), (0, texts[5]), (0, texts[8])])


def plainly_removed(texts: dict[int, str | None]) -> dict[int, str | None]:
    word, seen, kept = lines._hashed_words(), [], {}
    for i, text in sorted(texts.items()):
        left = []
        for line in (text or "").split("\n"):
            own = set(lines.Lines.of([line], word).shingle.tolist())
            if not own or not any(len(own & x) >= 0.8 * len(own | x) - 1e-9 for x in seen):
                left.append(line)
            if own:
                seen.append(own)
        kept[i] = None if text is None else "\n".join(left)
    return kept


def test_lines_that_match_an_earlier_one_are_removed(make_docs):
    rng = random.Random(9)
    base = [" ".join(prose(rng.randint(3, 70), s).split()) for s in range(25)]
    texts: list[str | None] = list(ODD[:8])
    for _ in range(60):
        chosen = []
        for line in rng.choices(base, k=4):
            words = line.split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                words[rng.randrange(len(words))] = f"new{rng.randrange(50)}"
            chosen.append(" ".join(words))
        texts.append("\n".join(chosen))
    docs = make_docs(texts).withColumn("line", F.lit("kept"))
    found = lines.without_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in found} == plainly_removed(dict(enumerate(texts)))
    assert all(r.line == "kept" for r in found)


def test_repeated_rows_and_null_ids_are_kept_alike(make_docs):
    found = lines.without_repeated_lines(make_docs(["some line of five words"] * 3 + [None], [None, 4, 4, 4]))
    assert sorted((r.doc_id or 0, r.text) for r in found.where("text is not null").collect()) == [
        (0, "some line of five words"), (4, ""), (4, "")]
    assert found.count() == 4
    assert lines.without_repeated_lines(make_docs(["x"]).limit(0)).count() == 0


def test_words_are_hashed_together_and_only_long_ones_by_themselves():
    texts = ["A  b\tC\vd e\r\n\n x", None, "", "a b c d e f\na\0 a", "é" * 40 + " w " + "x" * 33 + "\n" + "y" * 32, "X\n"]
    word = lines._hashed_words()
    together = lines.Lines.of(texts, word)
    assert set(word) == {("é" * 40).encode(), b"x" * 33}
    found = list(zip(together.text.tolist(), together.number.tolist()))
    assert found == [(0, 0), (0, 2), (3, 0), (3, 1), (4, 0), (4, 1), (5, 0)]
    sets = [set(together.shingle[together.line == n].tolist()) for n in range(len(found))]
    assert sets == [set(lines.Lines.of([(texts[t] or "").split("\n")[n]], word).shingle.tolist()) for t, n in found]
    assert sets[0] < sets[2] and sets[1] == sets[6] and len(set().union(*sets)) == 6


def test_shingles_are_sorted_by_line_and_the_rarest_first():
    found = lines.Lines.of(["a b c d e f g h a b c d e\nx y\nb c d e f g"] * 3, lines._hashed_words())
    counts = np.arange(1 << lines.COUNT_BITS) % 7
    shingle, line = lines._distinct(found, lines._by_rarity(found.shingle, lines._places(counts)))
    order = sorted(set(zip(found.line.tolist(), counts[lines._count_places(found.shingle)].tolist(),
                           found.shingle.tolist())))
    assert list(zip(line.tolist(), shingle.tolist())) == [(at, s) for at, _, s in order]


def test_rare_shingles_are_listed_once_to_find_the_shared_ones(spark, monkeypatch):
    monkeypatch.setattr(lines, "materialise", lambda df, purpose: df)
    sets = spark.createDataFrame([(1, [7, 8], 2, 0, (1, 0)), (2, [9, 7], 2, 0, (1, 1)), (3, [5], 1, 0, (2, 0))],
                                 "key long, rare array<long>, size int, parity long, first struct<doc:long,line:int>")
    shared = lines._shared_places(sets)
    assert shared._jdf.queryExecution().optimizedPlan().toString().count("Generate ") == 1
    assert {(r.key, r.place, r.shingle) for r in shared.collect()} == {(1, 0, 7), (2, 1, 7)}
