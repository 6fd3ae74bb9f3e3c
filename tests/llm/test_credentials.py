"""Tests of the secret scan against plain regular expressions; all credentials are made up for the tests."""

import hashlib
import random
import re

from ledgerlake.llm import credentials, jobs
from tests.llm.conftest import ODD

#: Kind, expression, group and least length of the main kinds.
MAIN = (("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24))


def _texts() -> list[str | None]:
    noise = random.Random(8)
    parts = ["password=", "PassWd : '", "api_key\": \"", "APIKEY=", "secret", "token=", "abc12", "abcdef+/=", " ", "\n", "🙂",
             "AKIA", "ABCDEFGHIJ012345", "0123456789abcdef", "deadbeef", "ghp_" + "a1" * 18, "xoxb-1234567890", "sk_live_" + "z9" * 9,
             "AIza" + "Q" * 35, "eyJ" + "a" * 12 + "." + "b" * 12 + "." + "c" * 6, "-----BEGIN RSA PRIVATE KEY-----", "é"]
    return [*ODD, *("".join(noise.choices(parts, k=noise.randrange(1, 25))) for _ in range(400))]


def test_spans_and_digest_equal_those_of_plain_searches(spark, tmp_path):
    texts = _texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in jobs.document_secrets(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = sorted((m.start(), place, f"{kind}:{m.start()}:{m.end()}")
                       for place, (kind, pattern, group, least) in enumerate(MAIN)
                       for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
        listed = ",".join(s for _, _, s in spans)
        row = found[i]
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), text
        assert [row[f"n_{kind}"] for kind, *_ in MAIN] == [sum(p == n for _, p, _ in spans) for n in range(3)]
        every = sorted((m.start(), place, f"{r.kind}:{m.start()}:{m.end()}") for place, r in enumerate(credentials.RULES)
                       for m in re.finditer(r.pattern, text or "") if len(m[r.group]) >= r.least)
        assert row["spans"] == ",".join(s for _, _, s in every)


def test_texts_that_match_hold_the_trigrams_of_the_rule():
    for rule in credentials.RULES:
        query = credentials.trigram_query(rule.pattern)
        for text in _texts():
            if text and re.search(rule.pattern, text):
                assert all(any(all(t in text.lower() for t in s) for s in clause) for clause in query), rule.kind


def test_repeated_and_null_ids_and_clashing_columns(spark):
    rows = [(1, "token=abcdef", "x"), (1, "nothing", "y"), (None, "AKIA" + "A" * 20, "z"), (None, None, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kinds string")
    found = {r["kinds"]: [s["kind"] for s in r["secrets"]] for r in credentials.find_secrets(docs).collect()}
    assert found == {"x": ["assign"], "y": [], "z": ["access"], "w": []}
    assert credentials.find_secrets(docs.limit(0)).count() == 0
