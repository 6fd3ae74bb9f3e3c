"""Repairs of made-up conversations, against trying out edits by shortest path."""

import hashlib
import heapq
import random
import re

import pytest

from ledgerlake.llm import conversations


def plain_edits(codes: str) -> tuple[int, str]:
    """Shortest path over (turns done, what the sequence so far ends with), audits in order."""
    turns = list(zip(codes[::2], codes[1::2]))
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, end = heapq.heappop(queue)
        if i == len(turns) and end in ("", "a"):
            return cost, audit
        if (i, end) in done:
            continue
        done.add((i, end))
        for new in "ua":
            if new in after[end]:
                heapq.heappush(queue, (cost + 3, audit + "I", i, new))
        if i < len(turns):
            own, fault = turns[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, end))
            if fault not in "bd":
                cut = 3 * (fault == "t")
                if own in after[end]:
                    heapq.heappush(queue, (cost + cut, audit + "K", i + 1, own))
                for new in "ua":
                    if new in after[end]:
                        heapq.heappush(queue, (cost + cut + 3, audit + "R", i + 1, new))


def test_edits_equal_the_shortest_path():
    rng = random.Random(1)
    for n in [*range(9)] * 60 + [30, 80, 150]:
        codes = "".join(rng.choice("suuuaaax") + rng.choice("bdtt......") for _ in range(n))
        assert conversations.edits(codes) == plain_edits(codes), codes


def test_long_conversations():
    assert conversations.edits("u.a." * 3000 + "u.") == (3, "K" * 6001 + "I")
    cost, audit = conversations.edits("s." + "u.a." * 2000)
    assert cost == 0 and audit == "K" * 4001


def plain_account(rows: list[tuple]) -> tuple:
    """rows: (turn, role, text) of one conversation."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    seen, codes = set(), ""
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "b" if not words else "d" if (role, text) in seen else "." if words[-1] in ".!?" else "t"
        seen.add((role, text))
        codes += (role[:1] or " ") + fault
    numbers = {t for t, *_ in rows if t is not None}
    said = codes[::2]
    illegal = sum(said[i:i + 2] not in ("su", "ua", "au") for i in range(len(said) - 1))
    cost, audit = plain_edits(codes)
    lines, i, end = [], 0, ""
    for edit in audit:
        role, text = rows[i][1:] if edit != "I" else ("", "")
        i += edit != "I"
        if edit == "D":
            continue
        role = role if edit == "K" else "assistant" if end == "u" else "user"
        end = role[0]
        lines.append(f"{role}:{text}")
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(codes[1::2].count(f) for f in "bdt"),
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_accounts_and_repaired_turns(spark):
    rng = random.Random(2)
    texts = ["Yes.", "No", "Why? ", " \n", "", None, "Well ", "Ünd so!\n\n", "é.\n x"]
    talks = {c: [(rng.choice([None, *range(n + 2)]), rng.choice(["user", "assistant"] * 4 + ["system", None, "tool", ""]),
                  rng.choice(texts)) for _ in range(n)] for c, n in enumerate([1, 2, 3, 4, 5, 6, 7, 8] * 12)}
    rows = [(c, *turn, "more") for c, turns in talks.items() for turn in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(4)
    repaired, told = conversations.repair(df)
    hashes = {r.conv_id: r.repaired_sha256 for r in conversations.digests(repaired).collect()}
    found = {r.conv_id: (*r[1:], hashes.get(r.conv_id)) for r in told.collect()}
    assert found == {c: plain_account(turns) for c, turns in talks.items()}
    spoken: dict[int, str] = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        spoken[r.conv_id] = spoken.get(r.conv_id, "") + r.role[0]
    assert all(re.fullmatch("s?(ua)+", said) for said in spoken.values())


def test_no_conversations_and_missing_ids(spark):
    rows = [(None, 0, "user", "Hi."), (None, 1, "assistant", "Hello."), (5, 0, "user", "Hi.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired, told = conversations.repair(df)
    assert sorted((r.conv_id or 0, r.audit) for r in told.collect()) == [(0, "KK"), (5, "KI")]
    assert sorted((r.conv_id or 0, r.text) for r in repaired.collect()) == [(0, "Hello."), (0, "Hi."), (5, ""), (5, "Hi.")]
    repaired, told = conversations.repair(df.limit(0))
    assert told.count() == repaired.count() == conversations.digests(repaired).count() == 0
