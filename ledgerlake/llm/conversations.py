"""Repairing the order of speakers in conversations.

A sound conversation may begin with a system turn; then user and assistant take turns, and the assistant
has the last word. Each conversation is aligned with every such sequence that could be the cheapest, by
edit distance. Only turns' initials and faults go through the alignment, the texts never do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import materialise

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Faults by the letter that stands for them beside a turn's initial.
BLANK, DUPLICATE, CUT_OFF, SOUND = "bdt."
_FAR = np.int32(1 << 30)
_NAMES = {"u": "user", "a": "assistant"}


class Alignment:
    """Costs of turning the last turns of a conversation into the last places of user, assistant, ...

    ``costs(i)[r]`` is the least cost from turn ``i`` on where ``r`` places are left. No alignment
    dearer than the first one found matters, so only the band of places that cheaper ones can reach is
    filled. Rows are kept in steps and filled in again for a stretch at a time, which bounds the memory
    that a very long conversation takes.
    """

    def __init__(self, codes: str):
        self.initials = codes[::2]
        self.lost = [f in BLANK + DUPLICATE for f in codes[1::2]]
        self.cut = [f == CUT_OFF for f in codes[1::2]]
        n = len(self.initials)
        self.left = np.cumsum([0, *(not x for x in self.lost[::-1])])[::-1]  # turns that may stay, from each on
        spare = self._first_found() - DELETE * sum(self.lost)
        self.below, self.above = spare // DELETE, spare // INSERT
        self.places = np.arange(self.left[0] + self.above + 1, dtype=np.int32)
        self.step = max(64, int(n ** 0.5))
        row = self._row(n, None)
        self.kept = {n: row}
        for i in range(n - 1, -1, -1):
            row = self._row(i, row)
            if i % self.step == 0:
                self.kept[i] = row
        self.stretch = lru_cache(maxsize=2)(self._stretch)

    def _first_found(self) -> int:
        """Cost of one repair: a turn that doesn't fit makes room for its counterpart."""
        cost, due = 0, "u"
        for i, (own, lost) in enumerate(zip(self.initials, self.lost)):
            if lost:
                cost += DELETE
                continue
            cost += TRUNCATED * self.cut[i] + (REROLE if own != due else 0)
            if own == due or own not in "ua":
                due = "a" if due == "u" else "u"
        return cost + (INSERT if due == "a" else 0)

    def _row(self, i: int, after: np.ndarray | None) -> np.ndarray:
        low = max(0, self.left[i] - self.below)
        r = self.places[low:self.left[i] + self.above + 1]
        row = np.full(len(self.places), _FAR, np.int32)
        if after is None:
            row[r] = INSERT * r
            return row
        best = after[r] + DELETE
        if not self.lost[i]:
            wrong = np.where(r % 2, self.initials[i] != "a", self.initials[i] != "u")
            stay = after[r - 1] + REROLE * wrong + TRUNCATED * self.cut[i]
            best = np.minimum(best, np.where(r > 0, stay, _FAR))
        row[r] = np.minimum(np.minimum.accumulate(best - INSERT * r) + INSERT * r, _FAR)
        return row

    def _stretch(self, low: int) -> list[np.ndarray]:
        high = min(low + self.step, len(self.initials))
        rows = [self.kept[high]]
        for i in range(high - 1, low - 1, -1):
            rows.append(self._row(i, rows[-1]))
        return rows[::-1]

    def costs(self, i: int) -> np.ndarray:
        if i in self.kept:
            return self.kept[i]
        low = i // self.step * self.step
        return self.stretch(low)[i - low]

    def audit(self, i: int, r: int) -> str:
        """The first in alphabetical order of the cheapest edits from turn ``i`` on with ``r`` places."""
        edits, n = [], len(self.initials)
        while i < n or r:
            now = self.costs(i)[r]
            if i < n and self.costs(i + 1)[r] + DELETE == now:
                edits.append("D")
                i += 1
            elif r and self.costs(i)[r - 1] + INSERT == now:
                edits.append("I")
                r -= 1
            else:
                edits.append("K" if self.initials[i] == "au"[r % 2 == 0] else "R")
                i, r = i + 1, r - 1
        return "".join(edits)

    def best(self) -> tuple[int, str]:
        """The least cost over all sound sequences, and its first audit in alphabetical order."""
        found = [(int(c), 0, 2 * k, "") for k, c in enumerate(self.costs(0)[::2])]
        deleted = 0
        for i, own in enumerate(self.initials):
            if deleted > min(found)[0]:
                break
            if own == "s" and not self.lost[i]:  # the system turn that the conversation begins with
                cost, row = deleted + TRUNCATED * self.cut[i], self.costs(i + 1)[2::2]
                if len(row):
                    least = row.min()
                    found += [(cost + int(least), i + 1, 2 * int(k) + 2, "D" * i + "K")
                              for k in np.flatnonzero(row == least)]
            deleted += DELETE
        cost = min(found)[0]
        return cost, min(start + self.audit(i, r) for c, i, r, start in found if c == cost)


def edits(codes: str) -> tuple[int, str]:
    """Least cost and audit for the turns of a conversation, each given by its initial and fault.

    The audit has a letter for each edit: Keep, Rerole, Delete or Insert.
    """
    return Alignment(codes).best() if codes else (0, "")


def outcome(codes: str, audit: str) -> tuple[list[int], list[str | None]]:
    """For each turn after the edits: which one it was (0: a new one), and its role if that is new."""
    taken, roles, i, due = [], [], 0, "u"
    for edit in audit:
        i += edit != "I"
        if edit == "D":
            continue
        taken.append(0 if edit == "I" else i)
        roles.append(None if edit == "K" else _NAMES[due])
        if edit != "K" or codes[2 * i - 2] != "s":
            due = "a" if due == "u" else "u"
    return taken, roles


def _fault(text: Column, repeated: Column) -> Column:
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK).when(repeated, DUPLICATE)
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT_OFF).otherwise(SOUND))


def _judged(turns: DataFrame) -> DataFrame:
    """Turns in order (``place`` from 1) with their initial, fault and whether their number is new."""
    order = [F.asc_nulls_first("turn"), "role", "text"]
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(*order)
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = rows.withColumn("repeated", F.row_number().over(same) > 1)
    whole = Window.partitionBy("conv_id").orderBy(*order, "repeated")
    return rows.select(
        "conv_id", "turn", "role", "text", F.row_number().over(whole).alias("place"),
        F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"), _fault(F.col("text"), F.col("repeated")).alias("fault"),
        (F.col("turn").isNotNull() & ~F.lag("turn").over(whole).eqNullSafe(F.col("turn"))).alias("new_turn"))


def _aligned(codes: Column) -> Column:
    @F.pandas_udf("cost long, audit string, taken array<int>, roles array<string>")
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = lru_cache(maxsize=20_000)(edits)
        for batch in batches:
            rows = []
            for own in batch:
                cost, audit = known(own) if len(own) < 100 else edits(own)
                rows.append((cost, audit, *outcome(own, audit)))
            yield pd.DataFrame(rows, columns=["cost", "audit", "taken", "roles"])

    return align(codes)


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and an account of each conversation.

    Turns (conv_id, place, role, text) are numbered from 1. The account has conv_id, ``gaps`` (missing
    turn numbers), the number of ``blank``, ``duplicate`` (role and text seen before) and ``truncated``
    turns (no ``.``, ``!`` or ``?`` at the end), ``illegal`` (neighbours that can't follow each other),
    the least ``cost`` and its ``audit``. A turn's first fault counts. Blank and repeated turns go.

    Turns go by number, missing ones first, then by role and text. A missing role or text is one space.
    Rows without conv_id are one conversation. Other columns are ignored.
    """
    turns = materialise(_judged(conversations), "turns")
    code = F.concat("initial", "fault")
    count = {name: F.count_if(F.col("fault") == letter).alias(name)
             for name, letter in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", CUT_OFF))}
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    listed = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    told = turns.groupBy("conv_id").agg(F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"), *count.values(),
                                        F.array_join(F.transform(listed, lambda x: x["code"]), "").alias("codes"))
    said = F.regexp_replace("codes", "(?s)(.).", "$1")
    legal = F.regexp_count(said, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    told = materialise(told.select(
        "conv_id", "gaps", *count, (F.greatest(F.length(said) - 1, F.lit(0)) - legal).cast("long").alias("illegal"),
        _aligned(F.col("codes")).alias("found")), "accounts")
    now = told.select("conv_id", F.posexplode(F.arrays_zip("found.taken", "found.roles")).alias("at", "turn"))
    now = now.select(F.col("conv_id").alias("conv"), (F.col("at") + 1).alias("now"), "turn.*")
    repaired = now.join(turns, F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("taken") == F.col("place")), "left")
    repaired = repaired.select(F.col("conv").alias("conv_id"), F.col("now").alias("place"),
                               F.coalesce("roles", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return repaired, told.select("conv_id", "gaps", *count, "illegal", "found.cost", "found.audit")


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): SHA-256 of each conversation's ``role:text`` lines, joined by newlines.

    Lines are hashed one after the other, so no task holds a whole conversation.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, state = None, None
        for batch in batches:
            names, done, kind_of = [], [], batch.schema.field(0).type
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or conv != own:
                    if state is not None:
                        names.append(own)
                        done.append(state.hexdigest())
                    own, state = conv, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array(names, kind_of),
                                               "repaired_sha256": pa.array(done, pa.string())})
        if state is not None:
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([own], kind_of),
                                               "repaired_sha256": pa.array([state.hexdigest()])})

    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return lines.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line")).mapInArrow(
        hashed, f"conv_id {kind}, repaired_sha256 string")
